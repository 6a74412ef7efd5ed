"""Chromatin states: clusters of genome tiles with similar signal across replicate groups."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from chromaloom.operators.alignments import pool_records
from chromaloom.operators.intervals import tile_genome
from chromaloom.operators.tile_matrix import count_records_per_tile
from chromaloom.schemas import INTERVAL_COLUMNS
from chromaloom.utils.sizing import (
    collect_metadata_rows,
    create_local_df,
    collect_or_materialize,
)
from chromaloom.utils.sql import aggregate, assign, quoted
from chromaloom.utils.workspace import materialize, run_concurrently

_KMEANS_RESTARTS = 3


def infer_chromatin_states(
    records: DataFrame,
    members: DataFrame,
    chrom_sizes: DataFrame,
    width: int = 1_000,
    n_states: int = 5,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Cluster tiles on ln(1 + record count) per group, using the best of several k-means restarts.

    Returns two DataFrames: every tile with its `chromatin_state`, numbered by ascending mean count,
    and the mean signal per state and group.
    """
    spark = records.sparkSession
    members = collect_or_materialize(members)
    groups = sorted(
        row.sample_group
        for row in collect_metadata_rows(members.select("sample_group").distinct())
    )
    group_by_feature = {f"signal_{i}": group for i, group in enumerate(groups)}
    counts = aggregate(
        pool_records(count_records_per_tile(records, chrom_sizes, width), members),
        ["tile", "chrom"],
        n_records="sum(n_records)",
        **{
            c: f"log1p(sum(if(sample_group = {quoted(g)}, n_records, 0)))"
            for c, g in group_by_feature.items()
        },
    )
    tiles = materialize(
        tile_genome(chrom_sizes, width)
        .join(counts, ["tile", "chrom"], "left")
        .fillna(0)
    )

    clustered = _cluster_tiles(tiles, list(group_by_feature), n_states, seed)
    cluster_means = aggregate(
        clustered,
        ["cluster"],
        depth="avg(n_records)",
        **{c: f"avg({c})" for c in group_by_feature},
    )
    ranked_clusters = sorted(cluster_means.take(n_states), key=lambda row: row[1:])
    when_clauses = " ".join(
        f"WHEN {row.cluster} THEN {state}"
        for state, row in enumerate(ranked_clusters, start=1)
    )
    state_expr = f"CASE cluster {when_clauses} END" if when_clauses else "1"
    profiles = [
        (state, group, row[column])
        for state, row in enumerate(ranked_clusters, start=1)
        for column, group in group_by_feature.items()
    ]
    return (
        clustered.selectExpr(
            *INTERVAL_COLUMNS, "n_records", f"{state_expr} AS chromatin_state"
        ),
        create_local_df(
            spark,
            profiles,
            "chromatin_state int, sample_group string, mean_signal double",
        ),
    )


def _cluster_tiles(
    tiles: DataFrame, feature_cols: list[str], k: int, seed: int
) -> DataFrame:
    """Add a `cluster` column from the k-means model with the fewest empty clusters, then the lowest cost."""
    if not feature_cols or tiles.isEmpty():
        return assign(tiles, cluster="0")
    features = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        tiles
    )

    def fit_model(restart: int):
        kmeans = KMeans(
            k=k,
            seed=seed + restart,
            initSteps=4,
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster",
        )
        model = kmeans.fit(features)
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            model,
        )

    fits = run_concurrently(
        tiles.sparkSession,
        *(partial(fit_model, restart) for restart in range(_KMEANS_RESTARTS)),
    )
    return min(fits, key=lambda result: result[:2])[2].transform(features)

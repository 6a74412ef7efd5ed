"""Genome-wide comparison of samples by their read counts in fixed-width tiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from chromaloom.functions import gram
from chromaloom.operators.alignments import pool_records
from chromaloom.operators.intervals import tile_genome
from chromaloom.schemas import INTERVAL_COLUMNS, SAMPLE_KEY
from chromaloom.utils.scans import number_keys
from chromaloom.utils.sizing import (
    broadcast_if_small,
    cross_join_options,
    repartition_by_key,
    create_local_df,
    collect_or_materialize,
    shuffle_partitions,
)
from chromaloom.utils.sql import aggregate, assign
from chromaloom.utils.workspace import materialize

# Correlate samples in blocks of this size, so that each task holds only a small matrix in memory.
SAMPLE_BLOCK_SIZE = 256


def count_records_per_tile(
    records: DataFrame, chrom_sizes: DataFrame, width: int
) -> DataFrame:
    """Count records per sample and non-empty `tile`. Records starting past the chromosome end count as 0."""
    tiled = records.selectExpr(
        *SAMPLE_KEY, "rname AS chrom", "pos", f"(pos - 1) div {width} AS tile"
    )
    return aggregate(
        tiled.join(broadcast_if_small(chrom_sizes), "chrom"),
        ["tile", *SAMPLE_KEY, "chrom"],
        n_records="count_if(pos <= chrom_size)",
    )


def build_dense_counts(
    records: DataFrame, chrom_sizes: DataFrame, width: int = 10_000
) -> DataFrame:
    """Return raw counts and counts per million for every sample and tile, including empty tiles."""
    counts = materialize(count_records_per_tile(records, chrom_sizes, width))
    grid = cross_join_options(
        tile_genome(chrom_sizes, width),
        collect_or_materialize(aggregate(counts, SAMPLE_KEY, total="sum(n_records)")),
    )
    dense_counts = grid.join(counts, ["tile", *SAMPLE_KEY, "chrom"], "left").fillna(
        0, ["n_records"]
    )
    return dense_counts.selectExpr(
        *SAMPLE_KEY,
        *INTERVAL_COLUMNS,
        "n_records",
        "try_divide(1e6 * n_records, total) AS per_million",
    )


def find_hotspots(
    records: DataFrame, width: int = 1_000, min_fraction: float = 0.005
) -> DataFrame:
    """Return the windows that contain at least `min_fraction` of a sample's records.

    The genome size bounds the number of windows, so exact counts cost no more than an approximate sketch.
    """
    keys = [*SAMPLE_KEY, "chrom", "window_start"]
    binned = assign(
        records, chrom="rname", window_start=f"(pos - 1) div {width} * {width}"
    )
    counts = materialize(aggregate(binned, keys, n_records="count(*)"))
    totals = aggregate(counts, SAMPLE_KEY, sample_records="sum(n_records)")
    return pool_records(counts, totals).filter(
        f"n_records / sample_records >= {min_fraction}D"
    )


def compute_correlations(
    records: DataFrame, chrom_sizes: DataFrame, width: int = 1_000
) -> DataFrame:
    """Compute pairwise Pearson correlations between samples over all tiles, including empty ones."""
    n_tiles = (
        chrom_sizes.selectExpr(f"sum((chrom_size + {width - 1}) div {width})").first()[
            0
        ]
        or 0
    )
    counts = materialize(count_records_per_tile(records, chrom_sizes, width))
    has_variance = f"max(n_records) > if(count_if(n_records > 0) < {n_tiles}, 0, min(nullif(n_records, 0)))"
    sum_sq_deviations = f"sum(pow(n_records, 2)) - pow(sum(n_records), 2) / {n_tiles}"
    moments = aggregate(
        counts,
        SAMPLE_KEY,
        total="sum(n_records)",
        scatter=f"if({has_variance}, {sum_sq_deviations}, NULL)",
    )
    samples, _ = number_keys(moments, SAMPLE_KEY, "sample_no")
    pairs = _compute_dot_products(
        assign(pool_records(counts, samples), value="double(n_records)"),
        samples.count(),
    )
    for side in "ab":
        renamed = samples.toDF(*(f"{name}_{side}" for name in samples.columns))
        pairs = pairs.join(broadcast_if_small(renamed), f"sample_no_{side}")
    centered_product = f"product - double(total_a) * total_b / {n_tiles}"
    return pairs.selectExpr(
        "sample_name_a AS sample_a",
        "sample_name_b AS sample_b",
        f"{n_tiles}L AS n_tiles",
        f"try_divide({centered_product}, sqrt(scatter_a * scatter_b)) AS pearson_r",
    )


def compute_principal_components(
    records: DataFrame,
    chrom_sizes: DataFrame,
    width: int = 1_000,
    n_components: int = 2,
) -> DataFrame:
    """Project samples onto the top principal components of their log counts per million.

    Uses a matrix-free iterative eigensolver: on each pass, Spark multiplies the tile data by a few
    trial vectors with one entry per sample. The sample-by-sample Gram matrix is never materialized.
    """
    counts = materialize(
        count_records_per_tile(records, chrom_sizes, width).filter("n_records > 0")
    )
    samples, sample_index = number_keys(
        aggregate(counts, SAMPLE_KEY, total="sum(n_records)"), SAMPLE_KEY, "sample_no"
    )
    log_cpm = assign(
        pool_records(counts, samples), value="log2(1 + 1e6 * n_records / total)"
    )
    sparse_vector_aggs = {
        "indices": "collect_list(sample_no)",
        "entries": "collect_list(value)",
    }
    moment_aggs = {"total": "sum(value)", "squares": "sum(value * value)"}
    tiles = materialize(
        aggregate(log_cpm, ["tile", "chrom"], **sparse_vector_aggs, **moment_aggs)
    )

    def multiply_centered_gram(vectors: np.ndarray) -> np.ndarray:
        multiply_fn = gram.make_gram_multiply_fn(vectors - vectors.mean(axis=0))
        partial_products = tiles.select(*sparse_vector_aggs).mapInArrow(
            multiply_fn, gram.GRAM_PRODUCT_FIELDS
        )
        cells = aggregate(partial_products, ["cell"], value="sum(value)").toArrow()
        product = np.zeros(vectors.shape)
        product.ravel()[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        return product - product.mean(axis=0)

    rows = []
    if n_samples := sample_index.count():
        sum_squares, mean_correction = tiles.selectExpr(
            "sum(squares)", f"sum(total * total) / {n_samples}"
        ).first()
        eigenvalues, eigenvectors = gram.compute_top_eigenpairs(
            multiply_centered_gram, n_samples, n_components, 1e-14 * sum_squares
        )
        for component, (eigenvalue, eigenvector) in enumerate(
            zip(eigenvalues, eigenvectors.T), start=1
        ):
            if eigenvalue > 1e-12 * sum_squares:
                max_abs_index = np.flatnonzero(
                    np.isclose(np.abs(eigenvector), np.abs(eigenvector).max(), 1e-9, 0)
                )[0]
                coordinates = (
                    eigenvector
                    * np.sign(eigenvector[max_abs_index])
                    * np.sqrt(eigenvalue)
                )
                variance_ratio = eigenvalue / (sum_squares - mean_correction)
                rows += [
                    (sample_no, component, coordinate, variance_ratio)
                    for sample_no, coordinate in enumerate(coordinates)
                ]
    schema = "sample_no int, component int, coordinate double, variance_share double"
    return collect_or_materialize(
        sample_index.join(
            create_local_df(records.sparkSession, rows, schema), "sample_no"
        ).drop("sample_no")
    )


def _compute_dot_products(tile_values: DataFrame, n_samples: int) -> DataFrame:
    """Compute the dot `product` of tile values for each sample pair, with `sample_no_a` < `sample_no_b`.

    Each pair of sample blocks is salted into enough buckets (`lane`) to fill the shuffle partitions.
    Each bucket multiplies its tiles as one matrix, which avoids enumerating sample pairs per tile.
    """
    n_blocks = max(-(-n_samples // SAMPLE_BLOCK_SIZE), 1)
    n_salt_buckets = -(
        -2 * shuffle_partitions(tile_values.sparkSession) // (n_blocks * (n_blocks + 1))
    )
    replicated = tile_values.selectExpr(
        "*",
        f"sample_no div {SAMPLE_BLOCK_SIZE} AS own",
        f"explode(sequence(0, {n_blocks - 1})) AS other",
    )
    salted = assign(
        replicated,
        blocks="shiftleft(least(own, other), 32) + greatest(own, other)",
        lane=f"pmod(hash(tile, chrom), {n_salt_buckets})",
        place=f"sample_no % {SAMPLE_BLOCK_SIZE} + if(own > other, {SAMPLE_BLOCK_SIZE}, 0)",
    )
    vectors = aggregate(
        repartition_by_key(salted, "blocks", "lane"),
        ["blocks", "lane", "tile", "chrom"],
        indices="collect_list(place)",
        entries="collect_list(value)",
    )
    sorted_vectors = vectors.select(
        "blocks", "indices", "entries"
    ).sortWithinPartitions("blocks")
    partial_products = sorted_vectors.mapInArrow(
        gram.make_block_products_fn(SAMPLE_BLOCK_SIZE, n_samples), gram.PRODUCT_FIELDS
    )
    return aggregate(
        partial_products, ["sample_no_a", "sample_no_b"], product="sum(product)"
    )

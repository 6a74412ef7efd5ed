"""Balanced range partitioning of alignments and tracks, based on row counts per genome tile.

Spark's built-in range partitioning evaluates its input twice, once to sample it. Tile counts need only
three narrow columns, and can be reused for any later sort of the same records or a subset of them.
They only determine the range bounds: stale counts skew partition sizes, but never affect the sort order.
Raw reads have no genomic position yet, so their bounds come from sampling just their sort keys.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chromaloom.sources.layout import split_into_ranges
from chromaloom.utils.sizing import (
    broadcast_if_small,
    is_cheap_to_reread,
    collect_or_materialize,
    collect_if_small,
    shuffle_partitions,
)
from chromaloom.utils.sql import aggregate, assign, union

COUNT_TILE_WIDTH = 2**16

# Range bounds are chosen from weighted key samples. This many per partition limits how many are collected.
_SAMPLES_PER_PARTITION = 200
# A tile holding more than 1/N of a partition's rows is skewed, and is sampled instead of represented by its start.
_TILES_PER_PARTITION = 4
_ROWS_PER_PARTITION = 500_000
_MAX_COLLECTED_SAMPLES = 20_000
# Break ties between rows with identical sort keys by their input partition.
_TIEBREAKER = "pmod(xxhash64(spark_partition_id()), 65536)"


def count_tiles(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return weighted key samples of the records: their sort columns, plus `n`, the number of rows represented.

    A normal tile yields one sample at its start. A skewed tile, such as a hot locus, yields a sample of its records.
    """
    tile_keys = [*by, "rname", "tile"]
    tiled = assign(records, tile=f"pos div {COUNT_TILE_WIDTH}")
    counts = collect_or_materialize(aggregate(tiled, tile_keys, n="count(*)"))
    rows_per_partition = max(
        _total_weight(counts) / shuffle_partitions(records.sparkSession), 1
    )
    is_skewed = (
        f"n > {max(rows_per_partition / _TILES_PER_PARTITION, _SAMPLES_PER_PARTITION)}"
    )
    tile_samples = counts.filter(f"NOT {is_skewed}").selectExpr(
        *by,
        "rname",
        f"tile * {COUNT_TILE_WIDTH} AS pos",
        "0 AS flag",
        "'' AS qname",
        "0L AS tie",
        "n",
    )
    if (skewed_tiles := counts.filter(is_skewed)).isEmpty():
        return tile_samples
    row_samples = _sample_keys(
        tiled.select(*tile_keys, "pos", "flag", "qname"), rows_per_partition
    )
    return collect_or_materialize(
        union(
            tile_samples,
            row_samples.join(
                broadcast_if_small(skewed_tiles), tile_keys, "left_semi"
            ).drop("tile"),
        )
    )


def count_run_tiles(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return weighted key samples of stored runs or steps. Tracks have at most one per base, so no tile is skewed."""
    tiled = assign(
        runs, start_pos=f"start_pos div {COUNT_TILE_WIDTH} * {COUNT_TILE_WIDTH}"
    )
    return aggregate(tiled, [*by, "chrom", "start_pos"], tie="0L", n="count(*)")


def range_partition_by_tiles(
    records: DataFrame, order: Sequence[str], key_samples: DataFrame
) -> DataFrame:
    """Range-partition by the `order` expressions in a single pass, using bounds computed from `key_samples`."""
    sort_key = F.expr(
        f"struct({', '.join(f'{expr} AS key_{i}' for i, expr in enumerate([*order, 'tie']))})"
    )
    weighted_keys = key_samples.select(sort_key.alias("key"), "n")
    bounds = _compute_range_bounds(weighted_keys)
    key_type = weighted_keys.schema["key"].dataType

    # Unrolled binary search for the partition ID. Each level embeds only the bounds it can compare against.
    bucketed = assign(records, tie=_TIEBREAKER, part="0").withColumn(
        "sort_key", sort_key
    )
    for level in reversed(range(len(bounds).bit_length())):
        level_bounds = F.from_json(
            F.lit(json.dumps(bounds[2**level - 1 :: 2 ** (level + 1)])),
            ArrayType(key_type),
        )
        in_upper_half = F.coalesce(
            F.col("sort_key") >= F.get(level_bounds, "part"), F.lit(False)
        )
        bucketed = bucketed.withColumn(
            "part", 2 * F.col("part") + in_upper_half.cast("int")
        )
    return (
        bucketed.drop("sort_key", "tie")
        .repartitionById(len(bounds) + 1, "part")
        .drop("part")
    )


def range_partition_by_keys(table: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition a stored table by the `order` columns. For large tables, other columns are read only once."""
    if is_cheap_to_reread(table):
        return split_into_ranges(table, order)
    rows_per_partition = table.count() / shuffle_partitions(table.sparkSession)
    return range_partition_by_tiles(
        table, order, _sample_keys(table.select(*order), rows_per_partition)
    )


def _sample_keys(keys: DataFrame, rows_per_partition: float) -> DataFrame:
    stride = int(rows_per_partition // _SAMPLES_PER_PARTITION) + 1
    sampled = keys.filter(
        f"pmod(xxhash64(monotonically_increasing_id()), {stride}) = 0"
    )
    return assign(sampled, tie=_TIEBREAKER, n=f"{stride}L")


def _total_weight(key_samples: DataFrame) -> int:
    rows = collect_if_small(key_samples, _MAX_COLLECTED_SAMPLES)
    return (
        key_samples.selectExpr("coalesce(sum(n), 0)").first()[0]
        if rows is None
        else sum(row.n for row in rows)
    )


def _compute_range_bounds(key_samples: DataFrame) -> list[dict]:
    """Return the inclusive lower bound of every partition except the first."""
    spark, total = key_samples.sparkSession, _total_weight(
        key_samples := collect_or_materialize(key_samples)
    )
    n_partitions = min(
        shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, total // _ROWS_PER_PARTITION),
    )
    rows, min_weight = collect_if_small(key_samples, _MAX_COLLECTED_SAMPLES), 1
    if rows is None:
        # Downsample: keep low-weight samples with probability proportional to weight, then count them as `min_weight`.
        min_weight = total // (n_partitions * _SAMPLES_PER_PARTITION) + 1
        rows = key_samples.filter(
            f"pmod(xxhash64(key, monotonically_increasing_id()), {min_weight}) < n"
        ).collect()
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row.key]
    )
    cum_weights = np.cumsum([0, *(max(row.n, min_weight) for row in sorted_rows)])
    bound_indices = np.unique(
        np.searchsorted(
            cum_weights, cum_weights[-1] * np.arange(1, n_partitions) / n_partitions
        )
    )
    return [
        sorted_rows[index].key.asDict()
        for index in bound_indices
        if 0 < index < len(sorted_rows)
    ]

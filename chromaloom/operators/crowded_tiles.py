"""Sweep-line interval join for skewed tiles, with cost linear in the input rows plus output pairs.

The first sweep uses the active intervals at each position to count the overlaps that start there,
and splits the tile into strips of equal work. If a single position exceeds the work limit for a
task, both sides are salted into buckets and every left bucket is joined with every right bucket.
The second sweep emits the overlapping pairs in each strip.

Adaptive query execution cannot detect this skew because the inputs are small and only the output is large.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloom.functions.arrays import split_batch_by_keys
from chromaloom.functions.sweeps import find_overlapping_pairs
from chromaloom.utils.sizing import (
    broadcast_if_small,
    collect_or_materialize,
    repartition_for_expansion,
)
from chromaloom.utils.sql import aggregate, assign, over, union

_CELL_KEYS = ("strip_start", "left_part", "right_part")


def find_skewed_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_pairs: int
) -> DataFrame:
    """Return the `keys` of tiles where a nested-loop join would exceed `max_pairs` comparisons."""
    combined = union(
        left.selectExpr(*keys, "1 AS is_left"), right.selectExpr(*keys, "0 AS is_left")
    )
    counts = aggregate(
        combined, keys, n_left="sum(is_left)", n_right="sum(1 - is_left)"
    )
    return collect_or_materialize(
        counts.filter(f"double(n_left) * n_right > {max_pairs}").select(*keys)
    )


def sweep_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_size: int,
    min_overlap: int,
    max_work: int,
) -> DataFrame:
    """Return the row pairs whose overlap starts in their `tile`, as `left` and `right` struct columns."""
    strip_plan = broadcast_if_small(plan_strips(left, right, keys, tile_size, max_work))

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        rows = df.select(*keys, "start_pos", "end_pos", F.struct("*").alias(side))
        return (
            rows.join(strip_plan, list(keys))
            .filter("start_pos < strip_end AND end_pos > strip_start")
            .selectExpr(
                *rows.columns,
                "strip_start",
                f"pmod(hash(`{side}`, spark_partition_id()), {side}_parts) AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            )
        )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_batch_by_keys(batch, [*_CELL_KEYS, *keys])
        )
        for (strip_start, *_), cell_chunks in groupby(chunks, itemgetter(0)):
            rows = pa.concat_batches(map(itemgetter(1), cell_chunks))
            left_rows, right_rows = (
                rows.filter(rows[side].is_valid()) for side in ("left", "right")
            )
            for left_idx, right_idx in find_overlapping_pairs(
                left_rows, right_rows, min_overlap, strip_start
            ):
                yield pa.record_batch(
                    {
                        "left": left_rows["left"].take(left_idx),
                        "right": right_rows["right"].take(right_idx),
                    }
                )

    salted = salt_and_replicate(left, "left", "right").unionByName(
        salt_and_replicate(right, "right", "left"), allowMissingColumns=True
    )
    partitioned = repartition_for_expansion(
        salted, *_CELL_KEYS, *keys
    ).sortWithinPartitions(*_CELL_KEYS, *keys)
    return partitioned.mapInArrow(
        join_partition, salted.select("left", "right").schema.toNullable()
    )


def plan_strips(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_size: int,
    max_work: int,
) -> DataFrame:
    """Return each tile's strips in which an overlap starts, with `n_pairs` and the salt bucket count per side."""
    event_expr = f"stack(2, greatest(start_pos, tile * {tile_size}), 1, least(end_pos, (tile + 1) * {tile_size}), -1) AS (at, step)"
    events = union(
        left.selectExpr(*keys, event_expr, "'left' AS side"),
        right.selectExpr(*keys, event_expr, "'right' AS side"),
    )

    def expand_per_side(**templates: str) -> dict[str, str]:
        return {
            f"{side}_{name}": sql.format(side)
            for side in ("left", "right")
            for name, sql in templates.items()
        }

    window = over(keys, "at")
    delta_aggs = expand_per_side(
        starts="count_if(side = '{}' AND step > 0)",
        step="sum(if(side = '{}', step, 0))",
    )
    levels = assign(
        aggregate(events, [*keys, "at"], **delta_aggs),
        **expand_per_side(active=f"sum({{}}_step) {window}"),
    )
    new_pairs_expr = "1D * left_starts * right_active + 1D * right_starts * (left_active - left_starts)"
    pair_counts = assign(levels, n_pairs=new_pairs_expr)
    work_expr = "(n_pairs + left_starts + right_starts)"
    strips = aggregate(
        assign(
            pair_counts,
            strip=f"floor((sum({work_expr}) {window} - {work_expr}) / {max_work})",
        ),
        [*keys, "strip"],
        strip_start="min(at)",
        strip_end="max(at) + 1",
        n_pairs="sum(n_pairs)",
        **expand_per_side(rows="sum({0}_starts) + min_by({0}_active - {0}_starts, at)"),
    ).filter("n_pairs > 0")
    n_tasks = f"greatest(n_pairs / {2 * max_work}, 1)"
    return strips.selectExpr(
        *keys,
        "strip_start",
        "strip_end",
        "n_pairs",
        f"ceil(greatest(least(sqrt({n_tasks} * left_rows / right_rows), {n_tasks}), left_rows / {max_work})) AS left_parts",
        f"ceil(greatest({n_tasks} / left_parts, right_rows / {max_work})) AS right_parts",
    )

"""Compute interval depth at each position as run-length encoded tracks.

Intervals are converted to +1 and -1 deltas and summed per position. Map-side partial aggregation
removes skew from hot spots, and all later work is bounded by genome size rather than sequencing
depth. Intervals are split at tile boundaries, so every tile starts and ends at depth 0 and its
running sum can be computed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chromaloom.operators.intervals import TILE, split_at_tile_boundaries
from chromaloom.schemas import INTERVAL_COLUMNS
from chromaloom.utils.sizing import (
    broadcast_if_small,
    cross_join_options,
    repartition_by_key,
)
from chromaloom.utils.sql import (
    FRAME_THROUGH_CURRENT_ROW,
    aggregate,
    assign,
    over,
    union,
)
from chromaloom.utils.workspace import materialize


def compute_depth_runs(
    intervals: DataFrame,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    output_col: str = "score",
    all_chromosomes: bool = True,
    tile: int = TILE,
) -> DataFrame:
    """Compute maximal runs of equal depth over whole chromosomes, including zero-depth runs.

    Intervals must lie within chromosome bounds. If `all_chromosomes` is false, a track covers
    only the chromosomes on which it has an interval.
    """
    levels = accumulate_deltas(
        compute_depth_deltas(intervals, by, tile), by, **{output_col: "step"}
    )
    return levels_to_runs(
        levels, by, chrom_sizes, output_col, all_chromosomes=all_chromosomes, tile=tile
    )


def compute_pooled_depth(
    deltas: DataFrame, by: Sequence[str], chrom_sizes: DataFrame, tile: int = TILE
) -> DataFrame:
    """Compute depth runs like `compute_depth_runs`, from the deltas of several samples per track.

    A sample used by many tracks is aggregated only once, and only its deltas are replicated.
    """
    levels = drop_repeated_levels(
        accumulate_deltas(deltas, by, score="step"), by, "score"
    )
    return levels_to_runs(levels, by, chrom_sizes, "score", tile=tile)


def compute_depth_deltas(
    intervals: DataFrame, by: Sequence[str], tile: int = TILE
) -> DataFrame:
    """Return the position (`start_pos`) and delta (`step`) of every depth change in each `tile`."""
    keys = ["tile", *by, "chrom"]
    endpoints = split_at_tile_boundaries(
        intervals.select(*by, *INTERVAL_COLUMNS), tile
    ).selectExpr(*keys, "stack(2, start_pos, 1, end_pos, -1) AS (start_pos, step)")
    return aggregate(endpoints, [*keys, "start_pos"], step="sum(step)").filter(
        "step != 0"
    )


def accumulate_deltas(
    deltas: DataFrame, by: Sequence[str], **delta_exprs: str
) -> DataFrame:
    """Compute running sums within each tile. Rows at the same position all get the sum including that position."""
    keys = ["tile", *by, "chrom"]
    running_sums = (
        f"sum({expr}) {over(keys, 'start_pos')} AS {name}"
        for name, expr in delta_exprs.items()
    )
    return repartition_by_key(deltas, *keys).selectExpr(
        *keys, "start_pos", *running_sums
    )


def drop_repeated_levels(
    levels: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Keep the first row of each tile and the rows where `value_col` differs from the previous row."""
    previous_value = f"lag({value_col}) {over(['tile', *by, 'chrom'], 'start_pos')}"
    return (
        assign(levels, changed=f"NOT {value_col} <=> {previous_value}")
        .filter("changed")
        .drop("changed")
    )


def levels_to_runs(
    levels: DataFrame,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    value_col: str,
    default_value: str = "0L",
    tracks: DataFrame | None = None,
    all_chromosomes: bool = True,
    tile: int = TILE,
) -> DataFrame:
    """Convert per-tile levels to maximal runs from 0 to the end of each chromosome.

    `default_value` is the SQL value for uncovered positions, and therefore the last level of every
    tile. Interior runs need no further processing. At most three boundary runs per tile go through
    a per-chromosome window, which fills gaps between tiles and merges runs across tile boundaries.
    `tracks` lists the keys to cover and defaults to those present in `levels`.
    """
    tile_window = over(["tile", *by, "chrom"], "start_pos")
    with_ends = assign(
        levels,
        end_pos=f"lead(start_pos) {tile_window}",
        nth=f"row_number() {tile_window}",
    )
    is_boundary = f"nth = 1 OR end_pos IS NULL OR end_pos % {tile} = 0"
    tile_runs = materialize(
        with_ends.selectExpr(
            *by, *INTERVAL_COLUMNS, value_col, f"{is_boundary} AS at_edge"
        )
    )
    boundary_runs = tile_runs.filter("at_edge").drop("at_edge")

    if all_chromosomes:
        tracks = boundary_runs.select(*by).distinct() if tracks is None else tracks
        chromosomes = cross_join_options(tracks, chrom_sizes)
    else:
        chromosomes = boundary_runs.select(*by, "chrom").distinct()
    initial_runs = chromosomes.selectExpr(
        *by,
        "chrom",
        "0L AS start_pos",
        "bigint(NULL) AS end_pos",
        f"{default_value} AS {value_col}",
    )
    next_start = (
        f"lead(start_pos) {over([*by, 'chrom'], 'start_pos, end_pos NULLS FIRST')}"
    )
    gap_filled = assign(
        union(initial_runs, boundary_runs).join(
            broadcast_if_small(chrom_sizes), "chrom"
        ),
        end_pos=f"coalesce(end_pos, {next_start}, chrom_size)",
    ).filter("start_pos < end_pos")
    merged_runs = merge_equal_runs(gap_filled, [*by, "chrom"], [value_col])
    return union(tile_runs.filter("NOT at_edge").drop("at_edge"), merged_runs)


def merge_equal_runs(
    runs: DataFrame, by: Sequence[str], value_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Merge adjacent runs with equal `value_cols` within each `by` group.

    Each group is processed by a single task, so `by` must include a tile or otherwise bound the group size.
    """
    window = over(by, "start_pos")
    continues_run = " AND ".join(
        [
            f"start_pos = lag(end_pos) {window}",
            *(f"{col} <=> lag({col}) {window}" for col in value_cols),
        ]
    )
    with_run_starts = assign(runs, run=f"if({continues_run}, NULL, start_pos)")
    with_run_ids = assign(
        with_run_starts,
        run=f"max(run) {over(by, 'start_pos', FRAME_THROUGH_CURRENT_ROW)}",
    )
    merged_runs = aggregate(
        with_run_ids, [*by, "run", *value_cols], end_pos="max(end_pos)", **aggregates
    )
    return merged_runs.withColumnRenamed("run", "start_pos")

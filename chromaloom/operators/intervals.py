"""Interval operations on (`chrom`, `start_pos`, `end_pos`), 0-based and half-open.

A genome has a few very large chromosomes, so nothing here is partitioned by chromosome alone. Data is
partitioned into fixed-width tiles; only intervals that reach a tile boundary are processed across tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloom.operators.crowded_tiles import find_skewed_tiles, sweep_join
from chromaloom.schemas import INTERVAL_COLUMNS
from chromaloom.utils.sizing import broadcast_if_small, repartition_for_expansion
from chromaloom.utils.skew import SALT, prepare_lookup_join
from chromaloom.utils.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    aggregate,
    assign,
    over,
    union,
)
from chromaloom.utils.workspace import materialize

# Tile width in bases for window functions, which process at most one row per position.
TILE = 100_000
# Joins compare every pair of rows within a tile, so they use narrower tiles.
JOIN_TILE = 5_000

OVERLAP_LENGTH = "(least(end_pos, other_end) - greatest(start_pos, other_start))"

_TILES_PER_BLOCK = 1_000


def explode_tiles(df: DataFrame, width: int | str) -> DataFrame:
    """Explode each non-empty interval into one row per `tile` it overlaps."""
    tiles_expr = f"sequence(start_pos div {width}, (end_pos - 1) div {width})"
    return df.filter("start_pos < end_pos").selectExpr(
        "*", f"explode({tiles_expr}) AS tile"
    )


def split_at_tile_boundaries(df: DataFrame, width: int | str) -> DataFrame:
    """Split intervals at multiples of `width` so that each segment lies within one `tile`."""
    return assign(
        explode_tiles(df, width),
        start_pos=f"greatest(start_pos, tile * {width})",
        end_pos=f"least(end_pos, (tile + 1) * {width})",
    )


def tile_genome(chrom_sizes: DataFrame, width: int) -> DataFrame:
    """Generate fixed-width tiles for each chromosome, clipping the last tile to the chromosome end."""
    chromosomes = chrom_sizes.selectExpr(
        "chrom", "0L AS start_pos", "chrom_size AS end_pos"
    )
    blocks = repartition_for_expansion(
        split_at_tile_boundaries(chromosomes, width * _TILES_PER_BLOCK), "chrom", "tile"
    )
    return split_at_tile_boundaries(blocks.drop("tile"), width)


def merge_within_groups(
    df: DataFrame, by: Sequence[str], max_gap: int | str = 0, **aggregates: str
) -> DataFrame:
    """Merge intervals that are at most `max_gap` apart within each `by` group.

    Each group is processed by a single task, so `by` must include a tile or otherwise bound the group size.
    """
    order_by = "start_pos, end_pos"
    prev_max_end = f"max(end_pos) {over(by, order_by, FRAME_BEFORE_CURRENT_ROW)}"
    with_region_starts = assign(
        df, region=f"if(start_pos <= {prev_max_end} + {max_gap}, NULL, start_pos)"
    )
    labelled = assign(
        with_region_starts,
        region=f"max(region) {over(by, order_by, FRAME_THROUGH_CURRENT_ROW)}",
    )
    regions = aggregate(labelled, [*by, "region"], end_pos="max(end_pos)", **aggregates)
    return regions.withColumnRenamed("region", "start_pos")


def merge_within_tiles(df: DataFrame, by: Sequence[str], tile: int = TILE) -> DataFrame:
    """Return the bases covered by each group as disjoint segments, each within one `tile`.

    Intervals with the same start are pre-aggregated before the shuffle to reduce skew.
    """
    keys = [*by, "chrom", "tile"]
    segments = split_at_tile_boundaries(df.select(*by, *INTERVAL_COLUMNS), tile)
    return merge_within_groups(
        aggregate(segments, [*keys, "start_pos"], end_pos="max(end_pos)"), keys
    )


def nullify_boundary_tiles(segments: DataFrame, tile: int | str) -> DataFrame:
    """Set `tile` to null for segments that touch a tile boundary, so they are grouped together."""
    return assign(
        segments, tile=f"if(start_pos % {tile} = 0 OR end_pos % {tile} = 0, NULL, tile)"
    )


def merge_intervals(
    df: DataFrame, by: Sequence[str] = (), max_gap: int = 0, tile: int = TILE
) -> DataFrame:
    """Transitively merge intervals that overlap or are at most `max_gap` apart, ignoring empty ones."""
    padded = assign(df.filter("start_pos < end_pos"), end_pos=f"end_pos + {max_gap}")
    segments = nullify_boundary_tiles(merge_within_tiles(padded, by, tile), tile)
    regions = merge_within_groups(segments, [*by, "chrom", "tile"])
    return regions.selectExpr(
        *by, "chrom", "start_pos", f"end_pos - {max_gap} AS end_pos"
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = (),
    min_overlap: int = 1,
    tile: int = JOIN_TILE,
    keep_unmatched: bool = False,
    max_pairs_per_task: int | None = None,
) -> DataFrame:
    """Join rows that overlap by at least `min_overlap` bases, renaming the right interval to `other_*`.

    A pair is emitted only in the tile where its overlap starts, so no DISTINCT is needed and
    duplicate input rows still produce duplicate pairs. With `keep_unmatched`, a left row is
    also emitted with null right columns for each of its tiles that has no pair, which suits
    callers that aggregate per left row.

    Set `max_pairs_per_task` if both sides can be skewed at the same locus. Skewed tiles then use a
    sweep-line join, and `keep_unmatched` emits a null-padded row for each of them, matched or not.
    """
    keys = [*by, "chrom", "tile"]
    left, right = explode_tiles(left, tile), explode_tiles(right, tile)
    conditions = [
        *(f"{key} = other_{key}" for key in keys),
        f"{OVERLAP_LENGTH} >= {min_overlap}",
        f"greatest(start_pos, other_start) div {tile} = tile",
    ]

    def join_within_tiles(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        how = "left" if keep_unmatched else "inner"
        pairs = left_df.join(
            _rename_to_other(right_df, keys), F.expr(" AND ".join(conditions)), how
        )
        return pairs.select(
            *left.columns, *_rename_to_other(right.drop(*keys), ()).columns
        )

    if (
        not max_pairs_per_task
        or (
            skewed_tiles := find_skewed_tiles(left, right, keys, max_pairs_per_task)
        ).isEmpty()
    ):
        return join_within_tiles(left, right)
    unskewed_sides, skewed_sides = (
        [
            side.join(broadcast_if_small(skewed_tiles), keys, how).select(side.columns)
            for side in (left, right)
        ]
        for how in ("left_anti", "left_semi")
    )
    pairs = join_within_tiles(*unskewed_sides)
    skewed_pairs = sweep_join(
        *skewed_sides, keys, tile, min_overlap, max_pairs_per_task
    )
    pairs = pairs.union(
        skewed_pairs.select(
            "left.*",
            *(skewed_pairs["right"][name] for name in right.drop(*keys).columns),
        )
    )
    return (
        pairs.unionByName(skewed_sides[0], allowMissingColumns=True)
        if keep_unmatched
        else pairs
    )


def _rename_to_other(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    renames = {"start_pos": "other_start", "end_pos": "other_end"}
    return df.withColumnsRenamed(renames | {key: f"other_{key}" for key in keys})


def _trim_for_min_overlap(df: DataFrame, min_overlap: int | str) -> DataFrame:
    """Trim `min_overlap - 1` bases from the end of each interval and drop those left empty.

    Trimmed intervals overlap if and only if the originals overlap by at least `min_overlap` bases,
    so one side can then be merged without separate overlaps being summed.
    """
    return assign(df, end_pos=f"end_pos - ({min_overlap} - 1)").filter(
        "start_pos < end_pos"
    )


def find_overlap_matches(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    right_keys: Sequence[str],
    min_overlap: int | str = 1,
    tile: int = JOIN_TILE,
) -> DataFrame:
    """Return each distinct left interval with the `right_keys` values of the right rows that overlap it.

    The right side is merged first, so many similar intervals do not cause join fan-out.
    `min_overlap` may be the name of a `by` column.
    """
    sites = _trim_for_min_overlap(
        left.select(*by, *INTERVAL_COLUMNS), min_overlap
    ).distinct()
    coverage = merge_within_tiles(
        _trim_for_min_overlap(right, min_overlap), [*by, *right_keys]
    ).drop("tile")
    matches = overlap_join(sites, coverage, by, tile=tile)
    return matches.selectExpr(
        *by,
        "chrom",
        "start_pos",
        f"end_pos + ({min_overlap} - 1) AS end_pos",
        *right_keys,
    ).distinct()


def overlap_semi_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = (),
    min_overlap: int = 1,
    tile: int = TILE,
) -> DataFrame:
    """Return the left rows that overlap any single right row by at least `min_overlap` bases, once each."""
    return (
        with_overlap_flag(left, right, by, min_overlap, tile)
        .filter("overlapped")
        .drop("overlapped")
    )


def overlap_anti_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = (),
    min_overlap: int = 1,
    tile: int = TILE,
) -> DataFrame:
    """Return the left rows that overlap no single right row by at least `min_overlap` bases."""
    return (
        with_overlap_flag(left, right, by, min_overlap, tile)
        .filter("NOT overlapped")
        .drop("overlapped")
    )


def with_overlap_flag(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = (),
    min_overlap: int = 1,
    tile: int = TILE,
) -> DataFrame:
    """Add `overlapped`, true if any single right row overlaps the row by at least `min_overlap` bases.

    Only the first covered segment that ends after a row's start needs checking, so each row
    matches at most one lookup table entry, in its start tile. The left side is never exploded,
    and is not shuffled if the lookup table is small. Otherwise, skewed tiles are salted.
    """
    coverage = _collect_coverage_by_tile(
        _trim_for_min_overlap(right, min_overlap), by, tile
    ).withColumnRenamed("tile", "start_tile")
    tiled_left = assign(left, start_tile=f"greatest(start_pos, 0) div {tile}")
    keys = [*by, "chrom", "start_tile"]
    tiled_left, lookup, keys = prepare_lookup_join(
        tiled_left, materialize(coverage), keys, "start_pos, end_pos"
    )
    renamed_lookup = _rename_to_other(lookup, keys)
    conditions = [
        *(f"{key} = other_{key}" for key in keys),
        "greatest(start_pos, 0) >= other_since",
        f"greatest(start_pos, other_start) < least(end_pos - {min_overlap - 1}, other_end)",
    ]
    joined = tiled_left.join(renamed_lookup, F.expr(" AND ".join(conditions)), "left")
    return assign(joined, overlapped="other_start IS NOT NULL").drop(
        "start_tile", SALT, *renamed_lookup.columns
    )


def _collect_coverage_by_tile(df: DataFrame, by: Sequence[str], tile: int) -> DataFrame:
    """Return each tile's covered segments, plus the first interval start in a later tile.

    `other_since` holds the end of the previous entry in the same tile, or 0 for the first entry.
    """
    keys = [*by, "chrom"]
    first_starts = aggregate(
        assign(df, home=f"start_pos div {tile}"),
        [*keys, "home"],
        start_pos="min(start_pos)",
    )
    gaps = assign(
        first_starts, previous=f"lag(home, 1, 0) {over(keys, 'home')}"
    ).filter("previous < home")
    next_starts = gaps.selectExpr(
        *keys,
        "start_pos",
        "start_pos + 1 AS end_pos",
        "explode(sequence(previous, home - 1)) AS tile",
    )
    prev_end = f"lag(end_pos, 1, 0) {over([*keys, 'tile'], 'start_pos')}"
    return assign(
        union(merge_within_tiles(df, by, tile), next_starts), other_since=prev_end
    )

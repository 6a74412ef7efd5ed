"""Compare a group's pooled and per-replicate peak sets.

Peaks are compared within `sample_group` and `peak_type`. Rows with a null `sample_name` form the
pooled set. Overlap thresholds apply to each pair of peaks; overlaps with several peaks are never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chromaloom.functions.priority import make_priority_filter
from chromaloom.operators.intervals import (
    OVERLAP_LENGTH,
    merge_within_tiles,
    merge_within_groups,
    merge_intervals,
    overlap_anti_join,
    overlap_join,
    find_overlap_matches,
    overlap_semi_join,
)
from chromaloom.schemas import INTERVAL_COLUMNS, PEAK_GROUP_KEY, SAMPLE_KEY
from chromaloom.settings import require_positive_integer
from chromaloom.utils.sizing import (
    broadcast_if_small,
    broadcast_if_fits,
    collect_or_materialize,
)
from chromaloom.utils.sql import aggregate, assign, over, union
from chromaloom.utils.workspace import materialize

SITE_KEYS = (*PEAK_GROUP_KEY, *INTERVAL_COLUMNS)

# Approximate block width in bases for priority selection, and the most peaks one task may process.
_BLOCK_WIDTH = 2_000_000
_MAX_PEAKS_PER_TASK = 200_000


def pooled(peaks: DataFrame) -> DataFrame:
    return peaks.filter("sample_name IS NULL").drop("sample_name")


def get_replicate_peaks(peaks: DataFrame) -> DataFrame:
    return peaks.filter("sample_name IS NOT NULL")


def find_supported_sites(
    candidates: DataFrame,
    replicate_peaks: DataFrame,
    min_overlap: int = 10,
    min_replicates: int = 2,
) -> DataFrame:
    """Return the distinct `candidates` intervals that overlap a peak in at least `min_replicates` replicates."""
    require_positive_integer("min_overlap", min_overlap)
    require_positive_integer("min_replicates", min_replicates)
    matches = find_overlap_matches(
        candidates, replicate_peaks, PEAK_GROUP_KEY, SAMPLE_KEY, min_overlap
    )
    return (
        aggregate(matches, SITE_KEYS, n="count(*)")
        .filter(f"n >= {min_replicates}")
        .drop("n")
    )


def filter_by_replicates(
    peaks: DataFrame, min_overlap: int = 10, min_replicates: int = 2
) -> DataFrame:
    """Return the pooled rows that overlap a replicate-supported pooled peak, including all summit rows."""
    supported_sites = find_supported_sites(
        pooled(peaks), get_replicate_peaks(peaks), min_overlap, min_replicates
    )
    return overlap_semi_join(pooled(peaks), supported_sites, PEAK_GROUP_KEY)


def find_replicate_only_peaks(peaks: DataFrame, min_overlap: int = 10) -> DataFrame:
    """Return the replicate peaks that overlap no pooled peak by at least `min_overlap` bases."""
    return overlap_anti_join(
        get_replicate_peaks(peaks), pooled(peaks), PEAK_GROUP_KEY, min_overlap
    )


def find_overlap_pairs(
    peaks: DataFrame, max_pairs_per_task: int = 1_000_000
) -> DataFrame:
    """Return every overlapping pair of a pooled peak and a replicate peak."""
    pooled_peaks = pooled(peaks).selectExpr(*SITE_KEYS, "signal_value AS pooled_signal")
    replicate_peaks = get_replicate_peaks(peaks).selectExpr(
        *SITE_KEYS, *SAMPLE_KEY, "signal_value AS replicate_signal"
    )
    return overlap_join(
        pooled_peaks,
        replicate_peaks,
        PEAK_GROUP_KEY,
        max_pairs_per_task=max_pairs_per_task,
    ).selectExpr(
        *PEAK_GROUP_KEY,
        "chrom",
        "start_pos AS pooled_start",
        "end_pos AS pooled_end",
        "pooled_signal",
        "sample_name",
        "other_start AS replicate_start",
        "other_end AS replicate_end",
        "replicate_signal",
        f"{OVERLAP_LENGTH} AS overlap_bases",
    )


def sweep_thresholds(
    peaks: DataFrame,
    overlap_thresholds: Sequence[int] = (1, 10, 50, 100),
    replicate_thresholds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Count the distinct pooled intervals that pass each combination of overlap and replicate thresholds."""
    min_overlap_expr = (
        f"explode(array({', '.join(map(str, overlap_thresholds))})) AS min_overlap"
    )
    min_replicates_expr = (
        f"explode(array({', '.join(map(str, replicate_thresholds))})) AS min_replicates"
    )
    exploded = peaks.selectExpr(*SITE_KEYS, *SAMPLE_KEY, min_overlap_expr)
    by = [*PEAK_GROUP_KEY, "min_overlap"]
    matches = find_overlap_matches(
        pooled(exploded), get_replicate_peaks(exploded), by, SAMPLE_KEY, "min_overlap"
    )
    support = aggregate(
        matches.unionByName(pooled(exploded), allowMissingColumns=True),
        [*by, *INTERVAL_COLUMNS],
        n_replicates="count(sample_name)",
    )
    return aggregate(
        support.selectExpr("*", min_replicates_expr),
        [*by, "min_replicates"],
        n_pooled="count(*)",
        n_passing="count_if(n_replicates >= min_replicates)",
    )


def compute_replicate_jaccard(peaks: DataFrame) -> DataFrame:
    """Compute the Jaccard index of covered bases for each pair of replicates in a group."""
    keys = [*PEAK_GROUP_KEY, *SAMPLE_KEY]
    coverage = materialize(
        merge_within_tiles(get_replicate_peaks(peaks), keys).drop("tile")
    )
    intersections = aggregate(
        overlap_join(
            coverage.withColumnRenamed("sample_name", "sample_a"),
            coverage.withColumnRenamed("sample_name", "sample_b"),
            PEAK_GROUP_KEY,
        ).filter("sample_a < sample_b"),
        [*PEAK_GROUP_KEY, "sample_a", "sample_b"],
        shared_bases=f"sum({OVERLAP_LENGTH})",
    )
    widths = union(
        coverage.selectExpr(*keys, "end_pos - start_pos AS bases"),
        get_replicate_peaks(peaks).selectExpr(*keys, "0L AS bases"),
    )
    totals = aggregate(widths, keys, bases="sum(bases)")
    totals_a, totals_b = (
        totals.toDF(*PEAK_GROUP_KEY, f"sample_{side}", f"bases_{side}") for side in "ab"
    )
    sample_pairs = totals_a.join(totals_b, list(PEAK_GROUP_KEY)).filter(
        "sample_a < sample_b"
    )
    joined = sample_pairs.join(
        intersections, [*PEAK_GROUP_KEY, "sample_a", "sample_b"], "left"
    )
    return joined.fillna(0, ["shared_bases"]).selectExpr(
        *PEAK_GROUP_KEY,
        "sample_a",
        "sample_b",
        "shared_bases",
        "bases_a + bases_b - shared_bases AS union_bases",
        "try_divide(shared_bases, union_bases) AS jaccard",
    )


def with_confirmation(peaks: DataFrame, min_overlap: int = 10) -> DataFrame:
    """Return the replicate rows with `n_replicates` and `confirmed` added.

    `confirmed` is true if another replicate has an overlapping peak, and null if the group has
    no other replicate.
    """
    replicate_peaks = get_replicate_peaks(peaks)
    matches = find_overlap_matches(
        replicate_peaks, replicate_peaks, PEAK_GROUP_KEY, SAMPLE_KEY, min_overlap
    )
    confirmed_sites = materialize(
        aggregate(matches, SITE_KEYS, n="count(*)").filter("n > 1")
    )
    replicate_counts = aggregate(
        replicate_peaks, PEAK_GROUP_KEY, n_replicates="count(DISTINCT sample_name)"
    )
    with_counts = replicate_peaks.join(
        broadcast_if_small(replicate_counts), list(PEAK_GROUP_KEY)
    )
    joined = with_counts.join(
        broadcast_if_fits(confirmed_sites), list(SITE_KEYS), "left"
    )
    return assign(joined, confirmed="if(n_replicates > 1, n IS NOT NULL, NULL)").drop(
        "n"
    )


def merge_sets(peaks: DataFrame) -> DataFrame:
    """Merge each group's peak sets into consensus regions, counting the contributing peaks and replicates."""
    peak_starts = assign(peaks.filter("start_pos < end_pos"), end_pos="start_pos + 1")
    start_counts = aggregate(peak_starts, [*SITE_KEYS, *SAMPLE_KEY], n="count(*)")
    return aggregate(
        overlap_join(
            merge_intervals(peaks, PEAK_GROUP_KEY), start_counts, PEAK_GROUP_KEY
        ),
        SITE_KEYS,
        n_peaks="sum(n)",
        n_replicates="count(DISTINCT sample_name)",
        in_pooled="bool_or(sample_name IS NULL)",
    )


def index_peak_sets(peaks: DataFrame) -> DataFrame:
    """Index the peak sets of each group with more than one: 0 for the pooled set, then replicates by name."""
    peak_sets = peaks.select(*PEAK_GROUP_KEY, *SAMPLE_KEY).distinct()
    indexed_sets = assign(
        peak_sets,
        set_index=f"int(count(sample_name) {over(PEAK_GROUP_KEY, 'sample_name')})",
        n_sets=f"count(*) {over(PEAK_GROUP_KEY)}",
    )
    return indexed_sets.filter("n_sets > 1").drop("n_sets")


def with_set_index(peaks: DataFrame, peak_sets: DataFrame) -> DataFrame:
    """Return the intervals of the peaks that belong to `peak_sets`, each with its `set_index`."""
    # The pooled set has a null `sample_name`; wrapping the join key in an array makes the join null-safe.
    null_safe_dfs = [
        assign(df, sample_name="array(sample_name)") for df in (peaks, peak_sets)
    ]
    joined = null_safe_dfs[0].join(
        broadcast_if_small(null_safe_dfs[1]), [*PEAK_GROUP_KEY, *SAMPLE_KEY]
    )
    return joined.select(*PEAK_GROUP_KEY, "set_index", *INTERVAL_COLUMNS)


def select_sites_by_priority(
    indexed_peaks: DataFrame,
    min_overlap: int = 10,
    block_width: int = _BLOCK_WIDTH,
    max_peaks_per_task: int = _MAX_PEAKS_PER_TASK,
) -> DataFrame:
    """Select distinct intervals in `set_index` order, skipping any that overlap one selected from an earlier set.

    Selection is sequential, but only among transitively overlapping peaks. The genome is split into
    independent blocks that no peak crosses, and each is processed in one pass if it is small enough.
    Skewed blocks fall back to one distributed anti join per set, which gives the same result.
    """
    sites = materialize(_with_block_id(indexed_peaks, block_width).distinct())
    block_keys = [*PEAK_GROUP_KEY, "chrom", "stretch"]
    skewed_blocks = collect_or_materialize(
        aggregate(sites, block_keys, n="count(*)")
        .filter(f"n > {max_peaks_per_task}")
        .drop("n")
    )
    unskewed_result = (
        sites.join(broadcast_if_small(skewed_blocks), block_keys, "left_anti")
        .select(*sites.columns)
        .groupBy(*block_keys)
        .applyInArrow(make_priority_filter(min_overlap), sites.schema)
    )
    if skewed_blocks.isEmpty():
        return unskewed_result.drop("stretch")

    selected_dfs = [unskewed_result]
    remaining = sites.join(broadcast_if_small(skewed_blocks), block_keys, "left_semi")
    while (
        current_index := remaining.selectExpr("min(set_index)").first()[0]
    ) is not None:
        selected_dfs.append(remaining.filter(f"set_index = {current_index}"))
        lower_priority = remaining.filter(f"set_index > {current_index}")
        remaining = materialize(
            overlap_anti_join(
                lower_priority, selected_dfs[-1], PEAK_GROUP_KEY, min_overlap
            )
        )
    return union(*selected_dfs).drop("stretch")


def _with_block_id(peaks: DataFrame, width: int) -> DataFrame:
    """Add the block ID `stretch`: the peak's tile, or the first in a run of tiles connected by spanning peaks."""
    keys = [*PEAK_GROUP_KEY, "chrom"]
    tiled = assign(peaks, tile=f"start_pos div {width}")
    tile_ranges = tiled.selectExpr(
        *keys, "tile AS start_pos", f"(end_pos - 1) div {width} AS end_pos"
    )
    blocks = merge_within_groups(
        tile_ranges.filter("start_pos < end_pos").distinct(), keys
    )
    tile_to_block = blocks.selectExpr(
        *keys, "start_pos AS stretch", "explode(sequence(start_pos, end_pos)) AS tile"
    )
    tiled = tiled.join(broadcast_if_small(tile_to_block), [*keys, "tile"], "left")
    return tiled.selectExpr(*peaks.columns, "coalesce(stretch, tile) AS stretch")


def combine_sets(peaks: DataFrame, min_overlap: int = 10) -> DataFrame:
    """Build each group's master list by priority, with one row per selected input row."""
    indexed_peaks = with_set_index(peaks, index_peak_sets(peaks))
    return indexed_peaks.join(
        select_sites_by_priority(indexed_peaks, min_overlap),
        indexed_peaks.columns,
        "left_semi",
    )


def build_detection_table(
    peaks: DataFrame, min_overlap: int = 10, master_list: str = "priority"
) -> DataFrame:
    """Return one row per master interval and peak set of its group, flagging whether the set `detected` it.

    `master_list` is 'priority' (priority selection), 'fused' (all sets merged) or 'first' (first set only).
    """
    peak_sets = collect_or_materialize(index_peak_sets(peaks))
    indexed_peaks = with_set_index(peaks, peak_sets)
    if master_list == "priority":
        master_sites = select_sites_by_priority(indexed_peaks, min_overlap)
    elif master_list == "fused":
        master_sites = merge_intervals(indexed_peaks, PEAK_GROUP_KEY)
    elif master_list == "first":
        first_sets = broadcast_if_small(
            aggregate(peak_sets, PEAK_GROUP_KEY, set_index="min(set_index)")
        )
        master_sites = indexed_peaks.join(
            first_sets, [*PEAK_GROUP_KEY, "set_index"], "left_semi"
        )
    else:
        raise ValueError(f"unknown kind of master list: {master_list!r}")
    master_sites = materialize(master_sites.select(*SITE_KEYS).distinct())

    matches = find_overlap_matches(
        master_sites, indexed_peaks, PEAK_GROUP_KEY, ["set_index"], min_overlap
    )
    site_set_pairs = master_sites.join(
        broadcast_if_small(peak_sets), list(PEAK_GROUP_KEY)
    )
    return site_set_pairs.join(
        assign(matches, detected="true"), [*SITE_KEYS, "set_index"], "left"
    ).selectExpr(
        *SITE_KEYS,
        "set_index",
        *SAMPLE_KEY,
        "end_pos - start_pos AS peak_width",
        "detected IS TRUE AS detected",
    )


def pivot_detections(detections: DataFrame) -> DataFrame:
    """Pivot the detection table to one column per peak set, with null where a group has no such set."""
    max_set_index = detections.selectExpr("max(set_index)").first()[0] or 0
    column_names = [
        "pooled",
        *(f"replicate_{index}" for index in range(1, max_set_index + 1)),
    ]
    flag_exprs = {
        name: f"bool_or(detected) FILTER (WHERE set_index = {i})"
        for i, name in enumerate(column_names)
    }
    return aggregate(detections, [*SITE_KEYS, "peak_width"], **flag_exprs)

"""Quantify track signal and fragment counts over peaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chromaloom.operators.alignments import pool_records
from chromaloom.operators.depth import (
    accumulate_deltas,
    compute_depth_deltas,
    merge_equal_runs,
)
from chromaloom.operators.intervals import (
    JOIN_TILE,
    OVERLAP_LENGTH,
    TILE,
    merge_within_tiles,
    merge_intervals,
    overlap_join,
    find_overlap_matches,
    with_overlap_flag,
    nullify_boundary_tiles,
)
from chromaloom.schemas import (
    GROUP,
    INTERVAL_COLUMNS,
    PEAK_GROUP_KEY,
    SAMPLE_KEY,
    TRACK_KEY,
)
from chromaloom.utils.sizing import (
    broadcast_if_small,
    fits_broadcast,
    cross_join_options,
    broadcast_if_fits,
    collect_or_materialize,
    filter_by_values,
)
from chromaloom.utils.sql import aggregate, assign, over
from chromaloom.utils.workspace import materialize

# Tracks have a run every few bases, so they are joined in narrower tiles than peaks are.
_RUN_TILE = 2_000
# In a shuffle join, tiles with more fragment-region pairs than this are split across tasks.
_MAX_PAIRS_PER_TASK = 2_000_000


def compute_group_occupancy(pooled_peaks: DataFrame, tile: int = TILE) -> DataFrame:
    """Return maximal runs of bases where a constant, non-zero number of groups have a peak."""
    coverage = merge_within_tiles(pooled_peaks, PEAK_GROUP_KEY, tile)
    keys = ["tile", "peak_type", "chrom"]
    occupancy = accumulate_deltas(
        compute_depth_deltas(coverage, ["peak_type"], tile),
        ["peak_type"],
        n_groups="step",
    )
    runs = assign(
        occupancy, end_pos=f"lead(start_pos) {over(keys, 'start_pos')}"
    ).filter("n_groups > 0")
    merged_runs = merge_equal_runs(
        nullify_boundary_tiles(runs, tile), keys, ["n_groups"]
    )
    return merged_runs.select("peak_type", *INTERVAL_COLUMNS, "n_groups")


def _join_sites_to_tracks(
    sites: DataFrame, tracks: DataFrame, samples: DataFrame
) -> DataFrame:
    """Join each group's sites to its tracks. A `sample_name` not in `samples` is treated as a group name."""
    track_samples = (
        tracks.select(*TRACK_KEY)
        .distinct()
        .join(assign(samples, listed="true"), "sample_name", "left")
    )
    track_groups = collect_or_materialize(
        track_samples.selectExpr(
            *TRACK_KEY, "if(listed, sample_group, sample_name) AS sample_group"
        )
    )
    group_sites = filter_by_values(
        sites, "sample_group", track_groups.select(*GROUP)
    ).distinct()
    return group_sites.join(broadcast_if_small(track_groups), "sample_group")


def summarise_signal_in_peaks(
    tracks: DataFrame,
    pooled_peaks: DataFrame,
    samples: DataFrame,
    tile: int = _RUN_TILE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute each track's covered bases, mean score and maximum score in each peak of its group.

    Peaks are deduplicated on their interval and the `per` columns. Runs with a null score count as
    uncovered, and uncovered bases count as 0 in the mean.
    """
    sites = _join_sites_to_tracks(
        pooled_peaks.select(*dict.fromkeys([*GROUP, *per]), *INTERVAL_COLUMNS),
        tracks,
        samples,
    )
    pairs = overlap_join(
        sites, tracks.hint("merge"), TRACK_KEY, tile=tile, keep_unmatched=True
    )
    overlap_expr = f"if(score IS NULL, 0, {OVERLAP_LENGTH})"
    return aggregate(
        pairs,
        [*TRACK_KEY, *per, *INTERVAL_COLUMNS],
        covered_bases=f"sum({overlap_expr})",
        mean_score=f"coalesce(sum(score * {overlap_expr}), 0) / (end_pos - start_pos)",
        max_score="max(score)",
    )


def compute_summit_profile(
    tracks: DataFrame,
    pooled_peaks: DataFrame,
    samples: DataFrame,
    flank: int = 1_000,
    step: int = 50,
) -> DataFrame:
    """Compute each track's mean score at fixed offsets from its group's narrow peak summits."""
    summits = pooled_peaks.filter(
        "peak_type = 'narrow' AND summit_offset IS NOT NULL"
    ).selectExpr(
        *GROUP,
        "chrom",
        f"start_pos + summit_offset - {flank} AS start_pos",
        f"start_pos + summit_offset + {flank + 1} AS end_pos",
    )
    windows = _join_sites_to_tracks(summits, tracks, samples)
    pairs = overlap_join(
        windows, tracks.hint("merge"), TRACK_KEY, tile=_RUN_TILE, keep_unmatched=True
    )

    # A run covers the probes (sampled offsets) from the first at or after its start to the last before its end.
    probe_ranges = aggregate(
        assign(
            pairs,
            first_probe=f"(greatest(other_start, start_pos) - start_pos + {step - 1}) div {step}",
            last_probe=f"(least(other_end, end_pos) - start_pos - 1) div {step}",
        ),
        [*TRACK_KEY, "first_probe", "last_probe"],
        n="count(score)",
        total="sum(score)",
    )
    probes = probe_ranges.selectExpr(
        "*", f"posexplode(sequence(-{flank}, {flank}, {step})) AS (i, summit_distance)"
    )
    in_range_filter = "FILTER (WHERE i BETWEEN first_probe AND last_probe)"
    return aggregate(
        probes,
        [*TRACK_KEY, "summit_distance"],
        n_summits=f"coalesce(sum(n) {in_range_filter}, 0)",
        mean_score=f"try_divide(sum(total) {in_range_filter}, sum(n) {in_range_filter})",
    )


def share_in_peaks(
    fragments: DataFrame, pooled_peaks: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute the fraction of each sample's fragments that overlap a pooled peak of its group (FRiP)."""
    samples = collect_or_materialize(samples)
    peaks = filter_by_values(pooled_peaks, "sample_group", samples.select(*GROUP))
    flagged = with_overlap_flag(
        pool_records(fragments, samples), peaks, GROUP, tile=4 * JOIN_TILE
    )
    counts = aggregate(
        flagged,
        [*SAMPLE_KEY, *GROUP],
        n_fragments="count(*)",
        n_in_peaks="count_if(overlapped)",
    )
    return assign(counts, share_in_peaks="n_in_peaks / n_fragments")


def count_fragments_in_sample_peaks(
    fragments: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Count each sample's fragments (`n_fragments`), distinct peaks (`n_peaks`) and fragments in them (`n_in_peaks`)."""
    sites = materialize(peaks.select(*SAMPLE_KEY, *INTERVAL_COLUMNS).distinct())
    flagged = with_overlap_flag(fragments, sites, SAMPLE_KEY, tile=4 * JOIN_TILE)
    counts = aggregate(
        flagged, SAMPLE_KEY, n_fragments="count(*)", n_in_peaks="count_if(overlapped)"
    )
    return counts.join(
        aggregate(sites, SAMPLE_KEY, n_peaks="count(*)"), "sample_name", "left"
    ).fillna(0)


def merge_peaks_across_groups(peaks: DataFrame) -> DataFrame:
    """Merge all groups' peaks per `peak_type` and count the groups with a peak in each region (`n_groups`)."""
    regions = merge_intervals(peaks, ["peak_type"])
    matches = find_overlap_matches(regions, peaks, ["peak_type"], GROUP)
    return aggregate(matches, ["peak_type", *INTERVAL_COLUMNS], n_groups="count(*)")


def build_consensus_regions(pooled_peaks: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge the pooled peaks of the given groups per `peak_type`."""
    return merge_intervals(
        filter_by_values(pooled_peaks, "sample_group", groups), ["peak_type"]
    )


def build_count_matrix(fragments: DataFrame, regions: DataFrame) -> DataFrame:
    """Count each sample's fragments in each of the materialized `regions`, including zero counts."""
    keys = [*regions.columns, *SAMPLE_KEY]
    region_renames = {"other_start": "start_pos", "other_end": "end_pos"}
    max_pairs = None if fits_broadcast(regions) else _MAX_PAIRS_PER_TASK
    pairs = overlap_join(
        fragments.select(*SAMPLE_KEY, *INTERVAL_COLUMNS),
        broadcast_if_fits(regions),
        max_pairs_per_task=max_pairs,
    )
    region_matches = pairs.drop(*region_renames.values()).withColumnsRenamed(
        region_renames
    )
    counts = aggregate(region_matches, keys, n_fragments="count(*)")
    region_sample_pairs = cross_join_options(
        regions,
        collect_or_materialize(aggregate(fragments, SAMPLE_KEY, library="count(*)")),
    )
    return (
        region_sample_pairs.join(counts, keys, "left")
        .fillna(0, ["n_fragments"])
        .selectExpr(*keys, "n_fragments", "1e6 * n_fragments / library AS per_million")
    )

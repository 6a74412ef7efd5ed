"""Region queries on stored alignments: predicate pushdown for the scan, and per-region summaries."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from chromaloom.functions import sam
from chromaloom.functions.bam_reading import Windows
from chromaloom.operators.depth import accumulate_deltas, compute_depth_deltas
from chromaloom.operators.intervals import (
    OVERLAP_LENGTH,
    overlap_join,
    overlap_semi_join,
)
from chromaloom.schemas import INTERVAL_COLUMNS, SAMPLE_KEY
from chromaloom.utils.sizing import (
    MAX_LOCAL_ROWS,
    broadcast_if_small,
    cross_join_options,
    collect_or_materialize,
    collect_if_small,
)
from chromaloom.utils.sql import aggregate, assign, over, quoted, union
from chromaloom.utils.workspace import materialize

# Every row returned by a scan is tested against the window predicates, so keep their number small.
_WINDOWS_PER_SCAN = 32
_COARSE_TILE = 2**20
_METRIC_COLUMNS = ("n_records", "aligned_bases", "covered_bases", "max_depth")


def compute_covering_windows(
    regions: DataFrame, max_windows: int = MAX_LOCAL_ROWS
) -> Windows | None:
    """Return at most `max_windows` intervals that cover all regions, merging across the smallest gaps first.

    Return None if the regions are so widely scattered that a full scan is needed.
    """
    valid_regions = regions.filter("chrom IS NOT NULL AND start_pos < end_pos").select(
        *INTERVAL_COLUMNS
    )
    rows = collect_if_small(valid_regions, MAX_LOCAL_ROWS)
    if rows is None:
        tiled = assign(valid_regions, tile=f"start_pos div {_COARSE_TILE}")
        coarse_regions = aggregate(
            tiled, ["chrom", "tile"], start_pos="min(start_pos)", end_pos="max(end_pos)"
        )
        rows = collect_if_small(coarse_regions.drop("tile"), MAX_LOCAL_ROWS)
    if rows is None or len({row.chrom for row in rows}) > max_windows:
        return None
    windows = _merge_sorted_windows(sorted(rows), 0)
    gaps = sorted(
        (
            curr[0] - prev[1]
            for chrom_windows in windows.values()
            for prev, curr in pairwise(chrom_windows)
        ),
        reverse=True,
    )
    return _merge_sorted_windows(
        sorted(rows), max(gaps[max_windows - len(windows) :], default=0)
    )


def prefilter_by_regions(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Filter to records that may overlap a region, using a predicate that can be pushed down to Parquet.

    For tables written by `sam.write_alignments`, only row groups and pages near the regions are read.
    """
    windows = compute_covering_windows(regions, _WINDOWS_PER_SCAN)
    if windows is None:
        return records
    span_end_template = "AND span_end > {}" if "span_end" in records.columns else ""
    conditions = [
        f"rname = {quoted(chrom)} AND {_build_balanced_or([f'pos <= {end} {span_end_template.format(start)}' for start, end in chrom_windows])}"
        for chrom, chrom_windows in windows.items()
    ]
    return records.filter(_build_balanced_or(conditions))


def fetch_regions(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the prefiltered, mapped `records` that overlap any region, once each and with all columns."""
    candidates = materialize(
        assign(records, chrom="rname", start_pos=sam.SPAN_START, end_pos=sam.SPAN_END)
    )
    return overlap_semi_join(
        candidates,
        _clip_to_record_extent(regions.select(*INTERVAL_COLUMNS), candidates),
    ).select(records.columns)


def summarise_regions(
    records: DataFrame, regions: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute mapped record counts and depth metrics for each region and sample, including zero counts.

    Records are pre-aggregated by span and by position before the join, so neither high-coverage
    loci nor nested regions cause them to fan out.
    """
    candidates = materialize(
        records.selectExpr(
            *SAMPLE_KEY, "rname AS chrom", "pos", "cigar", f"{sam.SPAN_END} AS end_pos"
        )
    )
    query_regions = collect_or_materialize(
        regions.distinct().selectExpr("struct(*) AS region")
    )
    clipped_regions = broadcast_if_small(
        _clip_to_record_extent(
            query_regions.select(
                "region", *(f"region.{name}" for name in INTERVAL_COLUMNS)
            ),
            candidates,
        )
    )

    spans = aggregate(
        assign(candidates, start_pos=sam.SPAN_START),
        [*SAMPLE_KEY, *INTERVAL_COLUMNS],
        n="count(*)",
        depth="0L",
    )
    blocks = candidates.selectExpr(
        *SAMPLE_KEY, "chrom", f"inline({sam.ALIGNED_BLOCKS})"
    )
    depths = accumulate_deltas(
        compute_depth_deltas(blocks, SAMPLE_KEY), SAMPLE_KEY, depth="step"
    )
    runs = assign(
        depths,
        end_pos=f"lead(start_pos) {over(['tile', *SAMPLE_KEY, 'chrom'], 'start_pos')}",
        n="0L",
    )
    metrics = aggregate(
        overlap_join(
            union(spans, runs.filter("depth > 0").drop("tile")), clipped_regions
        ),
        ["region", *SAMPLE_KEY],
        n_records="sum(n)",
        aligned_bases=f"sum(depth * {OVERLAP_LENGTH})",
        covered_bases=f"sum(if(depth > 0, {OVERLAP_LENGTH}, 0))",
        max_depth="max(depth)",
    )
    summary = (
        cross_join_options(query_regions, samples)
        .join(metrics, ["region", *SAMPLE_KEY], "left")
        .fillna(0, _METRIC_COLUMNS)
    )
    return summary.select("region.*", *SAMPLE_KEY, *_METRIC_COLUMNS)


def _clip_to_record_extent(regions: DataFrame, spans: DataFrame) -> DataFrame:
    """Clip regions to the maximum record end per chromosome, since they may extend far past the chromosome end."""
    max_ends = broadcast_if_small(aggregate(spans, ["chrom"], reach="max(end_pos)"))
    return assign(
        regions.join(max_ends, "chrom"), end_pos="least(end_pos, reach)"
    ).drop("reach")


def _merge_sorted_windows(
    sorted_intervals: Sequence[tuple[str, int, int]], max_gap: int
) -> Windows:
    windows: dict[str, list[tuple[int, int]]] = {}
    for chrom, start, end in sorted_intervals:
        chrom_windows = windows.setdefault(chrom, [])
        if chrom_windows and start - chrom_windows[-1][1] <= max_gap:
            chrom_windows[-1] = chrom_windows[-1][0], max(chrom_windows[-1][1], end)
        else:
            chrom_windows.append((start, end))
    return windows


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree, since Parquet traverses filters recursively."""
    if len(conditions) < 2:
        return f"({conditions[0]})" if conditions else "false"
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])} OR {_build_balanced_or(conditions[mid:])})"

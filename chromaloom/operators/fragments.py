"""Extract DNA fragments from aligned reads and compute length and duplication statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chromaloom.functions import sam
from chromaloom.functions.mixture import COMPONENT_FIELDS, fit_length_mixture
from chromaloom.functions.strand_shift import count_pair_distances
from chromaloom.schemas import INTERVAL_COLUMNS, SAMPLE_KEY
from chromaloom.utils.sizing import broadcast_if_small, repartition_by_key
from chromaloom.utils.sql import FRAME_THROUGH_CURRENT_ROW, aggregate, assign, over

_NOT_PRIMARY = sam.UNMAPPED | sam.SECONDARY | sam.FAILED_CHECKS | sam.SUPPLEMENTARY
IS_PROPER_FIRST_MATE = f"({sam.has_flags(sam.PAIRED | sam.PROPER_PAIR | sam.FIRST_MATE, _NOT_PRIMARY)} AND tlen != 0)"
_SINGLE_END = sam.has_flags(off=sam.PAIRED | _NOT_PRIMARY)
IS_FRAGMENT_SOURCE = f"({IS_PROPER_FIRST_MATE} OR {_SINGLE_END})"
_REVERSE = sam.has_flags(sam.REVERSE)
_PAIR_START = "(least(pos, pnext) - 1)"

_SHIFT_TILE = 50_000


def extract_paired_fragments(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one unclipped fragment per first mate of a proper, primary pair."""
    return records.where(IS_PROPER_FIRST_MATE).selectExpr(
        "sample_name",
        *extra_cols,
        "rname AS chrom",
        f"{_PAIR_START} AS start_pos",
        f"{_PAIR_START} + abs(tlen) AS end_pos",
    )


def extract_fragments(
    records: DataFrame, chrom_sizes: DataFrame, single_end_length: int = 200
) -> DataFrame:
    """Extract the fragments used for peak calling, clipped to chromosome bounds.

    Single-end reads are extended in the 3' direction to `single_end_length`.
    """
    start_expr = f"""CASE
        WHEN {IS_PROPER_FIRST_MATE} THEN {_PAIR_START}
        WHEN {_REVERSE} THEN {sam.SPAN_END} - {single_end_length}
        ELSE {sam.SPAN_START}
    END"""
    unclipped = records.where(IS_FRAGMENT_SOURCE).selectExpr(
        "sample_name",
        "qname",
        "rname AS chrom",
        f"{start_expr} AS start_pos",
        f"if({IS_PROPER_FIRST_MATE}, abs(tlen), {single_end_length}) AS bases",
    )
    clipped = unclipped.join(broadcast_if_small(chrom_sizes), "chrom").selectExpr(
        "sample_name",
        "qname",
        "chrom",
        "greatest(start_pos, 0) AS start_pos",
        "least(start_pos + bases, chrom_size) AS end_pos",
    )
    return clipped.where("start_pos < end_pos")


def drop_duplicates(records: DataFrame) -> DataFrame:
    """Deduplicate paired fragments by sample and interval, keeping the `qname` with the highest MAPQ."""
    return aggregate(
        extract_paired_fragments(records, "qname", "mapq"),
        [*SAMPLE_KEY, *INTERVAL_COLUMNS],
        qname="min(struct(-mapq, qname)).qname",
        n_copies="count(*)",
    )


def _get_fragment_lengths(fragments: DataFrame) -> DataFrame:
    return fragments.selectExpr(*SAMPLE_KEY, "end_pos - start_pos AS fragment_length")


def compute_length_histogram(fragments: DataFrame) -> DataFrame:
    """Count fragments per sample and length, with the cumulative fraction up to and including each length."""
    counts = aggregate(
        _get_fragment_lengths(fragments),
        [*SAMPLE_KEY, "fragment_length"],
        n_fragments="count(*)",
    )
    running_total = f"sum(n_fragments) {over(SAMPLE_KEY, 'fragment_length', FRAME_THROUGH_CURRENT_ROW)}"
    return assign(
        counts,
        cumulative_share=f"{running_total} / sum(n_fragments) {over(SAMPLE_KEY)}",
    )


def compute_length_quantiles(
    fragments: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate fragment length percentiles per sample, with a rank error of at most 0.1%."""
    percentile_array = f"array({', '.join(map(str, percentiles))})"
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = aggregate(
        _get_fragment_lengths(fragments),
        SAMPLE_KEY,
        n_fragments="count(*)",
        lengths=f"percentile_approx(fragment_length, array({fractions}), 1000)",
    )
    return summaries.selectExpr(
        *SAMPLE_KEY,
        "n_fragments",
        f"inline(arrays_zip({percentile_array}, lengths)) AS (pct, fragment_length)",
    ).select(*SAMPLE_KEY, "pct", "n_fragments", "fragment_length")


def estimate_library_complexity(fragments: DataFrame) -> DataFrame:
    """Estimate the distinct fragment count per sample using a HyperLogLog sketch (about 0.6% error)."""
    sketch = f"hll_sketch_agg(xxhash64({', '.join(INTERVAL_COLUMNS)}), 15)"
    counts = aggregate(
        fragments,
        SAMPLE_KEY,
        n_fragments="count(*)",
        n_distinct=f"greatest(1, least(count(*), hll_sketch_estimate({sketch})))",
    )
    return assign(counts, duplicate_share="1 - n_distinct / n_fragments")


def fit_size_classes(
    fragments: DataFrame,
    small_threshold: int = 100,
    large_threshold: int = 180,
    min_per_class: int = 5,
) -> DataFrame:
    """Fit a three-component log-normal length mixture per sample, initialized from the fixed thresholds.

    The fit uses only each sample's length histogram, so its cost does not depend on the fragment count.
    """
    counts = aggregate(
        _get_fragment_lengths(fragments),
        [*SAMPLE_KEY, "fragment_length"],
        n_fragments="count(*)",
    )
    classified = assign(
        counts,
        fixed_class=f"int(fragment_length >= {small_threshold}) + int(fragment_length >= {large_threshold})",
    )

    def fit_sample(histogram):
        components = fit_length_mixture(histogram, min_per_class)
        return components.assign(sample_name=histogram["sample_name"].iloc[0])

    return classified.groupBy(*SAMPLE_KEY).applyInPandas(
        fit_sample, f"sample_name string, {COMPONENT_FIELDS}"
    )


def count_strand_distances(
    records: DataFrame, min_distance: int = 50, max_distance: int = 500
) -> DataFrame:
    """Compute a histogram of distances from forward read starts to reverse read ends per single-end sample.

    Reads come from both ends of the fragments, so the most frequent distance estimates fragment length.
    Distances are counted per tile from position arrays, without materializing the pairs.
    """
    five_prime_ends = records.where(_SINGLE_END).selectExpr(
        *SAMPLE_KEY,
        "rname",
        f"{_REVERSE} AS is_end",
        f"if({_REVERSE}, {sam.SPAN_END}, {sam.SPAN_START}) AS position",
    )
    search_start = f"if(is_end, greatest(position - {max_distance}, 0), position)"
    tile_range = (
        f"sequence({search_start} div {_SHIFT_TILE}, position div {_SHIFT_TILE})"
    )
    keys = [*SAMPLE_KEY, "rname", "tile"]
    tiled = repartition_by_key(
        five_prime_ends.distinct().selectExpr("*", f"explode({tile_range}) AS tile"),
        *keys,
    )
    offset = f"int(position - tile * {_SHIFT_TILE})"
    offsets_by_tile = aggregate(
        tiled,
        keys,
        starts=f"collect_list(if(is_end, NULL, {offset}))",
        ends=f"collect_list(if(is_end, {offset}, NULL))",
    )
    histograms = offsets_by_tile.select(
        *SAMPLE_KEY,
        count_pair_distances("starts", "ends", min_distance, max_distance).alias("n"),
    )
    distance_counts = histograms.selectExpr(*SAMPLE_KEY, "posexplode(n) AS (step, n)")
    totals = aggregate(
        assign(distance_counts, fragment_length=f"step + {min_distance}"),
        [*SAMPLE_KEY, "fragment_length"],
        n_pairs="sum(n)",
    )
    is_mode = f"row_number() {over(SAMPLE_KEY, 'n_pairs DESC, fragment_length')} = 1"
    return assign(totals, is_estimate=f"{is_mode} AND n_pairs > 0")

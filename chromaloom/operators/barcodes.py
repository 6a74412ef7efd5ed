"""Count spike-in nucleosome DNA barcodes in raw reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chromaloom.schemas import SAMPLE_KEY, UNIT_KEY
from chromaloom.utils.sizing import (
    broadcast_if_small,
    cross_join_options,
    collect_metadata_rows,
)
from chromaloom.utils.sql import aggregate, assign, over, quoted


def find_barcode_hits(
    read_pairs: DataFrame, panel: DataFrame, ignore_case: bool
) -> DataFrame:
    """Return one row per exact, forward-strand barcode match in each mate.

    `is_first` marks the leftmost hit of each barcode in its mate. The whole panel is searched in
    one stateless pass, so streaming input is supported. Reads are probed with k-mers half as long
    as the shortest barcode, spaced so that exactly one starts in the first half of any occurrence.
    The full comparison runs only when a probe matches a barcode k-mer.
    """
    min_length = (
        panel.coalesce(1).selectExpr("coalesce(min(length(barcode_seq)), 1)").first()[0]
    )
    kmer_size = (min_length + 1) // 2
    stride = min_length - kmer_size + 1
    panel_kmers = assign(
        panel.selectExpr(
            "barcode_seq", "target_mark", f"explode(sequence(0, {stride - 1})) AS inset"
        ),
        probe=f"binary(substr(barcode_seq, inset + 1, {kmer_size}))",
    )
    # Cast to binary so that substr can seek to an offset without scanning from the start of the read.
    mate_exprs = (
        f"binary(upper({seq}))" if ignore_case else f"binary({seq})"
        for seq in ("seq1", "seq2")
    )
    probes = read_pairs.selectExpr(
        *UNIT_KEY, f"stack(2, {', '.join(mate_exprs)}) AS bases"
    ).selectExpr("*", f"explode(sequence(1, length(bases) + 1, {stride})) AS at")
    candidates = assign(probes, probe=f"substr(bases, at, {kmer_size})").join(
        broadcast_if_small(panel_kmers), "probe"
    )
    hits = candidates.filter(
        "at > inset AND substr(bases, at - inset, length(barcode_seq)) = binary(barcode_seq)"
    )
    prefix_expr = "string(substr(bases, 1, at - inset + length(barcode_seq) - 2))"
    return hits.selectExpr(
        *UNIT_KEY,
        "barcode_seq",
        "target_mark",
        f"NOT contains({prefix_expr}, barcode_seq) AS is_first",
    )


def count_reads(
    read_pairs: DataFrame, panel: DataFrame, samples: DataFrame
) -> DataFrame:
    """Count the mates containing each barcode per sample (case-sensitive), including zero counts."""
    keys = [*SAMPLE_KEY, "barcode_seq"]
    counts = aggregate(
        find_barcode_hits(read_pairs, panel, False), keys, n_reads="count_if(is_first)"
    )
    zero_filled = (
        cross_join_options(samples, panel)
        .join(counts, keys, "left")
        .fillna(0, ["n_reads"])
    )
    return zero_filled.select(
        *keys, "target_mark", "barcode", "sample_group", "n_reads"
    )


def count_occurrences(
    read_pairs: DataFrame, panel: DataFrame, units: DataFrame
) -> DataFrame:
    """Count case-insensitive matches per unit and barcode, including overlapping matches and zero counts."""
    keys = [*UNIT_KEY, "barcode_seq"]
    counts = aggregate(
        find_barcode_hits(read_pairs, panel, True), keys, n_hits="count(*)"
    )
    zero_filled = (
        cross_join_options(units, panel)
        .join(counts, keys, "left")
        .fillna(0, ["n_hits"])
    )
    return zero_filled.select(*keys, "target_mark", "barcode", "n_hits")


def pivot_occurrences(occurrences: DataFrame) -> DataFrame:
    """Pivot occurrence counts to one row per barcode and one `sample/unit` column per unit."""
    labelled = assign(occurrences, unit="concat(sample_name, '/', unit_name)")
    unit_labels = sorted(
        row.unit for row in collect_metadata_rows(labelled.select("unit").distinct())
    )
    return (
        labelled.groupBy("target_mark", "barcode", "barcode_seq")
        .pivot("unit", unit_labels)
        .sum("n_hits")
    )


def compute_specificity(occurrences: DataFrame) -> DataFrame:
    """Compute each histone mark's percentage of a unit's barcode hits."""
    mark_counts = aggregate(
        occurrences, [*UNIT_KEY, "target_mark"], barcode_count="sum(n_hits)"
    )
    with_totals = assign(
        mark_counts, total_count=f"sum(barcode_count) {over(UNIT_KEY)}"
    )
    return assign(
        with_totals, barcode_percent="try_divide(100D * barcode_count, total_count)"
    )


def compute_efficiency(
    occurrences: DataFrame, target_mark: str, background_mark: str
) -> DataFrame:
    """Compute each unit's enrichment of the target mark over the background nucleosomes."""

    def percent_expr(mark: str) -> str:
        return f"try_divide(100D * sum(if(target_mark = {quoted(mark)}, n_hits, 0)), sum(n_hits))"

    percentages = aggregate(
        occurrences,
        UNIT_KEY,
        target_percent=percent_expr(target_mark),
        unmodified_percent=percent_expr(background_mark),
    )
    return assign(
        percentages, efficiency="try_divide(target_percent, unmodified_percent)"
    )

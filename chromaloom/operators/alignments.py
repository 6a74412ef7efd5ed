"""Filtering, classifying and counting aligned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chromaloom.functions import sam
from chromaloom.operators.intervals import overlap_anti_join, overlap_semi_join
from chromaloom.operators.regions import prefilter_by_regions
from chromaloom.schemas import SAMPLE_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.utils.sizing import (
    broadcast_if_small,
    cross_join_options,
    create_local_df,
    collect_or_materialize,
    filter_by_values,
)
from chromaloom.utils.sql import aggregate, assign, over, union

_STAGES = ("unfiltered", "unireads", "filtered")


def quality_rule(settings: Settings) -> str:
    """Return the configured SQL quality predicate, defaulting to a minimum MAPQ and no alternative hit (XS tag)."""
    return (
        settings.quality_rule
        or f"mapq >= {settings.min_mapq} AND NOT {sam.has_tag('XS')}"
    )


UNIQUE_MAPPING_FILTER = quality_rule(DEFAULTS)


def filter_unique(
    alignments: DataFrame, predicate: str = UNIQUE_MAPPING_FILTER
) -> DataFrame:
    """Keep mapped records that satisfy the SQL `predicate`. Mates are filtered independently."""
    return alignments.filter(f"{sam.MAPPED} AND ({predicate})")


def filter_chromosomes(alignments: DataFrame, allowed_chroms: DataFrame) -> DataFrame:
    """Keep records on the chromosomes listed in `allowed_chroms`."""
    return filter_by_values(alignments, "rname", allowed_chroms.select("chrom"))


def with_span(alignments: DataFrame) -> DataFrame:
    """Add the reference interval that each mapped record spans, including deletions and skipped regions."""
    return assign(
        alignments, chrom="rname", start_pos=sam.SPAN_START, end_pos=sam.SPAN_END
    )


def filter_regions(
    alignments: DataFrame, include: DataFrame, exclude: DataFrame | None = None
) -> DataFrame:
    """Keep mapped records that overlap an `include` region and no `exclude` region, pruning the scan where possible."""
    included = overlap_semi_join(
        with_span(prefilter_by_regions(alignments, include)), include
    )
    return included if exclude is None else overlap_anti_join(included, exclude)


def with_size_class(
    alignments: DataFrame, small_threshold: int = 100, large_threshold: int = 180
) -> DataFrame:
    """Add `size_class`: 'small' below `small_threshold`, 'large' at or above `large_threshold`, else 'medium'."""
    size_class = f"""CASE
        WHEN abs(tlen) < {small_threshold} THEN 'small' WHEN abs(tlen) >= {large_threshold} THEN 'large' ELSE 'medium'
    END"""
    return assign(alignments, size_class=size_class)


def split_by_size(classified: DataFrame) -> DataFrame:
    """Emit each row with `frag_size` 'total', and again with its size class if that is 'small' or 'large'."""
    stacked = classified.selectExpr("*", "stack(2, 'total', size_class) AS frag_size")
    return stacked.filter("frag_size != 'medium'")


def explode_size_class_members(members: DataFrame) -> DataFrame:
    """Explode each row into one row per `frag_size` and contributing `size_class`."""
    return split_by_size(
        members.selectExpr(
            "*", "explode(array('small', 'medium', 'large')) AS size_class"
        )
    )


def pool_records(records: DataFrame, members: DataFrame) -> DataFrame:
    """Join records to `members` on `sample_name`, broadcasting `members` if it is small to avoid a shuffle."""
    return records.join(broadcast_if_small(members), "sample_name")


def to_typed_records(alignments: DataFrame) -> DataFrame:
    """Normalise SAM records to 0-based coordinates, with nulls for placeholders and score tags as columns."""
    return alignments.selectExpr(
        "sample_name",
        "qname",
        "flag",
        "nullif(rname, '*') AS chrom",
        f"if({sam.MAPPED}, {sam.SPAN_START}, NULL) AS start_pos",
        f"if({sam.MAPPED}, {sam.SPAN_END}, NULL) AS end_pos",
        "mapq",
        "cigar",
        "nullif(if(rnext = '=', rname, rnext), '*') AS mate_chrom",
        "nullif(pnext, 0) - 1 AS mate_start",
        "tlen",
        "seq",
        "qual",
        f"{sam.integer_tag('AS')} AS align_score",
        f"{sam.integer_tag('XS')} AS xs",
        r"concat_ws('\t', tags) AS tag_text",
    )


def summarise_extents(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, aligned bases and coordinate range of mapped records per key and chromosome."""
    aligned_bases = f"aggregate({sam.ALIGNED_BLOCKS}, 0L, (total, block) -> total + block.end_pos - block.start_pos)"
    return aggregate(
        assign(with_span(records), bases=aligned_bases),
        [*by, "chrom"],
        n_records="count(*)",
        aligned_bases="sum(bases)",
        first_start="min(start_pos)",
        last_end="max(end_pos)",
    )


def with_record_counts(df: DataFrame, records: DataFrame, count_col: str) -> DataFrame:
    """Add `count_col` with the number of `records` for each row's sample, or 0 if there are none."""
    counts = aggregate(records, SAMPLE_KEY, **{count_col: "count(*)"})
    return (
        df.join(counts, "sample_name", "left")
        .fillna(0, [count_col])
        .select(*df.columns, count_col)
    )


def mapping_stats(
    alignments: DataFrame,
    chrom_sizes: DataFrame,
    allowed_chroms: DataFrame,
    predicate: str = UNIQUE_MAPPING_FILTER,
) -> DataFrame:
    """Count mapped and unmapped records per sample, filter stage and chromosome in a single scan.

    Records with no known chromosome are counted under `*`. Zero counts are included.
    """
    unplaced = create_local_df(
        chrom_sizes.sparkSession, [("*", 2**63 - 1, 0)], chrom_sizes.schema
    )
    chromosomes = union(
        chrom_sizes.filter("chrom != '*'"), unplaced
    ).withColumnsRenamed({"chrom": "chromosome", "chrom_size": "chromosome_size"})
    flagged = assign(alignments, mapped=sam.MAPPED, passes=f"({predicate}) IS TRUE")
    counts = aggregate(
        flagged, [*SAMPLE_KEY, "rname", "mapped", "passes"], n="count(*)"
    )
    chrom_lookup = chrom_sizes.selectExpr("chrom AS rname", "chrom AS chromosome").join(
        allowed_chroms.selectExpr("chrom AS rname", "true AS kept"), "rname", "left"
    )
    last_stage_counts = collect_or_materialize(
        counts.join(broadcast_if_small(chrom_lookup), "rname", "left").selectExpr(
            *SAMPLE_KEY,
            "coalesce(chromosome, '*') AS chromosome",
            "CASE WHEN NOT passes THEN 0 WHEN mapped AND kept THEN 2 ELSE 1 END AS last_stage",
            "mapped",
            "n",
        )
    )
    grid = cross_join_options(
        last_stage_counts.select(*SAMPLE_KEY).distinct(), chromosomes
    )
    per_stage = grid.join(
        last_stage_counts, [*SAMPLE_KEY, "chromosome"], "left"
    ).selectExpr("*", f"posexplode(array{_STAGES}) AS (stage_no, stage)")
    return aggregate(
        per_stage,
        [*SAMPLE_KEY, "stage", "chromosome", "chromosome_size", "chrom_order"],
        mapped_reads="sum(if(stage_no <= last_stage AND mapped, n, 0))",
        unmapped_reads="sum(if(stage_no <= last_stage AND NOT mapped, n, 0))",
    )


def filter_funnel(
    alignments: DataFrame,
    sample_sheet: DataFrame,
    allowed_chroms: DataFrame,
    min_mapq: int = 30,
) -> DataFrame:
    """Count, per sample, the records removed by each successive filter and the records that remain."""
    steps = {
        "n_unmapped": f"NOT {sam.MAPPED}",
        "n_low_quality": f"mapq < {min_mapq}",
        "n_multimapped": sam.has_tag("XS"),
        "n_other_chrom": "kept IS NULL",
        "n_kept": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {step}" for step, condition in enumerate(steps.values())
    )
    chrom_lookup = broadcast_if_small(
        allowed_chroms.selectExpr("chrom AS rname", "true AS kept")
    )
    records = alignments.join(chrom_lookup, "rname", "left").selectExpr(
        *SAMPLE_KEY, f"CASE {when_clauses} END AS fate"
    )
    funnel = aggregate(
        union(records, sample_sheet.selectExpr(*SAMPLE_KEY, "int(NULL) AS fate")),
        SAMPLE_KEY,
        in_sheet="bool_or(fate IS NULL)",
        n_records="count(fate)",
        **{name: f"count_if(fate = {step})" for step, name in enumerate(steps)},
    )
    return assign(funnel, percent_kept="try_divide(100D * n_kept, n_records)")


def downsample_to_group_depth(
    records: DataFrame, samples: DataFrame, seed: int = 0
) -> DataFrame:
    """Downsample each sample to approximately the lowest molecule count in its group.

    Sampling uses a hash of the read name, so mates stay together and the result is deterministic
    across retries and reruns, regardless of row order.
    """
    grouped = pool_records(records, samples.filter("sample_group IS NOT NULL"))
    depths = aggregate(
        grouped, [*SAMPLE_KEY, "sample_group"], n="count(DISTINCT qname)"
    )
    fractions = depths.selectExpr(
        *SAMPLE_KEY, f"min(n) {over(['sample_group'])} / n AS share"
    )
    uniform_hash = (
        f"shiftrightunsigned(xxhash64(sample_name, qname, {seed}L), 11) / {2**53}D"
    )
    return (
        pool_records(grouped, fractions).filter(f"{uniform_hash} < share").drop("share")
    )

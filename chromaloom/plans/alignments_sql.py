"""DuckDB reference queries for the alignment jobs."""

from chromaloom.plans.shared_sql import (
    FILTERED_ALIGNMENTS,
    HAS_XS,
    KEPT_CHROM_SIZES,
    GROUP_MEMBERS,
    SPAN_END,
    UNIQUE_ALIGNMENTS,
    overlap_length_sql,
    size_classes_sql,
)

FILTER_ALIGNMENTS = f"""
SELECT sample_name, qname, flag, rname AS chrom, pos - 1 AS start_pos, {SPAN_END} AS end_pos,
       mapq, cigar, tlen
FROM {FILTERED_ALIGNMENTS}
"""

_OVERLAPS_REGION_TEMPLATE = f"""EXISTS (
    SELECT 1 FROM bed_regions bed
    WHERE region_set = '{{}}' AND bed.chrom = spans.chrom AND {overlap_length_sql("bed", "spans")} > 0)"""

FILTER_BY_REGIONS = f"""
SELECT * FROM (
    SELECT sample_name, qname, flag, rname AS chrom, pos - 1 AS start_pos, {SPAN_END} AS end_pos
    FROM {UNIQUE_ALIGNMENTS}
) spans
WHERE {_OVERLAPS_REGION_TEMPLATE.format("keep")} AND NOT {_OVERLAPS_REGION_TEMPLATE.format("exclude")}
"""

SORT_ALIGNMENTS = """
SELECT sample_name,
       row_number() OVER (
           PARTITION BY sample_name ORDER BY chrom_order NULLS LAST, rname, pos, flag & 16, qname, flag
       ) AS sort_rank,
       rname, pos, qname, flag
FROM alignments LEFT JOIN chrom_sizes ON chrom = rname
"""

_INT_TAG_TEMPLATE = "split_part(list_filter(tags, lambda tag: starts_with(tag, '{}:'))[1], ':', 3)::INTEGER"

SAM_EXPORT_INGEST = f"""
SELECT sample_name, qname, flag, nullif(rname, '*') AS chrom,
       if(flag & 4 = 0, pos - 1, NULL) AS start_pos, if(flag & 4 = 0, {SPAN_END}, NULL) AS end_pos,
       mapq, cigar, CASE rnext WHEN '=' THEN chrom WHEN '*' THEN NULL ELSE rnext END AS mate_chrom,
       if(pnext = 0, NULL, pnext - 1) AS mate_start, tlen, seq, qual,
       {_INT_TAG_TEMPLATE.format("AS")} AS align_score, {_INT_TAG_TEMPLATE.format("XS")} AS xs,
       coalesce(array_to_string(tags, chr(9)), '') AS tag_text
FROM alignments
"""

MERGE_REPLICATES = f"""
SELECT sample_group, sample_name, qname, flag, rname, pos, cigar, tlen
FROM {FILTERED_ALIGNMENTS} JOIN {GROUP_MEMBERS} USING (sample_name)
"""

SPLIT_FRAGMENT_SIZES = f"""
SELECT sample_name, frag_size, qname, flag, rname, pos, tlen FROM {size_classes_sql(FILTERED_ALIGNMENTS)}
"""

MAPPING_STATS = f"""
WITH staged AS (
    SELECT *, 'unfiltered' AS stage FROM alignments
    UNION ALL SELECT *, 'unireads' FROM alignments WHERE mapq >= 30 AND NOT {HAS_XS}
    UNION ALL SELECT *, 'filtered' FROM {FILTERED_ALIGNMENTS}
),
cells AS (
    SELECT * FROM (SELECT DISTINCT sample_name FROM alignments),
        (VALUES ('unfiltered'), ('unireads'), ('filtered')) stages(stage),
        (SELECT chrom, chrom_size FROM chrom_sizes UNION SELECT '*', 0) header(chromosome, chromosome_size)
)
SELECT sample_name, stage, chromosome, chromosome_size,
       count(*) FILTER (flag & 4 = 0) AS mapped_reads, count(*) FILTER (flag & 4 != 0) AS unmapped_reads
FROM cells LEFT JOIN (
    SELECT *, if(rname IN (SELECT chrom FROM chrom_sizes), rname, '*') AS chromosome FROM staged
) USING (sample_name, stage, chromosome)
GROUP BY ALL
"""

FILTER_FUNNEL = f"""
WITH fates AS (
    SELECT sample_name, CASE
        WHEN flag & 4 != 0 THEN 'unmapped'
        WHEN mapq < 30 THEN 'low_quality'
        WHEN {HAS_XS} THEN 'multimapped'
        WHEN rname NOT IN (SELECT chrom FROM {KEPT_CHROM_SIZES}) THEN 'other_chrom'
        ELSE 'kept'
    END AS fate FROM alignments
)
SELECT sample_name, sample_name IN (SELECT sample_name FROM sample_sheet) AS in_sheet,
       count(fate) AS n_records,
       count(*) FILTER (fate = 'unmapped') AS n_unmapped,
       count(*) FILTER (fate = 'low_quality') AS n_low_quality,
       count(*) FILTER (fate = 'multimapped') AS n_multimapped,
       count(*) FILTER (fate = 'other_chrom') AS n_other_chrom,
       count(*) FILTER (fate = 'kept') AS n_kept,
       100 * n_kept / nullif(n_records, 0) AS percent_kept
FROM (SELECT sample_name FROM alignments UNION SELECT sample_name FROM sample_sheet)
LEFT JOIN fates USING (sample_name)
GROUP BY sample_name
"""

_WINDOW_KEYS = "sample_name, chrom, window_start"

_EM_ITERATION_CTES = "".join(f"""weights_{step + 1} AS (
        SELECT {_WINDOW_KEYS}, qname, k, mass / sum(mass) OVER (PARTITION BY sample_name, qname) AS weight
        FROM (SELECT *, sum(weight) OVER (PARTITION BY {_WINDOW_KEYS}) AS mass FROM weights_{step})
    ),""" for step in range(10))

REASSIGN_MULTIREADS = f"""
WITH weights_0 AS (
    SELECT *, count(*) OVER (PARTITION BY sample_name, qname) AS k, 1 / k AS weight
    FROM (
        SELECT DISTINCT sample_name, qname, rname AS chrom, (pos - 1) // 1000 * 1000 AS window_start
        FROM alignments WHERE flag & (4 + 128) = 0
    )
),
{_EM_ITERATION_CTES}
masses AS (
    SELECT {_WINDOW_KEYS}, count(*) FILTER (k = 1) AS n_single, sum(weight) AS mass FROM weights_10 GROUP BY ALL
)
SELECT * FROM masses
"""

EXPORT_MERGED_BAM = f"""
SELECT sample_group, chrom, count(pos) AS n_records,
       coalesce(sum(list_sum(regexp_extract_all(cigar, '([0-9]+)[M=X]', 1)::BIGINT[])), 0)::BIGINT AS aligned_bases,
       min(pos - 1) AS first_start, max({SPAN_END}) AS last_end
FROM (SELECT DISTINCT sample_group, chrom FROM {GROUP_MEMBERS}, chrom_sizes)
LEFT JOIN (SELECT *, rname AS chrom FROM ({MERGE_REPLICATES})) USING (sample_group, chrom)
GROUP BY ALL
"""

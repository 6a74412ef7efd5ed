"""DuckDB reference queries for the end-to-end experiment jobs."""

from chromaloom.plans import coverage_sql, peak_calling_sql
from chromaloom.plans.alignments_sql import MERGE_REPLICATES, SPLIT_FRAGMENT_SIZES
from chromaloom.plans.fragments_sql import EXTRACT_FRAGMENTS
from chromaloom.plans.genome_sql import CONTIGS
from chromaloom.plans.mapping_sql import ALIGNED_RECORDS
from chromaloom.plans.reads_sql import TRIM_ADAPTERS
from chromaloom.plans.shared_sql import (
    GROUP_MEMBERS,
    PAIRED_FRAGMENTS,
    UNITS,
    first_sheet_rows_sql,
    overlap_length_sql,
    regions,
)


def _reproducible_peaks_sql(
    peak_type: str, pooled_sql: str, replicates_sql: str, summit_offset_expr: str
) -> str:
    return f"""
        SELECT sample_group, '{peak_type}' AS peak_type, chrom, start_pos, end_pos,
               {summit_offset_expr} AS summit_offset, peak_name, score, signal_value, p_score, q_score
        FROM (
            SELECT p.* FROM ({pooled_sql}) p JOIN {GROUP_MEMBERS} m USING (sample_group)
            JOIN ({replicates_sql}) r ON r.sample_name = m.sample_name AND r.chrom = p.chrom
            WHERE {overlap_length_sql("p", "r")} >= 10 GROUP BY ALL HAVING count(DISTINCT r.sample_name) >= 2
        )"""


CALL_REPRODUCIBLE_PEAKS = " UNION ALL ".join(
    [
        _reproducible_peaks_sql(
            "narrow",
            peak_calling_sql.CALL_POOLED_NARROW_PEAKS,
            peak_calling_sql.CALL_NARROW_PEAKS,
            "summit_offset",
        ),
        _reproducible_peaks_sql(
            "broad",
            peak_calling_sql.CALL_POOLED_BROAD_PEAKS,
            peak_calling_sql.CALL_BROAD_PEAKS,
            "NULL",
        ),
    ]
)

_HAS_CONTROL = "call_peaks AND input_sample IS NOT NULL"
_CALLS_NARROW_PEAKS = "call_peaks AND peak_type = 'narrow'"
_CALLS_BROAD_PEAKS = "call_peaks AND peak_type = 'broad'"

# Job name -> (key column, sample sheet filter, result query).
_JOBS = {
    "sample_coverage": ("sample_name", "true", coverage_sql.SAMPLE_COVERAGE),
    "group_coverage": ("sample_group", "true", coverage_sql.GROUP_COVERAGE),
    "sample_log2_ratio": ("sample_name", _HAS_CONTROL, coverage_sql.SAMPLE_LOG2_RATIO),
    "group_log2_ratio": ("sample_group", _HAS_CONTROL, coverage_sql.GROUP_LOG2_RATIO),
    "call_peak_summits": (
        "sample_name",
        _CALLS_NARROW_PEAKS,
        peak_calling_sql.CALL_PEAK_SUMMITS,
    ),
    "call_pooled_narrow_peaks": (
        "sample_group",
        _CALLS_NARROW_PEAKS,
        peak_calling_sql.CALL_POOLED_NARROW_PEAKS,
    ),
    "call_broad_peaks": (
        "sample_name",
        _CALLS_BROAD_PEAKS,
        peak_calling_sql.CALL_BROAD_PEAKS,
    ),
    "call_pooled_broad_peaks": (
        "sample_group",
        _CALLS_BROAD_PEAKS,
        peak_calling_sql.CALL_POOLED_BROAD_PEAKS,
    ),
    "call_reproducible_peaks": (
        "sample_group",
        f"{_CALLS_NARROW_PEAKS} OR {_CALLS_BROAD_PEAKS}",
        CALL_REPRODUCIBLE_PEAKS,
    ),
}

RUN_EXPERIMENT_FROM_ALIGNMENTS = " UNION ALL ".join(
    f"""
    SELECT '{job}' AS job, name AS output_name, coalesce(n, 0) AS n_rows
    FROM (SELECT name FROM {first_sheet_rows_sql(key_col)} WHERE {condition})
    LEFT JOIN (SELECT {key_col} AS name, count(*) AS n FROM ({query}) GROUP BY ALL) USING (name)"""
    for job, (key_col, condition, query) in _JOBS.items()
)

_FROM_READS_CTE = f"""
WITH alignments AS MATERIALIZED (
    SELECT *, read_index::VARCHAR AS qname, if(xs IS NULL, [], ['XS:i:' || xs]) AS tags
    FROM ({ALIGNED_RECORDS}) JOIN {UNITS} USING (sample_name, unit_name)
),
chrom_sizes AS MATERIALIZED (SELECT chrom, chrom_order, length(bases) AS chrom_size FROM {CONTIGS})
"""

RUN_EXPERIMENT_FROM_READS = (
    f"{_FROM_READS_CTE} SELECT * FROM ({RUN_EXPERIMENT_FROM_ALIGNMENTS})"
)

READS_TO_COVERAGE = f"{_FROM_READS_CTE} SELECT * FROM ({coverage_sql.SAMPLE_COVERAGE})"

EXPERIMENT_SUMMARY = f"""{_FROM_READS_CTE},
peaks AS MATERIALIZED (
    SELECT sample_name, chrom, start_pos, end_pos FROM ({peak_calling_sql.CALL_PEAK_SUMMITS})
    UNION SELECT sample_name, chrom, start_pos, end_pos FROM ({peak_calling_sql.CALL_BROAD_PEAKS})
),
pairs AS (
    SELECT sample_name, rname, xs, insert_length
    FROM (SELECT DISTINCT * FROM ({TRIM_ADAPTERS})) JOIN alignments USING (sample_name, unit_name, read_index)
    WHERE mate = 1 AND hit_rank = 1
),
in_peaks AS (
    SELECT f.sample_name FROM {PAIRED_FRAGMENTS} f
    SEMI JOIN peaks p ON p.sample_name = f.sample_name AND p.chrom = f.chrom AND {overlap_length_sql("p", "f")} > 0
)
SELECT name AS sample_name, count(rname) AS n_pairs, count(insert_length) AS n_trimmed,
       count(*) FILTER (rname = '*') AS n_unaligned, count(*) FILTER (rname != '*' AND xs IS NULL) AS n_unique,
       count(xs) AS n_multiple, count(*) FILTER (xs IS NULL AND contains(rname, 'spikeIn_')) AS n_spikein,
       count(*) FILTER (xs IS NULL AND rname IN (SELECT chrom FROM keep_chroms)) AS n_kept,
       100 * (n_unique + n_multiple) / nullif(n_pairs, 0) AS percent_aligned,
       if(peak_type IS NULL, NULL, (SELECT count(*) FROM peaks p WHERE p.sample_name = name)) AS n_peaks,
       if(peak_type IS NULL, NULL, (SELECT count(*) FROM in_peaks f WHERE f.sample_name = name)) AS n_in_peaks
FROM (SELECT name, if(call_peaks, peak_type, NULL) AS peak_type FROM {first_sheet_rows_sql("sample_name")})
LEFT JOIN pairs ON pairs.sample_name = name
GROUP BY name, peak_type
"""

ALIGNMENTS_TO_COUNT_MATRIX = f"""
WITH consensus AS MATERIALIZED (
    SELECT peak_type, chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos,
           count(DISTINCT sample_group) AS n_groups
    FROM {regions(f"({CALL_REPRODUCIBLE_PEAKS})", "peak_type")} GROUP BY peak_type, chrom, region_no
),
listed AS MATERIALIZED (SELECT * FROM ({EXTRACT_FRAGMENTS}) SEMI JOIN sample_sheet USING (sample_name)),
grid AS (SELECT * FROM consensus, (SELECT sample_name, count(*) AS total FROM listed GROUP BY ALL))
SELECT c.* EXCLUDE (total), count(qname) AS n_fragments, 1e6 * count(qname) / max(total) AS per_million
FROM grid c LEFT JOIN listed f ON f.sample_name = c.sample_name AND f.chrom = c.chrom
    AND f.start_pos < c.end_pos AND c.start_pos < f.end_pos
GROUP BY ALL
"""

# One entry per output file type: (file kind, select list for level/name/size class/score, source query).
_FILE_ROWS = (
    ("alignments", "'individual', sample_name, frag_size, 0", SPLIT_FRAGMENT_SIZES),
    ("alignments", "'merged', sample_group, 'total', 0", MERGE_REPLICATES),
    (
        "coverage",
        "'individual', sample_name, frag_size, score",
        coverage_sql.SIZE_CLASS_COVERAGE,
    ),
    (
        "coverage",
        "'merged', sample_group, frag_size, score",
        coverage_sql.GROUP_SIZE_CLASS_COVERAGE,
    ),
    (
        "zscore",
        "track_level, track_name, frag_size, score",
        coverage_sql.ZSCORE_COVERAGE,
    ),
    (
        "spikein",
        "track_level, track_name, frag_size, score",
        coverage_sql.SPIKEIN_NORMALIZED_COVERAGE,
    ),
)

DELIVER_RESULTS_FOLDER = f"""
WITH contents(file_kind, track_level, track_name, frag_size, score) AS (
    {" UNION ALL ".join(f"SELECT '{file_kind}', {columns} FROM ({query})" for file_kind, columns, query in _FILE_ROWS)}
),
wanted AS (
    SELECT * FROM unnest(['alignments', 'coverage', 'zscore', 'spikein']) kinds(file_kind), (
        SELECT 'individual', sample_name FROM sample_sheet UNION SELECT 'merged', sample_group FROM {GROUP_MEMBERS}
    ) names(track_level, track_name), unnest(['total', 'small', 'large']) classes(frag_size)
    WHERE file_kind != 'alignments' OR track_level = 'individual' OR frag_size = 'total'
)
SELECT wanted.*, count(score) AS n_rows,
       min(if(file_kind = 'alignments', NULL, score))::FLOAT::DOUBLE AS min_score,
       max(if(file_kind = 'alignments', NULL, score))::FLOAT::DOUBLE AS max_score
FROM wanted LEFT JOIN contents USING (file_kind, track_level, track_name, frag_size) GROUP BY ALL
"""

"""DuckDB SQL reference queries for the coverage jobs."""

from chromaloom.plans import calibration_sql
from chromaloom.plans.design_sql import CONTROL_GROUPS, RESOLVE_CONTROLS
from chromaloom.plans.shared_sql import (
    FILTERED_ALIGNMENTS,
    KEPT_CHROM_SIZES,
    GROUP_MEMBERS,
    bin_counts_sql,
    first_sheet_rows_sql,
    runs,
    size_classes_sql,
)

_POOLED_RECORDS = (
    f"(SELECT * FROM {FILTERED_ALIGNMENTS} JOIN {GROUP_MEMBERS} USING (sample_name))"
)


def _coverage_sql(records: str, keys: str, bin_size: int = 10) -> str:
    return runs(bin_counts_sql(records, keys, bin_size), keys, "score")


def _log2_ratio_sql(
    records: str, key: str, control_pairs: str, control_col: str
) -> str:
    return f"""
        WITH binned AS MATERIALIZED (
            SELECT * FROM {bin_counts_sql(records, key, 10)}
            JOIN (SELECT {key}, count(*) AS total FROM {records} GROUP BY ALL) USING ({key})
        ),
        cells AS (
            SELECT t.{key}, {control_col}, t.chrom, t.start_pos, t.end_pos, round(log2(
                (t.score * least(t.total, c.total) / t.total + 1)
                / (c.score * least(t.total, c.total) / c.total + 1)), 6) + 0.0 AS score
            FROM {control_pairs} pairs JOIN binned t ON t.{key} = pairs.name
            JOIN binned c ON c.{key} = {control_col} AND c.chrom = t.chrom AND c.start_pos = t.start_pos
        )
        {runs("cells", f"{key}, {control_col}", "score")}"""


def _calibrated_coverage_sql(sample_factors: str, group_factors: str) -> str:
    return f"""
        SELECT tracks.* REPLACE (score * factor AS score)
        FROM ({ZSCORE_COVERAGE}) tracks JOIN (
            SELECT 'individual', sample_name, norm_scaling_factor FROM ({sample_factors})
            UNION ALL SELECT 'merged', sample_group, norm_scaling_factor FROM ({group_factors})
        ) factors(track_level, track_name, factor) USING (track_level, track_name)
        WHERE factor IS NOT NULL"""


SAMPLE_COVERAGE = _coverage_sql(FILTERED_ALIGNMENTS, "sample_name")

GROUP_COVERAGE = _coverage_sql(_POOLED_RECORDS, "sample_group")

SIZE_CLASS_COVERAGE = _coverage_sql(
    size_classes_sql(FILTERED_ALIGNMENTS), "sample_name, frag_size"
)

GROUP_SIZE_CLASS_COVERAGE = _coverage_sql(
    size_classes_sql(_POOLED_RECORDS), "sample_group, frag_size"
)

SAMPLE_BASE_DEPTH = f"SELECT * RENAME (score AS read_depth) FROM ({_coverage_sql(FILTERED_ALIGNMENTS, 'sample_name', 1)})"

GROUP_BASE_DEPTH = f"SELECT * RENAME (score AS read_depth) FROM ({_coverage_sql(_POOLED_RECORDS, 'sample_group', 1)})"

CONTROL_DEPTH_FACTORS = f"""
SELECT if(comparison = 'sample', 'individual', 'merged') AS level, output_name AS name,
       sum(if(sample_role = 'treatment', n_records, 0))::BIGINT AS treatment_records,
       sum(if(sample_role = 'control', n_records, 0))::BIGINT AS control_records,
       nullif(least(treatment_records, control_records), 0) / treatment_records AS treatment_factor,
       nullif(least(treatment_records, control_records), 0) / control_records AS control_factor
FROM ({RESOLVE_CONTROLS}) WHERE comparison != 'pooled_peaks' GROUP BY comparison, output_name
"""

_SAMPLE_CONTROLS = f"""(
    SELECT name, input_sample AS control_name FROM {first_sheet_rows_sql("sample_name")} WHERE call_peaks
)"""

SAMPLE_LOG2_RATIO = _log2_ratio_sql(
    FILTERED_ALIGNMENTS, "sample_name", _SAMPLE_CONTROLS, "control_name"
)

GROUP_LOG2_RATIO = _log2_ratio_sql(
    _POOLED_RECORDS, "sample_group", CONTROL_GROUPS, "control_group"
)

_TRACK_KEYS = "track_level, track_name, frag_size"

_SAMPLE_AND_GROUP_RECORDS = f"""(
    SELECT 'individual' AS track_level, sample_name AS track_name, rname, pos, cigar, tlen FROM {FILTERED_ALIGNMENTS}
    UNION ALL SELECT 'merged', sample_group, rname, pos, cigar, tlen FROM {_POOLED_RECORDS}
)"""

ZSCORE_COVERAGE = f"""
WITH cells AS MATERIALIZED {bin_counts_sql(size_classes_sql(_SAMPLE_AND_GROUP_RECORDS), _TRACK_KEYS, 10, KEPT_CHROM_SIZES)},
moments AS (SELECT {_TRACK_KEYS}, avg(score) AS mean, stddev_samp(score) AS sd FROM cells GROUP BY ALL)
SELECT {_TRACK_KEYS}, chrom, start_pos, end_pos, (score - mean) / nullif(sd, 0) AS score
FROM ({runs("cells", _TRACK_KEYS, "score")}) JOIN moments USING ({_TRACK_KEYS})
"""

SPIKEIN_NORMALIZED_COVERAGE = _calibrated_coverage_sql(
    calibration_sql.SPIKEIN_FACTORS, calibration_sql.SPIKEIN_FACTORS_MERGED
)

BARCODE_NORMALIZED_COVERAGE = _calibrated_coverage_sql(
    calibration_sql.BARCODE_FACTORS, calibration_sql.BARCODE_FACTORS_MERGED
)

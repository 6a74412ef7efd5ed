"""DuckDB SQL reference queries for the sample sheet jobs."""

from chromaloom.plans.shared_sql import (
    FILTERED_ALIGNMENTS,
    GROUP_MEMBERS,
    first_sheet_rows_sql,
)


def _conflicting_row_sql(key: str, compare_cols: str) -> str:
    condition = " OR ".join(
        f"other.{column} IS DISTINCT FROM own.{column}"
        for column in compare_cols.split(", ")
    )
    return f"EXISTS (SELECT 1 FROM sample_sheet other WHERE other.{key} = own.{key} AND ({condition}))"


_VALIDATION_RULES = {
    "duplicate_unit": """EXISTS (
        SELECT 1 FROM sample_sheet other WHERE other.sample_name = own.sample_name
        AND other.unit_name = own.unit_name AND other.sheet_row < own.sheet_row)""",
    "no_reads": "fq1 IS NULL AND sra IS NULL",
    "missing_fq2": "read_format = 'PE' AND fq1 IS NOT NULL AND fq2 IS NULL",
    "bad_read_format": "read_format IS NULL OR read_format NOT IN ('PE', 'SE')",
    "missing_call_peaks": "call_peaks IS NULL",
    "bad_peak_type": "call_peaks AND (peak_type IS NULL OR peak_type NOT IN ('narrow', 'broad'))",
    "missing_group": "sample_group IS NULL",
    "unknown_control": "input_sample NOT IN (SELECT sample_name FROM sample_sheet)",
    "units_disagree": _conflicting_row_sql(
        "sample_name", "read_format, call_peaks, input_sample, peak_type, sample_group"
    ),
    "group_disagrees": _conflicting_row_sql(
        "sample_group", "read_format, call_peaks, peak_type"
    ),
}

VALIDATE_SAMPLE_SHEET = " UNION ALL ".join(
    f"SELECT sheet_row, '{rule_name}' AS problem, sample_name, unit_name FROM sample_sheet own WHERE {condition}"
    for rule_name, condition in _VALIDATION_RULES.items()
)

RESOLVE_READ_FILES = """
WITH units AS (
    SELECT *, read_format IS NOT DISTINCT FROM 'SE' AS single FROM sample_sheet
    QUALIFY row_number() OVER (PARTITION BY sample_name, unit_name ORDER BY sheet_row) = 1
),
files AS (
    SELECT sample_name, unit_name, 1 AS mate, 'local' AS origin, fq1 AS file_path
    FROM units WHERE fq1 IS NOT NULL
    UNION ALL
    SELECT sample_name, unit_name, 2, 'local', fq2
    FROM units WHERE fq1 IS NOT NULL AND fq2 IS NOT NULL AND NOT single
    UNION ALL
    SELECT sample_name, unit_name, 1, 'sra', 'data/sra/se/' || sra || '.fastq.gz'
    FROM units WHERE fq1 IS NULL AND sra IS NOT NULL AND single
    UNION ALL
    SELECT sample_name, unit_name, mate, 'sra', 'data/sra/pe/' || sra || '_' || mate || '.fastq.gz'
    FROM units, (VALUES (1), (2)) mates(mate) WHERE fq1 IS NULL AND sra IS NOT NULL AND NOT single
)
SELECT files.*, (
    SELECT count(*) FROM read_pairs pairs
    WHERE pairs.sample_name = files.sample_name AND pairs.unit_name = files.unit_name
      AND if(mate = 1, seq1, seq2) IS NOT NULL
) AS n_records
FROM files
"""

CONTROL_GROUPS = f"""(
    SELECT own.name, control.sample_group AS control_group
    FROM {first_sheet_rows_sql("sample_group")} own
    JOIN {first_sheet_rows_sql("sample_name")} control ON control.name = own.input_sample
    WHERE own.call_peaks AND control.sample_group IS NOT NULL
)"""

ROLES = f"""(
    WITH peak_samples AS (SELECT * FROM {first_sheet_rows_sql("sample_name")} WHERE call_peaks),
    group_rows AS (
        SELECT * FROM sample_sheet
        WHERE sample_group IN (SELECT name FROM {first_sheet_rows_sql("sample_group")} WHERE call_peaks)
    )
    SELECT * FROM (
        SELECT 'sample' AS comparison, name AS output_name, 'treatment' AS sample_role,
               name AS sample_name FROM peak_samples
        UNION SELECT 'sample', name, 'control', input_sample FROM peak_samples
        UNION SELECT 'pooled_peaks', sample_group, 'treatment', sample_name FROM group_rows
        UNION SELECT 'pooled_peaks', sample_group, 'control', input_sample FROM group_rows
        UNION SELECT 'group_ratio', sample_group, 'treatment', sample_name FROM group_rows
        UNION SELECT 'group_ratio', name, 'control', sample_name
              FROM {CONTROL_GROUPS} JOIN {GROUP_MEMBERS} ON sample_group = control_group
    ) WHERE sample_name IS NOT NULL
)"""

RESOLVE_CONTROLS = f"""
SELECT comparison, output_name, sample_role, sample_name, count(qname) AS n_records
FROM {ROLES} LEFT JOIN {FILTERED_ALIGNMENTS} USING (sample_name) GROUP BY ALL
"""

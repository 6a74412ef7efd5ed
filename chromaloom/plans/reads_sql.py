"""DuckDB reference queries for the raw read jobs."""

from chromaloom.plans.shared_sql import UNITS

VALIDATE_READ_PAIRS = f"""
SELECT sample_name, unit_name,
       CASE
           WHEN listed IS NULL THEN 'unlisted_unit'
           WHEN seq2 IS NULL OR qual2 IS NULL THEN 'missing_mate'
           WHEN seq1 = '' OR seq2 = '' THEN 'empty_read'
           WHEN length(seq1) != length(qual1) OR length(seq2) != length(qual2) THEN 'length_mismatch'
           WHEN NOT regexp_full_match(seq1 || seq2, '[ACGTNacgtn]*') THEN 'bad_base'
           WHEN NOT regexp_full_match(qual1 || qual2, '[!-J]*') THEN 'bad_quality'
           ELSE 'ok'
       END AS verdict,
       count(*) AS n_rows, count(DISTINCT read_index) AS n_pairs
FROM read_pairs LEFT JOIN (SELECT *, true AS listed FROM {UNITS}) USING (sample_name, unit_name)
GROUP BY ALL
"""

MERGE_LANES = f"""
SELECT sample_name,
       row_number() OVER (PARTITION BY sample_name ORDER BY unit_name, read_index) - 1 AS merged_index,
       unit_name, qname, seq1, qual1, seq2, qual2
FROM read_pairs JOIN {UNITS} USING (sample_name, unit_name)
"""

TRIM_ADAPTERS = """
WITH overlaps_tried AS (
    SELECT seq1, seq2, n, upper(left(seq1, n)) AS one,
           reverse(translate(upper(left(seq2, n)), 'ACGT', 'TGCA')) AS two
    FROM (
        SELECT *, unnest(range(20, least(length(seq1), length(seq2)) + 1)) AS n
        FROM (SELECT DISTINCT seq1, seq2 FROM read_pairs WHERE seq2 IS NOT NULL)
    )
),
compared AS (
    SELECT *, list_filter(
        range(1, n + 1), lambda i: contains('ACGT', one[i]) AND contains('ACGT', two[i])) AS known
    FROM overlaps_tried
),
inserts AS (
    SELECT seq1, seq2, n::INTEGER AS insert_length
    FROM (SELECT *, len(list_filter(known, lambda i: one[i] != two[i])) AS wrong FROM compared)
    WHERE len(known) >= 20 AND 10 * wrong <= len(known)
    QUALIFY row_number() OVER (PARTITION BY seq1, seq2 ORDER BY wrong / len(known), n DESC) = 1
)
SELECT sample_name, unit_name, read_index, qname,
       left(seq1, coalesce(insert_length, length(seq1))) AS seq1,
       left(qual1, coalesce(insert_length, length(qual1))) AS qual1,
       left(seq2, coalesce(insert_length, length(seq2))) AS seq2,
       left(qual2, coalesce(insert_length, length(qual2))) AS qual2,
       insert_length
FROM read_pairs LEFT JOIN inserts USING (seq1, seq2)
"""

FASTQ_EXPORT_INGEST = """
SELECT sample_name, unit_name,
       row_number() OVER (PARTITION BY sample_name, unit_name ORDER BY read_index) - 1 AS record_no,
       qname, seq1, qual1, seq2, qual2
FROM read_pairs
WHERE seq1 != '' AND seq2 != '' AND length(seq1) = length(qual1) AND length(seq2) = length(qual2)
"""

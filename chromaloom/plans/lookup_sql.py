"""DuckDB reference query for the region lookup job."""

from chromaloom.plans.shared_sql import (
    FILTERED_ALIGNMENTS,
    SPAN_END,
    overlap_length_sql,
)

LOOK_UP_REGIONS = f"""
WITH records AS MATERIALIZED (
    SELECT sample_name, rname AS chrom, pos - 1 AS start_pos, {SPAN_END} AS end_pos, row_number() OVER () AS record_no,
           regexp_extract_all(cigar, '[0-9]+[MDN=X]') AS ops
    FROM {FILTERED_ALIGNMENTS}
),
regions AS MATERIALIZED (SELECT *, row_number() OVER () AS region_no FROM (SELECT DISTINCT * FROM bed_regions)),
operations AS (
    SELECT *, op[:-2]::BIGINT AS bases,
           (start_pos + sum(op[:-2]::BIGINT) OVER (PARTITION BY record_no ORDER BY nth))::BIGINT AS reached
    FROM (SELECT *, unnest(ops) AS op, generate_subscripts(ops, 1) AS nth FROM records)
),
depths AS (
    SELECT sample_name, chrom, base, count(*) AS depth
    FROM (SELECT *, unnest(range(reached - bases, reached)) AS base FROM operations WHERE op[-1] IN ('M', '=', 'X'))
    GROUP BY ALL
),
touching AS (
    SELECT region_no, sample_name, count(*) AS n FROM regions JOIN records USING (chrom)
    WHERE {overlap_length_sql("regions", "records")} > 0 GROUP BY ALL
),
covering AS (
    SELECT region_no, sample_name, sum(depth)::BIGINT AS total, count(*) AS covered, max(depth) AS deepest
    FROM regions JOIN depths USING (chrom) WHERE base >= start_pos AND base < end_pos GROUP BY ALL
)
SELECT region_set, chrom, start_pos, end_pos, sample_name, coalesce(n, 0) AS n_records,
       coalesce(total, 0) AS aligned_bases, coalesce(covered, 0) AS covered_bases, coalesce(deepest, 0) AS max_depth
FROM (SELECT * FROM regions, (SELECT DISTINCT sample_name FROM records))
LEFT JOIN touching USING (region_no, sample_name) LEFT JOIN covering USING (region_no, sample_name)
"""

"""DuckDB reference queries for the peak set jobs that have exact results."""

from chromaloom.plans.shared_sql import (
    POOLED_PEAKS,
    REPLICATE_PEAKS,
    overlap_length_sql,
    regions,
    runs,
)

_PEAK_GROUP_KEY = "sample_group, peak_type"


def _overlap_condition(left: str, right: str, min_overlap: int | str) -> str:
    key_condition = " AND ".join(
        f"{left}.{key} = {right}.{key}"
        for key in ("sample_group", "peak_type", "chrom")
    )
    return f"{key_condition} AND {overlap_length_sql(left, right)} >= {min_overlap}"


def _supporting_replicate_count_sql(peak_alias: str, min_overlap: int | str) -> str:
    return f"(SELECT count(DISTINCT r.sample_name) FROM {REPLICATE_PEAKS} r WHERE {_overlap_condition(peak_alias, 'r', min_overlap)})"


FILTER_PEAKS_BY_REPLICATES = f"""
WITH passed AS (SELECT * FROM {POOLED_PEAKS} p WHERE {_supporting_replicate_count_sql("p", 10)} >= 2)
SELECT * EXCLUDE (sample_name) REPLACE ('.' AS strand) FROM {POOLED_PEAKS} p
WHERE EXISTS (SELECT 1 FROM passed WHERE {_overlap_condition("p", "passed", 1)})
"""

PEAK_EXPORT_INGEST = """
SELECT *, start_pos + summit_offset AS summit_pos
FROM (
    SELECT * REPLACE (
        nullif(p_score, -1) AS p_score,
        nullif(q_score, -1) AS q_score,
        if(peak_type = 'narrow', nullif(summit_offset, -1), NULL) AS summit_offset)
    FROM peak_calls WHERE peak_type IN ('narrow', 'broad')
)
"""

_PRIORITY_MASTER_CTES = f"""
sets AS MATERIALIZED (
    SELECT *, if(sample_name IS NULL, 0, row_number() OVER (
        PARTITION BY {_PEAK_GROUP_KEY} ORDER BY sample_name NULLS LAST))::INTEGER AS set_index
    FROM (SELECT DISTINCT {_PEAK_GROUP_KEY}, sample_name FROM peak_calls)
    QUALIFY count(*) OVER (PARTITION BY {_PEAK_GROUP_KEY}) > 1
),
indexed AS MATERIALIZED (
    SELECT {_PEAK_GROUP_KEY}, set_index, chrom, start_pos, end_pos FROM peak_calls JOIN sets USING ({_PEAK_GROUP_KEY})
    WHERE peak_calls.sample_name IS NOT DISTINCT FROM sets.sample_name
),
growing AS (
    SELECT {_PEAK_GROUP_KEY}, -1 AS done, []::STRUCT(set_index INTEGER, chrom VARCHAR, start_pos BIGINT,
                                            end_pos BIGINT)[] AS kept
    FROM (SELECT DISTINCT {_PEAK_GROUP_KEY} FROM sets)
    UNION ALL
    SELECT g.sample_group, g.peak_type, done + 1, list_concat(kept, list_filter(offered, lambda p: len(
        list_filter(kept, lambda k: k.chrom = p.chrom AND {overlap_length_sql("k", "p")} >= 10)) = 0))
    FROM growing g LEFT JOIN (
        SELECT {_PEAK_GROUP_KEY}, set_index, list(struct_pack(set_index, chrom, start_pos, end_pos)) AS offered
        FROM indexed GROUP BY ALL
    ) o ON o.sample_group = g.sample_group AND o.peak_type = g.peak_type AND o.set_index = done + 1
    WHERE done < (SELECT max(set_index) FROM sets)
),
masters AS (
    SELECT {_PEAK_GROUP_KEY}, unnest(kept, recursive := true) FROM growing
    WHERE done = (SELECT max(set_index) FROM sets)
)"""

COMBINE_PEAK_SETS = f"WITH RECURSIVE {_PRIORITY_MASTER_CTES} SELECT * FROM masters"

PEAK_OVERLAP_TABLE = f"""
WITH RECURSIVE {_PRIORITY_MASTER_CTES}
SELECT * EXCLUDE (sample_name), sample_name, end_pos - start_pos AS peak_width, EXISTS (
    SELECT 1 FROM indexed WHERE indexed.set_index = cells.set_index AND {_overlap_condition("indexed", "cells", 10)}
) AS detected
FROM (
    SELECT * FROM (SELECT DISTINCT {_PEAK_GROUP_KEY}, chrom, start_pos, end_pos FROM masters)
    JOIN sets USING ({_PEAK_GROUP_KEY})
) cells
"""

MERGE_PEAK_SETS = f"""
SELECT {_PEAK_GROUP_KEY}, chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(*) AS n_peaks,
       count(DISTINCT sample_name) AS n_replicates, bool_or(sample_name IS NULL) AS in_pooled
FROM {regions("(SELECT * FROM peak_calls WHERE start_pos < end_pos)", _PEAK_GROUP_KEY)}
GROUP BY {_PEAK_GROUP_KEY}, chrom, region_no
"""

PEAK_OVERLAP_PAIRS = f"""
SELECT p.sample_group, p.peak_type, p.chrom, p.start_pos AS pooled_start, p.end_pos AS pooled_end,
       p.signal_value AS pooled_signal, r.sample_name, r.start_pos AS replicate_start,
       r.end_pos AS replicate_end, r.signal_value AS replicate_signal, {overlap_length_sql("p", "r")} AS overlap_bases
FROM {POOLED_PEAKS} p JOIN {REPLICATE_PEAKS} r ON {_overlap_condition("p", "r", 1)}
"""

REPLICATE_ONLY_PEAKS = f"""
SELECT {_PEAK_GROUP_KEY}, sample_name, chrom, start_pos, end_pos, peak_name, q_score FROM {REPLICATE_PEAKS} r
WHERE NOT EXISTS (SELECT 1 FROM {POOLED_PEAKS} p WHERE {_overlap_condition("p", "r", 10)})
"""

REPLICATE_THRESHOLD_SWEEP = f"""
WITH sites AS (
    SELECT *, unnest([1, 10, 50, 100]) AS min_overlap
    FROM (SELECT DISTINCT {_PEAK_GROUP_KEY}, chrom, start_pos, end_pos FROM {POOLED_PEAKS})
)
SELECT {_PEAK_GROUP_KEY}, min_overlap, min_replicates, count(*) AS n_pooled,
       count(*) FILTER (supporters >= min_replicates) AS n_passing
FROM (SELECT *, {_supporting_replicate_count_sql("sites", "sites.min_overlap")} AS supporters FROM sites),
     (VALUES (1), (2), (3)) thresholds(min_replicates)
GROUP BY ALL
"""

REPLICATE_PEAK_AGREEMENT = f"""
WITH bases AS MATERIALIZED (
    SELECT {_PEAK_GROUP_KEY}, covering, count(*) AS n FROM (
        SELECT {_PEAK_GROUP_KEY}, chrom, base, list_sort(list_distinct(list(sample_name))) AS covering
        FROM (SELECT *, unnest(range(start_pos, end_pos)) AS base FROM {REPLICATE_PEAKS}) GROUP BY ALL
    ) GROUP BY ALL
),
names AS (SELECT DISTINCT {_PEAK_GROUP_KEY}, sample_name FROM {REPLICATE_PEAKS})
SELECT {_PEAK_GROUP_KEY}, a.sample_name AS sample_a, b.sample_name AS sample_b,
       coalesce(sum(n) FILTER (list_has_all(covering, [a.sample_name, b.sample_name])), 0)::BIGINT
           AS shared_bases,
       coalesce(sum(n) FILTER (list_has_any(covering, [a.sample_name, b.sample_name])), 0)::BIGINT
           AS union_bases,
       shared_bases / nullif(union_bases, 0) AS jaccard
FROM names a JOIN names b USING ({_PEAK_GROUP_KEY}) LEFT JOIN bases USING ({_PEAK_GROUP_KEY})
WHERE a.sample_name < b.sample_name GROUP BY {_PEAK_GROUP_KEY}, a.sample_name, b.sample_name
"""

CROSS_GROUP_PEAK_OCCUPANCY = f"""
WITH cells AS (
    SELECT peak_type, chrom, base AS start_pos, base + 1 AS end_pos, count(DISTINCT sample_group) AS n_groups
    FROM (SELECT {_PEAK_GROUP_KEY}, chrom, unnest(range(start_pos, end_pos)) AS base FROM {POOLED_PEAKS})
    GROUP BY ALL
)
{runs("cells", "peak_type", "n_groups")}
"""

PEAK_CONFIRMATION = f"""
SELECT {_PEAK_GROUP_KEY}, sample_name, chrom, start_pos, end_pos, peak_name,
       if(count(DISTINCT sample_name) OVER (PARTITION BY {_PEAK_GROUP_KEY}) = 1, NULL, EXISTS (
           SELECT 1 FROM {REPLICATE_PEAKS} other
           WHERE other.sample_name != own.sample_name AND {_overlap_condition("own", "other", 10)}
       )) AS confirmed
FROM {REPLICATE_PEAKS} own
"""

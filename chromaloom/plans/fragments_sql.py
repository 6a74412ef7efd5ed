"""DuckDB reference queries for the exact (non-approximate) fragment jobs."""

from chromaloom.plans.shared_sql import (
    FILTERED_ALIGNMENTS,
    PAIRED_FRAGMENTS,
    SPAN_END,
    runs,
)

_SINGLE_END = (
    f"(SELECT * FROM {FILTERED_ALIGNMENTS} WHERE flag & (1 + 256 + 512 + 2048) = 0)"
)

EXTRACT_FRAGMENTS = f"""
SELECT * FROM (
    SELECT sample_name, qname, chrom, greatest(start_pos, 0) AS start_pos,
           least(end_pos, chrom_size) AS end_pos
    FROM (
        SELECT sample_name, qname, chrom, start_pos, end_pos FROM {PAIRED_FRAGMENTS}
        UNION ALL
        SELECT sample_name, qname, rname, if(flag & 16 = 0, pos - 1, {SPAN_END} - 200) AS leftmost,
               leftmost + 200
        FROM {_SINGLE_END}
    ) JOIN chrom_sizes USING (chrom)
) WHERE start_pos < end_pos
"""

FRAGMENT_PILEUP = f"""
WITH fragments AS MATERIALIZED ({EXTRACT_FRAGMENTS}),
covered AS (
    SELECT sample_name, chrom, base AS start_pos, count(*) AS n
    FROM (SELECT *, unnest(range(start_pos, end_pos)) AS base FROM fragments) GROUP BY ALL
),
cells AS (
    SELECT sample_name, chrom, start_pos, start_pos + 1 AS end_pos, coalesce(n, 0) AS pileup
    FROM (
        SELECT sample_name, chrom, unnest(range(chrom_size)) AS start_pos
        FROM (SELECT DISTINCT sample_name, chrom FROM fragments) JOIN chrom_sizes USING (chrom)
    ) LEFT JOIN covered USING (sample_name, chrom, start_pos)
)
{runs("cells", "sample_name", "pileup")}
"""

DROP_DUPLICATE_FRAGMENTS = f"""
SELECT sample_name, chrom, start_pos, end_pos, first(qname ORDER BY mapq DESC, qname) AS qname,
       count(*) AS n_copies
FROM {PAIRED_FRAGMENTS} GROUP BY sample_name, chrom, start_pos, end_pos
"""

FRAGMENT_LENGTH_HISTOGRAM = f"""
SELECT sample_name, fragment_length, count(*) AS n_fragments, cumulative_share
FROM (
    SELECT sample_name, end_pos - start_pos AS fragment_length,
           cume_dist() OVER (PARTITION BY sample_name ORDER BY end_pos - start_pos) AS cumulative_share
    FROM {PAIRED_FRAGMENTS}
) GROUP BY ALL
"""

ESTIMATE_SINGLE_END_FRAGMENT_SIZE = f"""
WITH
starts AS (SELECT DISTINCT sample_name, rname, pos - 1 AS start_pos FROM {_SINGLE_END} WHERE flag & 16 = 0),
ends AS (SELECT DISTINCT sample_name, rname, {SPAN_END} AS end_pos FROM {_SINGLE_END} WHERE flag & 16 != 0),
counts AS (
    SELECT sample_name, fragment_length::INTEGER AS fragment_length, count(rname) AS n_pairs
    FROM (SELECT DISTINCT sample_name, unnest(range(50, 501)) AS fragment_length FROM {_SINGLE_END})
    LEFT JOIN (
        SELECT *, end_pos - start_pos AS fragment_length FROM starts JOIN ends USING (sample_name, rname)
    ) USING (sample_name, fragment_length)
    GROUP BY ALL
)
SELECT *, n_pairs > 0 AND row_number() OVER (
    PARTITION BY sample_name ORDER BY n_pairs DESC, fragment_length) = 1 AS is_estimate
FROM counts
"""

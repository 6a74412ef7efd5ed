"""DuckDB reference query for z-scored track signal in reproducible peaks."""

from chromaloom.plans.peak_sets_sql import FILTER_PEAKS_BY_REPLICATES
from chromaloom.plans.shared_sql import SAMPLES, overlap_length_sql
from chromaloom.plans.tracks_sql import ZSCORE_TRACKS

REPRODUCIBLE_PEAK_SIGNAL = f"""
WITH zscores AS MATERIALIZED ({ZSCORE_TRACKS}),
sites AS (
    SELECT DISTINCT t.sample_name, frag_size, p.sample_group, peak_type, chrom, start_pos, end_pos
    FROM (SELECT DISTINCT sample_name, frag_size FROM zscores) t
    LEFT JOIN {SAMPLES} listed ON listed.sample_name = t.sample_name
    JOIN ({FILTER_PEAKS_BY_REPLICATES}) p
        ON p.sample_group = if(listed.sample_name IS NULL, t.sample_name, listed.sample_group)
)
SELECT s.*, coalesce(sum({overlap_length_sql("r", "s")}) FILTER (score IS NOT NULL), 0)::BIGINT AS covered_bases,
       sum(score * {overlap_length_sql("r", "s")}) / covered_bases AS mean_zscore, max(score) AS max_zscore
FROM sites s LEFT JOIN zscores r ON r.sample_name = s.sample_name AND r.frag_size = s.frag_size
    AND r.chrom = s.chrom AND r.start_pos < s.end_pos AND s.start_pos < r.end_pos
GROUP BY ALL
"""

"""DuckDB reference queries for the signal track jobs."""

from chromaloom.plans.calibration_sql import SPIKEIN_FACTORS, SPIKEIN_FACTORS_MERGED
from chromaloom.plans.shared_sql import (
    KEPT_CHROM_SIZES,
    POOLED_PEAKS,
    SAMPLES,
    genome_bins_sql,
    overlap_length_sql,
    runs,
)

_TRACK_KEY = "sample_name, frag_size"

ZSCORE_TRACKS = f"""
WITH remaining AS (
    SELECT *, min(end_pos - start_pos) OVER (PARTITION BY {_TRACK_KEY}) AS w
    FROM signal_tracks JOIN {KEPT_CHROM_SIZES} USING (chrom) WHERE NOT contains(chrom, 'spikeIn_')
),
cells AS MATERIALIZED (
    SELECT {_TRACK_KEY}, chrom, tile * w AS start_pos, least((tile + 1) * w, chrom_size) AS end_pos,
           arg_max(score, run_start) AS score
    FROM (
        SELECT {_TRACK_KEY}, chrom, chrom_size, w, score, start_pos AS run_start,
               unnest(range(start_pos // w, (least(end_pos, chrom_size) - 1) // w + 1)) AS tile
        FROM remaining WHERE start_pos < chrom_size
    ) GROUP BY {_TRACK_KEY}, chrom, tile, w, chrom_size
),
moments AS (
    SELECT {_TRACK_KEY}, avg(score) AS mean, if(min(score) < max(score), stddev_samp(score), NULL) AS sd
    FROM cells GROUP BY ALL
)
SELECT {_TRACK_KEY}, chrom, start_pos, end_pos, (score - mean) / sd AS score
FROM ({runs("cells", _TRACK_KEY, "score")}) JOIN moments USING ({_TRACK_KEY})
"""

SCALE_TRACKS_BY_SPIKEIN = f"""
SELECT signal_tracks.* REPLACE (score * norm_scaling_factor AS score)
FROM signal_tracks JOIN (
    SELECT sample_name, norm_scaling_factor FROM ({SPIKEIN_FACTORS})
    UNION ALL
    SELECT sample_group, norm_scaling_factor FROM ({SPIKEIN_FACTORS_MERGED})
    WHERE sample_group NOT IN (SELECT sample_name FROM sample_sheet)
) USING (sample_name)
WHERE norm_scaling_factor IS NOT NULL
"""

TRACK_EXPORT_INGEST = f"""
SELECT signal_tracks.*,
       row_number() OVER (PARTITION BY {_TRACK_KEY} ORDER BY chrom_order NULLS LAST, chrom, start_pos) AS line_no
FROM signal_tracks LEFT JOIN chrom_sizes USING (chrom)
"""

FILTER_TRACK_CHROMOSOMES = f"""
SELECT * FROM signal_tracks WHERE chrom IN (SELECT chrom FROM {KEPT_CHROM_SIZES}) AND NOT contains(chrom, 'spikeIn_')
"""

REBIN_TRACKS = f"""
SELECT {_TRACK_KEY}, b.chrom, b.start_pos, b.end_pos, arg_max(r.score, r.start_pos) AS score,
       sum({overlap_length_sql("r", "b")})::BIGINT AS covered_bases,
       sum(r.score * {overlap_length_sql("r", "b")}) / covered_bases AS mean_score
FROM signal_tracks r JOIN {genome_bins_sql("chrom_sizes", 500)} b ON r.chrom = b.chrom AND {overlap_length_sql("r", "b")} > 0
GROUP BY {_TRACK_KEY}, b.chrom, b.start_pos, b.end_pos
"""

COLLAPSE_TRACK_RUNS = runs("signal_tracks", _TRACK_KEY, "score", ", count(*) AS n_runs")

_TRACK_GROUPS = f"""(
    SELECT tracks.*, if(listed.sample_name IS NULL, tracks.sample_name, sample_group) AS sample_group
    FROM (SELECT DISTINCT {_TRACK_KEY} FROM signal_tracks) tracks
    LEFT JOIN {SAMPLES} listed ON listed.sample_name = tracks.sample_name
)"""

_TRACK_JOIN_CONDITION = (
    "r.sample_name = s.sample_name AND r.frag_size = s.frag_size AND r.chrom = s.chrom"
)

TRACK_SIGNAL_IN_PEAKS = f"""
SELECT s.*, coalesce(sum({overlap_length_sql("r", "s")}) FILTER (score IS NOT NULL), 0)::BIGINT AS covered_bases,
       coalesce(sum(score * {overlap_length_sql("r", "s")}), 0) / max(s.end_pos - s.start_pos) AS mean_score,
       max(score) AS max_score
FROM (
    SELECT DISTINCT tracks.sample_name, frag_size, chrom, start_pos, end_pos
    FROM {_TRACK_GROUPS} tracks JOIN {POOLED_PEAKS} USING (sample_group) WHERE start_pos < end_pos
) s
LEFT JOIN signal_tracks r ON {_TRACK_JOIN_CONDITION} AND r.start_pos < s.end_pos AND s.start_pos < r.end_pos
GROUP BY ALL
"""

SUMMIT_SIGNAL_PROFILE = f"""
SELECT s.sample_name, s.frag_size, summit_distance::INTEGER AS summit_distance, count(score) AS n_summits,
       avg(score) AS mean_score
FROM (
    SELECT DISTINCT tracks.sample_name, frag_size, chrom, summit_distance,
           start_pos + summit_offset + summit_distance AS base
    FROM {_TRACK_GROUPS} tracks JOIN {POOLED_PEAKS} USING (sample_group),
         range(-1000, 1001, 50) distances(summit_distance)
    WHERE peak_type = 'narrow' AND summit_offset IS NOT NULL
) s
LEFT JOIN signal_tracks r ON {_TRACK_JOIN_CONDITION} AND r.start_pos <= base AND base < r.end_pos
GROUP BY ALL
"""

"""DuckDB SQL reference queries for the exact sample comparison jobs."""

from chromaloom.plans.shared_sql import (
    FILTERED_ALIGNMENTS,
    KEPT_CHROM_SIZES,
    PAIRED_FRAGMENTS,
    POOLED_PEAKS,
    SAMPLES,
    genome_bins_sql,
    overlap_length_sql,
    regions,
)


def _tile_counts_sql(tile_size: int) -> str:
    return f"""(
        SELECT cells.*, count(pos) AS n_records
        FROM (SELECT * FROM (SELECT DISTINCT sample_name FROM {FILTERED_ALIGNMENTS}), {genome_bins_sql(KEPT_CHROM_SIZES, tile_size)}) cells
        LEFT JOIN {FILTERED_ALIGNMENTS} records ON records.sample_name = cells.sample_name AND rname = chrom
            AND pos - 1 >= start_pos AND pos - 1 < end_pos
        GROUP BY ALL
    )"""


KILOBASE_TILE_COUNTS = f"SELECT * FROM {_tile_counts_sql(1000)}"

GENOME_TILE_COUNTS = f"""
SELECT *, 1e6 * n_records / nullif(sum(n_records) OVER (PARTITION BY sample_name), 0) AS per_million
FROM {_tile_counts_sql(10000)}
"""

SAMPLE_CORRELATION = f"""
WITH counts AS MATERIALIZED ({KILOBASE_TILE_COUNTS})
SELECT a.sample_name AS sample_a, b.sample_name AS sample_b, count(*) AS n_tiles,
       nullif(corr(a.n_records, b.n_records), 'NaN'::DOUBLE) AS pearson_r
FROM counts a JOIN counts b USING (chrom, start_pos) WHERE a.sample_name < b.sample_name GROUP BY ALL
"""

APPROX_PILEUP_HOTSPOTS = f"""
SELECT *, (sum(n_records) OVER (PARTITION BY sample_name))::BIGINT AS sample_records
FROM (
    SELECT sample_name, rname AS chrom, (pos - 1) // 1000 * 1000 AS window_start, count(*) AS n_records
    FROM {FILTERED_ALIGNMENTS} GROUP BY ALL
)
QUALIFY 200 * n_records >= sample_records
"""

_SHEET_FRAGMENTS = (
    f"(SELECT * FROM {PAIRED_FRAGMENTS} JOIN {SAMPLES} USING (sample_name))"
)

FRAGMENTS_IN_PEAKS = f"""
SELECT sample_name, sample_group, count(*) AS n_fragments, count(*) FILTER (in_peak) AS n_in_peaks,
       n_in_peaks / n_fragments AS share_in_peaks
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM {POOLED_PEAKS} p
        WHERE p.sample_group = f.sample_group AND p.chrom = f.chrom AND {overlap_length_sql("p", "f")} > 0
    ) AS in_peak
    FROM {_SHEET_FRAGMENTS} f
) GROUP BY sample_name, sample_group
"""

_SHEET_PEAKS = f"""(
    SELECT * FROM {POOLED_PEAKS}
    WHERE start_pos < end_pos AND sample_group IN (SELECT sample_group FROM sample_sheet)
)"""

PEAK_COUNT_MATRIX = f"""
WITH consensus AS (
    SELECT peak_type, chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos
    FROM {regions(_SHEET_PEAKS, "peak_type")} GROUP BY peak_type, chrom, region_no
),
totals AS (SELECT sample_name, count(*) AS total FROM {_SHEET_FRAGMENTS} GROUP BY ALL),
cells AS (SELECT * FROM consensus, totals)
SELECT c.* EXCLUDE (total), count(qname) AS n_fragments, 1e6 * count(qname) / max(total) AS per_million
FROM cells c LEFT JOIN {_SHEET_FRAGMENTS} f ON f.sample_name = c.sample_name AND f.chrom = c.chrom
    AND f.start_pos < c.end_pos AND c.start_pos < f.end_pos
GROUP BY ALL
"""

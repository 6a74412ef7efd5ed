"""DuckDB reference queries for the peak calling jobs.

For each comparison, `t` is the treatment fragment count, `d` the mean treatment fragment length,
`c` the background point count, and `n` the minimum of `t` and `c`.
"""

from chromaloom.plans.design_sql import ROLES
from chromaloom.plans.fragments_sql import EXTRACT_FRAGMENTS
from chromaloom.plans.shared_sql import (
    KEPT_CHROM_SIZES,
    first_sheet_rows_sql,
    regions,
    runs,
)

_COMPARISON_BY_KEY = {"sample_name": "sample", "sample_group": "pooled_peaks"}


def _scoring_ctes(key_col: str, condition: str) -> str:
    """Build the CTEs up to `scored`, which holds segments of constant pileup and background."""
    return f"""
    fragments AS MATERIALIZED (
        SELECT output_name AS name, sample_role, chrom, start_pos, end_pos
        FROM {ROLES} JOIN ({EXTRACT_FRAGMENTS}) USING (sample_name)
        WHERE comparison = '{_COMPARISON_BY_KEY[key_col]}'
          AND output_name IN (SELECT name FROM {first_sheet_rows_sql(key_col)} WHERE {condition})
    ),
    treatment AS (SELECT * FROM fragments WHERE sample_role = 'treatment'),
    totals AS MATERIALIZED (
        SELECT name, count(*) FILTER (sample_role = 'treatment') AS t,
               (sum(end_pos - start_pos) FILTER (sample_role = 'treatment') // t)::BIGINT AS d,
               bool_or(sample_role = 'control') AS controlled,
               2 * if(controlled, count(*) - t, t) AS c, least(t, c) AS n,
               (SELECT sum(chrom_size) FROM {KEPT_CHROM_SIZES}) AS g
        FROM fragments GROUP BY name HAVING t > 0
    ),
    points AS (
        SELECT name, chrom, unnest([start_pos, end_pos]) AS p, scale_no, [d, 1000, 10000][scale_no] AS w
        FROM fragments JOIN totals USING (name), (VALUES (1), (2), (3)) scales(scale_no)
        WHERE if(controlled, sample_role = 'control', scale_no = 3)
    ),
    steps AS (
        SELECT name, chrom, start_pos AS x, 0 AS counter, 1 AS step FROM treatment
        UNION ALL SELECT name, chrom, end_pos, 0, -1 FROM treatment
        UNION ALL SELECT name, chrom, 0, 0, 0 FROM treatment
        UNION ALL SELECT name, chrom, greatest(p - w // 2, 0), scale_no, 1 FROM points
        UNION ALL SELECT name, chrom, p - w // 2 + w, scale_no, -1 FROM points
    ),
    counted AS (
        SELECT name, chrom, x AS start_pos, lead(x, 1, chrom_size) OVER along AS end_pos,
               sum(sum(if(counter = 0, step, 0))) OVER along AS pileup,
               sum(sum(if(counter = 1, step, 0))) OVER along AS k_fragment,
               sum(sum(if(counter = 2, step, 0))) OVER along AS k_near,
               sum(sum(if(counter = 3, step, 0))) OVER along AS k_far
        FROM (SELECT * FROM steps SEMI JOIN treatment USING (name, chrom)) JOIN chrom_sizes USING (chrom)
        WHERE x < chrom_size GROUP BY name, chrom, x, chrom_size
        WINDOW along AS (PARTITION BY name, chrom ORDER BY x)
    ),
    segments AS MATERIALIZED (
        SELECT name, chrom, start_pos, end_pos, d, pileup, (pileup * n // t)::BIGINT AS k,
               greatest(c * d * 10000, g * greatest(k_fragment * 10000, k_near * 10 * d, k_far * d))
                   AS numerator,
               (n * numerator)::DOUBLE / (c * g * 10000)::DOUBLE AS expected_depth,
               (pileup * n / t + 1) / (expected_depth + 1) AS signal_value
        FROM counted JOIN totals USING (name)
    ),
    tails AS (
        SELECT k, expected_depth, round(abs(top + ln(sum(exp(term - top)))) / ln(10), 5) AS p_score
        FROM (
            SELECT *, j * ln(expected_depth) - expected_depth - lgamma(j + 1) AS term,
                   max(term) OVER (PARTITION BY k, expected_depth) AS top
            FROM (
                SELECT *, unnest(range(k + 1, k + 60 + (3 * expected_depth)::BIGINT)) AS j
                FROM (SELECT DISTINCT k, expected_depth FROM segments)
            )
        ) GROUP BY k, expected_depth, top
    ),
    tested AS MATERIALIZED (SELECT * FROM segments JOIN tails USING (k, expected_depth)),
    corrections AS (
        SELECT name, p_score, greatest(0, min(p_score + log10(place / all_bases)) OVER (
            PARTITION BY name ORDER BY p_score DESC)) AS q_score
        FROM (
            SELECT *, 1 + sum(bases) OVER (PARTITION BY name ORDER BY p_score DESC) - bases AS place,
                   sum(bases) OVER (PARTITION BY name) AS all_bases
            FROM (SELECT name, p_score, sum(end_pos - start_pos) AS bases FROM tested GROUP BY ALL)
        )
    ),
    scored AS MATERIALIZED (SELECT * FROM tested JOIN corrections USING (name, p_score))"""


def _significant_segments_sql(min_q_score: str, max_gap: str) -> str:
    """Build a subquery for segments above `min_q_score` with their region bounds, dropping regions shorter than `d`."""
    return f"""(
        SELECT *, min(start_pos) OVER whole AS region_start, max(end_pos) OVER whole AS region_end
        FROM {regions(f"(SELECT * FROM scored WHERE q_score > {min_q_score})", "name", max_gap)}
        WINDOW whole AS (PARTITION BY name, chrom, region_no)
        QUALIFY region_end - region_start >= d
    )"""


_NARROW_SEGMENTS = _significant_segments_sql("-log10(0.05)", "d")
_REGION_KEYS = "name, region_start, region_end"


def _select_summits_sql(key_col: str) -> str:
    return f"""
    SELECT name AS {key_col}, chrom, region_start AS start_pos, region_end AS end_pos,
           (summit - region_start)::INTEGER AS summit_offset,
           name || '_peak_' || chrom || ':' || summit AS peak_name,
           floor(10 * q_score)::INTEGER AS score, signal_value, p_score, q_score
    FROM (SELECT *, summit AS start_pos FROM summits) ASOF JOIN scored USING (name, chrom, start_pos)"""


def _peak_summits_sql(key_col: str) -> str:
    return f"""
    WITH {_scoring_ctes(key_col, "peak_type = 'narrow'")},
    bases AS (
        SELECT {_REGION_KEYS}, chrom, around.d, start_pos AS x, if(x < end_pos, pileup, 0) AS pileup
        FROM (
            SELECT *, unnest(range(region_start - d, region_end + d)) AS start_pos
            FROM (SELECT DISTINCT {_REGION_KEYS}, chrom, d FROM {_NARROW_SEGMENTS})
        ) around ASOF LEFT JOIN scored USING (name, chrom, start_pos)
    ),
    heights AS (
        SELECT *, sum(pileup) OVER (
            PARTITION BY {_REGION_KEYS}, chrom ORDER BY x
            ROWS BETWEEN d // 2 PRECEDING AND d - d // 2 - 1 FOLLOWING) AS height
        FROM bases QUALIFY x >= region_start AND x < region_end
    ),
    summits AS (
        SELECT {_REGION_KEYS}, chrom, x AS summit FROM heights
        WINDOW along AS (PARTITION BY {_REGION_KEYS}, chrom ORDER BY x)
        QUALIFY height > coalesce(max(height) OVER (along ROWS BETWEEN d - 1 PRECEDING AND 1 PRECEDING), -1)
            AND height >= max(height) OVER (along ROWS BETWEEN CURRENT ROW AND d - 1 FOLLOWING)
    )
    {_select_summits_sql(key_col)}"""


def _broad_peaks_sql(key_col: str) -> str:
    def weighted_mean_sql(column: str) -> str:
        return f"sum({column} * (end_pos - start_pos)) / sum(end_pos - start_pos) AS mean_{column}"

    return f"""
    WITH {_scoring_ctes(key_col, "peak_type = 'broad'")},
    domains AS (
        SELECT {_REGION_KEYS}, chrom, {weighted_mean_sql("signal_value")}, {weighted_mean_sql("p_score")}, {weighted_mean_sql("q_score")}
        FROM {_significant_segments_sql("1", "4 * d")} GROUP BY ALL
    ),
    cores AS (SELECT DISTINCT name, chrom, region_start AS core_start, region_end AS core_end FROM {_NARROW_SEGMENTS})
    SELECT domains.name AS {key_col}, domains.chrom, region_start AS start_pos, region_end AS end_pos,
           domains.name || '_peak_' || domains.chrom || ':' || region_start AS peak_name,
           floor(10 * mean_q_score)::INTEGER AS score, mean_signal_value AS signal_value,
           mean_p_score AS p_score, mean_q_score AS q_score, count(core_start)::INTEGER AS n_blocks,
           coalesce(string_agg(core_start - region_start, ',' ORDER BY core_start), '') AS block_starts,
           coalesce(string_agg(core_end - core_start, ',' ORDER BY core_start), '') AS block_sizes
    FROM domains LEFT JOIN cores ON cores.name = domains.name AND cores.chrom = domains.chrom
        AND core_start >= region_start AND core_end <= region_end
    GROUP BY ALL"""


LOCAL_BACKGROUND = f"""
WITH {_scoring_ctes("sample_name", "true")}
SELECT name AS sample_name, chrom, start_pos, end_pos, expected_depth
FROM ({runs("segments", "name", "numerator", ", max(expected_depth) AS expected_depth")})
"""

ENRICHMENT_SCORES = f"""
WITH {_scoring_ctes("sample_name", "true")}
SELECT * RENAME (name AS sample_name)
FROM ({runs("scored", "name", "p_score", ", max(q_score) AS q_score")})
"""

CALL_NARROW_PEAKS = f"""
WITH {_scoring_ctes("sample_name", "peak_type = 'narrow'")},
deepest AS (SELECT * FROM {_NARROW_SEGMENTS} QUALIFY pileup = max(pileup) OVER (PARTITION BY {_REGION_KEYS}, chrom)),
summits AS (
    SELECT {_REGION_KEYS}, chrom, (min(start_pos) + min(end_pos)) // 2 AS summit
    FROM ({runs("deepest", _REGION_KEYS, "pileup")}) GROUP BY ALL
)
{_select_summits_sql("sample_name")}
"""

CALL_PEAK_SUMMITS = _peak_summits_sql("sample_name")

CALL_POOLED_NARROW_PEAKS = _peak_summits_sql("sample_group")

CALL_BROAD_PEAKS = _broad_peaks_sql("sample_name")

CALL_POOLED_BROAD_PEAKS = _broad_peaks_sql("sample_group")

"""DuckDB reference queries for the spike-in and barcode jobs."""

from chromaloom.plans.shared_sql import (
    FILTERED_ALIGNMENTS,
    GROUP_MEMBERS,
    SAMPLES,
    UNIQUE_ALIGNMENTS,
    UNITS,
)

_NORMALIZE_TEMPLATE = "SELECT *, scaling_factor / max(scaling_factor) OVER () AS norm_scaling_factor FROM ({})"


def _genome_factors_sql(keys: str, condition: str) -> str:
    return _NORMALIZE_TEMPLATE.format(
        f"""
        SELECT {keys},
               count(*) FILTER (NOT contains(rname, 'spikeIn_')) AS reference_reads,
               count(*) FILTER (contains(rname, 'spikeIn_')) AS spikein_reads,
               count(rname) AS total_reads,
               100 * reference_reads / nullif(total_reads, 0) AS percent_reference,
               100 * spikein_reads / nullif(total_reads, 0) AS percent_spikein,
               1 / nullif(percent_spikein, 0) AS scaling_factor
        FROM {SAMPLES} LEFT JOIN {UNIQUE_ALIGNMENTS} USING (sample_name) WHERE {condition} GROUP BY {keys}"""
    )


def _barcode_factors_sql(counts_query: str) -> str:
    return f"""
        SELECT *, 100 * n_spike_in_reads / nullif(total_reads, 0) AS percent_spike_in_reads,
               1 / nullif(percent_spike_in_reads, 0) AS scaling_factor
        FROM ({counts_query})"""


SPIKEIN_FACTORS = _genome_factors_sql("sample_name, sample_group", "true")

SPIKEIN_FACTORS_MERGED = _genome_factors_sql("sample_group", "sample_group IS NOT NULL")

LIBRARY_SIZES = f"""
SELECT sample_name, count(qname) AS total_reads
FROM {SAMPLES} LEFT JOIN {FILTERED_ALIGNMENTS} USING (sample_name) GROUP BY ALL
"""

_MATES = (
    "(SELECT sample_name, unit_name, unnest([seq1, seq2]) AS bases FROM read_pairs)"
)

COUNT_BARCODE_READS = f"""
SELECT sample_name, barcode_seq, target_mark, barcode, sample_group,
       count(*) FILTER (contains(bases, barcode_seq)) AS n_reads
FROM (SELECT * FROM {SAMPLES}, barcode_panel) LEFT JOIN {_MATES} USING (sample_name) GROUP BY ALL
"""

_SAMPLE_TOTALS = f"""
SELECT sample_name, coalesce(sum(n_reads), 0)::BIGINT AS n_spike_in_reads, total_reads
FROM ({LIBRARY_SIZES}) LEFT JOIN ({COUNT_BARCODE_READS}) USING (sample_name) GROUP BY ALL
"""

BARCODE_FACTORS = _NORMALIZE_TEMPLATE.format(_barcode_factors_sql(_SAMPLE_TOTALS))

BARCODE_FACTORS_MERGED = _NORMALIZE_TEMPLATE.format(
    _barcode_factors_sql(
        f"""
        SELECT sample_group, sum(n_spike_in_reads)::BIGINT AS n_spike_in_reads,
               sum(total_reads)::BIGINT AS total_reads
        FROM {GROUP_MEMBERS} JOIN ({_SAMPLE_TOTALS}) USING (sample_name) GROUP BY ALL"""
    )
)

HITS_PER_MATE = f"""(
    SELECT sample_name, unit_name, barcode_seq, len(list_filter(
        range(1, length(bases) + 1),
        lambda i: upper(substr(bases, i, length(barcode_seq))) = barcode_seq)) AS hits
    FROM {_MATES}, barcode_panel WHERE contains(upper(bases), barcode_seq)
)"""

COUNT_BARCODE_OCCURRENCES = f"""
SELECT sample_name, unit_name, barcode_seq, target_mark, barcode, coalesce(sum(hits), 0)::BIGINT AS n_hits
FROM (SELECT * FROM {UNITS}, barcode_panel)
LEFT JOIN {HITS_PER_MATE} USING (sample_name, unit_name, barcode_seq) GROUP BY ALL
"""

RAW_READ_FACTORS = _barcode_factors_sql(
    f"""
    SELECT sample_name, unit_name, coalesce(sum(n_hits), 0)::BIGINT AS n_spike_in_reads, total_reads
    FROM (
        SELECT sample_name, unit_name, count(read_index) AS total_reads
        FROM {UNITS} LEFT JOIN read_pairs USING (sample_name, unit_name) GROUP BY ALL
    ) LEFT JOIN ({COUNT_BARCODE_OCCURRENCES}) USING (sample_name, unit_name) GROUP BY ALL"""
)

ANTIBODY_SPECIFICITY = f"""
SELECT sample_name, unit_name, target_mark, sum(n_hits)::BIGINT AS barcode_count,
       (sum(sum(n_hits)) OVER (PARTITION BY sample_name, unit_name))::BIGINT AS total_count,
       100 * barcode_count / nullif(total_count, 0) AS barcode_percent
FROM ({COUNT_BARCODE_OCCURRENCES}) GROUP BY sample_name, unit_name, target_mark
"""

TARGET_EFFICIENCY = f"""
SELECT sample_name, unit_name,
       100 * sum(n_hits * (target_mark = 'H3K27me3')::INTEGER) / nullif(sum(n_hits), 0) AS target_percent,
       100 * sum(n_hits * (target_mark = 'Unmodified')::INTEGER) / nullif(sum(n_hits), 0)
           AS unmodified_percent,
       target_percent / nullif(unmodified_percent, 0) AS efficiency
FROM {UNITS} LEFT JOIN ({COUNT_BARCODE_OCCURRENCES}) USING (sample_name, unit_name)
GROUP BY sample_name, unit_name
"""

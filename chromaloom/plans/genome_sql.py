"""DuckDB reference queries for the genome jobs."""

CONTIGS = r"""(
    SELECT chrom, string_agg(bases, '' ORDER BY line_no) AS bases,
           row_number() OVER (ORDER BY bool_or(genome = 'spikein'), min(line_no)) - 1 AS chrom_order
    FROM (
        SELECT *, if(genome = 'spikein', 'spikeIn_', '') || regexp_extract(defline, '^[^ \t]*') AS chrom
        FROM genome_lines
    )
    GROUP BY chrom
)"""

GENOME_BASES = f"""(
    SELECT chrom, generate_subscripts(letters, 1) - 1 AS base_pos, unnest(letters) AS base
    FROM (SELECT chrom, string_split(upper(bases), '') AS letters FROM {CONTIGS} WHERE bases != '')
)"""

PREPARE_GENOME = f"""
SELECT chrom, chrom_order, chunk_start, substr(bases, chunk_start + 1, 10000) AS seq
FROM (SELECT *, unnest(range(0, length(bases), 10000)) AS chunk_start FROM {CONTIGS})
"""

DEFINE_KEEP_REGIONS = f"""
SELECT chrom, 0::BIGINT AS start_pos, length(bases) AS end_pos,
       coalesce(chrom IN (SELECT chrom FROM keep_chroms), false) AS kept
FROM {CONTIGS}
"""

BUILD_SEED_INDEX = f"""
SELECT *, count(*) OVER (PARTITION BY kmer) AS n_copies
FROM (
    SELECT chrom, base_pos AS start_pos, string_agg(base, '') OVER (
        PARTITION BY chrom ORDER BY base_pos ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS kmer
    FROM {GENOME_BASES}
)
WHERE regexp_full_match(kmer, '[ACGT]{{20}}')
"""

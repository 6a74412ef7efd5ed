"""DuckDB reference queries for the ungapped alignment jobs."""

from chromaloom.plans.genome_sql import BUILD_SEED_INDEX, GENOME_BASES
from chromaloom.plans.reads_sql import TRIM_ADAPTERS

_PAIR_KEYS = "sample_name, unit_name, read_index"

_PLACEMENT_CTES = f"""
trimmed AS MATERIALIZED (SELECT DISTINCT * FROM ({TRIM_ADAPTERS})),
mates AS MATERIALIZED (
    SELECT * FROM (
        SELECT {_PAIR_KEYS}, 1 AS mate, upper(seq1) AS seq, qual1 AS qual FROM trimmed
        UNION ALL SELECT {_PAIR_KEYS}, 2, upper(seq2), qual2 FROM trimmed
    ) WHERE length(seq) = length(qual)
),
laid AS (
    SELECT *, '+' AS strand FROM mates
    UNION ALL
    SELECT {_PAIR_KEYS}, mate, reverse(translate(seq, 'ACGT', 'TGCA')), reverse(qual), '-' FROM mates
),
pieces AS (
    SELECT *, if(strand = '+', sequenced_offset, length(seq) - sequenced_offset - 20) AS laid_offset
    FROM (SELECT *, unnest(range(0, length(seq) - 19, 20)) AS sequenced_offset FROM laid)
),
anchored AS (
    SELECT DISTINCT {_PAIR_KEYS}, mate, strand, seq, qual, chrom, start_pos - laid_offset AS start_pos
    FROM pieces JOIN ({BUILD_SEED_INDEX}) ON kmer = substr(seq, laid_offset + 1, 20)
    WHERE n_copies <= 100
),
placements AS MATERIALIZED (
    SELECT {_PAIR_KEYS}, mate, chrom, start_pos, start_pos + length(seq) AS end_pos, strand,
           -sum(CASE
               WHEN NOT contains('ACGT', seq[i]) OR NOT contains('ACGT', base) THEN 1
               WHEN seq[i] != base THEN 2 + least(greatest(unicode(qual[i]) - 33, 0), 40) // 10
               ELSE 0
           END)::INTEGER AS align_score
    FROM (SELECT *, start_pos + i - 1 AS base_pos
          FROM (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM anchored))
    JOIN {GENOME_BASES} USING (chrom, base_pos)
    GROUP BY {_PAIR_KEYS}, mate, chrom, start_pos, strand, seq
    HAVING count(*) = length(seq) AND -5 * align_score <= 3 * (length(seq) + 1)
)"""

PLACE_READS = f"""
WITH {_PLACEMENT_CTES}
SELECT {_PAIR_KEYS}, mate, chrom, start_pos, strand, align_score FROM placements
"""

ALIGNED_RECORDS = f"""
WITH {_PLACEMENT_CTES},
pairings AS MATERIALIZED (
    SELECT {_PAIR_KEYS}, chrom, one, two, count(*) OVER (PARTITION BY {_PAIR_KEYS}) AS n_pairings,
           greatest(one.end_pos, two.end_pos) - least(one.start_pos, two.start_pos) AS span,
           row_number() OVER (
               PARTITION BY {_PAIR_KEYS}
               ORDER BY one.align_score + two.align_score DESC, chrom, one.start_pos, two.start_pos,
                        one.strand = '-'
           )::INTEGER AS hit_rank
    FROM placements one JOIN placements two USING ({_PAIR_KEYS}, chrom)
    WHERE one.mate = 1 AND two.mate = 2 AND one.strand != two.strand AND span <= 5000
      AND if(one.strand = '+', one.start_pos <= two.start_pos AND one.end_pos <= two.end_pos,
                               two.start_pos <= one.start_pos AND two.end_pos <= one.end_pos)
    QUALIFY hit_rank <= 2
),
mapped AS (
    SELECT *, if(one.strand = '+', 99, 83) AS flag, one AS own, two AS other FROM pairings
    UNION ALL SELECT *, if(one.strand = '+', 147, 163), two, one FROM pairings
)
SELECT {_PAIR_KEYS}, hit_rank, own.mate AS mate, flag + 256 * (hit_rank - 1) AS flag, chrom AS rname,
       own.start_pos + 1 AS pos, if(n_pairings = 1, 255, 1) AS mapq, other.start_pos + 1 AS pnext,
       if(own.strand = '+', span, -span) AS tlen, own.align_score AS align_score,
       coalesce(lead(own.align_score) OVER hits, lag(own.align_score) OVER hits) AS xs,
       (own.end_pos - own.start_pos) || 'M' AS cigar
FROM mapped WINDOW hits AS (PARTITION BY {_PAIR_KEYS}, own.mate ORDER BY hit_rank)
UNION ALL
SELECT {_PAIR_KEYS}, 1, mate, flag, '*', 0, 0, 0, 0, NULL, NULL, '*'
FROM (SELECT * FROM trimmed ANTI JOIN pairings USING ({_PAIR_KEYS})), (VALUES (1, 77), (2, 141)) flags(mate, flag)
"""

ALIGN_READ_PAIRS = f"SELECT * EXCLUDE (cigar) FROM ({ALIGNED_RECORDS})"

EXPLAIN_UNALIGNED_PAIRS = f"""
WITH raw AS MATERIALIZED (
    SELECT DISTINCT {_PAIR_KEYS}, upper(seq1 || ' ' || coalesce(seq2, '')) AS bases FROM read_pairs
),
failed AS MATERIALIZED (
    SELECT {_PAIR_KEYS}, bases, CASE
        WHEN (seq1 != '' AND seq2 != '' AND length(seq1) = length(qual1) AND length(seq2) = length(qual2)) IS NOT TRUE
            THEN 'unusable_mate'
        WHEN EXISTS (
            SELECT 1 FROM barcode_panel
            WHERE contains(bases, barcode_seq) OR contains(bases, reverse(translate(barcode_seq, 'ACGT', 'TGCA')))
        ) THEN 'barcode'
        ELSE ['unplaced', 'one_mate', 'discordant'][coalesce(n_placed, 0) + 1]
    END AS cause
    FROM raw JOIN (SELECT DISTINCT * FROM ({TRIM_ADAPTERS})) USING ({_PAIR_KEYS})
    SEMI JOIN (SELECT * FROM ({ALIGNED_RECORDS}) WHERE flag = 77) USING ({_PAIR_KEYS})
    LEFT JOIN (SELECT {_PAIR_KEYS}, count(DISTINCT mate) AS n_placed FROM ({PLACE_READS}) GROUP BY ALL) USING ({_PAIR_KEYS})
),
commonest AS (
    SELECT sample_name, unit_name, cause, substr(bases, i, 20) AS top_word, count(DISTINCT read_index) AS n_holders
    FROM (SELECT *, unnest(range(1, length(bases) + 1)) AS i FROM failed)
    WHERE regexp_full_match(top_word, '[ACGT]{{20}}') GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY sample_name, unit_name, cause ORDER BY n_holders DESC, top_word) = 1
)
SELECT sample_name, unit_name, cause, n_pairs, 100 * n_pairs / n_all AS percent_of_unit, top_word,
       coalesce(n_holders, 0) AS top_word_pairs
FROM (SELECT sample_name, unit_name, cause, count(*) AS n_pairs FROM failed GROUP BY ALL)
JOIN (SELECT sample_name, unit_name, count(*) AS n_all FROM raw GROUP BY ALL) USING (sample_name, unit_name)
LEFT JOIN commonest USING (sample_name, unit_name, cause)
"""

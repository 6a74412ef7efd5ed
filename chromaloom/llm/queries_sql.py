"""DuckDB SQL reference queries for the corpus jobs, excluding outputs that depend on a learned model."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SITE_LINE_DEDUP = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no, n_pages
        FROM (SELECT *, string_split(text, chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS n_pages
              FROM documents)
    )
),
judged AS (
    SELECT *, content != '' AND n_holders >= 3 AND n_holders / n_pages > 0.02 AS dropped
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS n_holders FROM lines)
),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '') AS kept,
           count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, kept AS text, length(kept) AS n_chars, coalesce(n_dropped, 0) AS n_dropped_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

TEXT_STATISTICS = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL.format("text")} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: len({_WORDS_SQL.format("l")}) > 0) AS lines
    FROM documents
),
repeats AS (
    SELECT doc_id, count(DISTINCT i + shift) AS n_repeat_words
    FROM (
        SELECT doc_id, i
        FROM (SELECT doc_id, unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS triple,
                     unnest(range(1, len(words) - 1)) AS i FROM split)
        QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
    ), range(3) shifts(shift)
    GROUP BY doc_id
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (
    SELECT doc_id, len(words) AS n_words, length(joined) AS word_chars,
           len(regexp_extract_all(joined, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM (SELECT *, coalesce(array_to_string(words, ''), '') AS joined FROM split) LEFT JOIN repeats USING (doc_id)
)
"""

SHARD_ASSIGNMENTS = """
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM (
    SELECT *, (24 * (2 * sum(size) OVER (ORDER BY doc_id) - size) // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM (SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents)
)
"""

# Requires a `training_ids` table with the `doc_id` of each training document.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS_SQL.format(_LOWERCASE_SQL)}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training_ids USING (doc_id) GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, n
"""

BENCHMARK_NEIGHBOURS = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
), counts AS (
    SELECT is_item, id, term, count(*) AS tf FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    ) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT id) AS n_documents, sum(tf) AS n_terms FROM counts WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, tf,
        floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        75 + (25 * sum(tf) OVER (PARTITION BY id) * n_documents) // n_terms AS norm
    FROM counts, corpus WHERE NOT is_item
), scores AS (
    SELECT id AS item_id, doc_id,
        sum(item.tf * weight * ((1000000000 * p.tf) // (1000 * p.tf + 12 * norm)))::BIGINT AS score
    FROM counts item JOIN postings p USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

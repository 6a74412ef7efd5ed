"""Quality filtering: two fixed rules, then a decision list learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chromaloom.llm.batches import EncodedWords, blocks
from chromaloom.llm.decision_list import Rule, rules_to_sql, learn_rules
from chromaloom.llm.frames import sample_labelled_texts, sanitize_text, select_texts
from chromaloom.utils.sql import assign

# Maps each count column to the regex for the characters it counts within words.
_CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_letters": r"\pL",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\pN",
    "n_stops": r"[.!?]",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)
# Features available to learned rules, in addition to `n_words`.
RATIO_EXPRESSIONS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "letter_share": "n_letters / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Large blocks save little work here, and small ones keep the hash tables in the CPU cache.
_BLOCK_BYTES = 2**20


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    base_rule: str = BASE_RULE,
    max_training_rows: int = 50_000,
) -> list[Rule]:
    """Learn rules that reject documents with `labels.quality` 0, among those that pass `base_rule`.

    Trains on at most `max_training_rows` labelled documents, sampled by a hash of the id.
    Null labels are skipped and duplicate rows count once. Returns no rules unless both classes are present.
    """
    labelled_df = sample_labelled_texts(documents, labels, "quality", max_training_rows)
    passing_df = _measure(labelled_df).where(f"NOT ({base_rule})")
    training_df = passing_df.select(
        F.xxhash64("doc_id").alias("turn"), "label", "n_words", *RATIO_EXPRESSIONS
    ).dropDuplicates(["turn"])
    sample = training_df.toArrow().sort_by("turn")
    features = {
        name: sample[name].to_numpy().astype(float)
        for name in (*RATIO_EXPRESSIONS, "n_words")
    }
    return learn_rules(features, sample["label"].to_numpy() == 0)


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule], base_rule: str = BASE_RULE
) -> DataFrame:
    """Compute text statistics and apply the quality rules to every row.

    Returns `doc_id`, the COUNT_COLUMNS and RATIO_EXPRESSIONS columns, `base_failed`, `rejected_by`
    and `kept`. `rejected_by` is the first learned rule that matches a text that passes the base rule.

    Words are split on ASCII whitespace. A line is counted if it contains a word, and is a duplicate
    if it equals an earlier line. A word is a repeat if it is part of a trigram that occurs at least
    twice in the text. A null text has no words, so all its statistics are 0. Long texts are not
    truncated. Duplicate rows are evaluated separately. Other columns are ignored, and empty input
    gives an empty result.
    """
    return _with_verdict(_measure(select_texts(documents)), rules, base_rule)


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule], base_rule: str = BASE_RULE
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all columns and valid UTF-8 text. Needs no shuffle."""
    passthrough_col = (
        F.struct("*").withField("text", F.isnotnull("text")).alias("others")
    )
    stats_df = _measure(
        documents.select(passthrough_col, sanitize_text("text").alias("text")),
        keep_text=True,
    )
    restored_row = F.col("others").withField(
        "text", F.when(F.col("others.text"), F.col("text"))
    )
    return (
        _with_verdict(stats_df, rules, base_rule)
        .where("kept")
        .select(restored_row.alias("row"))
        .select("row.*")
    )


def _with_verdict(
    stats_df: DataFrame, rules: Sequence[Rule], base_rule: str
) -> DataFrame:
    evaluated_df = assign(
        stats_df,
        base_failed=base_rule,
        rejected_by=f"if({base_rule}, NULL, {rules_to_sql(rules)})",
    )
    return assign(evaluated_df, kept="NOT base_failed AND rejected_by IS NULL")


def _measure(texts: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add the COUNT_COLUMNS and RATIO_EXPRESSIONS columns, computed from `text`."""
    passthrough_schema = (texts if keep_text else texts.drop("text")).schema

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                {name: block[name] for name in passthrough_schema.names}
                | _compute_text_counts(block["text"])
            )

    counts_schema = StructType.fromDDL(
        ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return assign(
        texts.mapInArrow(add_counts, StructType([*passthrough_schema, *counts_schema])),
        **RATIO_EXPRESSIONS,
    )


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = EncodedWords.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    counts = {
        "n_words": words.lengths,
        "word_chars": words.sum_per_text(word_lengths[words.codes]),
    }

    # Match each pattern once per distinct character, and sum the matches once per distinct word.
    vocab_text = "".join(words.vocabulary.to_numpy(zero_copy_only=False))
    char_codes, code_points = pd.factorize(
        np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
    )
    distinct_chars = pa.array(map(chr, code_points), pa.string())
    char_to_word = np.repeat(np.arange(len(word_lengths)), word_lengths)
    for name, pattern in _CHARACTER_COUNTS.items():
        matches = pc.match_substring_regex(distinct_chars, pattern).to_numpy(
            zero_copy_only=False
        )
        matches_per_word = np.bincount(
            char_to_word[matches[char_codes]], minlength=len(word_lengths)
        )
        counts[name] = words.sum_per_text(matches_per_word[words.codes])

    # Factorize each text's unigrams, then bigrams, then trigrams, so that n-gram ids never collide.
    radix = max(len(words.codes), 1)
    unigram_ids, distinct_keys = pd.factorize(words.rows * radix + words.codes)
    starts = words.window_starts(3)
    bigram_ids, _ = pd.factorize(unigram_ids[starts] * radix + unigram_ids[starts + 1])
    trigram_ids, _ = pd.factorize(bigram_ids * radix + unigram_ids[starts + 2])
    is_repeat = np.zeros(len(words.codes), bool)
    is_repeat[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    counts["n_repeat_words"] = words.sum_per_text(is_repeat)
    counts["n_distinct_words"] = np.bincount(
        distinct_keys // radix, minlength=len(texts)
    )

    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts["n_lines"] = np.array([len(lines) for lines in lines_per_text])
    counts["n_dup_lines"] = counts["n_lines"] - [
        len(set(lines)) for lines in lines_per_text
    ]
    return {name: counts[name].astype(np.int64) for name in COUNT_COLUMNS}

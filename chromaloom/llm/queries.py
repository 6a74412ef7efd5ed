"""Jobs that run the corpus operators on a directory of Parquet tables, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chromaloom.llm import (
    bpe,
    class_model,
    decontamination,
    extraction,
    lexical_search,
    line_dedup,
    passage_dedup,
    prefix_trie,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from chromaloom.llm.merge_replay import MergeTable

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 24
TOXICITY_THRESHOLD = 0.3
# Predicates that select the documents held out from each model's training for evaluation.
LANGUAGE_MODEL_HELD_OUT = "crc32(binary(string(doc_id))) % 5 <=> 1"
TOXICITY_HELD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> MergeTable:
    """Load the multilingual 50k vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.load_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(documents, benchmark)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of both results."""
    documents = read_table(spark, data_dir, "documents")
    encoded_df = bpe.encode(
        documents,
        load_multilingual_ranks(tokenizer_dir),
        packed=True,
        with_decoded=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the learned rule that rejects it, if any."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(
        documents, read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.evaluate_quality(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are boilerplate within its source."""
    cleaned_df = line_dedup.drop_boilerplate_lines(
        read_table(spark, data_dir, "documents"), count_as="n_dropped_lines"
    )
    return cleaned_df.selectExpr(
        "doc_id", "source", "text", "bigint(length(text)) AS n_chars", "n_dropped_lines"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 contiguous shards balanced by size in bytes."""
    manifest = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    )
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and class bigram models trained on 80% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    model = class_model.train_class_model(
        documents.filter(f"NOT {LANGUAGE_MODEL_HELD_OUT}")
    )
    return class_model.score_texts(documents, model).selectExpr(
        "doc_id",
        f"{LANGUAGE_MODEL_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding the site template."""
    extracted_df = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, using a model trained on 75% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {TOXICITY_HELD_OUT}")
    return toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    ).selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "size(passages) AS n_passages",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes, and report per-document counts and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def prefix_sharing_report(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """For each distinct prefix, report sharing counts, tokens saved and a digest of the conversations ending there."""
    trie = prefix_trie.build_prefix_trie(turns, conv_ids)
    return trie.nodes.join(
        prefix_trie.digest_ends(trie.ends).hint("shuffle_hash"), "node", "left"
    ).selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return lexical_search.search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words, and report per-document counts and a digest of the remaining words."""
    cleaned_df = passage_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), single_spaces=True
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )

"""Convert raw documents to training tokens: filter, clean, deduplicate, decontaminate and encode.

`sf_dir` is a directory with the Parquet tables `documents`, `labels` and `benchmark`. Each stage consumes
the output of the previous one. Results are materialized in the shared directory, so losing an
executor only reruns its own tasks in the current stage.
"""

from __future__ import annotations

from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaloom.llm import bpe, decontamination, line_dedup, quality, simhash
from chromaloom.llm.frames import store
from chromaloom.llm.queries import load_multilingual_ranks, read_table
from chromaloom.utils.workspace import drop_work_table, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed or learned quality rule, including null and empty texts.

    Rules use only the text, without truncation, so identical texts and duplicate rows are kept or dropped together.
    Other columns, including null or extra ones, pass through. Empty input gives empty output.
    """
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are boilerplate within their source and recompute `n_chars`. No rows are dropped.

    Exact duplicates, near duplicates and duplicate rows do not turn their own lines into boilerplate, so the
    next stage can still keep one of them. A line exactly at the ratio threshold is kept. Null texts stay null,
    long texts get no special handling, and rows without a source are treated as one site. Extra columns pass
    through. Empty input gives empty output.
    """
    cleaned_df = line_dedup.drop_boilerplate_lines(docs, copies_count_once=True)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate repeated rows.

    Null texts and texts without words form one cluster, long texts are fingerprinted in full, and rows without
    an id are kept. Other columns, including null or extra ones, pass through. Empty input gives empty output.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, regardless of length.

    Null texts, empty texts and rows without an id are kept. Duplicate rows are kept or dropped together.
    Other columns, including null or extra ones, pass through. Empty input gives empty output.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text and add a SHA-256 digest of the decoded tokens.

    Null and empty texts produce no tokens, and long texts are not truncated. Every input row produces one output
    row, including duplicates and rows without an id. Other columns are dropped. Empty input gives empty output.
    """
    encoded_df = bpe.encode(docs, load_multilingual_ranks(), with_decoded=True)
    return encoded_df.selectExpr(
        "doc_id", "n_tokens", "token_ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token ids of the documents that pass all stages. An empty corpus gives an empty result.

    Once a stage's output is materialized, its work tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    outer_context = copy_context()
    for _, stage in STAGES:
        with scratch(spark):
            result_df = outer_context.run(store, stage(spark, docs, sf_dir))
        drop_work_table(docs)
        docs = result_df
    return docs

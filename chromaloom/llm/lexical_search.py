"""Ranked lexical search: exact top-k BM25 retrieval using ball trees.

A score is the inner product of two sparse integer vectors: the query's term frequencies and the
document's term weights. Only query terms affect the score, so a single scan reduces every document
to those. Each task then builds ball trees over its own partition and searches them locally. Only
term counts and each task's top-k results are shuffled, so a term that occurs in every document
causes no skew.

Queries are processed in blocks of bounded size, and the corpus is scanned once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloom.llm.ball_tree import BallNode, TopK, build_tree, search_tree
from chromaloom.llm.batches import (
    EncodedWords,
    blocks,
    byte_view,
    to_list_array,
    lengths_to_offsets,
    pack_rows,
    slice_by_weight,
)
from chromaloom.llm.frames import (
    with_join_hint,
    sanitize_text,
    store,
    sum_count_vectors,
    select_texts,
)
from chromaloom.utils.sizing import shuffle_partitions
from chromaloom.utils.sql import assign, over, union

# BM25's k1 in tenths and b in hundredths, and the fixed-point value of a fully saturated term frequency.
K1_TENTHS = 12
B_HUNDREDTHS = 25
_SATURATED = 10**6

_QUERY_BLOCK_BYTES = 4 * 2**20
# Task memory per top-k entry of a query, in addition to the query text.
_BYTES_PER_LEADER = 4
_COORDINATES_PER_TREE = 2**19
# A sample of one in this many documents is searched first. Its top-k results set the score threshold for the rest.
_VANGUARD = 8
_AFTER_ALL_IDS = 2**63 - 1
# Terms consist of ASCII letters, digits and non-ASCII characters. Any other byte is mapped to a space.
_TERM_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class _TermWeighting:
    """Corpus statistics used to convert term counts into BM25 vector coordinates."""

    n_documents: int
    n_terms: int
    term_weights: np.ndarray

    def coordinates(
        self,
        lengths: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        # The product of a document length and the document count can overflow int64.
        relative_lengths = (
            lengths.astype(object) * B_HUNDREDTHS * self.n_documents // self.n_terms
        ).astype(np.int64)
        length_norms = K1_TENTHS * (100 - B_HUNDREDTHS + relative_lengths)
        scaled_counts = 1000 * counts.astype(np.int64)
        return self.term_weights[terms] * (
            _SATURATED * scaled_counts // (scaled_counts + length_norms[rows])
        )


def search(
    documents: DataFrame, queries: DataFrame, k: int = 20, query_id: str = "item_id"
) -> DataFrame:
    """Return (`query_id`, rank, doc_id, score) for the top `k` documents matching each query's `text`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A term's IDF
    is floor(1000 ln((2N + 2) / (2 df + 1))), counted once per occurrence in the query; the rest of BM25
    uses integer arithmetic. Only positive scores are ranked, from 1, with ties broken by ascending doc_id.

    A null text has no terms, so it matches nothing as a query or a document and does not count towards N.
    Long texts are not truncated. Every document row is counted and ranked, including duplicates, and a
    null doc_id sorts last among ties. Queries are deduplicated by id and text; a null id is treated like
    any other. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    unique_queries = queries.select(
        F.col(query_id).alias("id"), sanitize_text("text").alias("text")
    ).distinct()
    unique_queries = store(
        unique_queries.withColumn("query", F.monotonically_increasing_id())
    )
    n_bytes = (
        unique_queries.selectExpr(
            f"sum(octet_length(text) + {_BYTES_PER_LEADER * k}L)"
        ).first()[0]
        or 0
    )
    n_blocks = n_bytes // _QUERY_BLOCK_BYTES + 1
    query_blocks = (
        unique_queries.filter(f"pmod(xxhash64(query), {n_blocks}) = {block}")
        for block in range(n_blocks)
    )
    ranked = union(
        *(
            _search_block(select_texts(documents), block.drop("id").toArrow(), k)
            for block in query_blocks
        )
    )
    return ranked.join(
        with_join_hint(
            unique_queries.drop("text"), "coalesce(octet_length(string(id)), 0)"
        ),
        "query",
    ).select(
        F.col("id").alias(query_id),
        "rank",
        F.expr(f"nullif(document, {_AFTER_ALL_IDS}) AS doc_id"),
        "score",
    )


def _search_block(texts: DataFrame, block: pa.Table, k: int) -> DataFrame:
    """Return (query, document, score, rank) for one block of queries."""
    words = _tokenize_terms(block["text"].combine_chunks())
    n_distinct, terms, counts = _count_terms_per_row(
        words.rows, words.codes, len(block)
    )
    offsets = lengths_to_offsets(n_distinct)[1:-1]
    queries = dict(
        zip(
            block["query"].to_pylist(),
            zip(np.split(terms, offsets), np.split(counts, offsets)),
        )
    )

    schema = "document long, length long, terms array<int>, counts array<int>"
    vectors = store(
        texts.mapInArrow(partial(_count_terms, vocabulary=words.vocabulary), schema)
    )
    weighting = _compute_weighting(vectors, len(words.vocabulary))

    def find_local_top_k(documents: str, floors: dict[int, int]) -> DataFrame:
        search_fn = partial(
            _search_partition, weighting=weighting, queries=queries, floors=floors, k=k
        )
        candidates = vectors.filter(f"size(terms) > 0 AND {documents}")
        return candidates.mapInArrow(search_fn, "query long, document long, score long")

    in_sample = f"pmod(xxhash64(document), {_VANGUARD}) = 0"
    sample_top_k = store(_merge_top_k(find_local_top_k(in_sample, {}), k))
    floors = dict(sample_top_k.filter(f"rank = {k}").select("query", "score").collect())
    return store(
        _merge_top_k(
            union(
                sample_top_k.drop("rank"), find_local_top_k(f"NOT {in_sample}", floors)
            ),
            k,
        )
    )


def _compute_weighting(vectors: DataFrame, n_query_terms: int) -> _TermWeighting:
    n_documents, n_terms = vectors.selectExpr(
        "count_if(length > 0)", "coalesce(sum(length), 0)"
    ).first()
    doc_freqs = sum_count_vectors(
        vectors.select("terms"),
        lambda batch: np.bincount(batch["terms"].flatten(), None, n_query_terms),
        n_query_terms,
    )
    idf = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * doc_freqs + 1)))
    return _TermWeighting(n_documents, n_terms, idf.astype(np.int64))


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge the per-task top-k results in two stages, so that no single task receives all of them."""
    n_salts = max(1, round(shuffle_partitions(candidates.sparkSession) ** 0.5))
    top_k = assign(candidates, lane=f"pmod(xxhash64(document), {n_salts})")
    for partition_keys in (["query", "lane"], ["query"]):
        top_k = assign(
            top_k, rank=f"row_number() {over(partition_keys, 'score DESC, document')}"
        ).filter(f"rank <= {k}")
    return top_k.drop("lane")


def _tokenize_terms(texts: pa.Array) -> EncodedWords:
    data, offsets = byte_view(texts)
    return EncodedWords.of(
        pack_rows(_TERM_BYTES[data], np.diff(offsets)).view(pa.string())
    )


def _count_terms_per_row(
    rows: np.ndarray, terms: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct terms per row, those terms, and their counts."""
    pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    return np.bincount(pairs >> 32, minlength=n_rows), pairs & (2**32 - 1), counts


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield each document's `length` in terms and its counts for the terms in `vocabulary`."""
    for texts in blocks(batches):
        words = _tokenize_terms(texts["text"])
        term_ids = words.places_in(vocabulary)[words.codes]
        in_vocabulary = term_ids < len(vocabulary)
        n_distinct, terms, counts = _count_terms_per_row(
            words.rows[in_vocabulary], term_ids[in_vocabulary], len(texts)
        )
        columns = {
            "document": texts["doc_id"].fill_null(_AFTER_ALL_IDS),
            "length": words.lengths,
            "terms": to_list_array(terms.astype(np.int32), n_distinct),
            "counts": to_list_array(counts.astype(np.int32), n_distinct),
        }
        yield pa.record_batch(columns)


def _build_trees(
    batches: Iterator[pa.RecordBatch], weighting: _TermWeighting
) -> Iterator[BallNode]:
    for batch in batches:
        sizes = batch["terms"].value_lengths().to_numpy()
        for chunk in slice_by_weight(sizes, _COORDINATES_PER_TREE):
            ids, lengths = (
                batch[name][chunk].to_numpy() for name in ("document", "length")
            )
            terms, counts = (
                batch[name][chunk].flatten().to_numpy() for name in ("terms", "counts")
            )
            rows = np.repeat(np.arange(len(ids)), sizes[chunk])
            yield build_tree(
                ids, rows, terms, weighting.coordinates(lengths, rows, terms, counts)
            )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    weighting: _TermWeighting,
    queries: dict[int, tuple[np.ndarray, np.ndarray]],
    floors: dict[int, int],
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Search a partition's trees sequentially, using the top-k results so far to prune later trees."""
    top_k = {query: TopK(k, floors.get(query, 1)) for query in queries}
    for tree in _build_trees(batches, weighting):
        for query, (terms, counts) in queries.items():
            search_tree(tree, terms, counts, top_k[query])
    results = np.array(
        [(query, *hit) for query in queries for hit in top_k[query].ranked()], np.int64
    )
    yield pa.record_batch(
        dict(zip(("query", "document", "score"), results.reshape(-1, 3).T))
    )

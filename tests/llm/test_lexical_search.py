import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chromaloom.llm import lexical_search
from chromaloom.llm.ball_tree import TopK, build_tree, search_tree
from chromaloom.llm.lexical_search import search
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    make_rows_with_duplicates,
)


def tokenize_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(doc_rows, query_rows, k):
    """Return the top k results per query, scoring every document with BM25 in exact Python integers."""
    doc_terms = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in doc_rows
        if tokenize_terms(text)
    ]
    n_docs = len(doc_terms)
    total_terms = sum(counts.total() for _, counts in doc_terms)
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)

    def score_term(term, counts):
        length_norm = 75 + 25 * counts.total() * n_docs // total_terms
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        return idf * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))

    results = []
    for item_id, text in set(query_rows):
        scores = [
            (doc_id, sum(score_term(term, counts) for term in tokenize_terms(text)))
            for doc_id, counts in doc_terms
        ]
        top_k = sorted(
            (s for s in scores if s[1] > 0), key=lambda s: (-s[1], s[0] is None, s[0])
        )[:k]
        results += [(item_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return Counter(results)


def run_search(spark, doc_rows, query_rows, k):
    queries_df = with_conflicting_columns(
        create_local_df(spark, query_rows, "item_id long, text string")
    )
    return Counter(
        map(tuple, search(documents(spark, doc_rows), queries_df, k).collect())
    )


def build_tree_from_points(points):
    rows, terms = np.nonzero(points)
    return build_tree(np.arange(len(points)), rows, terms, points[rows, terms])


def search_top_k(tree, query, k):
    top_k, terms = TopK(k, 1), np.flatnonzero(query)
    n_scored = search_tree(tree, terms, query[terms], top_k)
    return top_k.ranked(), n_scored


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.integers(1, 12),
    st.sampled_from([0, 10**6, 10**13]),
)
def test_upper_bounds_hold_and_top_k_is_exact(seed, n_points, n_terms, offset):
    rng = np.random.default_rng(seed)
    points = (offset + rng.integers(1, 4, (n_points, n_terms))) * (
        rng.random((n_points, n_terms)) < 2 * rng.random()
    )
    query = rng.integers(0, 4, n_terms)
    tree = build_tree_from_points(points)
    scores = points @ query

    def check_bounds_and_collect_ids(ball):
        ids = (
            np.concatenate(
                [check_bounds_and_collect_ids(child) for child in ball.children]
            )
            if ball.children
            else ball.ids
        )
        assert ball.bound(*ball.project(np.arange(n_terms), query)) >= scores[ids].max()
        return ids

    assert sorted(check_bounds_and_collect_ids(tree)) == list(range(n_points))
    assert (
        search_top_k(tree, query, 5)[0]
        == sorted(((i, s) for i, s in enumerate(scores) if s), key=lambda e: -e[1])[:5]
    )


def test_prunes_unrelated_topics_and_excess_duplicates():
    rng = np.random.default_rng(0)
    topics = np.kron(
        np.eye(8, dtype=np.int64), np.ones((256, 10), np.int64)
    ) * rng.integers(90, 110, (2048, 80))
    query = (np.arange(80) < 5).astype(np.int64)
    assert (
        search_top_k(build_tree_from_points(rng.permutation(topics)), query, 10)[1]
        <= 2048 // 4
    )
    top_k, n_scored = search_top_k(
        build_tree_from_points(np.ones((2048, 80), np.int64)), query, 3
    )
    assert top_k == [(0, 5), (1, 5), (2, 5)] and n_scored <= 32


def test_ranking_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = random.Random(3)
    duplicate_text = random_text(rng, 30)
    texts = [
        *(random_text(rng, rng.randrange(1, 120)) for _ in range(500)),
        *[duplicate_text] * 250,
        "Don't_SPLIT é-É 42",
    ]
    doc_rows = [
        *make_rows_with_duplicates([*texts, *EDGE_CASE_TEXTS]),
        (None, duplicate_text),
        (None, "orphan"),
    ]
    query_texts = [
        duplicate_text,
        "ha ha one TWO",
        "split É é 42",
        "orphan",
        "absent",
        "",
        None,
    ]
    query_texts += [random_text(rng, 12) for _ in range(15)]
    query_rows = [*make_rows_with_duplicates(query_texts), (None, "漢字かな ÄÖ")]
    assert run_search(spark, doc_rows, query_rows, 7) == brute_force(
        doc_rows, query_rows, 7
    )


def test_results_are_independent_of_query_block_and_tree_size(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_QUERY_BLOCK_BYTES", 200)
    monkeypatch.setattr(lexical_search, "_COORDINATES_PER_TREE", 100)
    rng = random.Random(4)
    doc_rows, query_rows = (
        list(enumerate(random_text(rng, size) for _ in range(n)))
        for n, size in ((300, 50), (6, 8))
    )
    assert run_search(spark, doc_rows, query_rows, 3) == brute_force(
        doc_rows, query_rows, 3
    )


def test_empty_tables_and_invalid_k(spark):
    assert not run_search(spark, [], [(1, "word")], 5)
    assert not run_search(spark, [(1, "word"), (2, None)], [], 5)
    with pytest.raises(ValueError):
        run_search(spark, [], [], 0)

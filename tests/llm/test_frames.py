"""Test the shared helpers for batching, skewed joins and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chromaloom.llm import frames
from chromaloom.llm.batches import EncodedWords, blocks, align_batches_to_key
from chromaloom.llm.components import connected_components, union_find
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import documents
from tests.support import rows


@given(st.lists(st.text(" \t\n\v\xa0abé")), st.integers(0, 3))
def test_encoded_words_match_whitespace_split(texts, offset):
    words = EncodedWords.of(pa.array(texts, pa.string())[offset:])
    actual = [
        (row, word.encode())
        for row, word in zip(words.rows, words.vocabulary.take(words.codes).to_pylist())
    ]
    assert actual == [
        (row, word)
        for row, text in enumerate(texts[offset:])
        for word in text.encode().split()
    ]


@given(st.lists(st.integers(-2, 3)), st.integers(1, 4))
def test_aligned_batches_preserve_rows_and_do_not_split_keys(keys, batch_size):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "text": pa.array(["abc"] * len(keys), pa.string()),
        }
    )
    groups = [
        batch["key"].to_pylist()
        for batch in align_batches_to_key(
            blocks(table.to_batches(batch_size), 7), "key"
        )
    ]
    assert sum(groups, []) == sorted(keys) and sum(
        len(set(group)) for group in groups
    ) == len(set(keys))


@pytest.mark.parametrize(
    "limit, strategy",
    [(frames.MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_broadcast_and_salted_joins_return_same_rows(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    facts_df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = frames.store(facts_df.filter("key < 200").groupBy("key").count())
    joined_df = frames.skew_aware_left_join(facts_df, lookup_df, "key", "count", "id")
    assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()
    assert rows(joined_df, "id", "count") == [
        (i, 100 if i % 3 == 0 else 1 if i < 200 else None) for i in range(300)
    ]


def test_labelled_sample_is_bounded_and_skips_null_labels(spark):
    labels_df = create_local_df(
        spark,
        [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (3, 1)],
        "doc_id long, toxic int",
    )
    corpus = documents(spark, ["a", "b", None, "d", "e"])
    assert rows(frames.sample_labelled_texts(corpus, labels_df, "toxic", 9)) == [
        (0, "a", 1),
        (2, "", 0),
        (3, "d", 1),
    ]
    assert frames.sample_labelled_texts(corpus, labels_df, "toxic", 2).count() == 2


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(900), 900)
    chain = nodes[:60]
    star = nodes[60:600]
    others = nodes[600:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star[1:]),
        *(rng.sample(others, 2) for _ in range(120)),
    ]
    roots = list(range(900))
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])

    assert union_find(np.arange(900), *np.array(edges).T).tolist() == roots
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "node long, parent long"
    )
    assert rows(connected_components(edges_df)) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]

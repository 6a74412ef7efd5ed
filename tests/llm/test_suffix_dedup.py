"""Test substring deduplication against a brute-force sliding-window reference."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chromaloom.llm import frames, suffix_dedup
from chromaloom.llm.suffix_dedup import remove_repeats
from chromaloom.llm.suffixes import longest_previous_factors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_rows_with_duplicates,
)
from tests.support import rows, run_length_encode


def brute_force(records, min_bytes):
    seen, results = set(), {}
    for doc_id, text in sorted(dict(records).items()):
        content = (text or "").encode()
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - min_bytes + 1):
            if (window := content[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = True
            seen.add(window)
        spans = [
            (start, stop)
            for start, stop, is_duplicate in run_length_encode(duplicate_mask.tolist())
            if is_duplicate
        ]
        results[doc_id] = (
            doc_id,
            len(content),
            spans,
            np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes(),
        )
    return sorted(results[doc_id] for doc_id, _ in records)


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60), st.integers(1, 6)
)
def test_longest_previous_factors_match_brute_force(values, depth):
    prefixes = [
        bytes(values[start : start + depth]) for start in range(len(values) - depth + 1)
    ]
    expected = [
        max(
            (
                len(os.path.commonprefix([prefix, previous]))
                for previous in prefixes[:i]
            ),
            default=0,
        )
        for i, prefix in enumerate(prefixes)
    ]
    assert (
        longest_previous_factors(
            np.array(values, np.uint8), np.arange(len(prefixes)), depth
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "min_bytes, bucket_runs, limit",
    [
        (100, 50_000, frames.MAX_BROADCAST_BYTES),
        (100, 3, 0),
        (7, 40, frames.MAX_BROADCAST_BYTES),
    ],
)
def test_removes_duplicate_substrings_and_keeps_first_occurrence(
    spark, monkeypatch, min_bytes, bucket_runs, limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    rng = random.Random(20)
    passages = [random_text(rng, 60) for _ in range(3)]
    overlapping_texts = [
        "".join(
            random_text(rng, rng.randrange(30))
            + rng.choice(passages)[rng.randrange(200) :]
            for _ in range(3)
        )
        for _ in range(50)
    ]
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        overlapping_texts[0],
        long_text[30_000:120_000],
        "é" * 80,
        "è" + "é" * 50,
        "ũ" + "é" * 50 + "è",
    ]
    records = make_rows_with_duplicates(texts)
    assert rows(
        remove_repeats(documents(spark, records), min_bytes, bucket_runs)
    ) == brute_force(records, min_bytes)


def test_min_bytes_is_exact_and_matches_do_not_span_documents(spark):
    records = [
        (1, "abc"),
        (2, "def"),
        (3, "bcde"),
        (4, "xbcdx"),
        (5, "xbcdex"),
        (-9, "zzzzz"),
        (None, "bcde"),
    ]
    actual = rows(
        remove_repeats(documents(spark, records, partitions=1), min_bytes=4),
        "doc_id",
        "kept",
    )
    assert actual == [
        (None, b"bcde"),
        (-9, b"z"),
        (1, b"abc"),
        (2, b"def"),
        (3, b"bcde"),
        (4, b"xbcdx"),
        (5, b"x"),
    ]


def test_periodic_text_is_deduplicated_without_an_excerpt_per_period(
    spark, monkeypatch
):
    stored_dfs, rng = [], random.Random(23)
    monkeypatch.setattr(
        suffix_dedup,
        "store",
        lambda df: stored_dfs.append(frames.store(df)) or stored_dfs[-1],
    )
    patterns = ["ab", "é-", "0123456789", random_text(rng, 11)]
    records = list(
        enumerate(
            [
                "=" * 10**6,
                *(f"{p * 9_000}!{p * 70}" for p in patterns),
                "x" + "=" * 100,
                "ba" * 50,
            ]
        )
    )
    assert rows(remove_repeats(documents(spark, records))) == brute_force(records, 100)
    excerpts_df = next(
        stored_df for stored_df in stored_dfs if "bucket" in stored_df.columns
    )
    assert excerpts_df.selectExpr("sum(length(excerpt))").first()[0] < 50_000


def test_handles_empty_input_and_null_text(spark):
    assert rows(remove_repeats(documents(spark, []))) == []
    assert rows(remove_repeats(documents(spark, [None]))) == [(0, 0, [], b"")]

"""Test BPE merge replay against tiktoken and a reference implementation that merges one pair at a time."""

import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chromaloom.llm import bpe
from chromaloom.llm.merge_replay import MergeTable, replay_merges
from chromaloom.llm.queries import load_multilingual_ranks
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_rows_with_duplicates
from tests.support import rows


@pytest.fixture(scope="module")
def table():
    return load_multilingual_ranks()


def build_tiktoken_encoding(merge_table):
    ranks = {
        token: rank for rank, token in enumerate(merge_table.spellings.to_pylist())
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(word, ranks):
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=30), max_size=8),
)
def test_replay_merges_matches_reference_for_arbitrary_rank_order(tokens, words):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(str.encode, tokens)]
        )
    }
    actual = replay_merges(pa.array(words, pa.string()), MergeTable(ranks))
    assert actual.to_pylist() == [
        reference_bpe_encode(word.encode(), ranks) for word in words
    ]


def test_encode_matches_tiktoken_and_round_trips(spark, table):
    tiktoken_encoding = build_tiktoken_encoding(table)
    assigned_chars = [
        chr(code_point)
        for code_point in range(0x30000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    rng = random.Random(5)
    unicode_text = "".join(
        f"{char}{rng.choice(['', ' ', '  ', 'a', '1', '.'])}"
        for char in assigned_chars[:9000] + assigned_chars[::37]
    )
    input_rows = make_rows_with_duplicates(
        [
            *EDGE_CASE_TEXTS,
            "it's  WE'LL\r\n\n 1,024 <|endoftext|>   ",
            " " * 500,
            unicode_text,
        ]
    )

    encoded_df = bpe.encode(documents(spark, input_rows), table)
    expected = sorted(
        (i, tiktoken_encoding.encode_ordinary(text or "")) for i, text in input_rows
    )
    assert rows(encoded_df) == [(i, len(ids), ids) for i, ids in expected]
    packed_df = bpe.encode(
        documents(spark, input_rows), table, packed=True, with_decoded=True
    )
    assert rows(packed_df, "doc_id", "token_ids") == [
        (i, np.array(ids, "<u4").tobytes()) for i, ids in expected
    ]
    expected_decoded = sorted((i, (text or "").encode()) for i, text in input_rows)
    assert (
        rows(bpe.decode(encoded_df, table))
        == rows(bpe.decode(packed_df, table))
        == expected_decoded
    )
    assert rows(packed_df, "doc_id", "decoded") == expected_decoded


@pytest.mark.parametrize("limit", [None, "_MAX_WORD_BYTES", "_MAX_NUMBERED_BYTES"])
def test_token_ids_are_independent_of_block_batching(table, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(bpe, limit, 60)
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    corpus = pa.table({"doc_id": range(len(texts)), "text": texts})
    encoded_blocks = bpe._encode_blocks(
        iter(corpus.to_batches(2)), table, regex.compile(bpe.SPLIT_PATTERN)
    )
    actual = [
        row
        for doc_ids, ids in encoded_blocks
        for row in zip(doc_ids.to_pylist(), ids.to_pylist(), strict=True)
    ]
    assert actual == list(
        enumerate(map(build_tiktoken_encoding(table).encode_ordinary, texts))
    )


def test_invalid_token_ids_decode_to_null(spark, table):
    token_id_lists = [None, [], [None], [-1], [10**6], [int(table.byte_ids[65])]]
    decoded_df = bpe.decode(
        create_local_df(
            spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
        ),
        table,
    )
    assert rows(decoded_df) == list(enumerate([None, b"", None, None, None, b"A"]))


def test_handles_empty_input_and_null_text(spark, table):
    assert rows(bpe.decode(bpe.encode(documents(spark, []), table), table)) == []
    assert rows(
        bpe.encode(documents(spark, [None]), table, packed=True, with_decoded=True)
    ) == [(0, 0, b"", b"")]

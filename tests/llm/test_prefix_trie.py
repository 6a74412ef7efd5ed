"""Tests for the prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from chromaloom.llm import frames, prefix_trie
from chromaloom.llm.prefix_trie import build_prefix_trie
from chromaloom.llm.queries import prefix_sharing_report
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import rows, session_settings


def make_turns_df(spark, turns):
    df = create_local_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return with_conflicting_columns(df).selectExpr(
        "*", "0 AS path", "0 AS code", "0 AS node", "0 AS depth"
    )


def brute_force(turns, empty_conv_ids=()):
    """Compute the expected prefix sharing report by enumerating every prefix."""
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, conv_turns in sorted(turns_by_conv.items()):
        path = tuple(turn[2:] for turn in sorted(conv_turns))
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_chars = defaultdict(int)
    report = []
    for path in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[path] += not child_counts[path]
        saved_chars[path] += (
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1]) if path else 0
        )
        digest = hashlib.sha256(",".join(terminal_ids[path]).encode()).hexdigest()
        counts = (
            len(ids_by_prefix[path]),
            child_counts[path],
            leaf_counts[path],
            saved_chars[path],
        )
        report.append(
            (
                ids_by_prefix[path][0],
                len(path),
                ids_by_prefix[path[:-1]][0] if path else None,
                *counts,
                digest,
            )
        )
        if path:
            child_counts[path[:-1]] += 1
            leaf_counts[path[:-1]] += leaf_counts[path]
            saved_chars[path[:-1]] += saved_chars[path]
    return sorted(report, key=lambda node: node[:2])


@pytest.mark.parametrize("longest", [1, 8, 37])
def test_branching_conversations_match_brute_force(spark, longest):
    rng = random.Random(longest)
    paths = [["x" * depth for depth in range(longest)]]
    for _ in range(150):
        prefix = rng.choice(paths)[: rng.randrange(longest + 1)]
        paths.append(
            [*prefix, *rng.choices(["yes", "nö", "🙂"], k=rng.randrange(12))][:longest]
        )
    turns = [
        (n, 3 * depth, "user", text)
        for n, path in enumerate(paths, -5)
        for depth, text in enumerate(path)
    ]
    rng.shuffle(turns)
    assert rows(prefix_sharing_report(make_turns_df(spark, turns))) == brute_force(
        turns
    )


def test_handles_nulls_ties_duplicates_and_empty_conversations(spark):
    turns = [
        *(
            (1, None, None, None),
            (1, 0, "b", "z"),
            (1, 0, "a", "é"),
            (1, 0, "a", "y"),
            (1, 5, "a", "y"),
        ),
        *(
            (2, 1, "", ""),
            (2, 2, "a", "y"),
            (2, 3, "a", "é"),
            (2, 4, "b", "z"),
            (2, 4, "b", "z"),
        ),
        *(
            (3, 0, "ab", "c"),
            (4, 0, "a", "bc"),
            (5, None, "z", ""),
            (5, None, "a", "bc"),
            (None, 0, "a", "lost"),
        ),
        *(
            (10 + copy, turn, "user", text)
            for copy in range(2)
            for turn, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]
    conversations_df = create_local_df(
        spark, [(0,), (0,), (1,), (99,), (None,)], "conv_id long"
    )
    assert rows(
        prefix_sharing_report(make_turns_df(spark, turns), conversations_df)
    ) == brute_force(turns, (0, 99))


def test_large_duplicate_groups_are_hashed_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_IDS_PER_ROW", 10)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    turns = [
        (n * 7, turn, "user", f"{n % 3 or n}" * turn)
        for n in range(900)
        for turn in range(2)
    ]
    with session_settings(spark, 5):
        assert rows(prefix_sharing_report(make_turns_df(spark, turns))) == brute_force(
            turns
        )


def test_parent_links_connect_every_terminal_node_to_root(spark):
    trie = build_prefix_trie(
        make_turns_df(
            spark, [(n, turn, "user", "same") for n in range(1, 8) for turn in range(n)]
        )
    )
    parents = {bytes(row.node): row.parent for row in trie.nodes.collect()}
    for conv_id, node in trie.ends.collect():
        for _ in range(conv_id + 1):
            node = parents[bytes(node)]
        assert node is None


def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(spark):
    assert prefix_sharing_report(make_turns_df(spark, [])).collect() == []
    conversations_df = create_local_df(spark, [(4,), (10,)], "conv_id long")
    assert rows(
        prefix_sharing_report(make_turns_df(spark, []), conversations_df)
    ) == brute_force([], (4, 10))

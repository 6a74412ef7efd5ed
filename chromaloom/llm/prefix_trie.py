"""A trie of conversation prefixes, built by van Emde Boas recursion, to measure the savings from prefix sharing.

A forest of height H is split at H/2. Each prefix that reaches the split is hashed to a node id, which
becomes the root of a lower forest. The upper trie and all lower forests are again forests, of height
H/2, and are rows of one table that is split as a whole in the next step. Identical paths are merged at
every step, and after log H steps each path is a single edge.

Totals are then aggregated bottom-up. A node contributes to the lower forests that enclose it, and each
forest's total is added to the upper path that leads to its root. Every step is a sum with map-side
partial aggregation, so a prefix shared by most conversations does not cause skew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chromaloom.llm.batches import to_list_array, runs
from chromaloom.llm.frames import (
    with_join_hint,
    skew_aware_left_join,
    sanitize_text,
    store,
)
from chromaloom.utils.sql import aggregate, assign, union

# Sizes in bytes. A node id is a truncated SHA-256 digest. A turn is such a digest plus four bytes for its text length.
_NAME = 16
_TURN = _NAME + 4
_ROOT = f"X'{'00' * _NAME}'"
# `roots` concatenates the root ids of the nested forests that contain a path, outermost first.
_OWN_ROOT = f"substr(roots, -{_NAME})"
# Conversation ids that end at a node are collected into one row up to this limit, and streamed above it.
_IDS_PER_ROW = 50_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one `nodes` row per distinct prefix and one `ends` row (conv_id, node) per conversation's last node.

    Each node has its `node` id, `parent` and `depth`; the minimum `conv_id` and the count `n_convs` of
    the conversations with that prefix; `parent_conv_id` and `n_children`; and, for its subtree,
    `n_leaves` and `saved_tokens`: the code points of text saved by storing shared prefixes only once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie from (conv_id, turn, role, text) rows. Conversations in `conv_ids` with no turns end at the root.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or text is
    treated as empty. A duplicate row counts as another turn, and rows with a null conv_id are ignored.
    Texts of any length are compared in full, by 128 bits of their SHA-256, and each conversation is held
    in one row at 20 bytes per turn. Other columns are ignored. With no conversations, the trie has no nodes.
    """
    paths = _build_paths(turns, conv_ids)
    max_depth = paths.selectExpr(f"max(length(path)) div {_TURN}").first()[0] or 0
    split_depths = [2**level for level in reversed(range(max_depth.bit_length()))]

    forests = paths.filter("length(path) > 0").selectExpr(
        f"{_ROOT} AS roots",
        "0L AS depth",
        "path",
        "binary(NULL) AS span",
        "1L AS n_convs",
        "conv_id",
    )
    for split_depth in split_depths:
        forests = aggregate(
            _split_paths(forests, split_depth),
            ["roots", "depth", "path", "span"],
            n_convs="sum(n_convs)",
            conv_id="min(conv_id)",
        )
    nodes = store(_with_node_counts(store(_build_nodes(forests, paths))))
    with_subtree_totals = assign(
        nodes.join(
            _aggregate_descendants(nodes, split_depths).hint("shuffle_hash"),
            "node",
            "left",
        ),
        n_leaves="n_leaves + coalesce(leaves_below, 0)",
        saved_tokens="saved_tokens + coalesce(saved_below, 0)",
    )
    # A parent with a single conversation has the same conv_id as its child, so only shared parents are joined.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS least", "n_children AS weight"
    )
    with_parent_conv_id = assign(
        skew_aware_left_join(
            with_subtree_totals,
            shared_parents.filter("weight > 0"),
            "parent",
            "weight",
            "node",
        ),
        parent_conv_id="if(depth > 0, coalesce(least, conv_id), NULL)",
    )
    count_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return PrefixTrie(
        with_parent_conv_id.select(
            "node", "parent", "depth", "conv_id", "parent_conv_id", *count_cols
        ),
        paths.selectExpr("conv_id", f"{_last_node_sql(split_depths)} AS node"),
    )


def digest_ends(ends: DataFrame) -> DataFrame:
    """Return (node, ends_sha256) for each node where conversations end, hashing their ascending, comma-joined ids.

    Long id lists are sorted and serialized across many tasks, then hashed incrementally in chunks.
    """
    hot_nodes = store(
        aggregate(ends, ["node"], n="count(*)").filter(f"n > {_IDS_PER_ROW}").drop("n")
    )
    hinted_hot_nodes = with_join_hint(hot_nodes)
    digest_sql = "sha2(array_join(sort_array(collect_list(conv_id)), ','), 256)"
    digests = aggregate(
        ends.join(hinted_hot_nodes, "node", "left_anti"),
        ["node"],
        ends_sha256=digest_sql,
    )
    if hot_nodes.isEmpty():
        return digests
    partitioned = ends.join(hinted_hot_nodes, "node", "left_semi").repartitionByRange(
        "node", "conv_id"
    )
    chunks = partitioned.sortWithinPartitions("node", "conv_id").mapInArrow(
        _serialize_conv_ids, "node binary, first long, ids binary"
    )
    sorted_chunks = (
        store(chunks).repartition("node").sortWithinPartitions("node", "first")
    )
    return union(
        digests,
        sorted_chunks.mapInArrow(_hash_conv_ids, "node binary, ends_sha256 string"),
    )


def _node_hash_sql(*parts: str) -> str:
    return f"unhex(left(sha2(concat({', '.join(parts)}), 256), {2 * _NAME}))"


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Encode each conversation's turns as one `path`. Texts are shuffled only for conversations that need a tie-break."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    sanitized = turns.select(
        conv_id, "turn", *(sanitize_text(name).alias(name) for name in ("role", "text"))
    )
    content_hash_sql = (
        f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * _NAME})"
    )
    encoded = assign(
        sanitized,
        code=f"{content_hash_sql} || lpad(hex(length(text)), {2 * (_TURN - _NAME)}, '0')",
    )
    if conv_ids is not None:
        encoded = encoded.unionByName(
            conv_ids.select(conv_id), allowMissingColumns=True
        )

    def aggregate_paths(df: DataFrame, order_by: str) -> DataFrame:
        sorted_turns_sql = f"sort_array(collect_list(struct({order_by}, code)) FILTER (WHERE code IS NOT NULL))"
        return aggregate(
            df.filter("conv_id IS NOT NULL"), ["conv_id"], turns=sorted_turns_sql
        ).selectExpr(
            "conv_id",
            "unhex(array_join(turns.code, '')) AS path",
            "size(array_distinct(turns.turn)) < size(turns) AS tied",
        )

    observation = Observation()
    paths = store(
        aggregate_paths(encoded, "turn").observe(
            observation, F.expr("count_if(tied) AS n_tied")
        )
    )
    if observation.get["n_tied"]:
        tied_conv_turns = encoded.join(
            with_join_hint(paths.filter("tied").select("conv_id")),
            "conv_id",
            "left_semi",
        )
        paths = union(
            paths.filter("NOT tied"),
            store(aggregate_paths(tied_conv_turns, "turn, role, text")),
        )
    return paths.drop("tied")


def _split_paths(forests: DataFrame, split_depth: int) -> DataFrame:
    """Split every `path`, which starts from a root at `depth`, after `split_depth` turns.

    `span` is the upper path from which the id of a path's last node is derived, or null until that is known.
    """
    upper_sql = f"substr(path, 1, {split_depth * _TURN})"
    lower_sql = f"substr(path, {split_depth * _TURN + 1})"
    reaches_split, exceeds_split = (
        f"length(path) {op} {split_depth * _TURN}" for op in (">=", ">")
    )
    stack_sql = f"""stack(2,
        roots, depth, {upper_sql}, if({reaches_split}, {upper_sql}, NULL),
        if({exceeds_split}, concat(roots, {_node_hash_sql(_OWN_ROOT, upper_sql)}), NULL), depth + {split_depth}, {lower_sql}, span
    ) AS (roots, depth, path, span)"""
    passthrough_cols = forests.drop("roots", "depth", "path", "span").columns
    return forests.selectExpr(stack_sql, *passthrough_cols).filter("roots IS NOT NULL")


def _last_node_sql(split_depths: Sequence[int]) -> str:
    """Return SQL for the id of the last node of `path`, chaining the hash at each split that the path reaches."""
    n_turns = f"int(length(path) div {_TURN})"
    upper_sql = f"substr(path, ({n_turns} & -2 * half) * {_TURN} + 1, half * {_TURN})"
    merge_sql = f"(root, half) -> if({n_turns} & half > 0, {_node_hash_sql('root', upper_sql)}, root)"
    return (
        f"aggregate(array({', '.join(map(str, split_depths))}), {_ROOT}, {merge_sql})"
        if split_depths
        else _ROOT
    )


def _build_nodes(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the root and the child node of every edge. A node belongs to one forest per set bit of its depth."""
    enclosing_roots_sql = f"substr(roots, 1, {_NAME} * bit_count(depth + 1))"
    children = assign(
        edges, parent=_OWN_ROOT, roots=enclosing_roots_sql, depth="depth + 1"
    )
    root = paths.selectExpr(
        f"{_ROOT} AS node",
        "0L AS depth",
        "count(*) AS n_convs",
        "min(conv_id) AS conv_id",
    )
    with_ids = assign(
        children,
        node=_node_hash_sql(_OWN_ROOT, "span"),
        size=f"bigint(conv(hex(substr(path, {_NAME + 1})), 16, 10))",
    )
    return with_ids.drop("path").unionByName(
        root.filter("n_convs > 0"), allowMissingColumns=True
    )


def _with_node_counts(nodes: DataFrame) -> DataFrame:
    child_counts = aggregate(
        nodes.selectExpr("parent AS node"), ["node"], n_children="count(*)"
    )
    return assign(
        nodes.join(child_counts.hint("shuffle_hash"), "node", "left"),
        n_children="coalesce(n_children, 0)",
        n_leaves="bigint(n_children IS NULL)",
        saved_tokens="(n_convs - 1) * coalesce(size, 0)",
    )


def _aggregate_descendants(nodes: DataFrame, split_depths: Sequence[int]) -> DataFrame:
    """Sum the leaves and saved tokens over each node's descendants, excluding the node itself.

    The forests whose totals are added to a node partition its descendants, so each is counted once.
    """
    agg_exprs = {"leaves_below": "sum(leaves_below)", "saved_below": "sum(saved_below)"}
    contributions = nodes.filter(
        "depth > 0 AND n_leaves + saved_tokens > 0"
    ).selectExpr(
        "concat(roots, node) AS roots",
        "n_leaves AS leaves_below",
        "saved_tokens AS saved_below",
        "explode(sequence(1, bit_count(depth))) AS nth",
    )
    forest_totals = aggregate(
        assign(contributions, node=f"substr(roots, nth * {_NAME} + 1, {_NAME})"),
        ["node"],
        **agg_exprs,
    )
    upper_paths = nodes.join(forest_totals.hint("shuffle_hash"), "node").selectExpr(
        f"{_OWN_ROOT} AS roots",
        "depth & (depth - 1) AS depth",
        "span AS path",
        "span",
        *agg_exprs,
    )
    for split_depth in split_depths[1:]:
        upper_paths = _split_paths(upper_paths, split_depth)
    return aggregate(assign(upper_paths, node=_OWN_ROOT), ["node"], **agg_exprs)


def _serialize_conv_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, counts = runs(batch["node"].dictionary_encode().indices.to_numpy())
        ids = pc.binary_join(
            to_list_array(batch["conv_id"].cast(pa.string()), counts), ","
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "node": batch["node"].take(starts),
                "first": batch["conv_id"].take(starts),
                "ids": ids,
            }
        )


def _hash_conv_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashers = {}
    for batch in batches:
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"]):
            separator = b"," if node in hashers else b""
            hashers.setdefault(node, hashlib.sha256()).update(separator + ids.as_py())
    if hashers:
        yield pa.record_batch(
            {
                "node": list(hashers),
                "ends_sha256": [hasher.hexdigest() for hasher in hashers.values()],
            }
        )

"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join.

Fingerprints follow Charikar 2002, and the join follows Afrati et al. 2014. Anchors are the codewords
of a covering code: every bit string has a *home* anchor within the covering radius. Replicating a
string to all anchors within that radius plus a threshold sends it to the home anchor of every string
within that Hamming distance threshold, so comparing within each anchor misses no pair.

A single code over all 64 bits would need thousands of replicas. However, two fingerprints that differ
in `d` bits differ in at most `d // 2` bits in one of their halves, so each half is covered separately
by the perfect (31, 26) Hamming code. For `d = 3` this gives at most 32 replicas over 2**27 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from chromaloom.llm.batches import (
    blocks,
    concat_ranges,
    runs,
    slice_by_weight,
    align_batches_to_key,
)
from chromaloom.llm.components import connected_components, union_find
from chromaloom.llm.frames import (
    with_join_hint,
    skew_aware_left_join,
    store,
    select_texts,
    with_group_min,
    exclude_documents,
)
from chromaloom.utils.sizing import repartition_for_expansion
from chromaloom.utils.sql import aggregate, assign

HASH_SEED = 42
CODE_BITS = 31
COVERING_RADIUS = 1
# Bit `i` of a codeword is included in the parity checks given by the set bits of `i + 1`.
_PARITY_CHECKS = [
    sum(1 << i for i in range(CODE_BITS) if (i + 1) >> check & 1) for check in range(5)
]
_SHINGLES_AT_ONCE = 2**15
_COMPARISONS_AT_ONCE = 2**20


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    slice_rows: int = 20_000,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, with the fingerprint as a signed long.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum id in the connected component. Null texts and texts without words have fingerprint 0 and
    are matched like any other. Duplicate rows get the same result; a row with a null id is grouped
    with the documents that have the same fingerprint. Long texts are not truncated. Other columns
    are ignored, and empty input gives an empty result.
    `slice_rows` only controls when a hot anchor's comparisons are split across tasks. It should
    exceed the typical load per anchor, which is one row for every four million documents.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 7:
        raise ValueError(
            "shingles need a word or more, and max_distance must be from 0 to 7"
        )
    fingerprints_df = store(fingerprints(documents, shingle_words))
    distinct_df = aggregate(
        fingerprints_df.filter("doc_id IS NOT NULL"),
        ["fingerprint"],
        doc_id="min(doc_id)",
    )
    components_df = connected_components(
        _find_links(distinct_df, max_distance, slice_rows)
    )
    joined_df = fingerprints_df.join(
        components_df.withColumnRenamed("node", "doc_id").hint("merge"),
        "doc_id",
        "left",
    )
    labelled_df = with_group_min(
        joined_df, "fingerprint", "coalesce(parent, doc_id)", "component_id"
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Duplicate rows are reduced to one. Rows with a null id cannot be identified, so all are kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats_df = aggregate(
        groups, ["doc_id"], leads="min(component_id) = doc_id", n_rows="count(*)"
    )
    affected_df = store(id_stats_df.filter("NOT leads OR n_rows > 1"))
    unaffected_df = exclude_documents(documents, affected_df)
    duplicate_ids_df = affected_df.filter("leads").select("doc_id")
    if duplicate_ids_df.isEmpty():
        return unaffected_df
    duplicate_rows_df = documents.join(
        with_join_hint(duplicate_ids_df),
        documents["doc_id"] == duplicate_ids_df["doc_id"],
        "left_semi",
    )
    return unaffected_df.union(duplicate_rows_df.dropDuplicates(["doc_id"]))


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint), where a bit is set if it is set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = block["text"].cast(pa.large_binary()).to_pylist()
            fingerprint_bytes = b"".join(
                _compute_fingerprint(text, shingle_words) for text in texts
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "fingerprint": np.frombuffer(fingerprint_bytes, np.int64),
                }
            )

    return select_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for chunk in batched(hashes, _SHINGLES_AT_ONCE):
        bits = np.unpackbits(np.array(chunk, np.uint64).view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _replicate_to_anchors(halves_df: DataFrame, reach: int) -> DataFrame:
    """Replicate each row to every `anchor` within Hamming distance `reach` of its `half`.

    A flip mask turns a bit string into a codeword exactly when the two have the same syndrome.
    """
    masks_by_syndrome: list[list[str]] = [[] for _ in range(2 ** len(_PARITY_CHECKS))]
    for weight in range(reach + 1):
        for bits in combinations(range(CODE_BITS), weight):
            mask = sum(1 << bit for bit in bits)
            syndrome = sum(
                ((mask & check).bit_count() & 1) << i
                for i, check in enumerate(_PARITY_CHECKS)
            )
            masks_by_syndrome[syndrome].append(f"{mask}L")
    lookup_expr = ", ".join(f"array({', '.join(masks)})" for masks in masks_by_syndrome)
    syndrome_expr = " + ".join(
        f"(bit_count(half & {check}) & 1) * {2**i}"
        for i, check in enumerate(_PARITY_CHECKS)
    )
    replicated_df = halves_df.selectExpr(
        "*", f"explode(array({lookup_expr})[{syndrome_expr}]) AS flip"
    )
    return assign(
        replicated_df,
        anchor="half ^ flip",
        at_home=f"bit_count(flip) <= {COVERING_RADIUS}",
    )


def _find_links(
    distinct_df: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return (node, parent) edges with the same connectivity as the near-duplicate pairs, without emitting every pair."""
    reach = COVERING_RADIUS + max_distance // 2
    # The bit above the code bits tags which half a value came from, so the halves never share an anchor.
    low_expr = f"fingerprint & {2**CODE_BITS - 1}L"
    high_expr = f"shiftrightunsigned(fingerprint, 32) | {2**CODE_BITS}L"
    halves_df = distinct_df.selectExpr(
        "*", f"explode(array({low_expr}, {high_expr})) AS half"
    )

    # Halves that occur once cannot cause skew: only a bounded number lie within `reach` of an anchor.
    repeated_halves_df = aggregate(halves_df, ["half"], n="count(*)").filter("n > 1")
    anchor_loads_df = aggregate(
        _replicate_to_anchors(repeated_halves_df, reach), ["anchor"], load="sum(n)"
    )
    hot_anchors_df = store(anchor_loads_df.filter(f"load > {slice_rows}"))
    replicated_df = skew_aware_left_join(
        _replicate_to_anchors(repartition_for_expansion(halves_df, "doc_id"), reach),
        hot_anchors_df,
        "anchor",
        "load",
        "doc_id",
    )

    # Salt each hot anchor into slices, and compare each pair of slices in its own cell.
    salted_df = assign(
        replicated_df, slices=f"coalesce(ceil(load / {slice_rows}), 1)"
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    )
    cell_expr = "anchor + shiftleft(least(own, other) * slices + greatest(own, other), 32) AS cell"
    cells_df = salted_df.selectExpr(cell_expr, "doc_id", "fingerprint", "at_home")

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_links(batch, max_distance)
            for batch in align_batches_to_key(batches, "cell")
        )

    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare_batches, "node long, parent long")
    )


def _find_spanning_links(cells: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each `at_home` row with every row in its cell, and return at most one edge per document."""
    simhashes = cells["fingerprint"].to_numpy().view(np.uint64)
    doc_ids, nodes = np.unique(cells["doc_id"].to_numpy(), return_inverse=True)
    starts, sizes = runs(cells["cell"].to_numpy())
    cell_start = np.repeat(starts, sizes)
    cell_size = np.repeat(sizes, sizes)
    probe_rows = np.flatnonzero(
        cells["at_home"].to_numpy(zero_copy_only=False) & (cell_size > 1)
    )
    roots = np.arange(len(doc_ids))
    for chunk in slice_by_weight(cell_size[probe_rows], _COMPARISONS_AT_ONCE):
        rows = probe_rows[chunk]
        left = np.repeat(rows, cell_size[rows])
        right = concat_ranges(cell_start[rows], cell_size[rows])
        is_match = np.bitwise_count(simhashes[left] ^ simhashes[right]) <= max_distance
        roots = union_find(roots, nodes[left[is_match]], nodes[right[is_match]])
    has_parent = roots != np.arange(len(doc_ids))
    return pa.record_batch(
        {"node": doc_ids[has_parent], "parent": doc_ids[roots[has_parent]]}
    )

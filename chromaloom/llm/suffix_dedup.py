"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A suffix whose LPF is at least `min_bytes` starts a duplicate of earlier text. Only suffixes with a
common prefix can produce such a match, so the corpus's suffix array is built in buckets:

1. Each suffix is keyed by its *anchor*, the minimizer of its first `min_bytes`. Adjacent suffixes
   usually share an anchor and are shuffled together as a run. An anchor that occurs once has no
   duplicate. Periodic text, whose runs are as short as its period, is compared with itself and
   resolved during the scan.
2. The bytes of the remaining runs are shuffled by anchor. Each task sorts its suffixes and derives
   the LPF values from the previous and next smaller positions.
3. An anchor too frequent for one task is salted. Suffixes that are the first occurrence within
   their salted bucket are then reshuffled by the hash of their prefix and sorted again.

Hashes are used only for partitioning. Every removal is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from chromaloom.llm.batches import (
    blocks,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    runs,
    align_batches_to_key,
)
from chromaloom.llm.frames import with_join_hint, skew_aware_left_join, store
from chromaloom.llm.suffixes import (
    longest_previous_factors,
    find_minimizer_runs,
    compute_window_hashes,
)
from chromaloom.utils.sizing import shuffle_partitions
from chromaloom.utils.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    aggregate,
    assign,
    over,
    union,
)

_RUNS = "anchor long, lane int, copies int, doc_id long, start int, n_suffixes int, settled boolean"
_FINDINGS = "doc_id long, start long, stop long, excerpt binary"
_SCAN_BYTES = 16 * 2**20
_SORT_BYTES = 16 * 2**20
# An anchor is salted once it has more runs than an average partition. This is the floor for that threshold.
_MIN_FAIR_SHARE = 1_000


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, bucket_runs: int = 50_000
) -> DataFrame:
    """Remove duplicate substrings and return (doc_id, n_bytes, spans, kept).

    A byte is removed if it lies in a substring of `min_bytes` that also starts earlier, either in a
    document with a smaller id or in the same document. Overlapping occurrences count, and matches
    never cross document boundaries. `spans` holds the removed byte ranges, which are maximal,
    half-open and sorted. `kept` holds the remaining bytes as binary, since a span may split a
    multi-byte character. A null text is treated as empty, and long texts are not truncated.
    Duplicate rows count as one document and get the same result; a row with a null id is left
    unchanged. Other columns are ignored, and empty input gives an empty result.
    `bucket_runs` limits how many runs a task sorts together and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    candidates_df = store(
        _find_runs_with_shared_anchor(texts.where("doc_id IS NOT NULL"), min_bytes)
    )
    skew_threshold = max(
        candidates_df.count() // shuffle_partitions(texts.sparkSession), _MIN_FAIR_SHARE
    )
    # Overlapping excerpts compress well in text order. Materializing them frees the shuffle data of the texts.
    excerpts_df = store(
        _excerpts(
            texts,
            candidates_df.where("NOT settled"),
            min_bytes,
            min(bucket_runs, skew_threshold),
        )
    )
    first_pass_df = store(_find_duplicate_ranges(excerpts_df, min_bytes))
    unresolved_df = first_pass_df.where("excerpt IS NOT NULL").selectExpr(
        "xxhash64(excerpt) AS bucket", "false AS partial", "doc_id", "start", "excerpt"
    )
    matched_df = union(
        first_pass_df.where("excerpt IS NULL"),
        _find_duplicate_ranges(unresolved_df, min_bytes),
    ).drop("excerpt")
    periodic_df = candidates_df.where("settled").selectExpr(
        "doc_id", "start", f"start + n_suffixes + {min_bytes - 1} AS stop"
    )
    duplicate_ranges_df = union(matched_df, periodic_df)
    return _remove_spans(texts, store(_merge_spans(duplicate_ranges_df)))


def _find_runs_with_shared_anchor(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the suffix runs whose anchor occurs more than once in the corpus.

    `lane` is a salt. In each block, an anchor's first run carries the block's count on lane 0. Later
    runs are already known to share the anchor and get their own lanes, so a hot anchor does not skew
    one partition.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _SCAN_BYTES):
            data, offsets = byte_view(block["text"])
            anchors, starts, sizes = find_minimizer_runs(
                data, offsets, min_bytes, min(32, -(-min_bytes // 3))
            )
            rows = np.searchsorted(offsets, starts, side="right") - 1
            is_periodic = _flag_periodic_runs(
                data, anchors, starts, starts + sizes + min_bytes - 1, rows
            )
            keep_idx = np.flatnonzero(~(is_periodic & np.roll(is_periodic, 1)))
            anchors, starts, rows, is_periodic = (
                values[keep_idx] for values in (anchors, starts, rows, is_periodic)
            )
            sizes = np.add.reduceat(sizes, keep_idx)
            codes, _ = pd.factorize(anchors)
            columns = {
                "anchor": anchors,
                "lane": np.where(
                    _is_first_occurrence(codes), 0, np.arange(len(codes))
                ).astype(np.int32),
                "copies": np.bincount(codes)[codes].astype(np.int32),
                "doc_id": block["doc_id"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "n_suffixes": sizes.astype(np.int32),
                "settled": is_periodic,
            }
            yield pa.record_batch(columns)

    runs_df = assign(
        texts.mapInArrow(scan_batches, _RUNS),
        copies=f"sum(copies) {over(['anchor', 'lane'])}",
    )
    return runs_df.where("copies > 1").drop("lane")


def _flag_periodic_runs(
    data: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Flag runs that have the same anchor as the previous run and duplicate the bytes at that run's start."""
    periods = np.zeros(len(starts), np.int64)
    periods[1:] = np.diff(starts) * (
        (anchors[1:] == anchors[:-1]) & (rows[1:] == rows[:-1])
    )
    is_periodic = np.zeros(len(starts), bool)
    group_starts, group_sizes = runs(periods)
    for first, count in zip(
        group_starts[periods[group_starts] > 0], group_sizes[periods[group_starts] > 0]
    ):
        group = slice(first, first + count)
        period = periods[first]
        low = starts[first]
        high = stops[first + count - 1]
        cumulative_mismatches = lengths_to_offsets(
            data[low:high] != data[low - period : high - period]
        )
        is_periodic[group] = (
            cumulative_mismatches[starts[group] - low]
            == cumulative_mismatches[stops[group] - low]
        )
    return is_periodic


def _excerpts(
    texts: DataFrame, candidates_df: DataFrame, min_bytes: int, bucket_runs: int
) -> DataFrame:
    """Extract each run's bytes and assign its bucket. A `partial` bucket holds one salt value of a hot anchor."""
    hot_anchors_df = store(
        aggregate(
            candidates_df.where(f"copies > {bucket_runs}"),
            ["anchor"],
            load="max(copies)",
        )
    )
    salt_expr = (
        f"pmod(xxhash64(doc_id, start), coalesce(ceil(load / {bucket_runs}), 1))"
    )
    bucketed_df = assign(
        skew_aware_left_join(
            candidates_df, hot_anchors_df, "anchor", "load", "doc_id, start"
        ),
        bucket=f"xxhash64(anchor, {salt_expr})",
        partial="load IS NOT NULL",
    )
    # The texts are the streamed side of the join, so each is read once regardless of how many runs it has.
    return texts.join(bucketed_df.hint("merge"), "doc_id").selectExpr(
        "bucket",
        "partial",
        "doc_id",
        "bigint(start) AS start",
        f"substring(text, start + 1, n_suffixes + {min_bytes - 1}) AS excerpt",
    )


def _find_duplicate_ranges(excerpts_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate byte ranges (null `excerpt`) and suffixes that need a second pass (non-null `excerpt`)."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_key(batches, "bucket"):
            yield from _search_buckets(batch, min_bytes)

    return (
        excerpts_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search_batches, _FINDINGS)
    )


def _search_buckets(batch: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    positions = batch.select(["doc_id", "start"]).to_pandas()
    sorted_batch = batch.take(
        positions.drop_duplicates().sort_values(["doc_id", "start"]).index.to_numpy()
    )

    # Identical excerpts have identical suffixes, so only the first needs sorting; the rest are duplicates.
    is_first = _is_first_occurrence(
        sorted_batch["excerpt"].dictionary_encode().indices.to_numpy()
    )
    duplicates = sorted_batch.filter(~is_first)
    yield _to_document_ranges(
        duplicates,
        np.arange(len(duplicates)),
        0,
        np.diff(byte_view(duplicates["excerpt"])[1]),
    )

    # Suffixes within one run cannot match each other, so the only excerpt in a bucket has no duplicate there.
    distinct = sorted_batch.filter(is_first)
    is_partial = distinct["partial"].to_numpy(zero_copy_only=False)
    is_candidate = (
        is_partial
        | pd.Series(distinct["bucket"].to_numpy()).duplicated(keep=False).to_numpy()
    )
    if not is_candidate.any():
        return
    candidates = distinct.filter(is_candidate)
    is_partial = is_partial[is_candidate]
    data, offsets = byte_view(candidates["excerpt"])
    n_suffixes = np.diff(offsets) - min_bytes + 1
    starts = concat_ranges(offsets[:-1], n_suffixes)
    rows = np.repeat(np.arange(len(candidates)), n_suffixes)
    is_duplicate = _compute_lpf_in_chunks(data, starts, min_bytes) >= min_bytes

    duplicate_idx = np.flatnonzero(is_duplicate)
    first_idx, lengths = runs(
        duplicate_idx + rows[duplicate_idx] - np.arange(len(duplicate_idx))
    )
    first_idx = duplicate_idx[first_idx]
    yield _to_document_ranges(
        candidates,
        rows[first_idx],
        starts[first_idx] - offsets[rows[first_idx]],
        lengths + min_bytes - 1,
    )

    unresolved_idx = np.flatnonzero(~is_duplicate & is_partial[rows])
    for chunk in np.array_split(
        unresolved_idx, 1 + len(unresolved_idx) * min_bytes // _SORT_BYTES
    ):
        prefixes = [
            data[start : start + min_bytes].tobytes()
            for start in starts[chunk].tolist()
        ]
        yield _to_document_ranges(
            candidates,
            rows[chunk],
            starts[chunk] - offsets[rows[chunk]],
            min_bytes,
            prefixes,
        )


def _compute_lpf_in_chunks(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Compute LPF values in chunks sized to the sort budget. Suffixes with equal prefixes hash to the same chunk."""
    n_chunks = 1 + len(starts) * depth // _SORT_BYTES
    chunk_ids = (
        compute_window_hashes(data, depth)[starts] % np.uint64(n_chunks)
        if n_chunks > 1
        else np.zeros(len(starts))
    )
    lpf = np.zeros(len(starts), np.int64)
    for chunk_id in range(n_chunks):
        lpf[chunk_ids == chunk_id] = longest_previous_factors(
            data, starts[chunk_ids == chunk_id], depth
        )
    return lpf


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code. Codes must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _to_document_ranges(
    excerpts: pa.RecordBatch,
    rows: np.ndarray,
    relative_starts: np.ndarray | int,
    lengths: np.ndarray | int,
    prefixes: list[bytes] | None = None,
) -> pa.RecordBatch:
    """Convert ranges within the given rows of `excerpts` to byte ranges within their documents."""
    starts = excerpts["start"].to_numpy()[rows] + relative_starts
    excerpt_col = (
        pa.nulls(len(rows), pa.binary())
        if prefixes is None
        else pa.array(prefixes, pa.binary())
    )
    doc_ids = excerpts["doc_id"].take(rows)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts,
            "stop": starts + lengths,
            "excerpt": excerpt_col,
        }
    )


def _merge_spans(copies: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges and collect them into a sorted array."""
    order_by = "start, stop"
    flagged_df = assign(
        copies,
        opens=f"start > coalesce(max(stop) {over(['doc_id'], order_by, FRAME_BEFORE_CURRENT_ROW)}, -1)",
    )
    numbered_df = assign(
        flagged_df, span=f"count_if(opens) {over(['doc_id'], order_by)}"
    )
    spans = aggregate(
        numbered_df, ["doc_id", "span"], start="int(min(start))", stop="int(max(stop))"
    )
    return aggregate(
        spans, ["doc_id"], spans="sort_array(collect_list(struct(start, stop)))"
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    joined_df = texts.join(with_join_hint(spans, "32 * size(spans)"), "doc_id", "left")
    with_length_df = assign(
        joined_df, n_bytes="length(text)", spans="coalesce(spans, array())"
    )
    # `array_join` only accepts strings; casting between binary and string preserves the bytes.
    gaps_expr = (
        "zip_with(array_prepend(spans.stop, 0), array_append(spans.start, n_bytes), "
        "(low, high) -> string(substring(whole, low + 1, high - low)))"
    )
    # Bind the text to a lambda argument, which unlike a binary column is not copied on every read.
    kept_expr = f"transform(array(text), whole -> binary(array_join({gaps_expr}, '')))[0] AS kept"
    return with_length_df.selectExpr(
        "doc_id", "bigint(n_bytes) AS n_bytes", "spans", kept_expr
    )

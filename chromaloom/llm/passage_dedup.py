"""Passage-level deduplication using fixed-block anchors (after Bentley and McIlroy 1999).

Every text is split into blocks of half a window, so each earlier copy of a window contains a whole block.

1. The blocks are indexed by hash, and every rolling window of the same size probes that index. Both
   are shuffled as four bytes each.
2. Words are reread only around a hit. They are compared one by one with those around the earliest
   blocks of the same anchor, so a hash collision costs time but does not affect the result.
3. Extensions from neighbouring blocks of one source overlap, and are chained into a maximal repeat.

Anchors are never expanded into pairs. A rare excerpt carries its few positions through the shuffle.
Excerpts of a frequent (`crowded`) anchor are deduplicated before comparison, and are partitioned by
their surrounding words if there are still many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chromaloom.llm import block_anchors
from chromaloom.llm.batches import (
    blocks,
    byte_view,
    to_list_array,
    lengths_to_offsets,
    pack_rows,
)
from chromaloom.llm.block_anchors import BlockLayout
from chromaloom.llm.frames import skew_aware_left_join, matching, store, select_texts
from chromaloom.utils.sizing import shuffle_partitions, repartition_for_expansion
from chromaloom.utils.sql import aggregate, assign, union
from chromaloom.utils.workspace import drop_work_table

_TEXT_BYTES_PER_BUCKET = 16 * 2**20
# An anchor with more distinct excerpts is partitioned by surrounding words. This affects only the plan, not the result.
_EXCERPTS_PER_ANCHOR = 1_000
_AFTER_ALL_IDS = 2**63 - 1
# Join key that maps extensions back to every occurrence of a frequent excerpt.
_SITE = "unhex(left(sha2(excerpt, 256), 32))"
_REPEAT = ("start", "stop", "source_id", "source_start")
_REPEATS = (
    "repeats array<struct<start: int, stop: int, source_id: long, source_start: int>>"
)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, single_spaces: bool = False
) -> DataFrame:
    """Remove the words of repeated windows, returning (doc_id, n_words, n_removed, repeats, text) for every row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of `window`
    consecutive words that also start earlier in the input: in a document with a smaller id, or earlier
    in the same document. `repeats` lists the removed spans as word offsets (start, stop), each with the
    (source_id, source_start) of an earlier copy. The remaining text keeps its whitespace, or is joined
    with single spaces if `single_spaces` is set.

    A null text is treated as empty, and a text shorter than the window loses no words. A long text is
    searched in full, in one task. Null ids sort last. Rows that share an id are ordered by word offset
    alone, so duplicate rows each get the result that a single one would. Other columns are ignored,
    and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    layout = BlockLayout(window)
    texts = assign(
        select_texts(documents), document=f"coalesce(doc_id, {_AFTER_ALL_IDS})"
    )
    probe_results = store(_probe_windows(texts, layout))
    # The tables joined to the texts grow with the corpus, so hint a sort-merge join to prevent a broadcast.
    sites = store(
        texts.join(probe_results.hint("merge"), "document").mapInArrow(
            layout.sites, block_anchors.SITE_FIELDS
        )
    )
    drop_work_table(probe_results)
    extensions = _extend_hits(sites, layout)
    repeats = store(
        _group_extensions_by_document(sites, extensions, layout).mapInArrow(
            _chain_extensions, f"document long, {_REPEATS}"
        )
    )
    drop_work_table(sites)
    drop_work_table(extensions)
    return texts.join(repeats.hint("merge"), "document", "left").mapInArrow(
        partial(_remove_repeated_words, single_spaces=single_spaces),
        f"doc_id long, n_words long, n_removed long, {_REPEATS}, text string",
    )


def _probe_windows(texts: DataFrame, layout: BlockLayout) -> DataFrame:
    """Return each document's probe results (`answers`): which windows are repeated, and which of those hit a block."""
    n_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    n_buckets = max(
        n_bytes // _TEXT_BYTES_PER_BUCKET, 2 * shuffle_partitions(texts.sparkSession)
    )

    def map_and_shuffle(df: DataFrame, map_fn: Callable) -> DataFrame:
        packed = df.mapInArrow(
            partial(map_fn, n_buckets=n_buckets), block_anchors.PACKED_KEYS
        )
        return repartition_for_expansion(packed, "bucket").sortWithinPartitions(
            "bucket"
        )

    bucket_results = map_and_shuffle(
        map_and_shuffle(texts, layout.probes), block_anchors.answer_probes
    )
    return bucket_results.mapInArrow(
        block_anchors.gather_answers, block_anchors.ANSWER_FIELDS
    )


def _extend_hits(sites: DataFrame, layout: BlockLayout) -> DataFrame:
    """Return a work table of the hits that extend to match at least one window of an earlier source.

    Each row either has a `site` join key or lists its own positions.
    """
    dedup_keys = ["anchor", "excerpt"]
    deduplicated = store(
        aggregate(
            sites.filter("crowded"),
            dedup_keys,
            first_block="min(first_block)",
            last="max(last)",
        )
    )
    excerpts = deduplicated.unionByName(
        sites.filter("NOT crowded").drop("crowded"), allowMissingColumns=True
    )
    hot_anchors = store(
        aggregate(deduplicated, ["anchor"], load="count(*)").filter(
            f"load > {_EXCERPTS_PER_ANCHOR}"
        )
    )
    leads_sql = (
        f"explode(if(load IS NULL, array(-1), sequence(0, {layout.lead}))) AS only_lead"
    )
    context_sql = (
        f"slice(split(excerpt, ' '), {layout.block} - only_lead, {layout.window})"
    )
    with_partition_key = assign(
        skew_aware_left_join(
            excerpts, hot_anchors, "anchor", "load", "excerpt"
        ).selectExpr("*", leads_sql),
        route=f"if(load IS NULL, anchor, xxhash64(only_lead, {context_sql}))",
    ).drop("anchor", "load")
    partitioned = repartition_for_expansion(
        with_partition_key, "route"
    ).sortWithinPartitions("route")
    with_site_key = assign(partitioned, site=f"if(documents IS NULL, {_SITE}, NULL)")
    extensions = store(
        with_site_key.mapInArrow(layout.extensions, block_anchors.EXTENSION_FIELDS)
    )
    drop_work_table(deduplicated)
    return extensions


def _group_extensions_by_document(
    sites: DataFrame, extensions: DataFrame, layout: BlockLayout
) -> DataFrame:
    """Collect the spans of each document's extended hits into the `extended` column."""
    shared_extensions = store(
        extensions.filter("site IS NOT NULL").drop("documents", "starts").distinct()
    )
    occurrences = sites.filter("crowded").selectExpr(
        f"{_SITE} AS site", "documents", "starts"
    )
    all_extensions = union(
        extensions.filter("site IS NULL"),
        matching(occurrences, shared_extensions, "site", "documents[0]", "32"),
    )
    hits = all_extensions.selectExpr(
        "before",
        "after",
        "source",
        "inline(arrays_zip(documents, starts)) AS (document, start)",
    )
    span_sql = f"""named_struct('start', start - before, 'stop', start + {layout.block} + after,
        'source_id', source.document, 'source_start', source.start - before)"""
    return aggregate(
        hits.filter("source < struct(document, start)"),
        ["document"],
        extended=f"collect_list({span_sql})",
    )


def _chain_extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, repeats = _find_maximal_repeats(batch["extended"])
        repeats["source_id"] = pa.array(
            repeats["source_id"], mask=repeats["source_id"] == _AFTER_ALL_IDS
        )
        repeat_lists = to_list_array(
            pa.record_batch(repeats).to_struct_array(),
            np.bincount(rows, None, len(batch)),
        )
        yield pa.record_batch({"document": batch["document"], "repeats": repeat_lists})


def _remove_repeated_words(
    batches: Iterator[pa.RecordBatch], single_spaces: bool
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        data, byte_offsets = byte_view(batch["text"])
        in_word = ~_IS_SPACE[data]
        prev_in_word = np.append(False, in_word)
        prev_in_word[byte_offsets] = False
        word_starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
        word_offsets = np.searchsorted(word_starts, byte_offsets)

        rows, flat_repeats = (
            pc.list_parent_indices(batch["repeats"]).to_numpy(),
            batch["repeats"].flatten(),
        )
        repeats = {
            field: flat_repeats.field(field).to_numpy() for field in ("start", "stop")
        }
        start_counts, stop_counts = (
            np.bincount(
                np.minimum(word_offsets[rows] + repeats[field], word_offsets[rows + 1]),
                None,
                len(word_starts) + 1,
            )
            for field in ("start", "stop")
        )
        is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0

        # Removing a word also removes its trailing whitespace, up to the end of its text.
        boundaries = np.sort(np.concatenate([byte_offsets, word_starts]), kind="stable")
        keep_mask = np.ones(len(boundaries) - 1, bool)
        sizes = np.diff(boundaries)
        keep_mask[np.searchsorted(boundaries, word_starts[is_removed], "right") - 1] = (
            False
        )
        lengths = np.diff(
            lengths_to_offsets(sizes * keep_mask)[
                np.searchsorted(boundaries, byte_offsets)
            ]
        )
        text = pack_rows(data[np.repeat(keep_mask, sizes)], lengths).view(pa.string())
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(word_offsets),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[word_offsets]),
            "repeats": to_list_array(flat_repeats, np.bincount(rows, None, len(batch))),
            "text": _collapse_whitespace(text) if single_spaces else text,
        }
        yield pa.record_batch(columns)


def _collapse_whitespace(texts: pa.Array) -> pa.Array:
    return pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts)), " "
    )


def _find_maximal_repeats(
    extended: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Chain extensions that are contiguous in the same source, and drop spans contained in another."""
    rows = pc.list_parent_indices(extended).to_numpy()
    start, stop, source_id, source_start = (
        extended.flatten().field(name).to_numpy() for name in _REPEAT
    )
    diagonals = np.column_stack([start - source_start, source_id, rows])
    order = np.lexsort((stop, start, *diagonals.T))
    is_chain_start = np.ones(len(order), bool)
    is_chain_start[1:] = np.diff(diagonals[order], axis=0).any(axis=1) | (
        start[order][1:] > stop[order][:-1]
    )
    heads = order[is_chain_start]
    ends = stop[order[np.roll(is_chain_start, -1)]]

    chain_order = np.lexsort(
        (source_start[heads], source_id[heads], -ends, start[heads], rows[heads])
    )
    running_max_end = np.maximum.accumulate(
        rows[heads[chain_order]] << 32 | ends[chain_order]
    )
    maximal = chain_order[np.diff(running_max_end, prepend=-1) > 0]
    heads = heads[maximal]
    return rows[heads], dict(
        zip(
            _REPEAT,
            (start[heads], ends[maximal], source_id[heads], source_start[heads]),
        )
    )

"""Executor-side steps of passage deduplication: hash windows, look up probes and extend hits word by word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chromaloom.llm.batches import (
    EncodedWords,
    blocks,
    factorize_rows,
    to_list_array,
    pack_rows,
    group_batches_by_key,
    lookup_indices,
    runs,
    unpack_rows,
    align_batches_to_key,
)

_PLACE = "struct<document: long, start: int>"
PACKED_KEYS = "bucket long, keys binary, documents binary, counts binary"
ANSWER_FIELDS = "document long, answers binary"
_PLACES = "documents array<long>, starts array<int>"
SITE_FIELDS = f"anchor long, crowded boolean, excerpt string, first_block {_PLACE}, last {_PLACE}, {_PLACES}"
EXTENSION_FIELDS = f"site binary, {_PLACES}, before int, after int, source {_PLACE}"

# A key holds 30 bits of a window's hash plus these two flags. Its bucket encodes additional hash bits.
_IS_BLOCK, _IS_CROWDED = 1, 2
_HASH_BITS = ~(_IS_BLOCK | _IS_CROWDED)
# A window is a hot key (`crowded`) above this many copies in a batch or the corpus. This affects the plan, not the result.
_COPIES_IN_BATCH = 16
_COPIES_IN_CORPUS = 256
_HELD_PROBES = 2**22
_HITS_AT_ONCE = 2**16
# The rolling hash needs a base that is invertible modulo 2**64, which holds for any odd number.
_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class BlockLayout:
    """Layout of blocks within windows. An *excerpt* is a block plus the surrounding words its windows can cover."""

    window: int

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a complete block."""
        return (self.window + 1) // 2

    @property
    def lead(self) -> int:
        """The maximum number of words before a window's first complete block."""
        return self.block - 1

    @property
    def excerpt(self) -> int:
        return self.lead + self.window

    def probes(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the key of every block-sized window, packed by bucket. Block-aligned windows are flagged `_IS_BLOCK`."""
        for batch in blocks(batches):
            words = EncodedWords.of(batch["text"])
            starts, hashes = _rolling_hashes(words, self.block)
            rows = words.rows[starts]
            buckets = (hashes >> 32).astype(np.int64)
            keys = _keys(hashes) | ((starts - words.offsets[rows]) % self.block == 0)
            documents = batch["document"].to_numpy()[rows]

            # Hot keys always count as hits. One copy marks the key in its own bucket; the rest are salted to avoid skew.
            sorted_hashes = np.sort(hashes)
            hot_hashes = sorted_hashes[_COPIES_IN_BATCH:][
                sorted_hashes[_COPIES_IN_BATCH:] == sorted_hashes[:-_COPIES_IN_BATCH]
            ]
            hot_idx = np.flatnonzero(lookup_indices(hashes, np.unique(hot_hashes)) >= 0)
            keys[hot_idx] |= _IS_BLOCK | _IS_CROWDED
            salted_idx = np.delete(hot_idx, factorize_rows(hashes[hot_idx, None])[1])
            buckets[salted_idx] += documents[salted_idx] % n_buckets
            yield _pack_buckets(buckets % n_buckets, keys, documents)

    def sites(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the distinct excerpts around the hits in each text's `answers`, with the locations where they occur.

        An extension cannot cross a window that is unique in the corpus, so excerpts are truncated there. A passage
        therefore yields the same excerpts wherever it is quoted, and a line too short to be a duplicate yields none.
        """
        for batch in blocks(batches):
            words = EncodedWords.of(batch["text"])
            ids = batch["document"].to_numpy()
            starts, hashes = _rolling_hashes(words, self.block)
            keys, n_keys = unpack_rows(batch["answers"], np.int32)
            answers, _ = _merge_flags_by_key(
                (np.repeat(np.arange(len(batch)), n_keys) << 32) + keys
            )
            answer_idx = lookup_indices(
                (words.rows[starts] << 32) + _keys(hashes), answers & _HASH_BITS
            )
            starts = starts[answer_idx >= 0]
            hashes = hashes[answer_idx >= 0]
            flags = answers[answer_idx[answer_idx >= 0]]

            run_starts, lengths = runs(
                starts + words.rows[starts] - np.arange(len(starts))
            )
            spans = np.repeat(
                np.column_stack(
                    [starts[run_starts], starts[run_starts] + lengths + self.lead]
                ),
                lengths,
                axis=0,
            )
            fits_window = spans[:, 1] - spans[:, 0] >= self.window
            hits = np.flatnonzero(fits_window & (flags & _IS_BLOCK > 0))
            for chunk in (
                hits[offset : offset + _HITS_AT_ONCE]
                for offset in range(0, len(hits), _HITS_AT_ONCE)
            ):
                yield self._excerpts(
                    words, ids, starts[chunk], spans[chunk], hashes[chunk], flags[chunk]
                )

    def _excerpts(
        self,
        words: EncodedWords,
        ids: np.ndarray,
        hits: np.ndarray,
        spans: np.ndarray,
        hashes: np.ndarray,
        flags: np.ndarray,
    ) -> pa.RecordBatch:
        """Group hits by excerpt. Words outside a hit's span become empty strings, so all excerpts have equally many spaces."""
        rows = words.rows[hits]
        word_idx = hits[:, None] + np.arange(-self.lead, self.window)
        in_span = (word_idx >= spans[:, :1]) & (word_idx < spans[:, 1:])
        codes = np.where(in_span, words.codes.take(word_idx, mode="clip"), -1)
        site_ids, distinct_idx = factorize_rows(codes)
        tokens = words.vocabulary.take(
            pa.array(codes[distinct_idx].ravel(), mask=~in_span[distinct_idx].ravel())
        )
        excerpts = to_list_array(
            tokens.cast(pa.string()).fill_null(""),
            np.full(len(distinct_idx), self.excerpt),
        )

        documents = ids[rows]
        starts = (hits - words.offsets[rows]).astype(np.int32)
        order = np.lexsort((starts, documents, site_ids))
        documents, starts, (run_starts, counts) = (
            documents[order],
            starts[order],
            runs(site_ids[order]),
        )
        locations = pa.StructArray.from_arrays(
            [documents, starts], ["document", "start"]
        )
        first_block_idx = np.minimum.reduceat(
            np.where(starts % self.block == 0, np.arange(len(hits)), len(hits)),
            run_starts,
        )
        columns = {
            "anchor": hashes[distinct_idx].view(np.int64),
            "crowded": flags[distinct_idx] & _IS_CROWDED > 0,
            "excerpt": pc.binary_join(excerpts, " "),
            "first_block": locations.take(
                pa.array(first_block_idx, mask=first_block_idx == len(hits))
            ),
            "last": locations.take(run_starts + counts - 1),
            "documents": to_list_array(documents, counts),
            "starts": to_list_array(starts, counts),
        }
        return pa.record_batch(columns)

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the words `before` and `after` each site's anchor that match an earlier block, its `source`."""
        for batch in align_batches_to_key(batches, "route"):
            sort_keys = [("document", "ascending"), ("start", "ascending")]
            sites = batch.take(pc.sort_indices(batch["first_block"], sort_keys))
            tokens = pc.split_pattern(sites["excerpt"], " ").flatten()
            codes = (
                tokens.dictionary_encode().indices.to_numpy().reshape(-1, self.excerpt)
            )
            in_span = pc.binary_length(tokens).to_numpy().reshape(codes.shape) > 0
            site_idx, source_idx = self._partners(sites, codes, in_span)

            is_match = (codes[site_idx] == codes[source_idx]) & in_span[site_idx]
            flanks = (
                is_match[:, : self.lead][:, ::-1],
                is_match[:, self.lead + self.block :],
            )
            before, after = (
                np.logical_and.accumulate(flank, axis=1).sum(axis=1, dtype=np.int32)
                for flank in flanks
            )
            source = sites["first_block"].take(source_idx)
            columns = {
                name: sites[name].take(site_idx)
                for name in ("site", "documents", "starts")
            }
            columns |= {"before": before, "after": after, "source": source}
            yield pa.record_batch(columns).filter(
                _is_earlier(source, sites["last"].take(site_idx))
            )

    def _partners(
        self, sites: pa.RecordBatch, codes: np.ndarray, in_span: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each site with the earliest block that extends to a matching window, for each window alignment.

        `sites` must be sorted by `first_block`. Each site gets at most `block` pairs, however many share its anchor.
        """
        is_block = sites["first_block"].is_valid().to_numpy(False)
        only_lead = sites["only_lead"].to_numpy()
        pairs = []
        for lead in range(self.block):
            window = slice(self.lead - lead, self.lead - lead + self.window)
            candidate_idx = np.flatnonzero(
                in_span[:, window].all(axis=1) & np.isin(only_lead, (-1, lead))
            )
            group_ids, first_idx = factorize_rows(codes[candidate_idx, window])
            source_idx = candidate_idx[first_idx[group_ids]]
            pairs.append((candidate_idx << 32 | source_idx)[is_block[source_idx]])
        return np.divmod(np.unique(np.concatenate(pairs)), 2**32)


def answer_probes(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the keys of duplicate windows, bucketed by document and flagged if they match a block."""

    def pack_answers(answers: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
        _, distinct_idx = factorize_rows(np.column_stack([documents, answers]))
        document_hashes = (
            documents[distinct_idx].view(np.uint64) * np.uint64(_BASE) >> 32
        ).view(np.int64)
        return _pack_buckets(
            document_hashes % n_buckets, answers[distinct_idx], documents[distinct_idx]
        )

    for bucket_batches in group_batches_by_key(batches, "bucket"):
        buffered, flush_threshold = [], _HELD_PROBES
        for batch in bucket_batches:
            buffered.append(_unpack_buckets(batch))
            if sum(len(keys) for keys, _ in buffered) > flush_threshold:
                # Flush hot keys early, as hits. Keep one copy of each buffered so later copies are flagged too.
                keys, documents = map(np.concatenate, zip(*buffered))
                duplicate_idx, answers = _find_duplicate_windows(keys, documents)
                hot_idx = duplicate_idx[answers & _IS_CROWDED > 0]
                keys[hot_idx] |= _IS_BLOCK | _IS_CROWDED
                yield pack_answers(keys[hot_idx], documents[hot_idx])
                evicted_idx = np.delete(hot_idx, factorize_rows(keys[hot_idx, None])[1])
                buffered = [
                    (np.delete(keys, evicted_idx), np.delete(documents, evicted_idx))
                ]
                flush_threshold = max(
                    flush_threshold, 2 * (len(keys) - len(evicted_idx))
                )
        keys, documents = map(np.concatenate, zip(*buffered))
        duplicate_idx, answers = _find_duplicate_windows(keys, documents)
        yield pack_answers(answers, documents[duplicate_idx])


def gather_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the probe results from all buckets into one row per document with at least one hit."""
    for bucket_batches in group_batches_by_key(batches, "bucket"):
        answers, documents = map(
            np.concatenate, zip(*map(_unpack_buckets, bucket_batches))
        )
        order = np.argsort(documents, kind="stable")
        run_starts, counts = runs(documents[order])
        rows = pa.record_batch(
            {
                "document": documents[order[run_starts]],
                "answers": pack_rows(answers[order], counts),
            }
        )
        yield rows.filter(
            np.bitwise_or.reduceat(answers[order], run_starts) & _IS_BLOCK > 0
        )


def _find_duplicate_windows(
    keys: np.ndarray, documents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate or hot windows, and their keys with flags merged across all copies.

    A source must precede its duplicates. Unless it is hot, a window is therefore not a hit in documents before
    the first one that contains it as a block, and that block is only a hit if another copy follows it.
    """
    merged_keys, counts = _merge_flags_by_key(keys)
    merged_keys[counts > _COPIES_IN_CORPUS] |= _IS_CROWDED
    duplicate_keys = merged_keys[(counts > 1) | (merged_keys & _IS_CROWDED > 0)]
    match_idx = lookup_indices(keys & _HASH_BITS, duplicate_keys & _HASH_BITS)
    duplicate_idx = np.flatnonzero(match_idx >= 0)
    window_ids = match_idx[duplicate_idx]
    documents = documents[duplicate_idx]
    is_block = keys[duplicate_idx] & _IS_BLOCK > 0

    first_block_doc = np.full(len(duplicate_keys), np.iinfo(np.int64).max)
    np.minimum.at(first_block_doc, window_ids[is_block], documents[is_block])
    is_eligible = documents >= first_block_doc[window_ids]
    answers = duplicate_keys[window_ids]
    is_hit = is_eligible & (np.bincount(window_ids, is_eligible)[window_ids] > 1) | (
        answers & _IS_CROWDED > 0
    )
    return duplicate_idx, np.where(is_hit, answers, answers & ~_IS_BLOCK)


def _merge_flags_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate keys by hash, OR-ing their flags, and return them with their occurrence counts."""
    sorted_keys = np.sort(keys)
    run_starts, counts = runs(sorted_keys & _HASH_BITS)
    return np.bitwise_or.reduceat(sorted_keys, run_starts), counts


def _rolling_hashes(words: EncodedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and polynomial hash of each window of `width` words, using a single prefix sum."""
    vocabulary_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    )[words.codes]
    powers, inverse_powers = (
        np.full(len(word_hashes), base, np.uint64).cumprod()
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]
    )
    starts = words.window_starts(width)
    hashes = (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[
        starts
    ]
    return starts, hashes ^ hashes >> 32


def _keys(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int32) & _HASH_BITS


def _pack_buckets(
    buckets: np.ndarray, keys: np.ndarray, documents: np.ndarray
) -> pa.RecordBatch:
    """Pack keys into one row per bucket, with their document ids run-length encoded."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    documents = documents[order]
    bucket_starts, n_keys = runs(buckets)
    run_starts = np.union1d(bucket_starts, runs(documents)[0])
    n_runs = runs(buckets[run_starts])[1]
    columns = {
        "bucket": buckets[bucket_starts],
        "keys": pack_rows(keys[order], n_keys),
        "documents": pack_rows(documents[run_starts], n_runs),
        "counts": pack_rows(
            np.diff(run_starts, append=len(keys)).astype(np.int32), n_runs
        ),
    }
    return pa.record_batch(columns)


def _unpack_buckets(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `_pack_buckets` into keys and document ids."""
    keys, counts = (unpack_rows(rows[name], np.int32)[0] for name in ("keys", "counts"))
    return keys, np.repeat(unpack_rows(rows["documents"], np.int64)[0], counts)


def _is_earlier(one: pa.StructArray, other: pa.StructArray) -> np.ndarray:
    doc_id, start, other_doc_id, other_start = (
        field.to_numpy() for field in (*one.flatten(), *other.flatten())
    )
    return (doc_id < other_doc_id) | (doc_id == other_doc_id) & (start < other_start)

"""Vectorized application of byte-pair encoding (BPE) merges to many distinct words at once.

The words are concatenated into a linked list of tokens. An inverted index maps each mergeable
pair, keyed by the rank of its merged token, to the positions where it occurs. Merges are applied in
rank order, each at all its positions in one step, and only the pairs adjacent to a merge are looked
up and reindexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chromaloom.llm.batches import (
    byte_view,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
)

# Sentinel for "no token" and "no merge". It is greater than every valid rank.
NO_RANK = 2**31 - 1
# Batching limits peak memory: looking up and indexing a pair takes several times its final size.
_PAIRS_PER_BATCH = 2**18


class MergeTable:
    """An array-backed BPE vocabulary.

    A token's id is its rank, and any two tokens that concatenate to it merge into it.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.spellings = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        pairs = [
            (ranks[token[:split]] << 31 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ranks = zip(*sorted(pairs), (2**63 - 1, NO_RANK))
        self._keys = np.array(keys, np.int64)
        self._merged = np.array(merged_ranks, np.int32)

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or NO_RANK if it cannot be merged."""
        keys = np.asarray(left, np.int64) << 31 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._merged[indices], NO_RANK)


class _PairIndex:
    """An inverted index from a pair's rank to its start positions. Entries may be stale."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != NO_RANK)
        mergeable = mergeable[ranks[mergeable].argsort()]
        positions = positions[mergeable]
        ranks = ranks[mergeable]
        starts, sizes = runs(ranks)
        for rank, start, size in zip(
            ranks[starts].tolist(), starts.tolist(), sizes.tolist()
        ):
            if rank not in self._positions:
                heapq.heappush(self._ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start : start + size])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._positions.pop(rank))


def replay_merges(words: pa.Array, table: MergeTable) -> pa.ListArray:
    """Return the token ids of each word, equivalent to repeatedly merging its lowest-ranked pair.

    Ties go to the leftmost pair. A word that is already in the vocabulary is encoded as that single token.
    """
    data, offsets = byte_view(words)
    # One extra position, which holds no token, is the sentinel neighbour at both ends of every word.
    sentinel = len(data)
    tokens = np.append(table.byte_ids[data], np.int32(NO_RANK))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[offsets - 1] = prev_pos[offsets] = sentinel

    vocab_ids = (
        pc.index_in(words.cast(pa.binary()), table.spellings)
        .fill_null(NO_RANK)
        .to_numpy()
    )
    in_vocab = np.flatnonzero(vocab_ids != NO_RANK)
    tokens[concat_ranges(offsets[in_vocab], np.diff(offsets)[in_vocab])] = NO_RANK
    tokens[offsets[in_vocab]] = vocab_ids[in_vocab]

    pair_ranks = np.empty_like(tokens)
    index = _PairIndex()
    for batch in np.array_split(
        np.arange(sentinel + 1, dtype=np.int32), 1 + sentinel // _PAIRS_PER_BATCH
    ):
        pair_ranks[batch] = table.rank(tokens[batch], tokens[next_pos[batch]])
        index.add(batch, pair_ranks[batch])
    while index:
        rank, candidates = index.pop_lowest()
        candidates = np.sort(candidates[pair_ranks[candidates] == rank])
        if not len(candidates):
            continue
        left = _drop_overlapping_pairs(candidates, next_pos)
        right, before = next_pos[left], prev_pos[left]
        after = next_pos[right]
        before_tokens = tokens[before]
        adjacent = np.flatnonzero(before[1:] == right[:-1])
        before[adjacent + 1], before_tokens[adjacent + 1] = left[adjacent], rank
        left_ranks = table.rank(before_tokens, rank)
        right_ranks = table.rank(rank, tokens[after])

        # If a merge creates a lower-ranked pair, defer the later merges in that word until that pair is merged.
        if (creates_lower_rank := np.minimum(left_ranks, right_ranks) < rank).any():
            starts, sizes = runs(np.searchsorted(offsets, left, side="right"))
            n_lower_before = np.cumsum(creates_lower_rank) - creates_lower_rank
            is_ready = n_lower_before == np.repeat(n_lower_before[starts], sizes)
            left = left[is_ready]
            right = right[is_ready]
            before = before[is_ready]
            after = after[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]
            index.add(candidates, pair_ranks[candidates])

        tokens[left], next_pos[left], prev_pos[after] = rank, after, left
        tokens[right] = pair_ranks[right] = NO_RANK
        pair_ranks[left] = right_ranks
        pair_ranks[before] = left_ranks
        index.add(
            np.concatenate([before, left]), np.concatenate([left_ranks, right_ranks])
        )

    remaining = np.flatnonzero(tokens != NO_RANK)
    return to_list_array(tokens[remaining], np.diff(remaining.searchsorted(offsets)))


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, as in `aaaa`, starting with the leftmost."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    _, sizes = runs(lengths_to_offsets(~overlaps))
    return positions[concat_ranges(np.zeros_like(sizes), sizes) % 2 == 0]

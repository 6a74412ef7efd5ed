"""Suffix arrays, longest previous factors and minimizers, computed locally on one task's bytes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chromaloom.llm.batches import runs

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
# This chunk size keeps the repeated passes over the hashes within the CPU cache.
_CHUNK_BYTES = 2**15


def compute_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window of `width` bytes, using prefix doubling."""
    hashes, window_size = data.astype(np.uint64), 1
    while window_size < width:
        step = min(window_size, width - window_size)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, window_size = mixed, window_size + step
    return hashes * _HASH_MULTIPLIER


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, prefix_length: int, minimizer_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive suffixes by the minimizer of their first `prefix_length` bytes.

    Suffixes whose prefix would cross a text boundary are skipped. The minimizer is the substring of
    `minimizer_length` bytes with the smallest hash, the leftmost on a tie (Roberts et al. 2004), so
    equal prefixes have equal minimizers at equal offsets. Returns the minimizer hash, first suffix
    position and suffix count of each run.
    """
    chunk_runs = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - prefix_length + 1, _CHUNK_BYTES):
        hashes = compute_window_hashes(
            data[chunk_start : chunk_start + _CHUNK_BYTES + prefix_length - 1],
            minimizer_length,
        )
        min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        window_size = 1
        n_candidates = prefix_length - minimizer_length + 1
        while window_size < n_candidates:
            step = min(window_size, n_candidates - window_size)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            window_size = window_size + step
        min_positions = (min_keys & _POSITION_MASK).view(np.int64)
        first, last = np.searchsorted(
            offsets, [chunk_start + 1, chunk_start + _CHUNK_BYTES + prefix_length]
        )
        for boundary in (offsets[first:last] - chunk_start).tolist():
            min_positions[max(boundary - prefix_length + 1, 0) : boundary] = -1
        starts, sizes = runs(min_positions)
        starts, sizes = starts[is_valid := min_positions[starts] >= 0], sizes[is_valid]
        chunk_runs.append(
            np.stack(
                [
                    hashes[min_positions[starts]].view(np.int64),
                    starts + chunk_start,
                    sizes,
                ]
            )
        )
    return tuple(np.concatenate(chunk_runs, axis=1))


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the length of each suffix's longest match with an earlier suffix, capped at `max_length`.

    `starts` lists the suffix positions in ascending order. The best earlier match is the nearest
    suffix with a smaller position on either side in the suffix array (Crochemore and Ilie 2008).
    """
    prefixes = sliding_window_view(data, max_length)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{max_length}").ravel())
    prefixes = prefixes[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), max_length)
    previous_lcp = _match_with_previous_smaller(suffix_array, lcp)
    next_lcp = _match_with_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with the nearest preceding suffix that has a smaller position.

    `lcp` holds the longest common prefix (LCP) lengths of adjacent suffixes. Each suffix uses pointer
    jumping, tracking the minimum LCP, until it reaches a smaller position or the LCP drops to zero.
    """
    match_lengths = np.concatenate([[0], lcp])[: len(positions)]
    pointers = np.arange(len(positions)) - 1
    active = np.flatnonzero(match_lengths)
    while len(
        active := active[
            (match_lengths[active] > 0)
            & (positions[pointers[active]] > positions[active])
        ]
    ):
        targets = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[targets]),
            pointers[targets],
        )
    return match_lengths

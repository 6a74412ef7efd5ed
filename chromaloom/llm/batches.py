"""Arrow and NumPy helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels need tens of bytes of working memory per byte of text.
BLOCK_BYTES = 4 * 2**20


def slice_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding the first element, is at most `max_weight`."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // max_weight)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(weights)])
        if stop > start
    ]


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks with about `max_bytes` of `text` each. A single text is never split."""
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[rows]
            # Python workers are reused across tasks, so Arrow would otherwise hold peak memory for their lifetime.
            pa.default_memory_pool().release_unused()


def align_batches_to_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column `key` so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    last_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        split_idx = int(np.searchsorted(keys, keys[-1]))
        if split_idx or (buffered and last_key != keys[0]):
            yield pa.concat_batches([*buffered, batch[:split_idx]])
            buffered = []
        buffered.append(batch[split_idx:])
        last_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    _, offsets_buffer, data_buffer = (
        large_values := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class EncodedWords:
    """The words of a batch of texts, dictionary-encoded so that per-word work runs once per distinct word.

    Word `i`, in reading order, is `vocabulary[codes[i]]` and belongs to text `rows[i]`.
    """

    def __init__(
        self, vocabulary: pa.Array, codes: np.ndarray, rows: np.ndarray, n_texts: int
    ) -> None:
        self.vocabulary = vocabulary
        self.codes = codes
        self.rows = rows
        self.lengths = np.bincount(rows, minlength=n_texts)
        self.offsets = lengths_to_offsets(self.lengths)

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize `texts` on ASCII whitespace: space and the control characters from tab to carriage return."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, len(texts))

    def rewritten(self, replacements: pa.Array) -> EncodedWords:
        """Replace each vocabulary entry with the zero or more words of its entry in `replacements`."""
        replacement_words = self.of(replacements)
        word_counts = replacement_words.lengths[self.codes]
        codes = replacement_words.codes[
            concat_ranges(replacement_words.offsets[self.codes], word_counts)
        ]
        return type(self)(
            replacement_words.vocabulary,
            codes,
            np.repeat(self.rows, word_counts),
            len(self.lengths),
        )

    def places_in(self, value_set: pa.Array) -> np.ndarray:
        """Return the index of each vocabulary entry in `value_set`, or `len(value_set)` if it is missing."""
        return (
            pc.index_in(self.vocabulary, value_set.cast(self.vocabulary.type))
            .fill_null(len(value_set))
            .to_numpy()
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.bincount(self.rows, values, len(self.lengths)).astype(np.float64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that lies within a single text."""
        end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)


def pack_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack `values` into binary rows of the given lengths, which Spark can shuffle without decoding them."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_rows(
    rows: pa.Array, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_rows` into values and lengths."""
    data, offsets = byte_view(rows)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a code for each row, shared only by equal rows, and the index of each code's first occurrence."""
    contiguous = np.ascontiguousarray(matrix)
    rows = pa.Array.from_buffers(
        pa.binary(contiguous.shape[1] * contiguous.itemsize),
        len(contiguous),
        [None, pa.py_buffer(contiguous)],
    )
    codes = rows.dictionary_encode().indices.to_numpy()
    return codes, runs(np.maximum.accumulate(codes))[0]


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily group input sorted by the integer column `key`, yielding one iterator of batches per key."""
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*runs(batch[key].to_numpy()))
    )
    return (group for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()))

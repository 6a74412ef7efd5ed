"""Conversions between Arrow columns and NumPy arrays for vectorised read processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

UNKNOWN_BASE_CODE = 4

BASE_CODE = np.full(256, UNKNOWN_BASE_CODE, np.uint8)
BASE_CODE[list(b"ACGT")] = BASE_CODE[list(b"acgt")] = range(4)


class CharArray:
    """A string column with one byte per character. Nulls become empty strings and non-ASCII characters become `~`."""

    def __init__(self, strings: pa.Array) -> None:
        strings = pc.fill_null(strings.cast(pa.large_string()), "")
        if pc.any(pc.invert(pc.string_is_ascii(strings))).as_py():
            strings = pc.replace_substring_regex(strings, r"[^\x00-\x7f]", "~")
        _, offset_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        self.lengths = np.diff(offsets)
        self._starts = offsets[:-1]
        self._bytes = np.pad(
            np.frombuffer(data, np.uint8), (0, self.lengths.max(initial=0))
        )

    def matrix(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Return the first `width` bytes of the selected rows. Values past the end of a row are undefined."""
        return sliding_window_view(self._bytes, width)[self._starts[rows]]


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value paired with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct_values, group_starts = np.unique(values[order], return_index=True)
    return zip(distinct_values.tolist(), np.split(order, group_starts[1:]))


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of `data` with the given `sizes` in a zero-copy binary array."""
    offset_buffer = pa.array(np.append(0, np.cumsum(sizes)), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offset_buffer, pa.py_buffer(data)]
    )


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a string or binary array."""
    _, offset_buffer, data = (large_binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def split_batch_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield `(key values, rows)` for each run of consecutive rows with equal `keys`."""
    run_ends = sorted(
        set().union(
            *(pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys)
        )
    )
    for begin, end in pairwise([0, *run_ends]):
        yield tuple(batch[key][begin].as_py() for key in keys), batch[begin:end]

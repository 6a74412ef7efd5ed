"""Reading FASTQ files from an arbitrary line offset, keeping paired-end mates in sync.

Record boundaries can only be found by counting lines, because a quality line may also begin with `@`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from itertools import takewhile, zip_longest
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chromaloom.functions import bgzf, gzip_ranges
from chromaloom.functions.arrays import to_binary_array
from chromaloom.functions.task_files import faults_named, open_input, open_seekable

# Compression formats. Any file can be streamed from the start; non-splittable formats such as bzip2 must be.
PLAIN = "plain"
BLOCK_GZIP = "block_gzip"
GZIP = "gzip"
STREAM = "stream"
PAIR_FIELDS = "record_in_part bigint, qname string, seq1 string, qual1 string, seq2 string, qual2 string"

# Where to start reading: the file's `path`, compression format (`packing`), byte offset (`at`) and lines to `skip`.
# For ordinary gzip, `at` is a bit offset and `window` is the decompressed data that precedes it.
Entry = Mapping[str, Any]

_RECORDS_PER_BATCH = 20_000
_CHUNK_BYTES = 2**20


def inspect(path: str) -> Iterator[tuple[int, str]]:
    """Yield the file's size and its compression format, detected from the content."""
    with open_seekable(path) as file:
        magic = file.read_at(len(gzip_ranges.MAGIC), 0)
        if magic == gzip_ranges.MAGIC:
            yield file.size(), BLOCK_GZIP if bgzf.is_complete(file) else GZIP
        else:
            yield file.size(), PLAIN if magic[:1] in (b"@", b"") else STREAM


def count_lines(
    path: str, packing: str, begin: int, end: int
) -> Iterator[tuple[int | None, ...]]:
    """Yield a range's actual start and end byte offsets and its newline count, or all None if it is unreadable."""
    with open_seekable(path) as file:
        if packing == PLAIN:
            chunks = (
                file.read_at(min(_CHUNK_BYTES, end - offset), offset)
                for offset in range(begin, end, _CHUNK_BYTES)
            )
            yield begin, end, sum(chunk.count(b"\n") for chunk in chunks)
            return
        start_offset = end_offset = bgzf.find_block(file, begin)
        n_lines = 0
        try:
            for block in takewhile(
                lambda block: block.begin < end, bgzf.blocks(file, start_offset)
            ):
                end_offset, n_lines = block.end, n_lines + block.plain.count(b"\n")
        except ValueError:
            start_offset = end_offset = n_lines = None
        yield start_offset, end_offset, n_lines


def read_pairs(
    one: Entry,
    two: Entry | None,
    first_record: int,
    n_records: int | None,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Read `n_records` pairs (all remaining if None), numbered from `first_record`. Single-end if `two` is None."""
    entries = [entry for entry in (one, two) if entry is not None]
    for mates in zip_longest(
        *(
            _read_record_batches(entry, sys.maxsize if n_records is None else n_records)
            for entry in entries
        )
    ):
        if None in mates or len({len(qnames) for qnames, _, _ in mates}) > 1:
            raise ValueError(
                f"unequal record counts in {' and '.join(entry['path'] for entry in entries)}"
            )
        batch_size = len(mates[0][0])
        mate2_columns = (
            mates[1][1:] if len(mates) > 1 else [pa.nulls(batch_size, pa.string())] * 2
        )
        yield pa.record_batch(
            [
                np.arange(first_record, first_record + batch_size),
                *mates[0],
                *mate2_columns,
            ],
            schema,
        )
        first_record += batch_size


def _read_record_batches(
    entry: Entry, n_records: int
) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """Yield batches of read names, bases and qualities."""
    with faults_named(entry["path"]):
        reader = _LineReader(_chunks(entry))
        for n_skipped in range(0, entry["skip"], 4 * _RECORDS_PER_BATCH):
            reader.take(min(entry["skip"] - n_skipped, 4 * _RECORDS_PER_BATCH))
        while n_records and len(
            raw_lines := reader.take(4 * min(n_records, _RECORDS_PER_BATCH))
        ):
            if len(raw_lines) % 4:
                raise ValueError("cut-off record at the end")
            lines = pc.utf8_rtrim(raw_lines.cast(pa.string()), "\r\n")
            names, bases, separators, quals = (
                lines.take(np.arange(i, len(raw_lines), 4)) for i in range(4)
            )
            if not pc.all(
                pc.and_(pc.starts_with(names, "@"), pc.starts_with(separators, "+"))
            ).as_py():
                raise ValueError("malformed record")
            if not pc.utf8_length(bases).equals(pc.utf8_length(quals)):
                raise ValueError("cut-off record: bases and qualities differ in length")
            yield pc.utf8_slice_codeunits(names, 1), bases, quals
            n_records -= len(names)


def _chunks(entry: Entry) -> Iterator[bytes]:
    with (open_input if entry["packing"] == STREAM else open_seekable)(
        entry["path"]
    ) as file:
        if entry["packing"] == BLOCK_GZIP:
            yield from (block.plain for block in bgzf.blocks(file, entry["at"]))
        elif entry["packing"] == GZIP:
            yield from (
                chunk.plain
                for chunk in gzip_ranges.inflate(
                    file, entry["at"], None, entry["window"]
                )
            )
        else:
            if entry["at"]:
                file.seek(entry["at"])
            yield from iter(lambda: file.read(_CHUNK_BYTES), b"")


class _LineReader:
    """Buffered line reader over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks, self._rest = chunks, b""

    def take(self, n_lines: int) -> pa.Array:
        """Return the next `n_lines` lines with their newlines. At EOF there may be fewer, and the last may lack one."""
        buffers = [self._rest]
        n_newlines = self._rest.count(b"\n")
        while n_newlines < n_lines and (chunk := next(self._chunks, None)) is not None:
            buffers.append(chunk)
            n_newlines += chunk.count(b"\n")
        data = np.frombuffer(b"".join(buffers), np.uint8)
        line_offsets = np.append(0, np.flatnonzero(data == ord("\n"))[:n_lines] + 1)
        if n_newlines < n_lines and line_offsets[-1] < len(data):
            line_offsets = np.append(line_offsets, len(data))
        self._rest = data[line_offsets[-1] :].tobytes()
        return to_binary_array(data, np.diff(line_offsets))

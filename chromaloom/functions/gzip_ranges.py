"""Random-access decompression of ordinary gzip files (after Kerbiriou and Chikhi 2019).

Deflate blocks can start at any bit and back-reference the preceding 32 KB of output, their *window*. A
range is therefore first inflated with two placeholder windows. Where the outputs agree the byte is known;
elsewhere the two bytes encode the position in the real window that it is copied from.

`entered` and `left` are a range's start and end bit offsets: 0 is the start of the file and None is its end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chromaloom.functions.task_files import open_seekable

MAGIC = b"\x1f\x8b\x08"
WINDOW_BYTES = 2**15

_CHUNK_BYTES = 2**18
_SEARCH_BYTES = 2**14
# If no block starts within this many bytes of a range's start, it is read as part of the previous range.
_MAX_SEARCH_BYTES = 2**20
# Enough for the longest block header.
_TRIAL_BYTES = 2**10

_WINDOW_POSITIONS = np.arange(WINDOW_BYTES)
_PLACEHOLDER_WINDOWS = [
    markers.astype(np.uint8).tobytes()
    for markers in (_WINDOW_POSITIONS, _WINDOW_POSITIONS ^ (_WINDOW_POSITIONS >> 8) + 1)
]

# Empty deflate blocks, as bits in stream order (RFC 1951). Prepending them lets zlib start at any bit offset.
_EMPTY_EVEN_BLOCK = "0" + "10" + "0000000"
_EMPTY_ODD_BLOCK = (
    ("0" + "01" + "00000" + "00000" + "1111")
    + ("000" * 2 + "100" + "000" * 14 + "100" + "000")
    + ("1" + "1111111" + "1" + "1101011" + "0" + "0")
    + "0"
)
_EMPTY_LAST_BLOCK_SIZE = b"\0\0\xff\xff"

# The CRC-32 polynomial and the constant 1 in reflected bit order, and the period of the powers of x.
_POLYNOMIAL = 0xEDB88320
_ONE = 2**31
_PERIOD = 2**32 - 1


class InflatedChunk(NamedTuple):
    """Decompressed bytes, or the CRC from a gzip member's trailer."""

    plain: bytes
    stated_crc: int | None = None


def find_entry(path: str, begin: int, end: int) -> Iterator[tuple[int]]:
    """Yield the bit offset of the first candidate block start in a byte range, if any. `trace` validates it."""
    if begin == 0:
        yield (0,)
        return
    with open_seekable(path) as file:
        end = min(end, begin + _MAX_SEARCH_BYTES, file.size() - _TRIAL_BYTES)
        for offset in range(begin, end, _SEARCH_BYTES):
            data = file.read_at(_SEARCH_BYTES + _TRIAL_BYTES, offset)
            for bit in _find_candidate_headers(data, min(_SEARCH_BYTES, end - offset)):
                candidate = _pad_leading_bits(
                    data[bit // 8 : bit // 8 + _TRIAL_BYTES], bit % 8
                )
                try:
                    zlib.decompressobj(-15, _PLACEHOLDER_WINDOWS[0]).decompress(
                        candidate
                    )
                except zlib.error:
                    continue
                yield (8 * offset + bit,)
                return


def trace(
    path: str, entered: int, left: int | None
) -> Iterator[tuple[int | None, bytes | None]]:
    """Yield a range's decompressed size and its trailing window under both placeholder windows.

    Both values are None if the range cannot be inflated or no block starts at `left`.
    """
    tails = []
    with open_seekable(path) as file:
        try:
            for tail in _PLACEHOLDER_WINDOWS:
                n_bytes = 0
                for decompressed, _ in inflate(file, entered, left, tail):
                    n_bytes, tail = (
                        n_bytes + len(decompressed),
                        (tail + decompressed[-WINDOW_BYTES:])[-WINDOW_BYTES:],
                    )
                tails.append(tail)
        except ValueError:
            yield None, None
        else:
            yield n_bytes, b"".join(tails)


def resolve_next_window(window: bytes, tails: bytes) -> bytes:
    """Resolve the trailing window of a traced range from the real window that precedes it."""
    tail_a, tail_b = (
        np.frombuffer(tails, np.uint8).reshape(2, WINDOW_BYTES).astype(np.int32)
    )
    referenced_bytes = np.frombuffer(window, np.uint8)[
        (tail_a ^ tail_b) - 1 << 8 | tail_a
    ]
    return (
        np.where(tail_a == tail_b, tail_a, referenced_bytes).astype(np.uint8).tobytes()
    )


def count_lines(
    path: str, entered: int, left: int | None, window: bytes, offset: int
) -> Iterator[tuple[int, int]]:
    """Yield the newline count and partial CRC of a range whose decompressed data starts at `offset`.

    CRCs are linear, so the partial CRCs of all ranges in a valid file XOR to zero.
    """
    n_lines = partial_crc = crc = 0
    with open_seekable(path) as file:
        for decompressed, expected_crc in inflate(file, entered, left, window):
            n_lines, offset, crc = (
                n_lines + decompressed.count(b"\n"),
                offset + len(decompressed),
                zlib.crc32(decompressed, crc),
            )
            if expected_crc is not None:
                partial_crc, crc = (
                    partial_crc ^ _unshift_crc(crc ^ expected_crc, offset),
                    0,
                )
    yield n_lines, partial_crc ^ _unshift_crc(crc, offset)


def inflate(
    file: pa.NativeFile, entered: int, left: int | None, window: bytes
) -> Iterator[InflatedChunk]:
    """Decompress a range, which may span any number of gzip members."""
    chunks = _iter_deflate_stream(file, entered, left)

    def fill_buffer(data: bytes) -> bytes:
        while len(data) < _CHUNK_BYTES and (chunk := next(chunks, b"")):
            data += chunk
        return data

    buffer = fill_buffer(b"") if entered else _strip_gzip_header(fill_buffer(b""))
    while True:
        inflater = zlib.decompressobj(-15, window)
        while not inflater.eof:
            compressed = buffer or next(chunks, b"")
            try:
                decompressed = inflater.decompress(compressed, 4 * _CHUNK_BYTES)
            except zlib.error as error:
                raise ValueError(f"corrupt gzip data: {error}") from None
            if not (compressed or decompressed or inflater.eof):
                raise ValueError("cut-off gzip data")
            buffer = inflater.unconsumed_tail
            yield InflatedChunk(decompressed)
        buffer = fill_buffer(inflater.unused_data)
        if left is not None and not buffer:
            return
        yield InflatedChunk(b"", int.from_bytes(buffer[:4], "little"))
        if left is None and len(buffer) == 8:
            return
        buffer = _strip_gzip_header(buffer[8:])


def _iter_deflate_stream(
    file: pa.NativeFile, entered: int, left: int | None
) -> Iterator[bytes]:
    """Yield a range as a standalone deflate stream. The appended final block is valid only if a block starts at `left`."""
    begin = entered // 8
    end = file.size() if left is None else left // 8
    yield _pad_leading_bits(file.read_at(1, begin), entered % 8)
    yield from (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset)
        for offset in range(begin + 1, end, _CHUNK_BYTES)
    )
    if left is not None:
        n_used_bits = left % 8
        final_bits = file.read_at(1, end)[0] % 2**n_used_bits + 2**n_used_bits
        yield final_bits.to_bytes(
            (n_used_bits + 3 + 7) // 8, "little"
        ) + _EMPTY_LAST_BLOCK_SIZE


def _pad_leading_bits(data: bytes, n_skipped_bits: int) -> bytes:
    """Replace the first `n_skipped_bits` bits of `data` with empty blocks, preserving byte alignment."""
    bits = _EMPTY_ODD_BLOCK * (n_skipped_bits % 2)
    while len(bits) % 8 != n_skipped_bits:
        bits += _EMPTY_EVEN_BLOCK
    prefix = int("0" + bits[::-1], 2) | data[0] >> n_skipped_bits << len(bits)
    return prefix.to_bytes(len(bits) // 8 + 1, "little") + data[1:]


def _strip_gzip_header(member: bytes) -> bytes:
    if len(member) < 10 or not member.startswith(MAGIC):
        raise ValueError("no gzip member where one should start")
    has_crc, has_extra, has_name, has_comment = (
        member[3] >> bit & 1 for bit in range(1, 5)
    )
    offset = 10 + has_extra * (2 + int.from_bytes(member[10:12], "little"))
    for _ in range(has_name + has_comment):
        offset = member.index(0, offset) + 1
    return member[offset + 2 * has_crc :]


def _find_candidate_headers(data: bytes, n_bytes: int) -> list[int]:
    """Return bit offsets in the first `n_bytes` that could start a dynamic Huffman block with a complete code-length code."""
    bits = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")
    candidates = np.flatnonzero(bits[1 : 8 * n_bytes + 1] < bits[2 : 8 * n_bytes + 2])

    def read_field(offset: int, width: int) -> np.ndarray:
        return sum(bits[candidates + offset + n] << n for n in range(width))

    n_code_lengths = read_field(13, 4) + 4
    kraft_sum = np.zeros(len(candidates), np.int32)
    for i in range(19):
        kraft_sum += (128 >> read_field(17 + 3 * i, 3)) % 128 * (i < n_code_lengths)
    return candidates[
        (kraft_sum == 128) & (read_field(3, 5) < 30) & (read_field(8, 5) < 30)
    ].tolist()


def _unshift_crc(crc: int, n_bytes: int) -> int:
    """Return the CRC that would become `crc` after appending `n_bytes` zero bytes."""
    exponent = -8 * n_bytes % _PERIOD
    power = _ONE >> 1
    while crc and exponent:
        crc = _gf2_multiply(crc, power) if exponent & 1 else crc
        exponent = exponent >> 1
        power = _gf2_multiply(power, power)
    return crc


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in range(32):
        product ^= b if a & _ONE >> bit else 0
        b = b >> 1 ^ _POLYNOMIAL * (b & 1)
    return product

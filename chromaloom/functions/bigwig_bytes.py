"""Binary encoding of the bigWig headers and indexes that surround the compressed blocks (Kent et al. 2010)."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import batched, groupby
from operator import itemgetter

# Magic numbers for the file, the chromosome tree and the block indexes.
FILE_MAGIC = 0x888FFC26
_CHROM_TREE_MAGIC = 0x78CA8C91
_INDEX_MAGIC = 0x2468ACE0

_HEADER_BYTES = 64
_ZOOM_HEADER_BYTES = 24
_FANOUT = 256


def build_headers_and_indexes(
    blocks: Sequence[dict], chromosomes: Sequence[tuple[str, int]]
) -> tuple[dict[int, bytes], bytes]:
    """Return the bytes that precede each zoom level's blocks, and the footer containing the indexes.

    `blocks` holds block metadata in file order. `chromosomes` must be sorted by name, which is also id order.
    """
    levels = {0: []} | {
        zoom: list(level) for zoom, level in groupby(blocks, itemgetter("zoom"))
    }
    summary = _encode_total_summary(levels[0])
    chrom_tree = _encode_chromosome_tree(chromosomes)
    summary_offset = _HEADER_BYTES + _ZOOM_HEADER_BYTES * (len(levels) - 1)

    offset = summary_offset + len(summary) + len(chrom_tree)
    prefixes, data_offsets, index_entries = {}, {}, {}
    for zoom, level in levels.items():
        n_items = sum(block["n_items"] for block in level)
        prefixes[zoom] = (
            struct.pack("<I", n_items) if zoom else struct.pack("<Q", len(level))
        )
        data_offsets[zoom], index_entries[zoom] = offset, []
        offset += len(prefixes[zoom])
        for chrom, start, end, size in map(
            itemgetter("chrom_id", "start_pos", "end_pos", "n_bytes"), level
        ):
            index_entries[zoom].append((chrom, start, chrom, end, offset, size))
            offset += size

    footer, index_offsets = b"", {}
    for zoom in levels:
        index_offsets[zoom] = offset + len(footer)
        footer += _encode_block_index(index_entries[zoom], index_offsets[zoom])

    uncompressed_sizes = (
        32 * block["n_items"] if block["zoom"] else 24 + 12 * block["n_items"]
        for block in blocks
    )
    max_block_size = max(uncompressed_sizes, default=0)
    header_offsets = (
        summary_offset + len(summary),
        data_offsets[0],
        index_offsets[0],
        0,
        0,
        0,
        summary_offset,
    )
    header = struct.pack(
        "<I2H3Q2H2QIQ",
        FILE_MAGIC,
        4,
        len(levels) - 1,
        *header_offsets,
        max_block_size,
        0,
    )
    header += b"".join(
        struct.pack("<2I2Q", z, 0, data_offsets[z], index_offsets[z])
        for z in levels
        if z
    )
    return prefixes | {
        0: header + summary + chrom_tree + prefixes[0]
    }, footer + struct.pack("<I", FILE_MAGIC)


def _encode_total_summary(blocks: Sequence[dict]) -> bytes:
    reducers = {
        "bases": sum,
        "lowest": min,
        "highest": max,
        "total": sum,
        "squares": sum,
    }
    totals = (
        reducer([block[name] for block in blocks] or [0])
        for name, reducer in reducers.items()
    )
    return struct.pack("<Q4d", *totals)


def _encode_chromosome_tree(chromosomes: Sequence[tuple[str, int]]) -> bytes:
    """Encode the chromosomes as a single-leaf B+ tree, which holds up to 65,535 names."""
    key_size = max((len(name.encode()) for name, _ in chromosomes), default=1)
    count = len(chromosomes)
    header = struct.pack(
        "<4I2Q2BH", _CHROM_TREE_MAGIC, count, key_size, 8, count, 0, 1, 0, count
    )
    return header + b"".join(
        struct.pack(f"<{key_size}s2I", name.encode(), i, size)
        for i, (name, size) in enumerate(chromosomes)
    )


def _encode_block_index(blocks: Sequence[tuple], offset: int) -> bytes:
    """Encode an R-tree over (start chromosome, start, end chromosome, end, offset, size) entries, root first."""
    blocks_per_child = 1
    while blocks_per_child * _FANOUT < len(blocks):
        blocks_per_child *= _FANOUT
    extent = (
        (*blocks[0][:2], *blocks[-1][2:4], sum(blocks[-1][4:]))
        if blocks
        else (0, 0, 0, 0, offset)
    )
    header = struct.pack("<2IQ4IQ2I", _INDEX_MAGIC, _FANOUT, len(blocks), *extent, 1, 0)
    return header + _encode_index_node(blocks, blocks_per_child, offset + len(header))


def _encode_index_node(
    blocks: Sequence[tuple], blocks_per_child: int, offset: int
) -> bytes:
    if blocks_per_child == 1:
        return struct.pack("<2BH", 1, 0, len(blocks)) + b"".join(
            struct.pack("<4I2Q", *b) for b in blocks
        )
    groups = list(batched(blocks, blocks_per_child))
    node = struct.pack("<2BH", 0, 0, len(groups))
    subtrees = b""
    for group in groups:
        child_offset = offset + 4 + 24 * len(groups) + len(subtrees)
        node += struct.pack("<4IQ", *group[0][:2], *group[-1][2:4], child_offset)
        subtrees += _encode_index_node(group, blocks_per_child // _FANOUT, child_offset)
    return node + subtrees

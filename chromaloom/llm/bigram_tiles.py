"""Symbol bigram counts, stored as a packed sparse matrix in tiles of bounded size.

Symbols are numbered by descending frequency and grouped into *blocks*. A tile holds the successors and
predecessors of one block's symbols that fall in one *shard* of the vocabulary. Blocks of frequent symbols
are salted across many tiles. Counts are additive, so a symbol's neighbours never need to be co-located.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from chromaloom.llm.batches import lengths_to_offsets, group_batches_by_key, runs
from chromaloom.llm.frames import store
from chromaloom.utils.sizing import repartition_for_expansion

TILE_FIELDS = "tile long, block long, shard long, cells binary"

BLOCK_SYMBOLS = 2_048
# A shard's class assignments are broadcast, at one byte per symbol.
_SHARD_BLOCKS = 2**14
_TOKENS_PER_TILE = 2**22
_CELLS_AT_ONCE = 2**21


@dataclass(frozen=True)
class TileLayout:
    """Tiling of the bigram matrix. A tile's cells are indexed by symbol, then side (successors first), then neighbour."""

    n_symbols: int
    n_tokens: int
    block_symbols: int
    shard_symbols: int

    @classmethod
    def of(cls, n_symbols: int, n_tokens: int) -> TileLayout:
        blocks_per_shard = min(_SHARD_BLOCKS, -(-n_symbols // BLOCK_SYMBOLS))
        return cls(n_symbols, n_tokens, BLOCK_SYMBOLS, blocks_per_shard * BLOCK_SYMBOLS)

    @property
    def n_blocks(self) -> int:
        return -(-self.n_symbols // self.block_symbols)

    @property
    def n_shards(self) -> int:
        return -(-self.n_symbols // self.shard_symbols)

    def tiles(self, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        """Aggregate bigrams into partial tiles, counting each bigram once for each of its two symbols."""
        pair_keys = np.concatenate([first << 33 | second, second << 33 | 2**32 | first])
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        rows = unique_keys >> 32
        neighbours = unique_keys & (2**32 - 1)
        blocks = rows // (2 * self.block_symbols)
        shards = neighbours // self.shard_symbols
        # Blocks are ordered by frequency, so the nth block has at most 1/n of the tokens.
        n_salts = 1 + self.n_tokens // (
            _TOKENS_PER_TILE * np.arange(1, self.n_blocks + 1)
        )
        tile_ids = (
            lengths_to_offsets(n_salts)[blocks]
            + (rows + neighbours // 2**16) % n_salts[blocks]
        ) * self.n_shards + shards
        cells = (
            rows % (2 * self.block_symbols) * self.shard_symbols
            + neighbours % self.shard_symbols
        )

        order = np.argsort(
            tile_ids.astype(np.min_scalar_type(tile_ids.max(initial=0))), kind="stable"
        )
        starts, sizes = runs(tile_ids[order])
        tile_groups = (
            order[start : start + size] for start, size in zip(starts, sizes)
        )
        packed = pa.array(
            (pack(cells[indices], counts[indices]) for indices in tile_groups),
            pa.binary(),
        )
        first_idx = order[starts]
        return pa.record_batch(
            {
                "tile": tile_ids[first_idx],
                "block": blocks[first_idx],
                "shard": shards[first_idx],
                "cells": packed,
            }
        )


def merge_tiles(partial: DataFrame) -> DataFrame:
    """Sum the partial counts for each tile and materialize the result."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batches in group_batches_by_key(batches, "tile"):
            buffered, remaining_capacity = [], _CELLS_AT_ONCE
            for batch in tile_batches:
                for packed in batch["cells"]:
                    buffered.append(unpack(packed))
                    if (
                        remaining_capacity := remaining_capacity - len(buffered[-1][0])
                    ) < 0:
                        buffered = [_summed(buffered)]
                        remaining_capacity = max(_CELLS_AT_ONCE, len(buffered[0][0]))
            yield batch[:1].drop_columns("cells").append_column(
                "cells", pa.array([pack(*_summed(buffered))])
            )

    return store(
        repartition_for_expansion(partial, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(merge_partition, TILE_FIELDS)
    )


def pack(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize ascending cell indices and their counts as delta-encoded Parquet, at two or three bytes per cell."""
    write_options = {
        "use_dictionary": False,
        "compression": "none",
        "write_statistics": False,
        "store_schema": False,
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"cell": cells, "n": counts}),
        sink,
        column_encoding="DELTA_BINARY_PACKED",
        **write_options,
    )
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    table = pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(use_threads=False)
    return table["cell"].to_numpy(), table["n"].to_numpy()


def _summed(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(cells, kind="stable")
    starts, _ = runs(cells := cells[order])
    return cells[starts], np.add.reduceat(counts[order], starts)

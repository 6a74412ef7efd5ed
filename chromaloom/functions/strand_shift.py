"""Distances between forward read starts and reverse read ends within one tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F


def count_pair_distances(
    starts_col: str, ends_col: str, min_distance: int, max_distance: int
) -> Column:
    """Count (start, end) pairs at each distance from `min_distance` to `max_distance`, given arrays of distinct offsets."""

    def count_tile_pairs(tile_starts: np.ndarray, tile_ends: np.ndarray) -> np.ndarray:
        max_offset = max(
            tile_starts.max(initial=0) + max_distance, tile_ends.max(initial=0)
        )
        is_end = np.zeros(max_offset + 1, np.uint8)
        is_end[tile_ends] = 1
        windows = sliding_window_view(
            is_end[min_distance:], max_distance - min_distance + 1
        )
        return windows[tile_starts].sum(axis=0, dtype=np.int32)

    @F.arrow_udf("array<int>")
    def count_pairs_udf(start_lists: pa.Array, end_lists: pa.Array) -> pa.Array:
        tiles = zip(start_lists, end_lists)
        counts = [
            count_tile_pairs(starts.values.to_numpy(), ends.values.to_numpy())
            for starts, ends in tiles
        ]
        return pa.array(counts, pa.list_(pa.int32()))

    return count_pairs_udf(starts_col, ends_col)

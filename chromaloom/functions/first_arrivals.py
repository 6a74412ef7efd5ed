"""Stateful streaming deduplication of read pairs, using a bitmap with one bit per pair."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

BUCKET_BITS = 16
STATE_FIELDS = "seen binary"


def without_copies(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each chunk before the shuffle to limit skew from heavily repeated pairs."""
    return (chunk.drop_duplicates() for chunk in chunks)


def first_arrivals(
    _key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit only the first occurrence of each `read_index` within one unit's bucket of read indices."""
    seen = np.zeros(2**BUCKET_BITS, np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8))
    for chunk in chunks:
        deduplicated = chunk.drop_duplicates("read_index")
        bit_positions = deduplicated["read_index"].to_numpy() % len(seen)
        new_rows = deduplicated[seen[bit_positions] == 0]
        seen[bit_positions] = 1
        yield new_rows
    state.update((zlib.compress(np.packbits(seen).tobytes()),))

"""Encoding of a track's runs and zoom summaries as compressed bigWig blocks, one region at a time."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Bases per summary at each zoom level. Each is a multiple of the previous level.
ZOOM_LEVELS = (1_000, 10_000, 100_000, 1_000_000)
# Bases per region (the `stretch` column). Summaries never cross regions, so each can be encoded independently.
REGION_SIZE = ZOOM_LEVELS[-1]

_RUN_COLUMNS = ("start_pos", "end_pos", "score")
BUNDLE_FIELDS = (
    "stretch long, start_pos array<long>, end_pos array<long>, score array<double>"
)
BLOCK_FIELDS = (
    "stretch long, zoom long, n_items long, packed binary, "
    "start_pos long, end_pos long, bases long, lowest double, highest double, total double, squares double"
)

# A block holds the runs that start within this many bases, safely below the format's limit of 65,535 items.
_RUN_BLOCK_BASES = 50_000
_SUMMARIES_PER_BLOCK = 512
# Summary fields in on-disk order, with the reducer that merges each. NaN is treated as the highest score.
_SUMMARY_REDUCERS = {
    "start_pos": np.minimum,
    "end_pos": np.maximum,
    "bases": np.add,
    "lowest": np.fmin,
    "highest": np.maximum,
    "total": np.add,
    "squares": np.add,
}

_Summaries = dict[str, np.ndarray]


def bundle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch's runs by their non-run columns and by each region they overlap, collecting them into arrays.

    Output rows contain the non-run columns followed by `BUNDLE_FIELDS`.
    """
    for batch in batches:
        starts = batch["start_pos"].to_numpy()
        ends = batch["end_pos"].to_numpy()
        run_indices, region_indices = _find_tile_overlaps(
            starts, np.maximum(ends, starts + 1), REGION_SIZE
        )
        exploded = pa.table(
            batch.take(run_indices).append_column("stretch", pa.array(region_indices))
        )
        keys = [name for name in exploded.column_names if name not in _RUN_COLUMNS]
        grouped = exploded.group_by(keys, use_threads=False).aggregate(
            [(name, "list") for name in _RUN_COLUMNS]
        )
        yield from grouped.select(
            [*keys, *(f"{name}_list" for name in _RUN_COLUMNS)]
        ).rename_columns([*keys, *_RUN_COLUMNS]).to_batches()


def pack_stretch(bundles: pa.Table) -> pa.Table:
    """Encode one region's bundles as blocks at every zoom level, each with its own summary. Raw runs are `zoom` 0."""
    chrom_id = bundles["chrom_id"][0].as_py()
    region_start = bundles["stretch"][0].as_py() * REGION_SIZE
    starts, ends, scores = _sort_runs(bundles)

    # A run is stored unclipped in the region where it starts, but summarised in every region it overlaps.
    owned_runs = slice(np.searchsorted(starts, region_start), None)
    levels = {
        0: _to_summaries(starts[owned_runs], ends[owned_runs], scores[owned_runs])
    }
    summaries = _split_at_finest_zoom(
        np.maximum(starts, region_start),
        np.minimum(ends, region_start + REGION_SIZE),
        scores,
    )
    for zoom in ZOOM_LEVELS:
        summaries = levels[zoom] = _merge_summaries(
            summaries, _find_group_starts(summaries["start_pos"] // zoom)
        )

    blocks = [
        _blocks(items, zoom, chrom_id, region_start) for zoom, items in levels.items()
    ]
    columns = {
        name: np.concatenate([level[name] for level in blocks]) for name in blocks[0]
    }
    keys = bundles.drop_columns(list(_RUN_COLUMNS)).take(np.zeros_like(columns["zoom"]))
    return pa.table(dict(zip(keys.column_names, keys.columns)) | columns)


def _sort_runs(bundles: pa.Table) -> list[np.ndarray]:
    columns = [
        bundles[name].combine_chunks().flatten().to_numpy() for name in _RUN_COLUMNS
    ]
    order = np.argsort(columns[0], kind="stable")
    if not np.diff(columns[0][order]).all():
        order = np.lexsort(columns[::-1])
    return [column[order] for column in columns]


def _find_tile_overlaps(
    starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run and tile indices of every overlap between a non-empty run and a tile."""
    n_tiles = np.where(starts < ends, (ends - 1) // width - starts // width + 1, 0)
    run_indices = np.repeat(np.arange(len(starts)), n_tiles)
    return (
        run_indices,
        np.arange(len(run_indices))
        + (starts // width - np.cumsum(n_tiles) + n_tiles)[run_indices],
    )


def _split_at_finest_zoom(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> _Summaries:
    """Split runs at the tile boundaries of the finest zoom level and return their summaries in tile order."""
    run_indices, tile_indices = _find_tile_overlaps(
        starts, ends, width := ZOOM_LEVELS[0]
    )
    order = np.argsort(tile_indices, kind="stable")
    run_indices = run_indices[order]
    tile_starts = tile_indices[order] * width
    return _to_summaries(
        np.maximum(starts[run_indices], tile_starts),
        np.minimum(ends[run_indices], tile_starts + width),
        scores[run_indices],
    )


def _to_summaries(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> _Summaries:
    total = scores * (bases := ends - starts)
    return dict(
        zip(
            _SUMMARY_REDUCERS,
            (starts, ends, bases, scores, scores, total, scores * total),
        )
    )


def _find_group_starts(groups: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct value in a sorted array."""
    return np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))


def _merge_summaries(items: _Summaries, group_starts: np.ndarray) -> _Summaries:
    return {
        name: reducer.reduceat(items[name], group_starts)
        for name, reducer in _SUMMARY_REDUCERS.items()
    }


def _blocks(
    items: _Summaries, zoom: int, chrom_id: int, region_start: int
) -> dict[str, np.ndarray]:
    """Split the sorted items of one zoom level into blocks and compress them."""
    fields = _SUMMARY_REDUCERS if zoom else ("start_pos", "end_pos", "lowest")
    encoded_columns = [
        items[name].astype("<f4" if items[name].dtype == float else "<u4").view("<u4")
        for name in fields
    ]
    records = np.column_stack(
        [np.full_like(encoded_columns[0], chrom_id), *encoded_columns]
        if zoom
        else encoded_columns
    )

    def compress_block(rows: np.ndarray) -> bytes:
        header = (
            b""
            if zoom
            else struct.pack(
                "<5I2BH", chrom_id, rows[0, 0], rows[-1, 1], 0, 0, 1, 0, len(rows)
            )
        )
        return zlib.compress(header + rows.tobytes())

    block_starts = _find_group_starts(
        (items["start_pos"] - region_start)
        // (zoom * _SUMMARIES_PER_BLOCK or _RUN_BLOCK_BASES)
    )
    bounds = np.append(block_starts, len(records))
    compressed = np.array(
        [compress_block(records[begin:end]) for begin, end in pairwise(bounds)], object
    )
    block_columns = {
        "zoom": np.full(len(block_starts), zoom),
        "n_items": np.diff(bounds),
        "packed": compressed,
    }
    return block_columns | _merge_summaries(items, block_starts)

"""Executor-side sweep-line algorithms for interval joins and for coverage over coordinate-sorted files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from chromaloom.functions.arrays import split_batch_by_keys

DEPTH_FIELDS = "start_pos long, end_pos long, step long, score long, n_records long, at_border boolean"

_PAIRS_PER_BATCH = 2**16


def find_overlapping_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, min_overlap: int, min_start: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs whose overlap has at least `min_overlap` bases and starts at or after `min_start`.

    With both sides sorted by start, the rows that start within a given interval form a contiguous slice, so
    non-overlapping pairs are never examined (the forward scan of Brinkhoff, Kriegel and Seeger 1993).
    """
    sides = []
    for batch in (left, right):
        starts = batch["start_pos"].to_numpy()
        ends = batch["end_pos"].to_numpy() - (min_overlap - 1)
        order = np.argsort(starts, kind="stable")
        order = order[starts[order] < ends[order]]
        sides.append((order, starts[order], ends[order]))
    # Break ties on start position by treating the left row as the earlier one.
    for direction, tie_side in ((1, "left"), (-1, "right")):
        (active_rows, starts, ends), (later_rows, later_starts, _) = sides[::direction]
        first_match = np.maximum(
            np.searchsorted(later_starts, starts, tie_side),
            np.searchsorted(later_starts, min_start),
        )
        pair_offsets = np.append(
            0,
            np.cumsum(np.maximum(np.searchsorted(later_starts, ends) - first_match, 0)),
        )
        for batch_start in range(0, pair_offsets[-1], _PAIRS_PER_BATCH):
            pair_idx = np.arange(
                batch_start, min(batch_start + _PAIRS_PER_BATCH, pair_offsets[-1])
            )
            active_idx = np.searchsorted(pair_offsets, pair_idx, "right") - 1
            yield (
                active_rows[active_idx],
                later_rows[
                    first_match[active_idx] + pair_idx - pair_offsets[active_idx]
                ],
            )[::direction]


def sweep_depth(
    batches: Iterator[pa.RecordBatch],
    group_cols: Sequence[str],
    max_span: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Compute coverage depth for each `split` of a sorted file, grouped by `group_cols`.

    Each row is an interval within `max_span` of its record's `origin`, and origins are non-decreasing, so
    other splits can only affect the depth near a split's boundaries. Interior runs are final and carry their
    depth (`score`) and the depth change at their start (`step`). Steps near the boundaries are flagged
    `at_border`, as is one summary row that holds the `end_pos` and summed steps of all final runs.
    """
    keyed_batches = (
        keyed_batch
        for batch in batches
        for keyed_batch in split_batch_by_keys(batch, ["split", *group_cols])
    )
    for (_, *key), group in groupby(keyed_batches, itemgetter(0)):
        for columns in _sweep_split(map(itemgetter(1), group), max_span):
            values, size = dict(zip(group_cols, key)) | {"n_records": 0} | columns, len(
                columns["start_pos"]
            )
            yield pa.record_batch(
                [
                    _to_arrow_column(values.get(field.name), field.type, size)
                    for field in schema
                ],
                schema,
            )


def _to_arrow_column(values: object, data_type: pa.DataType, size: int) -> pa.Array:
    return (
        pa.array(values, data_type)
        if isinstance(values, np.ndarray)
        else pa.repeat(pa.scalar(values, data_type), size)
    )


def _sweep_split(batches: Iterator[pa.RecordBatch], max_span: int) -> Iterator[dict]:
    positions = steps = np.zeros(0, np.int64)
    first_origin = last_origin = interior_start = None
    depth = interior_step_sum = n_records = 0
    for batch in batches:
        origins, starts, ends = (
            batch[name].to_numpy() for name in ("origin", "start_pos", "end_pos")
        )
        if first_origin is None:
            first_origin = last_origin = origins[0]
        if (np.diff(origins, prepend=last_origin) < 0).any():
            raise ValueError("the records are not in coordinate order")
        last_origin = origins[-1]
        n_records = n_records + int(batch["n_records"].to_numpy().sum())
        positions, position_idx = np.unique(
            np.concatenate([positions, starts, ends]), return_inverse=True
        )
        steps = np.bincount(
            position_idx, np.concatenate([steps, np.repeat([1, -1], len(batch))])
        ).astype(np.int64)
        positions = positions[steps != 0]
        steps = steps[steps != 0]

        # Later records cannot add steps before the last origin. The last final step starts a run whose end is not yet known.
        n_final = np.searchsorted(positions, last_origin)
        n_border = min(
            np.searchsorted(positions, first_origin + max_span, "right"), n_final
        )
        n_emitted = max(n_final - 1, n_border)
        yield {
            "start_pos": positions[:n_border],
            "step": steps[:n_border],
            "at_border": True,
        }
        if n_emitted > n_border:
            interior, depths = slice(n_border, n_emitted), depth + np.cumsum(steps)
            runs = {
                "start_pos": positions,
                "end_pos": positions[1:],
                "step": steps,
                "score": depths,
            }
            yield {name: values[interior] for name, values in runs.items()} | {
                "at_border": False
            }
            interior_start = (
                positions[interior][:1] if interior_start is None else interior_start
            )
            interior_step_sum += int(steps[interior].sum())
        depth = depth + steps[:n_emitted].sum()
        positions = positions[n_emitted:]
        steps = steps[n_emitted:]

    if interior_start is not None:
        yield {
            "start_pos": interior_start,
            "end_pos": positions[:1],
            "step": interior_step_sum,
            "score": depth,
            "at_border": True,
        }
    yield {"start_pos": positions, "step": steps, "at_border": True}
    yield {
        "start_pos": np.zeros(1, np.int64),
        "step": 0,
        "n_records": n_records,
        "at_border": True,
    }

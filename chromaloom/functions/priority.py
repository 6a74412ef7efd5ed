"""Priority-based overlap filtering of peak sets, applied per group and chromosome."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def make_priority_filter(min_overlap: int):
    """Return an `applyInArrow` function that drops peaks overlapping a retained peak from an earlier set."""

    def filter_peaks(peaks: pa.Table) -> pa.Table:
        peaks = peaks.sort_by("start_pos")
        set_indices = peaks["set_index"].to_numpy()
        starts = peaks["start_pos"].to_numpy()
        max_overlap_starts = peaks["end_pos"].to_numpy() - min_overlap
        can_overlap = starts <= max_overlap_starts
        keep_mask = np.zeros(len(set_indices), bool)
        for set_index in np.unique(set_indices):
            is_blocker = keep_mask & can_overlap
            in_set = set_indices == set_index
            running_max = np.maximum.accumulate(
                np.append(-1, max_overlap_starts[is_blocker])
            )
            n_candidates = np.searchsorted(
                starts[is_blocker], max_overlap_starts[in_set], "right"
            )
            keep_mask[in_set] = ~can_overlap[in_set] | (
                running_max[n_candidates] < starts[in_set]
            )
        return peaks.filter(keep_mask)

    return filter_peaks

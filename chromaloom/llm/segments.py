"""Maximal scoring segments and their statistical significance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, stop, score) for every maximal scoring segment, in linear time (Ruzzo and Tompa 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring positive segments to
    its left and right. The loop visits only positive scores; the prefix sums account for the rest.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    # Each entry: start, stop, the prefix sums at both, and the index of the last entry with a lower starting sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for start, start_sum, stop_sum in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        stop, prev_idx = start + 1, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx][2] >= start_sum:
                prev_idx = segments[prev_idx][4]
            if prev_idx < 0 or segments[prev_idx][3] >= stop_sum:
                break
            start, _, start_sum, _, earlier_idx = segments[prev_idx]
            del segments[prev_idx:]
            prev_idx = earlier_idx
        segments.append((start, stop, start_sum, stop_sum, prev_idx))
    return [
        (start, stop, stop_sum - start_sum)
        for start, stop, start_sum, stop_sum, _ in segments
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores in background text.

    In `n` background tokens, `rate * n * exp(-decay * s)` segments are expected to reach score `s`.
    The maximum segment score then follows a Gumbel distribution (Karlin and Altschul 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_tokens: int, n_segments: int, total_score: float
    ) -> ExtremeValueDistribution:
        """Fit to all background segments plus a pseudo-segment of score 1, since true log-odds have a decay of 1."""
        return cls(
            (n_segments + 1) / (n_tokens + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray | int) -> np.ndarray:
        """Return the negative log probability that background text of this length has a segment reaching each score."""
        log_expected = np.log(self.rate * np.maximum(n_tokens, 1)) - self.decay * scores
        # Far in the tail the p-value equals the expected count, which would underflow outside log space.
        p_value = -np.expm1(-np.exp(np.maximum(log_expected, -30)))
        return np.maximum(-log_expected, -np.log(p_value))


def fit_sigmoid(x: Sequence[float], is_positive: Sequence[bool]) -> tuple[float, float]:
    """Fit a non-decreasing logistic curve with smoothed targets (Platt 1999) and return (intercept, slope)."""
    is_positive = np.asarray(is_positive, bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([np.ones(len(targets)), x])
    weights = np.zeros(2)
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-3 * np.eye(2)
        weights += np.linalg.solve(
            hessian, design.T @ (targets - predicted) - 1e-3 * weights
        )
    if weights[1] <= 0:
        return float(np.log((n_positive + 1) / (n_negative + 1))), 0.0
    return float(weights[0]), float(weights[1])

"""Exact maximum inner product search in a ball tree over sparse integer vectors (after Ram and Gray 2012).

A node's scores are bounded above by `query . centre + |query| * radius`. Terms absent from all of its
points cannot contribute to a score, so they are excluded from the query norm. This bound is loose for
sparse points, so each node also stores per-axis radii, and the tighter of the two bounds is used.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 32
# Eight times the float64 unit roundoff. Radii and bounds are padded to cover the worst-case rounding error.
_ROUNDING_TOLERANCE = 2.0**-50
_SENTINEL_TERM = np.iinfo(np.int64).max
_SPLIT_ROUNDS = 3


class TopK:
    """Heap of the top `k` points by descending score, then ascending id. Scores below `min_score` are rejected."""

    def __init__(self, k: int, min_score: int) -> None:
        self._k, self._floor = k, min_score
        self._worst_first: list[tuple[int, int]] = []

    @property
    def least_score(self) -> int:
        return (
            self._worst_first[0][0]
            if len(self._worst_first) == self._k
            else self._floor
        )

    def admit(self, score: int, point_id: int) -> bool:
        if len(self._worst_first) < self._k:
            return score >= self._floor
        return (score, -point_id) > self._worst_first[0]

    def offer(self, score: int, point_id: int) -> None:
        if self.admit(score, point_id):
            push = (
                heapq.heappush
                if len(self._worst_first) < self._k
                else heapq.heapreplace
            )
            push(self._worst_first, (score, -point_id))

    def ranked(self) -> list[tuple[int, int]]:
        """Return (id, score) pairs, best first."""
        return [
            (-negated_id, score)
            for score, negated_id in sorted(self._worst_first, reverse=True)
        ]


@dataclass(frozen=True, slots=True)
class BallNode:
    """A tree node whose points lie within `radius` of an integer `centre`, indexed by the sorted `terms`.

    `axis_radii` bounds how far any point exceeds the centre on each axis. Internal nodes have two
    `children`; leaves store the point `ids` and a term-by-point coordinate matrix in `points`.
    """

    terms: np.ndarray
    centre: np.ndarray
    radius: float
    axis_radii: np.ndarray
    least_id: int
    children: tuple[BallNode, ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    def project(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the query terms in this node, and the query weights with missing terms set to 0."""
        term_indices = self.terms.searchsorted(terms)
        return term_indices, weights * (self.terms[term_indices] == terms)

    def bound(self, term_indices: np.ndarray, weights: np.ndarray) -> int:
        """Return an integer upper bound on a projected query's scores in this node. Weights must be non-negative."""
        slack = (
            math.sqrt(weights.dot(weights)) * self.radius * (1 + _ROUNDING_TOLERANCE)
        )
        return int(weights.dot(self.centre[term_indices])) + min(
            math.ceil(slack), int(weights.dot(self.axis_radii[term_indices]))
        )


def build_tree(
    ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray
) -> BallNode:
    """Build a balanced tree over the points `ids`, in COO format: point `rows[i]` has `values[i]` for `terms[i]`."""
    return _build_node(ids, rows, terms, values, np.arange(terms.max(initial=0) + 1))


def search_tree(
    root: BallNode, terms: np.ndarray, weights: np.ndarray, top_k: TopK
) -> int:
    """Update `top_k` with a best-first branch-and-bound search, and return the number of points scored."""
    frontier, tiebreaker, n_scored = [], count(), 0

    def enqueue(node: BallNode) -> None:
        projected = node.project(terms, weights)
        heapq.heappush(
            frontier,
            (-node.bound(*projected), node.least_id, next(tiebreaker), node, projected),
        )

    enqueue(root)
    while frontier and top_k.admit(-frontier[0][0], frontier[0][1]):
        *_, node, (term_indices, projected_weights) = heapq.heappop(frontier)
        for child in node.children:
            enqueue(child)
        if not node.children:
            scores = projected_weights.dot(node.points[term_indices])
            n_scored += len(scores)
            for point_idx in (scores >= top_k.least_score).nonzero()[0]:
                top_k.offer(int(scores[point_idx]), int(node.ids[point_idx]))
    return n_scored


def _build_node(
    ids: np.ndarray,
    rows: np.ndarray,
    axes: np.ndarray,
    values: np.ndarray,
    axis_terms: np.ndarray,
) -> BallNode:
    """Recursively build a subtree. `axes` indexes into `axis_terms`; each node keeps only the axes its points use."""
    is_used = np.bincount(axes, minlength=len(axis_terms)) > 0
    axes, terms = (np.cumsum(is_used) - 1)[axes], np.append(
        axis_terms[is_used], _SENTINEL_TERM
    )
    # The bounds hold for any centre, so truncating the mean is safe and keeps dot products with it exact.
    centre = (np.bincount(axes, values, len(terms)) / len(ids)).astype(np.int64)

    centre_sq = np.square(centre, dtype=float)
    partial_sq_distances = np.bincount(
        rows, np.square(values - centre[axes], dtype=float), len(ids)
    )
    sq_distances = (
        partial_sq_distances
        + centre_sq.sum()
        - np.bincount(rows, centre_sq[axes], len(ids))
    )
    error_bound = (
        (len(terms) + 4)
        * _ROUNDING_TOLERANCE
        * (partial_sq_distances.max() + centre_sq.sum())
    )
    axis_max = np.zeros(len(terms), np.int64)
    np.maximum.at(axis_max, axes, values)
    node_fields = (
        terms,
        centre,
        math.sqrt(sq_distances.max() + error_bound),
        axis_max - centre,
        int(ids.min()),
    )

    if len(ids) <= LEAF_SIZE:
        points = np.zeros((len(terms), len(ids)), np.int64)
        points[axes, rows] = values
        return BallNode(*node_fields, ids=ids, points=points)
    is_far = _split_points(ids, rows, axes, values, centre, int(sq_distances.argmax()))
    halves = (
        (ids[in_half], np.cumsum(in_half) - 1, in_half[rows])
        for in_half in (is_far, ~is_far)
    )
    children = (
        _build_node(child_ids, row_map[rows[mask]], axes[mask], values[mask], terms)
        for child_ids, row_map, mask in halves
    )
    return BallNode(*node_fields, children=tuple(children))


def _split_points(
    ids: np.ndarray,
    rows: np.ndarray,
    axes: np.ndarray,
    values: np.ndarray,
    centre: np.ndarray,
    farthest_idx: int,
) -> np.ndarray:
    """Return a median-split mask, projecting first towards the farthest point, then towards the selected half's mean."""
    is_far = np.arange(len(ids)) == farthest_idx
    for _ in range(_SPLIT_ROUNDS):
        direction = (
            np.bincount(axes, values * is_far[rows], len(centre)) / is_far.sum()
            - centre
        )
        order = np.lexsort((ids, np.bincount(rows, values * direction[axes], len(ids))))
        is_far = np.argsort(order) >= len(ids) // 2
    return is_far

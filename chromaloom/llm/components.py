"""Connected components by alternating large-star and small-star operations (Kiveris et al. 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from chromaloom.llm.frames import store, with_group_min
from chromaloom.utils.sql import aggregate


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given (node, parent) edges with `parent < node`.

    The minimum nodes themselves get no row. Each iteration is materialized to a work table. The number
    of iterations until convergence is roughly logarithmic in the length of the longest path.
    """
    edges = store(input_edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other neighbour."""
    node_stats = aggregate(
        _symmetrize_edges(edges), ["centre"], least="min(neighbour)", degree="count(*)"
    )
    return node_stats.filter("least < centre AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_min(
        _symmetrize_edges(edges), "centre", "neighbour", "lowest"
    )
    larger_neighbours = edges_with_min.filter("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(centre, lowest) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    edges_with_min = with_group_min(edges, "node", "parent", "lowest")
    return edges_with_min.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to the in-memory forest `roots` and return the minimum node of each node's component."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots

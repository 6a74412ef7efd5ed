"""Allocate multi-mapped molecules to their candidate locations by local read density."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chromaloom.functions import sam
from chromaloom.schemas import SAMPLE_KEY
from chromaloom.utils.sql import aggregate, assign, over, union
from chromaloom.utils.workspace import materialize

_WINDOW_KEYS = ("window_start", *SAMPLE_KEY, "chrom")
# Query planning slows down as the plan grows with each iteration, so truncate the lineage periodically.
_ITERATIONS_PER_CHECKPOINT = 4


def reassign_multireads(
    alignments: DataFrame, width: int = 1_000, iterations: int = 10
) -> DataFrame:
    """Estimate the molecule count (`mass`) of each window by expectation-maximisation.

    Each molecule starts evenly split across its candidate windows and is iteratively reallocated in
    proportion to their masses. Molecules with the same candidates form an equivalence class, so each
    iteration processes one row per class and window. Single-window molecules contribute a fixed count.
    """
    records = alignments.filter(sam.has_flags(off=sam.UNMAPPED | sam.SECOND_MATE))
    window_expr = (
        f"struct(rname AS chrom, (pos - 1) div {width} * {width} AS window_start)"
    )
    molecules = aggregate(
        records,
        ["qname", *SAMPLE_KEY],
        windows=f"sort_array(collect_set({window_expr}))",
    )
    equivalence_classes = aggregate(molecules, [*SAMPLE_KEY, "windows"], n="count(*)")
    class_windows = materialize(
        assign(
            equivalence_classes, class_id="monotonically_increasing_id()"
        ).selectExpr(
            "class_id",
            "n",
            "size(windows) AS n_windows",
            *SAMPLE_KEY,
            "inline(windows)",
        )
    )
    multimapped = class_windows.filter("n_windows > 1")
    windows = materialize(
        aggregate(
            class_windows,
            _WINDOW_KEYS,
            n_single="sum(if(n_windows = 1, n, 0))",
            mass="sum(n / n_windows)",
            contested="bool_or(n_windows > 1)",
        )
    )
    masses = windows.filter("contested").drop("contested")
    unique_masses = assign(masses, mass="double(n_single)")
    for iteration in range(1, iterations + 1):
        allocations = multimapped.join(
            masses.drop("n_single").hint("shuffle_hash"), list(_WINDOW_KEYS)
        ).selectExpr(
            *_WINDOW_KEYS,
            "0L AS n_single",
            f"n * mass / sum(mass) {over(['class_id'])} AS mass",
        )
        masses = aggregate(
            union(unique_masses, allocations),
            _WINDOW_KEYS,
            n_single="sum(n_single)",
            mass="sum(mass)",
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            masses = materialize(masses)
    unique_only_windows = windows.filter("NOT contested").drop("contested")
    return union(masses, unique_only_windows).select(
        *SAMPLE_KEY, "chrom", "window_start", "n_single", "mass"
    )

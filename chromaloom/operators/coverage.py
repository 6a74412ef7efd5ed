"""Compute binned read coverage and coverage relative to a control."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chromaloom.functions import sam
from chromaloom.operators.alignments import pool_records
from chromaloom.operators.depth import (
    accumulate_deltas,
    drop_repeated_levels,
    levels_to_runs,
)
from chromaloom.operators.intervals import TILE
from chromaloom.schemas import SAMPLE_KEY
from chromaloom.utils.sizing import broadcast_if_small
from chromaloom.utils.sql import aggregate, assign

# Operation -> (SQL template comparing scaled treatment `t` with control `c`, score of a bin empty in both).
_OPERATIONS = {
    "log2": ("log2(({t} + {pseudocount}) / ({c} + {pseudocount}))", "0D"),
    "ratio": ("({t} + {pseudocount}) / ({c} + {pseudocount})", "1D"),
    "subtract": ("{t} - {c}", "0D"),
}


def get_overlapping_bins(
    records: DataFrame, by: Sequence[str], chrom_sizes: DataFrame, bin_size: int
) -> DataFrame:
    """Return the bins overlapping each aligned block as an interval, covering each bin at most once per record.

    A block that adds no bins, such as one past the end of the chromosome, produces an empty
    interval at 0. `n_records` is 1 for the first block of a record.
    """

    def round_up_to_bin(position: str) -> str:
        return f"({position} + {bin_size - 1}) div {bin_size} * {bin_size}"

    blocks = records.selectExpr(*by, "rname AS chrom", f"inline({sam.ALIGNED_BLOCKS})")
    start = f"greatest(start_pos div {bin_size} * {bin_size}, {round_up_to_bin('previous_end')})"
    end = f"least({round_up_to_bin('end_pos')}, chrom_size)"
    has_bins = f"start_pos < chrom_size AND {start} < {end}"
    return blocks.join(broadcast_if_small(chrom_sizes), "chrom", "left").selectExpr(
        *by,
        "chrom",
        f"if({has_bins}, {start}, 0) AS start_pos",
        f"if({has_bins}, {end}, 0) AS end_pos",
        "int(previous_end = 0) AS n_records",
    )


def compute_coverage_deltas(
    records: DataFrame,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    bin_size: int = 10,
    tile: int = TILE,
) -> DataFrame:
    """Compute the changes in binned coverage. Deltas are additive, so they can be pooled into any track later.

    Every record is also counted once in `n_records`, even if its delta is 0, so the output
    identifies which tracks exist and their sequencing depth.
    """
    tile_expr = f"explode(sequence(start_pos div {tile}, greatest(end_pos - 1, 0) div {tile})) AS tile"
    delta_expr = f"""stack(2,
        greatest(start_pos, tile * {tile}), 1, if(start_pos >= tile * {tile}, n_records, 0),
        least(end_pos, (tile + 1) * {tile}), -1, 0
    ) AS (start_pos, step, n_records)"""
    keys = ["tile", *by, "chrom"]
    deltas = (
        get_overlapping_bins(records, by, chrom_sizes, bin_size)
        .selectExpr("*", tile_expr)
        .selectExpr(*keys, delta_expr)
    )
    return aggregate(
        deltas, [*keys, "start_pos"], step="sum(step)", n_records="sum(n_records)"
    )


def compute_binned_coverage(
    records: DataFrame,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    bin_size: int = 10,
    tile: int = TILE,
) -> DataFrame:
    """Compute run-length encoded record counts per bin for every chromosome in `chrom_sizes`.

    A `bin_size` of 1 gives per-base read depth. Records that overlap no bin still produce an all-zero track.
    """
    deltas = compute_coverage_deltas(records, by, chrom_sizes, bin_size, tile).filter(
        "step != 0 OR start_pos = 0"
    )
    return levels_to_runs(
        accumulate_deltas(deltas, by, score="step"), by, chrom_sizes, "score", tile=tile
    )


def depth_factors(
    record_counts: DataFrame, roles: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the factors that scale both sides of each comparison to the lower sequencing depth.

    A sample's depth is the sum of its `n_records` in `record_counts`. Both factors are null if
    either side has no records.
    """
    depths = aggregate(record_counts, SAMPLE_KEY, n="sum(n_records)")
    totals = aggregate(
        roles.join(depths, "sample_name", "left").fillna(0, ["n"]),
        by,
        treatment_records="sum(if(sample_role = 'treatment', n, 0))",
        control_records="sum(if(sample_role = 'control', n, 0))",
    )
    min_depth = "nullif(least(treatment_records, control_records), 0)"
    return assign(
        totals,
        treatment_factor=f"try_divide({min_depth}, treatment_records)",
        control_factor=f"try_divide({min_depth}, control_records)",
    )


def compare_coverage(
    sample_deltas: DataFrame,
    roles: DataFrame,
    factors: DataFrame,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    operation: str = "log2",
    pseudocount: float = 1.0,
    tile: int = TILE,
) -> DataFrame:
    """Compare depth-normalized treatment and control coverage, rounding scores to six decimals.

    Both sides are computed as running sums in a single pass, which avoids joining their tracks.
    Comparisons with missing or null `factors` are excluded.
    """
    formula, default_score = _OPERATIONS[operation]
    valid_factors = factors.filter("treatment_factor IS NOT NULL")
    valid_roles = roles.join(valid_factors, list(by), "left_semi")
    delta_exprs = {
        role: f"if(sample_role = '{role}', step, 0)"
        for role in ("treatment", "control")
    }
    levels = accumulate_deltas(
        pool_records(sample_deltas, valid_roles), by, **delta_exprs
    )

    scale_template = (
        "({0} * double(least(treatment_records, control_records)) / {0}_records)"
    )
    score_expr = formula.format(
        t=scale_template.format("treatment"),
        c=scale_template.format("control"),
        pseudocount=f"{pseudocount}D",
    )
    scored = levels.join(broadcast_if_small(valid_factors), list(by)).selectExpr(
        *by,
        "chrom",
        "tile",
        "start_pos",
        f"rint(({score_expr}) * 1e6) / 1e6 + 0D AS score",
    )
    changes = drop_repeated_levels(scored, by, "score")
    return levels_to_runs(
        changes,
        by,
        chrom_sizes,
        "score",
        default_score,
        tracks=valid_factors.select(*by),
        tile=tile,
    )

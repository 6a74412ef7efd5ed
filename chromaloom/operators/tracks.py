"""Operators on run-length encoded signal tracks. Tracks are never expanded to one row per base."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chromaloom.operators.depth import (
    accumulate_deltas,
    compute_depth_deltas,
    merge_equal_runs,
)
from chromaloom.operators.intervals import (
    TILE,
    split_at_tile_boundaries,
    nullify_boundary_tiles,
)
from chromaloom.schemas import INTERVAL_COLUMNS, SPIKEIN_TAG
from chromaloom.utils.sizing import (
    broadcast_if_small,
    repartition_for_expansion,
    filter_by_values,
)
from chromaloom.utils.sql import aggregate, assign, over, quoted, union
from chromaloom.utils.workspace import materialize

_BINS_PER_BLOCK = 1_000


def filter_track_chroms(
    tracks: DataFrame, allowed_chroms: DataFrame, drop_spikein: bool = True
) -> DataFrame:
    """Filter runs to the allowed chromosomes, excluding spike-in contigs by default."""
    chroms = (
        allowed_chroms.filter(f"NOT contains(chrom, '{SPIKEIN_TAG}')")
        if drop_spikein
        else allowed_chroms
    )
    return filter_by_values(tracks, "chrom", chroms.select("chrom"))


def count_out_of_bounds_runs(
    tracks: DataFrame, by: Sequence[str], chrom_sizes: DataFrame
) -> DataFrame:
    """Count runs past the chromosome end or on an unknown chromosome, per track and chromosome."""
    joined = tracks.join(broadcast_if_small(chrom_sizes), "chrom", "left")
    return aggregate(
        joined.filter("end_pos > coalesce(chrom_size, 0)"),
        [*by, "chrom"],
        n_runs="count(*)",
    )


def find_invalid_runs(tracks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the positions (`start_pos`) where a track has empty or overlapping runs."""
    empty = tracks.filter("start_pos < 0 OR end_pos <= start_pos")
    overlapping = accumulate_deltas(
        compute_depth_deltas(tracks, by), by, n_runs="step"
    ).filter("n_runs > 1")
    return union(
        empty.selectExpr(*by, "chrom", "start_pos", "'empty' AS problem"),
        overlapping.selectExpr(*by, "chrom", "start_pos", "'overlapping' AS problem"),
    )


def require_valid_runs(tracks: DataFrame, by: Sequence[str]) -> None:
    """Raise ValueError with a full example row if any track has empty or overlapping runs."""
    if violation := find_invalid_runs(tracks, by).first():
        track_filter = " AND ".join(
            f"{key} = {quoted(violation[key])}" for key in (*by, "chrom")
        )
        example = tracks.filter(
            f"{track_filter} AND start_pos <= {violation.start_pos}"
        ).orderBy("start_pos", ascending=False)
        raise ValueError(
            f"{violation.problem} run in a track: {example.first().asDict()}"
        )


def collapse_runs(tracks: DataFrame, by: Sequence[str], tile: int = TILE) -> DataFrame:
    """Merge adjacent runs with equal scores; `n_runs` is the number of input runs in each merged run.

    Runs are first merged within the tile where they start. A second pass merges each tile's first
    and last runs across tile boundaries.
    """
    keys = ["tile", *by, "chrom"]
    tiled = assign(tracks, tile=f"start_pos div {tile}")
    tiled = assign(
        tiled,
        at_edge=f"row_number() {over(keys, 'start_pos')} = 1 OR end_pos >= (tile + 1) * {tile}",
    )
    tile_runs = merge_equal_runs(
        tiled, keys, ["score"], n_runs="count(*)", at_edge="bool_or(at_edge)"
    )
    boundary_runs = merge_equal_runs(
        tile_runs.filter("at_edge"), keys[1:], ["score"], n_runs="sum(n_runs)"
    )
    interior_runs = tile_runs.filter("NOT at_edge").select(
        *by, *INTERVAL_COLUMNS, "score", "n_runs"
    )
    return union(interior_runs, boundary_runs)


def _with_bin_width(
    tracks: DataFrame, by: Sequence[str], chrom_sizes: DataFrame, width: int | None
) -> DataFrame:
    """Clip runs to chromosome bounds and add `width`, which defaults to the track's minimum run width."""
    if width is None:
        min_widths = aggregate(tracks, by, width="min(end_pos - start_pos)")
        with_width = tracks.join(broadcast_if_small(min_widths), list(by))
    else:
        with_width = assign(tracks, width=f"{width}L")
    joined = with_width.join(broadcast_if_small(chrom_sizes), "chrom")
    return assign(joined, end_pos="least(end_pos, chrom_size)").drop("chrom_order")


def rebin(
    tracks: DataFrame,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    width: int | None = None,
) -> DataFrame:
    """Expand runs into fixed-width bins, omitting bins that overlap no run.

    `score` comes from the bin's rightmost run; `mean_score` is the mean over its `covered_bases`.
    """
    runs = _with_bin_width(tracks, by, chrom_sizes, width)
    block_segments = split_at_tile_boundaries(runs, f"(width * {_BINS_PER_BLOCK})")
    keys = ["stretch", *by, "chrom"]
    bin_segments = split_at_tile_boundaries(
        repartition_for_expansion(
            block_segments.withColumnRenamed("tile", "stretch"), *keys
        ),
        "width",
    )
    bins = aggregate(
        bin_segments,
        [*keys, "tile", "width", "chrom_size"],
        score="max_by(score, start_pos)",
        covered_bases="sum(end_pos - start_pos)",
        mean_score="sum(score * (end_pos - start_pos)) / sum(end_pos - start_pos)",
    )
    return bins.selectExpr(
        *by,
        "chrom",
        "tile * width AS start_pos",
        "least((tile + 1) * width, chrom_size) AS end_pos",
        "score",
        "covered_bases",
        "mean_score",
    )


def zscore(
    tracks: DataFrame,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    width: int | None = None,
    tile: int = TILE,
) -> DataFrame:
    """Compute z-scores over fixed-width bins. `width` defaults to each track's minimum run width.

    A bin takes the score of its rightmost run, so run boundaries can be snapped to the bin grid
    without materializing the individual bins.
    """
    keys = ["tile", *by, "chrom"]
    aligned_tile_size = f"(width * ({tile} div width + 1))"
    segments = split_at_tile_boundaries(
        _with_bin_width(tracks, by, chrom_sizes, width), aligned_tile_size
    )
    next_bin = f"lead(start_pos) {over(keys, 'start_pos')} div width"
    snapped = assign(
        segments,
        start_pos="start_pos div width * width",
        end_pos=f"least(least((end_pos + width - 1) div width, {next_bin}) * width, chrom_size)",
    ).filter("start_pos < end_pos")
    value_cols = ["score", "width"]
    runs = materialize(
        nullify_boundary_tiles(
            merge_equal_runs(snapped, keys, value_cols), aligned_tile_size
        )
    )
    boundary_runs = merge_equal_runs(runs.filter("tile IS NULL"), keys, value_cols)
    merged_runs = union(runs.filter("tile IS NOT NULL"), boundary_runs)
    return standardize(merged_runs, compute_bin_moments(runs, by, "width"), by)


def compute_bin_moments(
    runs: DataFrame, by: Sequence[str], width: int | str
) -> DataFrame:
    """Compute the `mean` and sample standard deviation `sd` over each track's bins.

    `sd` is null for a constant track. Runs must start on the bin grid. A partial last bin has full weight.
    """
    n_bins = f"(end_pos - start_pos + {width} - 1) div {width}"
    histogram = aggregate(runs, [*by, "score"], n=f"sum({n_bins})")
    means = aggregate(histogram, by, mean="sum(score * n) / sum(n)")
    return aggregate(
        histogram.join(means.hint("shuffle_hash"), list(by)),
        [*by, "mean"],
        sd="if(count(*) > 1, sqrt(sum(n * pow(score - mean, 2)) / (sum(n) - 1)), NULL)",
    )


def standardize(runs: DataFrame, moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert scores to z-scores using each track's mean and standard deviation."""
    joined = runs.join(broadcast_if_small(moments), list(by))
    return joined.selectExpr(
        *by, *INTERVAL_COLUMNS, "try_divide(score - mean, sd) AS score"
    )


def scale_tracks(
    tracks: DataFrame, factors: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Multiply scores by `norm_scaling_factor`. Tracks without a factor are dropped."""
    valid_factors = broadcast_if_small(_get_valid_factors(factors, join_keys))
    scaled = assign(
        tracks.join(valid_factors, list(join_keys)), score="score * norm_scaling_factor"
    )
    return scaled.select(*tracks.columns)


def find_unscaled_tracks(
    tracks: DataFrame, factors: DataFrame, join_keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the keys of the tracks that `scale_tracks` drops because they have no scaling factor."""
    return (
        tracks.select(*by)
        .distinct()
        .join(_get_valid_factors(factors, join_keys), list(join_keys), "left_anti")
    )


def _get_valid_factors(factors: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    return factors.filter("norm_scaling_factor IS NOT NULL").select(
        *join_keys, "norm_scaling_factor"
    )

"""Jobs that convert filtered alignments into signal tracks. Each writes one track per track key.

Tracks are identified by the surrogate key `track_no` during shuffles and sorts. The name columns,
which would dominate the row size, are joined back in the write tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import coverage, design, tracks
from chromaloom.operators.alignments import pool_records, explode_size_class_members
from chromaloom.operators.depth import compute_pooled_depth
from chromaloom.operators.design import INDIVIDUAL, MERGED
from chromaloom.plans import calibration
from chromaloom.plans.run import Run
from chromaloom.schemas import (
    GROUP,
    INTERVAL_COLUMNS,
    SAMPLE_KEY,
    TRACK_KEY,
    TRACK_NO_KEY,
)
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.tsv import write_tsv
from chromaloom.utils.scans import number_keys
from chromaloom.utils.sizing import (
    broadcast_if_small,
    is_in,
    collect_metadata_rows,
    collect_or_materialize,
)
from chromaloom.utils.sql import assign, union
from chromaloom.utils.workspace import materialize, run_concurrently

_NAMED = ("track_level", "track_name")
_SIZED = (*_NAMED, "frag_size")


def sample_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each sample's binned read coverage, run-length encoded across every chromosome."""
    with Run(spark, data_dir, out_dir, settings) as run:
        return _save_coverage(
            run, "sample_coverage", run.samples, SAMPLE_KEY, settings.bin_size
        )


def group_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the binned read coverage of each group's merged replicates."""
    with Run(spark, data_dir, out_dir, settings) as run:
        members = design.get_group_members(run.sheet)
        return _save_coverage(run, "group_coverage", members, GROUP, settings.bin_size)


def sample_base_depth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the per-base read depth of each sample."""
    with Run(spark, data_dir, out_dir, settings) as run:
        return _save_coverage(
            run, "sample_base_depth", run.samples, SAMPLE_KEY, 1, "read_depth"
        )


def group_base_depth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the per-base read depth of each group's merged replicates."""
    with Run(spark, data_dir, out_dir, settings) as run:
        members = design.get_group_members(run.sheet)
        return _save_coverage(run, "group_base_depth", members, GROUP, 1, "read_depth")


def size_class_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute binned coverage per sample and fragment size class (all, small, large)."""
    with Run(spark, data_dir, out_dir, settings) as run:
        runs, track_names = _compute_size_class_coverage(
            run, run.samples, TRACK_KEY, run.sizes
        )
        return run.save_tracks(
            runs, run.path("size_class_coverage"), TRACK_KEY, track_names
        )


def group_size_class_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute binned coverage per merged group and fragment size class (all, small, large)."""
    with Run(spark, data_dir, out_dir, settings) as run:
        by = [*GROUP, "frag_size"]
        runs, track_names = _compute_size_class_coverage(
            run, design.get_group_members(run.sheet), by, run.sizes
        )
        return run.save_tracks(
            runs, run.path("group_size_class_coverage"), by, track_names
        )


def control_depth_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute depth scaling factors for each sample or group and its control; null if the ratio is undefined."""
    run = Run(spark, data_dir, out_dir, settings)
    roles = design.explode_roles(
        design.with_ratio_controls(run.outputs).filter("call_peaks"), "ratio_controls"
    )
    return coverage.depth_factors(
        assign(run.filtered, n_records="1"), roles, design.OUTPUT_KEYS
    )


def sample_log2_ratio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the depth-normalized log2 coverage ratio of each peak-calling sample to its control."""
    with Run(spark, data_dir, out_dir, settings) as run:
        return _save_ratios_for_level(
            run, INDIVIDUAL, "sample_log2_ratio", "sample_name", "control_name"
        )


def group_log2_ratio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the log2 ratio of each peak-calling group's merged coverage to its entire control group's."""
    with Run(spark, data_dir, out_dir, settings) as run:
        return _save_ratios_for_level(
            run, MERGED, "group_log2_ratio", "sample_group", "control_group"
        )


def zscore_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute z-scored coverage for every sample and merged group, in three fragment size classes."""
    with Run(spark, data_dir, out_dir, settings) as run:
        runs, track_names = _compute_zscore_tracks(run)
        return run.save_tracks(runs, run.path("zscore_coverage"), _SIZED, track_names)


def spikein_normalized_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute z-scored coverage, calibrated by each sample's or group's fraction of spike-in genome reads."""
    with Run(spark, data_dir, out_dir, settings) as run:
        return _save_calibrated_tracks(
            run, "spikein_normalized_coverage", calibration.save_genome_factors
        )


def barcode_normalized_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute z-scored coverage, calibrated by the barcoded spike-in nucleosomes in the raw reads."""
    with Run(spark, data_dir, out_dir, settings) as run:
        return _save_calibrated_tracks(
            run, "barcode_normalized_coverage", calibration.save_barcode_factors
        )


def save_ratios(
    run: Run,
    sample_deltas: DataFrame,
    roles: DataFrame,
    by: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Write ratio tracks from materialized coverage deltas, plus a report of depth factors and skipped tracks."""
    settings = run.settings
    roles, track_names = number_keys(roles, by, *TRACK_NO_KEY)
    factors = collect_or_materialize(
        coverage.depth_factors(sample_deltas, roles, [*by, *TRACK_NO_KEY])
    )
    ratios = coverage.compare_coverage(
        sample_deltas,
        roles,
        factors,
        TRACK_NO_KEY,
        run.sizes,
        settings.ratio_operation,
        settings.pseudocount,
    )
    report = factors.drop(*TRACK_NO_KEY).selectExpr(
        "*", "treatment_factor IS NULL AS skipped"
    )
    saved_tracks, _ = run_concurrently(
        run.spark,
        partial(
            run.save_tracks,
            ratios,
            output_dir,
            by,
            track_names,
            pool_records(sample_deltas, roles),
        ),
        partial(write_tsv, report, f"{output_dir}/depth_factors"),
    )
    return saved_tracks


def _save_coverage(
    run: Run,
    job: str,
    members: DataFrame,
    by: Sequence[str],
    bin_size: int,
    score: str = "score",
) -> DataFrame:
    (members, track_names), records = run_concurrently(
        run.spark, lambda: number_keys(members, by, *TRACK_NO_KEY), lambda: run.filtered
    )
    runs = coverage.compute_binned_coverage(
        pool_records(records, members), TRACK_NO_KEY, run.sizes, bin_size
    )
    return run.save_tracks(
        runs.withColumnRenamed("score", score), run.path(job), by, track_names
    )


def _save_ratios_for_level(
    run: Run, level: str, job: str, key: str, control_col: str
) -> DataFrame:
    condition = f"call_peaks AND level = '{level}'"
    outputs, records = run_concurrently(
        run.spark,
        lambda: collect_or_materialize(
            design.with_ratio_controls(run.outputs).filter(condition)
        ),
        lambda: run.filtered,
    )
    sample_filter = is_in(
        "sample_name",
        (
            name
            for row in collect_metadata_rows(outputs)
            for name in (*row.members, *row.ratio_controls)
        ),
    )
    deltas = materialize(
        coverage.compute_coverage_deltas(
            records.filter(sample_filter), SAMPLE_KEY, run.sizes, run.settings.bin_size
        )
    )
    saved_tracks = save_ratios(
        run,
        deltas,
        design.explode_roles(outputs, "ratio_controls"),
        ["name"],
        run.path(job),
    )
    with_controls = saved_tracks.join(broadcast_if_small(outputs), "name")
    return with_controls.selectExpr(
        f"name AS {key}", f"control_name AS {control_col}", *INTERVAL_COLUMNS, "score"
    )


def _compute_size_class_coverage(
    run: Run, members: DataFrame, by: Sequence[str], chrom_sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return coverage per name and `frag_size`, keyed by `track_no`, and the track name lookup.

    Each record is aggregated only once.
    """
    track_members, track_names = number_keys(
        explode_size_class_members(members), by, *TRACK_NO_KEY
    )
    join_keys = [*SAMPLE_KEY, "size_class"]
    deltas = coverage.compute_coverage_deltas(
        run.classed, join_keys, run.sizes, run.settings.bin_size
    )
    return (
        compute_pooled_depth(
            deltas.join(broadcast_if_small(track_members), join_keys),
            TRACK_NO_KEY,
            chrom_sizes,
        ),
        track_names,
    )


def _compute_zscore_tracks(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return z-scored sample and group tracks for all size classes, and the names of the non-empty tracks."""
    members = union(
        run.samples.selectExpr(
            f"'{INDIVIDUAL}' AS track_level", "sample_name AS track_name", *SAMPLE_KEY
        ),
        design.get_group_members(run.sheet).selectExpr(
            f"'{MERGED}' AS track_level", "sample_group AS track_name", *SAMPLE_KEY
        ),
    )
    runs, track_names = _compute_size_class_coverage(run, members, _SIZED, run.kept)
    moments = collect_or_materialize(
        tracks.compute_bin_moments(runs, TRACK_NO_KEY, run.settings.bin_size).join(
            track_names, list(TRACK_NO_KEY)
        )
    )
    return tracks.standardize(runs, moments, TRACK_NO_KEY), moments.select(
        *track_names.columns
    )


def _save_calibrated_tracks(
    run: Run, job: str, save_factors: calibration.FactorJob
) -> DataFrame:
    output_dir = run.path(job)
    (zscored, track_names), factors = run_concurrently(
        run.spark,
        partial(_compute_zscore_tracks, run),
        partial(save_factors, run, output_dir),
    )
    factors = factors.withColumnsRenamed(dict(zip(design.OUTPUT_KEYS, _NAMED)))
    scaled = tracks.scale_tracks(
        zscored, track_names.join(factors, list(_NAMED)), TRACK_NO_KEY
    )
    saved_tracks, _ = run_concurrently(
        run.spark,
        partial(run.save_tracks, scaled, output_dir, _SIZED, track_names),
        partial(
            run.report,
            f"{job}_without_factor",
            tracks.find_unscaled_tracks(track_names, factors, _NAMED, _SIZED),
        ),
    )
    return saved_tracks

"""Jobs that filter stored peaks by replicate support, and combine and compare peak sets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import peak_sets, peak_signal, reproducibility
from chromaloom.plans.run import Run
from chromaloom.schemas import GROUP, INTERVAL_COLUMNS, PEAK_GROUP_KEY, SAMPLE_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.layout import write_table
from chromaloom.sources.peak_files import (
    PEAK_TYPES,
    read_peak_folder,
    write_peak_folder,
    write_peak_sets,
)
from chromaloom.sources.store import TABLE
from chromaloom.sources.tsv import write_tsv
from chromaloom.utils.sizing import create_local_df
from chromaloom.utils.sql import aggregate, assign
from chromaloom.utils.workspace import run_concurrently

_VALUES = (
    "peak_name",
    "score",
    "strand",
    "signal_value",
    "p_score",
    "q_score",
    "summit_offset",
)


def filter_peaks_by_replicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter pooled peaks by replicate support and write one file per pooled peak set."""
    with Run(spark, data_dir, out_dir, settings) as run:
        return save_filtered_peaks(run)


def peak_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each peak set as a narrowPeak or broadPeak file, then read all files into one DataFrame.

    Rows with an unknown peak type are counted in a report.
    """
    run = Run(spark, data_dir, out_dir, settings)
    peaks_df = run.table("peak_calls")
    output_dir = run.path("peak_files")
    unknown_types_df = aggregate(
        peaks_df.filter(f"peak_type NOT IN {PEAK_TYPES}"),
        PEAK_GROUP_KEY,
        n_rows="count(*)",
    )
    run_concurrently(
        spark,
        partial(write_peak_folder, peaks_df, output_dir),
        partial(run.report, "unknown_peak_types", unknown_types_df),
    )
    return assign(
        read_peak_folder(spark, output_dir), summit_pos="start_pos + summit_offset"
    )


def combine_peak_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build each group's master peak list by priority: pooled peaks first, then each replicate's new peaks."""
    peaks_df = Run(spark, data_dir, out_dir, settings).table("peak_calls")
    return peak_sets.combine_sets(peaks_df, settings.min_overlap)


def merge_peak_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge each group's overlapping or adjacent peaks into consensus regions."""
    return peak_sets.merge_sets(
        Run(spark, data_dir, out_dir, settings).table("peak_calls")
    )


def peak_overlap_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return which peak sets detected each master peak of a group.

    Writes the result in both long format and wide format (one column per peak set).
    """
    with Run(spark, data_dir, out_dir, settings) as run:
        peaks_df = run.table("peak_calls")
        output_dir = run.path("peak_overlap_table")
        detections_df = peak_sets.build_detection_table(
            peaks_df, settings.min_overlap, settings.master_list
        )
        saved_df = write_table(detections_df, f"{output_dir}/long")
        write_table(peak_sets.pivot_detections(saved_df), f"{output_dir}/wide")
        return saved_df


def peak_overlap_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join pooled peaks to overlapping replicate peaks to compare their boundaries and signal values."""
    return peak_sets.find_overlap_pairs(
        Run(spark, data_dir, out_dir, settings).table("peak_calls")
    )


def replicate_only_peaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return replicate peaks that overlap no pooled peak in their group by at least `min_overlap` bases."""
    peaks_df = Run(spark, data_dir, out_dir, settings).table("peak_calls")
    unmatched_df = peak_sets.find_replicate_only_peaks(peaks_df, settings.min_overlap)
    return unmatched_df.select(
        *PEAK_GROUP_KEY, *SAMPLE_KEY, *INTERVAL_COLUMNS, "peak_name", "q_score"
    )


def replicate_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the pooled peaks that pass each combination of thresholds, to help tune the replicate filter."""
    return peak_sets.sweep_thresholds(
        Run(spark, data_dir, out_dir, settings).table("peak_calls")
    )


def replicate_peak_agreement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the base-level Jaccard index of peak coverage for each pair of replicates in a group."""
    return peak_sets.compute_replicate_jaccard(
        Run(spark, data_dir, out_dir, settings).table("peak_calls")
    )


def cross_group_peak_occupancy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the groups with a pooled peak at each base, to identify shared sites and recurring artefacts."""
    peaks_df = Run(spark, data_dir, out_dir, settings).table("peak_calls")
    return peak_signal.compute_group_occupancy(peak_sets.pooled(peaks_df))


def predict_peak_reproducibility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability that each replicate peak is reproducible, including in single-replicate groups.

    Writes the held-out ROC AUC and a model for scoring new peak files.
    """
    with Run(spark, data_dir, out_dir, settings) as run:
        output_dir = run.path("peak_reproducibility")
        labelled_df = peak_sets.with_confirmation(
            run.table("peak_calls"), settings.min_overlap
        )
        predictions_df, model = reproducibility.cross_val_predict(labelled_df)
        columns = [
            *PEAK_GROUP_KEY,
            *SAMPLE_KEY,
            *INTERVAL_COLUMNS,
            "peak_name",
            "confirmed",
            "probability",
        ]
        saved_df = write_table(
            predictions_df.select(*columns, "score"), f"{output_dir}/{TABLE}"
        )
        if model is not None:
            *auc_scores, _ = run_concurrently(
                spark,
                partial(reproducibility.area_under_curve, saved_df, "probability"),
                partial(reproducibility.area_under_curve, saved_df, "score"),
                partial(model.save, f"{output_dir}/model"),
            )
            metrics_df = create_local_df(
                spark, [auc_scores], "held_out_auc double, score_alone_auc double"
            )
            write_tsv(metrics_df, f"{output_dir}/quality")
        return saved_df.select(*columns)


def save_filtered_peaks(run: Run) -> DataFrame:
    """Write the reproducible peaks from `peak_calls` as a table and as one peak file per pooled set."""
    peaks_df = run.table("peak_calls")
    output_dir = run.path("filtered_peaks")
    filtered_df = peak_sets.filter_by_replicates(
        peaks_df, run.settings.min_overlap, run.settings.min_replicates
    )
    saved_df = write_table(
        assign(filtered_df, strand="'.'").select(
            *PEAK_GROUP_KEY, *INTERVAL_COLUMNS, *_VALUES
        ),
        f"{output_dir}/{TABLE}",
    )
    write_peak_sets(
        saved_df,
        f"{output_dir}/files",
        GROUP,
        peak_sets.pooled(peaks_df).select(*PEAK_GROUP_KEY).distinct(),
    )
    return saved_df

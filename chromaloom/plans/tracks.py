"""Jobs that process stored signal tracks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import design, peak_sets, peak_signal, tracks
from chromaloom.plans.calibration import save_genome_factors
from chromaloom.plans.run import Run
from chromaloom.schemas import INTERVAL_COLUMNS, SAMPLE_KEY, TRACK_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.bigwig import write_bigwig
from chromaloom.sources.layout import write_table
from chromaloom.sources.tracks import read_bedgraph, write_bedgraph
from chromaloom.utils.sql import aggregate
from chromaloom.utils.workspace import run_concurrently


def zscore_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Z-score each track over the included reference chromosomes and write the results."""
    with Run(spark, data_dir, out_dir, settings) as run:
        return save_zscores(run)


def scale_tracks_by_spikein(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Scale each track by the spike-in factor matching its name, preferring sample-level over group-level factors.

    Tracks without a factor are reported and excluded.
    """
    with Run(spark, data_dir, out_dir, settings) as run:
        output_dir = run.path("scaled_tracks")
        tracks_df = run.table("signal_tracks")
        factors_df = aggregate(
            save_genome_factors(run, output_dir).withColumnRenamed(
                "name", "sample_name"
            ),
            SAMPLE_KEY,
            norm_scaling_factor=f"max_by(norm_scaling_factor, level = '{design.INDIVIDUAL}')",
        )
        scaled_df, _ = run_concurrently(
            spark,
            partial(
                run.save_tracks,
                tracks.scale_tracks(tracks_df, factors_df, SAMPLE_KEY),
                output_dir,
                TRACK_KEY,
                source=tracks_df,
            ),
            partial(
                run.report,
                "tracks_without_factor",
                tracks.find_unscaled_tracks(
                    tracks_df, factors_df, SAMPLE_KEY, TRACK_KEY
                ),
            ),
        )
        return scaled_df


def track_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each track as bedGraph in genome order, then load the files into one table."""
    with Run(spark, data_dir, out_dir, settings) as run:
        write_bedgraph(
            run.table("signal_tracks"), run.path("bedgraph"), TRACK_KEY, run.sizes
        )
        loaded_df, _ = run_concurrently(
            spark,
            partial(
                read_bedgraph, spark, run.path("bedgraph"), TRACK_KEY, numbered=True
            ),
            partial(
                tracks.require_valid_runs,
                read_bedgraph(spark, run.path("bedgraph"), TRACK_KEY),
                TRACK_KEY,
            ),
        )
        columns = [*TRACK_KEY, *INTERVAL_COLUMNS, "score", "line_no"]
        return write_table(
            loaded_df.select(*columns), run.path("loaded_tracks"), SAMPLE_KEY
        )


def export_browser_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each track as a bigWig file with zoom levels and return the file listing.

    Runs outside the chromosome bounds in the bigWig header cannot be written and are reported.
    """
    run = Run(spark, data_dir, out_dir, settings)
    tracks_df = run.table("signal_tracks")
    files_df, _ = run_concurrently(
        spark,
        partial(write_bigwig, tracks_df, run.path("bigwig"), TRACK_KEY, run.sizes),
        partial(
            run.report,
            "runs_outside_the_genome",
            tracks.count_out_of_bounds_runs(tracks_df, TRACK_KEY, run.sizes),
        ),
    )
    return files_df


def filter_track_chromosomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Drop spike-in contigs and unlisted chromosomes from each track and write it with scores unchanged."""
    run = Run(spark, data_dir, out_dir, settings)
    filtered_df = tracks.filter_track_chroms(run.table("signal_tracks"), run.kept)
    return run.save_tracks(
        filtered_df, run.path("kept_chromosome_tracks"), TRACK_KEY, source=filtered_df
    )


def rebin_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resample all tracks onto a common grid of bins that are `rebin_width` bases wide."""
    run = Run(spark, data_dir, out_dir, settings)
    return tracks.rebin(
        run.table("signal_tracks"), TRACK_KEY, run.sizes, settings.rebin_width
    )


def collapse_track_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compact all tracks by merging adjacent runs with equal scores."""
    return tracks.collapse_runs(
        Run(spark, data_dir, out_dir, settings).table("signal_tracks"), TRACK_KEY
    )


def track_signal_in_peaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise each track over the stored pooled peaks of its group."""
    run = Run(spark, data_dir, out_dir, settings)
    pooled_peaks_df = peak_sets.pooled(run.table("peak_calls"))
    return peak_signal.summarise_signal_in_peaks(
        run.table("signal_tracks"), pooled_peaks_df, design.samples(run.sheet)
    )


def summit_signal_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each track's mean signal profile around the peak summits of its group."""
    run = Run(spark, data_dir, out_dir, settings)
    pooled_peaks_df = peak_sets.pooled(run.table("peak_calls"))
    return peak_signal.compute_summit_profile(
        run.table("signal_tracks"), pooled_peaks_df, design.samples(run.sheet)
    )


def save_zscores(run: Run) -> DataFrame:
    """Z-score the run's `signal_tracks` over the included reference chromosomes and write the results."""
    filtered_df = tracks.filter_track_chroms(run.table("signal_tracks"), run.kept)
    zscores_df = tracks.zscore(
        filtered_df, TRACK_KEY, run.sizes, run.settings.zscore_width
    )
    return run.save_tracks(
        zscores_df, run.path("zscore_tracks"), TRACK_KEY, source=filtered_df
    )

"""Jobs downstream of peak calls and signal tracks: filter to reproducible peaks and summarise their signal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import design, peak_signal
from chromaloom.plans.ingest import load_peaks, load_tracks
from chromaloom.plans.peak_sets import save_filtered_peaks
from chromaloom.plans.run import Run
from chromaloom.plans.tracks import save_zscores
from chromaloom.schemas import INTERVAL_COLUMNS, PEAK_GROUP_KEY, TRACK_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.layout import write_table
from chromaloom.utils.workspace import run_concurrently


def reproducible_peak_signal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise each z-scored track over the reproducible peaks of its group.

    Writes the filtered peaks, the z-scored tracks and the summary.
    """
    with Run(spark, data_dir, out_dir, settings) as run:
        return _measure(run)


def peak_signal_from_files(
    run: Run, peaks: str | Sequence[str], tracks: str | Sequence[str]
) -> DataFrame:
    """Import peak and track files into the output directory, then summarise as in `reproducible_peak_signal`."""

    def save_and_register(table_name: str, df: DataFrame) -> None:
        run.tables[table_name] = write_table(
            df, run.path(f"imported/{table_name}.parquet")
        )

    run_concurrently(
        run.spark,
        lambda: save_and_register(
            "peak_calls", load_peaks(run.spark, peaks, run.sheet)
        ),
        lambda: save_and_register(
            "signal_tracks", load_tracks(run.spark, tracks, run.sheet)
        ),
    )
    return _measure(run)


def _measure(run: Run) -> DataFrame:
    peaks_df, zscores_df = run_concurrently(
        run.spark, partial(save_filtered_peaks, run), partial(save_zscores, run)
    )
    signal_df = peak_signal.summarise_signal_in_peaks(
        zscores_df, peaks_df, design.samples(run.sheet), per=PEAK_GROUP_KEY
    )
    summary_df = signal_df.selectExpr(
        *TRACK_KEY,
        *PEAK_GROUP_KEY,
        *INTERVAL_COLUMNS,
        "covered_bases",
        "try_divide(mean_score * (end_pos - start_pos), covered_bases) AS mean_zscore",
        "max_score AS max_zscore",
    )
    return write_table(summary_df, run.path("peak_signal"))

"""Jobs that extract fragments and compute per-library fragment statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import fragments
from chromaloom.operators.depth import compute_depth_runs
from chromaloom.plans.run import Run
from chromaloom.schemas import SAMPLE_KEY
from chromaloom.settings import DEFAULTS, Settings


def extract_fragments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract DNA fragments from the filtered alignments, including duplicates."""
    run = Run(spark, data_dir, out_dir, settings)
    return fragments.extract_fragments(
        run.filtered, run.sizes, settings.single_end_length
    )


def fragment_pileup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute run-length encoded fragment depth per sample, skipping chromosomes where it has no fragments."""
    run = Run(spark, data_dir, out_dir, settings)
    return compute_depth_runs(
        run.fragments(run.filtered),
        SAMPLE_KEY,
        run.sizes,
        "pileup",
        all_chromosomes=False,
    )


def drop_duplicate_fragments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate fragments by sample and position, and count the PCR copies of each."""
    return fragments.drop_duplicates(Run(spark, data_dir, out_dir, settings).filtered)


def fragment_length_histogram(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute a fragment length histogram per sample, to assess digestion and the size-class thresholds."""
    run = Run(spark, data_dir, out_dir, settings)
    return fragments.compute_length_histogram(
        fragments.extract_paired_fragments(run.filtered)
    )


def approx_fragment_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute approximate fragment length percentiles per sample, for quick library QC."""
    run = Run(spark, data_dir, out_dir, settings)
    return fragments.compute_length_quantiles(
        fragments.extract_paired_fragments(run.filtered)
    )


def approx_library_complexity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct fragments per sample, as a cheap check of whether deeper sequencing is worthwhile."""
    run = Run(spark, data_dir, out_dir, settings)
    return fragments.estimate_library_complexity(
        fragments.extract_paired_fragments(run.filtered)
    )


def fit_fragment_size_classes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit sub-, mono- and di-nucleosome size classes to each sample's fragment lengths."""
    paired_df = fragments.extract_paired_fragments(
        Run(spark, data_dir, out_dir, settings).filtered
    )
    return fragments.fit_size_classes(
        paired_df, settings.small_below, settings.large_from
    )


def estimate_single_end_fragment_size(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the fragment length of single-end samples, to help choose `single_end_length`."""
    return fragments.count_strand_distances(
        Run(spark, data_dir, out_dir, settings).filtered
    )

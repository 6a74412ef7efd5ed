"""Jobs that count spike-in reads and derive scaling factors from them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import barcodes, design, spikein
from chromaloom.operators.alignments import with_record_counts
from chromaloom.operators.design import INDIVIDUAL, MERGED
from chromaloom.plans.run import Run
from chromaloom.schemas import GROUP, SAMPLE_KEY, UNIT_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.tsv import read_tsv, write_tsv
from chromaloom.utils.sizing import collect_or_materialize
from chromaloom.utils.sql import aggregate, union
from chromaloom.utils.workspace import run_concurrently

# Writes the sample- and group-level factor tables to a directory; returns (level, name, norm_scaling_factor).
FactorJob = Callable[[Run, str], DataFrame]


def spikein_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each sample's scaling factor from its percentage of spike-in genome reads and write a TSV."""
    run = Run(spark, data_dir, out_dir, settings)
    factors = _compute_genome_factors(
        run, spikein.count_reads_by_genome(run.unique), INDIVIDUAL
    )
    return write_tsv(factors, run.path("spikein_factors"))


def spikein_factors_merged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each group's scaling factor from the summed spike-in genome reads of its samples."""
    run = Run(spark, data_dir, out_dir, settings)
    factors = _compute_genome_factors(
        run, spikein.count_reads_by_genome(run.unique), MERGED
    )
    return write_tsv(factors, run.path("spikein_factors_merged"))


def library_sizes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count filtered records for each sample in the sample sheet, the denominator for barcode calibration."""
    run = Run(spark, data_dir, out_dir, settings)
    return write_tsv(_compute_library_sizes(run), run.path("library_sizes"))


def count_barcode_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count each sample's raw reads containing each spike-in nucleosome barcode and write a TSV."""
    run = Run(spark, data_dir, out_dir, settings)
    return write_tsv(_count_barcode_reads(run), run.path("barcode_counts"))


def barcode_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each sample's scaling factor from its barcode reads relative to its library size."""
    run = Run(spark, data_dir, out_dir, settings)
    folder = run.path("barcode_factors")
    factors = _compute_barcode_factors(
        run, _compute_barcode_totals(run, folder), INDIVIDUAL
    )
    return write_tsv(factors, f"{folder}/factors")


def barcode_factors_merged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each group's scaling factor from its members' summed barcode reads and library sizes."""
    run = Run(spark, data_dir, out_dir, settings)
    folder = run.path("barcode_factors_merged")
    factors = _compute_barcode_factors(
        run, _compute_barcode_totals(run, folder), MERGED
    )
    return write_tsv(factors, f"{folder}/factors")


def count_barcode_occurrences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count all occurrences of each barcode per lane and write a barcode-by-lane pivot table as TSV."""
    run = Run(spark, data_dir, out_dir, settings)
    occurrences = collect_or_materialize(_count_occurrences(run))
    write_tsv(barcodes.pivot_occurrences(occurrences), run.path("barcode_occurrences"))
    return occurrences


def raw_read_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each lane's scaling factor from barcode hits and raw read counts, before alignment."""
    run = Run(spark, data_dir, out_dir, settings)
    hit_counts = aggregate(
        _count_occurrences(run), UNIT_KEY, n_spike_in_reads="sum(n_hits)"
    )
    read_counts = aggregate(run.table("read_pairs"), UNIT_KEY, total_reads="count(*)")
    counts = (
        design.get_units(run.sheet)
        .join(hit_counts, list(UNIT_KEY), "left")
        .join(read_counts, list(UNIT_KEY), "left")
    )
    return write_tsv(
        spikein.barcode_factors(counts.fillna(0)), run.path("raw_read_factors")
    )


def antibody_specificity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each lane's antibody specificity as the percentage of its barcode hits per histone mark."""
    return barcodes.compute_specificity(
        _count_occurrences(Run(spark, data_dir, out_dir, settings))
    )


def target_efficiency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each lane's enrichment of the target mark over unmodified nucleosomes."""
    occurrences = _count_occurrences(Run(spark, data_dir, out_dir, settings))
    return barcodes.compute_efficiency(
        occurrences, settings.target_mark, settings.background_mark
    )


def save_genome_factors(
    run: Run, folder: str, counts: DataFrame | None = None
) -> DataFrame:
    counts = collect_or_materialize(counts or spikein.count_reads_by_genome(run.unique))
    return _save_sample_and_group_factors(
        run, folder, partial(_compute_genome_factors, run, counts)
    )


def save_barcode_factors(run: Run, folder: str) -> DataFrame:
    counts = collect_or_materialize(_compute_barcode_totals(run, folder))
    return _save_sample_and_group_factors(
        run, folder, partial(_compute_barcode_factors, run, counts)
    )


def _save_sample_and_group_factors(
    run: Run, folder: str, compute_factors: Callable[[str], DataFrame]
) -> DataFrame:
    """Write both factor tables as TSV and read them back, so tracks are scaled by exactly the saved values."""

    def save_factors(level: str) -> DataFrame:
        loaded = _round_trip_tsv(compute_factors(level), f"{folder}/factors_{level}")
        key_col = loaded.columns[0]
        return loaded.selectExpr(
            f"'{level}' AS level", f"{key_col} AS name", "norm_scaling_factor"
        )

    return collect_or_materialize(
        union(
            *run_concurrently(
                run.spark,
                partial(save_factors, INDIVIDUAL),
                partial(save_factors, MERGED),
            )
        )
    )


def _round_trip_tsv(df: DataFrame, path: str) -> DataFrame:
    write_tsv(df, path)
    return read_tsv(df.sparkSession, path, df.schema)


def _compute_genome_factors(run: Run, counts: DataFrame, level: str) -> DataFrame:
    samples = design.samples(run.sheet)
    if level == MERGED:
        return spikein.compute_genome_factors(
            spikein.sum_member_counts(counts, samples.dropna(), GROUP)
        )
    return spikein.compute_genome_factors(
        spikein.sum_member_counts(counts, samples, [*SAMPLE_KEY, *GROUP])
    )


def _compute_library_sizes(run: Run) -> DataFrame:
    return with_record_counts(
        run.sheet.select(*SAMPLE_KEY).distinct(), run.filtered, "total_reads"
    )


def _count_barcode_reads(run: Run) -> DataFrame:
    panel = collect_or_materialize(run.table("barcode_panel"))
    return barcodes.count_reads(
        run.table("read_pairs"), panel, design.samples(run.sheet)
    )


def _count_occurrences(run: Run) -> DataFrame:
    panel = collect_or_materialize(run.table("barcode_panel"))
    return barcodes.count_occurrences(
        run.table("read_pairs"), panel, design.get_units(run.sheet)
    )


def _compute_barcode_totals(run: Run, folder: str) -> DataFrame:
    """Return each sample's barcode read count and library size, round-tripping both inputs through TSV."""
    barcode_counts, library_counts = run_concurrently(
        run.spark,
        lambda: _round_trip_tsv(_count_barcode_reads(run), f"{folder}/barcode_counts"),
        lambda: _round_trip_tsv(_compute_library_sizes(run), f"{folder}/library_sizes"),
    )
    return spikein.sum_barcode_reads(barcode_counts, library_counts)


def _compute_barcode_factors(run: Run, totals: DataFrame, level: str) -> DataFrame:
    if level == MERGED:
        totals = spikein.sum_member_counts(
            totals, design.get_group_members(run.sheet), GROUP
        )
    return spikein.normalize_to_max(spikein.barcode_factors(totals))

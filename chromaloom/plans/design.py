"""Preflight jobs that validate the sample sheet and resolve its read files and controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import design
from chromaloom.operators.alignments import with_record_counts
from chromaloom.plans.run import Run
from chromaloom.schemas import UNIT_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.metadata import read_sample_sheet
from chromaloom.sources.tsv import write_tsv
from chromaloom.utils.sizing import collect_or_materialize
from chromaloom.utils.sql import aggregate


def validate_sample_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the sample sheet as an editable TSV, read it back and return its validation errors."""
    run = Run(spark, data_dir, out_dir, settings)
    write_tsv(run.sheet, run.path("sample_sheet"), one_file=True)
    return design.validate_sheet(read_sample_sheet(spark, run.path("sample_sheet")))


def resolve_read_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the FASTQ path and record count for each unit and mate.

    Also reports units that have no files or whose mate files have different record counts.
    """
    run = Run(spark, data_dir, out_dir, settings)
    counts = aggregate(
        run.table("read_pairs"), UNIT_KEY, n="array(count(seq1), count(seq2))"
    )
    files = design.resolve_fastq_paths(run.sheet, settings.archive_dir)
    files_with_counts = collect_or_materialize(
        files.join(counts, list(UNIT_KEY), "left").selectExpr(
            *files.columns, "coalesce(n[mate - 1], 0) AS n_records"
        )
    )
    problems = aggregate(
        design.get_units(run.sheet).join(files_with_counts, list(UNIT_KEY), "left"),
        UNIT_KEY,
        problem="""CASE
            WHEN count(mate) = 0 THEN 'no_files'
            WHEN min(n_records) != max(n_records) THEN 'unequal_mate_files'
        END""",
    )
    run.report("unusable_units", problems.filter("problem IS NOT NULL"))
    return files_with_counts


def resolve_controls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the treatment and control samples of each comparison, with their filtered record counts."""
    run = Run(spark, data_dir, out_dir, settings)
    return with_record_counts(
        design.get_comparisons(run.outputs), run.filtered, "n_records"
    )

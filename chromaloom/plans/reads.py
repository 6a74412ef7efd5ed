"""Jobs that process raw read pairs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import design, reads
from chromaloom.plans.run import Run
from chromaloom.schemas import MATE_COLUMNS, SAMPLE_KEY, UNIT_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.fastq import ingest_fastq, list_fastq, write_fastq
from chromaloom.sources.layout import (
    with_stored_position,
    write_ranges,
    write_sorted_table,
    write_table,
)
from chromaloom.sources.ranges import range_partition_by_keys
from chromaloom.utils.sql import assign
from chromaloom.utils.workspace import run_concurrently

_READ_ORDER = ("unit_name", "read_index")
_PAIR = (*UNIT_KEY, "read_index", "qname", *MATE_COLUMNS)


def validate_read_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write valid and quarantined pairs partitioned by status and sample; return counts per unit and verdict."""
    run = Run(spark, data_dir, out_dir, settings)
    validated_df = reads.with_verdict(
        run.table("read_pairs"), design.get_units(run.sheet)
    )
    with_status_df = assign(
        validated_df, status="if(verdict = 'ok', 'sound', 'quarantined')"
    )
    return reads.count_verdicts(
        write_table(with_status_df, run.path("checked_reads"), ["status", *SAMPLE_KEY])
    )


def merge_lanes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge and write each sample's lanes in sorted order, and return the pairs with a zero-based index."""
    run = Run(spark, data_dir, out_dir, settings)
    pairs_df = reads.listed_pairs(
        run.table("read_pairs"), design.get_units(run.sheet)
    ).select(*_PAIR)
    saved_df = write_sorted_table(
        pairs_df, run.path("merged_reads"), SAMPLE_KEY, _READ_ORDER
    )
    indexed_df = with_stored_position(saved_df, SAMPLE_KEY, "merged_index")
    return indexed_df.select(
        "sample_name", "merged_index", "unit_name", "qname", *MATE_COLUMNS
    )


def trim_adapters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Trim adapter read-through from short-insert pairs and write all pairs partitioned by sample."""
    run = Run(spark, data_dir, out_dir, settings)
    partitioned_df = range_partition_by_keys(
        run.table("read_pairs").select(*_PAIR), [*SAMPLE_KEY, *_READ_ORDER]
    )
    trimmed_df = reads.trim_adapters(
        partitioned_df, settings.trim_min_overlap, settings.trim_max_mismatch
    )
    return write_ranges(trimmed_df, run.path("trimmed_reads"), SAMPLE_KEY, _READ_ORDER)


def fastq_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each unit as gzipped FASTQ for external tools, and return the re-ingested pairs.

    Pairs that cannot be written as two valid FASTQ records are quarantined.
    """
    run = Run(spark, data_dir, out_dir, settings)
    validated_df = reads.with_shape_verdict(run.table("read_pairs"))
    run_concurrently(
        spark,
        partial(write_fastq, validated_df.filter("verdict = 'ok'"), run.path("fastq")),
        partial(
            write_table,
            validated_df.filter("verdict != 'ok'"),
            run.path("quarantine/fastq"),
        ),
    )
    return ingest_fastq(list_fastq(spark, run.path("fastq")), run.path("loaded_reads"))

"""Structured Streaming jobs for incoming alignments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chromaloom.operators import alignments, spikein
from chromaloom.operators.coverage import get_overlapping_bins
from chromaloom.operators.intervals import split_at_tile_boundaries
from chromaloom.schemas import INTERVAL_COLUMNS, SAMPLE_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.layout import read_table, encode_partition_columns
from chromaloom.sources.store import TABLE
from chromaloom.streaming.job import (
    StreamJob,
    build_snapshot_stream,
    build_incremental_sum_stream,
)
from chromaloom.utils.sizing import collect_or_materialize


def append_filtered(
    arriving: DataFrame, kept: DataFrame, out_dir: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Append filtered alignments on the `kept` chromosomes, with their size class, to a Parquet table.

    Spark's file sink logs the files of each micro-batch, so output is exactly-once across restarts.
    """
    spans_df = alignments.with_span(_filter_alignments(arriving, kept, settings))
    output_df = alignments.with_size_class(
        spans_df, settings.small_below, settings.large_from
    ).selectExpr(
        *SAMPLE_KEY,
        "qname",
        "flag",
        *INTERVAL_COLUMNS,
        "nullif(size_class, 'medium') AS size_class",
        "landed_at",
    )
    path = f"{out_dir}/{TABLE}"
    writer = (
        encode_partition_columns(output_df, SAMPLE_KEY)
        .writeStream.format("parquet")
        .partitionBy(*SAMPLE_KEY)
    )
    return StreamJob(
        writer.option("path", path),
        out_dir,
        lambda: read_table(arriving.sparkSession, path, output_df.schema, SAMPLE_KEY),
    )


def upsert_coverage(
    arriving: DataFrame, kept: DataFrame, out_dir: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Incrementally update the record count of each non-empty coverage bin on the `kept` chromosomes."""
    kept = collect_or_materialize(kept)

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        bins_df = split_at_tile_boundaries(
            get_overlapping_bins(batch_df, SAMPLE_KEY, kept, settings.bin_size),
            settings.bin_size,
        )
        # Leave the aggregation to SumTable, which scales the partition count with the row count.
        return bins_df.selectExpr(*SAMPLE_KEY, *INTERVAL_COLUMNS, "1L AS score")

    filtered_df = _filter_alignments(arriving, kept, settings).select(
        *SAMPLE_KEY, "rname", "pos", "cigar"
    )
    return build_incremental_sum_stream(
        filtered_df, out_dir, compute_increments, ["score"]
    )


def watch_spikein_factors(
    arriving: DataFrame, out_dir: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Update each sample's spike-in percentage and normalised scaling factor after every micro-batch."""

    def compute_factors(counts_df: DataFrame) -> DataFrame:
        return spikein.compute_genome_factors(counts_df).select(
            *SAMPLE_KEY,
            "reference_reads",
            "spikein_reads",
            "percent_spikein",
            "norm_scaling_factor",
            "last_landed_at",
        )

    unique_df = alignments.filter_unique(arriving, alignments.quality_rule(settings))
    return build_snapshot_stream(
        spikein.count_reads_by_genome(unique_df, last_landed_at="max(landed_at)"),
        out_dir,
        compute_factors,
    )


def _filter_alignments(
    arriving: DataFrame, kept: DataFrame, settings: Settings
) -> DataFrame:
    unique_df = alignments.filter_unique(arriving, alignments.quality_rule(settings))
    return alignments.filter_chromosomes(unique_df, kept)

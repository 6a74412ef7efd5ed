"""Jobs that filter, sort, pool, convert and count aligned reads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import alignments, design, multireads
from chromaloom.plans.run import Run
from chromaloom.schemas import GROUP, INTERVAL_COLUMNS, SAMPLE_KEY, TRACK_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.bam import read_bam, write_bam
from chromaloom.sources.file_parts import resolve_file_paths
from chromaloom.sources.layout import with_stored_position, write_table
from chromaloom.sources.metadata import read_mapping_stats, write_mapping_stats
from chromaloom.sources.sam import read_sam, write_alignments, write_sam
from chromaloom.sources.store import TABLE, OutputStore, compute_fingerprint
from chromaloom.utils.sizing import (
    cross_join_options,
    collect_metadata_rows,
    collect_or_materialize,
)
from chromaloom.utils.sql import aggregate
from chromaloom.utils.workspace import run_concurrently


def filter_alignments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the high-quality, uniquely mapped records on the allowed chromosomes.

    Rerunning into the same directory overwrites only the samples present in the input.
    """
    run = Run(spark, data_dir, out_dir, settings)
    store = OutputStore(spark, run.path("filtered_alignments"), SAMPLE_KEY)
    samples = [
        tuple(row)
        for row in collect_metadata_rows(run.tiles.select(*SAMPLE_KEY).distinct())
    ]
    store.publish(
        dict.fromkeys(
            samples, compute_fingerprint(run.quality_rule, settings.filter_chroms)
        ),
        lambda folder: write_alignments(
            run.filtered, f"{folder}/{TABLE}", run.sizes, tiles=run.kept_tiles
        ),
    )
    return alignments.with_span(store.read(samples)).select(
        *SAMPLE_KEY, "qname", "flag", *INTERVAL_COLUMNS, "mapq", "cigar", "tlen"
    )


def filter_by_regions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the uniquely mapped records that overlap an included BED region and no excluded region."""
    run = Run(spark, data_dir, out_dir, settings)
    included, excluded = (
        run.table("bed_regions").filter(f"region_set = '{s}'")
        for s in ("keep", "exclude")
    )
    return alignments.filter_regions(run.unique, included, excluded).select(
        *SAMPLE_KEY, "qname", "flag", *INTERVAL_COLUMNS
    )


def sort_alignments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each sample's records in coordinate order and return them with a 1-based `sort_rank`."""
    run = Run(spark, data_dir, out_dir, settings)
    written = write_alignments(
        run.table("alignments"),
        run.path("sorted_alignments"),
        run.sizes,
        tiles=run.tiles,
    )
    return with_stored_position(written, SAMPLE_KEY, "place").selectExpr(
        *SAMPLE_KEY, "place + 1 AS sort_rank", "rname", "pos", "qname", "flag"
    )


def sam_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write SAM per sample, then load it into a typed table with 0-based coordinates."""
    run = Run(spark, data_dir, out_dir, settings)
    write_sam(run.table("alignments"), run.path("sam"), run.sizes, run.tiles)
    records, malformed = read_sam(spark, run.path("sam"))
    written, _ = run_concurrently(
        spark,
        partial(
            write_table,
            alignments.to_typed_records(records),
            run.path("typed_alignments"),
            SAMPLE_KEY,
        ),
        partial(write_table, malformed, run.path("quarantine/sam")),
    )
    return written


def export_indexed_bam(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each sample's filtered records as one sorted, indexed BAM file and return the file manifest."""
    run = Run(spark, data_dir, out_dir, settings)
    return write_bam(run.filtered, run.path("bam"), run.sizes, tiles=run.kept_tiles)


def export_merged_bam(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each group's merged replicates as one indexed BAM file and return a per-chromosome summary.

    The summary is computed by reading the files back. A group without records gets a header-only file.
    """
    with Run(spark, data_dir, out_dir, settings) as run:
        members = collect_or_materialize(design.get_group_members(run.sheet))
        folder = run.path("merged_bam")
        groups = members.select(*GROUP).distinct()
        pooled, tiles = (
            alignments.pool_records(df, members)
            for df in (run.filtered, run.kept_tiles)
        )
        manifest = write_bam(pooled, folder, run.sizes, GROUP, groups, tiles=tiles)
        written = read_bam(
            resolve_file_paths(manifest, folder, GROUP), with_content=False
        )
        group_chroms = cross_join_options(
            manifest.select(*GROUP), run.sizes.select("chrom")
        )
        summary = group_chroms.join(
            alignments.summarise_extents(written, GROUP), [*GROUP, "chrom"], "left"
        )
        return write_table(
            summary.fillna(0, ["n_records", "aligned_bases"]), f"{folder}/summary"
        )


def merge_replicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the filtered records of each group's replicates and write them in sorted order."""
    run = Run(spark, data_dir, out_dir, settings)
    members = collect_or_materialize(design.get_group_members(run.sheet))
    pooled, tiles = (
        alignments.pool_records(df, members) for df in (run.filtered, run.kept_tiles)
    )
    written = write_alignments(
        pooled, run.path("merged_alignments"), run.sizes, GROUP, tiles
    )
    return written.select(
        *GROUP, *SAMPLE_KEY, "qname", "flag", "rname", "pos", "cigar", "tlen"
    )


def split_fragment_sizes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each sample's filtered records by fragment size class: 'total', 'small' and 'large'."""
    run = Run(spark, data_dir, out_dir, settings)
    classified = alignments.split_by_size(run.classed).drop("size_class")
    written = write_alignments(
        classified, run.path("size_class_alignments"), run.sizes, TRACK_KEY
    )
    return written.select(*TRACK_KEY, "qname", "flag", "rname", "pos", "tlen")


def mapping_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write per-chromosome record counts for each sample and filter stage, and load them as one table."""
    run = Run(spark, data_dir, out_dir, settings)
    stats = alignments.mapping_stats(
        run.table("alignments"), run.sizes, run.kept, run.quality_rule
    )
    write_mapping_stats(stats, run.path("mapping_stats"))
    return read_mapping_stats(spark, run.path("mapping_stats"))


def filter_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the records removed by each filter, for every sample in the data or the sample sheet."""
    run = Run(spark, data_dir, out_dir, settings)
    return alignments.filter_funnel(
        run.table("alignments"), run.sheet, run.kept, settings.min_mapq
    )


def downsample_to_group_depth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Downsample replicates to their group's minimum depth, write them and return record counts per `qname`."""
    run = Run(spark, data_dir, out_dir, settings)
    samples = design.samples(run.sheet)
    downsampled = alignments.downsample_to_group_depth(
        run.filtered, samples, settings.random_seed
    )
    written = write_alignments(
        downsampled, run.path("downsampled_alignments"), run.sizes
    )
    return aggregate(written, [*SAMPLE_KEY, "qname", *GROUP], n_records="count(*)")


def reassign_multireads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count molecules per 1 kb window, fractionally assigning multi-mapped ones to recover signal in repeats."""
    return multireads.reassign_multireads(
        Run(spark, data_dir, out_dir, settings).table("alignments")
    )

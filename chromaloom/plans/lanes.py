"""Align per-lane FASTQ files directly to one BAM file per sample."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chromaloom.plans.genome import StoredGenome
from chromaloom.plans.ingest import load_reads
from chromaloom.plans.mapping import align
from chromaloom.plans.run import Run
from chromaloom.schemas import SAMPLE_KEY
from chromaloom.sources.bam import write_bam
from chromaloom.sources.file_parts import resolve_file_paths
from chromaloom.sources.layout import write_table
from chromaloom.sources.metadata import read_sample_sheet
from chromaloom.utils.sizing import collect_or_materialize
from chromaloom.utils.sql import assign
from chromaloom.utils.workspace import materialize, run_concurrently


def align_lanes(run: Run, sheet_path: str) -> DataFrame:
    """Trim, align and filter the lanes in a sample sheet, and write one sorted, indexed BAM file per sample.

    A stored genome and index are reused as is; the `genome_lines` table is only required if none exists.
    Returns each sample with the `path` of its BAM file, which is header-only if no records remain.
    """
    sheet_df = collect_or_materialize(read_sample_sheet(run.spark, sheet_path))
    # Materialize the reads first so that trimming runs in parallel even if a lane must be read by a single task.
    pairs_df, genome = run_concurrently(
        run.spark,
        lambda: materialize(load_reads(sheet_df, run.settings)),
        lambda: StoredGenome(run, as_stored=True),
    )
    run.tables["chrom_sizes"] = genome.sizes
    records_df = assign(
        run.apply_filters(align(run, genome, pairs_df)), seq="upper(seq)"
    )
    listing_df = write_bam(
        records_df,
        run.path("bam"),
        genome.sizes,
        names=sheet_df.select(*SAMPLE_KEY).distinct(),
    )
    return write_table(
        resolve_file_paths(listing_df, run.path("bam"), SAMPLE_KEY),
        run.path("bam/listing"),
    )

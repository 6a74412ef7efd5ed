"""Ingest an experiment's raw files into the Parquet tables that the jobs read."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from chromaloom import schemas
from chromaloom.operators import design
from chromaloom.operators.tracks import require_valid_runs
from chromaloom.plans.run import Run
from chromaloom.schemas import INTERVAL_COLUMNS, TRACK_KEY, UNIT_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources import metadata
from chromaloom.sources.bam import read_bam, read_bam_sizes
from chromaloom.sources.bigwig import read_bigwig
from chromaloom.sources.fasta import read_fasta
from chromaloom.sources.fastq import read_fastq
from chromaloom.sources.peak_files import PEAK_TYPES, read_peak_folder, read_peaks
from chromaloom.sources.sam import read_sam
from chromaloom.sources.tracks import read_bedgraph
from chromaloom.utils.files import qualify_path
from chromaloom.utils.sizing import broadcast_if_small, create_local_df
from chromaloom.utils.sql import aggregate, assign, quoted, union
from chromaloom.utils.workspace import materialize, scratch

# File name patterns. For peaks and tracks, group 1 captures the sample or group name and group 2 the format.
_PEAK_FILE_PATTERN = r"(?i)([^/]+?)(?:_peaks)?\.(narrow|broad)Peak(?:\.gz)?$"
_TRACK_FILE_PATTERN = r"(?i)([^/]+)\.(?:(bw|bigWig)|(?:bedGraph|bdg|bg)(?:\.gz)?)$"
_BAM_FILE_PATTERN = r"(?i)(?:sample_name=([^/]*)/)?([^/]*)\.bam$"
_SIZE_SUFFIX_PATTERN = "r'[_.](total|small|large)$'"

# Line numbers must be unique across both genomes, so spike-in line numbers start at this offset.
_SPIKEIN_LINE_OFFSET = 2**40


def import_experiment(
    spark: SparkSession,
    data_dir: str,
    sheet: str | None = None,
    *,
    reads: bool = False,
    reference: str | None = None,
    spikein: str | None = None,
    sam: Sequence[str] = (),
    bam: Sequence[str] = (),
    peaks: Sequence[str] = (),
    tracks: Sequence[str] = (),
    chrom_sizes: str | None = None,
    keep_chroms: str | None = None,
    keep_regions: str | None = None,
    exclude_regions: str | None = None,
    barcode_panel: str | None = None,
    contrasts: str | None = None,
    settings: Settings = DEFAULTS,
) -> list[str]:
    """Write a Parquet table to `data_dir` for each input type provided, and return the table names.

    If `reads` is set, the FASTQ files listed in the sample sheet are loaded; files for archive accessions are
    expected under `settings.archive_dir`. Malformed SAM lines are written to `quarantine/`. BAM files
    may be unsorted and unindexed, and `chrom_sizes` is read from their headers unless passed explicitly.
    """
    if sheet is None and (reads or peaks or tracks):
        raise ValueError(
            "reads, peaks and tracks can only be imported with their sample sheet"
        )
    with scratch(spark):
        tables = (
            {"sample_sheet": metadata.read_sample_sheet(spark, sheet)} if sheet else {}
        )
        if reads:
            tables["read_pairs"] = load_reads(tables["sample_sheet"], settings)
        if reference:
            tables["genome_lines"] = _load_genome_lines(spark, reference, spikein)
        alignment_dfs = []
        if bam:
            files_df = resolve_bam_files(spark, bam)
            alignment_dfs, tables["chrom_sizes"] = [
                read_bam(files_df, part_bytes=settings.part_bytes)
            ], read_bam_sizes(files_df)
        if sam:
            records_df, malformed_df = read_sam(spark, list(sam))
            malformed_df.write.parquet(f"{data_dir}/quarantine/sam")
            alignment_dfs.append(records_df)
        if alignment_dfs:
            tables["alignments"] = assign(
                union(*alignment_dfs), landed_at="current_timestamp()"
            )
        if peaks:
            tables["peak_calls"] = load_peaks(spark, peaks, tables["sample_sheet"])
        if tracks:
            tables["signal_tracks"] = load_tracks(spark, tracks, tables["sample_sheet"])
        if contrasts:
            tables["group_contrasts"] = metadata.read_contrasts(spark, contrasts)
        if chrom_sizes:
            tables["chrom_sizes"] = metadata.read_chrom_sizes(spark, chrom_sizes)
        if keep_chroms:
            tables["keep_chroms"] = metadata.read_chrom_list(spark, keep_chroms)
        if barcode_panel:
            tables["barcode_panel"] = metadata.read_barcode_panel(spark, barcode_panel)
        if region_dfs := [
            assign(metadata.read_regions(spark, path), region_set=f"'{name}'")
            for name, path in (("keep", keep_regions), ("exclude", exclude_regions))
            if path
        ]:
            tables["bed_regions"] = union(*region_dfs)

        for name, df in tables.items():
            df.select(schemas.get_table_columns(name)).write.parquet(
                f"{data_dir}/{name}.parquet"
            )
        if alignment_dfs:
            Run(spark, data_dir).store_tiles()
        return list(tables)


def load_reads(sheet: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Load the FASTQ files listed in the sample sheet as a `read_pairs` table."""
    path_exprs = {
        f"fq{mate}": f"max(if(mate = {mate}, file_path, NULL))" for mate in (1, 2)
    }
    manifest_df = aggregate(
        design.resolve_fastq_paths(sheet, settings.archive_dir),
        UNIT_KEY,
        part="0",
        **path_exprs,
    )
    pairs_df = read_fastq(manifest_df, settings.part_bytes)
    return assign(pairs_df, read_index="record_in_part", sequenced_at="timestamp(NULL)")


def resolve_bam_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `sample_name` and qualified `path` of each `<sample>.bam` or `sample_name=<sample>/<anything>.bam`.

    Percent-escapes such as %2E, which this package uses in its own file names, are decoded in the sample name.
    All other characters are left unchanged.
    """
    matches = {
        qualify_path(spark, path): re.search(_BAM_FILE_PATTERN, path)
        for path in _detect_formats(paths, _BAM_FILE_PATTERN)
    }
    rows = [
        (unquote(match[2] if match[1] is None else match[1]), path)
        for path, match in matches.items()
    ]
    return create_local_df(spark, rows, "sample_name string, path string")


def load_peaks(
    spark: SparkSession, paths: str | Sequence[str], sheet: DataFrame
) -> DataFrame:
    """Load a `peak_calls` table from an exported folder, or from `<name>[_peaks].narrowPeak` or `.broadPeak` files.

    If `<name>` is a sample in the sheet, the file is a replicate of that sample's groups. Otherwise `<name>` is
    treated as a group and the file as its pooled peak set. A malformed line fails the job and reports its file.
    """
    if isinstance(paths, str):
        return read_peak_folder(spark, paths)
    formats = _detect_formats(paths, _PEAK_FILE_PATTERN)
    paths_by_type = {
        peak_type: [path for path in formats if formats[path] == peak_type]
        for peak_type in PEAK_TYPES
    }
    peaks_df = union(
        *(
            read_peaks(spark, type_paths, peak_type)
            for peak_type, type_paths in paths_by_type.items()
            if type_paths
        )
    )
    members_df = (
        sheet.select("sample_name")
        .distinct()
        .join(design.get_group_members(sheet), "sample_name", "left")
    )
    named_df = assign(
        peaks_df, name=f"regexp_extract(file_name, {quoted(_PEAK_FILE_PATTERN)})"
    )
    joined_df = named_df.join(
        broadcast_if_small(assign(members_df, name="sample_name")), "name", "left"
    )
    return assign(joined_df, sample_group="coalesce(sample_group, name)").select(
        schemas.get_table_columns("peak_calls")
    )


def load_tracks(
    spark: SparkSession, paths: str | Sequence[str], sheet: DataFrame
) -> DataFrame:
    """Load a `signal_tracks` table from an exported folder, or from `<name>[_small|_large].bedGraph` or `.bw` files.

    The size suffix is not stripped if the full name appears in the sample sheet. Malformed lines, empty runs
    and overlapping runs fail the job and report their file.
    """
    if isinstance(paths, str):
        runs_df = read_bedgraph(spark, paths, TRACK_KEY)
    else:
        formats = _detect_formats(paths, _TRACK_FILE_PATTERN)
        bedgraph_paths, bigwig_paths = (
            [path for path in formats if bool(formats[path]) == is_bigwig]
            for is_bigwig in (False, True)
        )
        track_dfs = [read_bedgraph(spark, bedgraph_paths)] if bedgraph_paths else []
        track_dfs += [
            read_bigwig(
                assign(_files(spark, bigwig_paths), own="path")
            ).withColumnRenamed("own", "path")
        ]
        known_names_df = (
            design.outputs(sheet).selectExpr("name", "true AS known").distinct()
        )
        named_df = assign(
            union(*track_dfs),
            name=f"regexp_extract(path, {quoted(_TRACK_FILE_PATTERN)})",
        )
        runs_df = assign(
            named_df.join(broadcast_if_small(known_names_df), "name", "left"),
            sample_name=f"if(known, name, regexp_replace(name, {_SIZE_SUFFIX_PATTERN}, ''))",
            frag_size=f"if(known IS NULL AND name RLIKE {_SIZE_SUFFIX_PATTERN}, regexp_extract(name, {_SIZE_SUFFIX_PATTERN}), 'total')",
        )
    materialized_df = materialize(
        runs_df.select(*TRACK_KEY, *INTERVAL_COLUMNS, "score", "path")
    )
    require_valid_runs(materialized_df, TRACK_KEY)
    return materialized_df.drop("path")


def _detect_formats(paths: Sequence[str], pattern: str) -> dict[str, str]:
    """Map each distinct path to the lowercased second capture group of `pattern`, raising if a path does not match."""
    matches = {path: re.search(pattern, path) for path in paths}
    if unmatched_paths := [path for path, match in matches.items() if not match]:
        raise ValueError(
            f"cannot tell the format of {', '.join(unmatched_paths)} from the name"
        )
    return {path: (match[2] or "").lower() for path, match in matches.items()}


def _files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return create_local_df(
        spark, [(qualify_path(spark, path),) for path in paths], "path string"
    )


def _load_genome_lines(
    spark: SparkSession, reference: str, spikein: str | None
) -> DataFrame:
    reference_df = read_fasta(spark, reference, "reference")
    if spikein is None:
        return reference_df
    spikein_df = read_fasta(spark, spikein, "spikein")
    return union(
        reference_df, assign(spikein_df, line_no=f"line_no + {_SPIKEIN_LINE_OFFSET}")
    )

"""Command-line interface: `python -m chromaloom {list,import,run,align,lookup,watch}`."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chromaloom.plans import (
    alignments,
    calibration,
    comparison,
    coverage,
    design,
    experiment,
    fragments,
    genome,
    lookup,
    mapping,
    peak_calling,
    peak_sets,
    peak_signal,
    reads,
    tracks,
)
from chromaloom.plans.ingest import import_experiment
from chromaloom.plans.lanes import align_lanes
from chromaloom.plans.run import Run
from chromaloom.plans.streams import STREAM_INPUTS, build_stream_job
from chromaloom.session import get_session
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.layout import write_table
from chromaloom.sources.metadata import read_regions
from chromaloom.utils.sizing import create_local_df
from chromaloom.utils.workspace import scratch

_JOB_MODULES = (
    experiment,
    design,
    reads,
    genome,
    mapping,
    alignments,
    lookup,
    fragments,
    coverage,
    calibration,
    peak_calling,
    peak_sets,
    peak_signal,
    tracks,
    comparison,
)
_INPUT_FILES = {
    "reference": "FASTA of the reference genome",
    "spikein": "FASTA of the spike-in genome",
    "chrom_sizes": "names and lengths of the chromosomes that --sam is aligned to",
    "keep_chroms": "chromosomes to analyse, one per line",
    "keep_regions": "BED of wanted regions",
    "exclude_regions": "BED of excluded regions",
    "barcode_panel": "CSV of spike-in nucleosome barcodes",
    "contrasts": "TSV of the groups to compare",
}
_INPUT_LISTS = {
    "sam": "aligned reads, as <sample>.sam",
    "bam": "aligned reads, as <sample>.bam",
    "peaks": "peak calls, as <sample or group>[_peaks].narrowPeak or .broadPeak",
    "tracks": "signal, as <sample or group>[_small|_large].bedGraph or .bw",
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch job functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "out_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chromaloom").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        settings = (
            Settings.from_toml(Path(args.settings).read_text())
            if args.settings
            else DEFAULTS
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    if (
        getattr(args, "dry_run", False)
        and "dry_run" not in inspect.signature(get_jobs()[args.job]).parameters
    ):
        parser.error(f"{args.job} has no dry run")
    if args.command == "lookup" and not (args.bam or args.data and args.out):
        parser.error("lookup needs --bam, or --data and --out")
    args.action(get_session(args.master), args, settings)


def _run_import(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    inputs = {
        name: getattr(args, name) for name in (*_INPUT_FILES, *_INPUT_LISTS, "reads")
    }
    tables = import_experiment(
        spark, args.data, args.sheet, settings=settings, **inputs
    )
    print(f"wrote {', '.join(tables)} to {args.data}")


def _run_align(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    with Run(spark, args.data, args.out, settings) as run:
        for row in align_lanes(run, args.sheet).toLocalIterator():
            print(row.path)


def _run_lookup(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    with Run(spark, args.data, args.out, settings) as run:
        source = (
            lookup.BamLookup(spark, args.bam, settings.part_bytes)
            if args.bam
            else lookup.StoredLookup(run)
        )
        cli_regions_df = create_local_df(
            spark, args.regions or [], "chrom string, start_pos bigint, end_pos bigint"
        )
        regions_df = read_regions(spark, args.bed) if args.bed else cli_regions_df
        if args.records:
            write_table(source.records(regions_df), args.records)
        summary_df = source.summary(regions_df)
        (write_table(summary_df, args.save) if args.save else summary_df).show(
            args.show, truncate=False
        )


def _parse_region(text: str) -> tuple[str, int, int]:
    """Parse a 1-based, inclusive genome browser region into 0-based, half-open coordinates."""
    if not (match := re.fullmatch(r"(.+):([1-9][\d,]*)-([1-9][\d,]*)", text)):
        raise argparse.ArgumentTypeError(f"{text} is not like chr1:1001-2000")
    start, end = (int(number.replace(",", "")) for number in match.groups()[1:])
    return match[1], start - 1, end


def _run_watch(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    run = Run(spark, args.data, args.out, settings)
    job = build_stream_job(run, args.stream, args.landing, args.files_per_batch)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up().show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    options = {"dry_run": True} if args.dry_run else {}
    with scratch(spark):
        result_df = get_jobs()[args.job](
            spark, args.data, args.out, settings, **options
        )
        if args.save:
            result_df = write_table(result_df, args.save)
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chromaloom", description="Chromatin profiling on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    base_parser = argparse.ArgumentParser(add_help=False)
    base_parser.add_argument("--settings", help="TOML file of settings")
    base_parser.add_argument(
        "--master", help="Spark master; leave unset under spark-submit"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[base_parser])
    common_parser.add_argument(
        "--data", required=True, help="folder of the experiment's Parquet tables"
    )

    import_parser = subparsers.add_parser(
        "import", parents=[common_parser], help="turn raw files into tables"
    )
    import_parser.set_defaults(action=_run_import)
    import_parser.add_argument("--sheet", help="the sample sheet, as TSV")
    import_parser.add_argument(
        "--reads", action="store_true", help="load the FASTQ files in the sheet"
    )
    for name, help_text in _INPUT_LISTS.items():
        import_parser.add_argument(f"--{name}", nargs="+", default=(), help=help_text)
    for name, help_text in _INPUT_FILES.items():
        import_parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)

    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.set_defaults(action=_run)
    run_parser.add_argument(
        "job", choices=get_jobs(), metavar="JOB", help="a name from `list`"
    )
    run_parser.add_argument(
        "--out", required=True, help="folder for the files that the job writes"
    )
    run_parser.add_argument(
        "--save", help="also store the job's result table here, as Parquet"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    run_parser.add_argument(
        "--dry-run", action="store_true", help="only list the missing outputs"
    )

    align_parser = subparsers.add_parser(
        "align",
        parents=[common_parser],
        help="turn FASTQ lanes into a BAM file per sample",
    )
    align_parser.set_defaults(action=_run_align)
    align_parser.add_argument(
        "--sheet", required=True, help="the sample sheet that names the FASTQ files"
    )
    align_parser.add_argument("--out", required=True, help="folder for the BAM files")

    lookup_parser = subparsers.add_parser(
        "lookup", parents=[base_parser], help="fetch regions from stored alignments"
    )
    lookup_parser.set_defaults(action=_run_lookup)
    region_group = lookup_parser.add_mutually_exclusive_group(required=True)
    region_group.add_argument(
        "--regions", nargs="+", type=_parse_region, help="such as chr1:1001-2000"
    )
    region_group.add_argument("--bed", help="BED file of regions")
    lookup_parser.add_argument(
        "--data", help="folder of the experiment's Parquet tables"
    )
    lookup_parser.add_argument(
        "--out",
        help="results folder, whose sorted alignments are used or else written once",
    )
    lookup_parser.add_argument(
        "--bam", nargs="+", help="look in these indexed files <sample>.bam instead"
    )
    lookup_parser.add_argument(
        "--records", help="store the fetched records here, as Parquet"
    )
    lookup_parser.add_argument(
        "--save", help="store the counts and depths here, as Parquet"
    )
    lookup_parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )

    watch_parser = subparsers.add_parser(
        "watch", parents=[common_parser], help="process files as they arrive"
    )
    watch_parser.set_defaults(action=_run_watch)
    watch_parser.add_argument(
        "stream", choices=STREAM_INPUTS, help="the result to keep current"
    )
    watch_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    watch_parser.add_argument(
        "--out", required=True, help="folder for the result and the saved progress"
    )
    watch_parser.add_argument(
        "--files-per-batch", type=int, help="by default, all that have arrived"
    )
    watch_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    return parser

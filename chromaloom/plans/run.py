"""Execution context for jobs: input tables, settings and the output directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chromaloom import schemas
from chromaloom.operators import alignments, design, fragments
from chromaloom.operators.tracks import count_out_of_bounds_runs
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.bigwig import write_bigwig
from chromaloom.sources.digests import list_files, fingerprint_listing
from chromaloom.sources.ranges import count_tiles
from chromaloom.sources.store import TABLE, OutputStore, get_or_build_table
from chromaloom.sources.tracks import write_bedgraph, write_tracks
from chromaloom.sources.tsv import write_report
from chromaloom.utils.files import list_names
from chromaloom.utils.sizing import collect_or_materialize, filter_by_values
from chromaloom.utils.sql import aggregate
from chromaloom.utils.workspace import new_temp_path, scratch

_TILE_COUNTS = "alignment_tiles"


class Run:
    """Context for one execution of a job over the input tables at `<data_dir>/<name>.parquet`.

    If `out_dir` is omitted, outputs go to a new directory under `spark.checkpoint.dir`. As a context
    manager, a run drops its temporary tables on exit, so use `with` only when the result is read from
    the saved outputs. Extra keyword arguments override input tables with DataFrames.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        settings: Settings = DEFAULTS,
        **table_overrides: DataFrame,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.tables = table_overrides
        self.keeps_outputs = out_dir is not None
        self._replaced = set(table_overrides)
        self.data_dir = str(data_dir)
        self.out_dir = str(out_dir or new_temp_path(spark, "results"))
        self._cleanup = ExitStack()

    def __enter__(self) -> Run:
        self._cleanup.enter_context(scratch(self.spark))
        return self

    def __exit__(self, *exc_info) -> None:
        self._cleanup.close()

    def with_settings(self, settings: Settings) -> Run:
        """Return a shallow copy with output-specific settings. Already cached filter results are reused."""
        run_copy = copy(self)
        run_copy.settings = settings
        return run_copy

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            reader = self.spark.read.schema(schemas.TABLE_SCHEMAS[name])
            self.tables[name] = reader.parquet(
                f"{self.data_dir}/{name}.parquet"
            ).select(schemas.get_table_columns(name))
        return self.tables[name]

    def has_table(self, name: str) -> bool:
        return name in self.tables or f"{name}.parquet" in list_names(
            self.spark, self.data_dir
        )

    def files(self, name: str) -> DataFrame | None:
        """Return the file listing of an input table, or None if it was overridden with a DataFrame."""
        return (
            None
            if name in self._replaced
            else list_files(self.spark, f"{self.data_dir}/{name}.parquet")
        )

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.out_dir}/{name}"

    @property
    def sheet(self) -> DataFrame:
        return self.table("sample_sheet")

    @cached_property
    def outputs(self) -> DataFrame:
        """The sample sheet aggregated per sample and per group."""
        return collect_or_materialize(design.outputs(self.sheet))

    @property
    def samples(self) -> DataFrame:
        """The distinct samples in the alignments, including any missing from the sample sheet."""
        return self.table("alignments").select("sample_name").distinct()

    @cached_property
    def sizes(self) -> DataFrame:
        return collect_or_materialize(self.table("chrom_sizes"))

    @cached_property
    def kept(self) -> DataFrame:
        """The rows of `sizes` for the chromosomes included in the analysis."""
        if not self.settings.filter_chroms:
            return self.sizes
        return collect_or_materialize(
            filter_by_values(self.sizes, "chrom", self.table("keep_chroms"))
        )

    @cached_property
    def tiles(self) -> DataFrame:
        """Alignment counts per sample and tile, reusing the counts saved at import unless they are stale."""
        tile_store = OutputStore(self.spark, f"{self.data_dir}/{_TILE_COUNTS}")
        files_df = self.files("alignments") if tile_store.exists else None
        if files_df is None or tile_store.stale({(): fingerprint_listing(files_df)}):
            return count_tiles(self.table("alignments"), schemas.SAMPLE_KEY)
        return collect_or_materialize(tile_store.read())

    @property
    def kept_tiles(self) -> DataFrame:
        """The rows of `tiles` for the chromosomes included in the analysis."""
        return (
            alignments.filter_chromosomes(self.tiles, self.kept)
            if self.settings.filter_chroms
            else self.tiles
        )

    def store_tiles(self) -> None:
        """Save `tiles` next to the alignments so that sorting the alignments takes only one pass."""
        fingerprint = fingerprint_listing(self.files("alignments"))
        get_or_build_table(
            self.spark,
            f"{self.data_dir}/{_TILE_COUNTS}",
            fingerprint,
            lambda _: self.tiles,
        )

    @property
    def genome_size(self) -> int:
        return (
            self.settings.genome_size
            or self.kept.coalesce(1).selectExpr("sum(chrom_size)").first()[0]
            or 1
        )

    @property
    def quality_rule(self) -> str:
        return alignments.quality_rule(self.settings)

    @cached_property
    def unique(self) -> DataFrame:
        """The mapped alignments that pass the quality filter, before chromosome filtering."""
        return alignments.filter_unique(self.table("alignments"), self.quality_rule)

    @cached_property
    def filtered(self) -> DataFrame:
        """The alignments that pass the quality filter and, if enabled, the chromosome filter."""
        return self.apply_filters(self.table("alignments"))

    @property
    def classed(self) -> DataFrame:
        """The filtered alignments with a `size_class` column."""
        return alignments.with_size_class(
            self.filtered, self.settings.small_below, self.settings.large_from
        )

    def apply_filters(self, alignments_df: DataFrame) -> DataFrame:
        unique_df = alignments.filter_unique(alignments_df, self.quality_rule)
        return (
            alignments.filter_chromosomes(unique_df, self.kept)
            if self.settings.filter_chroms
            else unique_df
        )

    def fragments(self, alignments_df: DataFrame) -> DataFrame:
        """Extract peak-calling fragments from filtered alignments, deduplicating unless `keep_duplicates` is set."""
        fragments_df = fragments.extract_fragments(
            alignments_df, self.sizes, self.settings.single_end_length
        )
        return (
            fragments_df.drop("qname")
            if self.settings.keep_duplicates
            else fragments_df.drop("qname").distinct()
        )

    def save_tracks(
        self,
        tracks_df: DataFrame,
        output_dir: str,
        key_columns: Sequence[str],
        track_keys_df: DataFrame | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Write tracks, export them in the configured formats, and return the saved table.

        The last column of `tracks_df` must be the score.
        """
        saved_df = write_tracks(
            tracks_df,
            f"{output_dir}/{TABLE}",
            key_columns,
            self.sizes,
            track_keys_df,
            source,
        )
        if self.settings.track_exports:
            self._export_tracks(
                saved_df,
                output_dir,
                key_columns,
                track_keys_df or saved_df.select(*key_columns).distinct(),
            )
        return saved_df

    def _export_tracks(
        self,
        tracks_df: DataFrame,
        output_dir: str,
        key_columns: Sequence[str],
        track_keys_df: DataFrame,
    ) -> None:
        """Write one file per track in each configured format, and report the runs that cannot be exported."""
        score_column = tracks_df.columns[-1]
        skipped_run_reports = {
            "runs_without_a_score": aggregate(
                tracks_df.filter(f"{score_column} IS NULL"),
                key_columns,
                n_runs="count(*)",
            )
        }
        if "bedgraph" in self.settings.track_exports:
            write_bedgraph(
                tracks_df,
                f"{output_dir}/bedgraph",
                key_columns,
                self.sizes,
                score_column,
                track_keys_df,
            )
        if "bigwig" in self.settings.track_exports:
            write_bigwig(
                tracks_df,
                f"{output_dir}/bigwig",
                key_columns,
                self.sizes,
                score_column,
                track_keys_df,
            )
            skipped_run_reports["runs_outside_the_genome"] = count_out_of_bounds_runs(
                tracks_df, key_columns, self.sizes
            )
        for name, report_df in skipped_run_reports.items():
            write_report(
                report_df, f"{output_dir}/reports/{name}", name.replace("_", " ")
            )

    def keep(
        self, name: str, fingerprint: str, build_fn: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Return the saved output `name`, building it if it is missing or does not match `fingerprint`."""
        return get_or_build_table(self.spark, self.path(name), fingerprint, build_fn)

    def report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write a report under `reports/` and log a warning if it has any rows."""
        return write_report(
            report_df, self.path(f"reports/{name}"), name.replace("_", " ")
        )

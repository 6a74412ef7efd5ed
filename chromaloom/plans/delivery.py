"""Incremental builds of the tracks and peak sets requested by a sample sheet.

Every output is stored with a fingerprint of its input samples and settings. Restarting a run,
adding a sample and receiving more reads are therefore handled the same way: outputs whose
fingerprint changed are rebuilt together, in one plan per kind, and the rest are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Row

from chromaloom import schemas
from chromaloom.operators import design, peak_calling, peak_sets
from chromaloom.operators.alignments import pool_records
from chromaloom.operators.coverage import compute_coverage_deltas
from chromaloom.operators.depth import compute_pooled_depth
from chromaloom.operators.design import INDIVIDUAL, MERGED, OUTPUT_KEYS
from chromaloom.operators.enrichment import Enrichment
from chromaloom.operators.sorted_coverage import sweep_coverage
from chromaloom.plans.coverage import save_ratios
from chromaloom.plans.peak_calling import enrichment
from chromaloom.plans.run import Run
from chromaloom.plans.samples import Samples
from chromaloom.schemas import INTERVAL_COLUMNS, SAMPLE_KEY, TRACK_NO_KEY
from chromaloom.settings import (
    COVERAGE_SETTINGS,
    PEAK_SETTINGS,
    RATIO_SETTINGS,
    Settings,
)
from chromaloom.sources.layout import (
    file_name,
    encode_partition_value_sql,
    write_empty_partitions,
    write_table,
)
from chromaloom.sources.peak_files import (
    PEAK_TYPES,
    write_called_peaks,
    write_peak_sets,
)
from chromaloom.sources.store import (
    STATUS_FIELDS,
    TABLE,
    Key,
    OutputStore,
    key_filter_sql,
    build_provenance,
    compute_fingerprint,
)
from chromaloom.utils.scans import number_keys
from chromaloom.utils.sizing import (
    broadcast_if_small,
    repartition_by_key,
    is_in,
    collect_metadata_rows,
    create_local_df,
)
from chromaloom.utils.sql import aggregate, assign, union
from chromaloom.utils.workspace import materialize, run_concurrently

TRACK_KINDS = ("coverage", "ratio")
PEAK_KINDS = ("narrow_peaks", "broad_peaks", "reproducible_peaks")

# Maps (output kind, level) to (standalone job that produces the same rows, settings section).
_JOBS = {
    ("coverage", INDIVIDUAL): ("sample_coverage", "sample_coverage"),
    ("coverage", MERGED): ("group_coverage", "group_coverage"),
    ("ratio", INDIVIDUAL): ("sample_log2_ratio", "sample_ratio"),
    ("ratio", MERGED): ("group_log2_ratio", "group_ratio"),
    ("narrow_peaks", INDIVIDUAL): ("call_peak_summits", "narrow_peaks"),
    ("narrow_peaks", MERGED): ("call_pooled_narrow_peaks", "narrow_peaks"),
    ("broad_peaks", INDIVIDUAL): ("call_broad_peaks", "broad_peaks"),
    ("broad_peaks", MERGED): ("call_pooled_broad_peaks", "broad_peaks"),
    ("reproducible_peaks", MERGED): ("call_reproducible_peaks", None),
}
_SETTINGS_BY_KIND = {
    "coverage": COVERAGE_SETTINGS,
    "ratio": RATIO_SETTINGS,
    "narrow_peaks": PEAK_SETTINGS,
    "broad_peaks": PEAK_SETTINGS,
    "reproducible_peaks": ("min_overlap", "min_replicates"),
}
_OUTPUT_PATH_EXPRS = (
    f"'bigwig/' || {file_name(OUTPUT_KEYS, '.bw')}",
    *(
        f"'files/peak_type={peak_type}/name=' || {encode_partition_value_sql('name')}"
        for peak_type in PEAK_TYPES
    ),
)
_PEAK_CALLERS = {"narrow": peak_calling.peak_summits, "broad": peak_calling.broad_peaks}
_PEAK_VALUE_COLUMNS = (
    "summit_offset",
    "peak_name",
    "score",
    "signal_value",
    "p_score",
    "q_score",
)


class Delivery:
    """Builds a run's requested outputs, using sample fingerprints to detect which are stale."""

    def __init__(
        self, run: Run, requested_outputs: DataFrame, samples: Samples
    ) -> None:
        self._run = run
        self._schema = requested_outputs.schema
        self._samples = samples
        self._rows = {
            (row.kind, row.level, row.name): row
            for row in collect_metadata_rows(requested_outputs)
        }
        self._settings = {
            output: run.settings.for_output(section)
            for output, (_, section) in _JOBS.items()
        }
        self._stores = {
            kind: OutputStore(
                run.spark, run.path(kind), OUTPUT_KEYS, _OUTPUT_PATH_EXPRS
            )
            for kind in _SETTINGS_BY_KIND
        }
        self._stamps = {kind: {} for kind in _SETTINGS_BY_KIND}
        for (kind, *key), row in self._rows.items():
            self._stamps[kind][tuple(key)] = self._stamp(row)
        self._stale = {
            kind: self._stores[kind].stale(self._stamps[kind])
            for kind in _SETTINGS_BY_KIND
        }

    @property
    def stamp(self) -> str:
        """The combined fingerprint of all requested outputs."""
        return compute_fingerprint(
            [sorted(fingerprints.items()) for fingerprints in self._stamps.values()]
        )

    def missing(self) -> DataFrame:
        """Return the missing or stale outputs that `build` would write."""
        return self._listed().filter("rebuilt").select("job", "output_name")

    def preview(self) -> DataFrame:
        """Return each requested output with its rebuild reason, or 'current' if it is up to date."""
        rows = [
            (
                _JOBS[kind, level][0],
                name,
                *self._stores[kind].status(
                    (level, name), self._stamps[kind][level, name]
                ),
            )
            for kind, level, name in self._rows
        ]
        return create_local_df(
            self._run.spark, rows, f"job string, output_name string, {STATUS_FIELDS}"
        )

    def build(self, records: DataFrame, is_sorted: bool = False) -> None:
        """Build missing or stale outputs from the filtered records. Tracks and peaks run concurrently."""
        tasks = partial(self._build_tracks, records, is_sorted), partial(
            self._build_peaks, records
        )
        run_concurrently(self._run.spark, *tasks)

    def read(self, kind: str) -> DataFrame | None:
        """Read the requested outputs of the given kind, or return None if none were requested."""
        return (
            self._stores[kind].read(self._stamps[kind]) if self._stamps[kind] else None
        )

    def peak_calls(self) -> DataFrame:
        """Return the replicate and pooled peak calls with the `peak_calls` table schema.

        A replicate's calls are repeated for each of its groups. An ungrouped sample forms its own group.
        """
        empty_df = create_local_df(self._run.spark, [], schemas.PEAK_CALLS)
        if not any(self._stamps[f"{peak_type}_peaks"] for peak_type in _PEAK_CALLERS):
            return empty_df
        group_members = design.get_group_members(self._run.sheet).selectExpr(
            f"'{INDIVIDUAL}' AS level", "sample_name AS name", "sample_group"
        )
        calls = assign(
            self._stored_calls().join(
                broadcast_if_small(group_members), list(OUTPUT_KEYS), "left"
            ),
            sample_group="coalesce(sample_group, name)",
            sample_name=f"if(level = '{INDIVIDUAL}', name, NULL)",
            strand="'.'",
        )
        return calls.select(*empty_df.columns)

    def inventory(self) -> DataFrame:
        """Return each requested output with its `rebuilt` flag for this run and stored row count, `n_rows`."""
        keys = ["kind", *OUTPUT_KEYS]
        stored_dfs = [
            self.read(kind).selectExpr(f"'{kind}' AS kind", *OUTPUT_KEYS)
            for kind in _SETTINGS_BY_KIND
            if self._stamps[kind]
        ]
        outputs = self._listed()
        row_counts = aggregate(
            union(outputs.select(*keys).filter("false"), *stored_dfs),
            keys,
            n_rows="count(*)",
        )
        with_counts = outputs.join(row_counts, keys, "left").fillna(0, ["n_rows"])
        return with_counts.select("job", "output_name", "rebuilt", "n_rows")

    def _stamp(self, row: Row) -> str:
        """Build an output's fingerprint from its inputs and settings.

        Reproducible peaks inherit the dependencies of their pooled and replicate calls.
        """
        sources = [row]
        if row.kind == "reproducible_peaks":
            call_keys = [
                (MERGED, row.name),
                *((INDIVIDUAL, member) for member in row.members),
            ]
            sources += filter(
                None,
                (self._rows.get((f"{row.peak_type}_peaks", *key)) for key in call_keys),
            )
        settings = {
            source.kind: self._settings[source.kind, source.level].values(
                *_SETTINGS_BY_KIND[source.kind]
            )
            for source in sources
        }
        inputs = [
            (
                name,
                f"{role} of {source.level} {source.name}",
                self._samples.stamps.get(name),
            )
            for source in sources
            for role in ("members", "controls")
            for name in source[role]
        ]
        return build_provenance([self._samples.method, settings], inputs)

    def _listed(self) -> DataFrame:
        rows = [
            (
                kind,
                level,
                name,
                _JOBS[kind, level][0],
                name,
                (level, name) in self._stale[kind],
            )
            for kind, level, name in self._rows
        ]
        schema = "kind string, level string, name string, job string, output_name string, rebuilt boolean"
        return create_local_df(self._run.spark, rows, schema)

    def _due(self, *kinds: str) -> list[Row]:
        return [self._rows[kind, *key] for kind in kinds for key in self._stale[kind]]

    def _frame(self, rows: Iterable[Row]) -> DataFrame:
        return create_local_df(self._run.spark, rows, self._schema)

    def _batches(self, *kinds: str) -> Iterator[tuple[Run, list[Row]]]:
        """Batch the stale outputs by settings so that each batch can share one plan."""
        batches: dict[Settings, list[Row]] = {}
        for row in self._due(*kinds):
            batches.setdefault(self._settings[row.kind, row.level], []).append(row)
        return (
            (self._run.with_settings(settings), rows)
            for settings, rows in batches.items()
        )

    def _build_tracks(self, records: DataFrame, is_sorted: bool) -> None:
        """Build the stale tracks from one table of per-sample coverage deltas per bin size.

        The size of that table is bounded by the genome size. If the records are sorted, the deltas
        and the per-sample tracks are computed without a shuffle.
        """
        by_bin_size: dict[int, list[Row]] = {}
        for run, rows in self._batches(*TRACK_KINDS):
            by_bin_size.setdefault(run.settings.bin_size, []).extend(rows)
        deltas, sample_runs = {}, {}
        for bin_size, rows in by_bin_size.items():
            if is_sorted:
                sweep = sweep_coverage(
                    _filter_required_samples(records, rows),
                    SAMPLE_KEY,
                    self._run.sizes,
                    bin_size,
                )
                deltas[bin_size], sample_runs[bin_size] = sweep.steps(), sweep.runs()
            else:
                deltas[bin_size] = materialize(
                    compute_coverage_deltas(
                        _filter_required_samples(records, rows),
                        SAMPLE_KEY,
                        self._run.sizes,
                        bin_size,
                    )
                )

        def publish(kind: str) -> None:
            for run, rows in self._batches(kind):
                fingerprints: dict[Key, str] = {
                    (row.level, row.name): self._stamp(row) for row in rows
                }
                bin_size = run.settings.bin_size
                save = partial(
                    _save_tracks,
                    run,
                    kind,
                    deltas[bin_size],
                    sample_runs.get(bin_size),
                    self._frame(rows),
                )
                self._stores[kind].publish(fingerprints, save)

        run_concurrently(
            self._run.spark, *(partial(publish, kind) for kind in TRACK_KINDS)
        )

    def _build_peaks(self, records: DataFrame) -> None:
        """Build the stale peak sets.

        Narrow and broad calls with the same settings share one scoring pass, so each control is counted once.
        """
        for run, rows in self._batches("narrow_peaks", "broad_peaks"):
            roles = design.explode_roles(self._frame(rows), "controls", "peak_type")
            scores = enrichment(
                run,
                _filter_required_samples(records, rows),
                roles,
                ["peak_type", *OUTPUT_KEYS],
            )
            scores.correct()
            run_concurrently(
                run.spark,
                *(
                    partial(self._call, scores, peak_type)
                    for peak_type in {row.peak_type for row in rows}
                ),
            )
        if stale := self._stale["reproducible_peaks"]:
            self._stores["reproducible_peaks"].publish(stale, self._save_reproducible)

    def _call(self, scores: Enrichment, peak_type: str) -> None:
        kind = f"{peak_type}_peaks"
        peaks = _PEAK_CALLERS[peak_type](scores, f"peak_type = '{peak_type}'").drop(
            "peak_type"
        )
        outputs = self._frame(self._due(kind)).select(*OUTPUT_KEYS)
        save = partial(write_called_peaks, peaks, peak_type=peak_type, outputs=outputs)
        self._stores[kind].publish(self._stale[kind], save)

    def _stored_calls(self) -> DataFrame:
        """Union the stored narrow and broad peak calls at the sample and group levels."""
        calls = [
            assign(stored_df, peak_type=f"'{peak_type}'", **missing_columns)
            for peak_type, missing_columns in (
                ("narrow", {}),
                ("broad", {"summit_offset": "int(NULL)"}),
            )
            if (stored_df := self.read(f"{peak_type}_peaks")) is not None
        ]
        return union(
            *(
                df.select(
                    *OUTPUT_KEYS, "peak_type", *INTERVAL_COLUMNS, *_PEAK_VALUE_COLUMNS
                )
                for df in calls
            )
        )

    def _save_reproducible(self, folder: str) -> DataFrame:
        settings = self._run.settings
        calls = self._stored_calls()
        stale_outputs = self._frame(self._due("reproducible_peaks"))
        pooled_peaks = calls.filter(
            key_filter_sql(OUTPUT_KEYS, self._stale["reproducible_peaks"])
        )
        pooled_peaks = assign(pooled_peaks, sample_group="name")
        replicate_peaks = pool_records(
            calls.filter(f"level = '{INDIVIDUAL}'").withColumnRenamed(
                "name", "sample_name"
            ),
            stale_outputs.selectExpr(
                "name AS sample_group", "explode(members) AS sample_name"
            ),
        )
        sites = peak_sets.find_supported_sites(
            pooled_peaks, replicate_peaks, settings.min_overlap, settings.min_replicates
        )
        reproducible_peaks = pooled_peaks.join(
            sites, list(peak_sets.SITE_KEYS), "left_semi"
        ).select(*calls.columns)
        saved_peaks = write_table(
            repartition_by_key(reproducible_peaks, *OUTPUT_KEYS),
            f"{folder}/{TABLE}",
            OUTPUT_KEYS,
        )
        unstranded = assign(saved_peaks, strand="'.'")
        write_peak_sets(
            unstranded,
            f"{folder}/files",
            ["name"],
            stale_outputs.select("peak_type", "name"),
        )
        return saved_peaks


def _filter_required_samples(records: DataFrame, outputs: Iterable[Row]) -> DataFrame:
    """Filter to the samples that `outputs` depend on, using a predicate that prunes other samples' files."""
    return records.filter(
        is_in(
            "sample_name",
            (name for row in outputs for name in (*row.members, *row.controls)),
        )
    )


def _save_tracks(
    run: Run,
    kind: str,
    steps: DataFrame,
    sample_runs: DataFrame | None,
    outputs: DataFrame,
    folder: str,
) -> DataFrame:
    """Write each output's coverage or ratio track. A track with no rows is written as an empty file."""
    if kind == "ratio":
        saved_tracks = save_ratios(
            run, steps, design.explode_roles(outputs, "controls"), OUTPUT_KEYS, folder
        )
    else:
        members, track_names = number_keys(
            design.members(outputs), OUTPUT_KEYS, *TRACK_NO_KEY
        )
        is_precomputed = "false" if sample_runs is None else f"level = '{INDIVIDUAL}'"
        tracks = compute_pooled_depth(
            pool_records(steps, members.filter(f"NOT {is_precomputed}")),
            TRACK_NO_KEY,
            run.sizes,
        )
        if sample_runs is not None:
            tracks = union(
                tracks,
                pool_records(sample_runs, members.filter(is_precomputed)).select(
                    tracks.columns
                ),
            )
        saved_tracks = run.save_tracks(
            tracks, folder, OUTPUT_KEYS, track_names, pool_records(steps, members)
        )
    write_empty_partitions(
        outputs.select(*OUTPUT_KEYS), f"{folder}/{TABLE}", saved_tracks.schema
    )
    return saved_tracks

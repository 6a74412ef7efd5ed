"""Versioned output store that lets later runs reuse or upsert outputs by key.

Each write goes to a new version directory and is committed by a small JSON manifest that references
it. A failed run therefore leaves nothing visible, readers never see a partially replaced
output, and no run has to delete another run's files. The manifest also records the file sizes of
each output, so an output whose files have been lost is treated as missing.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chromaloom.sources.layout import get_partition_dirs, read_table, write_table
from chromaloom.utils import files
from chromaloom.utils.sizing import collect_metadata_rows, create_local_df
from chromaloom.utils.sql import quoted, union

log = logging.getLogger(__name__)

Key = tuple[str, ...]

# Subdirectory of a version that holds its Parquet table; exports in other formats are sibling directories.
TABLE = "table"
STATUS_FIELDS = "status string, n_changed_samples bigint"


class _StoreEntry(NamedTuple):
    version: str
    stamp: str
    # Size in bytes of each of the output's files or directories, keyed by path relative to the version.
    sizes: Mapping[str, int] = {}


def compute_fingerprint(*dependencies: Any) -> str:
    """Return a short hash of the inputs and settings that an output depends on."""
    serialized = json.dumps(dependencies, sort_keys=True, default=str)
    return hashlib.sha256(serialized.encode()).hexdigest()[:24]


def build_provenance(
    settings: Any, inputs: Iterable[tuple[str, str, str | None]]
) -> str:
    """Return a JSON fingerprint for change detection: a settings hash and each (sample, role, fingerprint) input."""
    return json.dumps([compute_fingerprint(settings), sorted({*inputs}, key=str)])


def key_filter_sql(by: Sequence[str], keys: Iterable[Key]) -> str:
    """Return a SQL predicate matching rows whose `by` columns equal one of `keys`."""
    keys_array = f"from_json({quoted(json.dumps(list(keys)))}, 'array<array<string>>')"
    return f"array_contains({keys_array}, array({', '.join(by)}))" if by else "true"


class OutputStore:
    """Versioned store for one type of output, such as coverage tracks, keyed by the `by` columns.

    An output owns its key's partition directory in every table and export of a version. `own_files` are
    SQL expressions over the key columns for any additional paths within a version that may belong to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[str] = (),
        own_files: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.by = tuple(by)
        self._own_files = own_files
        self._entries: dict[Key, _StoreEntry] = {}
        self._schema: StructType | None = None
        self._own_versions: set[str] = set()
        manifests = [
            name
            for name in files.list_names(spark, f"{path}/manifests")
            if name.endswith(".json")
        ]
        self._generation = int(manifests[-1].removesuffix(".json")) if manifests else 0
        if manifests:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self._generation))
            )
            self._schema = StructType.fromJson(manifest["schema"])
            self._entries = {
                tuple(key): _StoreEntry(*entry) for key, entry in manifest["outputs"]
            }

    @property
    def exists(self) -> bool:
        return self._schema is not None

    @property
    def stamps(self) -> dict[Key, str]:
        """The fingerprint of each committed output, by key."""
        return {key: entry.stamp for key, entry in self._entries.items()}

    @property
    def keys_with_files(self) -> list[Key]:
        """The keys of committed outputs that have at least one file."""
        return [key for key, entry in self._entries.items() if entry.sizes]

    def stale(self, expected: Mapping[Key, str]) -> dict[Key, str]:
        """Return the entries of `expected` whose output is missing or has a different fingerprint."""
        stored = self.stamps
        return {
            key: fingerprint
            for key, fingerprint in expected.items()
            if stored.get(key) != fingerprint or not self.is_intact(key)
        }

    def is_intact(self, key: Key) -> bool:
        """Return whether an output is committed and all its files still have their recorded sizes."""
        if (entry := self._entries.get(key)) is None:
            return False
        return (
            files.get_path_sizes(self.spark, self.folder_of(key), entry.sizes)
            == entry.sizes
        )

    def status(self, key: Key, provenance: str) -> tuple[str, int]:
        """Compare an output with a `build_provenance` result and return its status and number of changed samples."""
        if not self.is_intact(key):
            return "missing", 0
        stored = self._entries[key].stamp
        old_settings, old_inputs = (
            json.loads(stored) if stored.startswith("[") else (stored, [])
        )
        settings, inputs = json.loads(provenance)
        changed_samples = {
            sample for sample, *_ in {*map(tuple, old_inputs)} ^ {*map(tuple, inputs)}
        }
        if settings != old_settings:
            return "settings_changed", len(changed_samples)
        return "input_changed" if changed_samples else "current", len(changed_samples)

    def folder_of(self, key: Key) -> str:
        """Return the version directory that contains an output."""
        return f"{self.path}/{self._entries[key].version}"

    def publish(
        self,
        fingerprints: Mapping[Key, str],
        write_fn: Callable[[str], DataFrame],
        removed_keys: Collection[Key] = (),
    ) -> None:
        """Upsert the outputs listed in `fingerprints`; a key with no rows written becomes empty.

        `write_fn` writes to the given version directory and returns the table stored there. The
        `removed_keys` are dropped from the manifest in the same commit.
        """
        generation = self._generation + 1
        version = f"v{generation:04d}-{uuid.uuid4().hex[:8]}"
        log.info(
            "building %d output(s) in %s/%s", len(fingerprints), self.path, version
        )
        schema = write_fn(f"{self.path}/{version}").schema
        entries = {
            key: entry
            for key, entry in self._entries.items()
            if key not in removed_keys
        }
        sizes = self._sizes(f"{self.path}/{version}", list(fingerprints))
        entries |= {
            key: _StoreEntry(version, fingerprint, sizes[key])
            for key, fingerprint in fingerprints.items()
        }
        manifest = {"schema": schema.jsonValue(), "outputs": sorted(entries.items())}
        files.create_text(
            self.spark, self._manifest_path(generation), json.dumps(manifest)
        )
        self._generation, self._schema, self._entries = generation, schema, entries
        self._own_versions.add(version)

    def read(self, keys: Iterable[Key] | None = None) -> DataFrame:
        """Read the current rows for `keys`, or for all outputs. Other versions and partitions are pruned."""
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        keys_by_version: dict[str, list[Key]] = {}
        for key in self._entries if keys is None else self._entries.keys() & set(keys):
            keys_by_version.setdefault(self._entries[key].version, []).append(key)
        if not keys_by_version:
            return create_local_df(self.spark, [], self._schema)
        return union(
            *(self._read_version(*item) for item in sorted(keys_by_version.items()))
        )

    def unused_versions(self) -> list[str]:
        """Return the directories of superseded or uncommitted versions, which are candidates for cleanup."""
        live_versions = {entry.version for entry in self._entries.values()}
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("v") and name not in live_versions
        ]

    def drop_own_replaced_versions(self) -> None:
        """Delete the version directories that this instance wrote and has since fully superseded."""
        superseded = self._own_versions - {
            entry.version for entry in self._entries.values()
        }
        for version in superseded:
            fs, version_path = files.hadoop_path(self.spark, f"{self.path}/{version}")
            fs.delete(version_path, True)
        self._own_versions -= superseded

    def _sizes(self, version_dir: str, keys: list[Key]) -> dict[Key, dict[str, int]]:
        tables = files.list_names(self.spark, version_dir)
        if not self.by:
            return {(): files.get_path_sizes(self.spark, version_dir, tables)}
        keys_df = create_local_df(
            self.spark, keys, ", ".join(f"{name} string" for name in self.by)
        )
        paths_by_key = {
            key: [f"{table}/{partition_dir}" for table in tables]
            for key, partition_dir in get_partition_dirs(keys_df).items()
        }
        for row in (
            collect_metadata_rows(keys_df.selectExpr(*self.by, *self._own_files))
            if self._own_files
            else ()
        ):
            paths_by_key[row[: len(self.by)]] += row[len(self.by) :]
        return {
            key: files.get_path_sizes(self.spark, version_dir, paths)
            for key, paths in paths_by_key.items()
        }

    def _read_version(self, version: str, keys: list[Key]) -> DataFrame:
        table = read_table(
            self.spark, f"{self.path}/{version}/{TABLE}", self._schema, self.by
        )
        return table.filter(key_filter_sql(self.by, sorted(keys)))

    def _manifest_path(self, generation: int) -> str:
        return f"{self.path}/manifests/{generation:010d}.json"


def get_or_build_table(
    spark: SparkSession,
    path: str,
    fingerprint: str,
    build_fn: Callable[[str], DataFrame],
) -> DataFrame:
    """Return the single table stored at `path`, rebuilding it if it is missing or its `fingerprint` differs.

    `build_fn` receives the new version directory, where it may also write other files.
    """
    store = OutputStore(spark, path)
    if stale := store.stale({(): fingerprint}):
        store.publish(
            stale,
            lambda version_dir: write_table(
                build_fn(version_dir), f"{version_dir}/{TABLE}"
            ),
        )
    return store.read()

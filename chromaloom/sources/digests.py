"""Incremental per-sample content digests of an input table, reading each file only once.

A file is identified by its path, size and modification time. Digests are additive across files,
so a sample's digest is independent of both row order and file layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from chromaloom.functions.file_samples import sample_ranges
from chromaloom.sources.file_parts import flat_map_rows
from chromaloom.sources.store import (
    OutputStore,
    get_or_build_table,
    compute_fingerprint,
)
from chromaloom.utils.sizing import (
    MAX_LOCAL_ROWS,
    collect_metadata_rows,
    create_local_df,
    collect_or_materialize,
    row_count,
    collect_if_small,
    filter_by_values,
)
from chromaloom.utils.sql import aggregate, assign

_FILE_METADATA_EXPRS = (
    "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file_id",
    "_metadata.file_path AS address",
)


def list_files(spark: SparkSession, table_path: str) -> DataFrame:
    """List a table's files without opening them: `file_id`, `path`, `address` and modification time (`changed`)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
    listing = files.selectExpr(
        *_FILE_METADATA_EXPRS, "path", "unix_millis(modificationTime) AS changed"
    )
    rows = collect_if_small(listing, MAX_LOCAL_ROWS)
    return (
        collect_or_materialize(listing)
        if rows is None
        else create_local_df(spark, rows, listing.schema)
    )


def fingerprint_listing(files: DataFrame) -> str:
    """Return a fingerprint that changes whenever any file in the listing changes."""
    return compute_fingerprint(
        files.coalesce(1).selectExpr("count(*)", "bit_xor(file_id)").first()
    )


class TableDigests:
    """Computes the row count `n` and a digest of each named group of `columns`, grouped by the `by` columns.

    Per-file digests are cached in `cache_dir`. If `files` is None, the table is always read in full.
    """

    def __init__(
        self,
        table: DataFrame,
        files: DataFrame | None,
        cache_dir: str,
        by: Sequence[str],
        **columns: Sequence[str],
    ) -> None:
        self._table = table
        self._files = files
        self._folder = cache_dir
        self._by = list(by)
        self._columns = columns
        self._known = self._summed(assign(table.limit(0), file_id="0L"))
        self._unknown = files
        store = OutputStore(table.sparkSession, cache_dir)
        if (
            files is not None
            and store.is_intact(())
            and columns.keys() <= set(store.read().columns)
        ):
            self._known = collect_or_materialize(
                store.read().join(files, "file_id", "left_semi")
            )
            self._unknown = collect_or_materialize(
                files.join(self._known, "file_id", "left_anti")
            )
        self._has_news = False

    def read_new_files(self) -> None:
        """Compute digests for uncached files, reading only those files and only the required columns."""
        if self._files is None:
            self._known = collect_or_materialize(
                self._summed(assign(self._table, file_id="0L"))
            )
        elif n_new_files := row_count(self._unknown):
            rows = self._table.selectExpr("*", *_FILE_METADATA_EXPRS)
            if n_new_files < row_count(self._files):
                (min_mtime,) = self._unknown.selectExpr("min(changed)").first()
                recent_rows = rows.filter(
                    f"_metadata.file_modification_time >= timestamp_millis({min_mtime})"
                )
                rows = filter_by_values(
                    recent_rows, "address", self._unknown.select("address")
                )
            # Left join so that empty files are also recorded as processed.
            new_digests = self._unknown.select("file_id").join(
                self._summed(rows), "file_id", "left"
            )
            self._known = collect_or_materialize(
                self._known.select(new_digests.columns).unionByName(new_digests)
            )
            self._unknown, self._has_news = self._unknown.limit(0), True

    def remember(self) -> None:
        """Persist newly computed digests for later runs and previews."""
        if self._has_news:
            fingerprint = compute_fingerprint(
                fingerprint_listing(self._files), self._columns
            )
            get_or_build_table(
                self._table.sparkSession,
                self._folder,
                fingerprint,
                lambda _: self._known,
            )

    def totals(self) -> DataFrame:
        """Sum the row counts and digests across all processed files."""
        sum_exprs = {name: f"sum({name})" for name in ("n", *self._columns)}
        return aggregate(self._known.filter("n IS NOT NULL"), self._by, **sum_exprs)

    def unread_samples(self) -> list[Row]:
        """Return the (least, greatest) sample name ranges of the unread files. A null bound means unbounded."""
        if self._unknown is None or self._unknown.isEmpty():
            return []
        ranges = flat_map_rows(
            self._unknown, sample_ranges, ["path"], "least string, greatest string"
        )
        return collect_metadata_rows(ranges.select("least", "greatest").distinct())

    def _summed(self, df: DataFrame) -> DataFrame:
        digest_exprs = {
            name: f"sum(shiftright(xxhash64({', '.join(columns)}), 32))"
            for name, columns in self._columns.items()
        }
        return aggregate(df, ["file_id", *self._by], n="count(*)", **digest_exprs)

"""Shared streaming components: a file source, a job runner and two idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chromaloom import schemas
from chromaloom.sources.layout import write_ranges, write_table
from chromaloom.sources.store import TABLE, Key, OutputStore
from chromaloom.utils.sizing import create_local_df, estimate_partition_count
from chromaloom.utils.sql import aggregate, assign, quoted, union
from chromaloom.utils.workspace import materialize, scratch

Transform = Callable[[DataFrame], DataFrame]


def watch(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files from `input_dir` as a stream, using the schema of the named input table."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its output directory. Restarts resume from the checkpoint stored there."""

    writer: DataStreamWriter
    out_dir: str
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background with an optional trigger, e.g. `processingTime="5 minutes"`."""
        writer = self.writer.option("checkpointLocation", f"{self.out_dir}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all currently available files, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def build_snapshot_stream(
    totals_df: DataFrame, out_dir: str, finalize: Transform = lambda df: df
) -> StreamJob:
    """Build a job that applies `finalize` to a small streaming aggregate and overwrites the output each batch."""
    spark = totals_df.sparkSession
    store = OutputStore(spark, out_dir)

    def overwrite_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        store.drop_own_replaced_versions()
        with scratch(spark):
            store.publish(
                {(): str(batch_id)},
                lambda version_dir: write_table(
                    finalize(batch_df), f"{version_dir}/{TABLE}"
                ),
            )

    def read_result() -> DataFrame:
        return (
            store.read()
            if store.exists
            else finalize(create_local_df(spark, [], totals_df.schema))
        )

    return StreamJob(
        totals_df.writeStream.outputMode("complete").foreachBatch(overwrite_snapshot),
        out_dir,
        read_result,
    )


def build_incremental_sum_stream(
    stream_df: DataFrame,
    out_dir: str,
    compute_increments: Transform,
    sum_columns: Sequence[str],
) -> StreamJob:
    """Build a job that accumulates the `sum_columns` returned by `compute_increments` for each micro-batch.

    Duplicate keys are allowed because the table sums their rows. The table is the only state,
    so it can grow far beyond what a state store should hold.
    """
    spark = stream_df.sparkSession
    table = SumTable(spark, out_dir, sum_columns)

    def read_result() -> DataFrame:
        return (
            table.read()
            if table.store.exists
            else compute_increments(create_local_df(spark, [], stream_df.schema))
        )

    return StreamJob(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: table.add(compute_increments(batch_df), batch_id)
        ),
        out_dir,
        read_result,
    )


class SumTable:
    """Running totals of `sum_columns`, keyed by all other columns and stored as sorted, size-tiered segments.

    Reads are spread across the genome, so almost every batch touches the whole key range. A batch
    is therefore compacted only with segments that are not much larger than it, so each row is
    rewritten a logarithmic number of times rather than once per batch.

    Rows are counted before aggregation, so the partition count grows with the table and task size stays bounded.
    """

    def __init__(
        self, spark: SparkSession, path: str, sum_columns: Sequence[str]
    ) -> None:
        self.store = OutputStore(spark, path, ["tier"])
        self._totals = {name: f"sum({name})" for name in sum_columns}

    def read(self) -> DataFrame:
        """Return one row per key, summed across all segments."""
        segments_df = self.store.read().drop("tier")
        if len(self.store.stamps) == 1:
            return segments_df
        keys = self._keys(segments_df)
        n_partitions = estimate_partition_count(self.store.spark, segments_df.count())
        return aggregate(
            segments_df.repartition(n_partitions, *keys), keys, **self._totals
        )

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch: add to the sums of existing keys and insert new keys. Replaying a batch is a no-op."""
        store = self.store
        with scratch(store.spark):
            # Materialize replayed batches too, because upstream stateful operators must reprocess them.
            segments = [materialize(increments_df)]
            compacted_tiers = []
            row_counts = [segments[0].count()]
            if not row_counts[0] or any(
                int(committed_id) >= batch_id for committed_id in store.stamps.values()
            ):
                return
            store.drop_own_replaced_versions()
            for tier in sorted(store.stamps):
                if tier <= _size_tier(sum(row_counts)):
                    segments.append(store.read([tier]).drop("tier"))
                    row_counts.append(segments[-1].count())
                    compacted_tiers.append(tier)
            keys = self._keys(increments_df)
            target_tier = _size_tier(max(row_counts))
            # A single range shuffle covers the batch aggregation, the compaction and the file layout.
            partitioned_df = union(*segments).repartitionByRange(
                estimate_partition_count(store.spark, sum(row_counts)), *keys
            )
            compacted_df = assign(
                aggregate(partitioned_df, keys, **self._totals),
                tier=quoted(*target_tier),
            )

            def write_segment(version_dir: str) -> DataFrame:
                return write_ranges(
                    compacted_df, f"{version_dir}/{TABLE}", store.by, keys
                )

            store.publish({target_tier: str(batch_id)}, write_segment, compacted_tiers)

    def _keys(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self._totals]


def _size_tier(n_rows: int) -> Key:
    """Return the tier key for a row count. Each tier holds up to four times as many rows as the previous one."""
    return (f"{n_rows.bit_length() // 2:02d}",)

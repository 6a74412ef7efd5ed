"""Size-aware helpers for broadcasting, collecting and choosing partition counts."""

from __future__ import annotations

import json
import math
import weakref
from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, NumericType, StructType

from chromaloom.utils.sql import assign, quoted
from chromaloom.utils.workspace import materialize

# Sample sheets, file headers and per-sample totals are normally far below this limit.
MAX_LOCAL_ROWS = 50_000
# A table is broadcast only if it is within both limits.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Up to this size, rereading the input is faster than writing a work table.
_MAX_REREAD_BYTES = 64 * 2**20
# A task can group and sort this many narrow rows in a few hundred megabytes.
ROWS_PER_TASK = 500_000
_MAX_LITERALS = 2_000
_GRID_SLOTS = 256

# Maps already computed DataFrames to their collected rows, or to None if too large for the driver.
_collected_rows: weakref.WeakKeyDictionary[DataFrame, list[Row] | None] = (
    weakref.WeakKeyDictionary()
)
# Cached row counts and byte sizes of materialized tables.
_sizes: weakref.WeakKeyDictionary[DataFrame, Row] = weakref.WeakKeyDictionary()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows that can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # PySpark returns naive timestamps in local time, which Arrow would interpret as UTC.
    tz_aware_records = [
        {k: v.astimezone() if isinstance(v, datetime) else v for k, v in r.items()}
        for r in records
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(tz_aware_records, to_arrow_schema(schema)), schema
    )
    if len(records) <= MAX_LOCAL_ROWS:
        _collected_rows[df] = [Row(**record) for record in records]
    return df


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows of `df`, or return None if there are more than `max_rows`."""
    rows = _collected_rows[df] if df in _collected_rows else df.take(max_rows + 1)
    return rows if rows is not None and len(rows) <= max_rows else None


def row_count(df: DataFrame) -> int:
    """Return the row count, without running a Spark job if the rows are already collected."""
    rows = _collected_rows.get(df)
    return df.count() if rows is None else len(rows)


def collect_metadata_rows(df: DataFrame) -> list[Row]:
    """Collect a metadata table with one row per output directory, header line or result column.

    A manifest, file header or schema must list them all, and Spark's own writers and query plans
    hold a similar amount of state for each. Never pass a table that grows with the number of reads.
    """
    computed_df = collect_or_materialize(df)
    return (
        list(computed_df.toLocalIterator())
        if _collected_rows[computed_df] is None
        else _collected_rows[computed_df]
    )


def collect_or_materialize(df: DataFrame) -> DataFrame:
    """Evaluate `df` eagerly, into driver memory if it is small and into a work table otherwise.

    If the inputs are large, the result is materialized before the size check so they are read only once.
    """
    if df in _collected_rows:
        return df
    materialized_df = None if is_cheap_to_reread(df) else materialize(df)
    rows = collect_if_small(materialized_df or df, MAX_LOCAL_ROWS)
    if rows is not None:
        return create_local_df(df.sparkSession, rows, df.schema)
    materialized_df = materialized_df or materialize(df)
    _collected_rows[materialized_df] = None
    return materialized_df


def materialize_wide_rows(df: DataFrame) -> DataFrame:
    """Like `collect_or_materialize`, but for rows too wide to collect regardless of the row count."""
    materialized_df = materialize(df)
    _collected_rows[materialized_df] = None
    return materialized_df


def is_cheap_to_reread(df: DataFrame) -> bool:
    """Return whether the inputs of `df` are small enough that recomputing is cheaper than materializing."""
    return input_bytes(df) <= _MAX_REREAD_BYTES


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size in bytes of the tables that `df` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Evaluate a metadata table and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    df = collect_or_materialize(df)
    return broadcast_if_fits(df) if _collected_rows[df] is None else F.broadcast(df)


def broadcast_if_fits(materialized_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table of arbitrary size fits, or a sort-merge join otherwise."""
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df.hint("merge")
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether the row count and uncompressed size are within the broadcast limits. Both are cached."""
    if materialized_df not in _sizes:
        non_numeric_columns = (
            field.name
            for field in materialized_df.schema
            if not isinstance(field.dataType, NumericType)
        )
        width_exprs = [
            str(8 * len(materialized_df.columns)),
            *(
                f"coalesce(octet_length(string(`{name}`)), 0L)"
                for name in non_numeric_columns
            ),
        ]
        _sizes[materialized_df] = materialized_df.selectExpr(
            "count(*)", f"coalesce(sum({' + '.join(width_exprs)}), 0)"
        ).first()
    n_rows, n_bytes = _sizes[materialized_df]
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


def filter_by_values(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Keep rows whose `column` value is in `names`, a single-column DataFrame of strings or integers.

    Short lists use an IN predicate, which is pushed down to the Parquet scan; long ones use a semi join.
    """
    rows = collect_if_small(names, _MAX_LITERALS)
    if rows is None:
        return df.join(
            broadcast_if_small(names.toDF(column)), column, "left_semi"
        ).select(df.columns)
    return df.where(is_in(column, [row[0] for row in rows]))


def is_in(column: str, names: Iterable[str | int | None]) -> str:
    """Build a SQL IN predicate for `column` from a possibly empty list of strings or integers."""
    literals = sorted(
        {
            quoted(name) if isinstance(name, str) else str(name)
            for name in names
            if name is not None
        }
    )
    return f"{column} IN ({', '.join(literals)})" if literals else "false"


def cross_join_options(df: DataFrame, options_df: DataFrame) -> DataFrame:
    """Cross join `df` with `options_df`, for reports that must include zero counts.

    A small `options_df` is exploded from a literal, without a shuffle. A large one is hashed into
    buckets and equi-joined, so no task has to hold all of it.
    """
    rows = collect_if_small(options_df, _MAX_LITERALS)
    if rows is not None:
        literal = F.lit(json.dumps([row.asDict() for row in rows]))
        return df.select(
            "*", F.inline(F.from_json(literal, ArrayType(options_df.schema)))
        )
    bucketed_df = assign(
        options_df, slot=f"pmod(hash({', '.join(options_df.columns)}), {_GRID_SLOTS})"
    )
    replicated_df = df.selectExpr(
        "*", f"explode(sequence(0, {_GRID_SLOTS - 1})) AS slot"
    )
    return replicated_df.join(bucketed_df.hint("shuffle_hash"), "slot").drop("slot")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def task_slots(spark: SparkSession) -> int:
    """Return the target number of parallel tasks."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for `n_rows` that keeps the cores busy and bounds the rows per task."""
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(n_rows / ROWS_PER_TASK))


def min_parallelism_args(spark: SparkSession) -> list[int]:
    """Return the optional leading partition-count argument for a shuffle that precedes expensive work.

    Coalescing small partitions saves nothing while each one has its own core. Beyond that,
    the count is left to adaptive query execution (AQE).
    """
    n_partitions = shuffle_partitions(spark)
    return (
        [n_partitions] if n_partitions <= spark.sparkContext.defaultParallelism else []
    )


def repartition_by_key(df: DataFrame, *by: str) -> DataFrame:
    """Hash-partition `df` so that rows with the same key are in the same partition."""
    return df.repartition(*min_parallelism_args(df.sparkSession), *by)


def repartition_for_expansion(df: DataFrame, *by: str) -> DataFrame:
    """Like `repartition_by_key`, but for compact rows that expand significantly downstream.

    The partition count is explicit because AQE only sees the size before the expansion
    and would otherwise coalesce the partitions.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *by)

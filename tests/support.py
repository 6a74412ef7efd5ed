"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import importlib
import json
import random
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chromaloom import get_session, schemas

INTERVAL_SCHEMA = "chrom string, start_pos bigint, end_pos bigint"


def start_session(shared_dir: Path) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.warehouse.dir": f"{shared_dir}-warehouse",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny plans once each, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


def session_settings(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count and disable AQE partition coalescing."""
    overrides = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return with_settings(spark, overrides)


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's task input and shuffle write metrics, populated from an event log on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_text().splitlines()):
            for metric_group in ("Input Metrics", "Shuffle Write Metrics"):
                metrics.update(event.get("Task Metrics", {}).get(metric_group, {}))


@contextmanager
def with_settings(spark: SparkSession, wanted: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def record(**fields) -> dict:
    """Build an alignment record whose defaults pass every filter, with `fields` as overrides."""
    defaults = {
        "sample_name": "s",
        "qname": "q",
        "flag": 99,
        "rname": "c",
        "pos": 1,
        "mapq": 42,
        "cigar": "10M",
        "rnext": "=",
        "pnext": fields.get("pos", 1),
        "tlen": 10,
        "seq": "*",
        "qual": "*",
        "tags": None,
        "landed_at": datetime(2026, 1, 1, tzinfo=UTC),
    }
    return defaults | fields


def pair(seq1: str, seq2: str | None, **fields) -> dict:
    """Build a read pair with high base quality scores."""
    defaults = {
        "sample_name": "s",
        "unit_name": "u",
        "read_index": 0,
        "qname": "q",
        "sequenced_at": None,
    }
    qualities = {"qual1": "I" * len(seq1), "qual2": seq2 and "I" * len(seq2)}
    return defaults | {"seq1": seq1, "seq2": seq2} | qualities | fields


def peak(sample: str | None, start: int, end: int, **fields) -> dict:
    defaults = {
        "sample_group": "g",
        "peak_type": "narrow",
        "chrom": "c",
        "peak_name": "p",
        "score": 1,
    }
    interval = {"sample_name": sample, "start_pos": start, "end_pos": end}
    return defaults | {"strand": ".", "signal_value": 1.0} | interval | fields


def sheet(*units: dict) -> list[dict]:
    defaults = {"fq1": "a", "fq2": "b", "read_format": "PE", "call_peaks": False}
    return [
        defaults | {"sheet_row": row_number, "unit_name": unit["sample_name"]} | unit
        for row_number, unit in enumerate(units, start=1)
    ]


def sizes(**lengths: int) -> list[dict]:
    return [
        {"chrom": chrom, "chrom_order": order, "chrom_size": size}
        for order, (chrom, size) in enumerate(lengths.items())
    ]


def random_bases(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("ACGT", k=length))


def reverse_complement(bases: str) -> str:
    return bases.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from `records` using the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, records))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write job input tables as Parquet. `keep_chroms` defaults to all chromosomes in `chrom_sizes`."""
    if "chrom_sizes" in tables:
        tables.setdefault("keep_chroms", tables["chrom_sizes"])
    data_dir.mkdir(exist_ok=True)
    for name, records in tables.items():
        pq.write_table(arrow_table(name, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def read_output_text(output_dir: Path) -> str:
    """Read and concatenate the part files of an output directory in filename order."""
    part_files = sorted(output_dir.glob("part-*"))
    assert part_files, f"no file in {output_dir}"
    return "".join(path.read_text() for path in part_files)


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def run_length_encode(values) -> list[tuple]:
    """Encode a per-base sequence as (start, end, value) runs."""
    starts = [i for i in range(len(values)) if i == 0 or values[i] != values[i - 1]]
    return [
        (start, end, values[start])
        for start, end in zip(starts, [*starts[1:], len(values)])
    ]


def duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL from its companion `_sql` module, or None if that module defines none."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def _normalize_table(result: pa.Table) -> pa.Table:
    """Cast timestamps to integers to ignore time zones, and sort by non-float columns, then float columns."""
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(result.column_names, result.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance to allow for summation order."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        both_null = pc.and_(actual_col.is_null(), expected_col.is_null())
        matches = pc.fill_null(pc.equal(actual_col, expected_col), both_null).to_numpy()
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches = (
                is_close
                & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        if not matches.all():
            actual_row, expected_row = (
                side.take([int(np.argmin(matches))]).to_pylist()
                for side in (actual, expected)
            )
            raise AssertionError(
                f"{(~matches).sum()} rows differ, first {actual_row} != {expected_row}"
            )

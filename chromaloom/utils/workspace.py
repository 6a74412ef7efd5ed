"""Temporary work tables in the cluster's shared directory.

Intermediate results that are read more than once are written as Parquet under
`spark.checkpoint.dir`. This truncates the lineage, survives executor loss, and gives the
optimizer accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chromaloom.utils.files import hadoop_path

# Small row groups keep work tables splittable and limit how much a reader decodes at once.
_ROW_GROUP_BYTES = 16 * 2**20

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_work_tables: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chromaloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a work table and return a DataFrame that reads it back.

    The table is deleted when the enclosing `scratch` block exits or, if there is none, when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = _scratch_dir.get()
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_temp_path(spark, "work")
    )
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    if not scratch_dir:
        fs, jvm_path = hadoop_path(spark, path)
        fs.deleteOnExit(jvm_path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _work_tables[materialized_df] = path
    return materialized_df


def drop_work_table(df: DataFrame) -> None:
    """Delete a table returned by `materialize`; it must not be read again. No-op for any other DataFrame."""
    if path := _work_tables.pop(df, None):
        fs, jvm_path = hadoop_path(df.sparkSession, path)
        fs.delete(jvm_path, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Write work tables created inside the block to a dedicated directory, and delete it on exit."""
    scratch_dir = new_temp_path(spark, "scratch")
    token = _scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        fs, jvm_path = hadoop_path(spark, scratch_dir)
        fs.delete(jvm_path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one job's straggler tasks overlap with the other jobs."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

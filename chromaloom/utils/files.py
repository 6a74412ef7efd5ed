"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves the same way on every node."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def get_path_sizes(
    spark: SparkSession, base_dir: str, paths: Iterable[str]
) -> dict[str, int]:
    """Return the size in bytes of each of `paths`, relative to `base_dir`. Missing paths are skipped."""
    fs, parent = hadoop_path(spark, base_dir)
    jvm_paths = {path: parent.suffix(f"/{path}") for path in paths}
    return {
        path: fs.getContentSummary(jvm_path).getLength()
        for path, jvm_path in jvm_paths.items()
        if fs.exists(jvm_path)
    }


def require_empty_dir(spark: SparkSession, directory: str) -> None:
    """Raise `FileExistsError` if `directory` is not empty, similar to Spark's default save mode."""
    if list_names(spark, directory):
        raise FileExistsError(f"{directory} already exists")


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise `FileExistsError` if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    _, temp_path = hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(jvm_path) or not fs.rename(temp_path, jvm_path):
        raise FileExistsError(path)

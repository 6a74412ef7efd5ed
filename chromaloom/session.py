"""SparkSession configuration for this package's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Skew from frequent k-mers and high-coverage loci is common, so splitting those partitions is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reads and signal runs compress so well that even one megabyte justifies several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording Python call sites costs several JVM round trips for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full experiment compiles several hundred generated classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("chromaloom").config(
        map={**_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

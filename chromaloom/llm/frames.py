"""DataFrame helpers shared by the corpus operators: work tables and skew-aware joins."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaloom.utils.sizing import shuffle_partitions
from chromaloom.utils.skew import SALT, salt_hot_keys
from chromaloom.utils.sql import aggregate, assign, over
from chromaloom.utils.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# Estimated hash table footprint of a row with a few numeric columns.
_ROW_BYTES = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_users: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so that input columns cannot collide with temporary ones."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` as a work table in the shared directory and have Spark clean up its upstream shuffle files."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so only the last thread to exit restores it."""
    with _cleanup_lock:
        previous_values = _cleanup_users.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_values.pop())


def with_join_hint(work_table: DataFrame, payload_bytes: str = "0") -> DataFrame:
    """Hint a broadcast join if the work table's measured size fits the limit, and a sort-merge join otherwise."""
    return (
        F.broadcast(work_table)
        if _fits_broadcast(work_table, payload_bytes)
        else work_table.hint("merge")
    )


def _fits_broadcast(work_table: DataFrame, payload_bytes: str) -> bool:
    return (
        work_table.selectExpr(f"sum({_ROW_BYTES} + {payload_bytes})").first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def matching(
    facts: DataFrame,
    work_table: DataFrame,
    key: str,
    salt_expr: str,
    payload_bytes: str = "0",
) -> DataFrame:
    """Inner-join `facts` to a work table, broadcasting it if it fits and otherwise salting hot keys by `salt_expr`."""
    if _fits_broadcast(work_table, payload_bytes):
        return facts.join(F.broadcast(work_table), key)
    salted, replicated = salt_hot_keys(store(facts), work_table, [key], salt_expr)
    return salted.join(replicated.hint("merge"), [key, SALT]).drop(SALT)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, keeping all columns."""
    excluded_ids = with_join_hint(store(excluded.select("doc_id")))
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def skew_aware_left_join(
    facts: DataFrame,
    work_table: DataFrame,
    key: str,
    weight: str,
    salt_expr: str,
    payload_bytes: str = "0",
) -> DataFrame:
    """Left-join `facts` to a work table with one row per `key`, where `weight` is the key's fact row count.

    The table is broadcast if its measured size is small. Otherwise, each key with more rows than an
    average partition is salted by `salt_expr`, and its work table row is replicated for every salt.
    There are fewer hot keys than partitions, which bounds the size of the broadcast hot key list.
    """
    size_bytes, total_weight = work_table.selectExpr(
        f"sum({_ROW_BYTES} + {payload_bytes})", f"sum({weight})"
    ).first()
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(work_table), key, "left")
    n_salts = F.ceil(
        F.col(weight) / total_weight * shuffle_partitions(facts.sparkSession)
    )
    hot_keys = work_table.select(key, n_salts.alias("pieces")).filter("pieces > 1")
    with_salt_counts = facts.join(F.broadcast(hot_keys), key, "left")
    salted = assign(
        with_salt_counts, salt=f"pmod(xxhash64({salt_expr}), coalesce(pieces, 1))"
    ).drop("pieces")
    replicated = work_table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [key, "salt"], "left").drop("salt")


def with_group_min(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add column `name` with the minimum `value` per `key`, for groups of any size.

    Groups are salted by value, so the final step only processes one partial minimum per salt.
    """
    salted = assign(
        df, salt=f"pmod(xxhash64({value}), {shuffle_partitions(df.sparkSession)})"
    )
    partial_mins = aggregate(salted, [key, "salt"], **{name: f"min({value})"})
    group_mins = assign(partial_mins, **{name: f"min({name}) {over([key])}"})
    return salted.join(group_mins.hint("merge"), [key, "salt"]).drop("salt")


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Return (doc_id, text, label) for at most `max_rows` labelled ids, sampled by a hash of the id.

    Null labels are skipped, and conflicting labels resolve to the highest.
    """
    valid_labels = labels.select(
        "doc_id", F.col(column).cast("int").alias("label")
    ).dropna()
    hashed = assign(
        aggregate(valid_labels, ["doc_id"], label="max(label)"),
        draw=f"(xxhash64(doc_id) >>> 11) / {2**53}D",
    )
    # The lowest hashes are sorted in a single task, so first filter out those too high to be sampled.
    candidates = hashed.filter(
        F.col("draw") <= (2 * max_rows + 100) / max(hashed.count(), 1)
    )
    sampled = candidates.orderBy("draw", "doc_id").limit(max_rows).drop("draw")
    return select_texts(documents).join(F.broadcast(sampled), "doc_id")


def sum_count_vectors(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the integer vectors of length `size` that `count_fn` returns for each batch of `df`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count_fn, filter(len, batches)), np.zeros(size)).astype(
            np.int64
        )
        nonzero = np.flatnonzero(total)
        yield pa.record_batch({"cell": nonzero, "n": total[nonzero]})

    cells = aggregate(
        df.mapInArrow(sum_partition, "cell long, n long"), ["cell"], n="sum(n)"
    ).toArrow()
    totals = np.zeros(size)
    totals[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return totals

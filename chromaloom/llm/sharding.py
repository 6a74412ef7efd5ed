"""Split documents into contiguous shards of nearly equal size using a global prefix sum of their sizes.

Documents are range-partitioned by id. Per-partition totals give each partition's starting offset,
so the prefix sum never has to run in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chromaloom.llm.frames import with_join_hint, store
from chromaloom.utils.sizing import create_local_df
from chromaloom.utils.sql import aggregate, assign, over


def assign_shards(
    documents: DataFrame, n_shards: int, row_overhead: int = 8
) -> DataFrame:
    """Return the shard manifest (doc_id, size, text_crc32, shard, slot), with one row per input row.

    A document's size is its UTF-8 byte length (0 for a null text) plus `row_overhead`. With documents
    concatenated in id order, each goes to the shard that contains its midpoint. A shard's size thus
    deviates from the mean by at most the largest document, and a very large document can leave a
    shard empty. `slot` is the 0-based position within a shard. Duplicate rows get consecutive slots
    in the same shard, and null ids sort first. Other columns are ignored, and empty input gives an
    empty manifest.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError("n_shards and row_overhead must be positive")
    text_bytes_expr = "binary(coalesce(text, ''))"
    sizes_df = documents.selectExpr(
        "doc_id",
        f"bigint(length({text_bytes_expr})) + {row_overhead} AS size",
        f"crc32({text_bytes_expr}) AS text_crc32",
    )
    # Materialize twice: first so range sampling does not re-read the texts, then to fix the partition boundaries.
    partitioned_df = store(
        store(sizes_df)
        .repartitionByRange("doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    offsets_df, total_bytes = _compute_partition_offsets(partitioned_df)

    same_id_window = over(
        ["part"], "doc_id", "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    )
    cumulative_df = assign(
        partitioned_df.join(F.broadcast(offsets_df), "part"),
        twice_middle=f"2 * (bytes_before + sum(size) {over(['part'], 'doc_id')}) - sum(size) {same_id_window}",
        position=f"rows_before + row_number() {over(['part'], 'doc_id')}",
    )
    shard_expr = f"int((CAST(twice_middle AS decimal(20)) * {n_shards}) div {2 * max(total_bytes, 1)}) AS shard"
    assigned_df = store(
        cumulative_df.selectExpr("doc_id", "size", "text_crc32", shard_expr, "position")
    )
    shard_starts_df = store(
        aggregate(assigned_df, ["shard"], first_position="min(position)")
    )
    return assigned_df.join(with_join_hint(shard_starts_df), "shard").selectExpr(
        "doc_id", "size", "text_crc32", "shard", "position - first_position AS slot"
    )


def write_shards(documents: DataFrame, output_dir: str, n_shards: int) -> DataFrame:
    """Write the documents as Parquet under `output_dir/shard=<n>` and return the manifest.

    Reading a shard's files in name order yields its rows in slot order. An existing `shard` column
    is overwritten. Shards are id ranges, so the texts need no join and are shuffled only once.
    """
    manifest = assign_shards(documents, n_shards)
    shard_bounds = (
        aggregate(manifest, ["shard"], last_id="max(doc_id)").orderBy("shard").collect()
    )
    sharded_df = assign(documents, shard=_shard_search_sql(shard_bounds))
    sorted_df = sharded_df.repartitionByRange("doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
    return manifest


def _compute_partition_offsets(partitioned_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each partition's byte and row offsets, and the total bytes. Collects one row per shuffle partition."""
    partition_totals = aggregate(
        partitioned_df, ["part"], n_bytes="sum(size)", n_rows="count(*)"
    ).collect()
    offsets, bytes_before, rows_before = [], 0, 0
    for partition_id, n_bytes, n_rows in sorted(partition_totals):
        offsets.append((partition_id, bytes_before, rows_before))
        bytes_before = bytes_before + n_bytes
        rows_before = rows_before + n_rows
    schema = "part int, bytes_before long, rows_before long"
    return create_local_df(partitioned_df.sparkSession, offsets, schema), bytes_before


def _shard_search_sql(shard_bounds: Sequence[Row]) -> str:
    """Build a SQL expression that finds a document's shard by binary search over each shard's last id."""
    if len(shard_bounds) <= 1:
        return str(shard_bounds[0].shard if shard_bounds else 0)
    lower = shard_bounds[: len(shard_bounds) // 2]
    upper = shard_bounds[len(shard_bounds) // 2 :]
    in_upper_half = (
        "doc_id IS NOT NULL"
        if lower[-1].last_id is None
        else f"doc_id > {lower[-1].last_id}"
    )
    return (
        f"if({in_upper_half}, {_shard_search_sql(upper)}, {_shard_search_sql(lower)})"
    )

"""Salted shuffle joins for skewed data, where one key, such as a locus or a repeat, has many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloom.utils.sizing import fits_broadcast, create_local_df, shuffle_partitions

SALT = "key_salt"

# Count keys per hash bucket, so the size of the result is independent of key cardinality.
_BUCKETS_PER_PARTITION = 4
# Salted groups hash to arbitrary partitions, so they must be much smaller than a partition to balance the load.
_SALTS_PER_PARTITION = 16


def salt_hot_keys(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Add a SALT column to both sides, so an inner or left join on `keys` and SALT equals one on `keys`.

    A hash bucket is hot if it has more fact rows than the average partition. Its fact rows are salted by
    the SQL expression `salt_expr` and their input partition, and its lookup rows are replicated for every
    salt value. There are fewer hot buckets than partitions, which bounds the size of the broadcast list.
    Detecting them scans the keys of `facts_df`, so materialize it first if they are expensive to compute.
    """
    spark = facts_df.sparkSession
    n_partitions = shuffle_partitions(spark)
    # Cast to the fact key types, because equal numbers of different types can hash differently.
    cast_keys = (F.col(key).try_cast(facts_df.schema[key].dataType) for key in keys)
    bucket = F.pmod(
        F.xxhash64(*cast_keys), F.lit(_BUCKETS_PER_PARTITION * n_partitions)
    )
    bucket_counts = facts_df.groupBy(bucket).count().collect()
    total_rows = sum(n for _, n in bucket_counts)
    hot_buckets = [
        (bucket_id, _SALTS_PER_PARTITION * n_partitions * n // total_rows)
        for bucket_id, n in bucket_counts
        if n * n_partitions > total_rows
    ]
    hot_buckets_df = F.broadcast(
        create_local_df(spark, hot_buckets, "hot_bucket long, hot_pieces long")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(hot_buckets_df, bucket == F.col("hot_bucket"), "left")
        return joined_df.withColumn(SALT, F.expr(salt_sql)).drop(
            *hot_buckets_df.columns
        )

    return (
        add_salt(
            facts_df,
            f"pmod(xxhash64({salt_expr}, spark_partition_id()), coalesce(hot_pieces, 1))",
        ),
        add_salt(lookup_df, "explode(sequence(0L, coalesce(hot_pieces, 1) - 1))"),
    )


def prepare_lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_expr: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys. The materialized lookup is broadcast if it fits, else salted."""
    if fits_broadcast(lookup_df):
        return facts_df, F.broadcast(lookup_df), list(keys)
    facts_df, salted_lookup_df = salt_hot_keys(facts_df, lookup_df, keys, salt_expr)
    return facts_df, salted_lookup_df.hint("merge"), [*keys, SALT]


def left_join_lookup(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_expr: str
) -> DataFrame:
    """Left-join `facts_df` to a materialized lookup table of any size."""
    facts_df, hinted_lookup_df, keys = prepare_lookup_join(
        facts_df, lookup_df, keys, salt_expr
    )
    return facts_df.join(hinted_lookup_df, keys, "left").drop(SALT)

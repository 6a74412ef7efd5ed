"""Directory layout shared by all outputs: one partition directory per key, with ordered part files.

An output such as "one sorted track per sample" is a directory `sample_name=<name>` whose part files,
concatenated in name order, form the full output. Parts are similarly sized ranges, so a sample that
holds most of the data is written by most of the tasks. Writers never overwrite an existing path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chromaloom.utils.files import list_names
from chromaloom.utils.scans import number_rows
from chromaloom.utils.sizing import (
    min_parallelism_args,
    broadcast_if_small,
    collect_metadata_rows,
    create_local_df,
)
from chromaloom.utils.sql import assign

# Sorts file names by part number, even when the numbers exceed their zero padding.
FILE_ORDER = "named_struct('size', octet_length(_metadata.file_name), 'name', _metadata.file_name)"

_UNKNOWN_CHROM_ORDER = 2**63 - 1


def with_chrom_order(
    df: DataFrame, chrom_sizes: DataFrame, chrom_col: str = "chrom"
) -> DataFrame:
    """Add `chrom_order`, the index of `chrom_col` in genome order; unknown chromosomes sort last."""
    order_lookup = broadcast_if_small(chrom_sizes).selectExpr(
        f"chrom AS {chrom_col}", "chrom_order"
    )
    return df.join(order_lookup, chrom_col, "left").selectExpr(
        *df.columns, f"coalesce(chrom_order, {_UNKNOWN_CHROM_ORDER}) AS chrom_order"
    )


def encode_partition_value_sql(column: str) -> str:
    """Return SQL that encodes a partition column's values so they round-trip as directory names.

    Spark reads an empty partition value back as null, and a JVM in the C locale corrupts
    non-ASCII paths. Such values, and those starting with `~`, are URL-encoded and prefixed with `~`,
    with `%` replaced by `~`. All other values are unchanged.
    """
    return f"""if(
        {column} = '' OR startswith({column}, '~') OR octet_length({column}) > length({column}),
        '~' || replace(url_encode({column}), '%', '~'),
        {column})"""


def encode_partition_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return assign(df, **{key: encode_partition_value_sql(key) for key in by})


def decode_partition_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    decode_template = (
        "if(startswith({0}, '~'), url_decode(replace(substr({0}, 2), '~', '%')), {0})"
    )
    return assign(df, **{key: decode_template.format(key) for key in by})


def file_name(parts: Sequence[str], extension: str, n_subdirs: int = 0) -> str:
    """Return SQL for a file name: URL-encoded `parts` joined by dots, with the first `n_subdirs` as directories."""
    encoded = [
        f"replace(replace(url_encode({part}), '.', '%2E'), '+', '%20')"
        for part in parts
    ]
    name = f"concat_ws('.', {', '.join(encoded[n_subdirs:])}) || '{extension}'"
    return " || '/' || ".join([*encoded[:n_subdirs], name])


def split_into_ranges(
    df: DataFrame, order: Sequence[str], split_ties: bool = True
) -> DataFrame:
    """Range-partition by `order`. `split_ties` breaks ties by input partition ID, so duplicates don't cause skew."""
    parallelism_args = min_parallelism_args(df.sparkSession)
    if not split_ties:
        return df.repartitionByRange(*parallelism_args, *map(F.expr, order))
    salted = assign(df, origin="spark_partition_id()")
    return salted.repartitionByRange(
        *parallelism_args, *map(F.expr, order), "origin"
    ).drop("origin")


def sort_for_writing(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort within partitions to match the partitioned writer's required ordering, so it preserves `order`."""
    # Prevent constant folding: a constant key would be optimised out of this sort, and the writer would re-sort.
    non_foldable_keys = {
        key: f"if(spark_partition_id() < 0, NULL, {encode_partition_value_sql(key)})"
        for key in by
    }
    return assign(df, **non_foldable_keys).sortWithinPartitions(
        *map(F.expr, (*by, *order))
    )


def write_table(df: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write Parquet partitioned by the `by` columns, without a shuffle, and return the stored table."""
    encode_partition_columns(df, by).write.partitionBy(*by).parquet(path)
    return read_table(df.sparkSession, path, df.schema, by)


def write_sorted_table(
    df: DataFrame, path: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Write Parquet partitioned by the `by` columns and sorted by `order`, and return the stored table."""
    return write_ranges(split_into_ranges(df, [*by, *order]), path, by, order)


def write_ranges(
    partitioned: DataFrame,
    path: str,
    by: Sequence[str],
    order: Sequence[str],
    options: Mapping[str, int] | None = None,
) -> DataFrame:
    """Like `write_sorted_table`, for rows that are already range-partitioned. Drops `chrom_order` after sorting.

    Row-wise transformations between partitioning and writing are evenly distributed, and are not
    recomputed by the sampling pass.
    """
    sorted_df = sort_for_writing(partitioned, by, order).drop("chrom_order")
    sorted_df.write.partitionBy(*by).options(**options or {}).parquet(path)
    return read_table(partitioned.sparkSession, path, sorted_df.schema, by)


def write_empty_partitions(keys: DataFrame, path: str, schema: StructType) -> None:
    """Write a partition with a zero-row Parquet file for each of the `keys` missing from a stored table."""
    spark, by = keys.sparkSession, keys.columns
    empty_df = create_local_df(spark, [], schema).drop(*by)
    for partition_dir in get_partition_dirs(keys).values():
        if not list_names(spark, f"{path}/{partition_dir}"):
            empty_df.write.parquet(f"{path}/{partition_dir}")


def get_partition_dirs(keys: DataFrame) -> dict[tuple, str]:
    """Map each row of `keys` to its partition directory, relative to the table root."""
    by = keys.columns
    to_path = (
        keys.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    )
    encoded_rows = collect_metadata_rows(
        encode_partition_columns(keys.selectExpr("*", "struct(*) AS as_given"), by)
    )
    return {
        tuple(row.as_given): "/".join(map(to_path, by, row)) for row in encoded_rows
    }


def read_table(
    spark: SparkSession, path: str, schema: StructType, by: Sequence[str] = ()
) -> DataFrame:
    return decode_partition_columns(spark.read.schema(schema).parquet(path), by).select(
        *schema.names
    )


def with_stored_position(
    table: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number per key to a stored, sorted table, using file order and row index metadata."""
    with_metadata = table.selectExpr(
        "*", f"{FILE_ORDER} AS file", "_metadata.row_index AS row_index"
    )
    return number_rows(with_metadata, output_col, by, ["file"], "row_index")

"""TSV I/O for human-readable, spreadsheet-friendly tables: counts, factors and reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chromaloom.utils.sizing import create_local_df, collect_or_materialize

log = logging.getLogger(__name__)

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null marker that never occurs, so an empty field reads as null while a quoted "" stays a string.
_READ_OPTIONS = {**_DIALECT, "nullValue": "\0", "multiLine": True, "mode": "FAILFAST"}


def write_tsv(
    df: DataFrame, path: str, header: bool = True, one_file: bool = False
) -> DataFrame:
    """Write a table as TSV and return the materialized DataFrame.

    As with every text output, concatenating the part files in name order gives the full file: one header,
    then the rows sorted by their first three columns. Use `one_file` for tables that are edited by hand.
    """
    table = collect_or_materialize(df)
    positional_cols = [f"cell_{index}" for index in range(len(table.columns))]
    rows = table.toDF(*positional_cols).selectExpr(
        f"struct({', '.join(positional_cols[:3])}) AS place",
        *(f"string({col}) AS {col}" for col in positional_cols),
    )
    if header:
        rows = create_local_df(
            df.sparkSession, [(None, *table.columns)], rows.schema.toNullable()
        ).union(rows)
    single_partition = one_file or table.isLocal()
    sorted_df = (
        rows.coalesce(1).sortWithinPartitions("place")
        if single_partition
        else rows.orderBy("place")
    )
    sorted_df.drop("place").write.options(sep="\t", extension="tsv", **_DIALECT).csv(
        path
    )
    return table


def write_report(df: DataFrame, path: str, message: str) -> DataFrame:
    """Write a report of non-fatal issues, and log a warning if it is not empty."""
    report = write_tsv(df, path)
    if not report.isEmpty():
        log.warning("%s: see %s", message, path)
    return report


def read_tsv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    header: bool = True,
) -> DataFrame:
    """Read TSV files whose columns exactly match `schema`."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_schema = ", ".join(f"{name} string" for name in struct_type.names)
    raw_df = (
        spark.read.schema(string_schema).options(sep="\t", **_READ_OPTIONS).csv(paths)
    )
    if header:
        raw_df = raw_df.filter(
            " OR ".join(f"NOT {name} <=> '{name}'" for name in struct_type.names)
        )
    return raw_df.select(
        *(raw_df[field.name].cast(field.dataType) for field in struct_type)
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str,
    aliases: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a manually maintained delimited file with columns in any order, and cast it to `schema`.

    CRLF and a byte order mark are accepted. `aliases` maps alternative header names to column
    names, and `defaults` gives SQL expressions for optional columns. Raises `ValueError` if
    any other column is missing.
    """
    raw_df = spark.read.options(sep=separator, header=True, **_READ_OPTIONS).csv(path)
    header = [name.lstrip("\ufeff") for name in raw_df.columns]
    raw_df = raw_df.toDF(*(aliases.get(name, name) for name in header))
    column_exprs = {**(defaults or {}), **{name: name for name in raw_df.columns}}
    struct_type = StructType.fromDDL(schema)
    if missing := [name for name in struct_type.names if name not in column_exprs]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return raw_df.selectExpr(
        *(
            f"cast({column_exprs[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in struct_type
        )
    )

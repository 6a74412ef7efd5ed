"""Line-based text I/O underlying the SAM, FASTA, FASTQ, BED and bedGraph formats.

These formats have no quoting, so lines are joined and split verbatim instead of as CSV fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from chromaloom.sources.layout import (
    FILE_ORDER,
    decode_partition_columns,
    sort_for_writing,
    split_into_ranges,
)
from chromaloom.sources.ranges import range_partition_by_tiles
from chromaloom.utils.scans import number_rows
from chromaloom.utils.sizing import repartition_by_key, create_local_df
from chromaloom.utils.sql import assign
from chromaloom.utils.workspace import materialize

# These options make the CSV writer output a single column verbatim. Unlike the text writer, it
# accepts a file extension and writes nothing for a null, which lets us create empty files.
_RAW_TEXT_OPTIONS = {
    "sep": "\r",
    "comment": "\r",
    "quote": "",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Path and name of a line's source file, decoded because Spark reports them URL-encoded.
FILE_PATH = "url_decode(replace(input_file_name(), '+', '%2B'))"
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# Matches the comment, track, browser and empty lines allowed in BED-like files.
_IS_NON_DATA_LINE = "line RLIKE '^(#|track |browser |$)'"


def tab_separated(*fields: str) -> str:
    return rf"concat_ws('\t', {', '.join(f'string({field})' for field in fields)})"


def write_lines(
    df: DataFrame,
    line_expr: str,
    path: str,
    extension: str,
    by: Sequence[str],
    order: Sequence[str],
    headers: DataFrame | None = None,
    one_file: bool = False,
    marks: DataFrame | None = None,
) -> None:
    """Write `line_expr` for every row, partitioned by the `by` columns and sorted by `order`.

    `headers` has the key columns and `head`, a header line written before the key's rows. Multiple
    headers for a key are sorted by whichever `order` columns they have. A null header adds no line but
    ensures that the key gets a file, even an empty one. `one_file` writes a single part file per key;
    use it only for outputs whose size does not grow with sequencing depth. `marks` are weighted key
    samples for `range_partition_by_tiles`; passing them avoids evaluating the rows twice.
    """
    rows = assign(df, is_body="true", head="string(NULL)")
    if headers is not None:
        rows = rows.unionByName(
            assign(headers, is_body="false"), allowMissingColumns=True
        )
        order = ["is_body", *order]
    if one_file:
        partitioned = repartition_by_key(rows, *by)
    elif marks is None:
        partitioned = split_into_ranges(rows, [*by, *order])
    else:
        partitioned = range_partition_by_tiles(
            rows, [*by, *order], assign(marks, is_body="true")
        )
    lines = sort_for_writing(partitioned, by, order).selectExpr(
        *by, f"if(is_body, {line_expr}, head) AS line"
    )
    lines.write.partitionBy(*by).options(extension=extension, **_RAW_TEXT_OPTIONS).csv(
        path
    )


def read_lines(
    spark: SparkSession, path: str | list[str], by: Sequence[str] = ()
) -> DataFrame:
    """Read text files as one row per `line`, with the `by` columns taken from the partition directories."""
    schema = StructType([StructField(name, StringType()) for name in ("line", *by)])
    lines = spark.read.schema(schema).text(path)
    return (
        decode_partition_columns(lines, by)
        if lines.inputFiles()
        else create_local_df(spark, [], schema)
    )


def with_line_numbers(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `line_no`, a 1-based line number across each key's files in name order.

    The lines are materialized first, so that their generated IDs are stable before they are used.
    """
    if not lines.inputFiles():
        return assign(lines, line_no="0L")
    with_metadata = lines.selectExpr(
        "*",
        f"{FILE_ORDER} AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_id",
    )
    numbered = number_rows(
        materialize(with_metadata), "line_no", by, ["file", "split"], "line_id"
    )
    return assign(numbered, line_no="line_no + 1")


def parse_fields(lines: DataFrame, schema: str) -> DataFrame:
    """Replace `line` with its leading tab-separated fields, cast to `schema`. A malformed line fails the job."""
    struct_type = StructType.fromDDL(schema)
    split_lines = assign(lines, fields=r"split(line, '\t')")
    has_all_fields = f"size(fields) >= {len(struct_type)}"
    cast_exprs = {
        field.name: (
            f"coalesce(try_cast(get(fields, {index}) AS {field.dataType.simpleString()}), "
            f"raise_error('cannot read {field.name} in ' || {FILE_PATH} || ' from line: ' || line))"
        )
        for index, field in enumerate(struct_type)
    }
    return assign(
        split_lines.filter(f"NOT {_IS_NON_DATA_LINE} OR {has_all_fields}"), **cast_exprs
    ).drop("line", "fields")

"""Parallel reading and writing of individual large files.

Reading first lists each file's parts (input splits), then decodes them. Writing compresses segments
within their existing partitions, so the task that writes a file only concatenates them in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chromaloom.functions.arrays import split_batch_by_keys
from chromaloom.settings import DEFAULTS
from chromaloom.utils.files import qualify_path
from chromaloom.utils.sizing import (
    repartition_by_key,
    collect_or_materialize,
    row_count,
    task_slots,
)
from chromaloom.utils.sql import assign, quoted
from chromaloom.utils.workspace import materialize

PART_BYTES = DEFAULTS.part_bytes

Splitter = Callable[[str, int], Iterator[Sequence[int]]]
# Called with the input column values followed by the output schema.
Decoder = Callable[..., Iterator[pa.RecordBatch]]


def resolve_file_paths(
    listing: DataFrame, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Return the key columns and fully qualified `path` of each file in a writer's output listing."""
    prefix = quoted(qualify_path(listing.sparkSession, folder))
    return assign(listing, path=f"{prefix} || '/' || file_name").select(*keys, "path")


def with_byte_ranges(files: DataFrame, part_bytes: int) -> DataFrame:
    """Explode each file into one row per byte range [`begin`, `end`), covering its `n_bytes`."""
    ranges = files.selectExpr(
        "*", f"explode(sequence(0L, greatest(n_bytes - 1, 0), {part_bytes})) AS begin"
    )
    return assign(ranges, end=f"least(begin + {part_bytes}, n_bytes)")


def materialize_flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    fields: str,
) -> DataFrame:
    """Run `flat_map_rows` eagerly and materialize the result."""
    return collect_or_materialize(
        materialize(flat_map_rows(df, func, input_columns, fields))
    )


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    fields: str,
) -> DataFrame:
    """Call `func` on executors with each row's `input_columns`, emitting the row plus `fields` per yielded tuple."""
    result_schema = StructType.fromDDL(fields)
    row_type = pa.struct(to_arrow_schema(result_schema))

    def apply_func(*args: object) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_struct_array(pa.array(func(*args[:-1]), row_type))

    return decode_parts(df, apply_func, input_columns, fields, df.columns)


def decode_parts(
    parts: DataFrame,
    decode: Decoder,
    input_columns: Sequence[str],
    fields: str,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Decode each part into rows of `fields`, keeping its `passthrough_columns`. Parts are distributed round-robin."""
    spark, parts, decoded_schema = (
        parts.sparkSession,
        collect_or_materialize(parts),
        StructType.fromDDL(fields),
    )
    arrow_schema = to_arrow_schema(decoded_schema)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                for decoded_batch in decode(
                    *(batch[name][row_index].as_py() for name in input_columns),
                    arrow_schema,
                ):
                    passthrough_arrays = [
                        pa.repeat(batch[name][row_index], len(decoded_batch))
                        for name in passthrough_columns
                    ]
                    yield pa.record_batch(
                        [*passthrough_arrays, *decoded_batch.columns],
                        [*passthrough_columns, *arrow_schema.names],
                    )

    n_partitions = min(max(row_count(parts), 1), task_slots(spark))
    numbered_parts = assign(
        parts.coalesce(1) if parts.isLocal() else parts,
        part_no="monotonically_increasing_id()",
    )
    repartitioned = numbered_parts.repartitionById(
        n_partitions, F.expr(f"int(part_no % {n_partitions})")
    )
    return repartitioned.mapInArrow(
        read_parts,
        StructType(
            [*(parts.schema[name] for name in passthrough_columns), *decoded_schema]
        ),
    )


def read_in_parts(
    files: DataFrame, split: Splitter, decode: Decoder, fields: str, part_bytes: int
) -> DataFrame:
    """Read indexed files in parallel into rows of `fields`, passing through every column of `files` except `path`."""

    def list_parts(path: str) -> Iterator[tuple[list[int]]]:
        return ((list(part),) for part in split(path, part_bytes))

    parts = materialize_flat_map(files, list_parts, ["path"], "part array<long>")
    return decode_parts(
        parts, decode, ["path", "part"], fields, files.drop("path").columns
    )


def pack_segments(
    df: DataFrame,
    keys: Sequence[str],
    encode: Callable[[pa.RecordBatch], dict],
    fields: str,
) -> DataFrame:
    """Encode each batch's consecutive rows with equal `keys` as one segment row of `fields`, including `data`.

    Sorting the segments by `range_no` and `segment_no` reproduces the row order of the input partitions.
    """
    return pack_shared_segments(df, keys, lambda group: [encode(group)], fields)


def pack_shared_segments(
    df: DataFrame,
    keys: Sequence[str],
    encode: Callable[[pa.RecordBatch], Iterable[dict]],
    fields: str,
) -> DataFrame:
    """Like `pack_segments`, but each group of rows can produce segments for multiple files."""
    segment_keys = (*keys, "range_no")
    with_partition_id = assign(df, range_no="spark_partition_id()")
    output_schema = StructType(
        [
            *(with_partition_id.schema[key] for key in segment_keys),
            *StructType.fromDDL(f"segment_no long, {fields}"),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_counter = count()
        for key, group in (
            keyed_group
            for batch in batches
            for keyed_group in split_batch_by_keys(batch, segment_keys)
        ):
            segment_metadata = dict(
                zip(segment_keys, key), segment_no=next(segment_counter)
            )
            yield pa.RecordBatch.from_pylist(
                [segment_metadata | segment for segment in encode(group)], arrow_schema
            )

    return with_partition_id.mapInArrow(encode_partition, output_schema)


def concat_segments(
    segments: DataFrame,
    expected_keys: DataFrame | None,
    keys: Sequence[str],
    file_name_expr: str,
    write_file: Callable[..., int],
) -> DataFrame:
    """Write one file per key with `write_file(name, segments)`, which returns a record count. Return one row per file.

    `file_name_expr` is SQL over the key columns. Every key in `expected_keys` gets a file, even if it has no segments.
    """
    if expected_keys is not None:
        segments = segments.unionByName(
            expected_keys.select(*keys), allowMissingColumns=True
        )
    named_segments = assign(segments, file_name=file_name_expr)
    output_schema = named_segments.selectExpr(
        *keys, "file_name", "0L AS n_records"
    ).schema
    arrow_schema = to_arrow_schema(output_schema)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, file_segments in groupby(rows, itemgetter(*keys, "file_name")):
            n_records = write_file(key[-1], filter(itemgetter("data"), file_segments))
            yield pa.record_batch(
                [[value] for value in (*key, n_records)], arrow_schema
            )

    sorted_segments = repartition_by_key(
        named_segments, "file_name"
    ).sortWithinPartitions("file_name", "range_no", "segment_no")
    return materialize(sorted_segments.mapInArrow(write_files, output_schema))

"""Read and write signal tracks as bigWig files for genome browsers.

Runs are grouped by track and genomic region (`stretch`). Each region is summarised, split into blocks
and compressed independently, so the task that writes a file only concatenates the compressed blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chromaloom.functions import bigwig_reading
from chromaloom.functions.bigwig_blocks import (
    BLOCK_FIELDS,
    BUNDLE_FIELDS,
    bundle_runs,
    pack_stretch,
)
from chromaloom.functions.bigwig_bytes import build_headers_and_indexes
from chromaloom.functions.task_files import create_output
from chromaloom.sources.file_parts import PART_BYTES, read_in_parts
from chromaloom.sources.layout import file_name
from chromaloom.utils.files import qualify_path, require_empty_dir
from chromaloom.utils.scans import number_keys
from chromaloom.utils.sizing import (
    broadcast_if_small,
    repartition_by_key,
    collect_metadata_rows,
    repartition_for_expansion,
)
from chromaloom.utils.sql import assign
from chromaloom.utils.workspace import materialize


def write_bigwig(
    tracks: DataFrame,
    folder: str,
    by: Sequence[str],
    sizes: DataFrame,
    score: str = "score",
    names: DataFrame | None = None,
    subfolders: int = 0,
    feeds: DataFrame | None = None,
) -> DataFrame:
    """Write `<key>.bw` for every track and return one row per file.

    The format limits runs to the chromosome bounds in `sizes` and stores scores as 32-bit floats.
    Runs with a null score become gaps. Every key in `names` gets a file, even if its track is empty.
    The first `subfolders` key columns become directory names. Runs may use a surrogate key instead of
    the `by` columns, in which case `feeds` contains both and maps each track to its output files.
    """
    require_empty_dir(
        tracks.sparkSession, folder := qualify_path(tracks.sparkSession, folder)
    )
    chrom_lookup, _ = number_keys(sizes, ["chrom"], "chrom_id")
    chromosomes = sorted(
        (row.chrom, row.chrom_size) for row in collect_metadata_rows(chrom_lookup)
    )
    scored_runs = tracks.filter(f"{score} IS NOT NULL")
    in_bounds_runs = scored_runs.join(broadcast_if_small(chrom_lookup), "chrom").filter(
        "start_pos < chrom_size"
    )
    track_key = (
        by
        if feeds is None
        else [column for column in feeds.columns if column not in by]
    )
    runs = in_bounds_runs.selectExpr(
        *track_key,
        "chrom_id",
        "bigint(start_pos) AS start_pos",
        "bigint(least(end_pos, chrom_size)) AS end_pos",
        f"double({score}) AS score",
    )
    blocks = _blocks(runs, [*track_key, "chrom_id"])
    if feeds is not None:
        blocks = blocks.join(broadcast_if_small(feeds), track_key).drop(*track_key)
    if names is not None:
        blocks = blocks.unionByName(names.select(*by), allowMissingColumns=True)
    blocks = assign(blocks, file_name=file_name(by, ".bw", subfolders))

    def write_file(metadata_rows: list[dict], data_rows: Iterator[dict]) -> dict:
        block_metadata = list(filter(itemgetter("n_items"), metadata_rows))
        headers, footer = build_headers_and_indexes(block_metadata, chromosomes)
        with create_output(f"{folder}/{metadata_rows[0]['file_name']}") as file:
            file.write(headers.pop(0))
            for block in filter(itemgetter("n_items"), data_rows):
                file.write(headers.pop(block["zoom"], b"") + block["data"])
            file.write(footer)
        return {column: metadata_rows[0][column] for column in (*by, "file_name")} | {
            "n_runs": sum(
                block["n_items"] for block in block_metadata if not block["zoom"]
            ),
            "covered_bases": sum(
                block["bases"] for block in block_metadata if not block["zoom"]
            ),
        }

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = (
            group for _, group in groupby(rows, itemgetter("file_name", "is_data"))
        )
        for metadata_rows in groups:
            yield pa.RecordBatch.from_pylist(
                [write_file(list(metadata_rows), next(groups))]
            )

    # Emit each block twice, first as metadata only, so the header can be written before the data.
    stacked_blocks = blocks.selectExpr(
        "*", "stack(2, false, binary(NULL), true, packed) AS (is_data, data)"
    )
    sort_columns = ["file_name", "is_data", "zoom", "chrom_id", "start_pos"]
    sorted_blocks = repartition_by_key(
        stacked_blocks.drop("packed"), "file_name"
    ).sortWithinPartitions(*sort_columns)
    key_fields = ", ".join(f"{column} string" for column in (*by, "file_name"))
    return materialize(
        sorted_blocks.mapInArrow(
            write_files, f"{key_fields}, n_runs long, covered_bases long"
        )
    )


def read_bigwig(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Read the runs from each fully qualified `path`, passing through the other columns of `files`."""
    return read_in_parts(
        files,
        bigwig_reading.parts,
        bigwig_reading.runs,
        bigwig_reading.RUN_FIELDS,
        part_bytes,
    )


def _blocks(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Build the compressed (`packed`) blocks for all zoom levels with a single shuffle of the runs.

    Adjacent runs are bundled into one row for the shuffle. Group size is bounded by region length, regardless of depth.
    """

    def schema_with_keys(fields: str) -> StructType:
        return StructType(
            [*(runs.schema[key] for key in keys), *StructType.fromDDL(fields)]
        )

    bundles = repartition_for_expansion(
        runs.mapInArrow(bundle_runs, schema_with_keys(BUNDLE_FIELDS)), "stretch", *keys
    )
    blocks = bundles.groupBy("stretch", *keys).applyInArrow(
        pack_stretch, schema_with_keys(BLOCK_FIELDS)
    )
    return assign(blocks.drop("stretch"), n_bytes="length(packed)")

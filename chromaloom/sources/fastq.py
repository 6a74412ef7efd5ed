"""Read and write read pairs as FASTQ, with one file or an ordered series of files per unit and mate.

A file pair is read in parallel, whether plain text, BGZF or standard gzip. The first pass counts the lines
in each byte range of both files. Prefix sums of the counts locate the first record in each range and its
mate in the other file, so the second pass reads both files in lockstep without shuffling any reads.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chromaloom.functions import bgzf, fastq_records
from chromaloom.functions.arrays import concat_bytes
from chromaloom.functions.fastq_records import (
    BLOCK_GZIP,
    GZIP,
    PAIR_FIELDS,
    PLAIN,
    STREAM,
)
from chromaloom.functions.task_files import create_output
from chromaloom.schemas import MATE_COLUMNS, SAMPLE_KEY, UNIT_KEY
from chromaloom.sources.file_parts import (
    PART_BYTES,
    decode_parts,
    materialize_flat_map,
    concat_segments,
    resolve_file_paths,
    pack_segments,
    with_byte_ranges,
)
from chromaloom.sources.gzip_entries import ENTRY_COST, index_gzip_ranges
from chromaloom.sources.layout import (
    file_name,
    decode_partition_columns,
    sort_for_writing,
    write_table,
)
from chromaloom.sources.ranges import range_partition_by_keys
from chromaloom.utils.files import qualify_path, require_empty_dir
from chromaloom.utils.scans import number_rows
from chromaloom.utils.sizing import (
    materialize_wide_rows,
    create_local_df,
    collect_or_materialize,
    task_slots,
)
from chromaloom.utils.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    aggregate,
    assign,
    over,
    quoted,
    union,
)

MANIFEST = "sample_name string, unit_name string, part int, fq1 string, fq2 string"

_PAIR_OF_FILES = (*UNIT_KEY, "part", "fq1", "fq2")
_READING = ("one", "two", "first_record", "n_records")
_ONE_ROW_PER_MATE = "stack(2, '1', seq1, qual1, '2', seq2, qual2) AS (mate, seq, qual)"
_RECORD = r"concat_ws('\n', '@' || qname, seq, '+', qual)"


def write_fastq(pairs: DataFrame, path: str) -> None:
    """Write each unit in `read_index` order. The same task writes the matching part files of both mates."""
    sort_columns = [*UNIT_KEY, "read_index"]
    partitioned_pairs = range_partition_by_keys(
        pairs.select(*sort_columns, "qname", *MATE_COLUMNS), sort_columns
    )
    mates = partitioned_pairs.selectExpr("*", _ONE_ROW_PER_MATE)
    partition_columns = [*UNIT_KEY, "mate"]
    records = sort_for_writing(mates, partition_columns, ["read_index"]).selectExpr(
        *partition_columns, f"{_RECORD} AS record"
    )
    records.write.partitionBy(*partition_columns).text(path, compression="gzip")


def write_fastq_files(
    pairs: DataFrame, folder: str, units: DataFrame, packing: str = BLOCK_GZIP
) -> DataFrame:
    """Write one file per unit and mate in `read_index` order, and return the manifest.

    Files are written for all `units`, even those with no reads. BGZF output is compatible with any gzip reader.
    """
    require_empty_dir(
        pairs.sparkSession, folder := qualify_path(pairs.sparkSession, folder)
    )
    compress = {
        PLAIN: bytes,
        GZIP: gzip.compress,
        BLOCK_GZIP: lambda text: b"".join(bgzf.compress(text)),
    }[packing]

    def encode_segment(records: pa.RecordBatch) -> dict:
        return {
            "n_records": len(records),
            "data": compress(concat_bytes(records["record"]).tobytes()),
        }

    def write_file(name: str, segments: Iterator[dict]) -> int:
        n_records = 0
        with create_output(f"{folder}/{name}") as file:
            for segment in segments:
                file.write(segment["data"])
                n_records += segment["n_records"]
            file.write(compress(b""))
        return n_records

    sort_columns = [*UNIT_KEY, "read_index"]
    file_key = [*UNIT_KEY, "mate"]
    mates = range_partition_by_keys(
        pairs.select(*sort_columns, "qname", *MATE_COLUMNS), sort_columns
    ).selectExpr("*", _ONE_ROW_PER_MATE)
    records = mates.sortWithinPartitions(*file_key, "read_index").selectExpr(
        *file_key, rf"{_RECORD} || '\n' AS record"
    )
    segments = pack_segments(
        records, file_key, encode_segment, "n_records long, data binary"
    )
    expected_keys = units.selectExpr(*UNIT_KEY, "explode(array('1', '2')) AS mate")
    file_name_expr = file_name(file_key, ".fastq" if packing == PLAIN else ".fastq.gz")
    listing = concat_segments(
        segments, expected_keys, file_key, file_name_expr, write_file
    )
    path_exprs = {
        f"fq{mate}": f"max(if(mate = '{mate}', path, NULL))" for mate in (1, 2)
    }
    return aggregate(
        resolve_file_paths(listing, folder, file_key), UNIT_KEY, part="0", **path_exprs
    )


def list_fastq(spark: SparkSession, path: str) -> DataFrame:
    """Build the manifest for a directory written by `write_fastq`. A missing mate file fails the job."""
    binary_file_fields = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    schema = f"{binary_file_fields}, sample_name string, unit_name string, mate int"
    files = spark.read.format("binaryFile").schema(schema).load(path)
    if not files.inputFiles():
        return create_local_df(spark, [], MANIFEST)
    part_expr = "int(regexp_extract(path, '/part-([0-9]+)[^/]*$'))"
    missing_mate_error = (
        "raise_error('unequal record counts: no mate file for ' || max(path))"
    )
    return aggregate(
        assign(decode_partition_columns(files, UNIT_KEY), part=part_expr),
        [*UNIT_KEY, "part"],
        **{
            f"fq{mate}": f"coalesce(max(if(mate = {mate}, path, NULL)), {missing_mate_error})"
            for mate in (1, 2)
        },
    )


def read_fastq(manifest: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Load the file pairs in a manifest, pairing mates by position. A null `fq2` means single-end.

    Files are read in splits of about `part_bytes`, which does not affect the result. Splitting standard gzip
    takes extra passes, so it is done only for file pairs that would otherwise be stragglers. Unequal record
    counts, a truncated record or a checksum mismatch fail the job with an error that names the file.
    """
    splits = plan_fastq_splits(manifest, part_bytes)
    return decode_parts(
        splits, fastq_records.read_pairs, _READING, PAIR_FIELDS, [*UNIT_KEY, "part"]
    )


def plan_fastq_splits(manifest: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Plan the splits for `read_fastq`: a start position in each mate file (`one`, `two`) and a record range."""
    spark = manifest.sparkSession
    root, working_dir = (
        quoted(qualify_path(spark, folder).rstrip("/")) for folder in ("/", ".")
    )
    path_exprs = {
        column: f"""CASE WHEN {column} RLIKE '^[^/]*:' THEN '' WHEN {column} LIKE '/%' THEN {root}
            ELSE {working_dir} || '/' END || {column}"""
        for column in ("fq1", "fq2")
    }
    mates = assign(manifest, **path_exprs).selectExpr(
        *_PAIR_OF_FILES, "stack(2, 1, fq1, 2, fq2) AS (mate, path)"
    )
    files = materialize_flat_map(
        mates.filter("path IS NOT NULL"),
        fastq_records.inspect,
        ["path"],
        "n_bytes long, packing string",
    )
    pair_window = over(_PAIR_OF_FILES)
    bytes_per_slot = (
        files.coalesce(1).selectExpr("sum(n_bytes)").first()[0] or 0
    ) // task_slots(spark)
    is_straggler = f"sum(n_bytes) {pair_window} > {ENTRY_COST * bytes_per_slot}"
    files = assign(
        files,
        packing=f"if(packing = '{GZIP}' AND NOT {is_straggler}, '{STREAM}', packing)",
    )
    is_splittable = f"max(n_bytes) {pair_window} > {part_bytes} AND bool_and(packing != '{STREAM}') {pair_window}"
    ranges = collect_or_materialize(
        with_byte_ranges(assign(files, divisible=is_splittable), part_bytes).filter(
            "divisible OR begin = 0"
        )
    )
    whole_file_splits = _plan_whole_file_splits(ranges.filter("NOT divisible"))
    if (splittable_ranges := ranges.filter("divisible")).isEmpty():
        return whole_file_splits

    is_gzip = splittable_ranges["packing"] == GZIP
    ranges_by_counter = {
        _count_block_lines: splittable_ranges.filter(~is_gzip),
        _count_gzip_lines: splittable_ranges.filter(is_gzip),
    }
    line_counts = union(
        *(
            count_lines(df)
            for count_lines, df in ranges_by_counter.items()
            if not df.isEmpty()
        )
    )
    # A misdetected block start or corrupt data breaks range continuity. Fall back to a sequential read to tell which.
    checked_ranges = assign(
        line_counts, unbroken=f"bool_and(n_lines IS NOT NULL) {pair_window}"
    )
    return materialize_wide_rows(
        union(
            whole_file_splits,
            _plan_whole_file_splits(checked_ranges.filter("NOT unbroken")),
            _plan_aligned_splits(checked_ranges.filter("unbroken")),
        )
    )


def _count_block_lines(ranges: DataFrame) -> DataFrame:
    """Count lines per plain or BGZF range. `n_lines` is null if a range does not start where the previous one ended."""
    fields = "entered long, left long, n_lines long"
    line_counts = materialize_flat_map(
        ranges, fastq_records.count_lines, ["path", "packing", "begin", "end"], fields
    )
    is_contiguous = (
        f"entered <=> lag(`left`, 1, 0) {over([*_PAIR_OF_FILES, 'mate'], 'begin')}"
    )
    return assign(
        line_counts,
        n_lines=f"if({is_contiguous}, n_lines, NULL)",
        window="binary(NULL)",
    ).drop("left")


def _count_gzip_lines(ranges: DataFrame) -> DataFrame:
    return materialize_wide_rows(
        ranges.join(index_gzip_ranges(ranges).hint("merge"), ["path", "begin"])
    )


def _plan_whole_file_splits(ranges: DataFrame) -> DataFrame:
    entry_template = f"""if(fq{{0}} IS NULL, NULL,
        named_struct('path', fq{{0}}, 'packing', '{STREAM}', 'at', 0L, 'window', binary(NULL), 'skip', 0L))"""
    split_exprs = {
        "one": entry_template.format(1),
        "two": entry_template.format(2),
        "first_record": "0L",
        "n_records": "bigint(NULL)",
    }
    return assign(ranges.filter("mate = 1 AND begin = 0"), **split_exprs).select(
        *_PAIR_OF_FILES, *_READING
    )


def _plan_aligned_splits(ranges: DataFrame) -> DataFrame:
    """Plan one split per range of the mate 1 file, paired with the mate 2 range where the same record starts."""
    preceding_lines_expr = f"coalesce(sum(n_lines) {over([*_PAIR_OF_FILES, 'mate'], 'begin', FRAME_BEFORE_CURRENT_ROW)}, 0)"
    # A range may begin mid-line, so its first record is the first one that starts after a newline within the range.
    indexed_ranges = assign(
        assign(ranges, before=preceding_lines_expr),
        first_record="if(begin = 0, 0, before div 4 + 1)",
    )
    entries = assign(
        indexed_ranges, one="struct(path, packing, entered AS at, window, before)"
    )
    running_window = over(
        _PAIR_OF_FILES, "first_record, mate DESC, begin", FRAME_THROUGH_CURRENT_ROW
    )
    paired_entries = assign(
        entries, two=f"last(if(mate = 2, one, NULL), true) {running_window}"
    ).filter("mate = 1")
    entry_template = """if({0} IS NULL, NULL,
        struct({0}.path, {0}.packing, {0}.at, {0}.window, 4 * first_record - {0}.before AS skip))"""
    splits = assign(
        paired_entries,
        one=entry_template.format("one"),
        two=entry_template.format("two"),
        n_records=f"lead(first_record) {over(_PAIR_OF_FILES, 'begin')} - first_record",
    )
    return splits.filter("NOT n_records <=> 0").select(*_PAIR_OF_FILES, *_READING)


def ingest_fastq(manifest: DataFrame, path: str) -> DataFrame:
    """Convert FASTQ to Parquet once, and number each unit's pairs from 0 as `record_no`."""
    stored_pairs = write_table(read_fastq(manifest), path, SAMPLE_KEY)
    numbered_pairs = number_rows(
        stored_pairs, "record_no", UNIT_KEY, ["part"], "record_in_part"
    )
    return numbered_pairs.select(*UNIT_KEY, "record_no", "qname", *MATE_COLUMNS)

"""Peak I/O for narrowPeak, broadPeak, gappedPeak, summit BED and plain tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chromaloom.schemas import INTERVAL_COLUMNS, PEAK_CALLS
from chromaloom.sources.layout import write_table
from chromaloom.sources.store import TABLE
from chromaloom.sources.text import (
    FILE_NAME,
    FILE_PATH,
    parse_fields,
    read_lines,
    tab_separated,
    write_lines,
)
from chromaloom.utils.files import list_names
from chromaloom.utils.sizing import repartition_by_key, create_local_df
from chromaloom.utils.sql import assign, quoted, union
from chromaloom.utils.workspace import run_concurrently

# Field layouts of the ENCODE peak formats, which use -1 for missing numeric values.
_BED6_COLUMNS = (*INTERVAL_COLUMNS, "peak_name", "score", "strand")
_SCORE_EXPRS = (
    "signal_value",
    "coalesce(string(p_score), '-1')",
    "coalesce(string(q_score), '-1')",
)
_BROAD_PEAK_LINE = tab_separated(*_BED6_COLUMNS, *_SCORE_EXPRS)
_NARROW_PEAK_LINE = tab_separated(
    *_BED6_COLUMNS, *_SCORE_EXPRS, "coalesce(summit_offset, -1)"
)
_PEAK_LINE_BY_TYPE = f"if(peak_type = 'broad', {_BROAD_PEAK_LINE}, {_NARROW_PEAK_LINE})"
_BROAD_FIELDS = (
    "chrom string, start_pos bigint, end_pos bigint, peak_name string, score int, strand string, "
    "signal_value double, p_score double, q_score double"
)

_SUMMIT_POS = "start_pos + summit_offset"
_SUMMIT_BED_LINE = tab_separated(
    "chrom", _SUMMIT_POS, f"{_SUMMIT_POS} + 1", "peak_name", "q_score"
)


def _gapped_peak_line_sql() -> str:
    """Return SQL for a gappedPeak line. BED12 requires a block at each end, so 1 bp blocks are added if missing."""
    last_block_end = " + ".join(
        f"bigint(substring_index(block_{suffix}, ',', -1))"
        for suffix in ("starts", "sizes")
    )
    missing_first = "substring_index(block_starts, ',', 1) != '0'"
    missing_last = f"if(n_blocks = 0, 1, {last_block_end}) < end_pos - start_pos"

    def pad_blocks(first: str, blocks_col: str, last: str) -> str:
        padding = (
            f"if({missing_first}, {first}, NULL)",
            f"if({missing_last}, {last}, NULL)",
        )
        return f"concat_ws(',', {padding[0]}, nullif({blocks_col}, ''), {padding[1]})"

    return tab_separated(
        *_BED6_COLUMNS,
        "start_pos",
        "end_pos",
        "0",
        f"n_blocks + int({missing_first}) + int({missing_last})",
        pad_blocks("'1'", "block_sizes", "'1'"),
        pad_blocks("'0'", "block_starts", "string(end_pos - start_pos - 1)"),
        *_SCORE_EXPRS,
    )


_CALL_FORMATS = {
    "narrow": {"narrowPeak": _NARROW_PEAK_LINE, "summits": _SUMMIT_BED_LINE},
    "broad": {"broadPeak": _BROAD_PEAK_LINE, "gappedPeak": _gapped_peak_line_sql()},
}
PEAK_TYPES = tuple(_CALL_FORMATS)
_SORT_COLUMNS = (*INTERVAL_COLUMNS, "peak_name")
_PEAK_SET_KEY = ("set_kind", "sample_group", "sample_name")


def write_called_peaks(
    peaks: DataFrame, folder: str, peak_type: str, outputs: DataFrame
) -> DataFrame:
    """Write called peaks as Parquet and in every text format for `peak_type`, and return the stored table.

    `outputs` holds the partition keys. Each key gets one file per format, even if it has no
    peaks. Called peaks cannot overlap, so file size is bounded by genome size.
    """
    by = outputs.columns
    stored_peaks = write_table(repartition_by_key(peaks, *by), f"{folder}/{TABLE}", by)
    data_cols = [name for name in stored_peaks.columns if name not in by]
    table_header = quoted("\t".join(data_cols))
    formats = [
        *(
            (name, line_expr, "bed", "string(NULL)")
            for name, line_expr in _CALL_FORMATS[peak_type].items()
        ),
        ("peak_table", tab_separated(*data_cols), "tsv", table_header),
    ]

    def write_format(
        name: str, line_expr: str, extension: str, header_expr: str
    ) -> None:
        unstranded = assign(stored_peaks, strand="'.'")
        headers = assign(outputs, head=header_expr)
        write_lines(
            unstranded,
            line_expr,
            f"{folder}/{name}",
            extension,
            by,
            _SORT_COLUMNS,
            headers,
            one_file=True,
        )

    run_concurrently(
        peaks.sparkSession,
        *(partial(write_format, *format_spec) for format_spec in formats),
    )
    return stored_peaks


def write_peak_sets(
    peaks: DataFrame, path: str, by: Sequence[str], set_keys: DataFrame | None = None
) -> None:
    """Write each row as broadPeak or narrowPeak according to its `peak_type`, under `peak_type=<type>`.

    Every row of `set_keys` gets a file, even if it has no peaks.
    """
    headers = None if set_keys is None else assign(set_keys, head="string(NULL)")
    write_lines(
        peaks,
        _PEAK_LINE_BY_TYPE,
        path,
        "bed",
        ["peak_type", *by],
        _SORT_COLUMNS,
        headers,
    )


def write_peak_folder(peaks: DataFrame, folder: str) -> None:
    """Write the narrow and broad peak sets of a `peak_calls` table, partitioned into pooled and replicate sets."""
    peak_sets = assign(peaks, set_kind="if(sample_name IS NULL, 'pooled', 'replicate')")
    write_peak_sets(
        peak_sets.filter(f"peak_type IN {PEAK_TYPES}"), folder, _PEAK_SET_KEY
    )


def read_peak_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_peak_folder` as a `peak_calls` table."""
    empty_df = create_local_df(spark, [], PEAK_CALLS)
    dir_names = list_names(spark, folder)
    peak_types = [
        peak_type for peak_type in PEAK_TYPES if f"peak_type={peak_type}" in dir_names
    ]
    dfs = (
        read_peaks(spark, f"{folder}/peak_type={peak_type}", peak_type, _PEAK_SET_KEY)
        for peak_type in peak_types
    )
    return union(empty_df, *(peaks.select(*empty_df.columns) for peaks in dfs))


def read_peaks(
    spark: SparkSession, path: str | list[str], peak_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Read narrowPeak or broadPeak files, adding the `by` partition columns, or `file_name` if there are none."""
    if peak_type not in _CALL_FORMATS:
        raise ValueError(f"peak_type must be 'narrow' or 'broad', not {peak_type!r}")
    lines = read_lines(spark, path, by)
    if not by:
        lines = assign(lines, file_name=FILE_NAME)
    if peak_type == "narrow":
        peaks = parse_fields(lines, f"{_BROAD_FIELDS}, summit_offset int")
    else:
        peaks = assign(parse_fields(lines, _BROAD_FIELDS), summit_offset="-1")
    nullable_exprs = {
        name: f"nullif({name}, -1)" for name in ("p_score", "q_score", "summit_offset")
    }
    interval_error = f"raise_error('impossible interval ' || start_pos || '-' || end_pos || ' in ' || {FILE_PATH})"
    validated_start = (
        f"if(start_pos BETWEEN 0 AND end_pos, start_pos, {interval_error})"
    )
    return assign(
        peaks, peak_type=quoted(peak_type), start_pos=validated_start, **nullable_exprs
    )

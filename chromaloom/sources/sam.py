"""Alignment I/O for coordinate-sorted Parquet and SAM text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chromaloom.functions import sam
from chromaloom.schemas import SAMPLE_KEY
from chromaloom.sources.layout import split_into_ranges, with_chrom_order, write_ranges
from chromaloom.sources.ranges import count_tiles, range_partition_by_tiles
from chromaloom.sources.text import FILE_NAME, read_lines, tab_separated, write_lines
from chromaloom.utils.sizing import (
    cross_join_options,
    is_cheap_to_reread,
    create_local_df,
)
from chromaloom.utils.sql import assign, union

COORDINATE_ORDER = (
    "chrom_order",
    "rname",
    "pos",
    f"flag & {sam.REVERSE}",
    "qname",
    "flag",
)
SORTED_HEADER = "@HD\tVN:1.6\tSO:coordinate"

# Region lookups read whole Parquet pages and their row groups' dictionaries, so keep both small.
_FINE_GRAINED = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.row.count.limit": 4_096,
    "parquet.dictionary.page.size": 64 * 2**10,
}
# The mandatory fields of a SAM line, in order.
_FIELDS = {
    "qname": "string",
    "flag": "int",
    "rname": "string",
    "pos": "bigint",
    "mapq": "int",
    "cigar": "string",
    "rnext": "string",
    "pnext": "bigint",
    "tlen": "bigint",
    "seq": "string",
    "qual": "string",
}


def write_alignments(
    records: DataFrame,
    path: str,
    chrom_sizes: DataFrame,
    by: Sequence[str] = SAMPLE_KEY,
    tiles: DataFrame | None = None,
) -> DataFrame:
    """Write coordinate-sorted Parquet partitioned by key, with unplaced records last, and return the stored table.

    Adds `span_end` to mapped records. Parquet row group and page statistics then act as an index:
    predicate pushdown on `rname`, `pos` and `span_end` skips data outside a region. `tiles`
    is the precomputed result of `count_tiles` for the records, if available.
    """
    with_order = with_chrom_order(records, chrom_sizes, "rname")
    order = [*by, *COORDINATE_ORDER]
    key_samples = _get_range_samples(records, by, chrom_sizes, tiles)
    partitioned = (
        split_into_ranges(with_order, order)
        if key_samples is None
        else range_partition_by_tiles(with_order, order, key_samples)
    )
    with_span_end = assign(
        partitioned, span_end=f"if({sam.MAPPED}, {sam.SPAN_END}, NULL)"
    )
    return write_ranges(with_span_end, path, by, COORDINATE_ORDER, _FINE_GRAINED)


def _get_range_samples(
    records: DataFrame,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    tiles: DataFrame | None,
) -> DataFrame | None:
    """Return weighted key samples for a coordinate sort, or None for small inputs where Spark's sampling is faster."""
    if tiles is None and is_cheap_to_reread(records):
        return None
    return with_chrom_order(tiles or count_tiles(records, by), chrom_sizes, "rname")


def write_sam(
    records: DataFrame,
    path: str,
    chrom_sizes: DataFrame,
    tiles: DataFrame | None = None,
) -> None:
    """Write one sorted SAM file per sample as ordered part files, with the header at the start of the first.

    `tiles` is the precomputed result of `count_tiles` for the records, if available.
    """
    header = union(
        create_local_df(
            chrom_sizes.sparkSession,
            [(None, SORTED_HEADER)],
            "chrom_order bigint, head string",
        ),
        chrom_sizes.selectExpr(
            "chrom_order", r"concat('@SQ\tSN:', chrom, '\tLN:', chrom_size) AS head"
        ),
    )
    line_expr = rf"concat_ws('\t', {tab_separated(*_FIELDS)}, tags)"
    sample_headers = cross_join_options(records.select(*SAMPLE_KEY).distinct(), header)
    with_order = with_chrom_order(records, chrom_sizes, "rname")
    write_lines(
        with_order,
        line_expr,
        path,
        "sam",
        SAMPLE_KEY,
        COORDINATE_ORDER,
        sample_headers,
        marks=_get_range_samples(records, SAMPLE_KEY, chrom_sizes, tiles),
    )


def read_sam(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Parse SAM text and return a tuple of `alignments` table rows and malformed lines.

    `path` is a directory written by `write_sam`, or a list of files named `<sample>.sam`.
    """
    if isinstance(path, str):
        lines = read_lines(spark, path, SAMPLE_KEY)
    else:
        sample_name_expr = rf"regexp_replace({FILE_NAME}, r'\.sam(\.gz)?$', '')"
        lines = assign(read_lines(spark, path), sample_name=sample_name_expr)
    cast_exprs = {
        name: f"try_cast(get(fields, {i}) AS {dtype})"
        for i, (name, dtype) in enumerate(_FIELDS.items())
    }
    # The generator blocks predicate pushdown, so each line is split once rather than once per predicate.
    split_lines = lines.selectExpr("*", r"explode(array(split(line, '\t'))) AS fields")
    parsed = assign(
        split_lines,
        **cast_exprs,
        tags=f"slice(fields, {len(_FIELDS) + 1}, size(fields))",
    )
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in _FIELDS)
    rejected = parsed.filter(
        f"NOT ({is_valid}) AND line != '' AND NOT startswith(line, '@')"
    )
    reason = f"if(size(fields) < {len(_FIELDS)}, 'too_few_fields', 'unreadable_number') AS reason"
    return (
        parsed.filter(is_valid).select(*SAMPLE_KEY, *_FIELDS, "tags"),
        rejected.selectExpr(*SAMPLE_KEY, "line", reason),
    )

"""Readers and writers for small, manually maintained experiment inputs and per-sample mapping statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chromaloom import schemas
from chromaloom.schemas import INTERVAL_COLUMNS
from chromaloom.sources.text import (
    FILE_NAME,
    parse_fields,
    read_lines,
    tab_separated,
    with_line_numbers,
    write_lines,
)
from chromaloom.sources.tsv import read_by_header
from chromaloom.utils.sql import aggregate, assign, quoted

_STATS_KEY = ("sample_name", "stage")
_STATS_FIELDS = "chromosome string, chromosome_size bigint, mapped_reads bigint, unmapped_reads bigint"
_STATS_FILE_PATTERN = r"r'^(.*)_(unfiltered|unireads|filtered)\.idxstats$'"


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV sample sheet. If there is no `sheet_row` column, rows are numbered in file order."""
    return read_by_header(
        spark,
        path,
        schemas.SAMPLE_SHEET,
        separator="\t",
        aliases={"input": "input_sample"},
        defaults={"sheet_row": "monotonically_increasing_id() + 1"},
    )


def read_barcode_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV of spike-in nucleosome barcodes."""
    aliases = {"target": "target_mark", "sequence": "barcode_seq"}
    return read_by_header(
        spark, path, schemas.BARCODE_PANEL, separator=",", aliases=aliases
    )


def read_contrasts(spark: SparkSession, path: str) -> DataFrame:
    """Read the TSV of contrasts, each defined by `test_group`, `baseline_group` and `peak_type`."""
    defaults = {"contrast_id": "monotonically_increasing_id() + 1"}
    return read_by_header(
        spark,
        path,
        schemas.GROUP_CONTRASTS,
        separator="\t",
        aliases={},
        defaults=defaults,
    )


def read_chrom_list(spark: SparkSession, path: str) -> DataFrame:
    """Read chromosome names verbatim, one per line. Empty lines become null."""
    return read_lines(spark, path).selectExpr("nullif(line, '') AS chrom")


def read_chrom_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Read chromosome names and lengths from a chrom.sizes or FASTA index file; line order defines genome order."""
    lines = with_line_numbers(assign(read_lines(spark, path), listing="0"), ["listing"])
    chrom_sizes = parse_fields(lines, "chrom string, chrom_size bigint")
    return chrom_sizes.selectExpr("chrom", "line_no - 1 AS chrom_order", "chrom_size")


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read the first three columns of BED files."""
    return parse_fields(
        read_lines(spark, path), "chrom string, start_pos bigint, end_pos bigint"
    )


def write_regions(regions: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write headerless three-column BED, optionally partitioned by the `by` columns."""
    write_lines(
        regions,
        tab_separated(*INTERVAL_COLUMNS),
        path,
        "bed",
        by,
        order=INTERVAL_COLUMNS,
    )


def write_count_matrix(counts: DataFrame, path: str) -> None:
    """Pivot dense `n_fragments` counts to one row per region and one column per sample, and write them as TSV."""
    region_cols = ["peak_type", *INTERVAL_COLUMNS]
    pivot_template = r"concat_ws('\t', sort_array(collect_list(struct(sample_name, {} AS cell))).cell)"
    rows = aggregate(
        counts, region_cols, cells=pivot_template.format("string(n_fragments)")
    )
    header_expr = tab_separated(
        *map(quoted, region_cols), f"nullif({pivot_template.format('sample_name')}, '')"
    )
    header = aggregate(counts.select("sample_name").distinct(), [], head=header_expr)
    write_lines(
        rows, tab_separated(*region_cols, "cells"), path, "tsv", (), region_cols, header
    )


def write_mapping_stats(stats: DataFrame, path: str) -> None:
    """Write a headerless four-column table named `<sample>_<stage>.idxstats` for each sample and stage."""
    named_stats = assign(stats, name="concat(sample_name, '_', stage, '.idxstats')")
    line_expr = tab_separated(
        "chromosome", "chromosome_size", "mapped_reads", "unmapped_reads"
    )
    write_lines(
        named_stats,
        line_expr,
        path,
        "tsv",
        by=["name"],
        order=["chrom_order"],
        one_file=True,
    )


def read_mapping_stats(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read mapping statistics, parsing sample and stage from names of the form `<sample>_<stage>.idxstats`.

    `path` is a directory written by `write_mapping_stats`, or a list of files with such names.
    """
    if isinstance(path, str):
        lines = read_lines(spark, path, by=["name"])
    else:
        lines = assign(read_lines(spark, path), name=FILE_NAME)
    key_exprs = [
        f"regexp_extract(name, {_STATS_FILE_PATTERN}, {group}) AS {column}"
        for group, column in enumerate(_STATS_KEY, start=1)
    ]
    return parse_fields(lines.selectExpr(*key_exprs, "line"), _STATS_FIELDS)

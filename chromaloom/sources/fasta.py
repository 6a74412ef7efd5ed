"""FASTA input and output for genomes and reads, as plain text or gzip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaloom.schemas import SAMPLE_KEY
from chromaloom.sources.layout import (
    sort_for_writing,
    split_into_ranges,
    with_chrom_order,
)
from chromaloom.sources.text import read_lines, with_line_numbers, write_lines
from chromaloom.utils.scans import with_running_aggregate
from chromaloom.utils.sql import assign, quoted, union

_LINE_WIDTH = 80


def write_fasta(chunks: DataFrame, chrom_sizes: DataFrame, path: str) -> None:
    """Write gzip part files that, concatenated in name order, form one FASTA file in genome order."""
    wrapped_seq_expr = (
        rf"concat_ws('\n', regexp_extract_all(seq, '(?s).{{1,{_LINE_WIDTH}}}', 0))"
    )
    sort_columns = ["chrom_order", "chunk_start"]
    rows = union(
        chrom_sizes.selectExpr(
            "chrom_order", "-1L AS chunk_start", "'>' || chrom AS seq"
        ),
        with_chrom_order(chunks, chrom_sizes).select(*sort_columns, "seq"),
    )
    sorted_rows = sort_for_writing(
        split_into_ranges(rows, sort_columns), (), sort_columns
    )
    sorted_rows.selectExpr(f"if(chunk_start < 0, seq, {wrapped_seq_expr})").write.text(
        path, compression="gzip"
    )


def write_read_fasta(pairs: DataFrame, path: str) -> None:
    """Write each sample's read pairs as interleaved FASTA, with mates named `<qname>/1` and `<qname>/2`."""
    header_expr = r"'>' || substring_index(substring_index(qname, ' ', 1), '\t', 1)"
    lines_expr = f"posexplode(array({header_expr} || '/1', seq1, {header_expr} || '/2', seq2)) AS (line_no, text)"
    sort_columns = ["unit_name", "read_index"]
    write_lines(
        pairs.selectExpr(*SAMPLE_KEY, *sort_columns, lines_expr),
        "text",
        path,
        "fasta",
        SAMPLE_KEY,
        [*sort_columns, "line_no"],
    )


def read_fasta(spark: SparkSession, path: str, genome: str = "reference") -> DataFrame:
    """Load one FASTA file, or its ordered part files, as rows of the `genome_lines` table.

    Header lines are kept as rows with empty `bases`, so contigs with no sequence are preserved.
    """
    lines = with_line_numbers(
        assign(read_lines(spark, path), genome=quoted(genome)), ["genome"]
    )
    header_expr = "if(startswith(line, '>'), struct(line_no, line), NULL)"
    lines_with_header = with_running_aggregate(
        lines, "max", header_expr, "header", ["genome"], "line_no", "line_no div 50000"
    )
    return lines_with_header.filter("header IS NOT NULL").selectExpr(
        "line_no",
        "genome",
        "substr(header.line, 2) AS defline",
        "if(line_no = header.line_no, '', line) AS bases",
    )

"""Signal track I/O for sorted Parquet and bedGraph text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chromaloom.schemas import INTERVAL_COLUMNS, TRACK_NO_KEY
from chromaloom.sources.layout import split_into_ranges, with_chrom_order, write_ranges
from chromaloom.sources.ranges import count_run_tiles, range_partition_by_tiles
from chromaloom.sources.text import (
    FILE_PATH,
    parse_fields,
    read_lines,
    tab_separated,
    with_line_numbers,
    write_lines,
)
from chromaloom.utils.sizing import broadcast_if_small, is_cheap_to_reread
from chromaloom.utils.sql import assign

GENOME_ORDER = ("chrom_order", "chrom", "start_pos")

_BEDGRAPH_FIELDS = "chrom string, start_pos bigint, end_pos bigint, score double"


def write_tracks(
    tracks: DataFrame,
    path: str,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    names: DataFrame | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Write one track per key as Parquet in genome order, and return the stored table.

    Tracks may be keyed by `track_no` alone if the `names` lookup table maps it to the `by` columns.
    `source` is the stored runs or steps that the tracks derive from. If given, large tracks are
    range-partitioned by its tile counts and evaluated only once.
    """
    with_order = with_chrom_order(tracks, chrom_sizes)
    keys = by if names is None else TRACK_NO_KEY
    if source is None or is_cheap_to_reread(tracks):
        partitioned = split_into_ranges(with_order, [*keys, *GENOME_ORDER])
    else:
        partitioned = range_partition_by_tiles(
            with_order,
            [*keys, *GENOME_ORDER],
            with_chrom_order(count_run_tiles(source, keys), chrom_sizes),
        )
    if names is not None:
        partitioned = (
            broadcast_if_small(names)
            .join(partitioned, list(TRACK_NO_KEY))
            .drop(*TRACK_NO_KEY)
        )
    return write_ranges(partitioned, path, by, GENOME_ORDER)


def write_bedgraph(
    tracks: DataFrame,
    path: str,
    by: Sequence[str],
    chrom_sizes: DataFrame,
    score: str = "score",
    names: DataFrame | None = None,
) -> None:
    """Write one headerless bedGraph per key in genome order, with scores at full precision.

    Runs with a null score become gaps. Every key in `names` gets a file, even if its track is empty.
    """
    headers = None if names is None else names.selectExpr(*by, "string(NULL) AS head")
    scored_runs = with_chrom_order(tracks.filter(f"{score} IS NOT NULL"), chrom_sizes)
    write_lines(
        scored_runs,
        tab_separated(*INTERVAL_COLUMNS, score),
        path,
        "bdg",
        by,
        GENOME_ORDER,
        headers,
    )


def read_bedgraph(
    spark: SparkSession,
    path: str | list[str],
    by: Sequence[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Read bedGraph files, adding each run's source `path`. If `numbered`, also add a 1-based `line_no` per key."""
    lines = assign(read_lines(spark, path, by), path=FILE_PATH)
    runs = parse_fields(
        with_line_numbers(lines, by) if numbered else lines, _BEDGRAPH_FIELDS
    )
    return assign(
        runs,
        score="if(abs(score) < double('inf'), score, raise_error('a score is not finite in ' || path))",
    )

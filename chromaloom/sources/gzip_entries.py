"""Find random-access entry points into standard gzip files in parallel.

Each byte range gets a candidate DEFLATE block start, which is confirmed if the previous range ends there.
All ranges are then traced in parallel. Only their last 32 KB are propagated sequentially, to give each range
its decompression window. The combined range checksums must match the checksums stored in the file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from chromaloom.functions import gzip_ranges
from chromaloom.sources.file_parts import materialize_flat_map, flat_map_rows
from chromaloom.utils.sizing import repartition_by_key, materialize_wide_rows
from chromaloom.utils.sql import assign, over

# Approximate cost of reading a gzip file in splits, as a multiple of the cost of a sequential read.
ENTRY_COST = 3

_RANGE_COLUMNS = ("path", "entered", "left")
_WINDOW_SCHEMA = (
    "path string, begin long, entered long, left long, window binary, offset long"
)


def index_gzip_ranges(ranges: DataFrame) -> DataFrame:
    """Return the entry bit offset (`entered`), decompression `window` and `n_lines` for each `path` and `begin`.

    A range with no block start is merged into the previous one. The first range of a file is always
    present. `n_lines` is null for every range of a file that is corrupt or has a misdetected block start.
    """
    distinct_ranges = ranges.select("path", "begin", "end").distinct()
    candidates = materialize_flat_map(
        distinct_ranges, gzip_ranges.find_entry, distinct_ranges.columns, "entered long"
    )
    bounded_ranges = assign(candidates, left=f"lead(entered) {over(['path'], 'begin')}")
    traced_ranges = flat_map_rows(
        bounded_ranges, gzip_ranges.trace, _RANGE_COLUMNS, "n_plain long, tails binary"
    )
    ranges_with_windows = (
        repartition_by_key(traced_ranges, "path")
        .sortWithinPartitions("path", "begin")
        .mapInArrow(_propagate_windows, _WINDOW_SCHEMA)
    )
    line_counts = flat_map_rows(
        materialize_wide_rows(ranges_with_windows),
        gzip_ranges.count_lines,
        [*_RANGE_COLUMNS, "window", "offset"],
        "n_lines long, share long",
    )
    entries = candidates.join(
        line_counts.drop("entered").hint("merge"), ["path", "begin"], "left"
    )
    is_checksum_valid = f"bool_and(share IS NOT NULL) {over(['path'])} AND bit_xor(share) {over(['path'])} = 0"
    return entries.selectExpr(
        "path",
        "begin",
        "entered",
        "window",
        f"if({is_checksum_valid}, n_lines, NULL) AS n_lines",
    )


def _propagate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attach the preceding decompressed bytes to each range, stopping at a file's first range that failed tracing."""
    window, offset = None, 0
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        begin, uncompressed_size, tails = (
            row[name][0].as_py() for name in ("begin", "n_plain", "tails")
        )
        if begin == 0:
            window = bytes(gzip_ranges.WINDOW_BYTES)
            offset = 0
        if window is None or tails is None:
            window = None
            continue
        range_row = row.select(["path", "begin", "entered", "left"])
        yield range_row.append_column("window", pa.array([window])).append_column(
            "offset", pa.array([offset])
        )
        window = gzip_ranges.resolve_next_window(window, tails)
        offset = offset + uncompressed_size

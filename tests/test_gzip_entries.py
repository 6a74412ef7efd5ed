"""Tests for reading standard gzip files in splits. Reads are synthetic; some files are intentionally corrupt."""

import gzip
import io
import random
import zlib
from functools import reduce
from itertools import batched, pairwise
from operator import xor

import pyarrow as pa
import pytest

from chromaloom.functions import gzip_ranges
from chromaloom.schemas import MATE_COLUMNS
from chromaloom.sources import fastq
from tests.support import random_bases, rows
from tests.test_split_reading import fastq_text, compress_bgzf, make_fastq_manifest

RNG = random.Random(31)
READS = [
    (
        f"r:é:{n}",
        random_bases(RNG, 60),
        "".join(RNG.choices("@+FI", k=60)),
        random_bases(RNG, n % 50),
        "@" * (n % 50),
    )
    for n in range(6_000)
]
ONE = fastq_text(READS, 1)
TWO = fastq_text(READS, 2)


def packed(data, level=6, strategy=zlib.Z_DEFAULT_STRATEGY, flush=zlib.Z_NO_FLUSH):
    """Gzip `data` with a low memLevel to produce many DEFLATE blocks."""
    compressor = zlib.compressobj(level, wbits=31, memLevel=3, strategy=strategy)
    chunks = [
        compressor.compress(bytes(chunk)) + compressor.flush(flush)
        for chunk in batched(data, 50_000)
    ]
    return b"".join(chunks) + compressor.flush()


def named(data):
    with gzip.GzipFile("lane.fastq", "wb", fileobj=(buffer := io.BytesIO())) as file:
        file.write(data)
    return buffer.getvalue()


def find_entry_points(path, part_bytes):
    size = path.stat().st_size
    ranges = (
        (begin, min(begin + part_bytes, size)) for begin in range(0, size, part_bytes)
    )
    return [
        bit
        for begin, end in ranges
        for (bit,) in gzip_ranges.find_entry(path.as_uri(), begin, end)
    ]


def read_in_ranges(path, entry_points):
    """Decompress each range separately and return the text, line count and XOR of the partial checksums."""
    window, text, range_stats = bytes(gzip_ranges.WINDOW_BYTES), b"", []
    for start_bit, end_bit in pairwise([*entry_points, None]):
        ((uncompressed_size, tails),) = gzip_ranges.trace(
            path.as_uri(), start_bit, end_bit
        )
        range_stats += gzip_ranges.count_lines(
            path.as_uri(), start_bit, end_bit, window, len(text)
        )
        with pa.OSFile(str(path)) as file:
            decompressed = b"".join(
                chunk.plain
                for chunk in gzip_ranges.inflate(file, start_bit, end_bit, window)
            )
        assert len(decompressed) == uncompressed_size
        window, text = (
            gzip_ranges.resolve_next_window(window, tails),
            text + decompressed,
        )
    return (
        text,
        sum(n for n, _ in range_stats),
        reduce(xor, (checksum for _, checksum in range_stats)),
    )


BINARY_PAYLOAD = b"".join(
    RNG.choices([RNG.randbytes(RNG.randrange(1, 30)) for _ in range(900)], k=40_000)
)
COMPRESSION_CASES = {
    "fast": lambda: packed(ONE, 1),
    "best": lambda: packed(ONE, 9),
    "named": lambda: named(ONE),
    "flushed": lambda: packed(ONE, flush=zlib.Z_SYNC_FLUSH),
    "members": lambda: packed(ONE[:77_777])
    + gzip.compress(b"")
    + named(ONE[77_777:])
    + compress_bgzf(TWO, 5_000)[:-28],
    "stored_between": lambda: packed(
        ONE[:300_000] + RNG.randbytes(90_000) + ONE[300_000:]
    ),
    "any_bytes": lambda: packed(BINARY_PAYLOAD),
}


@pytest.mark.parametrize("part_bytes", [1_500, 40_000])
@pytest.mark.parametrize("packing", COMPRESSION_CASES)
def test_range_reads_reproduce_full_text_and_checksum(tmp_path, packing, part_bytes):
    (path := tmp_path / "lane.gz").write_bytes(COMPRESSION_CASES[packing]())
    text = gzip.decompress(path.read_bytes())
    entry_points = find_entry_points(path, part_bytes)
    assert len(entry_points) > 2 and read_in_ranges(path, entry_points) == (
        text,
        text.count(b"\n"),
        0,
    )


def test_finds_entry_points_at_every_bit_alignment_and_rejects_invalid_offsets(
    tmp_path,
):
    (path := tmp_path / "lane.gz").write_bytes(packed(ONE))
    entry_points = find_entry_points(path, 1_500)
    assert {bit % 8 for bit in entry_points[1:]} == set(range(8))
    for invalid_offset in (
        entry_points[5] + shift for shift in range(-20, 21) if shift
    ):
        assert list(
            gzip_ranges.trace(path.as_uri(), entry_points[4], invalid_offset)
        ) == [(None, None)]


def test_single_gzip_pair_is_read_across_multiple_partitions(spark, tmp_path):
    manifest_df = make_fastq_manifest(
        spark, tmp_path, {"lane": (packed(ONE), gzip.compress(TWO))}
    )
    reads_df = fastq.read_fastq(manifest_df, 9_000)
    actual = rows(
        reads_df.selectExpr(
            "record_in_part", "qname", *MATE_COLUMNS, "spark_partition_id()"
        )
    )
    assert [row[1:-1] for row in actual] == READS and len(
        {row[-1] for row in actual}
    ) >= 8


def test_splittable_and_unsplittable_gzip_pairs_yield_same_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fastq, "ENTRY_COST", 0)
    # The gzip header's extra field contains valid DEFLATE blocks that are not part of the stream.
    extra_field = packed(TWO)[:60_000]
    gzip_with_extra = (
        b"\x1f\x8b\x08\x04"
        + bytes(6)
        + len(extra_field).to_bytes(2, "little")
        + extra_field
        + packed(ONE)[10:]
    )
    splittable = {
        "members": (packed(ONE[:777]) + named(ONE[777:]), packed(TWO, 1)),
        "with_plain": (ONE, packed(TWO)),
        "with_blocks": (packed(ONE[:-1]), compress_bgzf(TWO, 9_000)),
    }
    unsplittable = {
        "fixed_codes": (packed(ONE, strategy=zlib.Z_FIXED), TWO),
        "decoy": (gzip_with_extra, packed(TWO)),
    }
    manifest_df = make_fastq_manifest(spark, tmp_path, splittable | unsplittable)
    manifest_df = manifest_df.union(
        manifest_df.filter("unit_name = 'members'").replace(
            "members", "again", ["unit_name"]
        )
    )

    actual = rows(
        fastq.read_fastq(manifest_df, 20_000),
        "unit_name",
        "record_in_part",
        "qname",
        *MATE_COLUMNS,
    )
    assert actual == sorted(
        (unit, n, *read)
        for unit in [*splittable, *unsplittable, "again"]
        for n, read in enumerate(READS)
    )
    split_counts = dict(
        rows(fastq.plan_fastq_splits(manifest_df, 20_000).groupBy("unit_name").count())
    )
    assert {unit for unit, n in split_counts.items() if n > 1} == {*splittable, "again"}


def test_lanes_are_not_split_when_they_saturate_the_cluster(spark, tmp_path):
    manifest_df = make_fastq_manifest(
        spark, tmp_path, dict.fromkeys("abcdefgh", (packed(TWO),))
    )
    assert fastq.plan_fastq_splits(manifest_df, 9_000).count() == 8


@pytest.mark.parametrize("damage", ["checksum", "cut"])
def test_split_read_of_corrupt_gzip_raises_error_with_file_name(
    spark, tmp_path, damage
):
    valid = packed(TWO)
    corrupt = (
        valid[:-2_000]
        if damage == "cut"
        else packed(TWO.replace(b"ACGTAC", b"ACGTAG", 1))[:-8] + valid[-8:]
    )
    with pytest.raises(Exception, match=r"cannot read \S*lane\.1"):
        fastq.read_fastq(
            make_fastq_manifest(spark, tmp_path, {"lane": (packed(ONE), corrupt)}),
            20_000,
        ).collect()

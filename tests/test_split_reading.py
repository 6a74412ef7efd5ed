"""Tests for reading large FASTQ and BAM files in parallel at arbitrary split boundaries. All reads are synthetic."""

import gzip
import random
import re
import struct
import zlib
from itertools import batched

import pyarrow as pa
import pytest
from chromaloom.functions.fastq_records import BLOCK_GZIP, GZIP, PLAIN
from chromaloom.plans.coverage import sample_coverage
from chromaloom.plans.ingest import resolve_bam_files
from chromaloom.schemas import MATE_COLUMNS, SAMPLE_KEY
from chromaloom.sources import fastq
from chromaloom.utils.sizing import create_local_df
from tests import test_binary_formats
from tests.support import (
    pair,
    random_bases,
    record,
    reverse_complement,
    rows,
    sizes,
    table,
)

RNG = random.Random(30)
# Quality strings mimic header and separator lines. Mates differ in length so their byte offsets diverge.
READS = [
    (
        f"r{n} é",
        random_bases(RNG, size),
        "@+"[n % 2] * size,
        random_bases(RNG, n % 7),
        "@" * (n % 7),
    )
    for n, size in enumerate(RNG.choices(range(40), k=400))
]
HEADER = sizes(z=3_000_000, a=50_000)


def fastq_text(reads, mate, line_end="\n"):
    lines = (
        line
        for read in reads
        for line in (f"@{read[0]}", read[2 * mate - 1], "+", read[2 * mate])
    )
    return "".join(line + line_end for line in lines).encode()


def compress_bgzf(data, block_bytes, level=6):
    """Compress data as BGZF with an arbitrary block size, following the format specification."""
    blocks = []
    for chunk in [*map(bytes, batched(data, block_bytes))]:
        body = zlib.compress(chunk, level, wbits=-15) + struct.pack(
            "<2I", zlib.crc32(chunk), len(chunk)
        )
        blocks.append(
            struct.pack(
                "<4BI2BH2s2H", 31, 139, 8, 4, 0, 0, 255, 6, b"BC", 2, len(body) + 17
            )
            + body
        )
    return b"".join(blocks) + test_binary_formats.BGZF_EOF_MARKER


def make_fastq_manifest(spark, directory, lanes):
    entries = []
    for unit, contents in lanes.items():
        paths = [directory / f"{unit}.{mate}" for mate in range(len(contents))]
        for path, content in zip(paths, contents):
            path.write_bytes(content)
        entries.append(("s", unit, 0, *map(str, paths), *[None] * (2 - len(paths))))
    return create_local_df(spark, entries, fastq.MANIFEST)


@pytest.mark.parametrize("part_bytes", [61, 2_000, 10**6])
def test_read_pairs_are_independent_of_compression_and_split_size(
    spark, tmp_path, part_bytes
):
    fq1 = fastq_text(READS, 1)
    fq2 = fastq_text(READS, 2)
    splittable = {
        "plain": (fq1, fq2),
        "unended": (fq1[:-1], fastq_text(READS, 2, "\r\n")),
        "blocks": (compress_bgzf(fq1, 333), compress_bgzf(fq2, 50)),
        "mixed": (
            compress_bgzf(fq1[:999], 200) + compress_bgzf(fq1[999:], 60_000),
            fq2,
        ),
    }
    unsplittable = {
        "gzip": (gzip.compress(fq1), fq2),
        "members": (
            gzip.compress(fq1[:777]) + gzip.compress(fq1[777:]),
            gzip.compress(fq2),
        ),
        "gzip_between_blocks": (
            fq1,
            compress_bgzf(fq2[:500], 99)
            + gzip.compress(fq2[500:900])
            + compress_bgzf(fq2[900:], 99),
        ),
    }
    edge_cases = {"single": (compress_bgzf(fq1, 500),), "none": (b"", b"")}
    manifest = make_fastq_manifest(
        spark, tmp_path, splittable | unsplittable | edge_cases
    )

    actual = rows(
        fastq.read_fastq(manifest, part_bytes),
        "unit_name",
        "record_in_part",
        "qname",
        *MATE_COLUMNS,
    )
    expected = [
        (unit, n, *read)
        for unit in splittable | unsplittable
        for n, read in enumerate(READS)
    ]
    assert actual == sorted(
        expected
        + [("single", n, *read[:3], None, None) for n, read in enumerate(READS)]
    )
    n_splits = dict(
        rows(fastq.plan_fastq_splits(manifest, part_bytes).groupBy("unit_name").count())
    )
    assert {unit for unit, n in n_splits.items() if n > 1} == (
        {*splittable, "single"} if part_bytes < 10**6 else set()
    )


def test_parallel_read_handles_split_at_quality_line_starting_with_at_sign(
    spark, tmp_path
):
    fq1 = fastq_text(READS, 1)
    fq2 = fastq_text(READS, 2)
    split_offset = fq1.index(b"\n+\n@@", 1_000) + 3
    loaded_df = fastq.read_fastq(
        make_fastq_manifest(spark, tmp_path, {"lane": (fq1, fq2)}),
        part_bytes=split_offset,
    )
    actual = rows(
        loaded_df.selectExpr(
            "record_in_part", "qname", *MATE_COLUMNS, "spark_partition_id()"
        )
    )
    assert [row[1:-1] for row in actual] == READS and len(
        {row[-1] for row in actual}
    ) >= 8


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    "second_file, complaint",
    [
        (fastq_text(READS[:-1], 2), "unequal record counts"),
        (fastq_text(READS + READS[:1], 2), "unequal record counts"),
        (fastq_text(READS[:-1], 2) + b"@r\nAC\n", "lane.1: cut-off record"),
        (gzip.compress(fastq_text(READS, 2))[:-20], "lane.1: Truncated"),
    ],
    ids=["fewer", "more", "cut", "cut_gzip"],
)
def test_corrupt_fastq_pair_is_rejected_when_read_in_splits(
    spark, tmp_path, second_file, complaint
):
    manifest = make_fastq_manifest(
        spark, tmp_path, {"lane": (fastq_text(READS, 1), second_file)}
    )
    with pytest.raises(Exception, match=complaint):
        fastq.read_fastq(manifest, part_bytes=3_000).collect()


@pytest.mark.parametrize("packing", [PLAIN, BLOCK_GZIP, GZIP])
def test_unit_is_written_as_one_file_per_mate(spark, tmp_path, packing):
    pairs = [
        pair(read[1], read[3], read_index=n, qname=read[0], qual2=read[4])
        for n, read in enumerate(READS)
    ]
    units_df = create_local_df(
        spark, [("s", "u"), ("2 °C", "idle")], "sample_name string, unit_name string"
    )
    manifest = fastq.write_fastq_files(
        table(spark, "read_pairs", pairs[::-1]), str(tmp_path), units_df, packing
    )
    decompress = bytes if packing == PLAIN else gzip.decompress
    contents = [
        decompress((tmp_path / path.rpartition("/")[2]).read_bytes())
        for (path,) in rows(manifest, "fq2")
    ]
    assert contents == [b"", fastq_text(READS, 2)]


def make_bam_manifest(spark, directory, **contents):
    for name, content in contents.items():
        (directory / f"{name}.bam").write_bytes(content)
    return resolve_bam_files(spark, [f"{directory}/{name}.bam" for name in contents])

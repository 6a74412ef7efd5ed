"""Tests for BAM and bigWig output, verified through their indexes with minimal spec-based readers."""

import gzip
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from chromaloom import Settings
from chromaloom.functions import bigwig_bytes
from chromaloom.functions.task_files import create_output
from chromaloom.plans.alignments import export_indexed_bam
from chromaloom.plans.tracks import export_browser_tracks, zscore_tracks
from chromaloom.schemas import SAMPLE_KEY
from chromaloom.sources import bigwig
from chromaloom.sources.file_parts import resolve_file_paths
from chromaloom.sources.tracks import read_bedgraph
from chromaloom.utils.sizing import create_local_df
from tests.support import (
    random_bases,
    record,
    rows,
    sizes,
    table,
    read_output_text,
    write_tables,
)

BGZF_EOF_MARKER = bytes.fromhex(
    "1f8b08040000000000ff0600424302001b0003000000000000000000"
)
HEADER = sizes(z=3_000_000, bare=10, a=50_000)
SAM_FIELDS = (
    "qname",
    "flag",
    "rname",
    "pos",
    "mapq",
    "cigar",
    "rnext",
    "pnext",
    "tlen",
    "seq",
    "qual",
)


class BinaryReader:
    def __init__(self, data, offset=0):
        self.data, self.at = data, offset

    def take(self, fmt):
        values = struct.unpack_from(f"<{fmt}", self.data, self.at)
        self.at += struct.calcsize(f"<{fmt}")
        return values

    def counted(self):
        return self.take(f"{self.take('i')[0]}s")[0]


def read_bam(path):
    """Return the header text and the records, including their bins, raw tags and virtual offsets."""
    raw = path.read_bytes()
    block_offset = 0
    virtual_offsets = []
    assert raw.endswith(BGZF_EOF_MARKER)
    while block_offset < len(raw):
        size = BinaryReader(raw, block_offset + 16).take("H")[0] + 1
        virtual_offsets += range(
            block_offset << 16,
            (block_offset << 16)
            + len(gzip.decompress(raw[block_offset : block_offset + size])),
        )
        block_offset += size
    reader = BinaryReader(gzip.decompress(raw))
    assert reader.take("4s") == (b"BAM\1",)
    header_text = reader.counted().decode()
    ref_names = [
        (reader.counted()[:-1].decode(), reader.take("i"))[0]
        for _ in range(*reader.take("i"))
    ] + ["*"]
    records = []
    while reader.at < len(reader.data):
        offset = virtual_offsets[reader.at]
        body = BinaryReader(reader.counted())
        (
            ref,
            start,
            name_size,
            mapq,
            bin_id,
            n_ops,
            flag,
            seq_len,
            mate_ref,
            mate_start,
            tlen,
        ) = body.take("2i2B3H4i")
        name, *ops = body.take(f"{name_size}s{n_ops}I")
        packed_seq, qualities = body.take(f"{(seq_len + 1) // 2}s{seq_len}s")
        cigar = "".join(f"{op >> 4}{'MIDNSHP=X'[op & 15]}" for op in ops)
        seq = (
            "".join(
                "=ACMGRSVTWYHKDBN"[int(digit, 16)]
                for digit in packed_seq.hex()[:seq_len]
            )
            or "*"
        )
        qual = "".join(chr(q + 33) for q in qualities if q != 255) or "*"
        mate = "=" if mate_ref == ref else ref_names[mate_ref], mate_start + 1
        fields = (
            name[:-1].decode(),
            flag,
            ref_names[ref],
            start + 1,
            mapq,
            cigar,
            *mate,
            tlen,
            seq,
            qual,
        )
        records.append(
            dict(
                zip(SAM_FIELDS, fields),
                bin=bin_id,
                offset=offset,
                tags=body.data[body.at :],
            )
        )
    return header_text, records


def read_bai(path):
    reader = BinaryReader(path.read_bytes())
    assert reader.take("4s") == (b"BAI\1",)

    def read_reference_index():
        bins = {}
        for _ in range(*reader.take("i")):
            bin_id, n_chunks = reader.take("Ii")
            bins[bin_id] = [reader.take("2Q") for _ in range(n_chunks)]
        return bins, reader.take(f"{reader.take('i')[0]}Q")

    return [read_reference_index() for _ in range(*reader.take("i"))]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(11)
    typical_records = [
        record(
            qname=f"q{i}",
            rname=chrom,
            pos=rng.randrange(1, size),
            cigar=f"4M{skip}N5M",
            seq=random_bases(rng, 9),
            qual="!5I~@####",
            span=9 + skip,
        )
        for chrom, size, count in (("z", 1_500_000, 30_000), ("a", 100, 50))
        for i, skip in enumerate(
            rng.choices([1, 40_000, 1_200_000], [998, 1, 1], k=count)
        )
    ]
    tags = [
        "AS:i:-3",
        "XA:A:x",
        "CO:Z:µ:",
        "XF:f:1.5",
        "XB:B:s,1,-2",
        "XU:i:4000000000",
    ]
    edge_cases = [
        record(
            qname="tagged",
            rname="a",
            rnext="z",
            tags=tags,
            cigar="2H1S3=1X1I2D",
            seq="ACNRY=",
            span=6,
        ),
        record(
            qname="bare", rname="z", pos=2_999_999, rnext="*", pnext=0, tlen=-7, span=10
        ),
    ]
    return typical_records + edge_cases + edge_cases[1:]


def test_bam_export_writes_filtered_records_and_valid_index(spark, tmp_path, records):
    data = write_tables(
        tmp_path / "data",
        alignments=[*records, record(rname="z", mapq=3)],
        chrom_sizes=HEADER,
    )
    manifest_df = export_indexed_bam(spark, data, tmp_path)
    path = tmp_path / "bam/s.bam"
    assert rows(manifest_df) == [("s", path.name, len(records))]

    header_text, actual = read_bam(path)
    expected = sorted(records, key=lambda r: (r["rname"] != "z", r["pos"], r["qname"]))
    assert header_text.splitlines()[:2] == [
        "@HD\tVN:1.6\tSO:coordinate",
        "@SQ\tSN:z\tLN:3000000",
    ]
    assert [[r[f] for f in SAM_FIELDS] for r in actual] == [
        [r[f] for f in SAM_FIELDS] for r in expected
    ]
    assert next(r["tags"] for r in actual if r["qname"] == "tagged") == (
        b"ASi\xfd\xff\xff\xffXAAxCOZ\xc2\xb5:\0XFf\0\0\xc0?XBBs\2\0\0\0\1\0\xfe\xffXUI\0(k\xee"
    )

    (bins, linear_index), empty_index, (other_bins, _) = read_bai(
        tmp_path / "bam/s.bam.bai"
    )
    assert empty_index == ({}, ()) and other_bins[37450][1] == (51, 0)
    for pos in [0, 16_383, 16_384, *range(77, 3_000_000, 99_991), 2_999_999]:
        candidate_bins = [
            first + (pos >> bits)
            for first, bits in zip((0, 1, 9, 73, 585, 4681), range(29, 13, -3))
        ]
        for written, source in zip(actual, expected):
            if (
                source["rname"] == "z"
                and 0 <= pos - (source["pos"] - 1) < source["span"]
            ):
                assert (
                    written["bin"] in candidate_bins
                    and written["offset"] >= linear_index[pos >> 14]
                )
                assert any(
                    begin <= written["offset"] < end
                    for begin, end in bins[written["bin"]]
                )
    record_offsets = {r["offset"] for r in actual}
    assert record_offsets >= {
        *linear_index,
        *(begin for bin_id in bins.keys() - {37450} for begin, _ in bins[bin_id]),
    }


def test_create_output_rejects_path_without_filesystem_scheme(tmp_path):
    with pytest.raises(ValueError, match="file system"), create_output(
        f"{tmp_path}/file"
    ):
        pass


def read_indexed_blocks(data, node_offset, parent_bounds):
    """Yield (bounds, decompressed block) under an R-tree node, asserting each is within its parent's bounds."""
    node = BinaryReader(data, node_offset)
    is_leaf, _, count = node.take("2BH")
    for _ in range(count):
        bounds = node.take("2I"), node.take("2I")
        assert parent_bounds[0] <= bounds[0] < bounds[1] <= parent_bounds[1]
        if is_leaf:
            offset, size = node.take("2Q")
            yield bounds, zlib.decompress(data[offset : offset + size])
        else:
            yield from read_indexed_blocks(data, *node.take("Q"), bounds)


def read_bigwig(path):
    """Return the chromosome sizes, total summary, runs and per-zoom-level summaries of a bigWig file."""
    reader = BinaryReader(data := path.read_bytes())
    (
        magic,
        _,
        n_zooms,
        tree_offset,
        data_offset,
        index_offset,
        _,
        _,
        _,
        summary_offset,
        buffer_size,
        _,
    ) = reader.take("I2H3Q2H2QIQ")
    zoom_indexes = dict(reader.take("2I2Q")[::3] for _ in range(n_zooms))
    tree = BinaryReader(data, tree_offset)
    tree_magic, _, key_size, _, count, _, is_leaf, _, _ = tree.take("4I2Q2BH")
    assert (magic, tree_magic, is_leaf) == (0x888FFC26, 0x78CA8C91, 1)
    chrom_entries = [tree.take(f"{key_size}s2I") for _ in range(count)]
    chrom_names = {
        chrom_id: name.rstrip(b"\0").decode() for name, chrom_id, _ in chrom_entries
    }

    def read_blocks(offset):
        index_magic, _, n_blocks, *bounds = BinaryReader(data, offset).take("2IQ4I")
        blocks = list(
            read_indexed_blocks(
                data, offset + 48, (tuple(bounds[:2]), tuple(bounds[2:]))
            )
        )
        assert (index_magic, n_blocks) == (0x2468ACE0, len(blocks))
        assert all(len(block) <= buffer_size for _, block in blocks)
        return blocks

    runs = []
    for bounds, block in read_blocks(index_offset):
        chrom, start, end, _, _, section_type, _, n_items = BinaryReader(block).take(
            "5I2BH"
        )
        assert (((chrom, start), (chrom, end)), section_type, 24 + 12 * n_items) == (
            bounds,
            1,
            len(block),
        )
        runs += [
            (chrom_names[chrom], *item)
            for item in struct.iter_unpack("<2If", block[24:])
        ]
    assert BinaryReader(data, data_offset).take("Q") == (
        len(read_blocks(index_offset)),
    )
    zooms = {
        zoom: [
            (chrom_names[item[0]], *item[1:])
            for _, block in read_blocks(offset)
            for item in struct.iter_unpack("<4I4f", block)
        ]
        for zoom, offset in zoom_indexes.items()
    }
    chromosomes = [(chrom_names[chrom_id], size) for _, chrom_id, size in chrom_entries]
    return chromosomes, BinaryReader(data, summary_offset).take("Q4d"), runs, zooms


def test_bigwig_export_writes_runs_and_correct_summaries(spark, tmp_path):
    dense = [("a", start, start + 7, start % 5 - 1.5) for start in range(0, 4_000, 10)]
    sparse = [
        ("z", start, start + 1_500, 2.0) for start in range(900, 30_000_000, 100_000)
    ]
    out_of_bounds = [
        ("a", 4_990, 5_020, 8.0),
        ("a", 5_020, 5_030, 1.0),
        ("unknown", 0, 5, 1.0),
    ]
    columns = ("sample_name", "frag_size", "chrom", "start_pos", "end_pos", "score")
    track_rows = [
        dict(zip(columns, ("x.y/z", "total", *run)))
        for run in out_of_bounds + sparse + dense
    ]
    data = write_tables(
        tmp_path / "data",
        signal_tracks=track_rows,
        chrom_sizes=sizes(z=30_000_000, a=5_000),
    )
    expected = [*dense, ("a", 4_990, 5_000, 8.0), *sparse]

    def summarize(chrom, start, end):
        overlaps = [
            (min(b, end) - max(a, start), score)
            for c, a, b, score in expected
            if chrom in (c, None)
        ]
        values = np.concatenate(
            [[score] * bases for bases, score in overlaps if bases > 0]
        )
        return len(values), values.min(), values.max(), values.sum(), (values**2).sum()

    manifest_df = export_browser_tracks(spark, data, tmp_path)
    assert (
        rows(
            bigwig.read_bigwig(
                resolve_file_paths(manifest_df, f"{tmp_path}/bigwig", []),
                part_bytes=500,
            )
        )
        == expected
    )
    (manifest_row,) = manifest_df.collect()
    chromosomes, total, runs, zooms = read_bigwig(
        tmp_path / "bigwig" / manifest_row.file_name
    )
    assert chromosomes == [("a", 5_000), ("z", 30_000_000)]
    assert runs == expected and total == summarize(None, 0, 10**9)
    assert (manifest_row.n_runs, manifest_row.covered_bases) == (len(runs), total[0])
    assert list(zooms) == [1_000, 10_000, 100_000, 1_000_000]
    for zoom, items in zooms.items():
        assert items == sorted(items) and sum(item[3] for item in items) == total[0]
        assert all(
            item[2] - item[1] <= zoom and item[3:] == summarize(*item[:3])
            for item in items
        )
    assert "unknown\t1" in read_output_text(
        tmp_path / "reports/runs_outside_the_genome"
    )


def test_bigwig_zoom_summaries_cover_long_and_overlapping_runs(spark, tmp_path):
    runs = [("c", 500, 2_000, 1.0), ("c", 500, 2_500_000, 2.0), ("c", 700, 800, 4.0)]
    schema = (
        "sample_name string, chrom string, start_pos long, end_pos long, score double"
    )
    track_df = create_local_df(spark, [("s", *run) for run in reversed(runs)], schema)
    bigwig.write_bigwig(
        track_df,
        str(tmp_path),
        SAMPLE_KEY,
        table(spark, "chrom_sizes", sizes(c=3_000_000)),
    )
    data = (tmp_path / "s.bw").read_bytes()
    assert (
        rows(
            bigwig.read_bigwig(
                create_local_df(spark, [(f"file:{tmp_path}/s.bw",)], "path string")
            )
        )
        == runs
    )
    zoom, _, _, index_offset = BinaryReader(data, 64 + 3 * 24).take("2I2Q")
    blocks = read_indexed_blocks(data, index_offset + 48, ((0, 500), (0, 2_500_000)))
    assert [
        item[1:7] for _, block in blocks for item in struct.iter_unpack("<4I4f", block)
    ] == [
        (500, zoom, 1_001_100, 1, 4, 2_000_900),
        (zoom, 2 * zoom, 1_000_000, 2, 2, 2_000_000),
        (2 * zoom, 2_500_000, 500_000, 2, 2, 1_000_000),
    ]


def test_reads_variable_step_and_fixed_step_sections(spark, tmp_path):
    variable_step = struct.pack(
        "<5I2BHIfIf", 0, 10, 45, 0, 5, 2, 0, 2, 10, 1.5, 40, 2.5
    )
    fixed_step = struct.pack("<5I2BH2f", 0, 100, 130, 20, 10, 3, 0, 2, 3.5, 4.5)
    compressed = {
        (10, 45): zlib.compress(variable_step),
        (100, 130): zlib.compress(fixed_step),
    }
    defaults = dict.fromkeys(
        ["zoom", "chrom_id", "bases", "lowest", "highest", "total", "squares"], 0
    ) | {"n_items": 2}
    blocks = [
        defaults | {"start_pos": a, "end_pos": b, "n_bytes": len(data)}
        for (a, b), data in compressed.items()
    ]
    headers, trailer = bigwig_bytes.build_headers_and_indexes(blocks, [("c", 200)])
    (tmp_path / "steps.bw").write_bytes(
        b"".join([headers[0], *compressed.values(), trailer])
    )
    actual = rows(
        bigwig.read_bigwig(
            create_local_df(spark, [(f"file:{tmp_path}/steps.bw",)], "path string")
        )
    )
    assert actual == [
        ("c", 10, 15, 1.5),
        ("c", 40, 45, 2.5),
        ("c", 100, 110, 3.5),
        ("c", 120, 130, 4.5),
    ]


def test_null_z_scores_are_exported_as_gaps_and_reported(spark, data_dir, tmp_path):
    zscores_df = zscore_tracks(
        spark, data_dir, tmp_path, Settings(track_exports=("bedgraph", "bigwig"))
    )
    output_dir = tmp_path / "zscore_tracks"
    non_null_df = zscores_df.dropna()
    assert rows(
        read_bedgraph(spark, f"{output_dir}/bedgraph", zscores_df.columns[:2]),
        *zscores_df.columns,
    ) == rows(non_null_df)
    n_runs = [len(read_bigwig(path)[2]) for path in output_dir.glob("bigwig/*.bw")]
    null_counts = rows(
        zscores_df.filter("score IS NULL").groupBy(*zscores_df.columns[:2]).count()
    )
    assert (
        sum(n_runs) == non_null_df.count() and n_runs.count(0) == len(null_counts) > 0
    )
    assert read_output_text(output_dir / "reports/runs_without_a_score").splitlines()[
        1:
    ] == ["\t".join(map(str, r)) for r in null_counts]

"""Tests for sorted alignments: single-pass writes, scans in storage order, and region queries."""

import gzip
import random
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chromaloom import cli
from chromaloom.operators import regions
from chromaloom.operators.alignments import filter_regions
from chromaloom.plans.alignments import export_indexed_bam
from chromaloom.plans.lookup import BamLookup, StoredLookup
from chromaloom.plans.run import Run
from chromaloom.schemas import MATE_COLUMNS, SAMPLE_KEY
from chromaloom.sources.fastq import write_fastq
from chromaloom.sources.ranges import count_tiles
from chromaloom.sources.sam import write_alignments, write_sam
from chromaloom.utils import sizing
from chromaloom.utils.sizing import create_local_df
from chromaloom.utils.workspace import materialize
from tests.support import (
    INTERVAL_SCHEMA,
    measured,
    record,
    rows,
    sizes,
    snapshot_mtimes,
    table,
    with_settings,
    write_tables,
)

RNG = random.Random(40)
HEADER = sizes(z=90_001, bare=7, a=30_005)
CIGARS = {
    "20M": [(0, 20)],
    "2S5M3D4M1I6M": [(0, 5), (8, 18)],
    "5M300N5M": [(0, 5), (305, 310)],
}
RECORDS = [
    record(
        sample_name=RNG.choice("sst"), qname=f"q{n}", rname=chrom, pos=pos, cigar=cigar
    )
    for chrom, size in (("z", 90_001), ("a", 30_005))
    for n, cigar in enumerate(RNG.choices(list(CIGARS), [90, 9, 1], k=size // 15))
    for pos in [
        RNG.choice(
            [RNG.randrange(1, size + 30), RNG.randrange(1, size + 30), 20_000 + n % 9]
        )
    ]
] + [record(sample_name="beyond", rname="a", pos=40_000, cigar="20M", qname="past")]


@pytest.fixture(scope="module")
def header(spark):
    return table(spark, "chrom_sizes", HEADER)


@pytest.fixture(scope="module")
def many(spark):
    """Large skewed table with incompressible tags: a third of the rows at one position, a tenth in another tile."""
    pos = "CASE WHEN id % 3 = 0 THEN 777 WHEN id % 10 = 1 THEN 500000 + id % 400 ELSE 1 + pmod(hash(id), 9000000) END"
    tags = "array('CO:Z:' || md5(string(id)))"
    overrides = {
        "qname": "string(id)",
        "rname": "'z'",
        "pos": f"bigint({pos})",
        "tags": tags,
    }
    base_df = table(spark, "alignments", [record()])
    exploded_df = base_df.selectExpr(
        "*", "explode(sequence(0, 299999)) AS id"
    ).repartition(4)
    return materialize(
        exploded_df.selectExpr(
            *(f"{overrides.get(name, name)} AS {name}" for name in base_df.columns)
        )
    )


def test_sorted_write_reads_input_once_and_partitions_skewed_locus_evenly(
    spark, tmp_path, header, many
):
    tile_counts = count_tiles(many, SAMPLE_KEY)
    with measured(spark) as metrics:
        write_alignments(many, f"{tmp_path}/sorted", header, tiles=tile_counts)
    assert metrics["Records Read"] == 300_000

    parts = [
        pq.read_table(path, columns=["pos", "qname"])
        for path in sorted(tmp_path.glob("sorted/*/part-*"))
    ]
    assert len(parts) == 8 and max(map(len, parts)) < 1.25 * 300_000 / 8
    sort_keys = [
        key
        for part in parts
        for key in zip(part["pos"].to_pylist(), part["qname"].to_pylist())
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 300_000


def test_records_stay_sorted_when_sample_name_is_literal(spark, tmp_path, header):
    records_df = materialize(table(spark, "alignments", RECORDS[:2_000])).withColumn(
        "sample_name", F.lit("only")
    )
    write_alignments(records_df, f"{tmp_path}/sorted", header)
    parts = (
        pq.read_table(path, columns=["pos"])
        for path in sorted(tmp_path.glob("sorted/*/part-*"))
    )
    assert [pos for part in parts for pos in part["pos"].to_pylist()] == [
        pos for (pos,) in rows(records_df, "pos")
    ]


def test_sam_is_sorted_in_one_pass_with_header_first(spark, tmp_path, header, many):
    tile_counts = count_tiles(many, SAMPLE_KEY)
    with measured(spark) as one_pass_metrics:
        write_sam(many, f"{tmp_path}/counted", header, tile_counts)
    with measured(spark) as two_pass_metrics:
        write_sam(many, f"{tmp_path}/sampled", header)
    assert (
        two_pass_metrics["Records Read"] - one_pass_metrics["Records Read"] == 300_000
    )

    counted_paths, sampled_paths = (
        sorted(tmp_path.glob(f"{name}/*/part-*")) for name in ("counted", "sampled")
    )
    parts = [path.read_bytes() for path in counted_paths]
    assert parts[0].startswith(b"@HD") and b"".join(parts) == b"".join(
        path.read_bytes() for path in sampled_paths
    )
    assert (
        len(parts) == 8
        and max(part.count(b"\n") for part in parts) < 1.25 * 300_000 / 8
    )


@pytest.mark.parametrize("n_pairs", [0, 60_000])
def test_large_lane_is_sorted_without_recomputing_sequences(
    spark, tmp_path, monkeypatch, many, n_pairs
):
    monkeypatch.setattr(sizing, "_MAX_REREAD_BYTES", -1)
    n_evaluated = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def count_evaluations(values: pd.Series) -> pd.Series:
        n_evaluated.add(len(values))
        return values

    lane_df = many.where(f"int(qname) < {n_pairs}").selectExpr(
        "sample_name",
        "'u' AS unit_name",
        "7L * int(qname) AS read_index",
        "qname",
        *(f"'A' AS {m}" for m in MATE_COLUMNS),
    )
    write_fastq(
        lane_df.withColumn("seq1", count_evaluations("seq1")), f"{tmp_path}/lane"
    )
    assert n_evaluated.value == n_pairs

    parts = [
        gzip.decompress(path.read_bytes()).split()[::4]
        for path in sorted(tmp_path.glob("**/mate=1/part-*"))
    ]
    assert [int(name[1:]) for part in parts for name in part] == list(range(n_pairs))
    assert all(len(part) < 1.25 * n_pairs / 8 for part in parts)


def test_tile_counts_are_cached_until_input_changes_and_stale_counts_preserve_order(
    spark, tmp_path, header
):
    input_dir = write_tables(
        tmp_path / "data", alignments=RECORDS[:50], chrom_sizes=HEADER
    )
    Run(spark, input_dir).store_tiles()
    with measured(spark) as metrics:
        stale_counts = Run(spark, input_dir).tiles
    assert metrics["Records Read"] < 50 == stale_counts.selectExpr("sum(n)").first()[0]

    run = Run(spark, write_tables(tmp_path / "data", alignments=RECORDS[::80]))
    assert run.tiles.selectExpr("sum(n)").first()[0] == len(RECORDS[::80])
    write_alignments(
        run.table("alignments"), f"{tmp_path}/sorted", header, tiles=stale_counts
    )
    actual = [
        row
        for path in sorted(tmp_path.glob("sorted/*=s/part-*"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert actual == sorted(actual, key=lambda row: (row["rname"] != "z", row["pos"]))


@pytest.fixture(scope="module")
def stored(spark, header, tmp_path_factory):
    return write_alignments(
        table(spark, "alignments", RECORDS),
        f"{tmp_path_factory.mktemp('sorted')}/table",
        header,
    )


def test_windows_cover_all_regions_and_merge_across_smallest_gaps(spark):
    intervals = [
        ("a", 0, 5),
        ("a", 3, 4),
        ("a", 7, 9),
        ("a", 50, 60),
        ("a", 90, 90),
        ("b", 1, 2),
        ("b", 12, 13),
    ]
    regions_df = create_local_df(spark, intervals, INTERVAL_SCHEMA)
    assert regions.compute_covering_windows(regions_df) == {
        "a": [(0, 5), (7, 9), (50, 60)],
        "b": [(1, 2), (12, 13)],
    }
    assert regions.compute_covering_windows(regions_df, 3) == {
        "a": [(0, 9), (50, 60)],
        "b": [(1, 13)],
    }
    assert regions.compute_covering_windows(regions_df, 1) is None


def brute_force_region_query(queries):
    """Return the expected region summary from per-base depths, and the (rname, qname) of overlapping records."""
    depth = Counter(
        (r["sample_name"], r["rname"], r["pos"] - 1 + base)
        for r in RECORDS
        for block in CIGARS[r["cigar"]]
        for base in range(*block)
    )
    summary, overlapping = [], set()
    for chrom, start, end in set(queries):
        for sample in ("beyond", "s", "t"):
            reads = (
                r for r in RECORDS if (r["sample_name"], r["rname"]) == (sample, chrom)
            )
            hits = [
                r
                for r in reads
                if max(start, r["pos"] - 1)
                < min(end, r["pos"] - 1 + CIGARS[r["cigar"]][-1][1])
            ]
            depths = [
                n
                for base in range(start, min(end, 100_000))
                if (n := depth[sample, chrom, base])
            ]
            summary.append(
                (
                    chrom,
                    start,
                    end,
                    sample,
                    len(hits),
                    sum(depths),
                    len(depths),
                    max(depths, default=0),
                )
            )
            overlapping |= {(r["rname"], r["qname"]) for r in hits}
    return sorted(summary), sorted(overlapping)


def test_table_and_bam_lookups_match_brute_force(spark, tmp_path):
    spliced = next(r for r in RECORDS if "N" in r["cigar"])
    queries = [
        ("z", start, start + RNG.randrange(200))
        for start in RNG.sample(range(90_000), 45)
    ] * 2
    queries += [
        ("z", spliced["pos"] + 100, spliced["pos"] + 101),
        ("a", 19_990, 20_001),
        ("a", 29_000, 2**62),
    ]
    queries += [
        ("a", 20_005, 20_005),
        ("bare", 0, 7),
        ("unknown", 0, 9),
        ("z", 16_383, 16_385),
    ]
    low_mapq_record = record(sample_name="poor", rname="z", mapq=1)
    input_dir = write_tables(
        tmp_path / "data", alignments=[*RECORDS, low_mapq_record], chrom_sizes=HEADER
    )
    export_indexed_bam(spark, input_dir, tmp_path)
    bam_paths = [str(path) for path in tmp_path.glob("bam/*.bam")]

    regions_df, (summary, overlapping) = create_local_df(
        spark, queries, INTERVAL_SCHEMA
    ), brute_force_region_query(queries)
    for lookup in (
        StoredLookup(Run(spark, input_dir, tmp_path / "out")),
        BamLookup(spark, bam_paths, part_bytes=5_000),
    ):
        assert rows(lookup.summary(regions_df)) == summary
        assert (
            rows(hits_df := lookup.records(regions_df), "rname", "qname") == overlapping
            and "tags" in hits_df.columns
        )

    mtimes_before = snapshot_mtimes(tmp_path / "out")
    path_args = [
        f"--data={input_dir}",
        f"--out={tmp_path}/out",
        f"--save={tmp_path}/one",
    ]
    cli.main(["lookup", *path_args, "--regions", "a:19,991-20001"])
    assert rows(spark.read.parquet(f"{tmp_path}/one")) == [
        row for row in summary if row[:2] == ("a", 19_990)
    ]
    assert snapshot_mtimes(tmp_path / "out") == mtimes_before

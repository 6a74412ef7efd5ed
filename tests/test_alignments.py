"""Test alignment filters, size classes, fragments and counts against hand-computed results."""

import pytest

from chromaloom import Settings
from chromaloom.operators import alignments, fragments
from chromaloom.plans.alignments import filter_alignments, sort_alignments
from chromaloom.plans.coverage import sample_coverage
from chromaloom.plans.fragments import fragment_pileup
from chromaloom.plans.run import Run
from chromaloom.sources.store import OutputStore
from chromaloom.utils.sizing import create_local_df
from tests.support import (
    INTERVAL_SCHEMA,
    record,
    rows,
    sheet,
    sizes,
    table,
    write_tables,
)


def test_filter_keeps_only_uniquely_mapped_records_with_high_mapq(spark):
    records = [
        record(qname="low", mapq=29),
        record(qname="limit", mapq=30),
        record(qname="unrated", mapq=255),
        record(qname="rival", tags=["AS:i:0", "XS:i:0"]),
        record(qname="look-alike", tags=["xs:i:1", "CO:Z:XS:i:0", None]),
        record(qname="unmapped", flag=77),
        record(qname="secondary", flag=99 + 256 + 1024),
    ]
    filtered_df = alignments.filter_unique(table(spark, "alignments", records))
    assert rows(filtered_df, "qname") == [
        ("limit",),
        ("look-alike",),
        ("secondary",),
        ("unrated",),
    ]


def test_lengths_between_size_thresholds_appear_only_in_total(spark):
    alignments_df = table(
        spark, "alignments", [record(tlen=tlen) for tlen in (0, -99, 100, 179, -180)]
    )
    classified_df = alignments.split_by_size(alignments.with_size_class(alignments_df))
    assert classified_df.filter("frag_size = 'total'").count() == 5
    size_class_rows = rows(
        classified_df.filter("frag_size != 'total'"), "frag_size", "tlen"
    )
    assert size_class_rows == [("large", -180), ("small", -99), ("small", 0)]


def test_cigar_skips_overlap_regions_but_adjacent_reads_do_not(spark):
    records = [
        record(qname="across", cigar="5M300000N5M"),
        record(qname="adjacent", pos=249_991),
        record(qname="excluded", pos=400_001),
    ]
    include_df = create_local_df(
        spark,
        [("c", 250_000, 250_010), ("c", 400_000, 400_010), ("c", 249_995, 249_995)],
        INTERVAL_SCHEMA,
    )
    exclude_df = create_local_df(spark, [("c", 400_009, 400_020)], INTERVAL_SCHEMA)
    filtered_df = alignments.filter_regions(
        table(spark, "alignments", records), include_df, exclude_df
    )
    assert rows(filtered_df, "qname", "end_pos") == [("across", 300_010)]


def test_extracts_fragments_from_first_mates_and_extended_single_end_reads(spark):
    records = [
        record(qname="pair", flag=83, pos=141, pnext=101, tlen=-50),
        record(qname="second mate", flag=163, pos=101, pnext=141, tlen=50),
        record(qname="no length", tlen=0),
        record(qname="forward", flag=0, pos=901),
        record(qname="reverse", flag=16, pos=101, cigar="5S10M5D10M"),
        record(qname="outside", pos=1001),
    ]
    fragments_df = fragments.extract_fragments(
        table(spark, "alignments", records), table(spark, "chrom_sizes", sizes(c=1000))
    )
    expected = [("forward", 900, 1000), ("pair", 100, 150), ("reverse", 0, 125)]
    assert rows(fragments_df, "qname", "start_pos", "end_pos") == expected


def test_downsampling_is_unbiased_keeps_mates_together_and_ignores_row_order(spark):
    depths = {"deep": 4000, "shallow": 400, "loner": 5}
    records = [
        record(sample_name=name, qname=f"q{i}", flag=flag, pos=i + 1)
        for name, depth in depths.items()
        for i in range(depth)
        for flag in (99, 147)
    ]
    groups = [("deep", "g"), ("shallow", "g"), ("unsequenced", "g"), ("loner", None)]
    samples_df = create_local_df(
        spark, groups, "sample_name string, sample_group string"
    )
    input_dfs = (
        table(spark, "alignments", ordered_records)
        for ordered_records in (records, records[::-1])
    )
    downsampled_dfs = (
        alignments.downsample_to_group_depth(df, samples_df) for df in input_dfs
    )
    actual, actual_from_reversed = (
        rows(df, "sample_name", "pos") for df in downsampled_dfs
    )
    assert actual == actual_from_reversed
    assert actual[::2] == actual[1::2]
    deep_positions = [pos for name, pos in actual[::2] if name == "deep"]
    assert abs(len(deep_positions) - 400) <= 5 * 400**0.5
    assert len(actual[::2]) - len(deep_positions) == 400
    assert sum(deep_positions) / len(deep_positions) == pytest.approx(2000, abs=250)


def test_rerun_overwrites_only_partitions_of_input_samples(spark, tmp_path):
    def run_filter(records, **settings):
        input_dir = write_tables(
            tmp_path / "data",
            alignments=records,
            chrom_sizes=sizes(c=99, d=99),
            keep_chroms=[{"chrom": "c"}],
        )
        filter_alignments(spark, input_dir, tmp_path / "out", Settings(**settings))
        store = OutputStore(
            spark, f"{tmp_path}/out/filtered_alignments", ["sample_name"]
        )
        return rows(store.read(), "sample_name", "rname")

    records_a = [record(sample_name="a"), record(sample_name="a", rname="d")]
    records_b = [record(sample_name="b")]
    assert run_filter(records_a + records_b) == [("a", "c"), ("b", "c")]
    assert run_filter(records_a, filter_chroms=False) == [
        ("a", "c"),
        ("a", "d"),
        ("b", "c"),
    ]
    assert run_filter(records_a, quality_rule="mapq > 50") == [("b", "c")]


def test_duplicate_records_are_ranked_across_multiple_tasks(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", chrom_sizes=sizes(c=99))
    table(spark, "alignments", [record()] * 800).repartition(8).write.parquet(
        f"{input_dir}/alignments.parquet"
    )
    ranked_df = sort_alignments(spark, input_dir, tmp_path / "out")
    assert rows(ranked_df, "sort_rank") == [(rank,) for rank in range(1, 801)]
    assert len(list((tmp_path / "out").rglob("part-*"))) > 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = Run(spark, data_dir).filtered.select("pos")._jdf.queryExecution().sparkPlan()
    scan_metadata = plan.collectLeaves().head().metadata()
    assert "GreaterThanOrEqual(mapq,30)" in scan_metadata.apply("PushedFilters")
    assert "In(rname" in scan_metadata.apply("PushedFilters")
    assert "seq" not in scan_metadata.apply("ReadSchema")

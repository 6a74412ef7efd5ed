"""Test that the broadcast and collect helpers fall back above their size limits without changing results."""

from types import SimpleNamespace

import pytest

from chromaloom.cli import get_jobs
from chromaloom.sources import sam, tracks
from chromaloom.sources.tsv import read_tsv, write_tsv
from chromaloom.utils import scans, sizing
from chromaloom.utils.scans import with_running_aggregate
from chromaloom.utils.sql import quoted
from chromaloom.utils.workspace import get_shared_dir
from tests.support import (
    assert_same_rows,
    rows,
    session_settings,
    get_reference_sql,
    read_output_text,
)


def has_broadcast_hint(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_only_small_tables_are_broadcast_or_collected(spark):
    small_df = spark.range(3)
    large_df = spark.range(sizing.MAX_BROADCAST_ROWS + 1)
    assert has_broadcast_hint(sizing.broadcast_if_small(small_df))
    result_df = sizing.broadcast_if_small(large_df)
    assert not has_broadcast_hint(result_df) and result_df.count() == large_df.count()
    assert (
        sizing.collect_or_materialize(small_df).isLocal()
        and not sizing.collect_or_materialize(large_df).isLocal()
    )


@pytest.mark.parametrize(
    "value", ["repeat('x', 1048576)", "array(repeat('x', 1048576))"]
)
def test_wide_rows_over_byte_limit_are_not_broadcast(spark, value):
    small_df, large_df = (
        spark.range(n).selectExpr("id", f"if(id > 0, {value}, NULL) AS value")
        for n in (2, 70)
    )
    assert has_broadcast_hint(sizing.broadcast_if_fits(small_df))
    assert not has_broadcast_hint(sizing.broadcast_if_fits(large_df))


@pytest.mark.parametrize(
    "name", ["zscore_tracks", "sample_log2_ratio", "split_fragment_sizes"]
)
def test_large_inputs_are_range_partitioned_by_row_counts(
    spark, data_dir, duck, monkeypatch, name
):
    monkeypatch.setattr(sizing, "_MAX_REREAD_BYTES", 0)
    for module in (sam, tracks):
        monkeypatch.delattr(module, "split_into_ranges")
    job = get_jobs()[name]
    assert_same_rows(
        job(spark, data_dir).toArrow(),
        duck.sql(get_reference_sql(job)).to_arrow_table(),
    )


def test_tracks_are_numbered_in_spark_when_no_table_fits_on_driver(
    spark, data_dir, duck, monkeypatch
):
    for module, limit_name in (
        (sizing, "MAX_LOCAL_ROWS"),
        (scans, "MAX_LOCAL_ROWS"),
        (sizing, "_MAX_REREAD_BYTES"),
    ):
        monkeypatch.setattr(module, limit_name, 0)
    job = get_jobs()["zscore_coverage"]
    assert_same_rows(
        job(spark, data_dir).toArrow(),
        duck.sql(get_reference_sql(job)).to_arrow_table(),
    )


@pytest.mark.parametrize("size", [0, 7, sizing.MAX_LOCAL_ROWS + 1])
def test_key_numbering_and_tsv_layout_are_independent_of_size(spark, tmp_path, size):
    names_df = spark.range(size).selectExpr(
        f"format_string('%06d', {size - 1} - id) AS name"
    )
    numbered_df, _ = scans.number_keys(names_df, ["name"], "number")
    with session_settings(spark, partitions=3):
        write_tsv(numbered_df, f"{tmp_path}/table")
    expected = [(f"{number:06d}", number) for number in range(size)]
    assert read_output_text(tmp_path / "table").splitlines() == [
        "name\tnumber",
        *(f"{a}\t{b}" for a, b in expected),
    ]
    assert rows(read_tsv(spark, f"{tmp_path}/table", numbered_df.schema)) == expected


@pytest.mark.parametrize("size", [0, 3, 2_500])
def test_value_filter_and_cross_join_handle_any_list_size(spark, size):
    names_df = spark.range(size).selectExpr("string(id) AS name")
    facts_df = spark.range(-2, 2).selectExpr("id", "string(id) AS label")
    assert (
        rows(sizing.filter_by_values(facts_df, "label", names_df))
        == [(0, "0"), (1, "1")][:size]
    )
    expected = sorted((i, str(j)) for i in range(-2, 2) for j in range(size))
    assert rows(sizing.cross_join_options(facts_df, names_df), "id", "name") == expected


@pytest.mark.parametrize("function", ["sum", "min", "max"])
def test_blockwise_running_aggregate_matches_single_window(spark, function):
    values_df = spark.range(200).selectExpr(
        "id", "id % 2 AS side", "hash(id) % 50 AS value"
    )
    single_window_df, blockwise_df = (
        with_running_aggregate(values_df, function, "value", "total", ["side"], "id", b)
        for b in (None, "id div 7")
    )
    assert rows(blockwise_df, *single_window_df.columns) == rows(single_window_df)


def test_sql_literals_preserve_special_characters(spark):
    text = 'it\'s \\ \\n ${spark.master} "%_" é\n'
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

"""Test that streaming jobs restarted between micro-batches give the same results as a single batch."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from chromaloom.sources.store import OutputStore
from chromaloom.streaming import alignments, reads
from chromaloom.streaming.job import SumTable, watch
from chromaloom.utils import sizing
from chromaloom.utils.sizing import create_local_df
from tests.support import arrow_table, pair, record, rows, sizes, snapshot_mtimes, table

FIRST_BATCH = [
    record(),
    record(pos=6, tlen=-200),
    record(mapq=0),
    record(rname="spikeIn_c"),
]
SECOND_BATCH = [
    record(),
    record(sample_name="t", pos=21, tlen=150),
    *[record(sample_name="t", rname="spikeIn_c")] * 3,
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a batch to the landing directory and restarts the job to process it."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batch(table_name, batch, job, *lookups):
        if batch:
            pq.write_table(
                arrow_table(table_name, batch),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        return job(
            watch(spark, str(landing_dir), table_name, 1),
            *lookups,
            str(tmp_path / "out"),
        ).catch_up()

    return run_batch


@pytest.fixture
def kept(spark):
    return table(spark, "chrom_sizes", sizes(c=25))


def test_filtered_records_are_appended_exactly_once(deliver, kept):
    for batch in (FIRST_BATCH, SECOND_BATCH, []):
        result_df = deliver("alignments", batch, alignments.append_filtered, kept)
    expected = [
        ("s", 0, "small"),
        ("s", 0, "small"),
        ("s", 5, "large"),
        ("t", 20, None),
    ]
    assert rows(result_df, "sample_name", "start_pos", "size_class") == expected


def test_coverage_bins_are_upserted(deliver, kept):
    for batch in ([], FIRST_BATCH, SECOND_BATCH):
        result_df = deliver("alignments", batch, alignments.upsert_coverage, kept)
    assert rows(result_df) == [
        ("s", "c", 0, 10, 3),
        ("s", "c", 10, 20, 1),
        ("t", "c", 20, 25, 1),
    ]


def test_new_sample_updates_scaling_factors_of_other_samples(deliver):
    results = (
        deliver("alignments", batch, alignments.watch_spikein_factors)
        for batch in (SECOND_BATCH, FIRST_BATCH)
    )
    factors = [
        rows(result_df, "sample_name", "norm_scaling_factor") for result_df in results
    ]
    assert factors == [[("s", None), ("t", 1)], [("s", 1), ("t", pytest.approx(1 / 3))]]


def test_barcode_counts_accumulate_across_restarts(spark, deliver):
    panel_df = table(
        spark, "barcode_panel", [{"barcode_seq": "CGCGATCGCG", "target_mark": "m"}]
    )
    for batch in ([pair("CGCGATCGCGATCGCG", None)], [pair("AAAA", "cgcgatcgcg")]):
        result_df = deliver("read_pairs", batch, reads.count_barcodes, panel_df)
    assert rows(result_df, "n_hits", "n_reads") == [(3, 2)]


def test_yield_counts_late_pairs_by_event_time_and_deduplicates_redeliveries(
    deliver, monkeypatch
):
    def make_pair(index, hour):
        event_time = hour and datetime(1970, 1, 1, hour, 59, tzinfo=UTC)
        return pair("ACG", None, read_index=index, qual1=">?@", sequenced_at=event_time)

    def fail_after_publish(*args, publish=OutputStore.publish):
        publish(*args)
        raise OSError("lost the cluster")

    deliver(
        "read_pairs",
        [make_pair(1, 5), make_pair(1, 5), make_pair(2, None)],
        reads.track_yield,
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the cluster"
    ):
        patch.setattr(OutputStore, "publish", fail_after_publish)
        deliver(
            "read_pairs",
            [make_pair(-1, 6), make_pair(1, 5), make_pair(1 + 2**16, 5)],
            reads.track_yield,
        )
    result_df = deliver("read_pairs", [make_pair(-1, 6)], reads.track_yield)
    hourly_df = result_df.selectExpr(
        "unix_seconds(hour_start) / 3600 AS hour", "n_pairs", "n_bases", "n_q30"
    )
    assert rows(hourly_df) == [(5, 2, 6, 4), (6, 1, 3, 2)]


def test_batch_replay_is_idempotent_and_old_versions_are_cleaned_up(spark, tmp_path):
    sum_table = SumTable(spark, str(tmp_path), ["n"])
    increments_df = create_local_df(
        spark, [("a", 1, 1)], "part string, item int, n long"
    )
    for batch_id in range(4):
        sum_table.add(increments_df, batch_id)
    mtimes_before = snapshot_mtimes(tmp_path)
    SumTable(spark, str(tmp_path), ["n"]).add(increments_df, 3)
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert (
        rows(sum_table.read()) == [("a", 1, 4)]
        and len(sum_table.store.unused_versions()) == 1
    )


def test_partition_size_stays_bounded_as_table_grows(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200, raising=False)
    chrom_sizes_df = table(spark, "chrom_sizes", sizes(c=40_000))
    starts = range(0, 40_000, 10)
    for batch_starts in (starts[::2], starts, starts[:3]):
        result_df = deliver(
            "alignments",
            [record(pos=pos + 1) for pos in batch_starts] * 2,
            alignments.upsert_coverage,
            chrom_sizes_df,
        )
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "out").rglob("*.parquet")
    ]
    rows_per_partition = rows(
        result_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(rows_per_file) <= 300 and max(rows_per_partition) <= (300,)
    assert rows(result_df, "start_pos", "score") == [
        (pos, 2 * (1 + (pos % 20 == 0) + (pos < 30))) for pos in starts
    ]


def test_small_upsert_does_not_rewrite_existing_files(spark, deliver, tmp_path):
    chrom_sizes_df = table(spark, "chrom_sizes", sizes(c=10_000))
    deliver(
        "alignments",
        [record(pos=pos) for pos in range(1, 10_000, 10)],
        alignments.upsert_coverage,
        chrom_sizes_df,
    )
    mtimes_before = snapshot_mtimes(tmp_path / "out")
    result_df = deliver(
        "alignments", [record(pos=11)], alignments.upsert_coverage, chrom_sizes_df
    )
    mtimes_after = snapshot_mtimes(tmp_path / "out")
    written_paths = [
        path
        for path, _ in mtimes_after.items() - mtimes_before.items()
        if path.suffix == ".parquet"
    ]
    assert (
        mtimes_before.keys() <= mtimes_after.keys()
        and sum(pq.read_metadata(path).num_rows for path in written_paths) == 1
    )
    assert rows(result_df, "start_pos", "score") == [
        (pos, 1 + (pos == 10)) for pos in range(0, 10_000, 10)
    ]

"""Structured Streaming jobs for incoming raw reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from chromaloom.functions import dna
from chromaloom.functions.first_arrivals import (
    BUCKET_BITS,
    STATE_FIELDS,
    first_arrivals,
    without_copies,
)
from chromaloom.operators.barcodes import find_barcode_hits
from chromaloom.schemas import UNIT_KEY
from chromaloom.streaming.job import (
    StreamJob,
    build_snapshot_stream,
    build_incremental_sum_stream,
)
from chromaloom.utils.sizing import collect_or_materialize
from chromaloom.utils.sql import aggregate

# Truncate to the hour in UTC, regardless of the session time zone.
_HOUR_START = "unix_seconds(sequenced_at) - pmod(unix_seconds(sequenced_at), 3600)"


def count_barcodes(arriving: DataFrame, panel: DataFrame, out_dir: str) -> StreamJob:
    """Maintain running totals of barcode hits per unit, for early antibody QC."""
    totals_df = aggregate(
        find_barcode_hits(arriving, collect_or_materialize(panel), ignore_case=True),
        [*UNIT_KEY, "barcode_seq", "target_mark"],
        n_hits="count(*)",
        n_reads="count_if(is_first)",
    )
    return build_snapshot_stream(totals_df, out_dir)


def track_yield(arriving: DataFrame, out_dir: str) -> StreamJob:
    """Maintain counts of read pairs, bases and Q30 bases per unit and sequencing hour.

    A pair may be redelivered or arrive days late, so no watermark can be set and deduplication state
    never expires. The state is therefore a compressed bitmap of read indices rather than a row per pair.
    """
    metrics_df = arriving.where("sequenced_at IS NOT NULL").selectExpr(
        *UNIT_KEY,
        "read_index",
        f"shiftright(read_index, {BUCKET_BITS}) AS bucket",
        f"{_HOUR_START} AS hour",
        "length(seq1) + coalesce(length(seq2), 0) AS bases",
        f"""{dna.count_quality_at_least("concat_ws('', qual1, qual2)", 30)} AS q30""",
    )
    locally_deduped_df = metrics_df.mapInPandas(without_copies, metrics_df.schema)
    deduped_df = locally_deduped_df.groupBy(*UNIT_KEY, "bucket").applyInPandasWithState(
        first_arrivals,
        metrics_df.schema,
        STATE_FIELDS,
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def aggregate_hourly_yield(batch_df: DataFrame) -> DataFrame:
        return aggregate(
            batch_df.selectExpr("*", "timestamp_seconds(hour) AS hour_start"),
            [*UNIT_KEY, "hour_start"],
            n_pairs="count(*)",
            n_bases="sum(bases)",
            n_q30="sum(q30)",
        )

    return build_incremental_sum_stream(
        deduped_df, out_dir, aggregate_hourly_yield, ["n_pairs", "n_bases", "n_q30"]
    )

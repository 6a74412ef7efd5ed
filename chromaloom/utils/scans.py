"""Running aggregates and row numbers over groups too large for a single task.

Both use a two-level prefix scan: rows are split into ordered blocks, a small window runs over
one summary row per block, and the result is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from chromaloom.utils.sizing import (
    MAX_LOCAL_ROWS,
    broadcast_if_small,
    create_local_df,
    collect_or_materialize,
    collect_if_small,
)
from chromaloom.utils.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    aggregate,
    assign,
    over,
)
from chromaloom.utils.workspace import materialize

_WITH_CARRY = {
    "sum": "{} + coalesce(carry, 0)",
    "min": "least({}, carry)",
    "max": "greatest({}, carry)",
}


def with_running_aggregate(
    df: DataFrame,
    agg_func: str,
    value: str,
    name: str,
    by: Sequence[str],
    order: str,
    block: str | None,
) -> DataFrame:
    """Add column `name` with the running sum, min or max of `value`, including the current row.

    `block` is a SQL expression that must be non-decreasing in `order`. Pass None only for groups
    known to be small, in which case a plain window function is used.
    """
    agg_expr = f"{agg_func}({value})"
    if block is None:
        return assign(
            df, **{name: f"{agg_expr} {over(by, order, FRAME_THROUGH_CURRENT_ROW)}"}
        )
    keys = [*by, "block"]
    blocked_df = assign(df, block=block)
    carry_df = aggregate(blocked_df, keys, carry=agg_expr).selectExpr(
        *keys,
        f"{agg_func}(carry) {over(by, 'block', FRAME_BEFORE_CURRENT_ROW)} AS carry",
    )
    within_block_df = assign(
        blocked_df,
        **{name: f"{agg_expr} {over(keys, order, FRAME_THROUGH_CURRENT_ROW)}"},
    )
    joined_df = within_block_df.join(carry_df.hint("shuffle_hash"), keys)
    return assign(joined_df, **{name: _WITH_CARRY[agg_func].format(name)}).drop(
        "block", "carry"
    )


def number_rows(
    df: DataFrame, name: str, by: Sequence[str], block: Sequence[str], position: str
) -> DataFrame:
    """Add a zero-based row number within each group of a stored table, without shuffling its rows.

    The `block` columns identify and order the files or file splits of a group; `position` must be
    consecutive within a block. Both are dropped from the result.
    """
    keys = [*by, *block]
    block_stats_df = aggregate(df, keys, n_rows="count(*)", lowest=f"min({position})")
    preceding_rows_expr = f"coalesce(sum(n_rows) {over(by, ', '.join(block), FRAME_BEFORE_CURRENT_ROW)}, 0)"
    offsets_df = block_stats_df.selectExpr(
        *keys, f"{preceding_rows_expr} - lowest AS shift"
    )
    joined_df = df.join(broadcast_if_small(offsets_df), keys)
    return assign(joined_df, **{name: f"{position} + shift"}).drop(
        *block, position, "shift"
    )


def number_keys(
    df: DataFrame, by: Sequence[str], name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign a compact, zero-based surrogate key to each distinct `by` key, in sort order.

    Returns the table with the new column, and the key-to-id mapping. Small tables are numbered
    on the driver; larger ones use range partitioning.
    """
    input_df = collect_or_materialize(df)
    rows = collect_if_small(input_df, MAX_LOCAL_ROWS)
    if rows is None:
        distinct_keys_df = input_df.select(*by).distinct().repartitionByRange(*by)
        key_ranges_df = materialize(
            assign(distinct_keys_df, key_range="spark_partition_id()", all_keys="0")
        )
        ranked_df = with_running_aggregate(
            key_ranges_df, "sum", "1", name, ["all_keys"], ", ".join(by), "key_range"
        )
        mapping_df = collect_or_materialize(
            ranked_df.selectExpr(*by, f"int({name} - 1) AS {name}")
        )
        return (
            collect_or_materialize(
                input_df.join(broadcast_if_small(mapping_df), list(by)).select(
                    *df.columns, name
                )
            ),
            mapping_df,
        )
    keys = [tuple(row[column] for column in by) for row in rows]
    id_by_key = {key: key_id for key_id, key in enumerate(sorted(set(keys)))}
    id_field = StructField(name, IntegerType())
    numbered_rows = [(*row, id_by_key[key]) for row, key in zip(rows, keys)]
    mapping_rows = [(*key, key_id) for key, key_id in id_by_key.items()]
    return (
        create_local_df(
            df.sparkSession, numbered_rows, StructType([*df.schema, id_field])
        ),
        create_local_df(
            df.sparkSession,
            mapping_rows,
            StructType([*(df.schema[column] for column in by), id_field]),
        ),
    )

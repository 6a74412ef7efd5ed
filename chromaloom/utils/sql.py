"""Helpers for using SQL expressions with the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(by: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build a SQL OVER clause. At least one partition column is required."""
    if not by:
        raise ValueError("a window needs partition columns")
    return f"OVER (PARTITION BY {', '.join(by)} {f'ORDER BY {order}' if order else ''} {frame})"


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def assign(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns. Every SQL expression is evaluated against the input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def aggregate(df: DataFrame, by: Sequence[str], **columns: str) -> DataFrame:
    """Group by `by` and compute the named aggregate expressions."""
    return df.groupBy(*by).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in columns.items())
    )


def union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates (UNION ALL)."""
    return reduce(lambda left, right: left.unionByName(right), dfs)

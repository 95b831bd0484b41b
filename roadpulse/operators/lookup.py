"""Joins to small dimension tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when the table has at most max_rows rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(fact: DataFrame, dim: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact table to a dimension table, broadcasting it only when small.

    Dimension tables (zones, road weights, weather factors) are a handful of
    rows, but their size is checked before they are broadcast; a larger one
    falls back to a shuffle join that the adaptive planner may still convert.
    """
    side = F.broadcast(dim) if is_small(dim, max_rows) else dim
    return fact.join(side, on, how)

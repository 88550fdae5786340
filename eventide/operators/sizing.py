"""Broadcast joins only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a small side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows, measured now.

    The count reads at most ``max_rows + 1`` rows of the (small) side. Beyond the limit
    the join is left to Spark's shuffle join and adaptive execution.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_if_bounded(df: DataFrame, bound: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` when ``bound``, a cheap table with at least as many
    rows as ``df`` can have, has at most ``max_rows`` rows. Counting the bound instead
    of ``df`` avoids computing ``df`` twice."""
    if bound.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

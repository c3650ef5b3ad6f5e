"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` with a broadcast hint when it has at most `max_rows` rows, else unchanged.

    Beyond the limit the join falls back to a shuffle join, which adaptive
    execution may still turn into a broadcast from measured sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

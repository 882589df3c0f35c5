"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a side is never broadcast; beyond it the join falls back
# to a shuffle join that AQE may still re-plan or split for skew.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The count runs a (cheap) job on the small side; its size is then a
    checked bound rather than a guess.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def epoch_us(ts) -> "F.Column":
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ column."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)

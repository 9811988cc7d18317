"""Size-checked broadcasts.

A side is broadcast only after a count proves it small; beyond the limit the
join stays an ordinary shuffled join, so nothing whose size grows with the
data is ever shipped whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row limit for broadcasting a reference table.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows (one
    small counting job, stopped after ``limit + 1`` rows); otherwise ``df``
    as is, for the planner to shuffle."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df

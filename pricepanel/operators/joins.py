"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.session import persist_for_plan

# Largest number of rows a side may have to be broadcast by ``broadcast_if_small``.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    The check runs the (small, aggregated) side once and caches it; beyond the
    limit the side is returned unchanged and Spark plans a shuffle join
    (adaptive execution may still switch it at runtime).
    """
    cached = persist_for_plan(df)
    n = cached.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(cached)
    return cached

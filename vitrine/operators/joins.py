"""Size-checked broadcast joins.

A side is broadcast only when a bound on its size is proven: either the
table is fixed by nature (the calendar, the list of places) or a check on
its source finds at most ``BROADCAST_MAX_ROWS`` rows.  Beyond that, the
join is left to Spark, which sort-merges it (and adaptive execution may
still broadcast it from measured sizes, or split skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast on a row count alone (narrow rows, a few MB).
BROADCAST_MAX_ROWS = 100_000


def at_most(df: DataFrame, n: int) -> bool:
    """True when ``df`` has at most ``n`` rows; reads at most n + 1 rows."""
    return df.limit(n + 1).count() <= n


def broadcast_if_bounded(df: DataFrame, source: DataFrame,
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when ``source`` (the table that bounds
    its row count) has at most ``max_rows`` rows; unmarked otherwise."""
    return F.broadcast(df) if at_most(source, max_rows) else df

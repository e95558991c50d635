"""Broadcast a join side only after checking its size.

Adaptive execution can turn a shuffle join into a broadcast join, but only
after both sides' shuffle stages have run, so the large side is shuffled
anyway. For sides that are small in practice but unbounded in principle
(per-measure statistics, study lists) we count them first: under the limit
they are broadcast and the large side is never shuffled; over it the plan
keeps an ordinary (skew-aware) shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterisk.session import persisted

# At most this many rows are broadcast; statistics rows are a few dozen bytes each.
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` with a broadcast hint when it has at most `max_rows` rows, else `df` unchanged.

    The side is persisted so the count and the join read it once.
    """
    small = persisted(df)
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small

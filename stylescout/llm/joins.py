"""Joins that spare the texts a shuffle where the other side is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every executor holds a broadcast side whole, so it must stay far below their memory.
MOST_BYTES = 64 << 20


def bytes_at_most(stored: DataFrame, row_bytes: Column, most_bytes: int = MOST_BYTES) -> bool:
    """Whether the rows of ``stored``, measured by ``row_bytes``, sum up to at most ``most_bytes``."""
    return (stored.agg(F.sum(row_bytes)).first()[0] or 0) <= most_bytes


def broadcast_if_below(stored: DataFrame, row_bytes: Column, most_bytes: int = MOST_BYTES) -> DataFrame:
    """``stored`` marked for broadcast if its rows, measured by ``row_bytes``, sum up to at most ``most_bytes``.

    Above that it comes back unmarked, and the join shuffles both sides.
    """
    return F.broadcast(stored) if bytes_at_most(stored, row_bytes, most_bytes) else stored

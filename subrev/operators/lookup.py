"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is copied to every task instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


# Catalyst's size estimate (bytes) below which a dimension is broadcast without counting it.
BROADCAST_MAX_ESTIMATED_BYTES = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's upper-bound size estimate of ``df`` (file sizes pushed through the plan)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dim`` is small enough to copy to every task.

    A dimension whose estimated size is tiny passes without running a job;
    otherwise its rows are counted, stopping after ``max_rows + 1``, so the
    check stays cheap even when the dimension turns out to be large.
    """
    size = estimated_bytes(dim)
    if size is not None and size <= BROADCAST_MAX_ESTIMATED_BYTES:
        return True
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to a dimension, broadcasting the dimension only if it is small.

    Beyond the bound both sides are shuffled on the key and adaptive execution
    picks the strategy from real sizes.
    """
    if fits_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)

"""Ratios and money types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported money totals use the widest two-place decimal, so sums never overflow.
MONEY = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def money(c) -> Column:
    """Cast to the reporting money type."""
    return _col(c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)

"""Calendar helpers. Months are keyed by their first day, as ``DateType``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validity date given to periods that are still open.
FAR_FUTURE = _dt.date(2099, 12, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def month_end(c) -> Column:
    """Last day of the month of a date."""
    return F.last_day(_col(c))


def quarter_start(c) -> Column:
    return F.trunc(_col(c), "quarter")


def year_start(c) -> Column:
    return F.trunc(_col(c), "year")


def month_index(c) -> Column:
    """year * 12 + month - 1: whole calendar months count as integer steps."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c) - 1


def months_from_index(c) -> Column:
    """Inverse of ``month_index``: the first day of that month."""
    c = _col(c)
    return F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def lit_date(value) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")

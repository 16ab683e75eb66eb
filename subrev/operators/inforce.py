"""What is in force at each month end, from validity intervals, without a range join.

A period [start_date, valid_date) is in force at the last day of month m exactly
when month(start_date) <= m < month(valid_date). Instead of joining periods to a
calendar (a range join) or exploding every period into its months, each period
contributes +1 (and +measure) at its first month and -1 at the month after its
last. Deltas are summed per key and month first, which bounds every key to one
row per month before any window runs; a running sum over those rows gives the
value of each change point, which holds until the key's next change point.
Only the final, already-aggregated segments are expanded to months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import month_start

COUNT = "in_force"


def month_deltas(periods: DataFrame, keys: Sequence[str], measures: dict[str, Column] | None = None,
                 start: str = "start_date", valid: str = "valid_date") -> DataFrame:
    """+1/+measure at the first month in force, -1/-measure at the first month after.

    Periods that are never in force at a month end (they start and end within one
    month, or end before they start) contribute nothing.
    """
    measures = measures or {}
    first = month_start(start)
    after = month_start(valid)
    usable = periods.filter(F.col(start).isNotNull() & (first < after))
    sides = []
    for sign, month in ((1, first), (-1, after)):
        sides.append(usable.select(
            *keys, month.alias("month"), F.lit(sign).cast("bigint").alias(COUNT),
            *[(m * F.lit(sign)).alias(name) for name, m in measures.items()]))
    deltas = sides[0].unionByName(sides[1])
    return deltas.groupBy(*keys, "month").agg(
        F.sum(COUNT).alias(COUNT), *[F.sum(name).alias(name) for name in measures])


def segments(deltas: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()) -> DataFrame:
    """Running totals per key: each row holds from ``month`` up to ``next_month`` (exclusive).

    ``next_month`` is NULL for the last change point of a key.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.select(
        *keys, "month", F.lead("month").over(w).alias("next_month"),
        F.sum(COUNT).over(running).alias(COUNT),
        *[F.sum(m).over(running).alias(m) for m in measures])


def expand_months(segs: DataFrame, first: dt.date, last: dt.date, keep_empty: bool = False) -> DataFrame:
    """One row per key and month in [first, last] covered by a segment.

    With ``keep_empty`` false, months where nothing is in force are left out.
    """
    lo = F.lit(first).cast("date")
    hi = F.lit(last).cast("date")
    seg_last = F.coalesce(F.add_months(F.col("next_month"), -1), hi)
    seg_from = F.greatest(F.col("month"), lo)
    seg_to = F.least(seg_last, hi)
    if not keep_empty:
        segs = segs.filter(F.col(COUNT) > 0)
    segs = segs.filter(seg_from <= seg_to)
    months = F.explode(F.sequence(seg_from, seg_to, F.expr("INTERVAL 1 MONTH")))
    return segs.select(months.alias("month"), *[c for c in segs.columns if c not in ("month", "next_month")])


def coverage_deltas(segs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn per-entity segments with something in force into +1/-1 month deltas per ``keys``.

    Used to count distinct entities (customers) in force per group and month
    without exploding entities into months.
    """
    active = segs.filter(F.col(COUNT) > 0)
    plus = active.select(*keys, "month", F.lit(1).cast("bigint").alias(COUNT))
    minus = active.filter(F.col("next_month").isNotNull()).select(
        *keys, F.col("next_month").alias("month"), F.lit(-1).cast("bigint").alias(COUNT))
    return plus.unionByName(minus).groupBy(*keys, "month").agg(F.sum(COUNT).alias(COUNT))


def distinct_in_force(periods: DataFrame, entity: str, keys: Sequence[str], first: dt.date,
                      last: dt.date) -> DataFrame:
    """Distinct entities with at least one period in force, per ``keys`` and month."""
    per_entity = segments(month_deltas(periods, [*keys, entity]), [*keys, entity])
    per_group = segments(coverage_deltas(per_entity, keys), keys)
    return expand_months(per_group, first, last).withColumnRenamed(COUNT, "entities")


def date_range(df: DataFrame, low: Column, high: Column) -> tuple[dt.date | None, dt.date | None]:
    """The (min, max) of two date expressions, as Python dates (one aggregated row)."""
    row = df.agg(F.min(low).alias("lo"), F.max(high).alias("hi")).first()
    return row["lo"], row["hi"]

"""Time-window matching without pairs.

"Is there a matching row within d days" is a range condition. Joined directly on
the entity key it compares every pair of rows of an entity, which is quadratic
for a busy subscription. Here both sides are reduced to one row per entity and
day, and a range frame over the days looks for a target, so an entity never has
more rows than days, however busy it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def days_with_match(probe: DataFrame, keys: Sequence[str], date_col: str, targets: DataFrame,
                    target_date: str, first_offset: int, last_offset: int, flag: str) -> DataFrame:
    """Distinct (keys, ``date_col``) of ``probe`` with boolean ``flag``: some target row
    with the same keys falls on a day in [date + first_offset, date + last_offset].

    NULL keys and dates match nothing. Callers join the result back on
    (keys, date_col), a many-to-one join.
    """
    asked = probe.select(*keys, F.col(date_col).cast("date").alias(date_col), F.lit(True).alias("_asked"),
                         F.lit(False).alias("_target"))
    found = targets.dropna(subset=[*keys, target_date]).select(
        *keys, F.col(target_date).cast("date").alias(date_col), F.lit(False).alias("_asked"), F.lit(True).alias("_target"))
    days = asked.unionByName(found).groupBy(*keys, date_col).agg(
        F.max("_asked").alias("_asked"), F.max("_target").alias("_target"))
    near = Window.partitionBy(*keys).orderBy(F.unix_date(date_col)).rangeBetween(first_offset, last_offset)
    return (days.withColumn(flag, F.coalesce(F.max("_target").over(near), F.lit(False)))
            .where("_asked").select(*keys, date_col, flag))

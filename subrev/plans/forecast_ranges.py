"""MRR of the coming months with a range that says how sure the forecast is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions.numeric import ratio
from subrev.plans.month_end import history_range, mrr_point_in_time
from subrev.plans.params import AS_OF, FIRST_RANGE_CUTOFF

MONTHS_AHEAD = 6
SHARE_WITHIN = 0.8
# Months whose mean change gives the usual pace, and the fewest it takes to judge by.
PACE_MONTHS = 12
LEAST_PACE_MONTHS = 6


def quantile(ordered: Column, share: Column) -> Column:
    """The value below which ``share`` of an ascending array lies, interpolated between neighbours."""
    place = (F.size(ordered) - 1) * share
    below = F.get(ordered, F.floor(place).cast("int"))
    return below + (F.get(ordered, F.ceil(place).cast("int")) - below) * (place - F.floor(place))


def mrr_forecast_ranges(periods: DataFrame, first_cutoff: dt.date = FIRST_RANGE_CUTOFF, last_cutoff: dt.date = AS_OF,
                        months_ahead: int = MONTHS_AHEAD, share_within: float = SHARE_WITHIN) -> DataFrame:
    """Forecast, range and actual MRR of the months after every month end between two cutoffs.

    Growth is measured in steps of the usual monthly change before a cutoff. How many such
    steps MRR really moved within one to ``months_ahead`` months after earlier cutoffs gives
    the forecast (their median) and the range (the middle ``share_within`` of them, and more
    while they are few). Only moves completed by the cutoff count. MRR at a month end depends on no later start
    or end, so a cutoff learns nothing from after it. With too short a history to judge by,
    the forecast and both bounds are the MRR at the cutoff.
    """
    start, _ = history_range(periods)
    first, last = first_cutoff.replace(day=1), last_cutoff.replace(day=1)
    monthly = mrr_point_in_time(periods.filter(F.col("start_date") <= last_cutoff), (min(start or first, first), last))
    order = Window.orderBy("month")
    changes = monthly.select("month", "mrr", F.abs(F.col("mrr") - F.lag("mrr").over(order)).cast("double").alias("change"))
    recent = order.rowsBetween(1 - PACE_MONTHS, 0)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(months_ahead))).alias("ahead")
    origins = changes.select("month", F.col("mrr").cast("double").alias("level"), F.avg("change").over(recent).alias("pace"),
                             F.count("change").over(recent).alias("judged_by")).select("*", ahead).withColumn(
        "target", F.add_months("month", F.col("ahead")))
    reached = origins.join(monthly.select(F.col("month").alias("target"), F.col("mrr").alias("actual_mrr")), "target", "left")
    moves = reached.filter(F.col("judged_by") >= LEAST_PACE_MONTHS).select(
        "ahead", F.col("target").alias("known_from"),
        ratio(F.col("actual_mrr") - F.col("level"), F.col("pace") * F.col("ahead")).alias("steps")).dropna()
    cutoffs = reached.filter(F.col("month") >= first)
    learned = cutoffs.select("month", "ahead").join(moves, "ahead").filter(F.col("known_from") <= F.col("month")).groupBy(
        "month", "ahead").agg(F.sort_array(F.collect_list("steps")).alias("steps"))
    # Moves over several months overlap, so that only every ``ahead``-th tells something new. The
    # next value lies within the middle share of n earlier ones less often than that share; (n + 1) / n makes up for it.
    apart = F.size("steps") / F.col("ahead")
    upper = F.least(F.lit((1 + share_within) / 2) * (apart + 1) / apart, F.lit(1.0))

    def after(position: Column) -> Column:
        moved = quantile(F.col("steps"), position) * F.col("pace") * F.col("ahead")
        return F.greatest(F.col("level") + F.coalesce(moved, F.lit(0.0)), F.lit(0.0))

    return cutoffs.join(learned, ["month", "ahead"], "left").select(
        F.last_day("month").alias("cutoff"), F.col("target").alias("month"), after(F.lit(0.5)).alias("forecast_mrr"),
        after(1 - upper).alias("low_mrr"), after(upper).alias("high_mrr"), "actual_mrr")

"""Monthly signups split into growth and the usual effect of the calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import month_start
from subrev.functions.numeric import ratio
from subrev.plans.sqlkit import statement


def signup_seasonality(customers: DataFrame) -> DataFrame:
    """Signups, trend, seasonal factor and adjusted signups of every month with its gaps.

    The trend is a centred twelve-month mean, which any yearly pattern leaves unchanged.
    What remains of a month over its trend, averaged per calendar month, is the factor;
    the twelve factors average 1. Without a ratio for each calendar month, which takes
    two years of signups, no factor is given. Customers are counted per
    month first, so the windows run over one row per month.
    """
    monthly = customers.groupBy(month_start("signup_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    months = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    order = Window.orderBy("month")
    eleven, thirteen = order.rowsBetween(-5, 5), order.rowsBetween(-6, 6)
    series = months.join(monthly, "month", "left").select("month", F.coalesce("n", F.lit(0)).alias("signups")).select(
        "month", "signups", F.when(F.count("signups").over(thirteen) == 13,
                                   (F.sum("signups").over(eleven) + F.sum("signups").over(thirteen)) / 24.0)
        .cast("double").alias("trend"))
    raw = series.filter(F.col("trend") > 0).groupBy(F.month("month").alias("calendar_month")).agg(
        F.avg(ratio("signups", "trend")).alias("raw"))
    every = Window.partitionBy()
    factors = raw.select("calendar_month", F.when(F.count("raw").over(every) == 12, ratio(
        F.col("raw"), F.avg("raw").over(every))).alias("seasonal_factor"))
    return series.join(factors, F.month("month") == F.col("calendar_month"), "left").select(
        "month", "signups", "trend", "seasonal_factor", ratio("signups", "seasonal_factor").alias("adjusted_signups"))


SIGNUP_SEASONALITY_SQL = statement("""
WITH months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(signup_date)), max(signup_date),
                                                   INTERVAL 1 MONTH)) AS DATE) AS month FROM customers),
series AS (SELECT month, (SELECT count(*) FROM customers WHERE date_trunc('month', signup_date) = month) AS signups
           FROM months),
smooth AS (
  SELECT m.month, m.signups,
         (SELECT CASE WHEN count(*) = 13
                      THEN sum(o.signups * CASE WHEN abs(date_diff('month', m.month, o.month)) = 6 THEN 0.5 ELSE 1 END) / 12.0
                 END
          FROM series o WHERE abs(date_diff('month', m.month, o.month)) <= 6)::DOUBLE AS trend
  FROM series m),
raw AS (SELECT month(month) AS calendar_month, avg(signups / trend) AS factor FROM smooth WHERE trend > 0 GROUP BY 1),
level AS (SELECT avg(factor) AS mean FROM raw HAVING count(*) = 12)
SELECT month, signups, trend, factor / mean AS seasonal_factor, signups / nullif(factor / mean, 0) AS adjusted_signups
FROM smooth LEFT JOIN raw ON month(month) = calendar_month LEFT JOIN level ON true""")

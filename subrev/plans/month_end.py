"""Month-end reports over subscription periods: what is in force on each month's last day.

All of them read ``int_subscription_periods`` rows with a start date, copies
counted, and rely on the delta/segment operators in ``subrev.operators.inforce``
so no period is joined against a calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import month_start
from subrev.functions.numeric import money, ratio, zero_money
from subrev.operators import inforce
from subrev.operators.inforce import COUNT
from subrev.operators.lookup import lookup_join
from subrev.plans import marts
from subrev.plans.params import FIRST_MONTH, LAST_MONTH
from subrev.plans.sqlkit import model, statement

# The statements below read the mart models registered by this module.
READS_FROM = marts.__name__


def dated_periods(periods: DataFrame) -> DataFrame:
    return periods.filter(F.col("start_date").isNotNull())


def history_range(periods: DataFrame) -> tuple[dt.date, dt.date]:
    """First month of the earliest start through the month of the latest start or end."""
    p = dated_periods(periods)
    lo, hi = inforce.date_range(p, month_start("start_date"),
                                month_start(F.greatest("start_date", "end_date")))
    return lo, hi


def month_series(first: dt.date, last: dt.date, spark) -> DataFrame:
    """Every first-of-month from ``first`` to ``last``."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))


def mrr_point_in_time(periods: DataFrame, months: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Periods in force and their MRR at every month end of the history, gaps included.

    ``months`` is the (first, last) month when the caller already knows it.
    """
    periods = dated_periods(periods)
    lo, hi = months or history_range(periods)
    if lo is None:
        return periods.sparkSession.createDataFrame([], "month date, active_subscriptions bigint, mrr decimal(38,2)")
    deltas = inforce.month_deltas(periods, [], {"mrr": F.col("mrr")})
    segs = inforce.segments(deltas, [], ["mrr"])
    out = inforce.expand_months(segs, lo, hi, keep_empty=True)
    # The segments begin with the first change at a month end; earlier months hold nothing.
    return month_series(lo, hi, periods.sparkSession).join(out, "month", "left").select(
        "month", F.coalesce(F.col(COUNT), F.lit(0)).cast("bigint").alias("active_subscriptions"),
        F.coalesce(money("mrr"), zero_money()).alias("mrr"))


def customer_monthly_mrr(periods: DataFrame, first: dt.date = FIRST_MONTH,
                         last: dt.date = LAST_MONTH) -> DataFrame:
    """Each customer's periods in force and MRR at every month end they hold one."""
    deltas = inforce.month_deltas(dated_periods(periods), ["customer_id"], {"mrr": F.col("mrr")})
    segs = inforce.segments(deltas, ["customer_id"], ["mrr"])
    return inforce.expand_months(segs, first, last).select(
        "customer_id", "month", F.col(COUNT).cast("bigint").alias("active_periods"), money("mrr").alias("mrr"))


def mrr_by_tier_month(periods: DataFrame) -> DataFrame:
    """Periods, distinct customers and MRR in force per tier at each month end."""
    periods = dated_periods(periods)
    lo, hi = history_range(periods)
    if lo is None:
        return periods.sparkSession.createDataFrame(
            [], "month date, tier string, active_subscriptions bigint, customers bigint, mrr decimal(38,2)")
    segs = inforce.segments(inforce.month_deltas(periods, ["tier"], {"mrr": F.col("mrr")}), ["tier"], ["mrr"])
    totals = inforce.expand_months(segs, lo, hi)
    customers = inforce.distinct_in_force(periods, "customer_id", ["tier"], lo, hi)
    return totals.join(customers, ["month", "tier"], "left").select(
        "month", "tier", F.col(COUNT).cast("bigint").alias("active_subscriptions"),
        F.coalesce("entities", F.lit(0)).cast("bigint").alias("customers"), money("mrr").alias("mrr"))


def plan_mix_by_month(periods: DataFrame, plans: DataFrame) -> DataFrame:
    """Periods and MRR in force per plan at each month end, with the plan's MRR share."""
    periods = dated_periods(periods)
    lo, hi = history_range(periods)
    if lo is None:
        return periods.sparkSession.createDataFrame(
            [], "month date, plan_id bigint, plan_name string, billing_interval string, "
                "active_subscriptions bigint, mrr decimal(38,2), share_of_mrr double")
    segs = inforce.segments(inforce.month_deltas(periods, ["plan_id"], {"mrr": F.col("mrr")}),
                            ["plan_id"], ["mrr"])
    per_plan = inforce.expand_months(segs, lo, hi)
    named = lookup_join(per_plan, plans.select("plan_id", "plan_name", "billing_interval"), "plan_id", "left")
    month_total = F.sum("mrr").over(Window.partitionBy("month"))
    return named.select(
        "month", "plan_id", "plan_name", "billing_interval",
        F.col(COUNT).cast("bigint").alias("active_subscriptions"), money("mrr").alias("mrr"),
        ratio(F.col("mrr"), month_total).alias("share_of_mrr"))


def arpu_by_month(periods: DataFrame) -> DataFrame:
    """MRR per paying customer (a period with MRR above 0 in force) at each month end."""
    lo, hi = history_range(periods)
    pit = mrr_point_in_time(periods, (lo, hi))
    if lo is None:
        return pit.select("month", F.lit(0).cast("bigint").alias("paying_customers"), "mrr",
                          F.lit(None).cast("double").alias("arpu"))
    paying = inforce.distinct_in_force(dated_periods(periods).filter(F.col("mrr") > 0), "customer_id", [],
                                       lo, hi)
    joined = pit.join(paying.select("month", "entities"), "month", "left")
    n = F.coalesce("entities", F.lit(0)).cast("bigint")
    return joined.select("month", n.alias("paying_customers"), "mrr", ratio(F.col("mrr"), n).alias("arpu"))


def logo_churn_rate(periods: DataFrame, movements: DataFrame) -> DataFrame:
    """Customers cancelling in a month over customers holding a period at its start."""
    lo, hi = history_range(periods)
    pit = mrr_point_in_time(periods, (lo, hi))
    if lo is None:
        return pit.select(F.col("month"), F.lit(0).cast("bigint").alias("customers_at_start"),
                          F.lit(0).cast("bigint").alias("churned_customers"),
                          F.lit(None).cast("double").alias("logo_churn_rate"))
    holding = inforce.distinct_in_force(dated_periods(periods), "customer_id", [], lo, hi).select(
        F.add_months("month", 1).alias("month"), F.col("entities").alias("customers_at_start"))
    churned = (movements.filter(F.col("movement_type") == "churn")
               .groupBy(F.col("event_month").alias("month"))
               .agg(F.count_distinct("customer_id").alias("churned_customers")))
    months = pit.select("month").filter(F.col("month") > F.lit(lo))
    out = months.join(holding, "month", "left").join(churned, "month", "left")
    at_start = F.coalesce("customers_at_start", F.lit(0)).cast("bigint")
    churn = F.coalesce("churned_customers", F.lit(0)).cast("bigint")
    return out.select("month", at_start.alias("customers_at_start"), churn.alias("churned_customers"),
                      ratio(churn, at_start).alias("logo_churn_rate"))


def with_customer(customer_months: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """Customer-months with columns of their customer.

    A customer has dozens of months, so only the customers are held in memory; the months
    are neither sorted nor kept.
    """
    return customer_months.join(customers.hint("shuffle_hash"), "customer_id", how)


def mrr_by_country_month(customer_months: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer-month MRR grouped by the customer's country (NULL when unknown)."""
    joined = with_customer(customer_months, customers.select("customer_id", "country"), "left")
    return joined.groupBy("month", "country").agg(
        F.count(F.when(F.col("mrr") > 0, 1)).cast("bigint").alias("customers"),
        money(F.sum("mrr")).alias("mrr"))


def mrr_by_channel_month(customer_months: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer-month MRR grouped by acquisition channel as staged ('unknown' when
    missing, NULL when the customer is unknown), to compare funnels by revenue in force."""
    joined = with_customer(customer_months, customers.select("customer_id", "acquisition_channel"), "left")
    return joined.groupBy("month", "acquisition_channel").agg(
        F.count(F.when(F.col("mrr") > 0, 1)).cast("bigint").alias("paying_customers"),
        money(F.sum("mrr")).alias("mrr"))


def cohort_retention(cohorts: DataFrame, customer_months: DataFrame, last: dt.date = LAST_MONTH) -> DataFrame:
    """Logo and revenue retention of each signup cohort by months since signup."""
    sizes = (cohorts.filter(F.col("cohort_month").isNotNull() & (F.col("cohort_month") <= F.lit(last)))
             .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.col("cohort_month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    kept = (with_customer(customer_months, cohorts.select("customer_id", "cohort_month"), "inner")
            .groupBy("cohort_month", "month")
            .agg(F.count(F.lit(1)).alias("retained_customers"), F.sum("mrr").alias("mrr")))
    out = grid.join(kept, ["cohort_month", "month"], "left")
    k = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    out = out.select("cohort_month", k.cast("int").alias("months_since_signup"),
                     F.col("cohort_size").cast("bigint").alias("cohort_size"),
                     F.coalesce("retained_customers", F.lit(0)).cast("bigint").alias("retained_customers"),
                     F.coalesce(money("mrr"), zero_money()).alias("mrr"))
    base = F.first(F.when(F.col("months_since_signup") == 0, F.col("mrr")), ignorenulls=True).over(
        Window.partitionBy("cohort_month"))
    return out.select("*", ratio("retained_customers", "cohort_size").alias("logo_retention"),
                      ratio(F.col("mrr"), base).alias("revenue_retention"))


def net_revenue_retention_12m(customer_months: DataFrame, first: dt.date = dt.date(2023, 1, 1),
                              last: dt.date = LAST_MONTH) -> DataFrame:
    """Trailing twelve-month NRR and GRR of the customers paying a year earlier."""
    spark = customer_months.sparkSession
    base = customer_months.filter(F.col("mrr") > 0).select(
        "customer_id", F.add_months("month", 12).alias("month"), F.col("mrr").alias("mrr_then"))
    base = base.filter((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last)))
    now = customer_months.select("customer_id", "month", F.col("mrr").alias("mrr_now"))
    joined = base.join(now, ["customer_id", "month"], "left")
    mrr_now = F.coalesce("mrr_now", F.lit(0).cast("decimal(38,2)"))
    per_month = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("base_customers"), F.sum("mrr_then").alias("starting_mrr"),
        F.sum(mrr_now).alias("ending_mrr"), F.sum(F.least(mrr_now, F.col("mrr_then"))).alias("kept"))
    out = month_series(first, last, spark).join(per_month, "month", "left")
    start = F.coalesce(money("starting_mrr"), zero_money())
    return out.select(
        "month", F.coalesce("base_customers", F.lit(0)).cast("bigint").alias("base_customers"),
        start.alias("starting_mrr"), F.coalesce(money("ending_mrr"), zero_money()).alias("ending_mrr"),
        ratio(F.col("ending_mrr"), start).alias("nrr"), ratio(F.col("kept"), start).alias("grr"))


def mrr_reconciliation(pit: DataFrame, bridge: DataFrame) -> DataFrame:
    """Event-based ending MRR against MRR in force, with the drift between them."""
    months = pit.select("month", F.col("mrr").alias("point_in_time_mrr"), F.lit(1).alias("_spine"))
    bridge_rows = bridge.select(F.col("event_month").alias("month"), F.lit(None).cast("decimal(38,2)")
                                .alias("point_in_time_mrr"), F.lit(0).alias("_spine"),
                                F.col("ending_mrr").alias("_ending"))
    both = months.withColumn("_ending", F.lit(None).cast("decimal(38,2)")).unionByName(bridge_rows)
    w = Window.orderBy("month", "_spine").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = both.select("*", F.last("_ending", ignorenulls=True).over(w).alias("bridge_ending_mrr"))
    ending = F.coalesce(money("bridge_ending_mrr"), zero_money())
    return filled.filter(F.col("_spine") == 1).select(
        "month", ending.alias("bridge_ending_mrr"), "point_in_time_mrr",
        money(ending - F.col("point_in_time_mrr")).alias("drift"))


# ---------------------------------------------------------------- SQL statements

model("dated_periods", "SELECT * FROM int_subscription_periods WHERE start_date IS NOT NULL",
      "int_subscription_periods")

model("pit_months", """
SELECT CAST(m AS DATE) AS month, last_day(CAST(m AS DATE)) AS d
FROM (SELECT min(date_trunc('month', start_date)) AS lo,
             max(date_trunc('month', greatest(start_date, coalesce(end_date, start_date)))) AS hi
      FROM dated_periods) r,
     generate_series(r.lo, r.hi, INTERVAL 1 MONTH) g(m)""", "dated_periods")

model("mrr_point_in_time", """
SELECT m.month, count(p.subscription_id) AS active_subscriptions,
       coalesce(sum(p.mrr), 0)::DECIMAL(38,2) AS mrr
FROM pit_months m LEFT JOIN dated_periods p ON p.start_date <= m.d AND m.d < p.valid_date
GROUP BY m.month""", "pit_months", "dated_periods")

model("customer_monthly_mrr", """
SELECT p.customer_id, m.month, count(*) AS active_periods, sum(p.mrr)::DECIMAL(38,2) AS mrr
FROM (SELECT CAST(g AS DATE) AS month, last_day(CAST(g AS DATE)) AS d
      FROM generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(g)) m
JOIN dated_periods p ON p.start_date <= m.d AND m.d < p.valid_date
GROUP BY p.customer_id, m.month""", "dated_periods")

MRR_POINT_IN_TIME_SQL = statement("SELECT * FROM mrr_point_in_time", "mrr_point_in_time")
CUSTOMER_MONTHLY_MRR_SQL = statement("SELECT * FROM customer_monthly_mrr", "customer_monthly_mrr")

MRR_BY_TIER_MONTH_SQL = statement("""
SELECT m.month, p.tier, count(*) AS active_subscriptions, count(DISTINCT p.customer_id) AS customers,
       sum(p.mrr)::DECIMAL(38,2) AS mrr
FROM pit_months m JOIN dated_periods p ON p.start_date <= m.d AND m.d < p.valid_date
GROUP BY m.month, p.tier""", "pit_months", "dated_periods")

PLAN_MIX_BY_MONTH_SQL = statement("""
SELECT month, plan_id, plan_name, billing_interval, active_subscriptions, mrr,
       CASE WHEN sum(mrr) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(mrr AS DOUBLE) / CAST(sum(mrr) OVER (PARTITION BY month) AS DOUBLE) END AS share_of_mrr
FROM (SELECT m.month, p.plan_id, sp.plan_name, sp.billing_interval, count(*) AS active_subscriptions,
             sum(p.mrr)::DECIMAL(38,2) AS mrr
      FROM pit_months m JOIN dated_periods p ON p.start_date <= m.d AND m.d < p.valid_date
      LEFT JOIN stg_plans sp ON p.plan_id = sp.plan_id
      GROUP BY m.month, p.plan_id, sp.plan_name, sp.billing_interval) x""",
                                  "pit_months", "dated_periods", "stg_plans")

ARPU_BY_MONTH_SQL = statement("""
SELECT m.month, count(DISTINCT CASE WHEN p.mrr > 0 THEN p.customer_id END) AS paying_customers,
       coalesce(sum(p.mrr), 0)::DECIMAL(38,2) AS mrr,
       CASE WHEN count(DISTINCT CASE WHEN p.mrr > 0 THEN p.customer_id END) = 0 THEN NULL
            ELSE CAST(coalesce(sum(p.mrr), 0) AS DOUBLE)
                 / count(DISTINCT CASE WHEN p.mrr > 0 THEN p.customer_id END) END AS arpu
FROM pit_months m LEFT JOIN dated_periods p ON p.start_date <= m.d AND m.d < p.valid_date
GROUP BY m.month""", "pit_months", "dated_periods")

LOGO_CHURN_RATE_SQL = statement("""
WITH holding AS (
  SELECT m.month, count(DISTINCT p.customer_id) AS n
  FROM pit_months m LEFT JOIN dated_periods p ON p.start_date <= m.d AND m.d < p.valid_date
  GROUP BY m.month),
churned AS (
  SELECT event_month, count(DISTINCT customer_id) AS n FROM int_mrr_movements
  WHERE movement_type = 'churn' GROUP BY event_month)
SELECT h.month, coalesce(prev.n, 0) AS customers_at_start, coalesce(c.n, 0) AS churned_customers,
       CASE WHEN coalesce(prev.n, 0) = 0 THEN NULL
            ELSE CAST(coalesce(c.n, 0) AS DOUBLE) / prev.n END AS logo_churn_rate
FROM holding h
LEFT JOIN holding prev ON prev.month = CAST(h.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN churned c ON c.event_month = h.month
WHERE h.month > (SELECT min(month) FROM pit_months)""", "pit_months", "dated_periods", "int_mrr_movements")

MRR_BY_COUNTRY_MONTH_SQL = statement("""
SELECT cm.month, c.country, count(CASE WHEN cm.mrr > 0 THEN 1 END) AS customers,
       sum(cm.mrr)::DECIMAL(38,2) AS mrr
FROM customer_monthly_mrr cm LEFT JOIN stg_customers c ON cm.customer_id = c.customer_id
GROUP BY cm.month, c.country""", "customer_monthly_mrr", "stg_customers")

MRR_BY_CHANNEL_MONTH_SQL = statement("""
SELECT cm.month, c.acquisition_channel, count(CASE WHEN cm.mrr > 0 THEN 1 END) AS paying_customers,
       sum(cm.mrr)::DECIMAL(38,2) AS mrr
FROM customer_monthly_mrr cm LEFT JOIN stg_customers c ON cm.customer_id = c.customer_id
GROUP BY cm.month, c.acquisition_channel""", "customer_monthly_mrr", "stg_customers")

COHORT_RETENTION_SQL = statement("""
WITH sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM int_customer_cohorts
               WHERE cohort_month <= DATE '2025-06-01' GROUP BY cohort_month),
grid AS (SELECT s.cohort_month, s.cohort_size, CAST(g AS DATE) AS month
         FROM sizes s, generate_series(s.cohort_month, DATE '2025-06-01', INTERVAL 1 MONTH) t(g)),
kept AS (SELECT c.cohort_month, cm.month, count(*) AS retained_customers, sum(cm.mrr) AS mrr
         FROM customer_monthly_mrr cm JOIN int_customer_cohorts c ON cm.customer_id = c.customer_id
         GROUP BY c.cohort_month, cm.month),
j AS (SELECT g.cohort_month,
             CAST((year(g.month) * 12 + month(g.month)) - (year(g.cohort_month) * 12 + month(g.cohort_month)) AS INTEGER)
                 AS months_since_signup,
             g.cohort_size, coalesce(k.retained_customers, 0) AS retained_customers,
             coalesce(k.mrr, 0)::DECIMAL(38,2) AS mrr
      FROM grid g LEFT JOIN kept k ON g.cohort_month = k.cohort_month AND g.month = k.month)
SELECT j.*, CAST(j.retained_customers AS DOUBLE) / j.cohort_size AS logo_retention,
       CASE WHEN b.mrr = 0 THEN NULL ELSE CAST(j.mrr AS DOUBLE) / CAST(b.mrr AS DOUBLE) END AS revenue_retention
FROM j JOIN j b ON b.cohort_month = j.cohort_month AND b.months_since_signup = 0""",
                                 "customer_monthly_mrr", "int_customer_cohorts")

NET_REVENUE_RETENTION_12M_SQL = statement("""
WITH months AS (SELECT CAST(g AS DATE) AS month
                FROM generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(g)),
b AS (SELECT m.month, cm.customer_id, cm.mrr AS mrr_then, coalesce(n.mrr, 0) AS mrr_now
      FROM months m
      JOIN customer_monthly_mrr cm ON cm.month = CAST(m.month - INTERVAL 12 MONTH AS DATE) AND cm.mrr > 0
      LEFT JOIN customer_monthly_mrr n ON n.customer_id = cm.customer_id AND n.month = m.month)
SELECT m.month, count(b.customer_id) AS base_customers,
       coalesce(sum(b.mrr_then), 0)::DECIMAL(38,2) AS starting_mrr,
       coalesce(sum(b.mrr_now), 0)::DECIMAL(38,2) AS ending_mrr,
       CASE WHEN coalesce(sum(b.mrr_then), 0) = 0 THEN NULL
            ELSE CAST(sum(b.mrr_now) AS DOUBLE) / CAST(sum(b.mrr_then) AS DOUBLE) END AS nrr,
       CASE WHEN coalesce(sum(b.mrr_then), 0) = 0 THEN NULL
            ELSE CAST(sum(least(b.mrr_now, b.mrr_then)) AS DOUBLE) / CAST(sum(b.mrr_then) AS DOUBLE) END AS grr
FROM months m LEFT JOIN b ON b.month = m.month GROUP BY m.month""", "customer_monthly_mrr")

MRR_RECONCILIATION_SQL = statement("""
SELECT p.month,
       coalesce((SELECT b.ending_mrr FROM fct_mrr_by_month b WHERE b.event_month <= p.month
                 ORDER BY b.event_month DESC LIMIT 1), 0)::DECIMAL(38,2) AS bridge_ending_mrr,
       p.mrr AS point_in_time_mrr,
       (coalesce((SELECT b.ending_mrr FROM fct_mrr_by_month b WHERE b.event_month <= p.month
                  ORDER BY b.event_month DESC LIMIT 1), 0) - p.mrr)::DECIMAL(38,2) AS drift
FROM mrr_point_in_time p""", "mrr_point_in_time", "fct_mrr_by_month")

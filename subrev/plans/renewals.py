"""What becomes of annual plans at each twelve-month anniversary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subrev.functions import month_start
from subrev.plans import intermediate
from subrev.plans.params import AS_OF
from subrev.plans.sqlkit import statement

# The statement below reads the models registered by this module.
READS_FROM = intermediate.__name__


def _anniversary(start: Column, years: Column) -> Column:
    """The day ``years`` after ``start``; a 29 February start has its anniversaries on the 28th."""
    leap_day = (F.month(start) == 2) & (F.dayofmonth(start) == 29)
    return F.when(years == 0, start).otherwise(F.add_months(F.date_sub(start, leap_day.cast("int")), years * 12))


def annual_renewal_outcomes(periods: DataFrame, plans: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Renewals, upgrades, downgrades and lapses of annual plans per anniversary up to ``as_of``.

    A period is due at an anniversary if it was in force at the one before. Its
    outcome compares its tier with that of the customer's period in force on the
    day, the latest one if several are. A customer has at most a few periods a year,
    so matching anniversaries with the same customer's periods stays small.
    """
    held = periods.where("start_date is not null").distinct()
    annual = held.join(plans.where("billing_interval = 'annual'").select("plan_id").distinct(), "plan_id", "left_semi")
    years, start = F.year(F.lit(as_of)) - F.year("start_date"), F.col("start_date")
    due = (
        annual.withColumn("anniversary", F.explode(F.when(years > 0, F.sequence(F.lit(1), years))))
        .withColumn("day", _anniversary(start, F.col("anniversary")))
        .where((F.col("day") <= F.lit(as_of)) & (_anniversary(start, F.col("anniversary") - 1) < F.col("valid_date")))
        .groupBy("customer_id", "day", "anniversary", "tier").agg(F.count("*").alias("n"))
    )
    then = held.select("customer_id", F.col("start_date").alias("since"), F.col("valid_date").alias("until"),
                       "subscription_id", F.col("tier").alias("next_tier"))
    in_force = due.join(then, "customer_id").where("since <= day and day < until").groupBy("customer_id", "day").agg(
        F.max(F.struct("since", "subscription_id", "next_tier"))["next_tier"].alias("next_tier"),
        F.lit(True).alias("stayed"))
    tier, after, stayed = F.col("tier"), F.col("next_tier"), F.col("stayed").isNotNull()

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return due.join(in_force, ["customer_id", "day"], "left").groupBy(
        month_start("day").alias("anniversary_month"), "anniversary").agg(
        F.sum("n").cast("bigint").alias("due"), total(stayed & after.eqNullSafe(tier)).alias("renewed"),
        total(after > tier).alias("upgraded"), total(after < tier).alias("downgraded"), total(~stayed).alias("lapsed"))


ANNUAL_RENEWAL_OUTCOMES_SQL = statement(f"""
WITH held AS (SELECT DISTINCT * FROM int_subscription_periods WHERE start_date IS NOT NULL),
starts AS (
  SELECT *, unnest(range(0, 60)) AS k,
         CASE WHEN month(start_date) = 2 AND day(start_date) = 29 THEN start_date - 1 ELSE start_date END AS base
  FROM held WHERE plan_id IN (SELECT plan_id FROM stg_plans WHERE billing_interval = 'annual')),
days AS (
  SELECT row_number() OVER () AS id, customer_id, tier, k + 1 AS anniversary,
         CAST(base + to_months(CAST(12 * (k + 1) AS INTEGER)) AS DATE) AS day
  FROM starts
  WHERE (CASE WHEN k = 0 THEN start_date ELSE CAST(base + to_months(CAST(12 * k AS INTEGER)) AS DATE) END) < valid_date),
outcomes AS (
  SELECT d.*, h.tier AS next_tier, h.subscription_id IS NOT NULL AS stayed,
         row_number() OVER (PARTITION BY d.id ORDER BY h.start_date DESC, h.subscription_id DESC, h.tier DESC) AS nth
  FROM days d LEFT JOIN held h ON h.customer_id = d.customer_id AND h.start_date <= d.day AND d.day < h.valid_date
  WHERE d.day <= DATE '{AS_OF}')
SELECT CAST(date_trunc('month', day) AS DATE) AS anniversary_month, CAST(anniversary AS INTEGER) AS anniversary,
       count(*) AS due, count(*) FILTER (stayed AND next_tier IS NOT DISTINCT FROM tier) AS renewed,
       count(*) FILTER (next_tier > tier) AS upgraded, count(*) FILTER (next_tier < tier) AS downgraded,
       count(*) FILTER (NOT stayed) AS lapsed
FROM outcomes WHERE nth = 1 GROUP BY ALL""", "int_subscription_periods", "stg_plans")

"""Customer, cohort and churn reports built on the customer dimension and movements."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import month_start
from subrev.functions.numeric import money, ratio, zero_money
from subrev.operators.ranking import rank_descending
from subrev.operators.slicing import sliced_measures
from subrev.plans import marts, staging
from subrev.plans.marts import churn_with_tier
from subrev.plans.params import SNAPSHOT_DATE
from subrev.plans.sqlkit import statement
from subrev.session import ensure_checkpoint_dir

# The statements below read the mart models registered by this module.
READS_FROM = marts.__name__


def churn_by_tier(movements: DataFrame, plans: DataFrame) -> DataFrame:
    """Churn events, distinct churned customers and lost MRR per tier, whole history."""
    return churn_with_tier(movements, plans).groupBy("tier").agg(
        F.count(F.lit(1)).alias("churn_events"),
        F.count_distinct("customer_id").alias("churned_customers"),
        money(F.sum("previous_mrr")).alias("churned_mrr"))


def churn_events(movements: DataFrame, plans: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One row per churn movement with the plan left, its tier and the customer's cohort."""
    churn = churn_with_tier(movements, plans)
    return churn.join(cohorts.select("customer_id", "cohort_month"), "customer_id", "left").select(
        "event_id", "event_month", "customer_id", F.col("previous_plan_id").alias("plan_id"), "tier",
        F.col("previous_mrr").alias("churned_mrr"), "cohort_month")


def ltv_by_channel(dim_customers: DataFrame) -> DataFrame:
    """Customers, total and average lifetime value per acquisition channel as staged."""
    return dim_customers.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"), money(F.sum("lifetime_value")).alias("total_ltv")
    ).select("*", ratio(F.col("total_ltv"), F.col("customers")).alias("avg_ltv"))


def ltv_by_segment(dim_customers: DataFrame) -> DataFrame:
    """Customers, active customers and lifetime value per channel, country and size."""
    return dim_customers.groupBy("acquisition_channel", "country", "company_size").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("is_currently_active"), 1)).alias("active_customers"),
        money(F.sum("lifetime_value")).alias("total_ltv"))


def cohort_ltv(dim_customers: DataFrame) -> DataFrame:
    """Lifetime value and still-active customers per signup cohort."""
    return dim_customers.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("is_currently_active"), 1)).alias("active_customers"),
        money(F.sum("lifetime_value")).alias("total_ltv")
    ).select("*", ratio(F.col("total_ltv"), F.col("customers")).alias("avg_ltv"))


def payment_success_by_country(fct_payments: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Payment success per customer country; the dimension key is unique, so no fan-out.

    Payments are summed per customer before they meet the dimension, so a customer
    with a large share of all payments is one row in the join.
    """
    succeeded = F.col("is_successful_payment") == 1
    paid = fct_payments.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("is_successful_payment").alias("succeeded"),
        F.sum(F.when(succeeded, F.col("amount"))).alias("amount"))
    out = sliced_measures(paid, dim_customers, "customer_id", ["country"], {
        "payments": F.sum("payments"),
        "succeeded_payments": F.sum("succeeded").cast("bigint"),
        "succeeded_amount": F.coalesce(money(F.sum("amount")), zero_money()),
    })
    return out.select("country", "payments", "succeeded_payments",
                      ratio(F.col("succeeded_payments"), F.col("payments")).alias("success_rate"),
                      "succeeded_amount")


def top_customers_by_ltv(dim_customers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest lifetime value, ties by smaller id.

    ``orderBy().limit()`` runs as a per-partition top-n merged once, so only
    ``n`` rows per partition ever move.
    """
    top = dim_customers.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "lifetime_value",
                      "country", "acquisition_channel", "total_subscriptions")


# Fractions of customers, largest lifetime value first, whose share is reported.
CONCENTRATION_FRACTIONS = (0.01, 0.1, 0.5)


def revenue_concentration(dim_customers: DataFrame, fractions=CONCENTRATION_FRACTIONS) -> DataFrame:
    """Share of all lifetime value held by the top 1%, 10% and 50% of customers."""
    spark = dim_customers.sparkSession
    # The values are materialized once (in the shared checkpoint folder) and feed
    # both the totals and the ranking, instead of building the dimension twice.
    ensure_checkpoint_dir(spark)
    values = dim_customers.select("lifetime_value").checkpoint(eager=True)
    totals = values.agg(F.count(F.lit(1)).alias("n"), F.sum("lifetime_value").alias("total")).first()
    n, total = totals["n"], totals["total"]
    targets = spark.createDataFrame(
        [(float(f), int(math.ceil(decimal.Decimal(str(f)) * n))) for f in fractions],
        "fraction double, top_customers bigint")
    ranked = rank_descending(values, "lifetime_value")
    picked = targets.join(ranked.select("position", "running_total"),
                          F.col("position") == F.col("top_customers"), "left")
    top_ltv = F.coalesce(money("running_total"), zero_money())
    total_col = F.lit(total).cast("decimal(38,2)")
    return picked.select("fraction", "top_customers", top_ltv.alias("top_ltv"),
                         ratio(top_ltv, total_col).alias("share"))


# Percentiles of lifetime value reported, and the rank accuracy of the sketch (1 / 10000).
LTV_PERCENTILES = (0.5, 0.9, 0.99)
LTV_PERCENTILE_ACCURACY = 10_000


def ltv_percentiles_approx(dim_customers: DataFrame, percentiles=LTV_PERCENTILES) -> DataFrame:
    """Approximate percentiles of lifetime value; each value is one held by a customer.

    ``percentile_approx`` merges per-partition sketches, so no sort of all
    customers is needed; its rank error is 1 / accuracy of the row count.
    """
    q = F.percentile_approx("lifetime_value", list(percentiles), LTV_PERCENTILE_ACCURACY)
    values = dim_customers.agg(q.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"),
                         F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.percentile").alias("percentile"), money("p.value").alias("value"))


def signup_trend(customers: DataFrame) -> DataFrame:
    """Signups per month, each month's share of all signups and the running total."""
    monthly = customers.groupBy(month_start("signup_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("signups"))
    running = Window.orderBy("cohort_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "cohort_month", "signups", ratio(F.col("signups"), F.sum("signups").over(Window.partitionBy()))
        .alias("share"), F.sum("signups").over(running).cast("bigint").alias("cumulative_signups"))


def customer_snapshot_as_of(customers: DataFrame, subs: DataFrame, periods: DataFrame,
                            raw_payments: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """The customer dimension as it stood on ``as_of``.

    Payments are re-deduplicated over the versions known on that day, so a
    refund recorded later does not reach back in time.
    """
    d = F.lit(as_of).cast("date")
    known_payments = staging.stg_payments(raw_payments.filter(F.col("payment_date") <= d))
    started = subs.filter(F.col("start_date") <= d)
    per_sub = started.select("subscription_id", "customer_id").join(
        marts.lifetime_value_by_subscription(known_payments), "subscription_id", "left")
    per_customer = per_sub.groupBy("customer_id").agg(
        F.count_distinct("subscription_id").alias("total_subscriptions"),
        F.sum("sub_ltv").alias("lifetime_value"))
    in_force = (periods.filter((F.col("start_date") <= d) & (d < F.col("valid_date")))
                .select("customer_id").distinct().withColumn("_active", F.lit(True)))
    base = customers.filter(F.col("signup_date") <= d).select("customer_id")
    out = base.join(per_customer, "customer_id", "left").join(in_force, "customer_id", "left")
    return out.select(
        "customer_id", F.coalesce("total_subscriptions", F.lit(0)).cast("bigint").alias("total_subscriptions"),
        F.coalesce(money("lifetime_value"), zero_money()).alias("lifetime_value"),
        F.coalesce("_active", F.lit(False)).alias("is_active_at"))


# ---------------------------------------------------------------- SQL statements

CHURN_BY_TIER_SQL = statement("""
SELECT tier, count(*) AS churn_events, count(DISTINCT customer_id) AS churned_customers,
       sum(previous_mrr)::DECIMAL(38,2) AS churned_mrr
FROM churn_movements_with_tier GROUP BY tier""", "churn_movements_with_tier")

CHURN_EVENTS_SQL = statement("""
SELECT m.event_id, m.event_month, m.customer_id, m.previous_plan_id AS plan_id, m.tier,
       m.previous_mrr AS churned_mrr, c.cohort_month
FROM churn_movements_with_tier m LEFT JOIN int_customer_cohorts c ON m.customer_id = c.customer_id""",
                             "churn_movements_with_tier", "int_customer_cohorts")

LTV_BY_CHANNEL_SQL = statement("""
SELECT acquisition_channel, count(*) AS customers, sum(lifetime_value)::DECIMAL(38,2) AS total_ltv,
       CAST(sum(lifetime_value) AS DOUBLE) / count(*) AS avg_ltv
FROM dim_customers GROUP BY acquisition_channel""", "dim_customers")

LTV_BY_SEGMENT_SQL = statement("""
SELECT acquisition_channel, country, company_size, count(*) AS customers,
       count(CASE WHEN is_currently_active THEN 1 END) AS active_customers,
       sum(lifetime_value)::DECIMAL(38,2) AS total_ltv
FROM dim_customers GROUP BY acquisition_channel, country, company_size""", "dim_customers")

COHORT_LTV_SQL = statement("""
SELECT cohort_month, count(*) AS customers, count(CASE WHEN is_currently_active THEN 1 END) AS active_customers,
       sum(lifetime_value)::DECIMAL(38,2) AS total_ltv, CAST(sum(lifetime_value) AS DOUBLE) / count(*) AS avg_ltv
FROM dim_customers GROUP BY cohort_month""", "dim_customers")

PAYMENT_SUCCESS_BY_COUNTRY_SQL = statement("""
SELECT d.country, count(*) AS payments, sum(f.is_successful_payment) AS succeeded_payments,
       CAST(sum(f.is_successful_payment) AS DOUBLE) / count(*) AS success_rate,
       coalesce(sum(CASE WHEN f.is_successful_payment = 1 THEN f.amount END), 0)::DECIMAL(38,2) AS succeeded_amount
FROM fct_payments f JOIN dim_customers d ON f.customer_id = d.customer_id
GROUP BY d.country""", "fct_payments", "dim_customers")

TOP_CUSTOMERS_BY_LTV_SQL = statement("""
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, lifetime_value, country, acquisition_channel, total_subscriptions
FROM dim_customers ORDER BY lifetime_value DESC, customer_id ASC LIMIT 100""", "dim_customers")

REVENUE_CONCENTRATION_SQL = statement("""
WITH ranked AS (SELECT row_number() OVER (ORDER BY lifetime_value DESC) AS pos, lifetime_value FROM dim_customers),
tot AS (SELECT count(*) AS n, sum(lifetime_value) AS total FROM dim_customers),
f AS (SELECT unnest([0.01, 0.1, 0.5]) AS fraction)
SELECT CAST(f.fraction AS DOUBLE) AS fraction, CAST(ceil(f.fraction * tot.n) AS BIGINT) AS top_customers,
       coalesce((SELECT sum(lifetime_value) FROM ranked WHERE pos <= ceil(f.fraction * tot.n)), 0)::DECIMAL(38,2)
           AS top_ltv,
       CASE WHEN tot.total = 0 THEN NULL
            ELSE CAST((SELECT sum(lifetime_value) FROM ranked WHERE pos <= ceil(f.fraction * tot.n)) AS DOUBLE)
                 / CAST(tot.total AS DOUBLE) END AS share
FROM f, tot""", "dim_customers")

SIGNUP_TREND_SQL = statement("""
SELECT cohort_month, signups, CAST(signups AS DOUBLE) / sum(signups) OVER () AS share,
       CAST(sum(signups) OVER (ORDER BY cohort_month) AS BIGINT) AS cumulative_signups
FROM (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS signups
      FROM stg_customers GROUP BY 1) m""", "stg_customers")

CUSTOMER_SNAPSHOT_AS_OF_SQL = statement(f"""
WITH known AS (
  SELECT payment_id, subscription_id, amount, status FROM (
    SELECT *, row_number() OVER (
        PARTITION BY payment_id
        ORDER BY payment_date DESC NULLS LAST, subscription_id ASC NULLS LAST, amount ASC NULLS LAST,
                 currency ASC NULLS LAST, status ASC NULLS LAST) AS rn
    FROM (SELECT payment_id, subscription_id, amount, upper(trim(currency, (' ' || chr(160)))) AS currency,
                 lower(trim(status, (' ' || chr(160)))) AS status, payment_date
          FROM payments WHERE payment_date <= DATE '{SNAPSHOT_DATE}') c) r
  WHERE rn = 1 AND status = 'succeeded'),
subs AS (SELECT * FROM stg_subscriptions WHERE start_date <= DATE '{SNAPSHOT_DATE}')
SELECT c.customer_id,
       (SELECT count(DISTINCT s.subscription_id) FROM subs s WHERE s.customer_id = c.customer_id)
           AS total_subscriptions,
       coalesce((SELECT sum(k.amount) FROM subs s JOIN known k ON k.subscription_id = s.subscription_id
                 WHERE s.customer_id = c.customer_id), 0)::DECIMAL(38,2) AS lifetime_value,
       EXISTS (SELECT 1 FROM int_subscription_periods p WHERE p.customer_id = c.customer_id
               AND p.start_date <= DATE '{SNAPSHOT_DATE}' AND DATE '{SNAPSHOT_DATE}' < p.valid_date) AS is_active_at
FROM stg_customers c WHERE c.signup_date <= DATE '{SNAPSHOT_DATE}'""",
                                        "stg_customers", "stg_subscriptions", "int_subscription_periods")

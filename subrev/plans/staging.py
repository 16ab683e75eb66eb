"""Staging: type, trim and normalize the raw tables; deduplicate payments.

Staging keeps every raw row except in payments, where the payment processor
re-sends ids: there the latest version of each payment id wins. Repeated
subscription or event rows are kept on purpose; later models decide how copies
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.functions import blank_to_null, clean_lower, clean_text, clean_upper
from subrev.operators.dedup import first_per_key
from subrev.plans.sqlkit import PAD, model, model_statement


def stg_customers(customers: DataFrame) -> DataFrame:
    """One row per customer; a missing channel becomes 'unknown' (other values kept
    as they are, padding included); country and company size are trimmed; the
    e-mail address is dropped."""
    return customers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("signup_date").cast("date").alias("signup_date"),
        F.coalesce(F.col("acquisition_channel"), F.lit("unknown")).alias("acquisition_channel"),
        clean_text("country").alias("country"),
        clean_text("company_size").alias("company_size"),
    )


def stg_plans(plans: DataFrame) -> DataFrame:
    """The plan catalog with trimmed names and normalized tier and interval.

    ``monthly_price`` is already per month for annual plans and is never divided.
    """
    return plans.select(
        F.col("plan_id").cast("bigint").alias("plan_id"),
        clean_text("plan_name").alias("plan_name"),
        clean_lower("tier").alias("tier"),
        F.col("monthly_price").cast("decimal(10,2)").alias("monthly_price"),
        clean_lower("billing_interval").alias("billing_interval"),
    )


def stg_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Typed subscription periods with a normalized status; copies are kept."""
    return subscriptions.select(
        F.col("subscription_id").cast("bigint").alias("subscription_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("plan_id").cast("bigint").alias("plan_id"),
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        clean_lower("status").alias("status"),
    )


def stg_subscription_events(events: DataFrame) -> DataFrame:
    """Lifecycle events with a normalized type and blank plan ids as NULL.

    Plan ids stay text. The arrival time is dropped; every raw row is kept.
    """
    return arrived_events(events).drop("loaded_at")


def arrived_events(events: DataFrame) -> DataFrame:
    """The staged events with their time of arrival, which has no time zone."""
    return events.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("subscription_id").cast("bigint").alias("subscription_id"),
        clean_lower("event_type").alias("event_type"),
        F.col("event_date").cast("date").alias("event_date"),
        blank_to_null("previous_plan_id").alias("previous_plan_id"),
        blank_to_null("new_plan_id").alias("new_plan_id"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


# Tie-break of payment versions: latest date first, then the smallest
# subscription, amount, currency and status, NULLs last.
PAYMENT_VERSION_ORDER = (
    ("payment_date", True),
    ("subscription_id", False),
    ("amount", False),
    ("currency", False),
    ("status", False),
)


def clean_payments(payments: DataFrame) -> DataFrame:
    """Typed payment rows with normalized currency and status, before dedup."""
    return payments.select(
        F.col("payment_id").cast("bigint").alias("payment_id"),
        F.col("subscription_id").cast("bigint").alias("subscription_id"),
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        clean_upper("currency").alias("currency"),
        clean_lower("status").alias("status"),
        F.col("payment_date").cast("date").alias("payment_date"),
    )


def latest_payment_versions(cleaned: DataFrame) -> DataFrame:
    """One row per payment id (all NULL ids form one group), latest version winning."""
    return first_per_key(cleaned, ["payment_id"], PAYMENT_VERSION_ORDER)


def stg_payments(payments: DataFrame) -> DataFrame:
    """Cleaned payments, one row per payment id.

    Deduplication runs before any status filter, so a charge that succeeded and
    was refunded later under the same id shows up only as refunded.
    """
    return latest_payment_versions(clean_payments(payments))


# ---------------------------------------------------------------- SQL statements

model("stg_customers", f"""
SELECT customer_id, signup_date,
       coalesce(acquisition_channel, 'unknown') AS acquisition_channel,
       trim(country, {PAD}) AS country,
       trim(company_size, {PAD}) AS company_size
FROM customers""")

model("stg_plans", f"""
SELECT plan_id, trim(plan_name, {PAD}) AS plan_name,
       lower(trim(tier, {PAD})) AS tier,
       CAST(monthly_price AS DECIMAL(10,2)) AS monthly_price,
       lower(trim(billing_interval, {PAD})) AS billing_interval
FROM plans""")

model("stg_subscriptions", f"""
SELECT subscription_id, customer_id, plan_id, start_date, end_date,
       lower(trim(status, {PAD})) AS status
FROM subscriptions""")

model("stg_subscription_events", f"""
SELECT event_id, subscription_id, lower(trim(event_type, {PAD})) AS event_type, event_date,
       nullif(trim(previous_plan_id, {PAD}), '') AS previous_plan_id,
       nullif(trim(new_plan_id, {PAD}), '') AS new_plan_id
FROM subscription_events""")

model("stg_payments", f"""
SELECT payment_id, subscription_id, amount, currency, status, payment_date FROM (
  SELECT *, row_number() OVER (
      PARTITION BY payment_id
      ORDER BY payment_date DESC NULLS LAST, subscription_id ASC NULLS LAST,
               amount ASC NULLS LAST, currency ASC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM (SELECT payment_id, subscription_id, CAST(amount AS DECIMAL(10,2)) AS amount,
               upper(trim(currency, {PAD})) AS currency,
               lower(trim(status, {PAD})) AS status, payment_date
        FROM payments) cleaned
) ranked WHERE rn = 1""")

STG_CUSTOMERS_SQL = model_statement("stg_customers")
STG_PLANS_SQL = model_statement("stg_plans")
STG_SUBSCRIPTIONS_SQL = model_statement("stg_subscriptions")
STG_SUBSCRIPTION_EVENTS_SQL = model_statement("stg_subscription_events")
STG_PAYMENTS_SQL = model_statement("stg_payments")

"""Intermediate models: priced periods, customer cohorts and classified MRR movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subrev.functions import FAR_FUTURE, month_start
from subrev.operators.dedup import first_values_per_key
from subrev.operators.lookup import lookup_join
from subrev.plans import staging
from subrev.plans.sqlkit import model, model_statement

# The statements below read the staging models registered by this module.
READS_FROM = staging.__name__

# How each cleaned lifecycle event type moves MRR; anything else is 'other'.
MOVEMENT_OF_EVENT = {
    "created": "new",
    "reactivated": "reactivation",
    "upgraded": "expansion",
    "downgraded": "contraction",
    "canceled": "churn",
}


def int_subscription_periods(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Each staged period on a known plan, priced with the plan's tier and monthly price.

    Open periods get the far-future validity date, so every period reads as the
    half-open interval [start_date, valid_date). Periods on unknown plans drop out.
    """
    priced = lookup_join(subs, plans.select("plan_id", "tier", F.col("monthly_price").alias("mrr")),
                         "plan_id", "inner")
    return priced.select(
        "subscription_id", "customer_id", "plan_id", "tier", "mrr", "start_date", "end_date",
        F.coalesce(F.col("end_date"), F.lit(FAR_FUTURE)).alias("valid_date"),
        "status",
    )


def int_customer_cohorts(customers: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Signup cohort month plus tier and price of the first subscription on a known plan.

    "First" is the earliest start date (NULL dates last), then the smaller
    subscription id. Customers without such a subscription keep NULLs.
    """
    on_known_plan = lookup_join(
        subs.select("customer_id", "subscription_id", "start_date", "plan_id"),
        plans.select("plan_id", F.col("tier").alias("initial_tier"),
                     F.col("monthly_price").alias("initial_mrr")),
        "plan_id", "inner").drop("plan_id")
    first = first_values_per_key(on_known_plan, "customer_id", [("start_date", False), ("subscription_id", False)],
                                 ["initial_tier", "initial_mrr"])
    return customers.join(first, "customer_id", "left").select(
        "customer_id", "signup_date", month_start("signup_date").alias("cohort_month"),
        "acquisition_channel", "country", "company_size", "initial_tier", "initial_mrr")


def movement_type(event_type: Column) -> Column:
    """Classify by event name alone, never by the sign of the MRR change."""
    expr = None
    for event, movement in MOVEMENT_OF_EVENT.items():
        expr = (F.when(event_type == event, movement) if expr is None
                else expr.when(event_type == event, movement))
    return expr.otherwise("other")


def plan_prices_by_text(plans: DataFrame, key: str, price: str, tier: str | None = None) -> DataFrame:
    """Plans keyed by their id written in decimal, to match the text plan ids of events."""
    cols = [F.col("plan_id").cast("string").alias(key), F.col("monthly_price").alias(price)]
    if tier:
        cols.append(F.col("tier").alias(tier))
    return plans.select(*cols)


def price_movements(events_with_customer: DataFrame, plans: DataFrame, *keep: str) -> DataFrame:
    """Price the previous and new plan of each event and classify the movement.

    Input rows carry the staged event columns plus ``customer_id``; further columns
    are kept if named. Unknown or missing plans are priced 0.
    """
    priced = lookup_join(events_with_customer, plan_prices_by_text(plans, "_prev_key", "_prev_price"),
                         F.col("previous_plan_id") == F.col("_prev_key"), "left")
    priced = lookup_join(priced, plan_prices_by_text(plans, "_new_key", "_new_price"),
                         F.col("new_plan_id") == F.col("_new_key"), "left")
    previous_mrr = F.coalesce(F.col("_prev_price"), F.lit(0).cast("decimal(10,2)"))
    new_mrr = F.coalesce(F.col("_new_price"), F.lit(0).cast("decimal(10,2)"))
    return priced.select(
        "event_id", "subscription_id", "customer_id", "event_date",
        month_start("event_date").alias("event_month"),
        "event_type", "previous_plan_id", "new_plan_id",
        previous_mrr.alias("previous_mrr"),
        new_mrr.alias("new_mrr"),
        (new_mrr - previous_mrr).alias("mrr_change"),
        movement_type(F.col("event_type")).alias("movement_type"),
        *keep,
    )


def int_mrr_movements(events: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Every event matched to its subscription's customer, priced and classified.

    Events whose subscription does not exist drop out silently; an event whose
    subscription row appears k times yields k rows; event copies are kept.
    """
    owners = subs.select("subscription_id", "customer_id")
    return price_movements(events.join(owners, "subscription_id", "inner"), plans)


# ---------------------------------------------------------------- SQL statements

model("int_subscription_periods", """
SELECT s.subscription_id, s.customer_id, s.plan_id, p.tier, p.monthly_price AS mrr,
       s.start_date, s.end_date, coalesce(s.end_date, DATE '2099-12-31') AS valid_date, s.status
FROM stg_subscriptions s JOIN stg_plans p ON s.plan_id = p.plan_id""",
      "stg_subscriptions", "stg_plans")

model("int_customer_cohorts", """
SELECT c.customer_id, c.signup_date, CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
       c.acquisition_channel, c.country, c.company_size, f.initial_tier, f.initial_mrr
FROM stg_customers c
LEFT JOIN (
  SELECT customer_id, tier AS initial_tier, monthly_price AS initial_mrr FROM (
    SELECT s.customer_id, p.tier, p.monthly_price,
           row_number() OVER (PARTITION BY s.customer_id
                              ORDER BY s.start_date ASC NULLS LAST, s.subscription_id ASC) AS rn
    FROM stg_subscriptions s JOIN stg_plans p ON s.plan_id = p.plan_id) r
  WHERE rn = 1) f ON c.customer_id = f.customer_id""",
      "stg_customers", "stg_subscriptions", "stg_plans")

model("int_mrr_movements", """
SELECT e.event_id, e.subscription_id, s.customer_id, e.event_date,
       CAST(date_trunc('month', e.event_date) AS DATE) AS event_month,
       e.event_type, e.previous_plan_id, e.new_plan_id,
       coalesce(pp.monthly_price, 0)::DECIMAL(10,2) AS previous_mrr,
       coalesce(np.monthly_price, 0)::DECIMAL(10,2) AS new_mrr,
       (coalesce(np.monthly_price, 0) - coalesce(pp.monthly_price, 0))::DECIMAL(11,2) AS mrr_change,
       CASE e.event_type WHEN 'created' THEN 'new' WHEN 'reactivated' THEN 'reactivation'
            WHEN 'upgraded' THEN 'expansion' WHEN 'downgraded' THEN 'contraction'
            WHEN 'canceled' THEN 'churn' ELSE 'other' END AS movement_type
FROM stg_subscription_events e
JOIN stg_subscriptions s ON e.subscription_id = s.subscription_id
LEFT JOIN stg_plans pp ON e.previous_plan_id = CAST(pp.plan_id AS VARCHAR)
LEFT JOIN stg_plans np ON e.new_plan_id = CAST(np.plan_id AS VARCHAR)""",
      "stg_subscription_events", "stg_subscriptions", "stg_plans")

INT_SUBSCRIPTION_PERIODS_SQL = model_statement("int_subscription_periods")
INT_CUSTOMER_COHORTS_SQL = model_statement("int_customer_cohorts")
INT_MRR_MOVEMENTS_SQL = model_statement("int_mrr_movements")

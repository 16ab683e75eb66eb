"""Lifecycle-event reports: arrival lateness, orphans, win-backs and tier transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.functions import month_start
from subrev.functions.numeric import money, ratio, zero_money
from subrev.operators.lookup import lookup_join
from subrev.operators.windows import days_with_match
from subrev.plans import intermediate, marts
from subrev.plans.sqlkit import statement

# The statements below read the mart models registered by this module.
READS_FROM = marts.__name__


def late_event_audit(raw_events: DataFrame) -> DataFrame:
    """Per event month: events, those loaded after their date, the worst lag in days and
    late events that landed in a later month. Reads raw rows, since staging drops
    the arrival time."""
    load_date = F.to_date("loaded_at")
    lag = F.datediff(load_date, F.col("event_date"))
    late = load_date > F.col("event_date")
    crossed = late & (month_start(load_date) > month_start("event_date"))
    return raw_events.groupBy(month_start("event_date").alias("event_month")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(late, 1)).alias("late_events"),
        F.max(F.greatest(lag, F.lit(0))).cast("int").alias("max_lag_days"),
        F.count(F.when(crossed, 1)).alias("crossed_month"))


def net_contribution(movements: DataFrame) -> F.Column:
    """What one movement adds to the bridge's net change."""
    m = F.col("movement_type")
    return (F.when(m.isin("new", "reactivation"), F.col("new_mrr"))
            .when(m.isin("expansion", "contraction"), F.col("mrr_change"))
            .when(m == "churn", -F.col("previous_mrr"))
            .otherwise(F.lit(0)))


def orphan_event_audit(events: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Events whose subscription does not exist, per month, with the net MRR they
    would have carried had they been matched."""
    orphans = events.join(subs.select("subscription_id"), "subscription_id", "left_anti")
    priced = intermediate.price_movements(orphans.withColumn("customer_id", F.lit(None).cast("bigint")), plans)
    return priced.groupBy("event_month").agg(
        F.count(F.lit(1)).alias("orphan_events"),
        F.coalesce(money(F.sum(net_contribution(priced))), zero_money()).alias("orphan_net_mrr"))


# Days after a cancellation within which a reactivation counts as a win-back.
WIN_BACK_DAYS = 90


def reactivation_rate(movements: DataFrame, window_days: int = WIN_BACK_DAYS) -> DataFrame:
    """Share of each month's cancellations followed by the same customer reactivating
    within ``window_days``."""
    distinct = movements.distinct()
    churn = distinct.filter(F.col("movement_type") == "churn")
    back = distinct.filter(F.col("movement_type") == "reactivation")
    flags = days_with_match(churn, ["customer_id"], "event_date", back, "event_date", 1, window_days, "won_back")
    joined = churn.join(flags, ["customer_id", "event_date"])
    out = joined.groupBy("event_month").agg(F.count(F.lit(1)).alias("churn_events"),
                                            F.count(F.when(F.col("won_back"), 1)).alias("won_back"))
    return out.select("event_month", "churn_events", "won_back",
                      ratio("won_back", "churn_events").alias("win_back_rate"))


def with_tiers(movements: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``from_tier`` and ``to_tier``: 'none' without a plan id, 'unknown' when the id
    matches no plan, else the plan's cleaned tier."""
    def side(df, id_col, out):
        tiers = plans.select(F.col("plan_id").cast("string").alias("_k"), F.col("tier").alias("_t"))
        j = lookup_join(df, tiers, F.col(id_col) == F.col("_k"), "left")
        tier = (F.when(F.col(id_col).isNull(), "none").when(F.col("_t").isNull(), "unknown")
                .otherwise(F.col("_t")))
        return j.withColumn(out, tier).drop("_k", "_t")
    return side(side(movements, "previous_plan_id", "from_tier"), "new_plan_id", "to_tier")


def tier_transition_matrix(movements: DataFrame, plans: DataFrame) -> DataFrame:
    """Movements, distinct customers and net MRR per movement type and tier pair."""
    classified = with_tiers(movements.filter(F.col("movement_type") != "other"), plans)
    return classified.groupBy("movement_type", "from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("movements"), F.count_distinct("customer_id").alias("customers"),
        money(F.sum("mrr_change")).alias("net_mrr"))


# ---------------------------------------------------------------- SQL statements

LATE_EVENT_AUDIT_SQL = statement("""
SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, count(*) AS events,
       count(CASE WHEN CAST(loaded_at AS DATE) > event_date THEN 1 END) AS late_events,
       CAST(max(greatest(CAST(loaded_at AS DATE) - event_date, 0)) AS INTEGER) AS max_lag_days,
       count(CASE WHEN CAST(loaded_at AS DATE) > event_date
                   AND date_trunc('month', CAST(loaded_at AS DATE)) > date_trunc('month', event_date) THEN 1 END)
           AS crossed_month
FROM subscription_events GROUP BY 1""")

ORPHAN_EVENT_AUDIT_SQL = statement("""
SELECT CAST(date_trunc('month', e.event_date) AS DATE) AS event_month, count(*) AS orphan_events,
       coalesce(sum(CASE WHEN e.event_type IN ('created', 'reactivated') THEN coalesce(np.monthly_price, 0)
                         WHEN e.event_type IN ('upgraded', 'downgraded')
                              THEN coalesce(np.monthly_price, 0) - coalesce(pp.monthly_price, 0)
                         WHEN e.event_type = 'canceled' THEN -coalesce(pp.monthly_price, 0)
                         ELSE 0 END), 0)::DECIMAL(38,2) AS orphan_net_mrr
FROM stg_subscription_events e
LEFT JOIN stg_plans pp ON e.previous_plan_id = CAST(pp.plan_id AS VARCHAR)
LEFT JOIN stg_plans np ON e.new_plan_id = CAST(np.plan_id AS VARCHAR)
WHERE e.subscription_id NOT IN (SELECT subscription_id FROM stg_subscriptions)
GROUP BY 1""", "stg_subscription_events", "stg_plans", "stg_subscriptions")

REACTIVATION_RATE_SQL = statement("""
WITH d AS (SELECT DISTINCT * FROM int_mrr_movements),
c AS (SELECT c.*, EXISTS (SELECT 1 FROM d r WHERE r.movement_type = 'reactivation'
                          AND r.customer_id = c.customer_id
                          AND r.event_date BETWEEN c.event_date + 1 AND c.event_date + 90) AS back
      FROM d c WHERE c.movement_type = 'churn')
SELECT event_month, count(*) AS churn_events, count(CASE WHEN back THEN 1 END) AS won_back,
       CAST(count(CASE WHEN back THEN 1 END) AS DOUBLE) / count(*) AS win_back_rate
FROM c GROUP BY event_month""", "int_mrr_movements")

TIER_TRANSITION_MATRIX_SQL = statement("""
SELECT m.movement_type,
       CASE WHEN m.previous_plan_id IS NULL THEN 'none' WHEN pp.tier IS NULL THEN 'unknown' ELSE pp.tier END
           AS from_tier,
       CASE WHEN m.new_plan_id IS NULL THEN 'none' WHEN np.tier IS NULL THEN 'unknown' ELSE np.tier END AS to_tier,
       count(*) AS movements, count(DISTINCT m.customer_id) AS customers,
       sum(m.mrr_change)::DECIMAL(38,2) AS net_mrr
FROM int_mrr_movements m
LEFT JOIN stg_plans pp ON m.previous_plan_id = CAST(pp.plan_id AS VARCHAR)
LEFT JOIN stg_plans np ON m.new_plan_id = CAST(np.plan_id AS VARCHAR)
WHERE m.movement_type <> 'other'
GROUP BY 1, 2, 3""", "int_mrr_movements", "stg_plans")

"""Monthly MRR as it was known when the books closed, next to what is known now.

Events can arrive after the close of their month. Each then counts in the first close
that knows it, so a figure that was restated can be told from one that was wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import month_start
from subrev.functions.numeric import money, zero_money
from subrev.plans import intermediate, marts
from subrev.plans.event_reports import net_contribution
from subrev.plans.sqlkit import PAD, statement

READS_FROM = marts.__name__

# A month's books stay open for this many days of the next month.
OPEN_DAYS = 5


def month_close_restatements(arrived: DataFrame, subs: DataFrame, plans: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """Net change and balance per event month, at its close and now, and how far the balance was restated.

    ``arrived`` holds the staged events with ``loaded_at``; they become movements as in the
    monthly bridge. Movements are summed per event month and month of the first close that
    knows them. Both time axes are read from that small table, so no event meets more than
    one month. An event without a time of arrival is in no close.
    """
    first_close = month_start((F.col("loaded_at") - F.make_dt_interval(F.lit(open_days))).cast("date"))
    owned = arrived.join(subs.select("subscription_id", "customer_id"), "subscription_id")
    moved = intermediate.price_movements(owned.withColumn("first_close", first_close), plans, "first_close")
    net = moved.groupBy("event_month", "first_close").agg(F.sum(net_contribution(moved)).alias("net"))

    months = net.groupBy("event_month").agg(
        F.sum("net").alias("now"), F.sum(F.when(F.col("first_close") <= F.col("event_month"), F.col("net"))).alias("at_close"))
    entered = net.where("first_close is not null").groupBy(F.greatest("event_month", "first_close").alias("event_month")).agg(
        F.sum("net").alias("entered"), F.lit(1).alias("closed"))
    # One row per month from here on, so the running sums need no partition.
    so_far = Window.orderBy("event_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = months.withColumn("has_events", F.lit(True)).join(entered, "event_month", "full").select(
        "event_month", "has_events",
        F.coalesce(money("at_close"), zero_money()).alias("net_change_at_close"), money("now").alias("net_change_now"),
        F.coalesce(money(F.sum("entered").over(so_far)), zero_money()).alias("ending_mrr_at_close"),
        money(F.sum("now").over(so_far)).alias("ending_mrr_now"))
    return balances.where("has_events").drop("has_events").withColumn(
        "restatement", money(F.col("ending_mrr_now") - F.col("ending_mrr_at_close")))


# Every close adds up all movements that it knows.
MONTH_CLOSE_RESTATEMENTS_SQL = statement(f"""
WITH priced AS (
  SELECT CAST(date_trunc('month', r.event_date) AS DATE) AS event_month, r.loaded_at,
         CASE WHEN lower(trim(r.event_type, {PAD})) IN ('created', 'reactivated', 'upgraded', 'downgraded')
              THEN coalesce(n.monthly_price, 0) ELSE 0 END
       - CASE WHEN lower(trim(r.event_type, {PAD})) IN ('canceled', 'upgraded', 'downgraded')
              THEN coalesce(o.monthly_price, 0) ELSE 0 END AS net
  FROM subscription_events r JOIN stg_subscriptions s ON s.subscription_id = r.subscription_id
  LEFT JOIN stg_plans o ON CAST(o.plan_id AS VARCHAR) = trim(r.previous_plan_id, {PAD})
  LEFT JOIN stg_plans n ON CAST(n.plan_id AS VARCHAR) = trim(r.new_plan_id, {PAD})),
months AS (SELECT DISTINCT event_month, event_month + INTERVAL 1 MONTH + INTERVAL {OPEN_DAYS} DAY AS closes FROM priced),
sums AS (
  SELECT m.event_month,
         coalesce(sum(net) FILTER (p.event_month = m.event_month AND loaded_at < closes), 0)::DECIMAL(38,2) AS net_change_at_close,
         coalesce(sum(net) FILTER (p.event_month = m.event_month), 0)::DECIMAL(38,2) AS net_change_now,
         coalesce(sum(net) FILTER (loaded_at < closes), 0)::DECIMAL(38,2) AS ending_mrr_at_close,
         coalesce(sum(net), 0)::DECIMAL(38,2) AS ending_mrr_now
  FROM months m JOIN priced p ON p.event_month <= m.event_month GROUP BY 1)
SELECT *, (ending_mrr_now - ending_mrr_at_close)::DECIMAL(38,2) AS restatement FROM sums""", "stg_subscriptions", "stg_plans")

"""Find the subscription that an orphaned lifecycle event belongs to, and repair the event.

An orphan names a subscription that does not exist. The period it opened or closed shows
the event's date and plan and is named by no other event of that purpose. Where exactly one
orphan and one period have the same date and plan, they belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.operators.dedup import first_per_key
from subrev.plans import staging
from subrev.plans.sqlkit import PAD, statement

READS_FROM = staging.__name__

OPENING = ("created", "reactivated", "upgraded", "downgraded")
CLOSING = ("canceled",)


def orphan_event_repair(arrived: DataFrame, subs: DataFrame) -> DataFrame:
    """``event_id``, the number of ``candidates``, the ``result`` and ``repaired_subscription_id`` for every orphan.

    ``arrived`` holds the staged events with ``loaded_at``; of an event delivered several
    times the latest delivery counts. The result is 'unmatched' without a candidate,
    'matched' if orphan and period have only each other, else 'ambiguous'. Orphans and
    periods are counted per purpose, date and plan before they meet, so many of either on
    one day never form pairs. Events and periods without a date or plan match nothing.
    """
    latest = first_per_key(arrived, ["event_id"], [("loaded_at", True)])
    kind = F.col("event_type")
    purpose = F.when(kind.isin(*OPENING), "opening").when(kind.isin(*CLOSING), "closing")
    events = latest.withColumn("purpose", purpose).where("purpose is not null").select(
        "event_id", "subscription_id", "purpose", F.col("event_date").alias("day"),
        F.when(F.col("purpose") == "opening", F.col("new_plan_id")).otherwise(F.col("previous_plan_id")).alias("plan"))
    orphans = events.join(subs.select("subscription_id").distinct(), "subscription_id", "left_anti")

    sides = F.array(
        F.struct(F.lit("opening").alias("purpose"), F.col("start_date").alias("day")),
        F.struct(F.when(F.col("status") == "canceled", "closing").alias("purpose"), F.col("end_date").alias("day")))
    periods = subs.distinct().select("subscription_id", F.col("plan_id").cast("string").alias("plan"), F.explode(sides).alias("s")).select(
        "subscription_id", "plan", "s.*").where("purpose is not null and day is not null")
    free = periods.join(events.select("subscription_id", "purpose").distinct(), ["subscription_id", "purpose"], "left_anti")

    place = ["purpose", "day", "plan"]
    found = free.groupBy(place).agg(F.count("*").alias("candidates"), F.min("subscription_id").alias("subscription_id"))
    alike = orphans.groupBy(place).agg(F.count("*").alias("orphans"))
    both = found.join(alike, place)
    alone = (F.col("candidates") == 1) & (F.col("orphans") == 1)
    return orphans.drop("subscription_id").join(both, place, "left").select(
        "event_id", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates").isNull(), "unmatched").when(alone, "matched").otherwise("ambiguous").alias("result"),
        F.when(alone, F.col("subscription_id")).alias("repaired_subscription_id"))


def repaired_events(raw_events: DataFrame, repairs: DataFrame) -> DataFrame:
    """All raw events, every delivery included, with the matched orphans' subscription ids put right."""
    known = repairs.where("result = 'matched'").select("event_id", "repaired_subscription_id")
    right = F.coalesce("repaired_subscription_id", "subscription_id")
    return raw_events.join(known, "event_id", "left").withColumn("subscription_id", right).select(*raw_events.columns)


# Pairs of orphans and periods, counted from both sides.
ORPHAN_EVENT_REPAIR_SQL = statement(f"""
WITH latest AS (
  SELECT event_id, subscription_id, event_date, lower(trim(event_type, {PAD})) AS kind,
         trim(previous_plan_id, {PAD}) AS old_plan, trim(new_plan_id, {PAD}) AS new_plan
  FROM subscription_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1),
e AS (SELECT *, kind = 'canceled' AS closes FROM latest
      WHERE kind IN ('created', 'upgraded', 'downgraded', 'reactivated', 'canceled')),
orphans AS (SELECT * FROM e WHERE subscription_id NOT IN (SELECT subscription_id FROM stg_subscriptions)),
p AS (SELECT DISTINCT * FROM stg_subscriptions),
pairs AS (
  SELECT o.event_id, o.closes, p.subscription_id, p.start_date, p.end_date, p.status, p.plan_id FROM orphans o JOIN p
  ON CASE WHEN o.closes THEN p.status = 'canceled' AND p.end_date = o.event_date AND CAST(p.plan_id AS VARCHAR) = o.old_plan
          ELSE p.start_date = o.event_date AND CAST(p.plan_id AS VARCHAR) = o.new_plan END
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.subscription_id = p.subscription_id AND e.closes = o.closes)),
counted AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS periods,
                   count(*) OVER (PARTITION BY closes, subscription_id, start_date, end_date, status, plan_id) AS rivals FROM pairs)
SELECT o.event_id, count(c.event_id) AS candidates,
       CASE WHEN count(c.event_id) = 0 THEN 'unmatched'
            WHEN max(c.periods) = 1 AND max(c.rivals) = 1 THEN 'matched' ELSE 'ambiguous' END AS result,
       CASE WHEN max(c.periods) = 1 AND max(c.rivals) = 1 THEN min(c.subscription_id) END AS repaired_subscription_id
FROM orphans o LEFT JOIN counted c USING (event_id) GROUP BY 1""", "stg_subscriptions")

"""Unbroken spells of service per customer, merged from overlapping and adjoining plan periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.plans import staging
from subrev.plans.params import AS_OF
from subrev.plans.sqlkit import statement

READS_FROM = staging.__name__

# End of a period that is still open, while periods are merged.
STILL_OPEN = dt.date(9999, 12, 31)


def customer_service_spells(subs: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per customer and spell: its first day, the first day no longer covered
    (NULL while open), the subscriptions in it, the days of tenure up to ``as_of`` and the
    days without service before it (NULL for the first spell).

    A period covers its days from the start up to, not including, the end. A period that
    starts by the latest end so far goes on with the spell, also when a long period holds
    several shorter ones. Periods without a start or without a day are left out.
    Periods are reduced to one row per customer and starting day before they are put in
    order, so a customer with very many periods stays small.
    """
    until = F.coalesce("end_date", F.lit(STILL_OPEN))
    periods = subs.where(F.col("start_date").isNotNull() & (until > F.col("start_date"))).select(
        "customer_id", "subscription_id", "start_date", until.alias("until"))
    in_order = Window.partitionBy("customer_id").orderBy("start_date")
    covered = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = periods.groupBy("customer_id", "start_date").agg(F.max("until").alias("until")).select(
        "customer_id", "start_date", F.when(covered.isNull() | (F.col("start_date") > covered), F.col("start_date")).alias("opens"))
    placed = starts.select("customer_id", "start_date", F.max("opens").over(in_order).alias("spell_start"))
    spells = periods.join(placed, ["customer_id", "start_date"]).groupBy("customer_id", "spell_start").agg(
        F.max("until").alias("until"), F.count_distinct("subscription_id").alias("periods"))
    before = F.lag("until").over(Window.partitionBy("customer_id").orderBy("spell_start"))
    counted_to = F.least("until", F.date_add(F.lit(as_of), 1))
    return spells.select(
        "customer_id", "spell_start", F.nullif("until", F.lit(STILL_OPEN)).alias("spell_end"), "periods",
        F.greatest(F.datediff(counted_to, "spell_start"), F.lit(0)).alias("tenure_days"),
        F.datediff("spell_start", before).alias("gap_days"))


# A day belongs to a spell's beginning if no period of the customer covers it or the day before.
CUSTOMER_SERVICE_SPELLS_SQL = statement(f"""
WITH p AS (SELECT DISTINCT customer_id, subscription_id, start_date, end_date FROM stg_subscriptions
           WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date > start_date)),
firsts AS (SELECT DISTINCT customer_id, start_date AS spell_start FROM p
           WHERE NOT EXISTS (SELECT 1 FROM p o WHERE o.customer_id = p.customer_id AND o.start_date < p.start_date
                             AND (o.end_date IS NULL OR o.end_date >= p.start_date))),
spells AS (SELECT f.customer_id, f.spell_start,
                  CASE WHEN count(*) = count(p.end_date) THEN max(p.end_date) END AS spell_end,
                  count(DISTINCT p.subscription_id) AS periods
           FROM firsts f JOIN p ON p.customer_id = f.customer_id AND p.start_date >= f.spell_start
                AND NOT EXISTS (SELECT 1 FROM firsts n WHERE n.customer_id = f.customer_id
                                AND n.spell_start > f.spell_start AND n.spell_start <= p.start_date)
           GROUP BY 1, 2)
SELECT customer_id, spell_start, spell_end, periods,
       greatest(0, least(coalesce(spell_end, DATE '9999-12-31'), DATE '{AS_OF}' + 1) - spell_start)::INT AS tenure_days,
       (spell_start - lag(spell_end) OVER (PARTITION BY customer_id ORDER BY spell_start))::INT AS gap_days
FROM spells""", "stg_subscriptions")

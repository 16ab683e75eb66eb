"""Reports derived from the monthly MRR bridge (one row per event month).

The bridge is small (one row per month), so the unpartitioned windows here run
on a handful of rows after all movement rows have been aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import month_start, quarter_start, year_start
from subrev.functions.numeric import money, ratio, zero_money
from subrev.plans import marts
from subrev.plans.marts import BRIDGE_COLUMNS
from subrev.plans.sqlkit import statement

# The statements below read the mart models registered by this module.
READS_FROM = marts.__name__


def _opening(bridge: DataFrame):
    w = Window.orderBy("event_month")
    return F.coalesce(F.lag("ending_mrr").over(w), zero_money())


def mrr_growth(bridge: DataFrame) -> DataFrame:
    """Opening (previous bridge row's ending) and ending MRR with the growth rate."""
    opening = _opening(bridge)
    out = bridge.select("event_month", money(opening).alias("opening_mrr"), "ending_mrr")
    return out.select("*", ratio(F.col("ending_mrr") - F.col("opening_mrr"), F.col("opening_mrr"))
                      .alias("growth_rate"))


def mrr_waterfall(bridge: DataFrame) -> DataFrame:
    """The five movements in long form; contraction and churn are negative."""
    signed = bridge.select(
        "event_month",
        F.col("new_mrr").alias("new"), F.col("expansion_mrr").alias("expansion"),
        F.col("reactivation_mrr").alias("reactivation"),
        money(-F.col("contraction_mrr")).alias("contraction"), money(-F.col("churned_mrr")).alias("churn"))
    return signed.unpivot("event_month", ["new", "expansion", "reactivation", "contraction", "churn"],
                          "component", "amount")


def mrr_period_rollup(bridge: DataFrame, grain: str) -> DataFrame:
    """Movements summed per quarter or year; ending MRR is the period's last balance."""
    period = quarter_start("event_month") if grain == "quarter" else year_start("event_month")
    return bridge.groupBy(period.alias("period")).agg(
        *[money(F.sum(c)).alias(c) for c in BRIDGE_COLUMNS],
        money(F.max_by("ending_mrr", "event_month")).alias("ending_mrr"))


def mrr_retention(bridge: DataFrame) -> DataFrame:
    """MRR churn rate and gross and net retention against each month's opening MRR."""
    opening = _opening(bridge)
    b = bridge.select("*", opening.alias("_opening"))
    lost = F.col("_opening") - F.col("churned_mrr") - F.col("contraction_mrr")
    return b.select(
        "event_month",
        ratio(F.col("churned_mrr"), F.col("_opening")).alias("mrr_churn_rate"),
        ratio(lost, F.col("_opening")).alias("gross_retention"),
        ratio(lost + F.col("expansion_mrr"), F.col("_opening")).alias("net_retention"))


def quick_ratio(bridge: DataFrame) -> DataFrame:
    """MRR gained (new, expansion, reactivation) over MRR lost (churn, contraction)."""
    gained = money(F.col("new_mrr") + F.col("expansion_mrr") + F.col("reactivation_mrr"))
    lost = money(F.col("churned_mrr") + F.col("contraction_mrr"))
    return bridge.select("event_month", gained.alias("gained"), lost.alias("lost"),
                         ratio(gained, lost).alias("quick_ratio"))


def month_spine(events: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Every first-of-month from the earliest to the latest date, inclusive."""
    bounds = events.agg(F.min(month_start(date_col)).alias("lo"), F.max(month_start(date_col)).alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def mrr_bridge_dense(bridge: DataFrame) -> DataFrame:
    """The bridge with every calendar month; empty months carry the previous balance."""
    spine = month_spine(bridge, "event_month").withColumnRenamed("month", "event_month")
    dense = spine.join(bridge, "event_month", "left")
    w = Window.orderBy("event_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.select(
        "event_month", *[F.coalesce(F.col(c), zero_money()).alias(c) for c in BRIDGE_COLUMNS],
        money(F.last("ending_mrr", ignorenulls=True).over(w)).alias("ending_mrr")).orderBy("event_month")


# ---------------------------------------------------------------- SQL statements

_OPENING = "coalesce(lag(ending_mrr) OVER (ORDER BY event_month), 0)"

MRR_GROWTH_SQL = statement(f"""
SELECT event_month, opening_mrr, ending_mrr,
       CASE WHEN opening_mrr = 0 THEN NULL
            ELSE CAST(ending_mrr - opening_mrr AS DOUBLE) / CAST(opening_mrr AS DOUBLE) END AS growth_rate
FROM (SELECT event_month, {_OPENING}::DECIMAL(38,2) AS opening_mrr, ending_mrr FROM fct_mrr_by_month) b""",
                           "fct_mrr_by_month")

MRR_WATERFALL_SQL = statement("""
SELECT event_month, 'new' AS component, new_mrr AS amount FROM fct_mrr_by_month
UNION ALL SELECT event_month, 'expansion', expansion_mrr FROM fct_mrr_by_month
UNION ALL SELECT event_month, 'reactivation', reactivation_mrr FROM fct_mrr_by_month
UNION ALL SELECT event_month, 'contraction', -contraction_mrr FROM fct_mrr_by_month
UNION ALL SELECT event_month, 'churn', -churned_mrr FROM fct_mrr_by_month""", "fct_mrr_by_month")


def _rollup_sql(part: str) -> str:
    return statement(f"""
SELECT CAST(date_trunc('{part}', event_month) AS DATE) AS period,
       sum(new_mrr)::DECIMAL(38,2) AS new_mrr, sum(expansion_mrr)::DECIMAL(38,2) AS expansion_mrr,
       sum(reactivation_mrr)::DECIMAL(38,2) AS reactivation_mrr,
       sum(contraction_mrr)::DECIMAL(38,2) AS contraction_mrr,
       sum(churned_mrr)::DECIMAL(38,2) AS churned_mrr, sum(net_mrr_change)::DECIMAL(38,2) AS net_mrr_change,
       arg_max(ending_mrr, event_month)::DECIMAL(38,2) AS ending_mrr
FROM fct_mrr_by_month GROUP BY 1""", "fct_mrr_by_month")


MRR_QUARTERLY_ROLLUP_SQL = _rollup_sql("quarter")
MRR_YEARLY_ROLLUP_SQL = _rollup_sql("year")

MRR_RETENTION_SQL = statement(f"""
SELECT event_month,
       CASE WHEN o = 0 THEN NULL ELSE CAST(churned_mrr AS DOUBLE) / CAST(o AS DOUBLE) END AS mrr_churn_rate,
       CASE WHEN o = 0 THEN NULL
            ELSE CAST(o - churned_mrr - contraction_mrr AS DOUBLE) / CAST(o AS DOUBLE) END AS gross_retention,
       CASE WHEN o = 0 THEN NULL
            ELSE CAST(o - churned_mrr - contraction_mrr + expansion_mrr AS DOUBLE) / CAST(o AS DOUBLE) END
            AS net_retention
FROM (SELECT *, {_OPENING} AS o FROM fct_mrr_by_month) b""", "fct_mrr_by_month")

QUICK_RATIO_SQL = statement("""
SELECT event_month, (new_mrr + expansion_mrr + reactivation_mrr)::DECIMAL(38,2) AS gained,
       (churned_mrr + contraction_mrr)::DECIMAL(38,2) AS lost,
       CASE WHEN churned_mrr + contraction_mrr = 0 THEN NULL
            ELSE CAST(new_mrr + expansion_mrr + reactivation_mrr AS DOUBLE)
                 / CAST(churned_mrr + contraction_mrr AS DOUBLE) END AS quick_ratio
FROM fct_mrr_by_month""", "fct_mrr_by_month")

MONTH_SPINE_SQL = statement("""
SELECT CAST(g AS DATE) AS month
FROM (SELECT min(date_trunc('month', event_date)) AS lo, max(date_trunc('month', event_date)) AS hi
      FROM subscription_events) r, generate_series(r.lo, r.hi, INTERVAL 1 MONTH) t(g)""")

MRR_BRIDGE_DENSE_SQL = statement("""
WITH spine AS (
  SELECT CAST(g AS DATE) AS event_month
  FROM (SELECT min(event_month) AS lo, max(event_month) AS hi FROM fct_mrr_by_month) r,
       generate_series(r.lo, r.hi, INTERVAL 1 MONTH) t(g))
SELECT s.event_month,
       coalesce(b.new_mrr, 0)::DECIMAL(38,2) AS new_mrr, coalesce(b.expansion_mrr, 0)::DECIMAL(38,2) AS expansion_mrr,
       coalesce(b.reactivation_mrr, 0)::DECIMAL(38,2) AS reactivation_mrr,
       coalesce(b.contraction_mrr, 0)::DECIMAL(38,2) AS contraction_mrr,
       coalesce(b.churned_mrr, 0)::DECIMAL(38,2) AS churned_mrr,
       coalesce(b.net_mrr_change, 0)::DECIMAL(38,2) AS net_mrr_change,
       (SELECT x.ending_mrr FROM fct_mrr_by_month x WHERE x.event_month <= s.event_month
        ORDER BY x.event_month DESC LIMIT 1)::DECIMAL(38,2) AS ending_mrr
FROM spine s LEFT JOIN fct_mrr_by_month b ON b.event_month = s.event_month
ORDER BY s.event_month""", "fct_mrr_by_month")

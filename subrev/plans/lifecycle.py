"""Subscription lifecycle: billing schedules, rebuilt history, exposure-based rates,
survival and projections.

These re-aim the rules a billing simulator would follow (charge dates, plan
transitions, churn hazards) at a user's real tables, so the rules can be
checked against what was actually recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import month_index, month_start
from subrev.functions.numeric import money, ratio, zero_money
from subrev.operators.lookup import fits_broadcast, lookup_join
from subrev.plans import marts
from subrev.plans.event_reports import with_tiers
from subrev.plans.params import AS_OF, LAST_MONTH
from subrev.plans.sqlkit import model, statement
from subrev.session import ensure_checkpoint_dir

# The statements below read the mart models registered by this module.
READS_FROM = marts.__name__


def billing_schedule(periods: DataFrame, plans: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Expected charges of every paid period from its start through its end or ``as_of``.

    Monthly plans bill the price every month, other plans 12 x the price every
    12 months. The day of charge k is the least of the start day and the lengths
    of the months of charges 0..k, so a clamped day never recovers (Jan 31,
    Feb 28, Mar 28). All charges of a period are generated inside one row with
    array functions, so no shuffle is involved.
    """
    d = F.lit(as_of).cast("date")
    priced = lookup_join(periods.filter(F.col("start_date").isNotNull() & (F.col("mrr") > 0)),
                         plans.select("plan_id", "billing_interval"), "plan_id", "left")
    monthly = F.col("billing_interval") == "monthly"
    last = F.when(F.col("end_date").isNull() | (F.col("end_date") > d), d).otherwise(F.col("end_date"))
    step = F.when(monthly, F.lit(1)).otherwise(F.lit(12))
    base = priced.select(
        "subscription_id", "start_date", last.alias("last_day"), step.alias("step"),
        F.when(monthly, F.col("mrr")).otherwise(F.col("mrr") * 12).cast("decimal(12,2)").alias("amount"),
        month_start("start_date").alias("first_month"))
    base = base.filter(F.col("start_date") <= F.col("last_day"))
    n = F.floor((month_index("last_day") - month_index("start_date")) / F.col("step")).cast("int")
    ks = F.sequence(F.lit(0), n)
    lengths = F.transform(ks, lambda k: F.dayofmonth(F.last_day(F.add_months("first_month", k * F.col("step")))))
    days = F.transform(ks, lambda k: F.least(F.dayofmonth("start_date"),
                                             F.array_min(F.slice(lengths, 1, k + 1))))
    charges = base.select("subscription_id", "amount", "first_month", "step", "last_day",
                          F.explode(F.arrays_zip(ks.alias("k"), days.alias("day"))).alias("c"))
    month = F.add_months("first_month", F.col("c.k") * F.col("step"))
    due = F.make_date(F.year(month), F.month(month), F.col("c.day"))
    return (charges.select("subscription_id", due.alias("due_date"), "amount", "last_day")
            .filter(F.col("due_date") <= F.col("last_day")).drop("last_day"))


def billing_reconciliation(schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Expected against collected (succeeded) amounts per subscription and month.

    Both sides are summed together, so nothing is sorted, and each task hands on one row
    per month of the busiest subscription. Without a subscription or month the sides stay apart.
    """
    nothing = F.lit(None).cast("decimal(12,2)")
    due = schedule.select("subscription_id", month_start("due_date").alias("month"), F.lit(True).alias("_due"),
                          F.col("amount").alias("expected"), nothing.alias("collected"))
    paid = payments.filter(F.col("status") == "succeeded").select(
        "subscription_id", month_start("payment_date").alias("month"), F.lit(False).alias("_due"),
        nothing.alias("expected"), F.col("amount").alias("collected"))
    apart = F.when(F.col("subscription_id").isNull() | F.col("month").isNull(), F.col("_due")).alias("_apart")
    both = due.unionByName(paid).groupBy("subscription_id", "month", apart).agg(
        F.sum("expected").alias("expected"), F.sum("collected").alias("collected"))
    e = F.coalesce(money("expected"), zero_money())
    c = F.coalesce(money("collected"), zero_money())
    status = (F.when(c == e, "matched").when((c == 0) & (e > 0), "missing")
              .when((e == 0) & (c > 0), "unexpected").when((c > 0) & (c < e), "short").otherwise("over"))
    return both.select("subscription_id", "month", e.alias("expected_amount"), c.alias("collected_amount"),
                       status.alias("status"))


def periods_from_events(movements: DataFrame) -> DataFrame:
    """Rebuild type-2 history: each opening movement starts a period that the
    customer's next movement closes (as canceled or superseded); the last stays active."""
    moves = movements.filter(F.col("movement_type") != "other").distinct()
    w = Window.partitionBy("customer_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("event_date", "event_id", "subscription_id", "movement_type",
                                              "new_plan_id")])
    nxt = moves.select("*", F.lead("event_date").over(w).alias("_next_date"),
                       F.lead("movement_type").over(w).alias("_next_type"))
    status = (F.when(F.col("_next_type").isNull(), "active").when(F.col("_next_type") == "churn", "canceled")
              .otherwise("superseded"))
    return nxt.filter(F.col("movement_type") != "churn").select(
        "subscription_id", "customer_id", F.col("new_plan_id").alias("plan_id"),
        F.col("event_date").alias("start_date"), F.col("_next_date").alias("end_date"), status.alias("status"))


# Compared columns of stored and rebuilt history, in reporting order.
HISTORY_COLUMNS = ("customer_id", "plan_id", "start_date", "end_date", "status")


def history_vs_events_diff(subs: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Subscriptions where stored history and history rebuilt from events disagree.

    When a subscription id has several rows on a side, the best-agreeing pair is
    reported.
    """
    stored = subs.select("subscription_id", "customer_id", F.col("plan_id").cast("string").alias("plan_id"),
                         "start_date", "end_date", "status").distinct()
    s = stored.select("subscription_id", F.lit(True).alias("_s"),
                      *[F.col(c).alias(f"s_{c}") for c in HISTORY_COLUMNS])
    r = rebuilt.select("subscription_id", F.lit(True).alias("_r"),
                       *[F.col(c).alias(f"r_{c}") for c in HISTORY_COLUMNS])
    pairs = s.join(r, "subscription_id", "full")
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c))
                                      for c in HISTORY_COLUMNS]))
    scored = pairs.select("subscription_id", "_s", "_r", diffs.alias("d"))
    best = scored.groupBy("subscription_id").agg(
        F.min(F.struct(F.size("d").alias("n"), F.concat_ws(",", "d").alias("cols"),
                       F.coalesce("_s", F.lit(False)).alias("s"),
                       F.coalesce("_r", F.lit(False)).alias("r"))).alias("b"))
    kind = (F.when(~F.col("b.r"), "missing_in_events").when(~F.col("b.s"), "missing_in_history")
            .when(F.col("b.n") > 0, "mismatch"))
    out = best.select("subscription_id", kind.alias("kind"),
                      F.when(F.col("b.s") & F.col("b.r"), F.col("b.cols")).alias("differing_columns"))
    return out.filter(F.col("kind").isNotNull())


def lifecycle_rates(periods: DataFrame, movements: DataFrame, plans: DataFrame,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly churn, upgrade and downgrade rates per tier: exits over months at risk."""
    d = F.lit(as_of).cast("date")
    months = F.greatest(month_index(F.coalesce("end_date", d)) - month_index("start_date"), F.lit(0))
    exposure = (periods.filter(F.col("start_date").isNotNull())
                .groupBy("tier").agg(F.sum(months).cast("bigint").alias("subscription_months")))
    tiers = plans.select(F.col("plan_id").cast("string").alias("_k"), F.col("tier").alias("tier"))
    exits = lookup_join(movements.filter(F.col("movement_type").isin("churn", "expansion", "contraction")),
                        tiers, F.col("previous_plan_id") == F.col("_k"), "inner")
    m = F.col("movement_type")
    counts = exits.groupBy("tier").agg(F.count(F.when(m == "churn", 1)).alias("churns"),
                                       F.count(F.when(m == "expansion", 1)).alias("upgrades"),
                                       F.count(F.when(m == "contraction", 1)).alias("downgrades"))
    joined = exposure.join(counts, "tier", "left")
    sm = F.col("subscription_months")
    return joined.select("tier", "subscription_months",
                         ratio(F.coalesce("churns", F.lit(0)), sm).alias("churn_rate"),
                         ratio(F.coalesce("upgrades", F.lit(0)), sm).alias("upgrade_rate"),
                         ratio(F.coalesce("downgrades", F.lit(0)), sm).alias("downgrade_rate"))


def time_to_churn(cohorts: DataFrame, movements: DataFrame, censor_month: dt.date = LAST_MONTH) -> DataFrame:
    """Kaplan-Meier survival by initial tier over months since signup.

    Per-customer times are reduced to counts per (tier, time) before the
    per-tier curve is built, so the curve windows run on at most one row per
    month of history and tier.
    """
    first_churn = (movements.filter(F.col("movement_type") == "churn")
                   .groupBy("customer_id").agg(F.min("event_month").alias("churn_month")))
    people = cohorts.filter(F.col("initial_tier").isNotNull()).join(first_churn, "customer_id", "left")
    end = F.coalesce(F.col("churn_month"), F.lit(censor_month).cast("date"))
    t = (month_index(end) - month_index("cohort_month")).cast("int")
    times = people.select(F.col("initial_tier"), t.alias("t"), F.col("churn_month").isNotNull().alias("event"))
    per_time = times.groupBy("initial_tier", "t").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("event"), 1)).alias("d"))
    max_t = per_time.groupBy("initial_tier").agg(F.max("t").alias("max_t")).filter(F.col("max_t") >= 0)
    grid = max_t.select("initial_tier", F.explode(F.sequence(F.lit(0), F.col("max_t"))).alias("months"))
    at = grid.join(per_time.withColumnRenamed("t", "months"), ["initial_tier", "months"], "left")
    tail = Window.partitionBy("initial_tier").orderBy(F.col("months").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # customers whose time lies before 0 are never at risk
    counted = at.select("initial_tier", "months", F.coalesce("n", F.lit(0)).alias("n"),
                        F.coalesce("d", F.lit(0)).alias("churned"))
    counted = counted.select("*", F.sum("n").over(tail).alias("at_risk"))
    factor = 1.0 - F.col("churned").cast("double") / F.col("at_risk").cast("double")
    upto = Window.partitionBy("initial_tier").orderBy("months").rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    factors = F.collect_list(factor).over(upto)
    survival = F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x)
    return counted.select("initial_tier", F.col("months").cast("int").alias("months"),
                          F.col("at_risk").cast("bigint").alias("at_risk"),
                          F.col("churned").cast("bigint").alias("churned"), survival.alias("survival"))


def overlapping_periods_check(subs: DataFrame) -> DataFrame:
    """Pairs of a customer's periods whose [start_date, valid_date) intervals share a day.

    Two intervals overlap exactly when the later-starting one starts inside the
    other. Each period is matched only against the customer's periods in force
    in the month its start falls in (an equi-join on customer and month), so
    periods far apart in time are never compared. Open periods are expanded
    only up to the latest start month.
    """
    far = F.lit(dt.date(2099, 12, 31))
    p = (subs.filter(F.col("start_date").isNotNull())
         .select("customer_id", "subscription_id", "start_date",
                 F.coalesce("end_date", far).alias("valid_date")).distinct())
    p = p.filter(F.col("start_date") < F.col("valid_date"))
    last_start = p.agg(F.max(month_start("start_date")).alias("m")).first()["m"]
    if last_start is None:
        return subs.sparkSession.createDataFrame(
            [], "customer_id bigint, subscription_id_a bigint, subscription_id_b bigint, overlap_days int")
    cap = F.lit(last_start).cast("date")
    covering = p.select(
        "customer_id", F.col("subscription_id").alias("a_id"), F.col("start_date").alias("a_start"),
        F.col("valid_date").alias("a_valid"),
        F.explode(F.sequence(month_start("start_date"),
                             F.least(month_start(F.date_sub("valid_date", 1)), cap),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    starts = p.select("customer_id", F.col("subscription_id").alias("b_id"), F.col("start_date").alias("b_start"),
                      F.col("valid_date").alias("b_valid"), month_start("start_date").alias("month"))
    hits = starts.join(covering, ["customer_id", "month"]).filter(
        (F.col("a_id") != F.col("b_id")) & (F.col("a_start") <= F.col("b_start"))
        & (F.col("b_start") < F.col("a_valid")))
    overlap = F.datediff(F.least("a_valid", "b_valid"), F.greatest("a_start", "b_start"))
    pairs = hits.select("customer_id", F.least("a_id", "b_id").alias("subscription_id_a"),
                        F.greatest("a_id", "b_id").alias("subscription_id_b"), overlap.alias("overlap_days"))
    return (pairs.filter(F.col("overlap_days") > 0)
            .groupBy("customer_id", "subscription_id_a", "subscription_id_b")
            .agg(F.max("overlap_days").cast("int").alias("overlap_days")))


def transition_matrix(rates: DataFrame, movements: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly transition probabilities between tiers and the absorbing 'churned' state.

    Moving from tier i to tier j is the number of expansion or contraction
    movements from i to j over the subscription months of i; churning is the
    tier's churn rate; staying takes the rest. The matrix has one row per pair
    of states, so its size is bounded by the plan catalog.
    """
    spark = rates.sparkSession
    states = rates.select("tier", "subscription_months", "churn_rate")
    moves = with_tiers(movements.filter(F.col("movement_type").isin("expansion", "contraction")), plans)
    moves = moves.filter(F.col("from_tier") != F.col("to_tier"))
    counts = moves.groupBy(F.col("from_tier").alias("tier"), "to_tier").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(states.select(F.col("tier").alias("to_tier")), "to_tier", "left_semi")
    moving = counts.join(states, "tier").select(
        F.col("tier").alias("src"), F.col("to_tier").alias("dst"),
        F.coalesce(ratio("n", "subscription_months"), F.lit(0.0)).alias("p"))
    churning = states.select(F.col("tier").alias("src"), F.lit("churned").alias("dst"),
                             F.coalesce("churn_rate", F.lit(0.0)).alias("p"))
    leaving = moving.unionByName(churning)
    staying = (states.select(F.col("tier").alias("src")).join(
        leaving.groupBy("src").agg(F.sum("p").alias("out")), "src", "left")
        .select("src", F.col("src").alias("dst"), (F.lit(1.0) - F.coalesce("out", F.lit(0.0))).alias("p")))
    absorbing = spark.createDataFrame([("churned", "churned", 1.0)], "src string, dst string, p double")
    return leaving.unionByName(staying).unionByName(absorbing)


def project(matrix: DataFrame, start: DataFrame, steps: int, inflow: DataFrame | None = None) -> DataFrame:
    """Apply the transition matrix ``steps`` times to the state vector ``start``
    (state, x), adding ``inflow`` (state, x) after every step.

    Each step is a join of the vector with the matrix and a sum per target
    state. Checkpoints keep each step's plan one join deep instead of nesting
    all earlier steps.
    """
    spark = matrix.sparkSession
    ensure_checkpoint_dir(spark)
    matrix = matrix.checkpoint(eager=True)
    if fits_broadcast(matrix):
        matrix = F.broadcast(matrix)
    if inflow is not None:
        inflow = inflow.checkpoint(eager=True)
    x = start.checkpoint(eager=True)
    out = []
    for k in range(1, steps + 1):
        x = x.join(matrix, F.col("state") == F.col("src"), "inner").select(
            F.col("dst").alias("state"), (F.col("x") * F.col("p")).alias("x"))
        if inflow is not None:
            x = x.unionByName(inflow.select("state", "x"))
        x = x.groupBy("state").agg(F.sum("x").alias("x")).checkpoint(eager=True)
        out.append(x.select(F.lit(k).cast("int").alias("step"), "state", "x"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def tier_start_vector(states: DataFrame, tier_month: DataFrame, month: dt.date) -> DataFrame:
    """Active subscriptions per tier in force at the end of ``month`` (0 when none), churned 0."""
    spark = states.sparkSession
    start = (states.select("tier").join(
        tier_month.filter(F.col("month") == F.lit(month).cast("date")).select("tier", "active_subscriptions"),
        "tier", "left")
        .select(F.col("tier").alias("state"),
                F.coalesce("active_subscriptions", F.lit(0)).cast("double").alias("x")))
    return start.unionByName(spark.createDataFrame([("churned", 0.0)], "state string, x double"))


def tier_mix_projection(rates: DataFrame, movements: DataFrame, plans: DataFrame, tier_month: DataFrame,
                        start_month: dt.date = LAST_MONTH, steps: int = 12) -> DataFrame:
    """Active subscriptions per tier projected ``steps`` months ahead with a Markov chain."""
    matrix = transition_matrix(rates, movements, plans)
    x0 = tier_start_vector(rates, tier_month, start_month)
    return project(matrix, x0, steps).select("step", "state", F.col("x").alias("expected_subscriptions"))


# ---------------------------------------------------------------- SQL statements

model("billing_schedule", """
WITH base AS (
  SELECT p.subscription_id, p.start_date,
         CASE WHEN p.end_date IS NULL OR p.end_date > DATE '2025-06-30' THEN DATE '2025-06-30'
              ELSE p.end_date END AS last_day,
         CASE WHEN pl.billing_interval = 'monthly' THEN 1 ELSE 12 END AS step,
         CAST(CASE WHEN pl.billing_interval = 'monthly' THEN p.mrr ELSE p.mrr * 12 END AS DECIMAL(12,2)) AS amount
  FROM int_subscription_periods p LEFT JOIN stg_plans pl ON p.plan_id = pl.plan_id
  WHERE p.start_date IS NOT NULL AND p.mrr > 0),
b2 AS (SELECT *, row_number() OVER () AS rid FROM base WHERE start_date <= last_day),
ks AS (
  SELECT b2.*, k, CAST(date_trunc('month', start_date) + INTERVAL (k * step) MONTH AS DATE) AS m
  FROM b2, range(0, CAST(floor(((year(last_day) * 12 + month(last_day)) - (year(start_date) * 12 + month(start_date)))
                              / step) AS BIGINT) + 1) t(k)),
dd AS (
  SELECT *, least(day(start_date), min(day(last_day(m))) OVER (PARTITION BY rid ORDER BY k
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS dday
  FROM ks)
SELECT subscription_id, make_date(year(m), month(m), dday) AS due_date, amount
FROM dd WHERE make_date(year(m), month(m), dday) <= last_day""", "int_subscription_periods", "stg_plans")

BILLING_SCHEDULE_SQL = statement("SELECT * FROM billing_schedule", "billing_schedule")

BILLING_RECONCILIATION_SQL = statement("""
WITH e AS (SELECT subscription_id, CAST(date_trunc('month', due_date) AS DATE) AS month, sum(amount) AS ex
           FROM billing_schedule GROUP BY 1, 2),
c AS (SELECT subscription_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, sum(amount) AS co
      FROM stg_payments WHERE status = 'succeeded' GROUP BY 1, 2),
j AS (SELECT coalesce(e.subscription_id, c.subscription_id) AS subscription_id, coalesce(e.month, c.month) AS month,
             coalesce(e.ex, 0)::DECIMAL(38,2) AS expected_amount, coalesce(c.co, 0)::DECIMAL(38,2) AS collected_amount
      FROM e FULL JOIN c ON e.subscription_id = c.subscription_id AND e.month = c.month)
SELECT *, CASE WHEN collected_amount = expected_amount THEN 'matched'
               WHEN collected_amount = 0 AND expected_amount > 0 THEN 'missing'
               WHEN expected_amount = 0 AND collected_amount > 0 THEN 'unexpected'
               WHEN collected_amount > 0 AND collected_amount < expected_amount THEN 'short'
               ELSE 'over' END AS status
FROM j""", "billing_schedule", "stg_payments")

model("periods_from_events", """
WITH m AS (SELECT DISTINCT * FROM int_mrr_movements WHERE movement_type <> 'other'),
n AS (SELECT *, lead(event_date) OVER w AS next_date, lead(movement_type) OVER w AS next_type
      FROM m WINDOW w AS (PARTITION BY customer_id
                          ORDER BY event_date ASC NULLS LAST, event_id ASC NULLS LAST,
                                   subscription_id ASC NULLS LAST, movement_type ASC NULLS LAST,
                                   new_plan_id ASC NULLS LAST))
SELECT subscription_id, customer_id, new_plan_id AS plan_id, event_date AS start_date, next_date AS end_date,
       CASE WHEN next_type IS NULL THEN 'active' WHEN next_type = 'churn' THEN 'canceled' ELSE 'superseded' END
           AS status
FROM n WHERE movement_type <> 'churn'""", "int_mrr_movements")

PERIODS_FROM_EVENTS_SQL = statement("SELECT * FROM periods_from_events", "periods_from_events")

HISTORY_VS_EVENTS_DIFF_SQL = statement("""
WITH s AS (SELECT DISTINCT subscription_id, customer_id, CAST(plan_id AS VARCHAR) AS plan_id, start_date, end_date,
                  status FROM stg_subscriptions),
pairs AS (
  SELECT coalesce(s.subscription_id, r.subscription_id) AS subscription_id,
         s.subscription_id IS NOT NULL AS has_s, r.subscription_id IS NOT NULL AS has_r,
         list_filter([CASE WHEN s.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END,
                      CASE WHEN s.plan_id IS DISTINCT FROM r.plan_id THEN 'plan_id' END,
                      CASE WHEN s.start_date IS DISTINCT FROM r.start_date THEN 'start_date' END,
                      CASE WHEN s.end_date IS DISTINCT FROM r.end_date THEN 'end_date' END,
                      CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END], lambda x: x IS NOT NULL) AS d
  FROM s FULL JOIN periods_from_events r ON s.subscription_id = r.subscription_id),
best AS (SELECT subscription_id, arg_min(has_s, (len(d), array_to_string(d, ','), has_s, has_r)) AS has_s,
                arg_min(has_r, (len(d), array_to_string(d, ','), has_s, has_r)) AS has_r,
                min(len(d)) AS n, arg_min(array_to_string(d, ','), (len(d), array_to_string(d, ','), has_s, has_r)) AS cols
         FROM pairs GROUP BY subscription_id)
SELECT subscription_id,
       CASE WHEN NOT has_r THEN 'missing_in_events' WHEN NOT has_s THEN 'missing_in_history' ELSE 'mismatch' END AS kind,
       CASE WHEN has_s AND has_r THEN cols END AS differing_columns
FROM best WHERE NOT has_s OR NOT has_r OR n > 0""", "stg_subscriptions", "periods_from_events")

LIFECYCLE_RATES_SQL = statement("""
WITH e AS (SELECT tier, CAST(sum(greatest((year(coalesce(end_date, DATE '2025-06-30')) * 12
                                        + month(coalesce(end_date, DATE '2025-06-30')))
                                        - (year(start_date) * 12 + month(start_date)), 0)) AS BIGINT)
                       AS subscription_months
           FROM int_subscription_periods WHERE start_date IS NOT NULL GROUP BY tier),
x AS (SELECT p.tier, count(CASE WHEN m.movement_type = 'churn' THEN 1 END) AS churns,
             count(CASE WHEN m.movement_type = 'expansion' THEN 1 END) AS ups,
             count(CASE WHEN m.movement_type = 'contraction' THEN 1 END) AS downs
      FROM int_mrr_movements m JOIN stg_plans p ON m.previous_plan_id = CAST(p.plan_id AS VARCHAR)
      GROUP BY p.tier)
SELECT e.tier, e.subscription_months,
       CASE WHEN e.subscription_months = 0 THEN NULL ELSE CAST(coalesce(x.churns, 0) AS DOUBLE) / e.subscription_months END
           AS churn_rate,
       CASE WHEN e.subscription_months = 0 THEN NULL ELSE CAST(coalesce(x.ups, 0) AS DOUBLE) / e.subscription_months END
           AS upgrade_rate,
       CASE WHEN e.subscription_months = 0 THEN NULL ELSE CAST(coalesce(x.downs, 0) AS DOUBLE) / e.subscription_months END
           AS downgrade_rate
FROM e LEFT JOIN x ON e.tier = x.tier""", "int_subscription_periods", "int_mrr_movements", "stg_plans")

TIME_TO_CHURN_SQL = statement("""
WITH fc AS (SELECT customer_id, min(event_month) AS cm FROM int_mrr_movements WHERE movement_type = 'churn'
            GROUP BY customer_id),
t AS (SELECT c.initial_tier,
             CAST((year(coalesce(fc.cm, DATE '2025-06-01')) * 12 + month(coalesce(fc.cm, DATE '2025-06-01')))
                  - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS t,
             fc.cm IS NOT NULL AS ev
      FROM int_customer_cohorts c LEFT JOIN fc ON c.customer_id = fc.customer_id
      WHERE c.initial_tier IS NOT NULL),
g AS (SELECT initial_tier, CAST(k AS INTEGER) AS months
      FROM (SELECT initial_tier, max(t) AS mt FROM t GROUP BY initial_tier HAVING max(t) >= 0) m,
           range(0, mt + 1) r(k)),
c AS (SELECT g.initial_tier, g.months,
             (SELECT count(*) FROM t WHERE t.initial_tier = g.initial_tier AND t.t >= g.months) AS at_risk,
             (SELECT count(*) FROM t WHERE t.initial_tier = g.initial_tier AND t.t = g.months AND t.ev) AS churned
      FROM g)
SELECT initial_tier, months, at_risk, churned,
       product(1.0 - CAST(churned AS DOUBLE) / at_risk) OVER (PARTITION BY initial_tier ORDER BY months
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM c""", "int_mrr_movements", "int_customer_cohorts")

OVERLAPPING_PERIODS_CHECK_SQL = statement("""
WITH p AS (SELECT DISTINCT customer_id, subscription_id, start_date, coalesce(end_date, DATE '2099-12-31') AS valid_date
           FROM stg_subscriptions WHERE start_date IS NOT NULL)
SELECT a.customer_id, a.subscription_id AS subscription_id_a, b.subscription_id AS subscription_id_b,
       CAST(max(least(a.valid_date, b.valid_date) - greatest(a.start_date, b.start_date)) AS INTEGER) AS overlap_days
FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.subscription_id < b.subscription_id
WHERE least(a.valid_date, b.valid_date) - greatest(a.start_date, b.start_date) > 0
GROUP BY 1, 2, 3""", "stg_subscriptions")

"""Payment operations reports: outcomes, refunds, dunning, duplicates, revenue timing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import clean_lower, clean_upper, month_start
from subrev.functions.numeric import money, ratio, zero_money
from subrev.operators.dedup import ordering_key
from subrev.operators.lookup import lookup_join
from subrev.operators.skew import split_hot_join
from subrev.operators.windows import days_with_match
from subrev.plans import marts, staging
from subrev.plans.sqlkit import PAD, statement

# The statements below read the mart models registered by this module.
READS_FROM = marts.__name__


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _sum_if(cond, value: str) -> F.Column:
    return F.coalesce(money(F.sum(F.when(cond, F.col(value)))), zero_money())


def payment_outcomes_by_month(payments: DataFrame) -> DataFrame:
    """Attempts, successes, failures and refunds per payment month, with amounts and rates."""
    s = F.col("status")
    out = payments.groupBy(month_start("payment_date").alias("payment_month")).agg(
        F.count(F.lit(1)).alias("attempts"), _count_if(s == "succeeded").alias("succeeded"),
        _count_if(s == "failed").alias("failed"), _count_if(s == "refunded").alias("refunded"),
        _sum_if(s == "succeeded", "amount").alias("succeeded_amount"),
        _sum_if(s == "refunded", "amount").alias("refunded_amount"))
    return out.select("payment_month", "attempts", "succeeded", "failed", "refunded",
                      ratio("failed", "attempts").alias("failure_rate"),
                      ratio("refunded", "attempts").alias("refund_rate"),
                      "succeeded_amount", "refunded_amount")


def plan_of_subscription(subs: DataFrame) -> DataFrame:
    """One plan per subscription id (copies of a subscription agree)."""
    return subs.groupBy("subscription_id").agg(F.min("plan_id").alias("plan_id"))


def refund_rate_by_plan(payments: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Refund and failure rates per plan of the paid subscription (NULL plan if unknown).

    Payments are first reduced to one row per subscription, so the busiest
    subscription does not skew the join.
    """
    s = F.col("status")
    per_sub = payments.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("payments"), _count_if(s == "refunded").alias("refunded"),
        _count_if(s == "failed").alias("failed"),
        F.sum(F.when(s == "refunded", F.col("amount"))).alias("refunded_amount"))
    with_plan = per_sub.join(plan_of_subscription(subs), "subscription_id", "left")
    per_plan = with_plan.groupBy("plan_id").agg(
        F.sum("payments").alias("payments"), F.sum("refunded").alias("refunded"),
        F.sum("failed").alias("failed"), F.sum("refunded_amount").alias("refunded_amount"))
    named = lookup_join(per_plan, plans.select("plan_id", "plan_name"), "plan_id", "left")
    return named.select(
        "plan_id", "plan_name", F.col("payments").cast("bigint").alias("payments"),
        F.col("refunded").cast("bigint").alias("refunded"), F.col("failed").cast("bigint").alias("failed"),
        ratio("refunded", "payments").alias("refund_rate"), ratio("failed", "payments").alias("failure_rate"),
        F.coalesce(money("refunded_amount"), zero_money()).alias("refunded_amount"))


def duplicate_payment_audit(raw_payments: DataFrame) -> DataFrame:
    """Payment ids received more than once: exact re-sends or disagreeing versions,
    with the status of the version that staging keeps."""
    cleaned = staging.clean_payments(raw_payments).filter(F.col("payment_id").isNotNull())
    version = F.struct(*[F.col(c) for c in ("subscription_id", "amount", "currency", "status", "payment_date")])
    kept = F.min(F.struct(*ordering_key(cleaned, staging.PAYMENT_VERSION_ORDER), F.col("status").alias("s")))
    per_id = cleaned.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(version).alias("n_versions"),
        kept.alias("_kept"))
    return per_id.filter(F.col("n_rows") > 1).select(
        "payment_id", "n_rows", F.col("n_versions").cast("bigint").alias("n_versions"),
        F.when(F.col("n_versions") == 1, "exact").otherwise("conflicting").alias("kind"),
        F.col("_kept.s").alias("kept_status"))


def currency_mix_audit(raw_payments: DataFrame) -> DataFrame:
    """Raw currency spellings, what each cleans to, and the rows and money carrying it."""
    return raw_payments.groupBy(F.col("currency").alias("raw_currency")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(money(F.sum("amount")), zero_money()).alias("amount")
    ).select("raw_currency", clean_upper("raw_currency").alias("clean_currency"), "n_rows", "amount")


# Days after a failed charge within which a successful charge counts as recovery.
RECOVERY_DAYS = 14


def dunning_recovery(payments: DataFrame, window_days: int = RECOVERY_DAYS) -> DataFrame:
    """Failed charges recovered by a successful charge on the same subscription within 14 days."""
    failed = payments.filter(F.col("status") == "failed")
    succeeded = payments.filter(F.col("status") == "succeeded")
    per_day = failed.groupBy("subscription_id", "payment_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    flags = days_with_match(per_day, ["subscription_id"], "payment_date", succeeded, "payment_date",
                            1, window_days, "recovered")
    joined = per_day.join(flags, ["subscription_id", "payment_date"])
    out = joined.groupBy(month_start("payment_date").alias("payment_month")).agg(
        F.sum("n").alias("failed_payments"), F.sum(F.when(F.col("recovered"), F.col("n")).otherwise(0))
        .alias("recovered"), F.sum(F.when(F.col("recovered"), F.col("amount"))).alias("recovered_amount"))
    return out.select("payment_month", F.col("failed_payments").cast("bigint").alias("failed_payments"),
                      F.col("recovered").cast("bigint").alias("recovered"),
                      ratio("recovered", "failed_payments").alias("recovery_rate"),
                      F.coalesce(money("recovered_amount"), zero_money()).alias("recovered_amount"))


# Trailing days compared against, and the z-score beyond which a day is flagged.
ANOMALY_LOOKBACK_DAYS = 28
ANOMALY_Z = 3.0


def payment_volume_anomalies(payments: DataFrame, lookback: int = ANOMALY_LOOKBACK_DAYS,
                             z: float = ANOMALY_Z) -> DataFrame:
    """Days whose succeeded volume departs more than ``z`` standard deviations from
    the previous ``lookback`` days (population deviation, the day itself excluded).

    The daily series has one row per calendar day, so its window is small.
    """
    daily = payments.groupBy(F.col("payment_date").alias("day")).agg(
        F.sum(F.when(F.col("status") == "succeeded", F.col("amount"))).alias("v"))
    bounds = payments.agg(F.min("payment_date").alias("lo"), F.max("payment_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = days.join(daily, "day", "left").select(
        "day", F.coalesce(money("v"), zero_money()).alias("volume"))
    trailing = Window.orderBy("day").rowsBetween(-lookback, -1)
    stats = series.select(
        "day", "volume", F.count(F.lit(1)).over(trailing).alias("n"),
        F.avg(F.col("volume").cast("double")).over(trailing).alias("trailing_mean"),
        F.stddev_pop(F.col("volume").cast("double")).over(trailing).alias("trailing_stddev"))
    scored = stats.filter((F.col("n") == lookback) & (F.col("trailing_stddev") > 0)).select(
        "day", "volume", "trailing_mean", "trailing_stddev",
        ((F.col("volume").cast("double") - F.col("trailing_mean")) / F.col("trailing_stddev")).alias("z_score"))
    return scored.filter(F.abs("z_score") > z)


def _annual_flag(subs: DataFrame, plans: DataFrame) -> DataFrame:
    annual = lookup_join(subs.select("subscription_id", "plan_id"),
                         plans.select("plan_id", (F.col("billing_interval") == "annual").alias("_annual")),
                         "plan_id", "inner")
    return annual.groupBy("subscription_id").agg(F.max(F.col("_annual").cast("int")).alias("is_annual"))


def recognized_revenue_by_month(payments: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Cash collected versus revenue recognized; annual charges are spread over twelve
    months in cent-rounded parts whose last part takes the remainder.

    Amounts are summed per subscription and month before any join, and per
    month before the twelve-way expansion, so the expansion runs on a few rows.
    """
    paid = payments.filter((F.col("status") == "succeeded") & F.col("amount").isNotNull())
    part = F.round(F.col("amount") / F.lit(12), 2)
    per_sub = paid.groupBy("subscription_id", month_start("payment_date").alias("month")).agg(
        F.sum("amount").alias("cash"), F.sum(part).alias("part"),
        F.sum(F.col("amount") - part * 11).alias("last_part"))
    flagged = per_sub.join(_annual_flag(subs, plans), "subscription_id", "left")
    annual = F.coalesce(F.col("is_annual"), F.lit(0)) == 1
    per_month = flagged.groupBy("month").agg(
        F.sum("cash").alias("cash"),
        F.sum(F.when(~annual, F.col("cash"))).alias("monthly"),
        F.sum(F.when(annual, F.col("part"))).alias("part"),
        F.sum(F.when(annual, F.col("last_part"))).alias("last_part"))
    spread = per_month.select(F.posexplode(F.sequence(F.lit(0), F.lit(11))).alias("k", "_k"), "*").select(
        F.add_months("month", F.col("k")).alias("month"),
        F.when(F.col("k") == 0, F.col("monthly")).alias("r1"),
        F.when(F.col("k") == 11, F.col("last_part")).otherwise(F.col("part")).alias("r2"))
    spread = spread.filter(F.col("r1").isNotNull() | F.col("r2").isNotNull())
    recognized = spread.groupBy("month").agg(F.sum(F.coalesce("r1", F.lit(0)) + F.coalesce("r2", F.lit(0)))
                                             .alias("recognized"))
    cash = per_month.select("month", "cash")
    out = cash.join(recognized, "month", "full")
    return out.select("month", F.coalesce(money("cash"), zero_money()).alias("cash"),
                      F.coalesce(money("recognized"), zero_money()).alias("recognized"))


def approx_paying_customers_by_month(payments: DataFrame, subs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct paying customers per month, estimated with HyperLogLog++.

    Payments are reduced to distinct (subscription, month) pairs before the
    join to subscriptions, so a subscription with many charges adds one row per month.
    """
    paid = (payments.filter(F.col("status") == "succeeded")
            .select("subscription_id", month_start("payment_date").alias("payment_month")).distinct())
    owners = subs.select("subscription_id", "customer_id").distinct()
    joined = paid.join(owners, "subscription_id", "inner")
    return joined.groupBy("payment_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


# Relative rank accuracy of the approximate percentiles: 1 / 10000.
PERCENTILE_ACCURACY = 10_000


def payment_amount_quantiles_by_plan(payments: DataFrame, subs: DataFrame,
                                     raw_payments: DataFrame | None = None) -> DataFrame:
    """Approximate median and 95th percentile of succeeded amounts per plan.

    ``percentile_approx`` keeps a mergeable sketch per group, so a plan holding
    most charges is summarized in parallel before the final merge.
    """
    paid = payments.filter((F.col("status") == "succeeded") & F.col("amount").isNotNull())
    with_plan = split_hot_join(paid, plan_of_subscription(subs), "subscription_id", "left",
                               key_source=raw_payments)
    q = F.percentile_approx("amount", [0.5, 0.95], PERCENTILE_ACCURACY)
    return with_plan.groupBy("plan_id").agg(F.count(F.lit(1)).alias("n_payments"), q.alias("_q")).select(
        "plan_id", "n_payments", F.col("_q")[0].cast("decimal(10,2)").alias("median"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p95"))


# Share of all payment rows above which a subscription is reported as heavy, and the
# sample size used to find candidates.
HEAVY_SHARE = 0.01
HEAVY_SAMPLE_ROWS = 200_000


def heavy_subscriptions_approx(raw_payments: DataFrame, share: float = HEAVY_SHARE,
                               sample_rows: int = HEAVY_SAMPLE_ROWS, seed: int = 17) -> DataFrame:
    """Subscriptions carrying at least ``share`` of all raw payment rows.

    Candidates come from a uniform sample (a key at 1% of rows shows up about
    ``sample_rows / 100`` times); at most ``2 / share`` candidates with half the
    threshold are then counted over the full table with a filter, so no
    aggregation over every subscription id is needed.
    """
    n = raw_payments.count()
    if n == 0:
        return raw_payments.sparkSession.createDataFrame([], "subscription_id bigint, approx_rows double")
    fraction = min(1.0, sample_rows / n)
    sample = raw_payments.select("subscription_id").sample(fraction=fraction, seed=seed)
    limit = max(1, int(math.ceil(2 / share)))
    candidates = (sample.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("c"))
                  .filter(F.col("c") >= F.lit(share / 2 * n * fraction))
                  .orderBy(F.col("c").desc()).limit(limit))
    counted = raw_payments.join(F.broadcast(candidates.select("subscription_id")), "subscription_id", "left_semi")
    exact = counted.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("rows"))
    return exact.filter(F.col("rows") >= F.lit(share * n)).select(
        "subscription_id", F.col("rows").cast("double").alias("approx_rows"))


# Sampling probability of the audit sample.
AUDIT_SAMPLE_FRACTION = 0.01


def stratified_payment_sample(payments: DataFrame, fraction: float = AUDIT_SAMPLE_FRACTION,
                              seed: int = 42) -> DataFrame:
    """Each deduplicated payment kept independently with probability ``fraction``.

    The draw is a hash of the payment's own values and the seed, so the same
    seed gives the same sample whatever the partitioning; every status stratum
    is sampled at the same rate.
    """
    h = F.xxhash64(*[F.col(c) for c in payments.columns], F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))
    return payments.filter(u < fraction)


# Days before a cancellation in which a failed charge marks it as involuntary.
INVOLUNTARY_DAYS = 30


def involuntary_churn(movements: DataFrame, payments: DataFrame, window_days: int = INVOLUNTARY_DAYS) -> DataFrame:
    """Share of cancellations preceded by a failed charge on the same subscription."""
    churn = movements.filter(F.col("movement_type") == "churn").distinct()
    failed = payments.filter(F.col("status") == "failed")
    flags = days_with_match(churn, ["subscription_id"], "event_date", failed, "payment_date",
                            -window_days, 0, "involuntary")
    joined = churn.join(flags, ["subscription_id", "event_date"])
    out = joined.groupBy("event_month").agg(F.count(F.lit(1)).alias("churn_events"),
                                            _count_if(F.col("involuntary")).alias("involuntary"))
    return out.select("event_month", "churn_events", "involuntary",
                      ratio("involuntary", "churn_events").alias("involuntary_share"))


# ---------------------------------------------------------------- SQL statements

PAYMENT_OUTCOMES_BY_MONTH_SQL = statement("""
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, count(*) AS attempts,
       count(CASE WHEN status = 'succeeded' THEN 1 END) AS succeeded,
       count(CASE WHEN status = 'failed' THEN 1 END) AS failed,
       count(CASE WHEN status = 'refunded' THEN 1 END) AS refunded,
       CAST(count(CASE WHEN status = 'failed' THEN 1 END) AS DOUBLE) / count(*) AS failure_rate,
       CAST(count(CASE WHEN status = 'refunded' THEN 1 END) AS DOUBLE) / count(*) AS refund_rate,
       coalesce(sum(CASE WHEN status = 'succeeded' THEN amount END), 0)::DECIMAL(38,2) AS succeeded_amount,
       coalesce(sum(CASE WHEN status = 'refunded' THEN amount END), 0)::DECIMAL(38,2) AS refunded_amount
FROM stg_payments GROUP BY 1""", "stg_payments")

REFUND_RATE_BY_PLAN_SQL = statement("""
SELECT s.plan_id, pl.plan_name, count(*) AS payments,
       count(CASE WHEN p.status = 'refunded' THEN 1 END) AS refunded,
       count(CASE WHEN p.status = 'failed' THEN 1 END) AS failed,
       CAST(count(CASE WHEN p.status = 'refunded' THEN 1 END) AS DOUBLE) / count(*) AS refund_rate,
       CAST(count(CASE WHEN p.status = 'failed' THEN 1 END) AS DOUBLE) / count(*) AS failure_rate,
       coalesce(sum(CASE WHEN p.status = 'refunded' THEN p.amount END), 0)::DECIMAL(38,2) AS refunded_amount
FROM stg_payments p
LEFT JOIN (SELECT subscription_id, min(plan_id) AS plan_id FROM stg_subscriptions GROUP BY 1) s
  ON p.subscription_id = s.subscription_id
LEFT JOIN stg_plans pl ON s.plan_id = pl.plan_id
GROUP BY s.plan_id, pl.plan_name""", "stg_payments", "stg_subscriptions", "stg_plans")

DUPLICATE_PAYMENT_AUDIT_SQL = statement(f"""
WITH c AS (SELECT payment_id, subscription_id, amount, upper(trim(currency, (' ' || chr(160)))) AS currency,
                  lower(trim(status, (' ' || chr(160)))) AS status, payment_date
           FROM payments WHERE payment_id IS NOT NULL),
agg AS (SELECT payment_id, count(*) AS n_rows FROM c GROUP BY payment_id HAVING count(*) > 1),
ver AS (SELECT payment_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM c) d GROUP BY payment_id)
SELECT a.payment_id, a.n_rows, v.n_versions,
       CASE WHEN v.n_versions = 1 THEN 'exact' ELSE 'conflicting' END AS kind, k.status AS kept_status
FROM agg a JOIN ver v ON a.payment_id = v.payment_id JOIN stg_payments k ON k.payment_id = a.payment_id""",
                                        "stg_payments")

CURRENCY_MIX_AUDIT_SQL = statement("""
SELECT currency AS raw_currency, upper(trim(currency, (' ' || chr(160)))) AS clean_currency,
       count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(38,2) AS amount
FROM payments GROUP BY currency""")

DUNNING_RECOVERY_SQL = statement("""
WITH f AS (SELECT *, EXISTS (SELECT 1 FROM stg_payments s WHERE s.status = 'succeeded'
                             AND s.subscription_id = p.subscription_id
                             AND s.payment_date BETWEEN p.payment_date + 1 AND p.payment_date + 14) AS rec
           FROM stg_payments p WHERE p.status = 'failed')
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, count(*) AS failed_payments,
       count(CASE WHEN rec THEN 1 END) AS recovered,
       CAST(count(CASE WHEN rec THEN 1 END) AS DOUBLE) / count(*) AS recovery_rate,
       coalesce(sum(CASE WHEN rec THEN amount END), 0)::DECIMAL(38,2) AS recovered_amount
FROM f GROUP BY 1""", "stg_payments")

PAYMENT_VOLUME_ANOMALIES_SQL = statement("""
WITH days AS (SELECT CAST(g AS DATE) AS day
              FROM (SELECT min(payment_date) AS lo, max(payment_date) AS hi FROM stg_payments) r,
                   generate_series(r.lo, r.hi, INTERVAL 1 DAY) t(g)),
v AS (SELECT d.day, coalesce(sum(p.amount), 0)::DECIMAL(38,2) AS volume
      FROM days d LEFT JOIN stg_payments p ON p.payment_date = d.day AND p.status = 'succeeded'
      GROUP BY d.day),
s AS (SELECT day, volume,
             count(*) OVER w AS n, avg(CAST(volume AS DOUBLE)) OVER w AS trailing_mean,
             stddev_pop(CAST(volume AS DOUBLE)) OVER w AS trailing_stddev
      FROM v WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, volume, trailing_mean, trailing_stddev,
       (CAST(volume AS DOUBLE) - trailing_mean) / trailing_stddev AS z_score
FROM s WHERE n = 28 AND trailing_stddev > 0
  AND abs((CAST(volume AS DOUBLE) - trailing_mean) / trailing_stddev) > 3""", "stg_payments")

RECOGNIZED_REVENUE_BY_MONTH_SQL = statement("""
WITH paid AS (
  SELECT p.*, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
         coalesce(a.is_annual, 0) = 1 AS annual,
         sign(p.amount) * ((abs(CAST(round(p.amount * 100) AS BIGINT)) * 2 + 12) // 24) / 100.0 AS part0
  FROM stg_payments p
  LEFT JOIN (SELECT s.subscription_id, max(CASE WHEN pl.billing_interval = 'annual' THEN 1 ELSE 0 END) AS is_annual
             FROM stg_subscriptions s JOIN stg_plans pl ON s.plan_id = pl.plan_id GROUP BY 1) a
    ON a.subscription_id = p.subscription_id
  WHERE p.status = 'succeeded' AND p.amount IS NOT NULL),
parts AS (
  SELECT month, amount AS r FROM paid WHERE NOT annual
  UNION ALL
  SELECT CAST(month + k * INTERVAL 1 MONTH AS DATE),
         CASE WHEN k = 11 THEN amount - 11 * CAST(part0 AS DECIMAL(38,2)) ELSE CAST(part0 AS DECIMAL(38,2)) END
  FROM paid, range(0, 12) t(k) WHERE annual),
cash AS (SELECT month, sum(amount) AS cash FROM paid GROUP BY month),
rec AS (SELECT month, sum(r) AS recognized FROM parts GROUP BY month)
SELECT coalesce(c.month, r.month) AS month, coalesce(c.cash, 0)::DECIMAL(38,2) AS cash,
       coalesce(r.recognized, 0)::DECIMAL(38,2) AS recognized
FROM cash c FULL JOIN rec r ON c.month = r.month""", "stg_payments", "stg_subscriptions", "stg_plans")

INVOLUNTARY_CHURN_SQL = statement("""
WITH c AS (SELECT DISTINCT * FROM int_mrr_movements WHERE movement_type = 'churn'),
f AS (SELECT c.*, EXISTS (SELECT 1 FROM stg_payments p WHERE p.status = 'failed'
                          AND p.subscription_id = c.subscription_id
                          AND p.payment_date BETWEEN c.event_date - 30 AND c.event_date) AS inv FROM c)
SELECT event_month, count(*) AS churn_events, count(CASE WHEN inv THEN 1 END) AS involuntary,
       CAST(count(CASE WHEN inv THEN 1 END) AS DOUBLE) / count(*) AS involuntary_share
FROM f GROUP BY event_month""", "int_mrr_movements", "stg_payments")


def failed_charge_retry_ladder(payments: DataFrame, retries: DataFrame) -> DataFrame:
    """Outcome of the first, second and later retries of failed charges, per month of the charge.

    Exact copies of a retry count once; retries of other charges are left out.
    ``recovered_amount`` is what the charges with a successful retry were worth.
    """
    charges = payments.where("status = 'failed' and payment_id is not null").select(
        "payment_id", month_start("payment_date").alias("payment_month"), "amount")
    in_order = Window.partitionBy("payment_id").orderBy("attempted_at", "retry_id", "outcome")
    tried = retries.select("retry_id", "payment_id", "attempted_at", "outcome").distinct().join(
        charges, "payment_id").withColumn("retry_number", F.row_number().over(in_order))
    outcome = clean_lower("outcome")
    return tried.groupBy("payment_month", "retry_number").agg(
        F.count(F.lit(1)).alias("retries"), _count_if(outcome == "succeeded").alias("succeeded"),
        _count_if(outcome == "failed").alias("failed"),
        _sum_if(outcome == "succeeded", "amount").alias("recovered_amount"),
    ).select("payment_month", "retry_number", "retries", "succeeded", "failed",
             ratio("succeeded", "retries").alias("success_rate"), "recovered_amount")


FAILED_CHARGE_RETRY_LADDER_SQL = statement(f"""
WITH tried AS (
  SELECT date_trunc('month', p.payment_date)::DATE AS payment_month, p.amount, lower(trim(r.outcome, {PAD})) AS outcome,
         CAST(row_number() OVER (PARTITION BY r.payment_id ORDER BY r.attempted_at, r.retry_id, r.outcome) AS INTEGER)
           AS retry_number
  FROM (SELECT DISTINCT * FROM payment_retries) r JOIN stg_payments p ON p.payment_id = r.payment_id
  WHERE p.status = 'failed')
SELECT payment_month, retry_number, count(*) AS retries, count(*) FILTER (outcome = 'succeeded') AS succeeded,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'succeeded') / count(*)::DOUBLE AS success_rate,
       CAST(coalesce(sum(amount) FILTER (outcome = 'succeeded'), 0) AS DECIMAL(38,2)) AS recovered_amount
FROM tried GROUP BY ALL""", "stg_payments")

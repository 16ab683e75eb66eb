"""The data-quality suite over the raw tables and the staging quarantine.

Keys, accepted values and relationships follow the warehouse's rules: the
four primary keys must be unique and present, statuses, event types and tiers
must come from their lists after trimming and lower-casing, and every foreign
key must find its parent.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.functions import clean_lower
from subrev.operators import quality as q
from subrev.operators.lookup import fits_broadcast
from subrev.plans import marts
from subrev.plans.sqlkit import statement
from subrev.sources.tables import RawTables

# The statements below read the mart models registered by this module.
READS_FROM = marts.__name__

# Primary keys that must be unique and present: (table, column).
PRIMARY_KEYS = (
    ("customers", "customer_id"),
    ("plans", "plan_id"),
    ("subscriptions", "subscription_id"),
    ("payments", "payment_id"),
)

# Accepted values after trimming and lower-casing: (table, column, values).
ACCEPTED_VALUES = (
    ("payments", "status", ("succeeded", "failed", "refunded")),
    ("subscriptions", "status", ("active", "canceled", "superseded")),
    ("subscription_events", "event_type", ("created", "upgraded", "downgraded", "canceled", "reactivated")),
    ("plans", "tier", ("0", "1", "2", "3", "4")),
)

# Foreign keys: (child table, column, parent table, parent column).
RELATIONSHIPS = (
    ("subscriptions", "customer_id", "customers", "customer_id"),
    ("subscriptions", "plan_id", "plans", "plan_id"),
    ("subscription_events", "subscription_id", "subscriptions", "subscription_id"),
    ("payments", "subscription_id", "subscriptions", "subscription_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _tagged(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def check_unique_keys(raw: RawTables) -> DataFrame:
    return _union([_tagged(q.check_unique(raw.table(t), c), t, c).select(
        "table_name", "column_name", F.col("key_value").cast("bigint").alias("key_value"), "n_rows")
        for t, c in PRIMARY_KEYS])


def check_not_null_keys(raw: RawTables) -> DataFrame:
    counts = _union([_tagged(q.count_nulls(raw.table(t), c), t, c) for t, c in PRIMARY_KEYS])
    return counts.filter(F.col("null_rows") > 0)


def check_accepted_values(raw: RawTables) -> DataFrame:
    return _union([_tagged(q.check_accepted_values(raw.table(t), c, values), t, c)
                   for t, c, values in ACCEPTED_VALUES])


def check_relationships(raw: RawTables) -> DataFrame:
    return _union([_tagged(q.check_relationships(raw.table(t), c, raw.table(pt), pc), t, c).select(
        "table_name", "column_name", F.col("key_value").cast("bigint").alias("key_value"), "n_rows")
        for t, c, pt, pc in RELATIONSHIPS])


def quality_report(raw: RawTables) -> DataFrame:
    """All sixteen checks, one row each, with the failure count and pass flag."""
    rows = []
    for t, c in PRIMARY_KEYS:
        rows.append(q.check_unique(raw.table(t), c).agg(F.count(F.lit(1)).alias("failures"))
                    .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                            F.lit("unique").alias("check_name"), "failures"))
        rows.append(q.count_nulls(raw.table(t), c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"),
            F.col("null_rows").alias("failures")))
    for t, c, values in ACCEPTED_VALUES:
        rows.append(q.check_accepted_values(raw.table(t), c, values).agg(F.count(F.lit(1)).alias("failures"))
                    .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                            F.lit("accepted_values").alias("check_name"), "failures"))
    for t, c, pt, pc in RELATIONSHIPS:
        rows.append(q.check_relationships(raw.table(t), c, raw.table(pt), pc)
                    .agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("failures"))
                    .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                            F.lit("relationships").alias("check_name"), "failures"))
    report = _union(rows)
    return report.select("table_name", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
                         (F.col("failures") == 0).alias("passed"))


def _member(df: DataFrame, column: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Add ``flag``: the value of ``column`` exists among the parent keys.

    Only the keys are held in memory; the rows pass by them unsorted, however many share a key.
    """
    keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    keys = keys.hint("broadcast" if fits_broadcast(keys) else "shuffle_hash").withColumn(flag, F.lit(True))
    joined = df.join(keys, F.col(column) == F.col("_pk"), "left")
    return joined.drop("_pk").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _reasons(*rules) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def quarantine_rules(raw: RawTables) -> dict[str, DataFrame]:
    """Raw rows of subscriptions, events and payments with the list of rules each fails."""
    subs = _member(_member(raw.subscriptions, "customer_id", raw.customers, "customer_id", "_has_customer"),
                   "plan_id", raw.plans, "plan_id", "_has_plan")
    subs = subs.select(*raw.subscriptions.columns, _reasons(
        ("null_start_date", F.col("start_date").isNull()),
        ("unknown_customer", ~F.col("_has_customer")),
        ("unknown_plan", ~F.col("_has_plan")),
        ("bad_status", q.not_in(("active", "canceled", "superseded"), clean_lower("status")))).alias("reasons"))
    events = _member(raw.subscription_events, "subscription_id", raw.subscriptions, "subscription_id", "_has_sub")
    events = events.select(*raw.subscription_events.columns, _reasons(
        ("unknown_subscription", ~F.col("_has_sub")),
        ("bad_event_type", q.not_in(("created", "upgraded", "downgraded", "canceled", "reactivated"),
                                    clean_lower("event_type")))).alias("reasons"))
    pays = _member(raw.payments, "subscription_id", raw.subscriptions, "subscription_id", "_has_sub")
    pays = pays.select(*raw.payments.columns, _reasons(
        ("null_key", F.col("payment_id").isNull()),
        ("unknown_subscription", ~F.col("_has_sub")),
        ("null_amount", F.col("amount").isNull()),
        ("bad_status", q.not_in(("succeeded", "failed", "refunded"), clean_lower("status")))).alias("reasons"))
    return {"subscriptions": subs, "subscription_events": events, "payments": pays}


def staging_quarantine(raw: RawTables, target: str) -> DataFrame:
    """Write accepted rows and quarantined rows (with reasons) per table under ``target``
    and return the failure counts per table and reason, read from what was written."""
    counts = []
    for table, ruled in quarantine_rules(raw).items():
        accepted_path = f"{target}/accepted/{table}"
        quarantine_path = f"{target}/quarantine/{table}"
        ruled.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(accepted_path)
        ruled.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
        written = ruled.sparkSession.read.parquet(quarantine_path)
        counts.append(written.select(F.lit(table).alias("table_name"), F.explode("reasons").alias("reason"))
                      .groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("failed_rows")))
    return _union(counts)


# ---------------------------------------------------------------- SQL statements

_CLEAN = "lower(trim({c}, (' ' || chr(160))))"

CHECK_UNIQUE_KEYS_SQL = statement(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS key_value, count(*) AS n_rows FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in PRIMARY_KEYS))

CHECK_NOT_NULL_KEYS_SQL = statement("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS null_rows FROM {t} WHERE {c} IS NULL"
    for t, c in PRIMARY_KEYS) + ") x WHERE null_rows > 0")

CHECK_ACCEPTED_VALUES_SQL = statement(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_CLEAN.format(c=c)} AS value, count(*) AS n_rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND {_CLEAN.format(c=c)} NOT IN ({', '.join(repr(v) for v in vals)}) "
    f"GROUP BY 3" for t, c, vals in ACCEPTED_VALUES))

CHECK_RELATIONSHIPS_SQL = statement(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS key_value, count(*) AS n_rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {c}"
    for t, c, pt, pc in RELATIONSHIPS))

QUALITY_REPORT_SQL = statement("SELECT *, failures = 0 AS passed FROM (" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS check_name, "
     f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
     for t, c in PRIMARY_KEYS]
    + [f"SELECT '{t}', '{c}', 'not_null', (SELECT count(*) FROM {t} WHERE {c} IS NULL)" for t, c in PRIMARY_KEYS]
    + [f"SELECT '{t}', '{c}', 'accepted_values', (SELECT count(DISTINCT {_CLEAN.format(c=c)}) FROM {t} "
       f"WHERE {c} IS NOT NULL AND {_CLEAN.format(c=c)} NOT IN ({', '.join(repr(v) for v in vals)}))"
       for t, c, vals in ACCEPTED_VALUES]
    + [f"SELECT '{t}', '{c}', 'relationships', (SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
       f"(SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL))" for t, c, pt, pc in RELATIONSHIPS]) + ") r")

STAGING_QUARANTINE_SQL = statement(f"""
WITH s AS (
  SELECT [CASE WHEN start_date IS NULL THEN 'null_start_date' END,
          CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers
                                                               WHERE customer_id IS NOT NULL)
               THEN 'unknown_customer' END,
          CASE WHEN plan_id IS NULL OR plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)
               THEN 'unknown_plan' END,
          CASE WHEN coalesce({_CLEAN.format(c='status')} NOT IN ('active', 'canceled', 'superseded'), true)
               THEN 'bad_status' END] AS r FROM subscriptions),
e AS (
  SELECT [CASE WHEN subscription_id IS NULL OR subscription_id NOT IN (SELECT subscription_id FROM subscriptions
                                                                       WHERE subscription_id IS NOT NULL)
               THEN 'unknown_subscription' END,
          CASE WHEN coalesce({_CLEAN.format(c='event_type')} NOT IN
                             ('created', 'upgraded', 'downgraded', 'canceled', 'reactivated'), true)
               THEN 'bad_event_type' END] AS r FROM subscription_events),
p AS (
  SELECT [CASE WHEN payment_id IS NULL THEN 'null_key' END,
          CASE WHEN subscription_id IS NULL OR subscription_id NOT IN (SELECT subscription_id FROM subscriptions
                                                                       WHERE subscription_id IS NOT NULL)
               THEN 'unknown_subscription' END,
          CASE WHEN amount IS NULL THEN 'null_amount' END,
          CASE WHEN coalesce({_CLEAN.format(c='status')} NOT IN ('succeeded', 'failed', 'refunded'), true)
               THEN 'bad_status' END] AS r FROM payments),
u AS (SELECT 'subscriptions' AS table_name, unnest(r) AS reason FROM s
      UNION ALL SELECT 'subscription_events', unnest(r) FROM e
      UNION ALL SELECT 'payments', unnest(r) FROM p)
SELECT table_name, reason, count(*) AS failed_rows FROM u WHERE reason IS NOT NULL GROUP BY 1, 2""")

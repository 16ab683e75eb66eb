"""The full warehouse build: staging and intermediate views, published marts, quality suite.

Models are built in dependency order. Staging and intermediate models are
session views; marts are published as versioned Parquet tables (see
``subrev.sources.publish``), so readers see either the previous build or the
new one and a build that stops part-way can simply be run again.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.operators.fingerprint import fingerprint
from subrev.plans import quality
from subrev.plans.models import Models
from subrev.sources.publish import current_path, publish, read_current
from subrev.sources.tables import RawTables

# Models in dependency order: (name, layer, kind).
MODELS = (
    ("stg_customers", "staging", "view"),
    ("stg_plans", "staging", "view"),
    ("stg_subscriptions", "staging", "view"),
    ("stg_subscription_events", "staging", "view"),
    ("stg_payments", "staging", "view"),
    ("int_subscription_periods", "intermediate", "view"),
    ("int_customer_cohorts", "intermediate", "view"),
    ("int_mrr_movements", "intermediate", "view"),
    ("dim_plans", "marts", "table"),
    ("dim_customers", "marts", "table"),
    ("fct_mrr_by_month", "marts", "table"),
    ("fct_churn", "marts", "table"),
    ("fct_payments", "marts", "table"),
)

MARTS = tuple(name for name, _, kind in MODELS if kind == "table")

# Models read by more than one mart; kept for the duration of a build.
SHARED = ("stg_subscriptions", "stg_payments", "int_mrr_movements")


def build_id() -> str:
    """A version label that sorts in build order."""
    return f"{time.time_ns():020d}"


def build(raw: RawTables, target: str, version: str | None = None) -> DataFrame:
    """Rebuild every model from ``raw`` and publish the marts under ``target/<mart>``.

    Returns one row per model with its layer, kind and row count; the data
    quality suite is published next to the marts as ``quality_report``.
    """
    spark = raw.spark
    version = version or build_id()
    models = Models(raw)
    shared = {}
    for name in SHARED:
        shared[name] = getattr(models, name).persist(StorageLevel.MEMORY_AND_DISK)
        models.__dict__[name] = shared[name]
    report = []
    try:
        for name, layer, kind in MODELS:
            df = getattr(models, name)
            if kind == "view":
                df.createOrReplaceTempView(name)
                report.append((name, layer, kind, spark.table(name).count()))
            else:
                path = publish(df, f"{target}/{name}", version)
                spark.read.parquet(path).createOrReplaceTempView(name)
                report.append((name, layer, kind, spark.read.parquet(path).count()))
        publish(quality.quality_report(raw), f"{target}/quality_report", version)
    finally:
        for df in shared.values():
            df.unpersist()
    return spark.createDataFrame(report, "model string, layer string, kind string, row_count bigint")


def verify_marts(raw: RawTables, target: str) -> DataFrame:
    """Compare every published mart with its query over ``raw``: row count and
    multiset equality, by fingerprints, so each query runs once and no mart is shuffled."""
    spark = raw.spark
    models = Models(raw)
    shared = {name: getattr(models, name).persist(StorageLevel.MEMORY_AND_DISK) for name in SHARED}
    models.__dict__.update(shared)
    rows = []
    try:
        for name in MARTS:
            expected = getattr(models, name)
            if current_path(spark, f"{target}/{name}") is None:
                rows.append((name, 0, False))
                continue
            written = read_current(spark, f"{target}/{name}").select(*expected.columns)
            found = fingerprint(written)
            rows.append((name, found[0], found == fingerprint(expected)))
    finally:
        for df in shared.values():
            df.unpersist()
    return spark.createDataFrame(rows, "mart string, row_count bigint, rows_equal boolean")


def mart_row_counts(target: str, spark) -> DataFrame:
    """Row counts of the currently published marts."""
    rows = [(name, read_current(spark, f"{target}/{name}").count()) for name in MARTS]
    return spark.createDataFrame(rows, "mart string, row_count bigint").withColumn("row_count", F.col("row_count"))

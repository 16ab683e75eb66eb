"""CSV exchange, raw loading, versioned publishing and replayable merges."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from subrev.operators.fingerprint import fingerprint
from subrev.plans import staging, warehouse
from subrev.sources.upsert import LatestVersionTable
from tests.raw_rows import PAYMENTS, d, golden


def fresh():
    return tempfile.mkdtemp(prefix="subrev-test-")


def test_latest_version_table_replay_and_order(spark):
    rows = [(1, 10, Decimal("5"), "USD", "failed", d("2024-01-01")),
            (1, 10, Decimal("5"), "USD", "succeeded", d("2024-01-03")),
            (2, 11, Decimal("7"), "USD", "succeeded", d("2024-01-02")),
            (None, 12, None, "USD", "failed", d("2024-01-02")),
            (2, 11, Decimal("7"), "USD", "refunded", d("2024-01-05"))]
    df = spark.createDataFrame(rows, PAYMENTS)
    days = sorted({r[5] for r in rows})
    root = fresh()
    table = LatestVersionTable(spark, root, ["payment_id"], staging.PAYMENT_VERSION_ORDER)
    for day in reversed(days):
        table.merge(df.filter(F.col("payment_date") == F.lit(day)))
    before = sorted(map(str, table.read().collect()))
    table.merge(df.filter(F.col("payment_date") == F.lit(days[1])))  # a replay
    assert sorted(map(str, table.read().collect())) == before
    table.compact()
    assert sorted(map(str, table.read().collect())) == before
    assert sorted(map(str, LatestVersionTable(spark, root, ["payment_id"], staging.PAYMENT_VERSION_ORDER)
                      .read().collect())) == before
    assert before == sorted(map(str, staging.stg_payments(df).collect()))


def test_warehouse_build_twice_gives_same_tables(spark):
    raw = golden(spark)
    target = fresh()
    first = sorted(tuple(r) for r in warehouse.build(raw, target).collect())
    second = sorted(tuple(r) for r in warehouse.build(raw, target).collect())
    assert first == second
    assert len(first) == 13
    assert all(r.rows_equal for r in warehouse.verify_marts(raw, target).collect())
    assert os.path.isdir(f"{target}/quality_report")


def test_quarantine_splits_every_raw_row_once(spark):
    from subrev.plans import quality
    from subrev.sources.tables import RawTables
    from tests.conftest import sf_dir

    raw = RawTables.parquet(spark, sf_dir("odd"))
    target = fresh()
    counts = {(r.table_name, r.reason): r.failed_rows for r in quality.staging_quarantine(raw, target).collect()}
    for table in ("subscriptions", "subscription_events", "payments"):
        accepted = spark.read.parquet(f"{target}/accepted/{table}")
        rejected = spark.read.parquet(f"{target}/quarantine/{table}")
        assert accepted.count() + rejected.count() == raw.table(table).count()
        assert rejected.filter(F.size("reasons") == 0).count() == 0
        per_reason = rejected.select(F.explode("reasons").alias("r")).groupBy("r").count().collect()
        assert {(table, r["r"]): r["count"] for r in per_reason} == {k: v for k, v in counts.items() if k[0] == table}


def test_batch_delivered_again_with_more_rows_adds_them(spark):
    rows = [(i, 10, Decimal(i), "USD", "succeeded", d("2024-01-01")) for i in range(1, 5)]
    table = LatestVersionTable(spark, fresh(), ["payment_id"], staging.PAYMENT_VERSION_ORDER)
    for part in (rows[:2], rows[:3], rows[1:]):
        table.merge(spark.createDataFrame(part, PAYMENTS))
    assert sorted(r.payment_id for r in table.read().collect()) == [1, 2, 3, 4]


def test_fingerprints_tell_tables_apart(spark):
    def of(*rows):
        return fingerprint(spark.createDataFrame(rows, "a string, b string"))

    assert of(("x", None), ("y", "z"), ("y", "z")) == of(("y", "z"), ("x", None), ("y", "z"))
    others = [of(), of(("x", None)), of((None, "x")), of(("x", None), ("x", None)), of(("x", "")), of((None, None))]
    assert len(set(others)) == len(others)

"""The cash forecast against what customers paid, and its features on rows worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subrev import jobs
from subrev.plans.models import Models
from subrev.plans.params import CASH_CUTOFF, CASH_HORIZON_DAYS
from subrev.sources.tables import RawTables
from tests.conftest import sf_dir
from tests.raw_rows import CATALOG, CUSTOMERS, PAYMENTS, PLANS, SUBSCRIPTIONS, d


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_past(spark, size):
    m = Models.parquet(spark, sf_dir(size))
    got = {r.customer_id: r.predicted_cash for r in jobs.customer_cash_forecast(spark, sf_dir(size)).collect()}
    assert len(got) == m.stg_customers.where(F.col("signup_date") <= CASH_CUTOFF).count()
    assert all(v is not None and v >= 0 for v in got.values())
    day = F.datediff("payment_date", F.lit(CASH_CUTOFF))
    owners = m.stg_subscriptions.select("subscription_id", "customer_id").distinct()
    cash = m.stg_payments.where("status = 'succeeded'").join(owners, "subscription_id").groupBy("customer_id").agg(
        F.sum(F.when(day.between(1, CASH_HORIZON_DAYS), F.col("amount"))).alias("paid"),
        F.sum(F.when(day.between(1 - CASH_HORIZON_DAYS, 0), F.col("amount"))).alias("before")).collect()
    paid, before = ({r.customer_id: float(r[k] or 0) for r in cash} for k in ("paid", "before"))
    error = sum(abs(v - paid.get(c, 0)) for c, v in got.items())
    naive = sum(abs(before.get(c, 0) - paid.get(c, 0)) for c in got)
    total = sum(paid.get(c, 0) for c in got)
    print(size, error / naive, sum(got.values()) / total)
    assert error <= 0.6 * naive
    assert abs(sum(got.values()) - total) <= 0.2 * total


def staged(spark, payments=()):
    customers = [(1, d("2023-01-01"), None, "US", None, None), (2, d("2024-12-01"), None, "US", None, None),
                 (3, d("2025-01-01"), None, "US", None, None)]
    subs = [(10, 1, 2, d("2023-01-15"), d("2024-08-15"), "superseded"), (11, 1, 5, d("2024-08-15"), None, "active"),
            (20, 2, 4, d("2024-12-01"), d("2025-01-10"), "canceled")]
    m = Models(RawTables.of(
        spark, customers=spark.createDataFrame(customers, CUSTOMERS), plans=spark.createDataFrame(CATALOG, PLANS),
        subscriptions=spark.createDataFrame(subs, SUBSCRIPTIONS), payments=spark.createDataFrame(payments, PAYMENTS)))
    return m.stg_customers, m.stg_subscriptions, m.stg_plans, m.stg_payments

"""Reports without a single exact answer, checked against exact brute-force values."""

import math

import pytest
from pyspark.sql import functions as F

from subrev import jobs
from subrev.plans.models import Models
from tests.conftest import sf_dir

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_paying_customers_within_five_percent(spark, dataset):
    folder = sf_dir(dataset)
    m = Models.parquet(spark, folder)
    exact = {r.payment_month: r.n for r in
             m.stg_payments.filter(F.col("status") == "succeeded")
             .join(m.stg_subscriptions.select("subscription_id", "customer_id"), "subscription_id")
             .groupBy(F.trunc("payment_date", "month").alias("payment_month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.payment_month: r.approx_customers for r in jobs.approx_paying_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_ltv_percentiles_within_one_point_of_rank(spark, dataset):
    folder = sf_dir(dataset)
    values = [r.lifetime_value for r in Models.parquet(spark, folder).dim_customers.collect()]
    got = {r.percentile: r.value for r in jobs.ltv_percentiles_approx(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert _rank_ok(values, v, q)


@pytest.mark.parametrize("dataset", DATASETS)
def test_payment_quantiles_by_plan(spark, dataset):
    folder = sf_dir(dataset)
    m = Models.parquet(spark, folder)
    plan = m.stg_subscriptions.groupBy("subscription_id").agg(F.min("plan_id").alias("plan_id"))
    rows = (m.stg_payments.filter((F.col("status") == "succeeded") & F.col("amount").isNotNull())
            .join(plan, "subscription_id", "left").select("plan_id", "amount").collect())
    by_plan = {}
    for r in rows:
        by_plan.setdefault(r.plan_id, []).append(r.amount)
    got = {r.plan_id: r for r in jobs.payment_amount_quantiles_by_plan(spark, folder).collect()}
    assert set(got) == set(by_plan)
    for p, values in by_plan.items():
        assert got[p].n_payments == len(values)
        assert _rank_ok(values, got[p].median, 0.5)
        assert _rank_ok(values, got[p].p95, 0.95)


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_subscriptions(spark, dataset):
    folder = sf_dir(dataset)
    raw = Models.parquet(spark, folder).raw.payments
    n = raw.count()
    counts = {r.subscription_id: r["count"] for r in raw.groupBy("subscription_id").count().collect()}
    got = {r.subscription_id: r.approx_rows for r in jobs.heavy_subscriptions_approx(spark, folder).collect()}
    for sub, c in counts.items():
        if c >= 0.01 * n:
            assert sub in got
        if c < 0.005 * n:
            assert sub not in got
    for sub, est in got.items():
        assert abs(est - counts[sub]) <= 0.001 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_stratified_sample_bounds_and_repeatability(spark, dataset):
    folder = sf_dir(dataset)
    population = Models.parquet(spark, folder).stg_payments
    strata = {r.status: r["count"] for r in population.groupBy("status").count().collect()}
    sample = jobs.stratified_payment_sample(spark, folder)
    rows = [tuple(r) for r in sample.collect()]
    assert len(rows) == len(set(rows))
    assert population.exceptAll(sample).count() == population.count() - len(rows)
    per = {}
    for r in rows:
        per[r[4]] = per.get(r[4], 0) + 1
    for status, n in strata.items():
        k = per.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
        if n >= 1000:
            assert k >= 1
    assert sorted(rows, key=str) == sorted((tuple(r) for r in jobs.stratified_payment_sample(spark, folder).collect()),
                                           key=str)


def test_revenue_concentration_against_sorted_values(spark):
    folder = sf_dir("odd")
    values = sorted((r.lifetime_value for r in Models.parquet(spark, folder).dim_customers.collect()), reverse=True)
    total = sum(values)
    for r in jobs.revenue_concentration(spark, folder).collect():
        k = math.ceil(round(r.fraction * len(values), 9))
        assert r.top_customers == k
        assert r.top_ltv == sum(values[:k])
        assert abs(r.share - float(sum(values[:k])) / float(total)) < 1e-12


def test_forecast_is_twelve_months_after_history(spark):
    rows = jobs.mrr_forecast_12m(spark, sf_dir("sf0.001")).orderBy("step").collect()
    assert [r.step for r in rows] == list(range(1, 13))
    assert rows[0].month.isoformat() == "2025-07-01"
    assert all(r.forecast_mrr >= 0 and r.forecast_subscriptions >= 0 for r in rows)

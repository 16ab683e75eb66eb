"""Month-end series worked by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from subrev.plans.month_end import cohort_retention, mrr_by_channel_month, mrr_by_country_month, mrr_point_in_time


def test_months_before_the_first_month_end_in_force_are_zero(spark):
    day = dt.date
    periods = spark.createDataFrame(
        [(1, 1, day(2023, 1, 5), day(2023, 1, 20), Decimal("10.00")), (2, 2, day(2023, 3, 2), day(9999, 12, 31), Decimal("20.00"))],
        "subscription_id long, customer_id long, start_date date, valid_date date, mrr decimal(10,2)")
    rows = mrr_point_in_time(periods, (day(2023, 1, 1), day(2023, 3, 1))).orderBy("month").collect()
    assert [(r.month, r.active_subscriptions, r.mrr) for r in rows] == [
        (day(2023, 1, 1), 0, 0), (day(2023, 2, 1), 0, 0), (day(2023, 3, 1), 1, Decimal("20.00"))]


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to be copied to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def customer_months(spark):
    """Customer 3 is unknown; it and customer 1 hold two months."""
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    return spark.createDataFrame(
        [(1, january, Decimal("10.00")), (1, february, Decimal("30.00")), (2, january, Decimal("0.00")),
         (3, january, Decimal("5.00")), (3, february, Decimal("5.00"))], "customer_id long, month date, mrr decimal(38,2)")


def months_are_sorted(df):
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_country_months_are_not_sorted_for_the_lookup(spark, large_tables):
    customers = spark.createDataFrame([(1, "DE"), (2, "DE")], "customer_id long, country string")
    found = mrr_by_country_month(customer_months(spark), customers)
    assert not months_are_sorted(found)
    assert {(r.month.month, r.country, r.customers, r.mrr) for r in found.collect()} == {
        (1, "DE", 1, 10), (2, "DE", 1, 30), (1, None, 1, 5), (2, None, 1, 5)}


def test_channel_months_are_not_sorted_for_the_lookup(spark, large_tables):
    customers = spark.createDataFrame([(1, "ads"), (2, "ads")], "customer_id long, acquisition_channel string")
    found = mrr_by_channel_month(customer_months(spark), customers)
    assert not months_are_sorted(found)
    assert {(r.month.month, r.acquisition_channel, r.paying_customers, r.mrr) for r in found.collect()} == {
        (1, "ads", 1, 10), (2, "ads", 1, 30), (1, None, 1, 5), (2, None, 1, 5)}


def test_retained_months_are_not_sorted_for_the_lookup(spark, large_tables):
    january = dt.date(2023, 1, 1)
    cohorts = spark.createDataFrame([(1, january), (2, january)], "customer_id long, cohort_month date")
    found = cohort_retention(cohorts, customer_months(spark), dt.date(2023, 2, 1))
    # The few totals per cohort and month may still be sorted.
    assert "ShuffledHashJoin [customer_id" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.months_since_signup, r.cohort_size, r.retained_customers, r.mrr) for r in found.collect()} == {
        (0, 2, 2, 10), (1, 2, 1, 30)}

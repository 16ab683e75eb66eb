"""A hand-checked history run through the models; expected values are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from subrev.plans import customer_reports, event_reports, lifecycle, month_end
from subrev.plans.models import Models
from tests.raw_rows import golden


@pytest.fixture(scope="module")
def models(spark):
    return Models(golden(spark))


def D(x):
    return Decimal(str(x))


def test_mrr_bridge(models):
    rows = [tuple(r) for r in models.fct_mrr_by_month.collect()]
    assert rows == [
        (dt.date(2023, 1, 1), D(164), D(0), D(0), D(0), D(0), D(164), D(164)),
        (dt.date(2023, 2, 1), D(0), D(34), D(0), D(0), D(149), D(-115), D(49)),
        (dt.date(2023, 4, 1), D(0), D(0), D(0), D(37), D(0), D(-37), D(12)),
        (dt.date(2023, 6, 1), D(0), D(0), D(0), D(0), D(0), D(0), D(12)),
    ]


def test_customer_dimension(models):
    got = {r.customer_id: r for r in models.dim_customers.collect()}
    assert (got[1].country, got[1].initial_tier, got[1].initial_mrr) == ("US", "1", D(15))
    assert (got[1].total_subscriptions, got[1].lifetime_value, got[1].is_currently_active) == (3, D(208), True)
    assert (got[2].acquisition_channel, got[2].initial_tier, got[2].lifetime_value) == ("unknown", "3", D(468))
    assert got[3].acquisition_channel == " social "
    assert (got[3].lifetime_value, got[3].is_currently_active) == (D(0), False)
    assert (got[4].initial_tier, got[4].total_subscriptions, got[4].is_currently_active) == (None, 0, False)


def test_churn_and_payments(models):
    churn = sorted(tuple(r) for r in models.fct_churn.collect())
    assert churn == [(dt.date(2023, 2, 1), "3", 1, D(149)), (dt.date(2023, 4, 1), "0", 1, D(0))]
    pays = models.fct_payments.collect()
    assert len(pays) == 7
    assert sum(r.is_successful_payment for r in pays) == 5
    assert sum(r.amount for r in pays if r.is_successful_payment) == D(691)
    assert sum(r.lifetime_value for r in models.dim_customers.collect()) == D(676)


def test_point_in_time_mrr(models):
    pit = {r.month: r.mrr for r in month_end.mrr_point_in_time(models.int_subscription_periods).collect()}
    # The series ends with the month of the latest start or end date (May).
    assert sorted(pit) == [dt.date(2023, m, 1) for m in range(1, 6)]
    assert [pit[dt.date(2023, m, 1)] for m in range(1, 6)] == [D(164), D(49), D(49), D(12), D(51)]


def test_billing_schedule(models):
    charges = lifecycle.billing_schedule(models.int_subscription_periods, models.stg_plans,
                                         as_of=dt.date(2023, 6, 30)).collect()
    assert len(charges) == 9
    assert sum(r.amount for r in charges) == D(1087)


def test_late_events(models):
    audit = {r.event_month: r for r in event_reports.late_event_audit(models.raw.subscription_events).collect()}
    assert audit[dt.date(2023, 2, 1)].late_events == 1
    assert audit[dt.date(2023, 1, 1)].late_events == 1
    assert audit[dt.date(2023, 1, 1)].crossed_month == 1
    assert audit[dt.date(2023, 2, 1)].max_lag_days == 5


def test_ltv_channel_groups_keep_padding(models):
    groups = {r.acquisition_channel for r in customer_reports.ltv_by_channel(models.dim_customers).collect()}
    assert groups == {"organic", "unknown", " social ", "partner"}

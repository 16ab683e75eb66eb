"""Seasonality, ranges of the MRR forecast and paths to churn on rows with known answers."""

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal

import pytest

from subrev import jobs
from subrev.plans import intermediate, staging
from subrev.plans.churn_paths import churn_path_patterns, journeys
from subrev.plans.forecast_ranges import mrr_forecast_ranges
from subrev.plans.models import Models
from subrev.plans.signup_seasonality import SIGNUP_SEASONALITY_SQL, signup_seasonality
from tests.compare import check_against_sql
from tests.conftest import sf_dir
from tests.raw_rows import CATALOG, EVENTS, PLANS, SUBSCRIPTIONS, d, ts


def months(first_year, count):
    return [dt.date(first_year + n // 12, n % 12 + 1, 1) for n in range(count)]


def signups(spark, counts):
    rows = [(month,) for month, n in counts for _ in range(n)]
    return spark.createDataFrame(rows, "signup_date date")


def test_seasonal_factors_are_recovered(spark):
    usual = {1: 15, 7: 5}
    got = signup_seasonality(signups(spark, [(m, usual.get(m.month, 10)) for m in months(2021, 36)])).collect()
    assert len(got) == 36
    for row in got:
        assert row.seasonal_factor == pytest.approx(usual.get(row.month.month, 10) / 10)
        assert row.adjusted_signups == pytest.approx(10)
    assert [r.trend for r in sorted(got)] == [None] * 6 + [10.0] * 24 + [None] * 6


def test_short_or_empty_histories_have_no_factors(spark):
    got = sorted(signup_seasonality(signups(spark, [(d("2024-01-01"), 2), (d("2024-03-01"), 1)])).collect())
    assert list(map(tuple, got)) == [(d("2024-01-01"), 2, None, None, None), (d("2024-02-01"), 0, None, None, None),
                                     (d("2024-03-01"), 1, None, None, None)]
    assert signup_seasonality(signups(spark, [])).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_seasonality_matches_sql(spark, sf):
    check_against_sql(jobs.signup_seasonality(spark, sf_dir(sf)), SIGNUP_SEASONALITY_SQL, sf_dir(sf))


def priced(spark, rows):
    plans = staging.stg_plans(spark.createDataFrame(CATALOG, PLANS))
    return intermediate.int_subscription_periods(staging.stg_subscriptions(spark.createDataFrame(rows, SUBSCRIPTIONS)), plans)


def test_steady_growth_is_forecast_exactly(spark):
    rows = [(n, n, 2, month, None, "active") for n, month in enumerate(months(2022, 30), 1)]  # 15 more each month
    got = mrr_forecast_ranges(priced(spark, rows), d("2023-12-31"), d("2024-06-30")).collect()
    assert len(got) == 7 * 6
    for row in got:
        expected = 15.0 * ((row.month.year - 2022) * 12 + row.month.month)
        assert (row.low_mrr, row.forecast_mrr, row.high_mrr) == pytest.approx((expected,) * 3)
        assert row.actual_mrr == (Decimal(expected) if row.month <= d("2024-06-01") else None)


def test_forecast_ignores_what_comes_after_its_cutoff(spark):
    before = [(n, n, 2 + n % 3, month, None, "active") for n, month in enumerate(months(2022, 24), 1)]
    later = [(100 + n, 1, 8, d("2024-01-05"), None, "active") for n in range(20)]
    ended = [(*row[:4], d("2024-02-01"), "canceled") for row in before]
    first, second = ([row[:5] for row in sorted(mrr_forecast_ranges(priced(spark, rows), d("2023-12-31"), last).collect())
                      if row.cutoff == d("2023-12-31")]
                     for rows, last in ((before, d("2023-12-31")), (ended + later, d("2024-06-30"))))
    assert first == second and len(first) == 6


def test_forecast_without_history(spark):
    got = mrr_forecast_ranges(priced(spark, [(1, 1, 2, d("2023-12-01"), None, "active")]), d("2023-12-31"), d("2023-12-31"))
    assert {tuple(row)[2:] for row in got.collect()} == {(15.0, 15.0, 15.0, None)}
    nothing = mrr_forecast_ranges(priced(spark, []), d("2023-12-31"), d("2023-12-31"))
    assert {tuple(row)[2:] for row in nothing.collect()} == {(0.0, 0.0, 0.0, None)}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_ranges_hold_most_of_the_actual_mrr(spark, sf):
    rows = jobs.mrr_forecast_ranges(spark, sf_dir(sf)).collect()
    assert len(rows) == 19 * 6
    assert all(0 <= r.low_mrr <= r.forecast_mrr <= r.high_mrr for r in rows)
    known = [r for r in rows if r.actual_mrr is not None]
    assert sum(r.low_mrr <= r.actual_mrr <= r.high_mrr for r in known) >= 0.65 * len(known)
    assert sum(r.high_mrr - r.low_mrr for r in known) <= 0.2 * float(sum(r.actual_mrr for r in known))


def test_paths_to_churn(spark):
    subs = staging.stg_subscriptions(spark.createDataFrame(
        [(n, n % 10, 2, d("2024-01-01"), None, "active") for n in (1, 1, 2, 3, 11)], SUBSCRIPTIONS))
    moves = [
        (1, 1, "created", "2024-01-01", None, "2"), (2, 11, "upgraded", "2024-02-01", "2", "4"),
        (3, 1, "canceled", "2024-03-01", "4", None), (4, 1, "reactivated", "2024-04-01", None, "2"),
        (5, 2, "created", "2024-01-01", None, "2"), (6, 2, "canceled", "2024-01-01", "2", None),
        (7, 3, "canceled", "2024-01-01", "2", None),  # a churn without steps
        (8, 3, "created", "2024-01-02", None, "77"), (9, 3, "paused", "2024-01-03", "2", "2"),
        (10, 99, "created", "2024-01-02", None, "2"),  # no such subscription
    ]
    rows = [(i, s, kind, d(day), old, new, ts("2024-06-01 00:00:00")) for i, s, kind, day, old, new in moves]
    rows.append((5, 2, "created", d("2024-01-01"), None, "8", ts("2024-05-01 00:00:00")))  # put right by the later delivery
    arrived = staging.arrived_events(spark.createDataFrame(rows + rows[:2], EVENTS))
    plans = staging.stg_plans(spark.createDataFrame(CATALOG, PLANS))
    assert sorted((r.steps, r.churned) for r in journeys(arrived, subs, plans).collect()) == [
        (["new:1"], True), (["new:1", "expansion:2"], True), (["new:unknown"], False), (["reactivation:1"], False)]
    got = {r.pattern: tuple(r)[1:] for r in churn_path_patterns(arrived, subs, plans).collect()}
    assert got == {"new:1": (2, 2, 1.0, 2.0), "expansion:2": (1, 1, 1.0, 2.0), "new:1 > expansion:2": (1, 1, 1.0, 2.0),
                   "new:unknown": (1, 0, 0.0, 0.0), "reactivation:1": (1, 0, 0.0, 0.0)}
    assert churn_path_patterns(arrived.limit(0), subs, plans).count() == 0


def test_patterns_equal_all_subsequences(spark):
    m = Models.parquet(spark, sf_dir("sf0.01"))
    tables = staging.arrived_events(m.raw.subscription_events), m.stg_subscriptions, m.stg_plans
    walked = journeys(*tables).collect()
    found, churned = Counter(), Counter()
    for row in walked:
        for pattern in {p for n in range(len(row.steps)) for p in itertools.combinations(row.steps, n + 1)}:
            found[" > ".join(pattern)] += 1
            churned[" > ".join(pattern)] += row.churned
    expected = {p: (n, churned[p]) for p, n in found.items() if n * 500 >= len(walked)}
    assert {r.pattern: (r.journeys, r.churned) for r in churn_path_patterns(*tables).collect()} == expected

"""Operators checked against brute-force computations on rows built in the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from subrev.operators import inforce
from subrev.operators.dedup import first_per_key
from subrev.operators.ranking import rank_descending
from subrev.operators.windows import days_with_match
from subrev.plans import lifecycle
from tests.raw_rows import CATALOG, PLANS, d


def test_first_per_key_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, d("2024-01-01"), d("2024-01-02")]),
             rnd.choice([None, 5, 6]), rnd.choice(["a", "b", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k bigint, day date, n bigint, s string")
    got = {r.k: tuple(r) for r in first_per_key(df, ["k"], [("day", True), ("n", False), ("s", False)]).collect()}

    def key(r):
        return ((r[1] is None, -(r[1].toordinal()) if r[1] else 0), (r[2] is None, r[2] or 0),
                (r[3] is None, r[3] or ""))
    want = {}
    for r in sorted(rows, key=key):
        want.setdefault(r[0], r)
    assert got == want


def test_first_per_key_deals_keys_among_tasks(spark):
    """No task has to sort a large part of the table."""
    first = first_per_key(spark.range(8000).selectExpr("id div 2 as k", "id as n"), ["k"], [("n", True)])
    sizes = [row["count"] for row in first.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_rank_descending_positions_and_running_totals(spark):
    rnd = random.Random(3)
    values = [Decimal(rnd.choice([0, 0, 0, 5, 10, 12, 99])) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(10,2)")
    ranked = sorted((r.position, r.v, r.running_total) for r in rank_descending(df, "v", partitions=7).collect())
    ordered = sorted(values, reverse=True)
    assert [p for p, _, _ in ranked] == list(range(1, len(values) + 1))
    assert [v for _, v, _ in ranked] == ordered
    running = 0
    for (_, _, total), v in zip(ranked, ordered):
        running += v
        assert total == running


def test_days_with_match_window(spark):
    probe = spark.createDataFrame([(1, d("2024-01-10")), (1, d("2024-02-10")), (2, d("2024-01-10"))],
                                  "k bigint, day date")
    targets = spark.createDataFrame([(1, d("2024-01-11")), (1, d("2024-02-10")), (2, d("2024-01-25"))],
                                    "k bigint, day date")
    got = {(r.k, r.day): r.hit for r in
           days_with_match(probe, ["k"], "day", targets, "day", 1, 14, "hit").collect()}
    assert got == {(1, d("2024-01-10")): True, (1, d("2024-02-10")): False, (2, d("2024-01-10")): False}


def test_days_with_match_ignores_nulls(spark):
    rows = spark.createDataFrame([(None, d("2024-01-10")), (1, None), (1, None), (None, None), (1, d("2024-01-10"))],
                                 "k bigint, day date")
    got = sorted(((r.k, r.day, r.hit) for r in days_with_match(rows, ["k"], "day", rows, "day", 0, 5, "hit").collect()), key=str)
    assert got == sorted([(None, d("2024-01-10"), False), (1, None, False), (None, None, False),
                          (1, d("2024-01-10"), True)], key=str)


def test_in_force_counts_match_month_end_scan(spark):
    rnd = random.Random(11)
    periods = []
    for i in range(200):
        start = dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randint(0, 700))
        end = None if rnd.random() < 0.3 else start + dt.timedelta(days=rnd.randint(0, 400))
        periods.append((i, rnd.randint(1, 20), start, end or dt.date(2099, 12, 31), Decimal(rnd.choice([0, 15, 49]))))
    df = spark.createDataFrame(periods, "subscription_id bigint, customer_id bigint, start_date date, "
                                        "valid_date date, mrr decimal(10,2)")
    first, last = dt.date(2022, 1, 1), dt.date(2024, 6, 1)
    segs = inforce.segments(inforce.month_deltas(df, [], {"mrr": F.col("mrr")}), [], ["mrr"])
    got = {r.month: (r.in_force, r.mrr) for r in inforce.expand_months(segs, first, last, keep_empty=True).collect()}
    distinct = {r.month: r.entities for r in inforce.distinct_in_force(df, "customer_id", [], first, last).collect()}
    m = first
    while m <= last:
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        end_day = nxt - dt.timedelta(days=1)
        live = [p for p in periods if p[2] <= end_day < p[3]]
        assert got[m][0] == len(live)
        assert got[m][1] == sum(p[4] for p in live)
        assert distinct.get(m, 0) == len({p[1] for p in live})
        m = nxt


def test_billing_day_never_recovers(spark):
    periods = spark.createDataFrame(
        [(1, 1, 2, "1", Decimal("15"), d("2023-01-31"), None, d("2099-12-31"), "active"),
         (2, 1, 3, "1", Decimal("12"), d("2024-02-29"), None, d("2099-12-31"), "active")],
        "subscription_id bigint, customer_id bigint, plan_id bigint, tier string, mrr decimal(10,2), "
        "start_date date, end_date date, valid_date date, status string")
    plans = spark.createDataFrame(CATALOG, PLANS).select("plan_id", "billing_interval")
    due = sorted((r.subscription_id, r.due_date, r.amount) for r in
                 lifecycle.billing_schedule(periods, plans, as_of=dt.date(2025, 3, 31)).collect())
    monthly = [x[1] for x in due if x[0] == 1]
    assert monthly[:4] == [d("2023-01-31"), d("2023-02-28"), d("2023-03-28"), d("2023-04-28")]
    assert monthly[-1] == d("2025-03-28")
    annual = [(x[1], x[2]) for x in due if x[0] == 2]
    assert annual == [(d("2024-02-29"), Decimal("144.00")), (d("2025-02-28"), Decimal("144.00"))]


def test_transition_projection_matches_matrix_power(spark):
    import numpy as np

    matrix = spark.createDataFrame(
        [("a", "a", 0.9), ("a", "b", 0.05), ("a", "churned", 0.05), ("b", "b", 0.8), ("b", "a", 0.1),
         ("b", "churned", 0.1), ("churned", "churned", 1.0)], "src string, dst string, p double")
    start = spark.createDataFrame([("a", 100.0), ("b", 50.0), ("churned", 0.0)], "state string, x double")
    got = {(r.step, r.state): r.x for r in lifecycle.project(matrix, start, 3).collect()}
    p = np.array([[0.9, 0.05, 0.05], [0.1, 0.8, 0.1], [0.0, 0.0, 1.0]])
    x = np.array([100.0, 50.0, 0.0])
    for k in range(1, 4):
        x = x @ p
        for i, s in enumerate(["a", "b", "churned"]):
            assert abs(got[(k, s)] - x[i]) < 1e-9


def test_split_hot_join_equals_plain_join(spark):
    # One key holds half of the rows; NULL keys and keys missing from the small side are kept.
    big_rows = [(7, i) for i in range(500)] + [(k % 40, i) for k, i in zip(range(500), range(500, 1000))]
    big_rows += [(None, 2000), (999, 2001)]
    big = spark.createDataFrame(big_rows, "k bigint, v bigint")
    small = spark.createDataFrame([(k, f"c{k}") for k in range(40)] + [(7, "again")], "k bigint, c string")
    from subrev.operators.skew import split_hot_join

    for how in ("left", "inner"):
        got = sorted(map(str, split_hot_join(big, small, "k", how).select("k", "v", "c").collect()))
        want = sorted(map(str, big.join(small, "k", how).select("k", "v", "c").collect()))
        assert got == want


def test_max_before_is_strictly_earlier(spark):
    from subrev.operators.ranking import max_before

    rnd = random.Random(5)
    rows = [(rnd.randint(0, 60), rnd.randint(0, 1000)) for _ in range(400)]
    df = spark.createDataFrame(rows, "t bigint, v bigint")
    got = sorted((r.t, r.v, r.seen) for r in max_before(df, "t", "v", "seen", partitions=5).collect())
    want = sorted((t, v, max((v2 for t2, v2 in rows if t2 < t), default=None)) for t, v in rows)
    assert got == want


def test_first_per_key_all_descending_puts_nulls_last(spark):
    rows = [(1, "b", 2), (1, None, 9), (1, "b", 3), (2, None, 1), (2, "a", 0)]
    df = spark.createDataFrame(rows, "k bigint, s string, n bigint")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], [("s", True), ("n", True)]).collect())
    assert got == [(1, "b", 3), (2, "a", 0)]


def test_overlapping_periods_against_all_pairs(spark):
    rnd = random.Random(13)
    rows = []
    for i in range(150):
        start = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 500))
        end = None if rnd.random() < 0.2 else start + dt.timedelta(days=rnd.randint(0, 120))
        rows.append((i, rnd.randint(1, 12), 1, start, end, "active"))
    rows.append((900, 1, 1, d("2023-05-01"), d("2023-06-01"), "superseded"))
    rows.append((901, 1, 1, d("2023-06-01"), None, "active"))  # touches 900, does not overlap it
    subs = spark.createDataFrame(rows, "subscription_id bigint, customer_id bigint, plan_id bigint, "
                                       "start_date date, end_date date, status string")
    got = {(r.customer_id, r.subscription_id_a, r.subscription_id_b): r.overlap_days
           for r in lifecycle.overlapping_periods_check(subs).collect()}
    far = dt.date(2099, 12, 31)
    want = {}
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0]:
                days = (min(a[4] or far, b[4] or far) - max(a[3], b[3])).days
                if days > 0:
                    want[(a[1], a[0], b[0])] = days
    assert got == want
    assert (1, 900, 901) not in got


def test_billing_reconciliation_sums_both_sides_together(spark):
    schedule = spark.createDataFrame([(1, d("2024-01-05"), Decimal(10)), (1, d("2024-02-05"), Decimal(10)), (None, d("2024-01-05"), Decimal(10))],
                                     "subscription_id bigint, due_date date, amount decimal(12,2)")
    payments = spark.createDataFrame([(1, d("2024-01-06"), Decimal(4), "succeeded"), (1, d("2024-01-07"), Decimal(6), "succeeded"),
                                      (1, d("2024-02-07"), Decimal(9), "failed"), (None, d("2024-01-07"), Decimal(7), "succeeded")],
                                     "subscription_id bigint, payment_date date, amount decimal(10,2), status string")
    found = lifecycle.billing_reconciliation(schedule, payments)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(row) for row in found.collect()} == {
        (1, d("2024-01-01"), Decimal(10), Decimal(10), "matched"), (1, d("2024-02-01"), Decimal(10), Decimal(0), "missing"),
        (None, d("2024-01-01"), Decimal(10), Decimal(0), "missing"), (None, d("2024-01-01"), Decimal(0), Decimal(7), "unexpected")}

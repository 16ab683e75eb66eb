"""Features of the churn score, worked out by hand for two cutoffs."""

import datetime as dt
from decimal import Decimal

from subrev.plans.forecast import churn_features, churn_labels

FIRST, SECOND = dt.date(2023, 3, 31), dt.date(2023, 6, 30)


def test_features_of_several_cutoffs_come_from_one_reading(spark):
    day = dt.date
    periods = spark.createDataFrame(
        [(10, 1, 1, day(2023, 1, 5), day(2099, 12, 31), Decimal("10.00")),
         (20, 2, 1, day(2023, 2, 1), day(2023, 5, 1), Decimal("20.00")),
         (30, 3, 1, day(2023, 6, 1), day(2099, 12, 31), Decimal("0.00"))],
        "subscription_id long, customer_id long, plan_id long, start_date date, valid_date date, mrr decimal(10,2)")
    movements = spark.createDataFrame(
        [(1, "new", day(2023, 1, 5)), (2, "new", day(2023, 2, 1)), (2, "churn", day(2023, 5, 1)),
         (3, "new", day(2023, 6, 1))], "customer_id long, movement_type string, event_date date")
    payments = spark.createDataFrame(
        [(10, "failed", day(2023, 1, 5)), (10, "succeeded", day(2023, 4, 5)), (10, "succeeded", day(2023, 7, 5)),
         (20, "succeeded", day(2023, 3, 1))], "subscription_id long, status string, payment_date date")
    plans = spark.createDataFrame([(1, "annual")], "plan_id long, billing_interval string")
    customers = spark.createDataFrame([(1, day(2023, 1, 1)), (2, day(2023, 1, 31))], "customer_id long, signup_date date")

    rows = churn_features(periods, movements, payments, plans, customers, [FIRST, SECOND]).collect()
    found = {(r.cutoff, r.customer_id): (r.mrr, r.is_free, r.tenure_months, r.months_on_plan, r.movements, r.failed_90d,
                                         r.succeeded_90d, r.days_since_movement) for r in rows}
    assert len(rows) == 4
    assert found == {
        (FIRST, 1): (10, 0, 2, 2, 1, 1, 0, 85), (FIRST, 2): (20, 0, 2, 1, 1, 0, 1, 58),
        (SECOND, 1): (10, 0, 5, 5, 1, 0, 1, 176), (SECOND, 3): (0, 1, 0, 0, 1, 0, 0, 29)}

    labels = churn_labels(movements, FIRST, SECOND, horizon_days=90).collect()
    assert [(r.customer_id, r.cutoff, r.label) for r in labels] == [(2, FIRST, 1.0)]

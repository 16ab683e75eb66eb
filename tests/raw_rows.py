"""Small raw tables built in the tests, typed like the exported Parquet tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from subrev.sources.tables import RawTables

CUSTOMERS = "customer_id bigint, signup_date date, acquisition_channel string, country string, " \
            "company_size string, email string"
PLANS = "plan_id bigint, plan_name string, tier string, monthly_price decimal(10,2), billing_interval string"
SUBSCRIPTIONS = "subscription_id bigint, customer_id bigint, plan_id bigint, start_date date, end_date date, " \
                "status string"
EVENTS = "event_id bigint, subscription_id bigint, event_type string, event_date date, previous_plan_id string, " \
         "new_plan_id string, loaded_at timestamp_ntz"
PAYMENTS = "payment_id bigint, subscription_id bigint, amount decimal(10,2), currency string, status string, " \
           "payment_date date"


def d(s: str | None):
    return dt.date.fromisoformat(s) if s else None


def ts(s: str):
    return dt.datetime.fromisoformat(s)


# A plan catalog with free, monthly and annual plans over five tiers.
CATALOG = [
    (1, "Free", "0", Decimal("0"), "monthly"),
    (2, "Starter", "1", Decimal("15"), "monthly"),
    (3, "Starter Annual", "1", Decimal("12"), "annual"),
    (4, "Pro", "2", Decimal("49"), "monthly"),
    (5, "Pro Annual", "2", Decimal("39"), "annual"),
    (6, "Business", "3", Decimal("149"), "monthly"),
    (7, "Business Annual", "3", Decimal("119"), "annual"),
    (8, "Enterprise", "4", Decimal("499"), "monthly"),
]


def golden(spark) -> RawTables:
    """A hand-checked history: four customers, six periods, nine events (one orphan,
    one unfamiliar type) and payments with a duplicate and a re-sent id."""
    customers = [
        (1, d("2023-01-10"), "organic", " US ", "1-10", "a@example.com"),
        (2, d("2023-01-31"), None, "GB", "11-50", "b@example.com"),
        (3, d("2023-02-05"), " social ", "DE", "51-200", "c@example.com"),
        (4, d("2023-04-01"), "partner", "FR", "1-10", "d@example.com"),
    ]
    subs = [
        (10, 1, 2, d("2023-01-10"), d("2023-02-10"), "superseded"),
        (11, 1, 4, d("2023-02-10"), d("2023-04-10"), "superseded"),
        (12, 1, 3, d("2023-04-10"), None, " Active "),
        (20, 2, 6, d("2023-01-31"), d("2023-02-28"), "canceled"),
        (21, 2, 5, d("2023-05-28"), None, "active"),
        (30, 3, 1, d("2023-02-05"), d("2023-04-05"), "canceled"),
    ]
    events = [
        (1, 10, "created", d("2023-01-10"), None, "2", ts("2023-01-10 00:00:00")),
        (2, 11, " Upgraded", d("2023-02-10"), "2", "4", ts("2023-02-15 00:00:00")),
        (3, 12, "downgraded", d("2023-04-10"), "4", "3", ts("2023-04-10 00:00:00")),
        (4, 20, "created", d("2023-01-31"), " ", "6", ts("2023-02-03 00:00:00")),
        (5, 20, "canceled", d("2023-02-28"), "6", None, ts("2023-02-28 00:00:00")),
        (6, 9999, "reactivated", d("2023-05-28"), None, "5", ts("2023-05-28 00:00:00")),
        (7, 30, "created", d("2023-02-05"), None, "1", ts("2023-02-05 00:00:00")),
        (8, 30, "canceled", d("2023-04-05"), "1", None, ts("2023-04-05 00:00:00")),
        (9, 12, "paused", d("2023-06-10"), "3", None, ts("2023-06-10 00:00:00")),
    ]
    payments = [
        (100, 10, Decimal("15"), "USD", "succeeded", d("2023-01-10")),
        (100, 10, Decimal("15"), "USD", "succeeded", d("2023-01-10")),
        (101, 11, Decimal("49"), "usd", "failed", d("2023-02-10")),
        (101, 11, Decimal("49"), "usd", " Succeeded", d("2023-02-12")),
        (102, 11, Decimal("49"), "USD", "refunded", d("2023-03-10")),
        (103, 12, Decimal("144"), "USD", "succeeded", d("2023-04-10")),
        (104, 20, Decimal("149"), "USD", "failed", d("2023-01-31")),
        (105, 21, Decimal("468"), "USD", "succeeded", d("2023-05-28")),
        (106, 8888, Decimal("15"), "USD", "succeeded", d("2023-03-01")),
    ]
    return RawTables.of(
        spark,
        customers=spark.createDataFrame(customers, CUSTOMERS),
        plans=spark.createDataFrame(CATALOG, PLANS),
        subscriptions=spark.createDataFrame(subs, SUBSCRIPTIONS),
        subscription_events=spark.createDataFrame(events, EVENTS),
        payments=spark.createDataFrame(payments, PAYMENTS),
    )

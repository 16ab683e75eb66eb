"""Service spells, month closes and repaired orphans; expected values are worked out by hand."""

from decimal import Decimal

from subrev.plans import staging
from subrev.plans.models import Models
from subrev.plans.month_close import month_close_restatements
from subrev.plans.orphan_repair import orphan_event_repair, repaired_events
from subrev.plans.service_spells import customer_service_spells
from subrev.sources.tables import RawTables
from tests.raw_rows import CATALOG, EVENTS, PLANS, SUBSCRIPTIONS, d, ts


def periods(spark, rows):
    return staging.stg_subscriptions(spark.createDataFrame(rows, SUBSCRIPTIONS))


def test_spells_merge_periods(spark):
    subs = periods(spark, [
        (1, 1, 2, d("2024-01-01"), d("2024-03-01"), "superseded"),  # holds the next two
        (2, 1, 2, d("2024-01-05"), d("2024-01-10"), "superseded"),
        (3, 1, 2, d("2024-01-20"), d("2024-01-25"), "superseded"),
        (4, 1, 2, d("2024-03-01"), d("2024-04-01"), "canceled"),  # begins the day the first ends
        (5, 1, 2, d("2024-04-11"), None, "active"),
        (5, 1, 2, d("2024-04-11"), None, "active"),
        (6, 1, 2, d("2025-08-01"), d("2025-09-01"), "active"),
        (7, 2, 2, d("2024-01-01"), d("2024-01-01"), "canceled"),  # covers no day
        (8, 2, 2, None, d("2024-01-01"), "canceled"),
        (9, 2, 2, d("2025-07-05"), None, "active"),
    ])
    assert sorted(map(tuple, customer_service_spells(subs).collect())) == [
        (1, d("2024-01-01"), d("2024-04-01"), 4, 91, None),
        (1, d("2024-04-11"), None, 2, 446, 10),
        (2, d("2025-07-05"), None, 1, 0, None)]
    assert customer_service_spells(subs.limit(0)).count() == 0


def test_late_events_restate_closed_months(spark):
    subs = periods(spark, [(n, n, 2, d("2024-01-01"), None, "active") for n in (1, 2, 3)])
    events = spark.createDataFrame([
        (1, 1, "created", d("2024-01-03"), None, "2", ts("2024-01-03 10:00:00")),  # 15
        (2, 2, "created", d("2024-01-30"), None, "4", ts("2024-02-05 23:59:59")),  # 49, just before the close
        (3, 3, "created", d("2024-01-31"), None, "6", ts("2024-02-06 00:00:00")),  # 149, just after it
        (4, 1, "upgraded", d("2024-02-10"), "2", "4", ts("2024-05-20 00:00:00")),  # 34, in no close of these months
        (5, 2, "canceled", d("2024-04-02"), "4", None, ts("2024-04-02 00:00:00")),  # -49
        (6, 99, "created", d("2024-06-01"), None, "8", ts("2024-06-01 00:00:00")),  # no such subscription
    ], EVENTS)
    plans = staging.stg_plans(spark.createDataFrame(CATALOG, PLANS))
    got = month_close_restatements(staging.arrived_events(events), subs, plans).collect()
    assert sorted(map(tuple, got)) == [(d(month), *map(Decimal, values)) for month, *values in (
        ("2024-01-01", 64, 213, 64, 213, 149),
        ("2024-02-01", 0, 34, 213, 247, 34),
        ("2024-04-01", -49, -49, 164, 198, 34))]


def test_orphans_find_their_period(spark):
    subs = [
        (1, 1, 2, d("2024-01-01"), d("2024-02-01"), "canceled"),
        (2, 2, 4, d("2024-01-05"), None, "active"),
        (3, 3, 4, d("2024-01-06"), None, "active"),
        (4, 4, 4, d("2024-01-06"), None, "active"),
        (5, 5, 6, d("2024-01-07"), None, "active"),
        (6, 6, 6, d("2024-01-08"), None, "active"),
    ]
    events = [
        (10, 91, " Canceled", d("2024-02-01"), " 2", None, ts("2024-02-01 00:00:00")),
        (11, 1, "created", d("2024-01-01"), None, "2", ts("2024-01-01 00:00:00")),
        (12, 92, "created", d("2024-01-09"), None, "4", ts("2024-01-05 00:00:00")),  # put right by the next delivery
        (12, 92, "created", d("2024-01-05"), None, "4", ts("2024-01-06 00:00:00")),
        (13, 93, "created", d("2024-01-06"), None, "4", ts("2024-01-06 00:00:00")),  # two periods fit
        (14, 94, "created", d("2024-01-07"), None, "6", ts("2024-01-07 00:00:00")),  # two orphans, one period
        (15, 95, "reactivated", d("2024-01-07"), None, "6", ts("2024-01-07 00:00:00")),
        (16, 6, "created", d("2024-01-08"), None, "6", ts("2024-01-08 00:00:00")),
        (17, 97, "created", d("2024-01-08"), None, "6", ts("2024-01-08 00:00:00")),  # that period has its event
        (18, 98, "created", d("2024-01-05"), None, None, ts("2024-01-08 00:00:00")),
        (19, 99, "paused", d("2024-01-05"), None, "4", ts("2024-01-08 00:00:00")),
    ]
    raw = RawTables.of(spark, plans=spark.createDataFrame(CATALOG, PLANS), subscriptions=spark.createDataFrame(subs, SUBSCRIPTIONS),
                       subscription_events=spark.createDataFrame(events, EVENTS))
    repairs = orphan_event_repair(staging.arrived_events(raw.subscription_events), Models(raw).stg_subscriptions)
    assert sorted(map(tuple, repairs.collect())) == [
        (10, 1, "matched", 1), (12, 1, "matched", 2), (13, 2, "ambiguous", None), (14, 1, "ambiguous", None),
        (15, 1, "ambiguous", None), (17, 0, "unmatched", None), (18, 0, "unmatched", None)]

    repaired = repaired_events(raw.subscription_events, repairs)
    assert repaired.count() == len(events)
    raw.frames["subscription_events"] = repaired
    counted = {r.event_id: r.customer_id for r in Models(raw).int_mrr_movements.collect()}
    assert counted == {10: 1, 11: 1, 12: 2, 16: 6}

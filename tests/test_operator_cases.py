"""Single-operator cases with expected values worked out by hand.

All tickets, customers, products and bookings here are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.conftest import make_sources
from tests.test_scenarios import EVENT_TYPES
from turnstile.operators import churn, facts, snapshot, state
from turnstile.plans import quality
from turnstile.session import run_folder

AS_OF = date(2024, 4, 30)
LOADED = datetime(2024, 5, 1)


def _joined(k, item=None, day=date(2024, 1, 10)):
    item = 100 + k if item is None else item
    return [
        (k, item, 1, day, "09:00:00", None, 0, LOADED),
        (k, item, 2, day, "09:00:00", Decimal("20.00"), 0, LOADED),
    ]


def test_annual_ticket_lapses_in_candidates_but_stays_active(spark):
    events = _joined(1) + [(1, 101, 3, date(2024, 2, 10), "09:00:00", Decimal("20.00"), 0, LOADED)]
    src = make_sources(spark, {
        "pass_events": events, "event_types": EVENT_TYPES,
        "tickets": [(1, "1001-1", None, "Annual", date(2024, 1, 10))],
        "revenue": [(1, 501, 1, 1, 0, 7, 8, 1, 101, datetime(2024, 1, 10), Decimal("20.00"))],
        "products": [(1, "Gold Membership", "Monthly", None)],
    })
    st = state.ticket_state(src.pass_events, src.event_types)
    assert [(r["cancel_action"], r["cancel_date"]) for r in churn.cancel_candidates(st, AS_OF).collect()] == [
        ("Lapsed", date(2024, 3, 14))
    ]
    assert [r["event_status"] for r in churn.active_status(st, src.tickets, AS_OF).collect()] == [1]
    assert snapshot.member_snapshot(src, AS_OF).count() == 0


def test_purchaser_fallback_applies_to_the_key(spark):
    # Ticket 1: revenue customer -1 -> check-in purchaser 55.
    # Ticket 2: revenue customer NULL -> check-in purchaser 55.
    # Ticket 3: revenue customer 77 is not a customer -> NULL, no second try.
    events = _joined(1) + _joined(2) + _joined(3)
    revenue = [
        (k, 501, cust, k, 0, 7, 8, 1, 100 + k, datetime(2024, 1, 10), Decimal("20.00"))
        for k, cust in ((1, -1), (2, None), (3, 77))
    ]
    attendance = [
        (k, 501, 55, 66, 9, date(2024, 2, 1), datetime(2024, 2, 1, 10), LOADED) for k in (1, 2, 3)
    ]
    src = make_sources(spark, {
        "pass_events": events, "event_types": EVENT_TYPES, "revenue": revenue, "attendance": attendance,
        "tickets": [(k, f"{1000 + k}-1", None, "Monthly", date(2024, 1, 10)) for k in (1, 2, 3)],
        "customers": [(-1, "UNKNOWN", date(2020, 1, 1)), (55, "BUYER", date(2020, 1, 1)), (66, "KID", date(2020, 1, 1))],
    })
    st = state.ticket_state(src.pass_events, src.event_types)
    got = {r["sk_ticket"]: (r["purchase_key"], r["customer_purchase"], r["customer_jumper"])
           for r in snapshot.ticket_customers(st, src).collect()}
    assert got == {1: (55, "BUYER", "KID"), 2: (55, "BUYER", "KID"), 3: (77, None, "KID")}


def test_product_scope(spark):
    names = {
        1: ("Gold Membership", "Monthly"),
        2: ("Gold Membership", None),
        3: ("Gold Membership", "ANNUAL"),
        4: ("Day Pass", "Monthly"),
        5: ("Gold Membership Activation Fee", "Monthly"),
        6: ("Membership Activation Fee Waived", "Monthly"),
        7: ("Gold membership ", "Annual "),
    }
    tickets = list(range(1, 10))
    events = [e for k in tickets for e in _joined(k)]
    revenue = [
        (k, 501, 1, k, 0, 7, 8, k if k <= 7 else 9999, 100 + k, datetime(2024, 1, 10), Decimal("20.00"))
        for k in tickets if k != 9
    ]
    src = make_sources(spark, {
        "pass_events": events, "event_types": EVENT_TYPES, "revenue": revenue,
        "tickets": [(k, f"{1000 + k}-1", None, "monthly", date(2024, 1, 10)) for k in tickets],
        "products": [(p, n, g, None) for p, (n, g) in names.items()],
    })
    st = state.ticket_state(src.pass_events, src.event_types)
    scope = snapshot.monthly_memberships(snapshot.ticket_dimensions(st, src), src.tickets)
    assert sorted(r["sk_ticket"] for r in scope.collect()) == [1, 6, 7]


def test_ticket_copies_and_key_conflicts(spark):
    events = _joined(1) + _joined(2, item=102) + _joined(3, item=103)
    tickets = [
        (1, "1001-1", None, "Monthly", date(2024, 1, 10)),
        (1, "1001-1", None, "Monthly", date(2024, 1, 10)),
        (2, "2002-1", None, "Monthly", date(2024, 1, 10)),
        (3, "2002-1", None, "Monthly", date(2024, 1, 10)),
    ]
    revenue = [(k, 501, 1, k, 0, 7, 8, 1, 100 + k, datetime(2024, 1, 10), Decimal("20.00")) for k in (1, 2, 3)]
    src = make_sources(spark, {
        "pass_events": events, "event_types": EVENT_TYPES, "tickets": tickets, "revenue": revenue,
        "products": [(1, "Gold Membership", "Monthly", None)],
    })
    report = snapshot.member_snapshot(src, AS_OF).collect()
    assert sorted((r["sk_ticket"], r["ticketid"]) for r in report) == [(1, "1001-1"), (2, "2002-1"), (3, "2002-1")]
    assert {r["bookingid"] for r in report} == {"1001", "2002"}


def test_latest_revenue_ties(spark):
    revenue = [
        (1, 501, 1, 10, 0, 7, 8, 1, 900, datetime(2024, 1, 10), Decimal("20.00")),
        (1, 502, 1, 12, 0, 7, 8, 1, 900, datetime(2024, 1, 10), Decimal("20.00")),
        (1, 503, 1, 99, 0, 7, 8, 1, 900, None, Decimal("20.00")),
    ]
    src = make_sources(spark, {"revenue": revenue})
    (row,) = facts.latest_revenue(src.revenue).collect()
    assert (row["sk_booking"], row["sk_location"]) == (12, 502)


def test_attendance_summary_days_and_latest(spark):
    rows = [
        (1, 501, 5, 6, 7, date(2024, 2, 1), datetime(2024, 2, 1, 9), LOADED),
        (1, 501, 5, 8, 7, date(2024, 2, 1), datetime(2024, 2, 1, 18), LOADED),
        (1, 501, 9, 10, None, date(2024, 2, 3), datetime(2024, 2, 4, 0, 30), LOADED),
        (1, 501, 9, 10, None, date(2024, 2, 3), None, LOADED),
    ]
    src = make_sources(spark, {"attendance": rows})
    (row,) = facts.attendance_summary(src.attendance).collect()
    assert row["checkin_count"] == 2
    assert (row["sk_purchasingcustomer"], row["sk_jumpercustomer"], row["sk_household"]) == (9, 10, None)
    assert row["date_last_checkin"] == date(2024, 2, 3)


def test_nth_per_key_keeps_first_rows_in_order(spark):
    from pyspark.sql import functions as F

    from turnstile.functions.ordering import nth_per_key

    df = spark.createDataFrame([(1, 5), (1, 7), (1, None), (2, 3)], "k int, v int")
    got = sorted(tuple(r) for r in nth_per_key(df, ["k"], [F.col("v").desc_nulls_last()], 2).collect())
    assert got == [(1, 5, 2), (1, 7, 1), (2, 3, 1)]


def test_average_dues_are_rounded_once(spark):
    # Made-up payments whose mean, 1.00499975, is just under half a cent.
    start = date(2000, 1, 1)
    cents = [100] * 10_001 + [101] * 10_000
    events = [(1, 10, 1, start, "09:00:00", None, 0, datetime(2024, 5, 1))]
    events += [
        (1, 10, 3, start + timedelta(days=i % 400), "10:00:00", Decimal(c) / 100, 0, datetime(2024, 5, 1))
        for i, c in enumerate(cents)
    ]
    src = make_sources(spark, {"pass_events": events, "event_types": EVENT_TYPES})
    assert state.ticket_state(src.pass_events, src.event_types).first()["recurr_avg_dues"] == Decimal("1.00")


def test_clean_events_need_no_quarantine(spark):
    events = [(1, 10, 1, date(2024, 1, 1), "09:00:00", None, 0, datetime(2024, 1, 1))]
    src = make_sources(spark, {"pass_events": events, "event_types": EVENT_TYPES})
    clean, quarantined = quality.write_quarantine(src, run_folder(spark, "quarantine_test"))
    assert spark.read.parquet(quarantined).count() == 0
    assert spark.read.parquet(clean).columns == src.pass_events.columns
    assert spark.read.parquet(clean).count() == 1

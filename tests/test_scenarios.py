"""Lifecycle scenarios with expected report values worked out by hand.

Every ticket is monthly, sold as an in-scope membership product, and starts
with a creation and an initial payment on 2024-01-10 09:00. Later events
happen at 12:00 unless stated. The report date is 2024-04-30. The event
type table here ranks ties by type key. Tickets, customers and amounts are
made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.conftest import make_sources
from turnstile.operators import churn, snapshot, state

AS_OF = date(2024, 4, 30)

EVENT_TYPES = [
    (1, "Creation", 1, 1), (2, "Initial Payment", 1, 2), (3, "Recurring Payment", 1, 3),
    (4, "Missed Payment", 0, 4), (5, "Assumed Tokenization Issue", 0, 5),
    (6, "Declined Payment", 0, 6), (7, "Refund", 0, 7), (8, "Pending Cancellation", 1, 8),
    (9, "Upgraded From Active", 0, 9), (10, "Upgraded From Inactive", 0, 10),
    (11, "Assumed Cancelled", 0, 11), (12, "Default Cancelled", 0, 12), (13, "Cancelled", 0, 13),
    (14, "Resumed", 1, 14), (15, "Paused", 0, 15), (16, "Transferred", None, 16),
]
PAY, DECLINED, MISSED, REFUND, PENDING = 3, 6, 4, 7, 8
UPGRADED, ASSUMED, DEFAULT_CANCEL, CANCELLED, RESUMED, PAUSED = 9, 11, 12, 13, 14, 15


def d(mmdd: str) -> date:
    return date.fromisoformat(f"2024-{mmdd}")


# ticket: ([(type, mm-dd, time)], [(feed status, mm-dd)], expected)
# expected: cancel_reason, date_cancel, date_termination, cancel_days,
#           recurr_next_pay_date, status_proj, status_active
SCENARIOS = {
    1: ([(PAY, "04-10", None)], [], (None, None, None, None, "05-10", 1, 1)),
    2: ([], [], ("Lapsed", "02-12", "02-12", 33, None, 0, 0)),
    3: ([(PAY, "03-28", None)], [], ("Lapsed", "04-30", "04-30", 111, None, 0, 0)),
    4: ([(PAY, "03-29", None)], [], (None, None, None, None, "04-29", 1, 1)),
    5: ([(PAY, "03-31", None)], [], (None, None, None, None, "04-30", 1, 1)),
    6: ([(PAY, "02-10", None), (DECLINED, "03-10", None)], [], ("Payment Issue", "03-10", "03-10", 60, None, 0, 0)),
    7: ([(REFUND, "02-15", None)], [], ("Refund", "02-15", "02-15", 36, None, 0, 0)),
    8: ([(PAY, "04-10", None), (PENDING, "04-20", None)], [], ("Cancel Requested", "04-20", None, 101, None, 0, 1)),
    9: ([(PAY, "02-10", None), (PENDING, "02-20", None)], [], ("Cancel Requested", "02-20", None, 41, None, 0, 0)),
    10: ([(PAY, "02-10", None), (PENDING, "02-20", None), (CANCELLED, "03-10", None)], [],
         ("Cancel Requested", "02-20", "03-10", 41, None, 0, 0)),
    11: ([(PAY, "02-10", None), (CANCELLED, "03-01", None)], [], ("Cancel Requested", "02-10", "03-01", 31, None, 0, 0)),
    12: ([(MISSED, "02-10", None), (DEFAULT_CANCEL, "03-01", None)], [], ("Payment Issue", "02-10", "02-10", 31, None, 0, 0)),
    13: ([(ASSUMED, "02-20", None), (CANCELLED, "03-01", None)], [], ("Cancel Assumed", "02-20", "03-01", 41, None, 0, 0)),
    14: ([(DEFAULT_CANCEL, "02-20", None), (CANCELLED, "03-01", None)], [], ("Cancelled", "02-20", "03-01", 41, None, 0, 0)),
    15: ([(REFUND, "02-15", None), (CANCELLED, "03-01", None)], [], ("Refund", "02-15", "02-15", 36, None, 0, 0)),
    16: ([(PAY, "02-10", None), (CANCELLED, "03-01", None), (REFUND, "03-10", None)], [],
         ("Cancel Requested", "02-10", "03-01", 31, None, 0, 0)),
    17: ([(PAY, "02-10", "08:00:00"), (CANCELLED, "02-10", None), (REFUND, "02-15", None)], [],
         ("Refund", "02-15", "02-15", 36, None, 0, 0)),
    18: ([(CANCELLED, "03-01", None), (PAY, "04-10", None)], [], (None, None, None, None, "05-10", 1, 1)),
    19: ([(UPGRADED, "02-20", None)], [], ("Upgraded", "02-20", "02-20", 41, None, 0, 0)),
    20: ([(UPGRADED, "02-20", None), (PAY, "04-10", None)], [], (None, None, None, None, "05-10", 1, 1)),
    21: ([(PAY, "04-10", None)], [("Terminated", "04-15")], ("Term Roller", "04-15", "04-15", 96, "05-10", 0, 0)),
    22: ([(PAY, "04-10", None)], [("Upgraded", "04-15")], ("Upgraded", "04-15", "04-15", 96, "05-10", 0, 0)),
    23: ([(PAY, "02-10", None)], [("Terminated", "02-20")], ("Lapsed", "03-14", "03-14", 64, None, 0, 0)),
    24: ([(PAY, "04-10", None)], [("Terminated", "01-05")], ("Term Roller", "01-05", "01-05", 0, "05-10", 0, 0)),
    25: ([(PAY, "04-10", None)], [(None, "04-15")], (None, None, None, 96, "05-10", 1, 1)),
    26: ([(PAY, "04-10", None)], [("Terminated", "02-20"), ("Active", "04-15")], (None, None, None, None, "05-10", 1, 1)),
    27: ([(PAUSED, "02-20", None)], [], (None, None, None, None, "02-10", 1, 0)),
    28: ([(PAY, "04-10", None), (CANCELLED, "04-20", None), (RESUMED, "04-20", None)], [],
         (None, None, None, None, "05-10", 1, 1)),
}

LOADED = datetime(2024, 5, 1)


def scenario_rows() -> dict[str, list[tuple]]:
    events, tickets, revenue, feed, bookings = [], [], [], [], []
    for k, (later, feed_rows, _) in SCENARIOS.items():
        item = 100 + k
        events.append((k, item, 1, d("01-10"), "09:00:00", None, 0, LOADED))
        events.append((k, item, 2, d("01-10"), "09:00:00", Decimal("29.99"), 0, LOADED))
        for etype, day, at in later:
            value = Decimal("29.99") if etype == PAY else (Decimal("-29.99") if etype == REFUND else None)
            events.append((k, item, etype, d(day), at or "12:00:00", value, int(etype == REFUND), LOADED))
        ticketid = f"{1000 + k}-1"
        tickets.append((k, ticketid, None, "Monthly", d("01-10")))
        revenue.append((k, 501, 1, k, 0, 7, 8, 1, item, datetime(2024, 1, 10, 9), Decimal("29.99")))
        bookings.append((k, "Online"))
        for status, day in feed_rows:
            feed.append((ticketid, status, datetime.fromisoformat(f"2024-{day}T10:00:00")))
    return {
        "pass_events": events,
        "event_types": EVENT_TYPES,
        "tickets": tickets,
        "revenue": revenue,
        "status_feed": feed,
        "products": [(1, "Gold Membership", "Monthly", Decimal("29.99"))],
        "locations": [(501, 1, "North", "Flagship", date(2020, 1, 1))],
        "bookings": bookings,
        "customers": [(1, "C1", date(2020, 1, 1))],
        "attendance": [],
    }


@pytest.fixture(scope="module")
def report(spark):
    src = make_sources(spark, scenario_rows())
    return {r["sk_ticket"]: r for r in snapshot.member_snapshot(src, AS_OF).collect()}


@pytest.mark.parametrize("ticket", sorted(SCENARIOS))
def test_scenario(report, ticket):
    reason, cancel, term, days, next_pay, proj, active = SCENARIOS[ticket][2]
    row = report[ticket]
    assert row["cancel_reason"] == reason
    assert row["date_cancel"] == (d(cancel) if cancel else None)
    assert row["date_termination"] == (d(term) if term else None)
    assert row["cancel_days"] == days
    assert row["recurr_next_pay_date"] == (d(next_pay) if next_pay else None)
    assert row["status_proj"] == proj
    assert row["status_active"] == active


def test_every_scenario_reported_once(report):
    assert sorted(report) == sorted(SCENARIOS)


def test_upgrade_dates(report):
    assert report[19]["date_upgrade"] == d("02-20")
    assert report[20]["date_upgrade"] is None
    assert report[22]["date_upgrade"] is None


def test_refund_after_cut_not_counted(report):
    assert report[16]["refund_count"] is None
    assert report[17]["refund_count"] == 1


def test_counts_null_without_rows(report):
    row = report[2]
    assert row["recurr_pay_count"] is None
    assert row["recurr_avg_dues"] is None
    assert row["refund_count"] is None
    assert row["checkin_count"] is None


def _state_of(spark, events):
    rows = scenario_rows()
    rows["pass_events"] = events
    src = make_sources(spark, rows)
    return {r["sk_ticket"]: r for r in state.ticket_state(src.pass_events, src.event_types).collect()}


def test_dues_count_days_and_average_rows(spark):
    ev = [
        (1, 1, 1, d("01-10"), "09:00:00", None, 0, LOADED),
        (1, 1, PAY, d("02-10"), "10:00:00", Decimal("10.00"), 0, LOADED),
        (1, 1, PAY, d("02-10"), "11:00:00", Decimal("20.00"), 0, LOADED),
        (1, 1, PAY, d("03-10"), "10:00:00", Decimal("60.00"), 0, LOADED),
        (2, 2, 1, d("01-10"), "09:00:00", None, 0, LOADED),
        (2, 2, PAY, d("02-10"), "10:00:00", Decimal("1.00"), 0, LOADED),
        (2, 2, PAY, d("03-10"), "10:00:00", Decimal("1.01"), 0, LOADED),
    ]
    st = _state_of(spark, ev)
    assert st[1]["recurr_pay_count"] == 2
    assert st[1]["recurr_avg_dues"] == Decimal("30.00")
    assert st[2]["recurr_avg_dues"] == Decimal("1.01")


def test_earliest_creation_and_unknown_type(spark):
    ev = [
        (1, 7, 1, d("01-12"), "09:00:00", None, 0, LOADED),
        (1, 5, 1, d("01-10"), "09:00:00", None, 0, LOADED),
        (1, 5, 99, d("04-01"), "09:00:00", None, 0, LOADED),
    ]
    st = _state_of(spark, ev)
    assert (st[1]["date_join"], st[1]["bookingitemid"]) == (d("01-10"), 5)
    assert st[1]["last_sk_date"] == d("01-12")


def test_lone_cancel_gives_requested_without_date(spark):
    ev = [(1, 1, CANCELLED, d("02-01"), "09:00:00", None, 0, LOADED)]
    st_rows = _state_of(spark, ev)
    src = make_sources(spark, {**scenario_rows(), "pass_events": ev})
    st = state.ticket_state(src.pass_events, src.event_types)
    verdict = churn.cancel_verdict(st, AS_OF).collect()
    assert [(r["cancel_action"], r["cancel_date"]) for r in verdict] == [("Cancel Requested", None)]
    assert st_rows[1]["date_join"] is None
    assert snapshot.member_snapshot(src, AS_OF).count() == 0


def test_null_active_flag_never_lapses_but_is_inactive(spark):
    ev = [
        (1, 1, 1, d("01-10"), "09:00:00", None, 0, LOADED),
        (1, 1, PAY, d("02-10"), "09:00:00", Decimal("5.00"), 0, LOADED),
        (1, 1, 16, d("02-11"), "09:00:00", None, 0, LOADED),
    ]
    src = make_sources(spark, {**scenario_rows(), "pass_events": ev})
    st = state.ticket_state(src.pass_events, src.event_types)
    assert churn.cancel_verdict(st, AS_OF).count() == 0
    status = churn.active_status(st, src.tickets, AS_OF).collect()
    assert [r["event_status"] for r in status] == [0]

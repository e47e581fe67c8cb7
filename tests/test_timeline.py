"""Ticket timelines and visits without cover, over the test tables and made-up tickets."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.conftest import make_sources
from tests.sqlcheck import assert_same
from tests.test_scenarios import EVENT_TYPES, LOADED, PAUSED, PAY, RESUMED
from turnstile.plans import timeline
from turnstile.session import run_folder
from turnstile.sources.buckets import write_buckets


@pytest.mark.parametrize("name", ["ticket_timeline", "checkins_without_cover"])
def test_report_matches_sql(name, spark, sf001, duck):
    assert_same(getattr(timeline, name)(spark, sf001), duck, getattr(timeline, f"{name.upper()}_SQL"))


def event(kind: int, day: date | None, time: str | None = "12:00:00", ticket: int = 1, value=None) -> tuple:
    return (ticket, 1, kind, day, time, value, 0, LOADED)


def visit(at: datetime | None, ticket: int = 1, loaded: datetime = LOADED) -> tuple:
    return (ticket, 501, 7, 7, 1, at and at.date(), at, loaded)


def test_visits_meet_what_was_known_at_the_time(spark):
    src = make_sources(spark, {
        "event_types": EVENT_TYPES,
        "tickets": [(1, "1-1", None, "Monthly", date(2024, 1, 1)), (2, "2-1", None, "annual", date(2024, 1, 1))],
        "pass_events": [
            event(1, date(2024, 1, 1)), event(PAY, date(2024, 2, 1)), event(PAUSED, date(2024, 4, 1)),
            event(RESUMED, date(2024, 4, 10)), event(PAY, date(2024, 4, 10)), event(PAUSED, None), event(1, date(2024, 1, 1), ticket=2),
        ],
        "attendance": [
            visit(datetime(2024, 1, 1, 11)),  # before the first event
            visit(datetime(2024, 3, 4, 12)),  # 32 days after the payment
            visit(datetime(2024, 3, 5, 12)), visit(datetime(2024, 3, 5, 12), loaded=datetime(2025, 1, 1)),
            visit(datetime(2024, 4, 1, 12)),  # at the moment of the pause
            visit(datetime(2024, 4, 9, 12)), visit(datetime(2024, 4, 10, 12)), visit(None),
            visit(datetime(2024, 9, 1), ticket=2), visit(datetime(2024, 9, 1), ticket=3),
        ],
    })
    found = sorted(tuple(r)[3:] for r in timeline.uncovered_visits(src).collect())
    assert found == [
        (datetime(2024, 3, 5, 12), "Lapsed", date(2024, 3, 5), 0),
        (datetime(2024, 4, 1, 12), "Paused", date(2024, 4, 1), 0),
        (datetime(2024, 4, 9, 12), "Paused", date(2024, 4, 1), 8),
    ]


def test_one_ticket_is_found_in_order(spark):
    src = make_sources(spark, {
        "event_types": EVENT_TYPES,
        "tickets": [(1, "1-1", None, "monthly", None), (1, "1-1", None, "annual", None), (2, "2-1", None, None, None)],
        "pass_events": [
            event(PAY, date(2024, 2, 1), value=Decimal("9.50")), event(1, date(2024, 1, 1)), event(1, date(2024, 1, 1)),
            event(99, None), event(PAY, date(2024, 1, 1), None), event(1, date(2024, 1, 1), ticket=2),
        ],
        "revenue": [(1, 501, 7, 1, 0, 1, 1, 77, 1, datetime(2024, 1, 1, 12), Decimal("20.00"))],
        "attendance": [visit(datetime(2024, 1, 31, 9))],
        "status_feed": [("1-1", "Active", datetime(2024, 2, 1)), ("none", "Active", datetime(2024, 2, 1))],
    })
    path = run_folder(spark, "timeline")
    write_buckets(timeline.timeline(src), path, "sk_ticket", "step")
    found = [(r["step"], r["source"], r["what"], r["amount"]) for r in timeline.find_ticket(spark, path, 1).collect()]
    assert found == [
        (1, "event", "Creation", None),
        (2, "sale", None, Decimal("20.00")),
        (3, "event", "Recurring Payment", None),  # that day, at an unknown time
        (4, "visit", None, None),
        (5, "status", "Active", None),
        (6, "event", "Recurring Payment", Decimal("9.50")),
        (7, "event", None, None),
    ]
    assert timeline.find_ticket(spark, path, 3).count() == 0


def test_empty_tables(spark):
    src = make_sources(spark, {})
    assert timeline.timeline(src).count() == timeline.uncovered_visits(src).count() == 0

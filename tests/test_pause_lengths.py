"""How pauses end and how long they last, worked out by hand over made-up events."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.conftest import make_sources
from tests.test_scenarios import AS_OF, CANCELLED, LOADED, PAUSED, RESUMED, scenario_rows
from turnstile.plans.reports import pause_lengths


def _ev(ticket, etype, day, value=None):
    return (ticket, 100 + ticket, etype, date.fromisoformat(f"2024-{day}"), "12:00:00", value, 0, LOADED)


def test_pause_lengths_by_hand(spark):
    data = scenario_rows()
    # Scenario 27 pauses on 02-20 and never resumes: still paused on 04-30, 70 days.
    events = [ev for ev in data["pass_events"] if ev[0] == 27]
    for ticket in (1, 2):
        events.append((ticket, 100 + ticket, 1, date(2024, 1, 10), "09:00:00", None, 0, LOADED))
        events.append((ticket, 100 + ticket, 2, date(2024, 1, 10), "09:00:00", Decimal("29.99"), 0, LOADED))
    events += [
        _ev(1, PAUSED, "02-01"), _ev(1, RESUMED, "02-21"),
        _ev(2, PAUSED, "03-01"), _ev(2, CANCELLED, "03-11"),
    ]
    data["pass_events"] = events
    got = sorted(tuple(r) for r in pause_lengths(make_sources(spark, data), AS_OF).collect())
    assert got == [
        ("Gold Membership", "Cancelled", 1, 10.0, 10),
        ("Gold Membership", "Resumed", 1, 20.0, 20),
        ("Gold Membership", "Still Paused", 1, 70.0, 70),
    ]

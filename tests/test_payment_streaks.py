"""Longest runs of paid months, worked out by hand over made-up payments."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.conftest import make_sources
from tests.test_scenarios import LOADED, PAY, scenario_rows
from turnstile.plans.reports import payment_streaks

# ticket: payment days in 2024 (month-day); all tickets joined on 01-10.
PAYMENTS = {
    # Feb-Mar, then May-Jul with two payments in June: the later run is longest.
    1: ["02-10", "03-10", "05-10", "06-01", "06-20", "07-10"],
    # Two runs of two months: the earlier one wins the tie.
    2: ["02-10", "03-10", "05-10", "06-10"],
    # A single paid month.
    3: ["04-10"],
}


def test_payment_streaks_by_hand(spark):
    data = scenario_rows()
    events = [ev for ev in data["pass_events"] if not (ev[0] in PAYMENTS or ev[2] == PAY)]
    for ticket, days in PAYMENTS.items():
        events.append((ticket, 100 + ticket, 1, date(2024, 1, 10), "09:00:00", None, 0, LOADED))
        for day in days:
            when = date.fromisoformat(f"2024-{day}")
            events.append((ticket, 100 + ticket, PAY, when, "12:00:00", Decimal("29.99"), 0, LOADED))
    # A payment without a date cannot be placed in a month.
    events.append((3, 103, PAY, None, "12:00:00", Decimal("29.99"), 0, LOADED))
    data["pass_events"] = events
    got = sorted(tuple(r) for r in payment_streaks(make_sources(spark, data)).collect())
    assert got == [
        (1, 5, 3, date(2024, 5, 1), date(2024, 7, 1)),
        (2, 4, 2, date(2024, 2, 1), date(2024, 3, 1)),
        (3, 1, 1, date(2024, 4, 1), date(2024, 4, 1)),
    ]

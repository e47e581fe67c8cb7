"""Cohort dues over the made-up lifecycle scenarios, against a plain Python sum."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.conftest import make_sources
from tests.test_scenarios import EVENT_TYPES, SCENARIOS, scenario_rows
from turnstile.plans.reports import lifetime_dues


def test_lifetime_dues_equal_python_sums(spark):
    data = scenario_rows()
    names = {key: name for key, name, _, _ in EVENT_TYPES}
    paid = refunded = Decimal("0.00")
    for ev in data["pass_events"]:
        kind = names[ev[2]]
        if kind in ("Initial Payment", "Recurring Payment"):
            paid += ev[5]
        elif kind == "Refund":
            refunded += ev[5]
    got = [tuple(r) for r in lifetime_dues(make_sources(spark, data)).collect()]
    # Every scenario ticket is a Gold Membership that joined on 2024-01-10.
    assert got == [("Gold Membership", date(2024, 1, 1), len(SCENARIOS), paid, refunded, paid + refunded)]
    assert refunded < 0 < paid

"""Month-over-month home venue moves, worked out by hand over made-up check-ins.

Tickets 1 and 2 are in-scope memberships from the lifecycle scenarios;
ticket 999 has no ticket row and is never in scope.
"""

from __future__ import annotations

from datetime import date, datetime

from tests.conftest import make_sources
from tests.test_scenarios import scenario_rows
from turnstile.plans.reports import transfer_flows


def _visit(ticket, venue, jumper, day: str):
    when = date.fromisoformat(f"2024-{day}")
    return (ticket, venue, 1, jumper, 1, when, datetime.combine(when, datetime.min.time()), datetime(2024, 6, 1))


CHECKINS = [
    # Jumper 10: home 501 in January (2 to 1), 502 in February, 501 in March (a 1-1 tie
    # goes to the lower venue), 502 in May (April skipped, so no move counted).
    _visit(1, 501, 10, "01-11"), _visit(1, 501, 10, "01-12"), _visit(1, 502, 10, "01-13"),
    _visit(1, 502, 10, "02-01"), _visit(1, 502, 10, "02-02"),
    _visit(1, 502, 10, "03-01"), _visit(1, 501, 10, "03-02"),
    _visit(1, 502, 10, "05-01"),
    # Jumper 12 moves from 501 to 502 in February.
    _visit(2, 501, 12, "01-20"), _visit(2, 502, 12, "02-20"),
    # Out of scope or unknown jumpers do not count.
    _visit(999, 501, 11, "01-20"), _visit(999, 502, 11, "02-20"),
    _visit(2, 501, -1, "01-20"), _visit(2, 502, -1, "02-20"),
]


def test_transfer_flows_by_hand(spark):
    data = scenario_rows()
    data["attendance"] = CHECKINS
    got = sorted(tuple(r) for r in transfer_flows(make_sources(spark, data)).collect())
    assert got == [
        (date(2024, 2, 1), 501, 502, 2),
        (date(2024, 3, 1), 502, 501, 1),
    ]

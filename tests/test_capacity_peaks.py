"""Busiest venue slots worked out by hand.

Check-ins are made up for the test. Tickets 1 and 2 are in-scope monthly
memberships from the lifecycle scenarios; ticket 999 has no ticket row, so
it is never in scope.
"""

from __future__ import annotations

from datetime import date, datetime

from tests.conftest import make_sources
from tests.test_scenarios import scenario_rows
from turnstile.plans.reports import capacity_peaks


def _checkin(ticket, venue, jumper, at: str):
    when = datetime.fromisoformat(at)
    return (ticket, venue, 1, jumper, 1, when.date(), when, when)


CHECKINS = [
    # 501, 2024-02-01 10h: jumpers 1 (member, twice), 2 and 3; unknown jumpers do not count.
    _checkin(1, 501, 1, "2024-02-01T10:05:00"),
    _checkin(1, 501, 1, "2024-02-01T10:45:00"),
    _checkin(999, 501, 2, "2024-02-01T10:10:00"),
    _checkin(999, 501, 3, "2024-02-01T10:20:00"),
    _checkin(999, 501, -1, "2024-02-01T10:30:00"),
    _checkin(999, 501, None, "2024-02-01T10:31:00"),
    # 501, 2024-02-01 11h: jumper 1 once on a non-member ticket, once on a member one.
    _checkin(999, 501, 1, "2024-02-01T11:00:00"),
    _checkin(2, 501, 1, "2024-02-01T11:30:00"),
    # 501, 2024-02-02 09h: two non-members.
    _checkin(999, 501, 4, "2024-02-02T09:00:00"),
    _checkin(999, 501, 5, "2024-02-02T09:15:00"),
    # 501, 2024-02-03 09h: one attendee, tied with 02-01 11h and ranked after it.
    _checkin(999, 501, 6, "2024-02-03T09:00:00"),
    # 502: a single slot. A check-in without a time is not placed in a slot.
    _checkin(999, 502, 7, "2024-02-01T10:00:00"),
    (999, 502, 1, 8, 1, date(2024, 2, 1), None, datetime(2024, 2, 1)),
]


def test_capacity_peaks_by_hand(spark):
    data = scenario_rows()
    data["attendance"] = CHECKINS
    got = sorted(tuple(r) for r in capacity_peaks(make_sources(spark, data), top=3).collect())
    assert got == [
        (501, 1, date(2024, 2, 1), 10, 3, 1, 1 / 3),
        (501, 2, date(2024, 2, 2), 9, 2, 0, 0.0),
        (501, 3, date(2024, 2, 1), 11, 1, 1, 1.0),
        (502, 1, date(2024, 2, 1), 10, 1, 0, 0.0),
    ]

"""Dues by the days they pay for, over the test tables and made-up payments."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.conftest import make_sources
from tests.sqlcheck import assert_same
from tests.test_scenarios import EVENT_TYPES, LOADED, PAY, REFUND
from turnstile.plans import accounting


def test_report_matches_sql(spark, sf001, duck):
    assert_same(accounting.dues_recognition(spark, sf001), duck, accounting.DUES_RECOGNITION_SQL)


def paid(ticket: int, day: date | None, value: str | None, kind: int = PAY, item: int = 1, loaded=LOADED) -> tuple:
    return (ticket, item, kind, day, "12:00:00", value and Decimal(value), 0, loaded)


def test_payments_are_earned_day_by_day(spark):
    src = make_sources(spark, {
        "event_types": EVENT_TYPES,
        "tickets": [(1, "1-1", None, "Monthly", None), (1, "1-1", None, "Monthly", None), (2, "2-1", None, "monthly ", None)],
        "pass_events": [
            paid(1, date(2024, 1, 31), "29.00"),  # 29 days, to 28 February: one of them in January
            paid(1, date(2024, 1, 31), "29.00", loaded=LOADED.replace(year=2025)),  # loaded twice
            paid(1, date(2024, 1, 31), "29.00", item=2),  # another one
            paid(1, date(2024, 1, 31), "99.00", kind=REFUND), paid(1, None, "5.00"), paid(1, date(2024, 1, 31), None),
            paid(2, date(2024, 4, 30), "0.05"),  # not a known billing period: earned that day
        ],
    })
    found = sorted((r["month"], *map(str, r[2:])) for r in accounting.earned_dues(src).collect())
    assert found == [
        (date(2024, 1, 1), "58.00", "2.00", "56.00"),
        (date(2024, 2, 1), "0.00", "56.00", "0.00"),
        (date(2024, 3, 1), "0.00", "0.00", "0.00"),
        (date(2024, 4, 1), "0.05", "0.05", "0.00"),
    ]


def test_empty_tables(spark):
    assert accounting.earned_dues(make_sources(spark, {})).count() == 0

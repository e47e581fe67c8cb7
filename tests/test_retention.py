"""Membership periods, churn within households, changed dues and won members.

The hand-worked cases use made-up tickets that start from the first lifecycle
scenario: in scope, monthly, with a creation and an initial payment.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.conftest import make_sources
from tests.sqlcheck import assert_same, render
from tests.test_scenarios import LOADED, PAY, REFUND, UPGRADED, scenario_rows
from turnstile.functions.rules import DEFAULT_AS_OF
from turnstile.plans import retention

AS_OF = date(2024, 12, 31)


def day(text: str) -> date:
    return date.fromisoformat(f"2024-{text}")


def tickets(spark, rows: list[tuple]):
    """Sources with tickets of (customer, household, join day, day and type of the last event, dues paid on days)."""
    data = scenario_rows()
    data["pass_events"], data["attendance"], data["revenue"], data["tickets"], data["status_feed"] = [], [], [], [], []
    product, place = 1, 501
    for i, (customer, household, joined, end, *paid) in enumerate(rows, 1):
        data["tickets"].append((i, f"{i}-1", None, "monthly", joined))
        data["pass_events"].append((i, i, 1, joined, "09:00:00", None, 0, LOADED))
        for on, amount in paid:
            data["pass_events"].append((i, i, PAY, on, "10:00:00", Decimal(amount), 0, LOADED))
        if end:
            data["pass_events"].append((i, i, end[1], end[0], "12:00:00", None, 0, LOADED))
        at = datetime.combine(joined, datetime.min.time()) + timedelta(hours=9)
        data["revenue"].append((i, place, customer, 1, 0, 1, 1, product, i, at, Decimal("10.00")))
        data["attendance"].append((i, place, customer, customer, household, joined, at, LOADED))
    return make_sources(spark, data)


@pytest.mark.parametrize("name", ["customer_membership_spells", "household_churn_spread", "dues_change_churn", "visitor_to_member"])
def test_report_matches_sql(name, spark, sf001, duck):
    assert_same(getattr(retention, name)(spark, sf001), duck, render(getattr(retention, f"{name.upper()}_SQL"), DEFAULT_AS_OF))


def test_tickets_within_the_lapse_period_are_one_spell(spark):
    src = tickets(spark, [
        (7, 1, day("01-10"), (day("03-01"), REFUND)),
        (7, 1, day("02-01"), (day("02-20"), REFUND)),  # inside the first
        (7, 1, day("04-02"), (day("05-01"), REFUND)),  # 32 days after 03-01: still the same
        (7, 1, day("06-03"), (day("06-10"), REFUND)),  # 33 days after 05-01: a return
        (7, 1, day("12-20"), None),
        (8, 1, day("12-20"), (day("12-20"), UPGRADED)),
        (-1, 1, day("12-20"), None),
    ])
    found = sorted(tuple(r) for r in retention.membership_spells(src, AS_OF).collect())
    assert found == [
        (7, day("01-10"), day("05-01"), 3, None),
        (7, day("06-03"), day("06-10"), 1, 33),
        (7, day("12-20"), None, 1, 193),
        (8, day("12-20"), day("12-20"), 1, None),
    ]


def test_followers_leave_one_to_sixty_days_after_another(spark):
    src = tickets(spark, [
        (1, 1, day("01-10"), (day("02-01"), REFUND)),
        (2, 1, day("01-10"), (day("02-01"), REFUND)),  # the same day: nobody follows
        (3, 1, day("01-10"), (day("04-01"), REFUND)),  # 60 days later
        (4, 1, day("01-10"), (day("06-01"), REFUND)),  # 61 days after that
        (5, 1, day("01-10"), (day("06-05"), UPGRADED)),  # stays
        (6, 2, day("12-20"), None),
        (7, None, day("01-10"), (day("02-01"), REFUND)),
    ])
    found = sorted(tuple(r) for r in retention.churn_spread(src, AS_OF).collect())
    assert found == [(1, 5, 4, 1, True, day("06-01")), (2, 1, 0, 0, False, None)]


def test_payments_are_compared_with_the_payment_day_before(spark):
    src = tickets(spark, [
        (1, 1, day("01-10"), (day("05-09"), REFUND), (day("02-10"), "10"), (day("03-10"), "12"), (day("03-10"), "1"), (day("04-10"), "12")),
        (2, 1, day("01-10"), None, (day("02-10"), "10"), (day("03-11"), "13"), (day("11-10"), "5")),
    ])
    found = sorted(tuple(r) for r in retention.dues_changes(src, AS_OF).collect())
    # The refund on 05-09 comes exactly 60 days after 03-10. The payment on 11-10 is too recent.
    assert found == [(day("03-01"), "raised", 2, 1, 0.5, 2.5), (day("04-01"), "same", 1, 1, 1.0, 0.0)]


def test_customers_count_at_their_first_purchase(spark):
    src = tickets(spark, [(1, 1, day("04-10"), None), (2, 1, day("04-10"), None), (3, 1, day("01-05"), None)])
    visits = [
        (90 + c, place, c, 1, 0, 1, 1, 99, 90 + c, datetime(2024, 1, d, 8), Decimal("5.00"))
        for c, place, d in [(1, 502, 11), (1, 501, 11), (1, 501, 12), (2, 501, 10), (3, 501, 20), (4, 501, 3), (-1, 501, 3)]
    ]
    more = spark.createDataFrame(visits, src.revenue.schema)
    src = type(src)(**{**src.as_dict(), "revenue": src.revenue.unionByName(more)})
    # Customer 1 joins 90 days after the first visit, 2 after 91, 3 before any visit, and 4 never does.
    assert [tuple(r) for r in retention.visitor_conversion(src).collect()] == [(501, day("01-01"), 4, 1, 1, 1 / 3)]

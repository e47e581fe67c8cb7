"""Forecasts of dues and traffic, and restated revenue."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import assert_same, render, rows
from tests.test_retention import day, tickets
from tests.test_scenarios import REFUND
from turnstile.functions.rules import DEFAULT_AS_OF
from turnstile.plans import forecasts
from turnstile.sources.schemas import schema_of
from turnstile.sources.tables import load_sources


def test_restatements_match_sql(spark, sf001, duck):
    assert_same(forecasts.revenue_restatements(spark, sf001), duck, forecasts.REVENUE_RESTATEMENTS_SQL)


def test_a_month_closes_three_days_after_its_end(spark):
    sold, amounts = datetime(2024, 2, 29, 23, 59), ["5.00", "-2.00", "1.00"]
    loads = [datetime(2024, 3, 3, 23, 59, 59), datetime(2024, 3, 4), datetime(2024, 5, 1)]
    made = [(1, 501, 1, 1, 0, 1, 1, 1, 1, sold, Decimal(a), at) for a, at in zip(amounts, loads, strict=True)]
    made.append((1, 502, 1, 1, 0, 1, 1, 1, 1, datetime(2024, 3, 1), Decimal("9.00"), loads[2]))
    made.append((1, 502, 1, 1, 0, 1, 1, 1, 1, None, Decimal("9.00"), loads[2]))
    found = forecasts.restated_revenue(spark.createDataFrame(made, schema_of("revenue_loads"))).collect()
    assert sorted(tuple(r) for r in found) == [
        (501, day("02-01"), Decimal("5.00"), Decimal("-1.00"), Decimal("4.00"), 2, loads[2]),
        (502, day("03-01"), Decimal("0.00"), Decimal("9.00"), Decimal("9.00"), 1, loads[2]),
    ]


def test_dues_forecast_matches_sql(spark, sf001, duck):
    found = rows(forecasts.dues_forecast(spark, sf001).collect())
    expected = rows(duck.execute(render(forecasts.DUES_FORECAST_SQL, DEFAULT_AS_OF)).fetchall())
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3:] for r in found] == [pytest.approx(r[3:], rel=1e-6) for r in expected]


def test_members_leave_as_fast_as_others_of_their_age(spark):
    # Of four made-up members, one left at an age of 50 days. The others are 20, 20 and 70 days old.
    src = tickets(spark, [
        (1, 1, day("10-22"), (day("12-11"), REFUND)),
        (2, 1, day("12-11"), None),
        (3, 1, day("12-11"), None),
        (4, 1, day("10-22"), None, (day("12-20"), "30")),
    ])
    found = {r["k"]: r for r in forecasts.expected_dues(src, date(2024, 12, 31)).collect()}
    assert len(found) == 12 and found[2]["forecast_date"] == date(2025, 2, 28)
    # At 50 days two were left, of which one went. After 31 days, ages 20 turn 51.
    assert found[1]["expected_members"] == pytest.approx(1 + 2 * 0.5)
    assert found[12]["expected_dues"] == pytest.approx(30)


@pytest.mark.parametrize("as_of", [date(2023, 6, 30), date(2024, 1, 31), date(2024, 12, 3)])
def test_traffic_forecast_beats_last_week(spark, sf001, as_of):
    attendance = load_sources(spark, sf001).attendance
    counts = attendance.groupBy("sk_location", F.col("sk_date_checkin").alias("day")).agg(F.count("*").alias("n"))
    actual = {(r[0], r[1]): r[2] for r in counts.collect()}
    known = attendance.where((F.col("sk_date_checkin") <= F.lit(as_of)) & (F.col("loaded_at") < F.lit(as_of + timedelta(days=1))))
    recent = {(r[0], r[1]): r[2] for r in known.groupBy("sk_location", "sk_date_checkin").count().collect()}
    found = forecasts.traffic_forecast(attendance, as_of).collect()
    assert len(found) == 28 * len({place for place, _ in recent})
    error = plain = 0.0
    for place, ahead, checkins in found:
        seen = actual.get((place, ahead), 0)
        back = (ahead - as_of - timedelta(days=1)).days % 7 - 6
        error += (checkins - seen) ** 2
        plain += (recent.get((place, as_of + timedelta(days=back)), 0) - seen) ** 2
    assert error < 0.8 * plain
    assert all(r["checkins"] >= 0 for r in found)
    again = forecasts.traffic_forecast(known, as_of).collect()
    assert rows(again) == rows(found)


def test_no_attendance_has_no_forecast(spark):
    assert forecasts.traffic_forecast(spark.createDataFrame([], schema_of("attendance")), date(2024, 1, 1)).count() == 0

"""Reporting and data-quality jobs equal their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same, render
from turnstile.functions.rules import DEFAULT_AS_OF
from turnstile.plans import groups, quality, reports

REPORTS = [
    "churn_by_reason_month", "net_member_growth", "sales_channel_mix", "employee_signups",
    "pause_resume_summary", "payment_failure_recovery", "retention_cohorts", "monthly_dues_collected",
    "active_members_by_location", "members_by_business_group", "checkins_by_location_day",
    "checkin_hour_profile", "member_engagement_bands", "billing_calendar", "tenure_by_product",
    "household_summary", "discount_usage", "upgrades_by_month", "booking_item_revenue",
    "first_visit_lag", "top_visitors", "survival_curve", "feed_event_disagreement",
    "member_reactivations", "dues_at_risk", "venue_capacity_peaks",
    "member_lifetime_dues", "member_payment_streaks", "pause_length_profile",
    "location_transfer_flows",
]
QUALITY = [
    "source_load_validation", "pass_events_quarantine", "orphan_keys_report", "ticket_key_conflicts",
    "late_arrivals_report", "repeated_events_report", "frequency_profile",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(name, spark, sf001, duck):
    df = getattr(reports, name)(spark, sf001)
    assert_same(df, duck, render(getattr(reports, f"{name.upper()}_SQL"), DEFAULT_AS_OF))


@pytest.mark.parametrize("name", QUALITY)
def test_quality_matches_sql(name, spark, sf001, duck):
    df = getattr(quality, name)(spark, sf001)
    assert_same(df, duck, getattr(quality, f"{name.upper()}_SQL"))


def test_customer_groups_match_closure(spark, sf001, duck):
    assert_same(groups.customer_groups(spark, sf001), duck, groups.CUSTOMER_GROUPS_SQL)


def test_retention_never_increases(spark, sf001):
    rows = reports.retention_cohorts(spark, sf001).collect()
    by_cohort: dict = {}
    for r in rows:
        by_cohort.setdefault(r["cohort_month"], []).append((r["month_index"], r["retained"], r["cohort_size"]))
    for series in by_cohort.values():
        series.sort()
        assert [k for k, _, _ in series] == list(range(len(series)))
        retained = [v for _, v, _ in series]
        assert all(a >= b for a, b in zip(retained, retained[1:]))
        assert all(v <= size for _, v, size in series)


def test_survival_never_increases(spark, sf001):
    rows = sorted(reports.survival_curve(spark, sf001).collect(), key=lambda r: r["t"])
    values = [r["survival"] for r in rows]
    assert all(0.0 <= v <= 1.0 for v in values)
    assert all(a >= b for a, b in zip(values, values[1:]))


def test_active_never_exceeds_members(spark, sf001):
    for r in reports.active_members_by_location(spark, sf001).collect():
        assert r["active"] <= r["members"] and r["projected"] <= r["members"]

"""Lifecycle operators equal their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same, render
from turnstile.functions.rules import DEFAULT_AS_OF
from turnstile.operators import churn, facts, history, snapshot, state
from turnstile.plans import lifecycle
from turnstile.sources.tables import load_sources

AS_OF = DEFAULT_AS_OF


@pytest.fixture(scope="module")
def src(spark, sf001):
    return load_sources(spark, sf001)


@pytest.fixture(scope="module")
def st(src):
    return state.ticket_state(src.pass_events, src.event_types)


CASES = {
    "decode_events": (lambda s, st: history.decode_events(s.pass_events, s.event_types), history.DECODE_EVENTS_SQL),
    "effective_cancels": (
        lambda s, st: history.effective_cancels(history.decode_events(s.pass_events, s.event_types)),
        history.EFFECTIVE_CANCELS_SQL,
    ),
    "post_cancel_events": (
        lambda s, st: history.post_cancel_events(history.decode_events(s.pass_events, s.event_types)),
        history.POST_CANCEL_EVENTS_SQL,
    ),
    "event_history": (lambda s, st: history.event_history(s.pass_events, s.event_types), history.EVENT_HISTORY_SQL),
    "ticket_state": (lambda s, st: st, state.TICKET_STATE_SQL),
    "cancel_verdict": (lambda s, st: churn.cancel_verdict(st, AS_OF), churn.CANCEL_VERDICT_SQL),
    "cancel_candidates": (lambda s, st: churn.cancel_candidates(st, AS_OF), churn.CANCEL_CANDIDATES_SQL),
    "active_status": (lambda s, st: churn.active_status(st, s.tickets, AS_OF), churn.ACTIVE_STATUS_SQL),
    "next_payment": (lambda s, st: churn.next_payment(st, s.tickets), churn.NEXT_PAYMENT_SQL),
    "latest_revenue": (lambda s, st: facts.latest_revenue(s.revenue), facts.LATEST_REVENUE_SQL),
    "attendance_summary": (lambda s, st: facts.attendance_summary(s.attendance), facts.ATTENDANCE_SUMMARY_SQL),
    "latest_feed_status": (lambda s, st: facts.latest_feed_status(s.status_feed), facts.LATEST_FEED_STATUS_SQL),
    "ticket_dimensions": (lambda s, st: snapshot.ticket_dimensions(st, s), snapshot.TICKET_DIMENSIONS_SQL),
    "ticket_customers": (lambda s, st: snapshot.ticket_customers(st, s), snapshot.TICKET_CUSTOMERS_SQL),
    "monthly_memberships": (
        lambda s, st: snapshot.monthly_memberships(snapshot.ticket_dimensions(st, s), s.tickets),
        snapshot.MONTHLY_MEMBERSHIPS_SQL,
    ),
    "cancel_reconciliation": (lambda s, st: snapshot.cancel_reconciliation(st, s, AS_OF), snapshot.CANCEL_RECONCILIATION_SQL),
    "status_flags": (lambda s, st: snapshot.status_flags(st, s, AS_OF), snapshot.STATUS_FLAGS_SQL),
    "member_snapshot": (lambda s, st: snapshot.member_snapshot(s, AS_OF), snapshot.MEMBER_SNAPSHOT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_matches_sql(name, src, st, duck):
    build, sql = CASES[name]
    assert_same(build(src, st), duck, render(sql, AS_OF))


def test_verdict_changes(spark, sf001, duck):
    df = lifecycle.verdict_changes_between(spark, sf001)
    sql = render(lifecycle.VERDICT_CHANGES_BETWEEN_SQL, AS_OF, as_of_1=lifecycle.EARLIER_AS_OF, as_of_2=AS_OF)
    assert_same(df, duck, sql)


@pytest.mark.parametrize("name", ["lapse_watchlist", "repeat_creations"])
def test_lifecycle_jobs(name, spark, sf001, duck):
    job = getattr(lifecycle, name)
    sql = getattr(lifecycle, f"{name.upper()}_SQL")
    assert_same(job(spark, sf001), duck, render(sql, AS_OF))


def test_lapse_sweep_covers_each_lapse_once(spark, sf001):
    src = load_sources(spark, sf001)
    days = [AS_OF.replace(day=n) for n in range(1, 32)]
    seen = []
    for day in days:
        seen += [r["sk_ticket"] for r in lifecycle.lapses_on(src, day).collect()]
    assert len(seen) == len(set(seen))


def test_rule_operators_union_to_candidates(src, st):
    from tests.sqlcheck import rows
    from turnstile.operators import churn as c

    parts = [
        c.payment_failure_cancels(st), c.requested_cancels(st), c.attributed_cancels(st),
        c.upgrade_cancels(st), c.lapsed_cancels(st, AS_OF),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert rows(union.collect()) == rows(c.cancel_candidates(st, AS_OF).collect())
    ended = {r["sk_ticket"] for r in c.termination_event(st).collect()}
    assert ended == {r["sk_ticket"] for r in st.where(st.last_event.isin("Cancelled", "Assumed Cancelled", "Default Cancelled")).collect()}

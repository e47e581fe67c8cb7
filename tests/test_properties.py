"""Properties over generated event logs.

Made-up membership events: random types, days and times (some NULL) for a
handful of tickets, checked for invariants that must hold on any input.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import make_sources
from tests.sqlcheck import rows
from tests.test_scenarios import EVENT_TYPES, scenario_rows
from turnstile.operators import churn, history, snapshot, state

AS_OF = date(2024, 4, 30)
START = date(2024, 1, 1)

event = st.tuples(
    st.integers(min_value=1, max_value=4),            # ticket
    st.sampled_from([t[0] for t in EVENT_TYPES] + [99]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=120)),   # day offset
    st.one_of(st.none(), st.sampled_from(["08:00:00", "12:00:00", "12:00:00.250000"])),
    st.one_of(st.none(), st.sampled_from([Decimal("10.00"), Decimal("10.01"), Decimal("-5.00")])),
)


def _sources(spark, events):
    rows_ = scenario_rows()
    rows_["pass_events"] = [
        (k, 100 + k, etype, None if off is None else START + timedelta(days=off), at, value, 0, datetime(2024, 5, 1))
        for k, etype, off, at, value in events
    ]
    rows_["tickets"] = [(k, f"{1000 + k}-1", None, "Monthly", START) for k in range(1, 5)]
    rows_["revenue"] = [
        (k, 501, 1, k, 0, 7, 8, 1, 100 + k, datetime(2024, 1, 1), Decimal("10.00")) for k in range(1, 5)
    ]
    rows_["bookings"] = [(k, "Online") for k in range(1, 5)]
    return make_sources(spark, rows_)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=30))
def test_invariants(spark, events):
    src = _sources(spark, events)
    st_ = state.ticket_state(src.pass_events, src.event_types)

    # Order and partitioning of the input do not change the state.
    shuffled = src.pass_events.repartition(3).sortWithinPartitions("sk_date")
    assert rows(state.ticket_state(shuffled, src.event_types).collect()) == rows(st_.collect())

    # Cutting twice removes nothing more.
    decoded = history.decode_events(src.pass_events, src.event_types)
    once = history.truncate_after_cancel(decoded)
    twice = history.truncate_after_cancel(once)
    assert rows(once.collect()) == rows(twice.collect())

    # The verdict is the candidates resolved: any real reason before a lapse.
    cands: dict = {}
    for r in churn.cancel_candidates(st_, AS_OF).collect():
        cands.setdefault(r["sk_ticket"], []).append((r["cancel_action"], r["cancel_date"]))
    resolved = {
        k: next((c for c in v if c[0] != "Lapsed"), v[0]) for k, v in cands.items()
    }
    verdict = {r["sk_ticket"]: (r["cancel_action"], r["cancel_date"]) for r in churn.cancel_verdict(st_, AS_OF).collect()}
    assert verdict == resolved
    assert all(len(v) <= 2 and len({a for a, _ in v}) == len(v) for v in cands.values())

    # Report flags: projected retention is 0 exactly when a reason is set.
    for r in snapshot.member_snapshot(src, AS_OF).collect():
        assert (r["status_proj"] == 0) == (r["cancel_reason"] is not None)
        assert r["cancel_days"] is None or r["cancel_days"] >= 0

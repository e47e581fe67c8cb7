"""Plan shape: events shrink before they move, no Python in the plans, no products."""

from __future__ import annotations

import contextlib
import io
import re

from turnstile.operators import snapshot, state
from turnstile.plans import reports
from turnstile.sources.tables import load_sources


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ticket_state_reduces_events_before_it_shuffles_them(spark, sf001):
    src = load_sources(spark, sf001)
    text = formatted(state.ticket_state(src.pass_events, src.event_types))
    assert text.count("pass_events.parquet") == 2
    assert "WindowGroupLimit" in text
    # One shuffle of summed-up events, and at most one of the events that meet them.
    assert len(re.findall(r"hashpartitioning\(sk_ticket#", text)) <= 2


def test_no_python_or_cartesian_in_report(spark, sf001):
    src = load_sources(spark, sf001)
    frames = [
        snapshot.member_snapshot(src, "2024-12-31"),
        reports.monthly_dues_collected(spark, sf001),
        reports.retention_cohorts(spark, sf001),
    ]
    for df in frames:
        text = formatted(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = formatted(reports.discount_usage(spark, sf001))
    assert "PushedFilters: [IsNotNull(recorddate)]" in text
    assert "ReadSchema: struct<sk_discount:bigint,bookingitemid:bigint,recorddate:timestamp_ntz,amount:decimal(18,2)>" in text

"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from turnstile.functions.columns import month_start
from turnstile.operators import snapshot, state
from turnstile.plans import reports
from turnstile.sources.tables import load_sources


def test_distinct_jumpers_per_day(spark, sf001):
    att = load_sources(spark, sf001).attendance
    exact = att.groupBy("sk_location", "sk_date_checkin").agg(F.count_distinct("sk_jumpercustomer").alias("n"))
    approx = reports.approx_distinct_jumpers_location_day(spark, sf001)
    rows = approx.join(exact, ["sk_location", "sk_date_checkin"], "full_outer").collect()
    for r in rows:
        assert (r["approx_jumpers"] == 0) == (r["n"] == 0)
        assert abs(r["approx_jumpers"] - r["n"]) <= 0.05 * r["n"]


def test_monthly_visitors(spark, sf001):
    att = load_sources(spark, sf001).attendance
    exact = att.groupBy(month_start(F.col("sk_date_checkin")).alias("month")).agg(
        F.count_distinct("sk_jumpercustomer").alias("n")
    )
    rows = reports.approx_monthly_active_visitors(spark, sf001).join(exact, "month", "full_outer").collect()
    assert rows
    for r in rows:
        assert abs(r["approx_visitors"] - r["n"]) <= 0.03 * r["n"]


def test_tenure_quantiles_rank_within_one_percent(spark, sf001):
    src = load_sources(spark, sf001)
    st = state.ticket_state(src.pass_events, src.event_types)
    dims = snapshot.ticket_dimensions(st, src)
    scope = snapshot.monthly_memberships(dims, src.tickets).select("sk_ticket", "ticketid")
    days = snapshot.cancel_reconciliation(st, src, "2024-12-31").where("cancel_days IS NOT NULL")
    values = scope.join(days, ["sk_ticket", "ticketid"]).join(dims.select("sk_ticket", "ticketid", "locationid"), ["sk_ticket", "ticketid"])
    by_loc: dict = {}
    for r in values.select("locationid", "cancel_days").collect():
        by_loc.setdefault(r["locationid"], []).append(r["cancel_days"])
    for r in reports.approx_tenure_quantiles(spark, sf001).collect():
        vals = sorted(by_loc[r["locationid"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)

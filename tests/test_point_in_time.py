"""The membership report as it stood on a past date.

The hand-worked cases reuse the made-up lifecycle scenarios, with each
event loaded on its own day at 23:00 unless a case loads it late.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import functions as F

from tests.conftest import make_sources
from tests.sqlcheck import assert_same, render, rows
from tests.test_scenarios import DECLINED, scenario_rows
from turnstile.functions.rules import DEFAULT_AS_OF
from turnstile.operators import snapshot
from turnstile.plans import lifecycle
from turnstile.sources.tables import known_on

PAST = date(2024, 3, 31)


def _loaded_on_own_day(late: dict[tuple[int, int], datetime]) -> dict[str, list[tuple]]:
    data = scenario_rows()
    events = []
    for ev in data["pass_events"]:
        loaded = late.get((ev[0], ev[2]), datetime.combine(ev[3], time(23)))
        events.append((*ev[:7], loaded))
    data["pass_events"] = events
    return data


def _report(spark, data, day):
    src = make_sources(spark, data)
    return {r["sk_ticket"]: r for r in snapshot.member_snapshot(known_on(src, day), day).collect()}


def test_matches_sql(spark, sf001, duck):
    df = lifecycle.point_in_time_snapshot(spark, sf001)
    assert_same(df, duck, render(lifecycle.POINT_IN_TIME_SNAPSHOT_SQL, DEFAULT_AS_OF, as_of_1=lifecycle.EARLIER_AS_OF))


def test_events_after_the_day_are_unseen(spark):
    report = _report(spark, _loaded_on_own_day({}), PAST)
    # A payment on 04-10 has not happened yet: the join on 01-10 lapses on 02-12.
    assert report[1]["cancel_reason"] == "Lapsed"
    assert report[1]["date_cancel"] == date(2024, 2, 12)
    # A payment on 03-29 keeps the ticket active until 05-01.
    assert report[4]["cancel_reason"] is None
    assert report[4]["recurr_next_pay_date"] == date(2024, 4, 29)
    assert report[4]["status_active"] == 1
    # The feed closes ticket 21 on 04-15, after the day.
    assert report[21]["cancel_reason"] == "Lapsed"


def test_late_load_is_unseen(spark):
    on_time = _report(spark, _loaded_on_own_day({}), PAST)
    late = _report(spark, _loaded_on_own_day({(6, DECLINED): datetime(2024, 4, 5, 8)}), PAST)
    assert on_time[6]["cancel_reason"] == "Payment Issue"
    assert on_time[6]["date_cancel"] == date(2024, 3, 10)
    # Without the declined payment, the 02-10 payment lapses on 03-14.
    assert late[6]["cancel_reason"] == "Lapsed"
    assert late[6]["date_cancel"] == date(2024, 3, 14)
    assert late[6]["cancel_days"] == 64


def test_feed_and_revenue_rows_loaded_later_are_unseen(spark):
    data = _loaded_on_own_day({})
    src = make_sources(spark, data)

    def loaded(table, at: datetime):
        return table.withColumn("loaded_at", F.lit(at).cast("timestamp_ntz"))

    # The feed closes ticket 23 on 02-20, before its lapse. Without their revenue rows, tickets are not in the report.
    for at, tickets in ((datetime(2024, 3, 31, 23), 28), (datetime(2024, 4, 1), 0)):
        late = replace(src, revenue=loaded(src.revenue, at))
        assert snapshot.member_snapshot(known_on(late, PAST), PAST).count() == tickets
    for at, status in ((datetime(2024, 3, 31, 23), "Terminated"), (datetime(2024, 4, 1), None)):
        late = replace(src, status_feed=loaded(src.status_feed, at))
        report = {r["sk_ticket"]: r for r in snapshot.member_snapshot(known_on(late, PAST), PAST).collect()}
        assert report[23]["status_roller"] == status


def test_before_any_ticket_exists(spark):
    assert _report(spark, _loaded_on_own_day({}), date(2024, 1, 9)) == {}


def test_after_every_load_equals_the_report(spark):
    day = date(2024, 5, 1)
    src = make_sources(spark, scenario_rows())
    past = snapshot.member_snapshot(known_on(src, day), day)
    now = snapshot.member_snapshot(src, day)
    assert rows(past.collect()) == rows(now.collect())

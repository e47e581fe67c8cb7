"""Streaming jobs over made-up check-ins: stop, resume, and rows with wrong dates."""

from __future__ import annotations

from datetime import date, datetime

from turnstile import session
from turnstile.operators import state
from turnstile.session import run_folder
from turnstile.sources.schemas import schema_of
from turnstile.streaming import jobs


def checkin(ticket: int, day: date, loaded: datetime) -> tuple:
    return (ticket, 501, 7, 7, 1, day, datetime(day.year, day.month, day.day, 10), loaded)


FIRST = [
    checkin(1, date(2024, 5, 1), datetime(2024, 5, 1, 11)),
    checkin(2, date(2025, 5, 1), datetime(2024, 5, 1, 12)),  # dated a year ahead
]
SECOND = [
    checkin(3, date(2024, 5, 1), datetime(2024, 5, 4, 23)),
    checkin(1, date(2024, 5, 1), datetime(2024, 5, 4, 23)),  # a second load of the first row
    checkin(4, date(2024, 5, 1), datetime(2024, 5, 5, 0)),  # too late
    checkin(5, date(2024, 5, 3), datetime(2024, 5, 5, 1)),
]


def land_and_run(spark, job) -> str:
    landing, sink, checkpoint = (run_folder(spark, name) for name in ("landing", "sink", "checkpoint"))
    for rows in (FIRST, SECOND):
        spark.createDataFrame(rows, schema_of("attendance")).coalesce(1).write.mode("append").parquet(landing)
        job(spark, landing, sink, checkpoint)
    return sink


def test_a_wrong_date_closes_no_other_day(spark):
    sink = land_and_run(spark, jobs.checkins_by_day)
    found = {r["sk_date_checkin"]: (r["checkins"], r["is_final"]) for r in jobs.read_checkin_counts(spark, sink).collect()}
    assert found == {date(2024, 5, 1): (3, True), date(2024, 5, 3): (1, False), date(2025, 5, 1): (1, False)}


def test_copies_in_later_batches_are_dropped(spark):
    found = jobs.read_deduplicated(spark, land_and_run(spark, jobs.dedup_attendance)).collect()
    assert sorted(r["sk_ticket"] for r in found) == [1, 2, 3, 4, 5]
    assert next(r for r in found if r["sk_ticket"] == 1)["loaded_at"] == datetime(2024, 5, 1, 11)


EVENT_TYPES = [(1, "Creation", 1, 1), (3, "Recurring Payment", 1, 3), (6, "Declined Payment", 0, 6), (13, "Cancelled", 0, 13)]


def event(ticket: int, kind: int, day: date, loaded: date, time: str | None = "09:00:00") -> tuple:
    return (ticket, ticket, kind, day, time, None, 0, datetime(loaded.year, loaded.month, loaded.day))


EVENT_BATCHES = [
    [event(1, 1, date(2024, 1, 5), date(2024, 1, 6)), event(1, 13, date(2024, 2, 5), date(2024, 2, 6)),
     event(2, 1, date(2024, 1, 5), date(2024, 1, 6)), event(2, 6, date(2024, 2, 5), date(2024, 2, 6), None)],
    # A late payment undoes the cancel of ticket 1; ticket 2's failure arrives twice more.
    [event(1, 3, date(2024, 2, 5), date(2024, 3, 6)), event(2, 6, date(2024, 2, 5), date(2024, 3, 6), None),
     event(2, 6, date(2024, 2, 5), date(2024, 3, 7), None), event(3, 6, date(2024, 3, 5), date(2024, 3, 7)),
     event(3, 6, date(2024, 3, 5), date(2024, 3, 6))],
]


def land_events(spark, job) -> None:
    """Land each batch and run the job after it; the second run resumes the first."""
    landing, checkpoint = run_folder(spark, "landing"), run_folder(spark, "checkpoint")
    for rows in EVENT_BATCHES:
        spark.createDataFrame(rows, schema_of("pass_events")).coalesce(1).write.mode("append").parquet(landing)
        job(landing, checkpoint)


def test_every_alert_is_raised_once_with_its_first_load(spark):
    types, sink = spark.createDataFrame(EVENT_TYPES, schema_of("event_types")), run_folder(spark, "alerts")
    land_events(spark, lambda landing, checkpoint: jobs.churn_alerts(spark, landing, types, sink, checkpoint))
    found = sorted((r["sk_ticket"], r["eventtype"], r["first_loaded_at"]) for r in jobs.read_alerts(spark, sink).collect())
    assert found == [
        (1, "Cancelled", datetime(2024, 2, 6)),
        (2, "Declined Payment", datetime(2024, 2, 6)),
        (3, "Declined Payment", datetime(2024, 3, 6)),
    ]


def test_upserted_states_equal_a_full_run(spark):
    types = spark.createDataFrame(EVENT_TYPES, schema_of("event_types"))
    raw, sink = run_folder(spark, "raw"), run_folder(spark, "states")
    land_events(spark, lambda landing, checkpoint: jobs.ticket_state_upserts(spark, landing, types, raw, sink, checkpoint))
    events = spark.createDataFrame([row for rows in EVENT_BATCHES for row in rows], schema_of("pass_events"))
    whole = state.ticket_state(events, types).select(*jobs.STREAM_STATE_COLUMNS)
    assert sorted(jobs.read_ticket_states(spark, sink).collect(), key=str) == sorted(whole.collect(), key=str)


def test_upserts_of_more_events_run_in_more_tasks(spark, monkeypatch):
    setting, counts, write = "spark.sql.shuffle.partitions", [], jobs.write_epoch
    before = spark.conf.get(setting)

    def recorded(*args) -> None:
        counts.append(int(spark.conf.get(setting)))
        write(*args)

    monkeypatch.setattr(session, "TASK_ROWS", 2)
    monkeypatch.setattr(jobs, "write_epoch", recorded)
    landing, raw, sink, checkpoint = (run_folder(spark, name) for name in ("landing", "raw", "sink", "checkpoint"))
    types = spark.createDataFrame(EVENT_TYPES, schema_of("event_types"))
    for first in (0, 100):
        rows = [event(first + i, 1, date(2024, 1, 5), date(2024, 1, 6)) for i in range(100)]
        spark.createDataFrame(rows, schema_of("pass_events")).coalesce(1).write.mode("append").parquet(landing)
        jobs.ticket_state_upserts(spark, landing, types, raw, sink, checkpoint)
    assert counts == [50, 100]
    assert spark.conf.get(setting) == before
    assert jobs.read_ticket_states(spark, sink).count() == 200

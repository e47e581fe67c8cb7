"""Daily jobs can be retried: rerunning a day replaces that day's rows, also by none."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from turnstile.plans import lifecycle
from turnstile.session import run_folder
from turnstile.sources.tables import load_sources


def test_lapse_log_is_retry_safe(spark, sf001):
    src, log = load_sources(spark, sf001), run_folder(spark, "lapse_log_test")
    days = [date(2024, 12, n) for n in (10, 11, 12)]
    for day in [*days, days[1]]:
        lifecycle.append_lapse_log(src, log, day)
    found = lifecycle.read_lapse_log(spark, log)
    expected = {day: lifecycle.lapses_on(src, day).count() for day in days}
    assert {day: found.where(found.run_date == day).count() for day in days} == expected
    assert sum(expected.values()) > 0


def test_a_quiet_day_is_empty_and_replaces_old_rows(spark, sf001):
    src, log = load_sources(spark, sf001), run_folder(spark, "lapse_log_test")
    quiet = replace(src, pass_events=src.pass_events.where("false"))
    day = next(d for n in range(1, 29) if lifecycle.lapses_on(src, d := date(2024, 12, n)).count())
    lifecycle.append_lapse_log(quiet, log, day)
    assert lifecycle.read_lapse_log(spark, log).count() == 0
    lifecycle.append_lapse_log(src, log, day)
    assert lifecycle.read_lapse_log(spark, log).count() > 0
    lifecycle.append_lapse_log(quiet, log, day)
    assert lifecycle.read_lapse_log(spark, log).count() == 0

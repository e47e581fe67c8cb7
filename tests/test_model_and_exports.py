"""Churn model accuracy on held-out tickets, export and history round trips."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.sqlcheck import rows
from turnstile.functions.rules import DEFAULT_AS_OF
from turnstile.operators import snapshot
from turnstile.plans import churn_model, exports
from turnstile.session import run_folder
from turnstile.sources.tables import known_on, load_sources, load_timed_sources


def test_churn_model_beats_chance_on_held_out_tickets(spark, sf001):
    src = load_sources(spark, sf001)
    fitted = churn_model.fit_churn_model(churn_model.training_set(src, DEFAULT_AS_OF))
    assert fitted.holdout_auc > 0.55
    scores = churn_model.churn_risk_model(spark, sf001)
    live = churn_model.member_features(src, DEFAULT_AS_OF)
    assert scores.count() == live.count() == live.select("sk_ticket").distinct().count()
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_export_round_trip(spark, sf001):
    exported = exports.snapshot_partitioned_export(spark, sf001)
    report = snapshot.member_snapshot(load_sources(spark, sf001), DEFAULT_AS_OF, ordered=False)
    expected = report.withColumn("join_month", F.trunc("date_join", "month")).select(*exported.columns)
    assert rows(exported.collect()) == rows(expected.collect())


def test_history_rebuilds_every_day(spark, sf001):
    src = load_sources(spark, sf001)
    days = [date(2024, 6, 30), date(2024, 11, 30), date(2024, 12, 1), date(2024, 12, 31)]
    hist = exports.build_snapshot_history(spark, src, days, run_folder(spark, "history_test"))
    keys = list(exports.HISTORY_KEY) + list(exports.TRACKED)
    for day in days:
        on_day = hist.where(
            (F.col("valid_from") <= F.lit(day))
            & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day)))
        ).select(*keys)
        report = snapshot.member_snapshot(known_on(src, day), day, ordered=False).select(*keys)
        assert rows(on_day.collect()) == rows(report.collect())
    joined = snapshot.member_snapshot(src, days[-1], ordered=False).select("sk_ticket", "date_join")
    assert hist.join(joined, "sk_ticket").where("valid_from < date_join").count() == 0


def test_history_computes_only_changed_tickets_after_the_first_day(spark, sf001, monkeypatch):
    src = load_timed_sources(spark, sf001)
    days = exports.history_dates(date(2024, 12, 3), 3)
    full, read = snapshot.member_snapshot, []

    def counted(known, *args, **options):
        read.append(known.pass_events.count())
        return full(known, *args, **options)

    monkeypatch.setattr(snapshot, "member_snapshot", counted)
    hist = exports.build_snapshot_history(spark, src, days, run_folder(spark, "history_test"))
    assert max(read[1:]) < read[0] / 2
    keys = [*exports.HISTORY_KEY, *exports.TRACKED]
    for day in days:
        open_then = hist.where((F.col("valid_from") <= F.lit(day)) & F.coalesce(F.col("valid_to") >= F.lit(day), F.lit(True)))
        assert rows(open_then.select(*keys).collect()) == rows(full(known_on(src, day), day, ordered=False).select(*keys).collect())


def test_churn_examples_are_computed_once(spark):
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    columns = [F.rand(i).alias(name) for i, name in enumerate(churn_model.FEATURES)]
    examples = spark.range(400).select(F.col("id").alias("sk_ticket"), *columns, (F.col("id") % 2).cast("double").alias("label"))
    churn_model.fit_churn_model(examples.mapInArrow(count, examples.schema))
    assert passed.value == 400


def test_history_runs_every_day():
    assert exports.history_dates(date(2024, 3, 1), 3) == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]


def test_refresh_finds_rows_that_arrive_late_with_an_old_date(spark, sf001):
    src = load_timed_sources(spark, sf001)
    stored = snapshot.member_snapshot(src, DEFAULT_AS_OF, ordered=False).limit(0)
    none = replace(src, **{t: getattr(src, t).limit(0) for t in ("pass_events", "attendance", "revenue", "status_feed")})
    feed = src.status_feed.join(src.tickets.select("ticketid", "sk_ticket"), "ticketid")
    sales = src.revenue.drop("sk_ticket").join(src.pass_events.select("bookingitemid", "sk_ticket"), "bookingitemid")
    for table, dated, known in (("status_feed", "eventdate", feed), ("revenue", "recorddate", sales)):
        late = known.where(F.col("loaded_at") > F.col(dated) + F.expr("INTERVAL 3 DAYS")).orderBy("loaded_at", "sk_ticket").first()
        since = late["loaded_at"] - timedelta(days=1)
        key = "ticketid" if table == "status_feed" else "bookingitemid"
        row = getattr(src, table).where((F.col(key) == late[key]) & (F.col(dated) == F.lit(late[dated])))
        # Only this row is new: all events count as loaded before.
        changed = replace(none, **{"pass_events": src.pass_events.withColumn("loaded_at", F.lit(since)), table: row})
        found = exports.affected_tickets(changed, stored, since, since.date(), since.date())
        assert late["sk_ticket"] in {r["sk_ticket"] for r in found.collect()}

"""Snapshot delivery: partitioned export, period history, incremental refresh."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import anchor_date, as_of_lit, lapse_date, month_start
from turnstile.operators import snapshot
from turnstile.session import run_folder, store
from turnstile.sources.tables import Sources, known_on, load_sources, load_timed_sources, newly_known

AsOf = date | str


def _as_date(value: AsOf) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


# ---------------------------------------------------------------- export

def export_snapshot(report: DataFrame, out: str) -> None:
    """Write a snapshot partitioned by ``locationid`` and ``join_month``.

    Rows are brought together by the two partition columns. Spark chooses the
    number of tasks from the measured sizes: a busy venue-month is split over
    several, and small ones share one, so no folder gets a file from every task.
    """
    rows = report.withColumn("join_month", month_start(F.col("date_join"))).hint("rebalance", "locationid", "join_month")
    rows.write.mode("errorifexists").partitionBy("locationid", "join_month").parquet(out)


def snapshot_partitioned_export(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Export the membership snapshot for reporting tools; return the exported table."""
    report = snapshot.member_snapshot(load_sources(spark, base), as_of, ordered=False)
    out = run_folder(spark, "snapshot_export")
    export_snapshot(report, out)
    schema = report.schema.add("join_month", "date")
    return spark.read.schema(schema).parquet(out)


# --------------------------------------------------------------- history

HISTORY_KEY = ("sk_ticket", "ticketid")
TRACKED = (
    "status_last", "status_roller", "cancel_reason", "date_cancel", "date_termination",
    "status_proj", "status_active",
)
#: What one day's report hands to the next: the history's columns, and those that a lapse date follows from.
DAILY = (*HISTORY_KEY, *TRACKED, "recurr_last_pay_date", "date_join")


def start_history(report: DataFrame, day: AsOf) -> DataFrame:
    """A history whose only period of every ticket starts on ``day``."""
    return report.select(
        *HISTORY_KEY, *TRACKED, as_of_lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )


def merge_snapshot_history(history: DataFrame, report: DataFrame, day: AsOf) -> DataFrame:
    """Merge one day's snapshot into a period history (type-2 slowly changing rows).

    Open periods whose tracked columns still match stay open; changed ones are
    closed the day before and a new period opens on ``day``; tickets that left
    the report have their period closed. Closed periods pass through.
    """
    closed = history.where(F.col("valid_to").isNotNull())
    current = history.where(F.col("valid_to").isNull()).select(
        *HISTORY_KEY, *[F.col(c).alias(f"c_{c}") for c in TRACKED], F.col("valid_from").alias("c_from"),
        F.lit(True).alias("c_here"),
    )
    today = report.select(*HISTORY_KEY, *[F.col(c).alias(f"s_{c}") for c in TRACKED], F.lit(True).alias("s_here"))
    both = current.join(today, list(HISTORY_KEY), "full_outer")
    c_here = F.coalesce(F.col("c_here"), F.lit(False))
    s_here = F.coalesce(F.col("s_here"), F.lit(False))
    same = c_here & s_here
    for c in TRACKED:
        same = same & F.col(f"c_{c}").eqNullSafe(F.col(f"s_{c}"))
    day_lit = as_of_lit(day)
    old = F.struct(
        *[F.col(f"c_{c}").alias(c) for c in TRACKED], F.col("c_from").alias("valid_from"),
        F.when(same, F.lit(None).cast("date")).otherwise(F.date_sub(day_lit, 1)).alias("valid_to"),
    )
    new = F.struct(
        *[F.col(f"s_{c}").alias(c) for c in TRACKED], day_lit.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    periods = F.filter(
        F.array(F.when(c_here, old), F.when(s_here & ~same, new)), lambda p: p.isNotNull()
    )
    merged = both.select(*HISTORY_KEY, F.inline(periods))
    return closed.unionByName(merged)


def history_dates(last: AsOf, runs: int = 7) -> list[date]:
    """Consecutive report dates ending at ``last`` (oldest first)."""
    return [_as_date(last) - timedelta(days=back) for back in reversed(range(runs))]


def build_snapshot_history(spark: SparkSession, src: Sources, days: list[date], folder: str) -> DataFrame:
    """Run the snapshot for each day and merge it into a stored history.

    Each day's snapshot sees only the rows dated and loaded by that day. After
    the first day it is computed for the tickets that can have changed, and the
    other rows are those of the day before.
    Each merged version is written to its own folder and read back, which
    cuts lineage between runs exactly as a daily job would.
    """
    history = report = None
    for i, day in enumerate(days):
        known = known_on(src, day)
        if report is None or day < days[i - 1]:
            report = snapshot.member_snapshot(known, day, ordered=False).select(*DAILY)
        else:
            new = newly_known(src, days[i - 1], day)
            changed = tickets_of(new, known).unionByName(new.tickets.select("sk_ticket"))
            changed = store(changed.unionByName(lapsing(report, days[i - 1], day)).distinct(), "changed_tickets")
            fresh = snapshot.member_snapshot(restrict_sources(known, changed), day, ordered=False).select(*DAILY)
            report = report.join(changed, "sk_ticket", "left_anti").select(*DAILY).unionByName(fresh)
        report = store(report, "daily_report")
        merged = start_history(report, day) if history is None else merge_snapshot_history(history, report, day)
        path = f"{folder}/version={i:04d}"
        merged.write.mode("errorifexists").parquet(path)
        history = spark.read.parquet(path)
    return history


def snapshot_history_merge(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Period history of the report's status columns over a week of daily runs."""
    src = load_timed_sources(spark, base)
    return build_snapshot_history(spark, src, history_dates(as_of), run_folder(spark, "snapshot_history"))


# --------------------------------------------------------------- refresh

def tickets_of(new: Sources, src: Sources) -> DataFrame:
    """Tickets, with repeats, whose report row can depend on the ``new`` events, visits, feed rows or revenue."""
    feed_ids = new.status_feed.select("ticketid").distinct()
    items = new.revenue.select("bookingitemid").distinct()
    return (
        new.pass_events.select("sk_ticket")
        .unionByName(new.attendance.select("sk_ticket"))
        .unionByName(src.tickets.join(feed_ids, "ticketid", "left_semi").select("sk_ticket"))
        .unionByName(src.pass_events.join(items, "bookingitemid", "left_semi").select("sk_ticket"))
    )


def lapsing(stored: DataFrame, as_of_before: AsOf, as_of: AsOf) -> DataFrame:
    """Stored tickets whose lapse day falls between two report dates."""
    lapse = lapse_date(anchor_date())
    return stored.where((lapse > as_of_lit(as_of_before)) & (lapse <= as_of_lit(as_of))).select("sk_ticket")


def affected_tickets(src: Sources, stored: DataFrame, since: datetime, as_of_before: AsOf, as_of: AsOf) -> DataFrame:
    """Tickets whose report row can differ between the stored and a new run.

    New rows are found by load time, so a row that arrives late with an old
    date counts as new (see ``load_timed_sources``). Tickets sharing a booking
    item with new revenue are included, and so are stored tickets whose lapse
    day falls between the two report dates, since lapse needs no event.
    """
    loaded = {t: getattr(src, t).where(F.col("loaded_at") > F.lit(since)) for t in ("pass_events", "attendance", "status_feed", "revenue")}
    return tickets_of(replace(src, **loaded), src).unionByName(lapsing(stored, as_of_before, as_of)).distinct()


def restrict_sources(src: Sources, tickets: DataFrame) -> Sources:
    """The sources cut down to what the snapshot of ``tickets`` reads."""
    events = src.pass_events.join(tickets, "sk_ticket", "left_semi")
    ticket_rows = src.tickets.join(tickets, "sk_ticket", "left_semi")
    items = events.select("bookingitemid").distinct()
    return Sources(
        pass_events=events,
        event_types=src.event_types,
        tickets=ticket_rows,
        revenue=src.revenue.join(items, "bookingitemid", "left_semi"),
        attendance=src.attendance.join(tickets, "sk_ticket", "left_semi"),
        status_feed=src.status_feed.join(ticket_rows.select("ticketid").distinct(), "ticketid", "left_semi"),
        products=src.products,
        locations=src.locations,
        bookings=src.bookings,
        customers=src.customers,
    )


def refresh_snapshot(
    src: Sources, stored: DataFrame, since: datetime, as_of_before: AsOf, as_of: AsOf
) -> DataFrame:
    """Bring a stored snapshot to ``as_of`` by recomputing only affected tickets.

    ``stored`` was computed as of ``as_of_before`` from rows loaded up to
    ``since``. All fact tables of ``src`` need ``loaded_at``. Dimension tables are taken as unchanged since then.
    """
    changed = affected_tickets(src, stored, since, as_of_before, as_of)
    fresh = snapshot.member_snapshot(restrict_sources(src, changed), as_of, ordered=False)
    kept = stored.join(changed, "sk_ticket", "left_anti").select(*stored.columns)
    return kept.unionByName(fresh.select(*stored.columns))

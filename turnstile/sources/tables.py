"""Reading the source tables.

Tables are Parquet folders or files named ``<table>.parquet`` under one
base path. They are read with the declared schema (see ``schemas``) and the
vectorized Parquet reader; nothing is materialized here, so column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.schemas import TABLE_NAMES, schema_of


def table_path(base: str, table: str) -> str:
    """Location of one table under a base path."""
    return f"{base.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(base, table))


@dataclass(frozen=True)
class Sources:
    """The ten source tables of the membership warehouse."""

    pass_events: DataFrame
    event_types: DataFrame
    tickets: DataFrame
    revenue: DataFrame
    attendance: DataFrame
    status_feed: DataFrame
    products: DataFrame
    locations: DataFrame
    bookings: DataFrame
    customers: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_sources(spark: SparkSession, base: str) -> Sources:
    """Lazily read all ten source tables under ``base``."""
    return Sources(**{name: load_table(spark, base, name) for name in TABLE_NAMES})


def load_timed_sources(spark: SparkSession, base: str) -> Sources:
    """The source tables, with ``loaded_at`` in revenue and the status feed as well."""
    return replace(
        load_sources(spark, base),
        revenue=load_table(spark, base, "revenue_loads"),
        status_feed=load_table(spark, base, "status_feed_loads"),
    )


def _not_after(name: str, bound) -> Column:
    """True unless the column is known to fall after ``bound`` (a missing value never excludes).

    Written as ``IS NULL OR <=`` so the Parquet reader receives it as a
    pushed filter and skips row groups by their statistics.
    """
    return F.col(name).isNull() | (F.col(name) <= F.lit(bound))


def _before(name: str, bound) -> Column:
    return F.col(name).isNull() | (F.col(name) < F.lit(bound))


def known_on(src: Sources, day: date | str) -> Sources:
    """The fact tables as they stood at the end of ``day``.

    A row counts when its own date is on or before ``day`` and, for tables
    that record one, its load time is before the next midnight, so a late
    load does not leak into a past report. ``load_timed_sources`` reads all
    fact tables with their load times. A missing date or load time cannot
    place the row in time and keeps it, as the current report does.
    Dimension tables and event types are current: they carry no history.
    """
    return replace(src, **{name: getattr(src, name).where(known) for name, known in _known(src, day).items()})


def newly_known(src: Sources, before: date | str, day: date | str) -> Sources:
    """The rows of the fact tables that ``known_on`` has for ``day``, but not for the earlier day ``before``."""
    earlier = _known(src, before)
    return replace(src, **{name: getattr(src, name).where(known & ~earlier[name]) for name, known in _known(src, day).items()})


def _known(src: Sources, day: date | str) -> dict[str, Column]:
    """For each fact table, whether a row is known at the end of ``day``. Never null."""
    end = day if isinstance(day, date) else date.fromisoformat(str(day))
    next_midnight = datetime.combine(end + timedelta(days=1), time())
    dated = {
        "pass_events": _not_after("sk_date", end),
        "tickets": _not_after("created_date", end),
        "revenue": _before("recorddate", next_midnight),
        "attendance": _not_after("sk_date_checkin", end) & _before("checkindatetime", next_midnight),
        "status_feed": _before("eventdate", next_midnight),
    }
    loaded = _before("loaded_at", next_midnight)
    return {
        name: loaded & known if name != "tickets" and "loaded_at" in getattr(src, name).columns else known
        for name, known in dated.items()
    }


# The same restriction as DuckDB common table expressions over the catalog
# views; ``$day`` is the report date. Prefix a statement over the fact
# tables with ``WITH`` and these to evaluate it as of that day.
KNOWN_ON_SQL = """
pass_events AS (SELECT * FROM main.pass_events
    WHERE coalesce(sk_date <= DATE '$day', true)
      AND coalesce(loaded_at < DATE '$day' + INTERVAL 1 DAY, true)),
tickets AS (SELECT * FROM main.tickets WHERE coalesce(created_date <= DATE '$day', true)),
revenue AS (SELECT * FROM main.revenue_loads
    WHERE coalesce(recorddate < DATE '$day' + INTERVAL 1 DAY, true)
      AND coalesce(loaded_at < DATE '$day' + INTERVAL 1 DAY, true)),
attendance AS (SELECT * FROM main.attendance
    WHERE coalesce(sk_date_checkin <= DATE '$day', true)
      AND coalesce(checkindatetime < DATE '$day' + INTERVAL 1 DAY, true)
      AND coalesce(loaded_at < DATE '$day' + INTERVAL 1 DAY, true)),
status_feed AS (SELECT * FROM main.status_feed_loads
    WHERE coalesce(eventdate < DATE '$day' + INTERVAL 1 DAY, true)
      AND coalesce(loaded_at < DATE '$day' + INTERVAL 1 DAY, true))
"""

"""Column expressions shared by the operators.

Each business rule is written once here as a ``Column`` so the stand-alone
operators and the fused report evaluate exactly the same expression, and
all of them stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.functions import rules


def as_of_lit(as_of: date | str | None) -> Column:
    """The report date as a DATE literal (today when ``None``)."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of)))


def event_datetime(day: str = "sk_date", time_of_day: str = "sk_time") -> Column:
    """Combine a date and an ``HH:mm:ss[.ffffff]`` time into a timestamp.

    NULL when either part is NULL (``concat`` propagates NULL). A malformed
    time fails the query under ANSI mode rather than reordering events.
    """
    text = F.concat(F.col(day).cast("string"), F.lit(" "), F.col(time_of_day))
    return text.cast("timestamp_ntz")


def is_monthly(frequency: str = "recurringpaymentfrequency") -> Column:
    """A payment frequency that lower-cases to exactly ``monthly`` (no trimming)."""
    return F.coalesce(F.lower(F.col(frequency)) == F.lit(rules.MONTHLY), F.lit(False))


def anchor_date(last_pay: str = "recurr_last_pay_date", joined: str = "date_join") -> Column:
    """Billing anchor: the last recurring payment day, else the join day."""
    return F.coalesce(F.col(last_pay), F.col(joined))


def lapse_date(anchor: Column, lapse_days: int = rules.LAPSE_DAYS) -> Column:
    """The day a membership lapses when no payment follows its anchor."""
    return F.date_add(anchor, lapse_days)


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(day, "month")


def booking_id(ticketid: str = "ticketid") -> Column:
    """The part of a ticket id before its first hyphen (all of it if none)."""
    return F.split_part(F.col(ticketid), F.lit("-"), F.lit(1))


def feed_closed(status: str = "feed_status") -> Column:
    """Feed status means the membership is closed (exact, case-sensitive)."""
    return F.coalesce(F.col(status).isin(*rules.CLOSED_FEED_STATUSES), F.lit(False))


def asc_key(*cols: str) -> Column:
    """Sort key whose ``min`` is the first row of an ascending, nulls-last order."""
    parts: list[Column] = []
    for c in cols:
        parts.append(F.col(c).isNull().alias(f"{c}_missing"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def distinct_count_or_null(values: Column, present: Column) -> Column:
    """Exact distinct count of non-NULL ``values``; NULL when no row is ``present``.

    Uses ``size(collect_set(...))``, which combines on the map side in one
    aggregate, instead of ``count(DISTINCT ...)``, which adds an expand and
    extra shuffles per distinct column.
    """
    return F.when(
        F.count(F.when(present, F.lit(1))) > 0, F.size(F.collect_set(values)).cast("long")
    )

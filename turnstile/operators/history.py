"""Event history: decode, mark, cut after the effective cancel, rank.

Payments and other events are sometimes recorded after a membership was
cancelled; a cancel is only *effective* when no recurring payment and no
upgrade happened on or after its day. Events later than the latest
effective cancel are cut from the history that every per-ticket fact uses.

Plan shape: the ranked history shuffles the events by ticket and month, so
no task holds all events of a very large ticket. Marks, cuts and the counts
of newer events come from a table with one row per ticket and month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import event_datetime

DECODED_COLUMNS = (
    "sk_ticket", "bookingitemid", "sk_eventtype", "eventtype", "sk_date", "sk_time",
    "sk_datetime", "value", "flag_refunded", "active", "sortorder2",
)

# Newest-first order of a ticket's events; all descending with NULLs last.
# The trailing sk_date only separates rows that have no timestamp.
HISTORY_ORDER = (
    "sk_datetime", "sortorder2", "sk_eventtype", "value", "bookingitemid",
    "flag_refunded", "sk_time", "sk_date",
)

# Stands for the month of events without a timestamp, which rank last.
NO_MONTH = date(1000, 1, 1)


def decode_events(pass_events: DataFrame, event_types: DataFrame, *extra: str) -> DataFrame:
    """Attach type name, active flag and tie rank; combine date and time.

    Rows whose ``sk_eventtype`` has no ``event_types`` row are dropped and
    repeated rows stay repeated. ``extra`` names further ``pass_events``
    columns to carry along (such as ``loaded_at``). The type table is a
    small lookup; Spark broadcasts it when its size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    types = event_types.select("sk_eventtype", "eventtype", "active", "sortorder2")
    joined = pass_events.join(types, "sk_eventtype", "inner")
    return joined.select(
        "sk_ticket", "bookingitemid", "sk_eventtype", "eventtype", "sk_date", "sk_time",
        event_datetime().alias("sk_datetime"), "value", "flag_refunded", "active",
        "sortorder2", *extra,
    )


def mark_columns() -> dict[str, F.Column]:
    """Aggregates from which ``effective_cut`` finds the effective cancel."""
    etype = F.col("eventtype")
    return {
        "last_recurr_pay_date": F.max(F.when(etype == rules.PAY, F.col("sk_date"))),
        "last_upgrade_date": F.max(F.when(etype.isin(*rules.UPGRADE_TYPES), F.col("sk_date"))),
        "_last_cancel": F.max(F.when(etype.isin(*rules.CANCEL_TYPES), F.col("sk_datetime"))),
    }


def effective_cut() -> F.Column:
    """The effective cancel from the two marks and the latest cancel time.

    It is the latest cancel timestamp whose day is strictly after both marks
    (a NULL mark does not block). Qualification is monotone in the day, so
    only the latest cancel needs testing.
    """
    cancel_day = F.to_date(F.col("_last_cancel"))
    after_pay = F.col("last_recurr_pay_date").isNull() | (cancel_day > F.col("last_recurr_pay_date"))
    after_upgrade = F.col("last_upgrade_date").isNull() | (cancel_day > F.col("last_upgrade_date"))
    return F.when(after_pay & after_upgrade, F.col("_last_cancel"))


def activity_marks(decoded: DataFrame) -> DataFrame:
    """Per ticket: latest payment day, latest upgrade day, effective cancel time.

    One hash aggregate with map-side combine.
    """
    marks = decoded.groupBy("sk_ticket").agg(*[c.alias(n) for n, c in mark_columns().items()])
    return marks.select(
        "sk_ticket", "last_recurr_pay_date", "last_upgrade_date",
        effective_cut().alias("effective_cancel_datetime"),
    )


def _kept(cut: str = "effective_cancel_datetime"):
    return F.col(cut).isNull() | (F.col("sk_datetime") <= F.col(cut))


def _removed(cut: str = "effective_cancel_datetime"):
    ts = F.col("sk_datetime")
    return F.col(cut).isNotNull() & (ts.isNull() | (ts > F.col(cut)))


def keep_until_cut(events: DataFrame) -> DataFrame:
    """Events up to their ticket's ``effective_cancel_datetime``, or all where it is null."""
    return events.where(_kept())


def truncate_after_cancel(decoded: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Keep events at or before the effective cancel (all when there is none).

    An event without a timestamp survives only when the ticket has no cut.
    This form joins the per-ticket cut from ``activity_marks`` back to the
    events.
    """
    marks = activity_marks(decoded) if marks is None else marks
    cuts = marks.select("sk_ticket", "effective_cancel_datetime")
    return (
        decoded.join(cuts, "sk_ticket", "inner")
        .where(_kept())
        .drop("effective_cancel_datetime")
    )


def effective_cancels(decoded: DataFrame) -> DataFrame:
    """Marks and effective cancel per ticket, with how many events the cut removes."""
    marks = activity_marks(decoded)
    removed = (
        decoded.join(marks.select("sk_ticket", "effective_cancel_datetime"), "sk_ticket")
        .groupBy("sk_ticket")
        .agg(F.count(F.when(_removed(), F.lit(1))).alias("removed_events"))
    )
    return marks.join(removed, "sk_ticket").select(
        "sk_ticket", "last_recurr_pay_date", "last_upgrade_date",
        "effective_cancel_datetime", "removed_events",
    )


def post_cancel_events(decoded: DataFrame) -> DataFrame:
    """The events the effective-cancel rule removes, with the cut they fell to."""
    cuts = activity_marks(decoded).select("sk_ticket", "effective_cancel_datetime")
    return (
        decoded.join(cuts, "sk_ticket")
        .where(_removed())
        .select(
            "sk_ticket", "sk_eventtype", "eventtype", "sk_date", "sk_time", "sk_datetime",
            "value", "effective_cancel_datetime",
        )
    )


def history_window(*keys: str) -> Window:
    """Newest-first order of events within a ticket, and within further ``keys`` if named."""
    return Window.partitionBy("sk_ticket", *keys).orderBy(*[F.col(c).desc_nulls_last() for c in HISTORY_ORDER])


def _kept_by_month(placed: DataFrame) -> DataFrame:
    """Per ticket and ``_month``: the ticket's cut, and how many newer events it keeps (``_newer``).

    The cut is a cancel's own time, so each month counts its events up to its
    last cancel beforehand. The windows over a ticket's months run on one row
    per month, however many events the ticket has.
    """
    month, ticket = Window.partitionBy("sk_ticket", "_month"), Window.partitionBy("sk_ticket")
    marks = mark_columns()
    months = (
        placed.select("sk_ticket", "_month", "eventtype", "sk_date", "sk_datetime")
        .withColumn("_own_cancel", marks["_last_cancel"].over(month))
        .groupBy("sk_ticket", "_month")
        .agg(
            *[c.alias(n) for n, c in marks.items()],
            F.count("*").alias("_events"),
            F.count(F.when(F.col("sk_datetime") <= F.col("_own_cancel"), F.lit(1))).alias("_to_cancel"),
        )
    )
    whole = months.withColumn("_own_cancel", F.col("_last_cancel")).withColumns({n: F.max(n).over(ticket) for n in marks})
    cut = F.col("effective_cancel_datetime")
    before_cut = (F.col("_month") != F.lit(NO_MONTH)) & (F.col("_month") <= cut.cast("date"))
    kept = F.when(cut.isNull(), F.col("_events")).when(F.col("_own_cancel") == cut, F.col("_to_cancel"))
    newer = ticket.orderBy(F.desc("_month")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        whole.withColumn("effective_cancel_datetime", effective_cut())
        .withColumn("_kept", kept.when(before_cut, F.col("_events")).otherwise(0))
        .withColumn("_newer", F.coalesce(F.sum("_kept").over(newer), F.lit(0)))
        .where("_kept > 0")
        .select("sk_ticket", "_month", "effective_cancel_datetime", "_newer")
    )


def ranked_history(decoded: DataFrame) -> DataFrame:
    """Cut and rank the decoded events, newest first per ticket (``rn``).

    Events are ranked within each month of a ticket, and the number of kept
    events in its newer months is added. So the events are shuffled by ticket
    and month, and a ticket with a large share of the log is spread over as
    many tasks as it has months.
    """
    month = F.coalesce(F.trunc("sk_datetime", "month"), F.lit(NO_MONTH))
    placed = decoded.withColumn("_month", month)
    rank = F.row_number().over(history_window("_month")) + F.col("_newer")
    return (
        placed.join(_kept_by_month(placed), ["sk_ticket", "_month"])
        .where(_kept())
        .select(*decoded.columns, rank.cast("int").alias("rn"))
    )


def event_history(pass_events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Decoded, cut and ranked events: one row per kept event with ``rn``."""
    return ranked_history(decode_events(pass_events, event_types)).select(*DECODED_COLUMNS, "rn")


DECODE_EVENTS_SQL = """
SELECT p.sk_ticket, p.bookingitemid, p.sk_eventtype, t.eventtype, p.sk_date, p.sk_time,
       CAST(CAST(p.sk_date AS VARCHAR) || ' ' || p.sk_time AS TIMESTAMP) AS sk_datetime,
       p.value, p.flag_refunded, t.active, t.sortorder2
FROM pass_events p
JOIN event_types t ON p.sk_eventtype = t.sk_eventtype
"""

EFFECTIVE_CANCELS_SQL = f"""
WITH d AS ({DECODE_EVENTS_SQL}),
m AS (
  SELECT sk_ticket,
         max(CASE WHEN eventtype = 'Recurring Payment' THEN sk_date END) AS last_recurr_pay_date,
         max(CASE WHEN eventtype IN ('Upgraded From Active', 'Upgraded From Inactive')
                  THEN sk_date END) AS last_upgrade_date
  FROM d GROUP BY sk_ticket
),
c AS (
  SELECT m.sk_ticket, m.last_recurr_pay_date, m.last_upgrade_date,
         max(CASE WHEN d.eventtype IN ('Cancelled', 'Assumed Cancelled', 'Default Cancelled')
                   AND (m.last_recurr_pay_date IS NULL OR d.sk_date > m.last_recurr_pay_date)
                   AND (m.last_upgrade_date IS NULL OR d.sk_date > m.last_upgrade_date)
                  THEN d.sk_datetime END) AS effective_cancel_datetime
  FROM m JOIN d ON d.sk_ticket = m.sk_ticket
  GROUP BY m.sk_ticket, m.last_recurr_pay_date, m.last_upgrade_date
)
SELECT c.sk_ticket, c.last_recurr_pay_date, c.last_upgrade_date, c.effective_cancel_datetime,
       CAST(count(CASE WHEN c.effective_cancel_datetime IS NOT NULL
                        AND (d.sk_datetime IS NULL OR d.sk_datetime > c.effective_cancel_datetime)
                       THEN 1 END) AS BIGINT) AS removed_events
FROM c JOIN d ON d.sk_ticket = c.sk_ticket
GROUP BY c.sk_ticket, c.last_recurr_pay_date, c.last_upgrade_date, c.effective_cancel_datetime
"""

KEPT_EVENTS_SQL = f"""
SELECT d.*
FROM ({DECODE_EVENTS_SQL}) d
JOIN ({EFFECTIVE_CANCELS_SQL}) c ON c.sk_ticket = d.sk_ticket
WHERE c.effective_cancel_datetime IS NULL OR d.sk_datetime <= c.effective_cancel_datetime
"""

EVENT_HISTORY_SQL = f"""
SELECT sk_ticket, bookingitemid, sk_eventtype, eventtype, sk_date, sk_time, sk_datetime,
       value, flag_refunded, active, sortorder2,
       CAST(row_number() OVER (
         PARTITION BY sk_ticket
         ORDER BY sk_datetime DESC NULLS LAST, sortorder2 DESC NULLS LAST,
                  sk_eventtype DESC NULLS LAST, value DESC NULLS LAST,
                  bookingitemid DESC NULLS LAST, flag_refunded DESC NULLS LAST,
                  sk_time DESC NULLS LAST, sk_date DESC NULLS LAST) AS INTEGER) AS rn
FROM ({KEPT_EVENTS_SQL}) k
"""

POST_CANCEL_EVENTS_SQL = f"""
SELECT d.sk_ticket, d.sk_eventtype, d.eventtype, d.sk_date, d.sk_time, d.sk_datetime, d.value,
       c.effective_cancel_datetime
FROM ({DECODE_EVENTS_SQL}) d
JOIN ({EFFECTIVE_CANCELS_SQL}) c ON c.sk_ticket = d.sk_ticket
WHERE c.effective_cancel_datetime IS NOT NULL
  AND (d.sk_datetime IS NULL OR d.sk_datetime > c.effective_cancel_datetime)
"""

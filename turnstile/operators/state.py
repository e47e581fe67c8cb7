"""Per-ticket state: last and previous event, join, dues, refunds, upgrade.

A first aggregate gives each ticket's effective cancel, and with it every fact
that the cancel's cut can change in one way only. The events then meet that one
row per ticket, and at most the two newest of each ticket and of each refund day
go on. Both steps reduce the events before they are shuffled, so no task sorts a
ticket's whole history.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import asc_key, distinct_count_or_null
from turnstile.operators.history import (
    EVENT_HISTORY_SQL,
    HISTORY_ORDER,
    NO_MONTH,
    decode_events,
    effective_cut,
    keep_until_cut,
    mark_columns,
)

STATE_COLUMNS = (
    "sk_ticket", "last_active", "last_sk_event", "last_event", "last_sk_date",
    "prev_active", "prev_event", "prev_sk_date", "date_join", "bookingitemid",
    "pay_initial", "recurr_pay_count", "recurr_avg_dues", "recurr_last_pay_date",
    "date_upgrade", "date_last_refund", "refund_count",
)


def _cents(value) -> F.Column:
    return F.round(value, 2).cast("decimal(18,2)")


def _mean_in_cents(total: str, count: str) -> F.Column:
    """The mean of an exact sum, rounded once: half a cent goes away from zero."""
    cents = (F.abs(F.col(total)) * 100).cast("long")
    twice = F.nullif(F.col(count) * 2, F.lit(0))
    whole = F.call_function("div", cents * 2 + F.col(count), twice)
    return (F.signum(F.col(total)).cast("int") * whole * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def _facts_until_cut(decoded: DataFrame) -> DataFrame:
    """Per ticket: the effective cancel, and as ``facts`` the join, initial payment and recurring dues.

    No recurring payment is dated on or after the effective cancel's day. So the
    cut can only remove payments without a timestamp, and of the earliest creation
    and initial payment it removes the timed ones that come later.
    """
    etype, timed = F.col("eventtype"), F.col("sk_datetime").isNotNull()
    dues = {"_all": etype == rules.PAY, "_timed": (etype == rules.PAY) & timed}
    sums = []
    for name, paid in dues.items():
        value, day = F.when(paid, F.col("value")), F.when(paid, F.col("sk_date"))
        sums += [
            distinct_count_or_null(day, paid).alias(f"{name}_days"),
            F.sum(value).alias(f"{name}_dues"),
            F.count(value).alias(f"{name}_payments"),
            F.max(day).alias(f"{name}_last"),
        ]
    marked = decoded.groupBy("sk_ticket").agg(
        *[c.alias(n) for n, c in mark_columns().items()],
        F.min(F.when(etype == rules.CREATE, asc_key("sk_datetime", "sk_date", "bookingitemid"))).alias("_join"),
        F.min(F.when(etype == rules.INITIAL, asc_key("sk_datetime", "value"))).alias("_initial"),
        *sums,
    )
    cut = F.col("effective_cancel_datetime")

    def first(event: str, field: str) -> F.Column:
        return F.when(cut.isNull() | (F.col(event)["sk_datetime"] <= cut), F.col(event)[field])

    def paid(field: str) -> F.Column:
        return F.when(cut.isNull(), F.col(f"_all_{field}")).otherwise(F.col(f"_timed_{field}"))

    return (
        marked.withColumn("effective_cancel_datetime", effective_cut())
        .withColumns({"_dues": paid("dues"), "_payments": paid("payments")})
        .select(
            "sk_ticket",
            "effective_cancel_datetime",
            F.struct(
                first("_join", "sk_date").alias("date_join"),
                first("_join", "bookingitemid").alias("bookingitemid"),
                _cents(first("_initial", "value")).alias("pay_initial"),
                paid("days").alias("recurr_pay_count"),
                _mean_in_cents("_dues", "_payments").alias("recurr_avg_dues"),
                paid("last").alias("recurr_last_pay_date"),
            ).alias("facts"),
        )
    )


def ticket_state_from_events(decoded: DataFrame) -> DataFrame:
    """One row per ticket of decoded events."""
    is_refund = F.col("eventtype") == rules.REFUND
    refund_day = F.when(is_refund, F.coalesce("sk_date", F.lit(NO_MONTH)))
    newest = Window.partitionBy("sk_ticket", "_refund_day").orderBy(*[F.col(c).desc_nulls_last() for c in HISTORY_ORDER])
    few = (
        keep_until_cut(decoded.join(_facts_until_cut(decoded), "sk_ticket"))
        .withColumn("_refund_day", refund_day)
        .withColumn("_place", F.row_number().over(newest))
        .where("_place <= 2")
    )
    tickets = few.groupBy("sk_ticket").agg(
        F.sort_array(F.collect_list(F.struct(*HISTORY_ORDER, "eventtype", "active")), asc=False).alias("_newest"),
        F.any_value("facts").alias("facts"),
        F.max(F.when(is_refund, F.col("sk_date"))).alias("date_last_refund"),
        distinct_count_or_null(F.when(is_refund, F.col("sk_date")), is_refund).alias("refund_count"),
    )
    last, previous = F.get("_newest", F.lit(0)), F.get("_newest", F.lit(1))
    found = tickets.select(
        "sk_ticket",
        last["active"].alias("last_active"),
        last["sk_eventtype"].alias("last_sk_event"),
        last["eventtype"].alias("last_event"),
        last["sk_date"].alias("last_sk_date"),
        previous["active"].alias("prev_active"),
        previous["eventtype"].alias("prev_event"),
        previous["sk_date"].alias("prev_sk_date"),
        "facts.*",
        F.when(last["eventtype"].isin(*rules.UPGRADE_TYPES), last["sk_date"]).alias("date_upgrade"),
        "date_last_refund",
        "refund_count",
    )
    return found.select(*STATE_COLUMNS)


def ticket_state(pass_events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Decode, cut and summarize the events into one row per ticket."""
    return ticket_state_from_events(decode_events(pass_events, event_types))


# Money mean in integer cents, rounded half away from zero, so the check
# does not depend on how the SQL engine averages decimals.
TICKET_STATE_SQL = f"""
WITH h AS ({EVENT_HISTORY_SQL}),
j AS (
  SELECT sk_ticket, sk_date AS date_join, bookingitemid FROM (
    SELECT *, row_number() OVER (PARTITION BY sk_ticket
      ORDER BY sk_datetime ASC NULLS LAST, sk_date ASC NULLS LAST, bookingitemid ASC NULLS LAST) AS r
    FROM h WHERE eventtype = 'Creation') WHERE r = 1
),
i AS (
  SELECT sk_ticket, value AS pay_initial FROM (
    SELECT *, row_number() OVER (PARTITION BY sk_ticket
      ORDER BY sk_datetime ASC NULLS LAST, value ASC NULLS LAST) AS r
    FROM h WHERE eventtype = 'Initial Payment') WHERE r = 1
),
p AS (
  SELECT sk_ticket, count(DISTINCT sk_date) AS recurr_pay_count,
         CAST(sum(value * 100) AS HUGEINT) AS cents, count(value) AS n,
         max(sk_date) AS recurr_last_pay_date
  FROM h WHERE eventtype = 'Recurring Payment' GROUP BY sk_ticket
),
rf AS (
  SELECT sk_ticket, max(sk_date) AS date_last_refund, count(DISTINCT sk_date) AS refund_count
  FROM h WHERE eventtype = 'Refund' GROUP BY sk_ticket
)
SELECT t.sk_ticket,
       l.active AS last_active, l.sk_eventtype AS last_sk_event, l.eventtype AS last_event,
       l.sk_date AS last_sk_date,
       pv.active AS prev_active, pv.eventtype AS prev_event, pv.sk_date AS prev_sk_date,
       j.date_join, j.bookingitemid,
       CAST(i.pay_initial AS DECIMAL(18,2)) AS pay_initial,
       CAST(p.recurr_pay_count AS BIGINT) AS recurr_pay_count,
       CAST(CAST(CASE WHEN p.n > 0 THEN sign(p.cents) * ((2 * abs(p.cents) + p.n) // (2 * p.n)) END
                 AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS recurr_avg_dues,
       p.recurr_last_pay_date,
       CASE WHEN l.eventtype IN ('Upgraded From Active', 'Upgraded From Inactive')
            THEN l.sk_date END AS date_upgrade,
       rf.date_last_refund,
       CAST(rf.refund_count AS BIGINT) AS refund_count
FROM (SELECT DISTINCT sk_ticket FROM h) t
LEFT JOIN h l ON l.sk_ticket = t.sk_ticket AND l.rn = 1
LEFT JOIN h pv ON pv.sk_ticket = t.sk_ticket AND pv.rn = 2
LEFT JOIN j ON j.sk_ticket = t.sk_ticket
LEFT JOIN i ON i.sk_ticket = t.sk_ticket
LEFT JOIN p ON p.sk_ticket = t.sk_ticket
LEFT JOIN rf ON rf.sk_ticket = t.sk_ticket
"""

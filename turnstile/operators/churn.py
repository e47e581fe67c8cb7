"""Churn verdict, active status and next billing date per ticket.

Everything here is a projection of ``ticket_state`` (plus a per-ticket
monthly flag from ``tickets``), so it adds no shuffle beyond the one that
built the state. The cancel rules are a single ordered ``when`` chain:
the event-based reasons test disjoint last events and always beat the
date-driven lapse rule.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import anchor_date, as_of_lit, is_monthly, lapse_date
from turnstile.operators.state import TICKET_STATE_SQL

AsOf = date | str | None


def event_cancel_action() -> Column:
    """Cancel reason implied by the last event (NULL when it implies none).

    After a cancel the reason comes from the event before it: a pending
    cancellation means the member asked; an inactive previous event names
    the cause; anything else (or no previous event) counts as requested.
    """
    last, prev = F.col("last_event"), F.col("prev_event")
    prev_inactive = F.col("prev_active") == 0
    attributed = (
        F.when(prev == rules.PENDING, rules.REASON_REQUESTED)
        .when(prev_inactive & (prev == rules.ASSUMED_CANCEL), rules.REASON_ASSUMED)
        .when(prev_inactive & prev.isin(*rules.FAIL_TYPES), rules.REASON_PAYMENT_ISSUE)
        .when(prev_inactive & (prev == rules.REFUND), rules.REASON_REFUND)
        .when(prev_inactive, rules.REASON_CANCELLED)
        .otherwise(rules.REASON_REQUESTED)
    )
    return (
        F.when(last.isin(*rules.FAIL_TYPES), rules.REASON_PAYMENT_ISSUE)
        .when(last == rules.REFUND, rules.REASON_REFUND)
        .when(last == rules.PENDING, rules.REASON_REQUESTED)
        .when(last.isin(*rules.CANCEL_TYPES), attributed)
        .when(last.isin(*rules.UPGRADE_TYPES), rules.REASON_UPGRADED)
    )


def event_cancel_date() -> Column:
    """Date of the event-based reason: the previous event's date after a cancel."""
    return F.when(F.col("last_event").isin(*rules.CANCEL_TYPES), F.col("prev_sk_date")).when(
        event_cancel_action().isNotNull(), F.col("last_sk_date")
    )


def lapse_due(as_of: AsOf, lapse_days: int = rules.LAPSE_DAYS) -> Column:
    """Still marked active, but no payment for ``lapse_days`` since the anchor."""
    due = as_of_lit(as_of) >= lapse_date(anchor_date(), lapse_days)
    return F.coalesce((F.col("last_active") == 1) & due, F.lit(False))


def verdict_action(as_of: AsOf) -> Column:
    return F.coalesce(event_cancel_action(), F.when(lapse_due(as_of), F.lit(rules.REASON_LAPSED)))


def verdict_date(as_of: AsOf) -> Column:
    return F.when(event_cancel_action().isNotNull(), event_cancel_date()).when(
        lapse_due(as_of), lapse_date(anchor_date())
    )


def cancel_verdict(state: DataFrame, as_of: AsOf) -> DataFrame:
    """One row per ended ticket: ``cancel_action`` and ``cancel_date``."""
    return (
        state.select("sk_ticket", verdict_action(as_of).alias("cancel_action"), verdict_date(as_of).alias("cancel_date"))
        .where(F.col("cancel_action").isNotNull())
    )


def cancel_candidates(state: DataFrame, as_of: AsOf) -> DataFrame:
    """Every reason a ticket qualifies for: an event-based one and/or a lapse."""
    reasons = F.array(
        F.struct(event_cancel_action().alias("cancel_action"), event_cancel_date().alias("cancel_date")),
        F.struct(
            F.when(lapse_due(as_of), F.lit(rules.REASON_LAPSED)).alias("cancel_action"),
            F.when(lapse_due(as_of), lapse_date(anchor_date())).alias("cancel_date"),
        ),
    )
    found = F.filter(reasons, lambda r: r["cancel_action"].isNotNull())
    return state.select("sk_ticket", F.inline(found))


def _event_rule(state: DataFrame, last_types: tuple[str, ...]) -> DataFrame:
    return state.where(F.col("last_event").isin(*last_types)).select(
        "sk_ticket", event_cancel_action().alias("cancel_action"), event_cancel_date().alias("cancel_date")
    )


def payment_failure_cancels(state: DataFrame) -> DataFrame:
    """Last event is a failed payment: ``Payment Issue`` on its day."""
    return _event_rule(state, rules.FAIL_TYPES)


def requested_cancels(state: DataFrame) -> DataFrame:
    """Last event is a refund (``Refund``) or a pending cancellation (``Cancel Requested``)."""
    return _event_rule(state, (rules.REFUND, rules.PENDING))


def attributed_cancels(state: DataFrame) -> DataFrame:
    """Last event is a cancel: reason and date come from the event before it."""
    return _event_rule(state, rules.CANCEL_TYPES)


def upgrade_cancels(state: DataFrame) -> DataFrame:
    """Last event is an upgrade: ``Upgraded`` on its day."""
    return _event_rule(state, rules.UPGRADE_TYPES)


def lapsed_cancels(state: DataFrame, as_of: AsOf, lapse_days: int = rules.LAPSE_DAYS) -> DataFrame:
    """Still active but unpaid for ``lapse_days``: ``Lapsed`` on the lapse day (any frequency)."""
    return state.where(lapse_due(as_of, lapse_days)).select(
        "sk_ticket",
        F.lit(rules.REASON_LAPSED).alias("cancel_action"),
        lapse_date(anchor_date(), lapse_days).alias("cancel_date"),
    )


def termination_event(state: DataFrame) -> DataFrame:
    """Day of the last event when that event is a cancel (``term_sk_date``)."""
    return state.where(F.col("last_event").isin(*rules.CANCEL_TYPES)).select(
        "sk_ticket", F.col("last_sk_date").alias("term_sk_date")
    )


def monthly_flags(tickets: DataFrame) -> DataFrame:
    """Per ``sk_ticket``: whether any of its ticket rows is billed monthly."""
    return tickets.groupBy("sk_ticket").agg(F.max(is_monthly()).alias("is_monthly"))


def event_status(as_of: AsOf, monthly: str = "is_monthly") -> Column:
    """0 when the last event is inactive or a monthly ticket has lapsed, else 1."""
    lapsed = F.coalesce(F.col(monthly), F.lit(False)) & (
        as_of_lit(as_of) >= lapse_date(anchor_date())
    )
    return F.when(F.col("last_active") == 0, 0).when(lapsed, 0).otherwise(1)


def active_status(state: DataFrame, tickets: DataFrame, as_of: AsOf) -> DataFrame:
    """Active flag of every ticket as of a date, with the last event and its end date."""
    return state.join(monthly_flags(tickets), "sk_ticket", "left").select(
        "sk_ticket",
        F.col("last_event").alias("status_last"),
        event_status(as_of).alias("event_status"),
        F.when(F.col("last_active") == 0, F.col("last_sk_date")).alias("term_date"),
    )


def next_payment_date() -> Column:
    """One month after the anchor, clamped to the end of a shorter month."""
    return F.add_months(anchor_date(), 1)


def next_payment(state: DataFrame, tickets: DataFrame) -> DataFrame:
    """Next billing date of each monthly ticket with a join date."""
    return (
        state.where(F.col("date_join").isNotNull())
        .join(monthly_flags(tickets).where("is_monthly"), "sk_ticket", "inner")
        .select("sk_ticket", next_payment_date().alias("next_payment_date"))
    )


_FAIL = "('Missed Payment', 'Assumed Tokenization Issue', 'Declined Payment')"
_CANCEL = "('Cancelled', 'Assumed Cancelled', 'Default Cancelled')"
_UPGRADE = "('Upgraded From Active', 'Upgraded From Inactive')"

# Per-ticket verdict inputs; $as_of is the report date (yyyy-mm-dd).
VERDICT_INPUTS_SQL = f"""
SELECT s.*,
  CASE WHEN last_event IN {_FAIL} THEN 'Payment Issue'
       WHEN last_event = 'Refund' THEN 'Refund'
       WHEN last_event = 'Pending Cancellation' THEN 'Cancel Requested'
       WHEN last_event IN {_CANCEL} THEN
         CASE WHEN prev_event = 'Pending Cancellation' THEN 'Cancel Requested'
              WHEN prev_active = 0 AND prev_event = 'Assumed Cancelled' THEN 'Cancel Assumed'
              WHEN prev_active = 0 AND prev_event IN {_FAIL} THEN 'Payment Issue'
              WHEN prev_active = 0 AND prev_event = 'Refund' THEN 'Refund'
              WHEN prev_active = 0 THEN 'Cancelled'
              ELSE 'Cancel Requested' END
       WHEN last_event IN {_UPGRADE} THEN 'Upgraded' END AS ev_action,
  CASE WHEN last_event IN {_CANCEL} THEN prev_sk_date ELSE last_sk_date END AS ev_date,
  coalesce(last_active = 1 AND DATE '$as_of' >= coalesce(recurr_last_pay_date, date_join) + 33, false) AS lapsed,
  coalesce(recurr_last_pay_date, date_join) + 33 AS lapse_day
FROM ({TICKET_STATE_SQL}) s
"""

CANCEL_VERDICT_SQL = f"""
SELECT sk_ticket,
       coalesce(ev_action, CASE WHEN lapsed THEN 'Lapsed' END) AS cancel_action,
       CASE WHEN ev_action IS NOT NULL THEN ev_date WHEN lapsed THEN lapse_day END AS cancel_date
FROM ({VERDICT_INPUTS_SQL}) v
WHERE ev_action IS NOT NULL OR lapsed
"""

CANCEL_CANDIDATES_SQL = f"""
SELECT sk_ticket, ev_action AS cancel_action, ev_date AS cancel_date
FROM ({VERDICT_INPUTS_SQL}) v WHERE ev_action IS NOT NULL
UNION ALL
SELECT sk_ticket, 'Lapsed', lapse_day FROM ({VERDICT_INPUTS_SQL}) v WHERE lapsed
"""

MONTHLY_TICKETS_SQL = """
SELECT sk_ticket, bool_or(coalesce(lower(recurringpaymentfrequency) = 'monthly', false)) AS is_monthly
FROM tickets GROUP BY sk_ticket
"""

ACTIVE_STATUS_SQL = f"""
SELECT s.sk_ticket, s.last_event AS status_last,
       CAST(CASE WHEN s.last_active = 0 THEN 0
                 WHEN coalesce(m.is_monthly, false)
                      AND DATE '$as_of' >= coalesce(s.recurr_last_pay_date, s.date_join) + 33 THEN 0
                 ELSE 1 END AS INTEGER) AS event_status,
       CASE WHEN s.last_active = 0 THEN s.last_sk_date END AS term_date
FROM ({TICKET_STATE_SQL}) s
LEFT JOIN ({MONTHLY_TICKETS_SQL}) m ON m.sk_ticket = s.sk_ticket
"""

# Same day next month, or that month's last day when it is shorter.
NEXT_PAYMENT_SQL = f"""
SELECT s.sk_ticket,
       CASE WHEN day(a) > day(last_day(a + INTERVAL 1 MONTH))
            THEN last_day(a + INTERVAL 1 MONTH)
            ELSE make_date(year(a + INTERVAL 1 MONTH), month(a + INTERVAL 1 MONTH), day(a)) END
         AS next_payment_date
FROM (SELECT sk_ticket, coalesce(recurr_last_pay_date, date_join) AS a
      FROM ({TICKET_STATE_SQL}) x WHERE date_join IS NOT NULL) s
JOIN ({MONTHLY_TICKETS_SQL}) m ON m.sk_ticket = s.sk_ticket AND m.is_monthly
"""

"""Reconciliation with the status feed and the membership snapshot report.

The status feed is a separate system that sometimes knows about a closure
the event log never recorded; a CLOSED feed status (``Terminated`` or
``Upgraded``) therefore fills in cancel dates and reasons and overrides
both retention flags. Every rule is one column expression, shared by the
stand-alone operators and the fused snapshot.

Join plan of the snapshot: the per-ticket inputs (state, ticket row,
attendance summary) share the ``sk_ticket`` partitioning; the report then
changes key once per lookup (booking item, product, location, booking,
two customer roles, ticket id). Dimension tables are broadcast by Spark
only while their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import booking_id, feed_closed, is_monthly
from turnstile.operators.churn import (
    ACTIVE_STATUS_SQL,
    CANCEL_VERDICT_SQL,
    MONTHLY_TICKETS_SQL,
    NEXT_PAYMENT_SQL,
    event_status,
    monthly_flags,
    next_payment_date,
    verdict_action,
    verdict_date,
)
from turnstile.operators.facts import (
    ATTENDANCE_SUMMARY_SQL,
    LATEST_FEED_STATUS_SQL,
    LATEST_REVENUE_SQL,
    attendance_summary,
    latest_feed_status,
    latest_revenue,
)
from turnstile.operators.state import TICKET_STATE_SQL, ticket_state
from turnstile.sources.tables import Sources

AsOf = date | str | None

SNAPSHOT_COLUMNS = (
    "sk_location", "sk_product", "sk_booking", "sk_ticket", "sk_bookingcreatedbyemployee",
    "sk_household", "sk_purchasingcustomer", "sk_jumpercustomer", "date_join",
    "date_last_checkin", "date_upgrade", "date_last_refund", "date_cancel", "date_termination",
    "business_group", "locationid", "ticketid", "bookingid", "customticketid", "bookingitemid",
    "conv_type", "status_last", "status_roller", "customer_purchase", "customer_jumper",
    "product_name", "checkin_count", "pay_freq", "pay_initial", "recurr_avg_dues",
    "recurr_pay_count", "recurr_last_pay_date", "recurr_next_pay_date", "refund_count",
    "cancel_reason", "cancel_days", "status_proj", "status_active",
)


# Reconciliation rules. They read cancel_action / cancel_date (the event
# verdict), feed_status / feed_date (latest feed row), last_event,
# last_sk_date, date_join and event_status.

def date_cancel() -> Column:
    return F.coalesce(F.col("cancel_date"), F.when(feed_closed(), F.col("feed_date")))


def date_termination() -> Column:
    return (
        F.when(F.col("cancel_action").isin(*rules.TERMINATING_ACTIONS), F.col("cancel_date"))
        .when(feed_closed(), F.col("feed_date"))
        .when(F.col("last_event").isin(*rules.CANCEL_TYPES), F.col("last_sk_date"))
    )


def cancel_reason() -> Column:
    status = F.col("feed_status")
    return F.coalesce(
        F.col("cancel_action"),
        F.when(status == rules.FEED_TERMINATED, F.lit(rules.REASON_TERM_ROLLER)).when(
            status == rules.FEED_UPGRADED, F.lit(rules.REASON_UPGRADED)
        ),
    )


def cancel_days() -> Column:
    """Days from joining to the cancel (or closing feed) date, at least 0.

    NULL for a member the feed still reports as open, and NULL when there is
    no date at all (``greatest`` alone would turn that into 0).
    """
    feed_open = (
        F.col("cancel_date").isNull() & F.col("feed_status").isNotNull() & ~feed_closed()
    )
    end = F.coalesce(F.col("cancel_date"), F.col("feed_date"))
    measurable = ~feed_open & end.isNotNull() & F.col("date_join").isNotNull()
    return F.when(measurable, F.greatest(F.lit(0), F.datediff(end, F.col("date_join")))).cast("long")


def status_proj() -> Column:
    """Projected retention: 0 once a cancel reason exists or the feed is closed."""
    return F.when(F.col("cancel_action").isNotNull() | feed_closed(), 0).otherwise(1)


def status_active() -> Column:
    """Current activity: the event status, forced to 0 by a closed feed."""
    return F.when((F.col("event_status") == 0) | feed_closed(), 0).otherwise(F.col("event_status"))


def recurr_next_pay_date(monthly: str = "is_monthly") -> Column:
    """Next billing date, shown only while there is no cancel reason."""
    return F.when(
        F.col("cancel_action").isNull() & F.col(monthly) & F.col("date_join").isNotNull(),
        next_payment_date(),
    )


def in_membership_scope(
    frequency: str = "recurringpaymentfrequency",
    product: str = "product_name",
    subgroup: str = "operationssubgroup",
) -> Column:
    """Monthly billing and a membership product that is neither annual nor a fee."""
    name, sub = F.lower(F.col(product)), F.lower(F.col(subgroup))
    test = (
        is_monthly(frequency)
        & sub.isNotNull()
        & (sub != rules.ANNUAL_SUBGROUP)
        & name.contains(rules.MEMBER_WORD)
        & ~name.endswith(rules.ACTIVATION_FEE_SUFFIX)
    )
    return F.coalesce(test, F.lit(False))


def purchase_key() -> Column:
    """Revenue customer, or the check-in purchaser when it is unknown (-1 or NULL)."""
    return F.coalesce(F.nullif(F.col("sk_customer"), F.lit(-1)), F.col("sk_purchasingcustomer"))


def distinct_ticket_rows(tickets: DataFrame, *columns: str) -> DataFrame:
    """Distinct ticket rows, de-duplicated inside a ``sk_ticket`` partitioning.

    Hashing on ``sk_ticket`` alone satisfies the distinct and every later join
    on the ticket key, so the rows move once instead of twice.
    """
    return tickets.select("sk_ticket", *columns).repartition("sk_ticket").distinct()


def with_verdict(state: DataFrame, as_of: AsOf) -> DataFrame:
    """State plus the cancel verdict columns, computed in place."""
    return state.withColumns(
        {"cancel_action": verdict_action(as_of), "cancel_date": verdict_date(as_of)}
    )


def _joined_state(state: DataFrame) -> DataFrame:
    return state.where(F.col("date_join").isNotNull() & F.col("bookingitemid").isNotNull())


def _revenue_keys(revenue: DataFrame) -> DataFrame:
    return latest_revenue(revenue).select(
        "bookingitemid", "sk_location", "sk_product", "sk_booking",
        "sk_bookingcreatedbyemployee", "sk_customer",
    )


def _with_dimensions(df: DataFrame, src: Sources) -> DataFrame:
    products = src.products.select(
        "sk_product", F.col("productname").alias("product_name"), "operationssubgroup"
    )
    locations = src.locations.select(
        "sk_location", "locationid", F.col("businessgroup").alias("business_group")
    )
    bookings = src.bookings.select(
        "sk_booking", F.col("bookinglocationstandardized").alias("conv_type")
    )
    return (
        df.join(products, "sk_product", "left")
        .join(locations, "sk_location", "left")
        .join(bookings, "sk_booking", "left")
        .withColumn("bookingid", booking_id())
    )


def ticket_dimensions(state: DataFrame, src: Sources) -> DataFrame:
    """Product, venue, business group, channel and booking id per ticket.

    Reached through the latest revenue row of the booking item of the
    ticket's first creation, which another ticket may share.
    """
    tickets = distinct_ticket_rows(src.tickets, "ticketid")
    base = _joined_state(state).select("sk_ticket", "bookingitemid").join(tickets, "sk_ticket")
    joined = base.join(_revenue_keys(src.revenue), "bookingitemid", "left")
    return _with_dimensions(joined, src).select(
        "sk_ticket", "ticketid", "sk_location", "sk_product", "sk_booking",
        "sk_bookingcreatedbyemployee", "product_name", "operationssubgroup", "locationid",
        "business_group", "conv_type", "bookingid",
    )


def with_customer_ids(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_purchase`` and ``customer_jumper`` from the two customer keys.

    Both lookups join the same projection of ``customers`` on ``sk_customer``,
    so Spark can reuse one shuffle of the customer table for the two roles.
    """
    ids = customers.select("sk_customer", "customerid")
    buyer, attendee = ids.alias("buyer"), ids.alias("attendee")
    return (
        df.join(buyer, F.col("purchase_key") == F.col("buyer.sk_customer"), "left")
        .join(attendee, F.col("sk_jumpercustomer") == F.col("attendee.sk_customer"), "left")
        .select(
            df["*"],
            F.col("buyer.customerid").alias("customer_purchase"),
            F.col("attendee.customerid").alias("customer_jumper"),
        )
    )


def ticket_customers(state: DataFrame, src: Sources) -> DataFrame:
    """Purchasing and attending customer ids per ticket."""
    base = _joined_state(state).select("sk_ticket", "bookingitemid")
    joined = with_customer_ids(
        base.join(_revenue_keys(src.revenue).select("bookingitemid", "sk_customer"), "bookingitemid", "left")
        .join(attendance_summary(src.attendance), "sk_ticket", "left")
        .withColumn("purchase_key", purchase_key()),
        src.customers,
    )
    return joined.select("sk_ticket", "purchase_key", "customer_purchase", "customer_jumper")


def monthly_memberships(dimensions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets in scope of the membership report."""
    freq = tickets.select("sk_ticket", "ticketid", "recurringpaymentfrequency").distinct()
    return (
        dimensions.join(freq, ["sk_ticket", "ticketid"])
        .where(in_membership_scope())
        .select("sk_ticket", "ticketid", "product_name")
        .distinct()
    )


def _reconcile_base(state: DataFrame, src: Sources, as_of: AsOf) -> DataFrame:
    tickets = distinct_ticket_rows(src.tickets, "ticketid")
    base = with_verdict(state.where(F.col("date_join").isNotNull()), as_of).join(tickets, "sk_ticket")
    return base.join(latest_feed_status(src.status_feed), "ticketid", "left")


def cancel_reconciliation(state: DataFrame, src: Sources, as_of: AsOf) -> DataFrame:
    """Cancel date, termination date, reason and days to cancel per ticket id."""
    return _reconcile_base(state, src, as_of).select(
        "sk_ticket", "ticketid",
        date_cancel().alias("date_cancel"),
        date_termination().alias("date_termination"),
        cancel_reason().alias("cancel_reason"),
        cancel_days().alias("cancel_days"),
    )


def status_flags(state: DataFrame, src: Sources, as_of: AsOf, keep: tuple[str, ...] = ()) -> DataFrame:
    """Projected retention, current activity and next billing per ticket id.

    ``keep`` names further state columns to carry along.
    """
    base = _reconcile_base(state, src, as_of).join(monthly_flags(src.tickets), "sk_ticket", "left")
    base = base.withColumns(
        {"is_monthly": F.coalesce(F.col("is_monthly"), F.lit(False)), "event_status": event_status(as_of)}
    )
    return base.select(
        "sk_ticket", "ticketid",
        status_proj().alias("status_proj"),
        status_active().alias("status_active"),
        recurr_next_pay_date().alias("recurr_next_pay_date"),
        *keep,
    )


def members_in_scope(src: Sources, as_of: AsOf) -> DataFrame:
    """Every ticket of the membership report with all columns that the report is built from.

    Rows are unique per ``sk_ticket``: ticket rows are de-duplicated first
    and every lookup is unique on its key. Reports on members start here, so
    that the events are read no more often than for the ticket state.
    """
    state = ticket_state(src.pass_events, src.event_types)
    tickets = distinct_ticket_rows(src.tickets, "ticketid", "customticketid", "recurringpaymentfrequency")
    per_ticket = (
        with_verdict(_joined_state(state), as_of)
        .join(tickets, "sk_ticket")
        .join(attendance_summary(src.attendance), "sk_ticket", "left")
    )
    scoped = (
        per_ticket.join(_revenue_keys(src.revenue), "bookingitemid", "left")
        .join(src.products.select("sk_product", F.col("productname").alias("product_name"), "operationssubgroup"), "sk_product", "left")
        .where(in_membership_scope())
    )
    locations = src.locations.select("sk_location", "locationid", F.col("businessgroup").alias("business_group"))
    bookings = src.bookings.select("sk_booking", F.col("bookinglocationstandardized").alias("conv_type"))
    located = (
        scoped.join(locations, "sk_location", "left")
        .join(bookings, "sk_booking", "left")
        .withColumn("purchase_key", purchase_key())
    )
    return located.join(latest_feed_status(src.status_feed), "ticketid", "left").withColumns(
        {"is_monthly": is_monthly(), "event_status": event_status(as_of)}
    )


def member_snapshot(src: Sources, as_of: AsOf, ordered: bool = True) -> DataFrame:
    """Current-state report of every monthly membership ticket (38 columns).

    No distinct over the wide row is needed, as ``members_in_scope`` is unique
    per ticket. Sorted by join date (newest first), then location id, unless
    ``ordered`` is false (for writers that partition the rows themselves).
    """
    report = with_customer_ids(members_in_scope(src, as_of), src.customers).select(
        *SNAPSHOT_COLUMNS[:12],
        date_cancel().alias("date_cancel"),
        date_termination().alias("date_termination"),
        "business_group", "locationid", "ticketid",
        booking_id().alias("bookingid"),
        "customticketid", "bookingitemid", "conv_type",
        F.col("last_event").alias("status_last"),
        F.col("feed_status").alias("status_roller"),
        "customer_purchase", "customer_jumper", "product_name", "checkin_count",
        F.col("recurringpaymentfrequency").alias("pay_freq"),
        "pay_initial", "recurr_avg_dues", "recurr_pay_count", "recurr_last_pay_date",
        recurr_next_pay_date().alias("recurr_next_pay_date"),
        "refund_count",
        cancel_reason().alias("cancel_reason"),
        cancel_days().alias("cancel_days"),
        status_proj().alias("status_proj"),
        status_active().alias("status_active"),
    )
    if not ordered:
        return report
    return report.orderBy(F.col("date_join").desc_nulls_last(), F.col("locationid").asc_nulls_last())


_BOOKING_ID = (
    "CASE WHEN strpos(t.ticketid, '-') > 0 THEN substr(t.ticketid, 1, strpos(t.ticketid, '-') - 1) "
    "ELSE t.ticketid END"
)

TICKET_DIMENSIONS_SQL = f"""
SELECT DISTINCT t.sk_ticket, t.ticketid, r.sk_location, r.sk_product, r.sk_booking,
       r.sk_bookingcreatedbyemployee, p.productname AS product_name, p.operationssubgroup,
       l.locationid, l.businessgroup AS business_group, b.bookinglocationstandardized AS conv_type,
       {_BOOKING_ID} AS bookingid
FROM (SELECT DISTINCT sk_ticket, ticketid FROM tickets) t
JOIN ({TICKET_STATE_SQL}) s
  ON s.sk_ticket = t.sk_ticket AND s.date_join IS NOT NULL AND s.bookingitemid IS NOT NULL
LEFT JOIN ({LATEST_REVENUE_SQL}) r ON r.bookingitemid = s.bookingitemid
LEFT JOIN products p ON p.sk_product = r.sk_product
LEFT JOIN locations l ON l.sk_location = r.sk_location
LEFT JOIN bookings b ON b.sk_booking = r.sk_booking
"""

TICKET_CUSTOMERS_SQL = f"""
SELECT s.sk_ticket, k.purchase_key, cp.customerid AS customer_purchase, cj.customerid AS customer_jumper
FROM ({TICKET_STATE_SQL}) s
LEFT JOIN ({LATEST_REVENUE_SQL}) r ON r.bookingitemid = s.bookingitemid
LEFT JOIN ({ATTENDANCE_SUMMARY_SQL}) a ON a.sk_ticket = s.sk_ticket
CROSS JOIN LATERAL (SELECT CASE WHEN r.sk_customer IS NULL OR r.sk_customer = -1
                                THEN a.sk_purchasingcustomer ELSE r.sk_customer END AS purchase_key) k
LEFT JOIN customers cp ON cp.sk_customer = k.purchase_key
LEFT JOIN customers cj ON cj.sk_customer = a.sk_jumpercustomer
WHERE s.date_join IS NOT NULL AND s.bookingitemid IS NOT NULL
"""

MONTHLY_MEMBERSHIPS_SQL = f"""
SELECT DISTINCT d.sk_ticket, d.ticketid, d.product_name
FROM ({TICKET_DIMENSIONS_SQL}) d
JOIN tickets t ON t.sk_ticket = d.sk_ticket AND t.ticketid = d.ticketid
WHERE lower(t.recurringpaymentfrequency) = 'monthly'
  AND d.operationssubgroup IS NOT NULL AND lower(d.operationssubgroup) <> 'annual'
  AND lower(d.product_name) LIKE '%member%'
  AND lower(d.product_name) NOT LIKE '%membership activation fee'
"""

# Per (ticket, ticket id): state, verdict and latest feed row side by side.
RECONCILE_INPUTS_SQL = f"""
SELECT s.*, t.ticketid, v.cancel_action, v.cancel_date, f.feed_status, f.feed_date,
       (f.ticketid IS NOT NULL) AS has_feed,
       coalesce(f.feed_status IN ('Terminated', 'Upgraded'), false) AS closed
FROM ({TICKET_STATE_SQL}) s
JOIN (SELECT DISTINCT sk_ticket, ticketid FROM tickets) t ON t.sk_ticket = s.sk_ticket
LEFT JOIN ({CANCEL_VERDICT_SQL}) v ON v.sk_ticket = s.sk_ticket
LEFT JOIN ({LATEST_FEED_STATUS_SQL}) f ON f.ticketid = t.ticketid
WHERE s.date_join IS NOT NULL
"""

_CANCEL_DAYS = """
CAST(CASE WHEN cancel_date IS NULL AND has_feed AND feed_status IS NOT NULL AND NOT closed THEN NULL
          WHEN coalesce(cancel_date, feed_date) IS NULL THEN NULL
          ELSE greatest(0, date_diff('day', date_join, coalesce(cancel_date, feed_date))) END AS BIGINT)
"""

CANCEL_RECONCILIATION_SQL = f"""
SELECT sk_ticket, ticketid,
       coalesce(cancel_date, CASE WHEN closed THEN feed_date END) AS date_cancel,
       CASE WHEN cancel_action IN ('Payment Issue', 'Refund', 'Upgraded', 'Lapsed') THEN cancel_date
            WHEN closed THEN feed_date
            WHEN last_event IN ('Cancelled', 'Assumed Cancelled', 'Default Cancelled') THEN last_sk_date
       END AS date_termination,
       coalesce(cancel_action, CASE WHEN feed_status = 'Terminated' THEN 'Term Roller'
                                    WHEN feed_status = 'Upgraded' THEN 'Upgraded' END) AS cancel_reason,
       {_CANCEL_DAYS} AS cancel_days
FROM ({RECONCILE_INPUTS_SQL}) x
"""

STATUS_FLAGS_SQL = f"""
SELECT x.sk_ticket, x.ticketid,
       CAST(CASE WHEN x.cancel_action IS NOT NULL OR x.closed THEN 0 ELSE 1 END AS INTEGER) AS status_proj,
       CAST(CASE WHEN a.event_status = 0 OR x.closed THEN 0 ELSE a.event_status END AS INTEGER) AS status_active,
       CASE WHEN x.cancel_action IS NULL THEN n.next_payment_date END AS recurr_next_pay_date
FROM ({RECONCILE_INPUTS_SQL}) x
JOIN ({ACTIVE_STATUS_SQL}) a ON a.sk_ticket = x.sk_ticket
LEFT JOIN ({NEXT_PAYMENT_SQL}) n ON n.sk_ticket = x.sk_ticket
"""

MEMBER_SNAPSHOT_SQL = f"""
WITH x AS ({RECONCILE_INPUTS_SQL}),
t AS (SELECT DISTINCT sk_ticket, ticketid, customticketid, recurringpaymentfrequency FROM tickets),
a AS ({ATTENDANCE_SUMMARY_SQL}),
r AS ({LATEST_REVENUE_SQL}),
st AS ({ACTIVE_STATUS_SQL}),
np AS ({NEXT_PAYMENT_SQL})
SELECT DISTINCT r.sk_location, r.sk_product, r.sk_booking, x.sk_ticket, r.sk_bookingcreatedbyemployee,
       a.sk_household, a.sk_purchasingcustomer, a.sk_jumpercustomer, x.date_join,
       a.date_last_checkin, x.date_upgrade, x.date_last_refund,
       coalesce(x.cancel_date, CASE WHEN x.closed THEN x.feed_date END) AS date_cancel,
       CASE WHEN x.cancel_action IN ('Payment Issue', 'Refund', 'Upgraded', 'Lapsed') THEN x.cancel_date
            WHEN x.closed THEN x.feed_date
            WHEN x.last_event IN ('Cancelled', 'Assumed Cancelled', 'Default Cancelled') THEN x.last_sk_date
       END AS date_termination,
       l.businessgroup AS business_group, l.locationid, x.ticketid, {_BOOKING_ID} AS bookingid,
       t.customticketid, x.bookingitemid, b.bookinglocationstandardized AS conv_type,
       x.last_event AS status_last, x.feed_status AS status_roller,
       cp.customerid AS customer_purchase, cj.customerid AS customer_jumper,
       p.productname AS product_name, a.checkin_count, t.recurringpaymentfrequency AS pay_freq,
       x.pay_initial, x.recurr_avg_dues, x.recurr_pay_count, x.recurr_last_pay_date,
       CASE WHEN x.cancel_action IS NULL THEN np.next_payment_date END AS recurr_next_pay_date,
       x.refund_count,
       coalesce(x.cancel_action, CASE WHEN x.feed_status = 'Terminated' THEN 'Term Roller'
                                      WHEN x.feed_status = 'Upgraded' THEN 'Upgraded' END) AS cancel_reason,
       {_CANCEL_DAYS.replace('cancel_date', 'x.cancel_date').replace('has_feed', 'x.has_feed')} AS cancel_days,
       CAST(CASE WHEN x.cancel_action IS NOT NULL OR x.closed THEN 0 ELSE 1 END AS INTEGER) AS status_proj,
       CAST(CASE WHEN st.event_status = 0 OR x.closed THEN 0 ELSE st.event_status END AS INTEGER) AS status_active
FROM x
JOIN t ON t.sk_ticket = x.sk_ticket AND t.ticketid = x.ticketid
LEFT JOIN a ON a.sk_ticket = x.sk_ticket
LEFT JOIN r ON r.bookingitemid = x.bookingitemid
LEFT JOIN products p ON p.sk_product = r.sk_product
LEFT JOIN locations l ON l.sk_location = r.sk_location
LEFT JOIN bookings b ON b.sk_booking = r.sk_booking
LEFT JOIN customers cp ON cp.sk_customer =
     CASE WHEN r.sk_customer IS NULL OR r.sk_customer = -1 THEN a.sk_purchasingcustomer ELSE r.sk_customer END
LEFT JOIN customers cj ON cj.sk_customer = a.sk_jumpercustomer
JOIN st ON st.sk_ticket = x.sk_ticket
LEFT JOIN np ON np.sk_ticket = x.sk_ticket
WHERE x.bookingitemid IS NOT NULL
  AND lower(t.recurringpaymentfrequency) = 'monthly'
  AND p.operationssubgroup IS NOT NULL AND lower(p.operationssubgroup) <> 'annual'
  AND lower(p.productname) LIKE '%member%'
  AND lower(p.productname) NOT LIKE '%membership activation fee'
"""

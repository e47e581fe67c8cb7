"""Reports on whether customers and households stay, across tickets.

All of them start from the tickets of the membership report. Rows of one customer
or household are first summed up by day, so the windows that compare dates hold
one row per day at most, however many tickets the customer or household has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import as_of_lit, month_start
from turnstile.operators import history, snapshot
from turnstile.operators.facts import ATTENDANCE_SUMMARY_SQL
from turnstile.operators.history import EVENT_HISTORY_SQL
from turnstile.operators.snapshot import CANCEL_RECONCILIATION_SQL, MONTHLY_MEMBERSHIPS_SQL, TICKET_CUSTOMERS_SQL
from turnstile.operators.state import TICKET_STATE_SQL
from turnstile.sources.tables import Sources, load_sources

AsOf = date | str

#: Days within which one member's cancel counts as following another's, or a change of dues.
FOLLOW_DAYS = 60
#: Days after a first purchase within which a new membership counts as won.
CONVERSION_DAYS = 90
#: Stands for the end of a membership that goes on.
OPEN_END = date(9999, 12, 31)


def _members(src: Sources, as_of: AsOf, *columns: str) -> DataFrame:
    """The report's tickets with their join date, cancel date and reason, and further ``columns``."""
    return snapshot.members_in_scope(src, as_of).select(
        "sk_ticket", "date_join", snapshot.date_cancel().alias("date_cancel"), snapshot.cancel_reason().alias("cancel_reason"), *columns
    )


def _has_left() -> Column:
    """Whether a member has gone; an upgrade keeps the member."""
    return F.coalesce(F.col("cancel_reason") != rules.REASON_UPGRADED, F.lit(False))


def membership_spells(src: Sources, as_of: AsOf) -> DataFrame:
    """The periods of ``customer_membership_spells`` over already-loaded tables."""
    member = F.col("sk_jumpercustomer")
    end = F.when(F.col("cancel_reason").isNull(), F.lit(OPEN_END)).otherwise(F.greatest("date_cancel", "date_join"))
    tickets = (
        _members(src, as_of, "sk_jumpercustomer")
        .where(member.isNotNull() & (member != -1))
        .where(F.col("cancel_reason").isNull() | F.col("date_cancel").isNotNull())
    )
    starts = tickets.groupBy("sk_jumpercustomer", F.col("date_join").alias("start_date")).agg(
        F.max(end).alias("end_date"), F.count("*").alias("tickets")
    )
    in_order = Window.partitionBy("sk_jumpercustomer").orderBy("start_date")
    before = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.datediff("start_date", "_before")
    opens = F.when(F.col("_before").isNull() | (gap >= rules.LAPSE_DAYS), F.lit(1)).otherwise(0)
    spells = (
        starts.withColumn("_before", before)
        .withColumns({"_gap": gap, "_opens": opens})
        .withColumn("_spell", F.sum("_opens").over(in_order))
        .groupBy("sk_jumpercustomer", "_spell")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("tickets").alias("tickets"),
            F.max(F.when(F.col("_opens") == 1, F.col("_gap"))).alias("gap_days"),
        )
    )
    return spells.select("sk_jumpercustomer", "start_date", F.nullif("end_date", F.lit(OPEN_END)).alias("end_date"), "tickets", "gap_days")


def customer_membership_spells(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Continuous membership periods of every attending customer.

    Tickets that overlap, or follow each other within the 33 days after which a
    membership lapses, are one period. So changing tickets isn't leaving, and a
    later period (with ``gap_days`` since the last one) is a real return. A
    period that goes on has no end.
    """
    return membership_spells(load_sources(spark, base), as_of)


def churn_spread(src: Sources, as_of: AsOf) -> DataFrame:
    """The households of ``household_churn_spread`` over already-loaded tables."""
    left_on = F.when(_has_left(), F.col("date_cancel"))
    days = (
        _members(src, as_of, "sk_household").where(F.col("sk_household").isNotNull())
        .groupBy("sk_household", left_on.alias("left_on"))
        .agg(F.count("*").alias("members"), F.count(F.when(_has_left(), F.lit(1))).alias("left"))
    )
    # Members without a date come first, far from all dated ones.
    day = F.coalesce(F.unix_date("left_on"), F.lit(-(10**6)))
    recent = Window.partitionBy("sk_household").orderBy("_day").rangeBetween(-FOLLOW_DAYS, -1)
    followers = F.when(F.col("left_on").isNotNull() & (F.col("_others") > 0), F.col("left")).otherwise(0)
    return (
        days.withColumn("_day", day)
        .withColumn("_others", F.count("*").over(recent))
        .groupBy("sk_household")
        .agg(
            F.sum("members").alias("members"),
            F.sum("left").alias("left_members"),
            F.sum(followers).alias("followers"),
            F.max("left_on").alias("last_left"),
        )
        .select("sk_household", "members", "left_members", "followers", (F.col("followers") > 0).alias("spread"), "last_left")
    )


def household_churn_spread(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per household, how many members left within 60 days after another one had left.

    Members who left on the same day don't follow each other, and one without a
    cancel date neither follows nor is followed. An upgrade isn't leaving.
    """
    return churn_spread(load_sources(spark, base), as_of)


def dues_changes(src: Sources, as_of: AsOf) -> DataFrame:
    """The shares of ``dues_change_churn`` over already-loaded tables."""
    payments = history.truncate_after_cancel(history.decode_events(src.pass_events, src.event_types)).where(
        (F.col("eventtype") == rules.PAY) & F.col("sk_date").isNotNull() & F.col("value").isNotNull()
    )
    by_day = payments.groupBy("sk_ticket", "sk_date").agg(F.max("value").alias("value"))
    change = F.col("value") - F.lag("value").over(Window.partitionBy("sk_ticket").orderBy("sk_date"))
    days_to_cancel = F.datediff("date_cancel", "sk_date")
    left = _has_left() & F.coalesce(days_to_cancel.between(0, FOLLOW_DAYS), F.lit(False))
    return (
        by_day.withColumn("_change", change)
        .where(F.col("_change").isNotNull() & (F.col("sk_date") <= F.date_sub(as_of_lit(as_of), FOLLOW_DAYS)))
        .join(_members(src, as_of), "sk_ticket")
        .groupBy(
            month_start(F.col("sk_date")).alias("month"),
            F.when(F.col("_change") > 0, "raised").when(F.col("_change") < 0, "lowered").otherwise("same").alias("change"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count(F.when(left, F.lit(1))).alias("left_after"),
            (F.sum("_change").cast("double") / F.count("*")).alias("mean_change"),
        )
        .select("month", "change", "payments", "left_after", (F.col("left_after") / F.col("payments")).alias("left_share"), "mean_change")
    )


def dues_change_churn(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Members who left within 60 days of a raised, unchanged or lowered payment, per month.

    A ticket's payment of a day is the day's highest. Payments of the last 60
    days are left out, as it is still open whether their members stay.
    """
    return dues_changes(load_sources(spark, base), as_of)


def visitor_conversion(src: Sources) -> DataFrame:
    """The conversion of ``visitor_to_member`` over already-loaded tables."""
    customer = F.col("sk_customer")
    sales = src.revenue.where(customer.isNotNull() & (customer != -1) & F.col("recorddate").isNotNull())
    first = sales.groupBy("sk_customer").agg(F.min(F.struct("recorddate", "sk_location")).alias("sale"))
    joined = (
        snapshot.members_in_scope(src, rules.DEFAULT_AS_OF)
        .groupBy(F.col("purchase_key").alias("sk_customer"))
        .agg(F.min("date_join").alias("first_join"))
    )
    wait = F.datediff("first_join", F.to_date("sale.recorddate"))
    counted = (
        first.join(joined, "sk_customer", "left")
        .groupBy(F.col("sale.sk_location").alias("sk_location"), month_start(F.col("sale.recorddate")).alias("month"))
        .agg(
            F.count("*").alias("new_customers"),
            F.count(F.when(wait <= 0, F.lit(1))).alias("direct_members"),
            F.count(F.when(wait.between(1, CONVERSION_DAYS), F.lit(1))).alias("converted"),
        )
    )
    return counted.withColumn("conversion", F.try_divide("converted", F.col("new_customers") - F.col("direct_members")))


def visitor_to_member(spark: SparkSession, base: str) -> DataFrame:
    """How many customers who first bought something else became members within 90 days.

    Every customer counts once, at the venue and in the month of the first
    purchase. Customers who were members by then (``direct_members``) are left
    out of ``conversion``.
    """
    return visitor_conversion(load_sources(spark, base))


_SCOPED_SQL = f"""
SELECT s.sk_ticket, t.date_join, c.date_cancel, c.cancel_reason
FROM (SELECT DISTINCT sk_ticket FROM ({MONTHLY_MEMBERSHIPS_SQL}) m) s
JOIN ({TICKET_STATE_SQL}) t ON t.sk_ticket = s.sk_ticket
JOIN ({CANCEL_RECONCILIATION_SQL}) c ON c.sk_ticket = s.sk_ticket
"""

CUSTOMER_MEMBERSHIP_SPELLS_SQL = f"""
WITH k AS (
  SELECT row_number() OVER () AS id, a.sk_jumpercustomer AS c, m.date_join AS s,
         CASE WHEN m.cancel_reason IS NULL THEN DATE '9999-12-31' ELSE greatest(m.date_cancel, m.date_join) END AS e
  FROM ({_SCOPED_SQL}) m JOIN ({ATTENDANCE_SUMMARY_SQL}) a ON a.sk_ticket = m.sk_ticket
  WHERE a.sk_jumpercustomer <> -1 AND (m.cancel_reason IS NULL OR m.date_cancel IS NOT NULL)),
-- A ticket opens a spell if all that started before it ended 33 days or more before.
o AS (SELECT DISTINCT c, s FROM k WHERE NOT EXISTS (
        SELECT 1 FROM k b WHERE b.c = k.c AND b.s < k.s AND date_diff('day', b.e, k.s) < 33)),
g AS (SELECT k.c, (SELECT max(o.s) FROM o WHERE o.c = k.c AND o.s <= k.s) AS start_date, k.e FROM k),
sp AS (SELECT c, start_date, max(e) AS e, count(*) AS tickets FROM g GROUP BY c, start_date)
SELECT c AS sk_jumpercustomer, start_date, nullif(e, DATE '9999-12-31') AS end_date, CAST(tickets AS BIGINT) AS tickets,
       CAST(date_diff('day', lag(e) OVER (PARTITION BY c ORDER BY start_date), start_date) AS INTEGER) AS gap_days
FROM sp
"""

HOUSEHOLD_CHURN_SPREAD_SQL = f"""
WITH k AS (
  SELECT m.sk_ticket, a.sk_household AS h, coalesce(m.cancel_reason <> 'Upgraded', false) AS gone, m.date_cancel AS d
  FROM ({_SCOPED_SQL}) m JOIN ({ATTENDANCE_SUMMARY_SQL}) a ON a.sk_ticket = m.sk_ticket
  WHERE a.sk_household IS NOT NULL),
f AS (SELECT *, gone AND EXISTS (SELECT 1 FROM k o WHERE o.h = k.h AND o.gone AND date_diff('day', o.d, k.d) BETWEEN 1 AND 60) AS follows
      FROM k)
SELECT h AS sk_household, count(*) AS members, count(*) FILTER (WHERE gone) AS left_members,
       count(*) FILTER (WHERE follows) AS followers, bool_or(follows) AS spread, max(d) FILTER (WHERE gone) AS last_left
FROM f GROUP BY h
"""

DUES_CHANGE_CHURN_SQL = f"""
WITH p AS (
  SELECT sk_ticket, sk_date, max(value) AS v FROM ({EVENT_HISTORY_SQL}) h
  WHERE eventtype = 'Recurring Payment' AND sk_date IS NOT NULL AND value IS NOT NULL GROUP BY sk_ticket, sk_date),
q AS (SELECT *, v - lag(v) OVER (PARTITION BY sk_ticket ORDER BY sk_date) AS change FROM p)
SELECT CAST(date_trunc('month', q.sk_date) AS DATE) AS month,
       CASE sign(change) WHEN 1 THEN 'raised' WHEN -1 THEN 'lowered' ELSE 'same' END AS change,
       count(*) AS payments,
       count(*) FILTER (WHERE m.cancel_reason <> 'Upgraded' AND date_diff('day', q.sk_date, m.date_cancel) BETWEEN 0 AND 60) AS left_after,
       left_after / payments AS left_share, CAST(sum(q.change) AS DOUBLE) / count(*) AS mean_change
FROM q JOIN ({_SCOPED_SQL}) m ON m.sk_ticket = q.sk_ticket
WHERE q.change IS NOT NULL AND q.sk_date <= DATE '$as_of' - 60
GROUP BY 1, 2
"""

VISITOR_TO_MEMBER_SQL = f"""
WITH f AS (
  SELECT sk_customer, sk_location, CAST(recorddate AS DATE) AS d FROM revenue
  WHERE recorddate IS NOT NULL AND sk_customer <> -1
  QUALIFY row_number() OVER (PARTITION BY sk_customer ORDER BY recorddate, sk_location) = 1),
j AS (
  SELECT c.purchase_key AS sk_customer, min(m.date_join) AS first_join
  FROM ({_SCOPED_SQL}) m JOIN ({TICKET_CUSTOMERS_SQL}) c ON c.sk_ticket = m.sk_ticket GROUP BY 1)
SELECT f.sk_location, CAST(date_trunc('month', f.d) AS DATE) AS month, count(*) AS new_customers,
       count(*) FILTER (WHERE j.first_join <= f.d) AS direct_members,
       count(*) FILTER (WHERE j.first_join > f.d AND j.first_join <= f.d + 90) AS converted,
       CASE WHEN new_customers > direct_members THEN converted / (new_customers - direct_members) END AS conversion
FROM f LEFT JOIN j ON j.sk_customer = f.sk_customer GROUP BY 1, 2
"""

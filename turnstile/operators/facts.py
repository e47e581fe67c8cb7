"""Side facts: latest revenue row, attendance summary, latest feed status.

Each reduces a table to one row per key with a single hash aggregate.
The "latest row" is ``max`` of a struct whose first field is the time, so
a NULL time ranks below every time and the remaining fields break ties;
the aggregate combines on the map side, which keeps a hot key (a busy
venue, a shared booking item) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.ordering import latest_per_key

# Revenue columns in table order, after the record date and booking.
_REVENUE_TIES = (
    "sk_ticket", "sk_location", "sk_customer", "sk_discount",
    "sk_bookingcreatedbyemployee", "sk_paymenttakenbyemployee", "sk_product",
)

LATEST_REVENUE_COLUMNS = (
    "bookingitemid", "sk_ticket", "sk_location", "sk_customer", "sk_booking", "sk_discount",
    "sk_bookingcreatedbyemployee", "sk_paymenttakenbyemployee", "sk_product", "recorddate",
)


def latest_revenue(revenue: DataFrame) -> DataFrame:
    """Per booking item, the revenue row with the latest record date.

    Ties go to the higher ``sk_booking``, then to higher values of the other
    columns in table order (NULL lowest).
    """
    order = ("recorddate", "sk_booking", *_REVENUE_TIES, "amount")
    return latest_per_key(revenue, ["bookingitemid"], order, LATEST_REVENUE_COLUMNS[1:])


def attendance_summary(attendance: DataFrame) -> DataFrame:
    """Per ticket, the customers of the latest check-in and the distinct days used."""
    latest = F.max(
        F.struct(
            "checkindatetime", "sk_date_checkin", "sk_purchasingcustomer",
            "sk_jumpercustomer", "sk_household",
        )
    ).alias("_latest")
    days = F.size(F.collect_set("sk_date_checkin")).cast("long").alias("checkin_count")
    return attendance.groupBy("sk_ticket").agg(latest, days).select(
        "sk_ticket",
        F.col("_latest")["sk_purchasingcustomer"].alias("sk_purchasingcustomer"),
        F.col("_latest")["sk_jumpercustomer"].alias("sk_jumpercustomer"),
        F.col("_latest")["sk_household"].alias("sk_household"),
        F.col("_latest")["sk_date_checkin"].alias("date_last_checkin"),
        "checkin_count",
    )


def latest_feed_status(status_feed: DataFrame) -> DataFrame:
    """Per exact ticket id, the status and day of its latest feed row."""
    latest = latest_per_key(status_feed, ["ticketid"], ("eventdate", "newstatus"), ("eventdate", "newstatus"))
    return latest.select(
        "ticketid", F.col("newstatus").alias("feed_status"), F.to_date("eventdate").alias("feed_date")
    )


LATEST_REVENUE_SQL = """
SELECT bookingitemid, sk_ticket, sk_location, sk_customer, sk_booking, sk_discount,
       sk_bookingcreatedbyemployee, sk_paymenttakenbyemployee, sk_product, recorddate
FROM (
  SELECT *, row_number() OVER (PARTITION BY bookingitemid ORDER BY
      recorddate DESC NULLS LAST, sk_booking DESC NULLS LAST, sk_ticket DESC NULLS LAST,
      sk_location DESC NULLS LAST, sk_customer DESC NULLS LAST, sk_discount DESC NULLS LAST,
      sk_bookingcreatedbyemployee DESC NULLS LAST, sk_paymenttakenbyemployee DESC NULLS LAST,
      sk_product DESC NULLS LAST, amount DESC NULLS LAST) AS r
  FROM revenue) x
WHERE r = 1
"""

ATTENDANCE_SUMMARY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sk_ticket ORDER BY
      checkindatetime DESC NULLS LAST, sk_date_checkin DESC NULLS LAST,
      sk_purchasingcustomer DESC NULLS LAST, sk_jumpercustomer DESC NULLS LAST,
      sk_household DESC NULLS LAST) AS r
  FROM attendance),
days AS (SELECT sk_ticket, count(DISTINCT sk_date_checkin) AS n FROM attendance GROUP BY sk_ticket)
SELECT r.sk_ticket, r.sk_purchasingcustomer, r.sk_jumpercustomer, r.sk_household,
       r.sk_date_checkin AS date_last_checkin, CAST(d.n AS BIGINT) AS checkin_count
FROM ranked r JOIN days d ON d.sk_ticket = r.sk_ticket
WHERE r.r = 1
"""

LATEST_FEED_STATUS_SQL = """
SELECT ticketid, newstatus AS feed_status, CAST(eventdate AS DATE) AS feed_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticketid
      ORDER BY eventdate DESC NULLS LAST, newstatus DESC NULLS LAST) AS r
  FROM status_feed) x
WHERE r = 1
"""

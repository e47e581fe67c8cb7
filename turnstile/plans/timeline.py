"""Reports that put a ticket's events and visits into one order of time.

A ticket can hold a large share of all rows. So rows are ordered within each
month of a ticket, and what a month needs from the others comes from a table
with one row per ticket and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import event_datetime, lapse_date, month_start
from turnstile.operators.churn import MONTHLY_TICKETS_SQL, monthly_flags
from turnstile.operators.history import DECODE_EVENTS_SQL, decode_events
from turnstile.session import run_folder
from turnstile.sources.buckets import BUCKET, rows_of, write_buckets
from turnstile.sources.tables import Sources, load_sources

TIMELINE_COLUMNS = ("sk_ticket", "step", "day", "moment", "source", "what", "amount", "sk_location")
TIMELINE_ORDER = ("day", "moment", "source", "sortorder2", "what", "amount", "sk_location")


def _once(table: DataFrame) -> DataFrame:
    """The table's rows without exact repeats, whenever each was loaded."""
    return table.drop("loaded_at").distinct()


def timeline(src: Sources) -> DataFrame:
    """The rows of ``ticket_timeline`` over already-loaded tables."""
    def entries(rows: DataFrame, source: str, **given: Column | str) -> DataFrame:
        missing = {"sortorder2": "int", "what": "string", "amount": "decimal(18,2)", "sk_location": "bigint"}
        blank = {name: F.lit(None).cast(kind) for name, kind in missing.items()}
        columns = {"day": F.to_date(given["moment"]), "source": F.lit(source), **blank, **given}
        return rows.select("sk_ticket", *[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()])

    types = src.event_types.select("sk_eventtype", "eventtype", "sortorder2")
    products = src.products.select("sk_product", "productname")
    ids = src.tickets.select("ticketid", "sk_ticket").distinct()
    rows = (
        entries(
            _once(src.pass_events).join(types, "sk_eventtype", "left"), "event",
            day="sk_date", moment=event_datetime(), what="eventtype", amount="value", sortorder2="sortorder2",
        )
        .unionByName(entries(
            _once(src.revenue).join(products, "sk_product", "left"), "sale",
            moment=F.col("recorddate"), what="productname", amount="amount", sk_location="sk_location",
        ))
        .unionByName(entries(
            _once(src.attendance), "visit",
            day="sk_date_checkin", moment=F.col("checkindatetime"), sk_location="sk_location",
        ))
        .unionByName(entries(_once(src.status_feed).join(ids, "ticketid"), "status", moment=F.col("eventdate"), what="newstatus"))
        .withColumn("_month", month_start(F.col("day")))
    )
    earlier = Window.partitionBy("sk_ticket").orderBy(F.col("_month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    months = (
        rows.groupBy("sk_ticket", "_month").agg(F.count("*").alias("_rows"))
        .select(F.col("sk_ticket").alias("_ticket"), F.col("_month").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    place = Window.partitionBy("sk_ticket", "_month").orderBy(*[F.col(c).asc_nulls_last() for c in TIMELINE_ORDER])
    same = F.col("sk_ticket").eqNullSafe(F.col("_ticket")) & F.col("_month").eqNullSafe(F.col("_of"))
    return (
        rows.withColumn("_place", F.row_number().over(place))
        .join(months, same)
        .withColumn("step", (F.col("_place") + F.col("_before")).cast("int"))
        .select(*TIMELINE_COLUMNS)
    )


def find_ticket(spark: SparkSession, path: str, sk_ticket: int) -> DataFrame:
    """One ticket's history in order, from a timeline stored with ``write_buckets``; reads one bucket."""
    stored = spark.read.parquet(path)
    wanted = spark.range(sk_ticket, sk_ticket + 1).withColumnRenamed("id", "sk_ticket")
    return rows_of(stored.where(F.col("sk_ticket") == sk_ticket), wanted, "sk_ticket").orderBy("step")


def ticket_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Everything recorded about each ticket, as one numbered history.

    Events, sales, visits and feed statuses come in order of time, so that staff
    can answer a member's question at once. Exact repeats count once, and rows
    without a date come last. The table is stored by ticket bucket, where
    ``find_ticket`` reads one ticket without the rest.
    """
    path = run_folder(spark, "ticket_timeline")
    write_buckets(timeline(load_sources(spark, base)), path, "sk_ticket", "step")
    return spark.read.parquet(path).drop(BUCKET)


VISIT_KEYS = ("sk_location", "sk_jumpercustomer", "checkindatetime")


def uncovered_visits(src: Sources) -> DataFrame:
    """The rows of ``checkins_without_cover`` over already-loaded tables."""
    event = F.struct("sk_datetime", "sortorder2", "sk_eventtype", "eventtype", "active", "sk_date")
    etype = F.col("eventtype")
    known = {
        "_last": event,
        "_paid": F.when(etype == rules.PAY, F.col("sk_date")),
        "_created": F.when(etype == rules.CREATE, F.col("sk_date")),
    }
    events = (
        decode_events(src.pass_events, src.event_types).where("sk_datetime IS NOT NULL")
        .select("sk_ticket", F.col("sk_datetime").alias("_at"), *[c.alias(n) for n, c in known.items()])
    )
    loads = src.attendance.where("checkindatetime IS NOT NULL")

    def with_events(visits: DataFrame) -> DataFrame:
        placed = visits.withColumn("_at", F.col("checkindatetime"))
        return events.unionByName(placed, allowMissingColumns=True).withColumn("_month", month_start(F.col("_at")))

    folded = {"_last": F.max("_last"), "_paid": F.max("_paid"), "_created": F.min("_created")}
    earlier = Window.partitionBy("sk_ticket").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    # Repeated visits change no month, so this side needs no distinct rows.
    months = (
        with_events(loads.select("sk_ticket", "checkindatetime"))
        .groupBy("sk_ticket", "_month")
        .agg(*[c.alias(n) for n, c in folded.items()])
    )
    months = months.select("sk_ticket", "_month", *[c.over(earlier).alias(f"_before{n}") for n, c in folded.items()])
    # At the same moment, events come before visits.
    so_far = Window.partitionBy("sk_ticket", "_month").orderBy("_at", F.col("checkindatetime").isNotNull())
    day, due = F.to_date("checkindatetime"), lapse_date(F.coalesce("_paid", "_created"))
    ended = F.col("_last.active") == 0
    lapsed = F.coalesce(F.col("is_monthly"), F.lit(False)) & (day >= due)
    return (
        with_events(_once(loads).select("sk_ticket", *VISIT_KEYS)).withColumns({n: c.over(so_far) for n, c in folded.items()})
        .where("checkindatetime IS NOT NULL")
        .join(months, ["sk_ticket", "_month"])
        .withColumns({
            "_last": F.coalesce("_last", "_before_last"),
            "_paid": F.greatest("_paid", "_before_paid"),
            "_created": F.least("_created", "_before_created"),
        })
        .where("_last IS NOT NULL")
        .join(monthly_flags(src.tickets), "sk_ticket", "left")
        .withColumns({
            "reason": F.when(ended, F.col("_last.eventtype")).when(lapsed, F.lit(rules.REASON_LAPSED)),
            "since": F.when(ended, F.col("_last.sk_date")).when(lapsed, due),
        })
        .where("reason IS NOT NULL")
        .select("sk_ticket", *VISIT_KEYS, "reason", "since", F.datediff(day, "since").alias("days_without"))
    )


def checkins_without_cover(spark: SparkSession, base: str) -> DataFrame:
    """Visits made while the ticket's membership did not cover them, and why.

    Each visit meets what was known of its ticket at that moment: an inactive
    last event (such as a failed payment, a pause or a cancel), or, for monthly
    tickets, 33 days without a payment. Visits before a ticket's first event
    are left out. Venues use the list to charge for such visits or to stop them.
    """
    return uncovered_visits(load_sources(spark, base))


TICKET_TIMELINE_SQL = """
WITH rows AS (
  SELECT e.sk_ticket, e.sk_date AS day, CAST(CAST(e.sk_date AS VARCHAR) || ' ' || e.sk_time AS TIMESTAMP) AS moment,
         'event' AS source, t.eventtype AS what, e.value AS amount, CAST(NULL AS BIGINT) AS sk_location, t.sortorder2
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM pass_events) e LEFT JOIN event_types t USING (sk_eventtype)
  UNION ALL
  SELECT r.sk_ticket, CAST(r.recorddate AS DATE), r.recorddate, 'sale', p.productname, r.amount, r.sk_location, NULL
  FROM (SELECT DISTINCT * FROM revenue) r LEFT JOIN products p USING (sk_product)
  UNION ALL
  SELECT sk_ticket, sk_date_checkin, checkindatetime, 'visit', NULL, NULL, sk_location, NULL
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM attendance)
  UNION ALL
  SELECT k.sk_ticket, CAST(f.eventdate AS DATE), f.eventdate, 'status', f.newstatus, NULL, NULL, NULL
  FROM (SELECT DISTINCT * FROM status_feed) f JOIN (SELECT DISTINCT ticketid, sk_ticket FROM tickets) k USING (ticketid)
)
SELECT sk_ticket,
       CAST(row_number() OVER (PARTITION BY sk_ticket ORDER BY day NULLS LAST, moment NULLS LAST, source,
            sortorder2 NULLS LAST, what NULLS LAST, amount NULLS LAST, sk_location NULLS LAST) AS INTEGER) AS step,
       day, moment, source, what, amount, sk_location
FROM rows
"""

CHECKINS_WITHOUT_COVER_SQL = f"""
WITH d AS (SELECT * FROM ({DECODE_EVENTS_SQL}) WHERE sk_datetime IS NOT NULL),
v AS (
  SELECT row_number() OVER () AS visit, *
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM attendance WHERE checkindatetime IS NOT NULL)
),
k AS (
  SELECT v.visit, v.sk_ticket, v.sk_location, v.sk_jumpercustomer, v.checkindatetime,
         first(d.eventtype ORDER BY d.sk_datetime DESC, d.sortorder2 DESC, d.sk_eventtype DESC) AS last_event,
         max(d.sk_date) AS last_date,
         coalesce(max(CASE WHEN d.eventtype = 'Recurring Payment' THEN d.sk_date END),
                  min(CASE WHEN d.eventtype = 'Creation' THEN d.sk_date END)) + 33 AS due
  FROM v JOIN d ON d.sk_ticket = v.sk_ticket AND d.sk_datetime <= v.checkindatetime
  GROUP BY ALL
),
r AS (
  SELECT k.*, coalesce(t.active = 0, false) AS ended,
         coalesce(m.is_monthly AND CAST(k.checkindatetime AS DATE) >= k.due, false) AS lapsed
  FROM k JOIN (SELECT DISTINCT eventtype, active FROM event_types) t ON t.eventtype = k.last_event
  LEFT JOIN ({MONTHLY_TICKETS_SQL}) m ON m.sk_ticket = k.sk_ticket
)
SELECT sk_ticket, sk_location, sk_jumpercustomer, checkindatetime,
       CASE WHEN ended THEN last_event ELSE 'Lapsed' END AS reason,
       CASE WHEN ended THEN last_date ELSE due END AS since,
       CAST(CAST(checkindatetime AS DATE) - CASE WHEN ended THEN last_date ELSE due END AS INTEGER) AS days_without
FROM r WHERE ended OR lapsed
"""

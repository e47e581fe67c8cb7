"""Dues by the time they pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import is_monthly, month_start
from turnstile.operators.history import DECODE_EVENTS_SQL, decode_events
from turnstile.operators.snapshot import TICKET_DIMENSIONS_SQL, ticket_dimensions
from turnstile.operators.state import ticket_state
from turnstile.sources.tables import Sources, load_sources

MONEY = "decimal(28,2)"


def earned_dues(src: Sources) -> DataFrame:
    """The rows of ``dues_recognition`` over already-loaded tables.

    Equal payments of a ticket and day earn the same, so they are counted first.
    That leaves few rows even of a ticket with a large share of the log.
    """
    payments = (
        decode_events(src.pass_events, src.event_types)
        .where(F.col("eventtype").isin(rules.INITIAL, rules.PAY) & F.col("sk_date").isNotNull() & F.col("value").isNotNull())
        .distinct()
        .groupBy("sk_ticket", "sk_date", "value")
        .agg(F.count("*").alias("payments"))
    )
    annual = F.coalesce(F.lower("recurringpaymentfrequency") == rules.ANNUAL, F.lit(False))
    lengths = src.tickets.groupBy("sk_ticket").agg(F.max(F.when(is_monthly(), 1).when(annual, 12)).alias("paid_months"))
    venues = ticket_dimensions(ticket_state(src.pass_events, src.event_types), src).select("sk_ticket", "sk_location").distinct()

    covered_to = F.coalesce(F.add_months("sk_date", F.col("paid_months")), F.date_add("sk_date", 1))
    all_days = F.datediff("covered_to", "sk_date")

    def earned_by(day) -> F.Column:
        """What a payment has earned before ``day``, rounded to cents."""
        days = F.greatest(F.lit(0), F.least(all_days, F.datediff(day, "sk_date")))
        return F.round(F.col("value") * days / all_days, 2)

    months = F.sequence(month_start(F.col("sk_date")), month_start(F.date_sub("covered_to", 1)), F.expr("INTERVAL 1 MONTH"))
    earned = earned_by(F.add_months("month", 1)) - earned_by(F.col("month"))
    received = F.when(F.col("month") == month_start(F.col("sk_date")), F.col("value")).otherwise(0)
    sums = (
        payments.join(lengths, "sk_ticket", "left")
        .join(venues, "sk_ticket", "left")
        .withColumn("covered_to", covered_to)
        .withColumn("month", F.explode(months))
        .groupBy("sk_location", "month")
        .agg(F.sum(received * F.col("payments")).cast(MONEY).alias("received"), F.sum(earned * F.col("payments")).cast(MONEY).alias("earned"))
    )
    # From here on there is one row per venue and month.
    following = F.lead("month").over(Window.partitionBy("sk_location").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    so_far = Window.partitionBy("sk_location").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def in_own_month(amount: str) -> F.Column:
        return F.when(F.col("month") == F.col("_own"), F.col(amount)).otherwise(0).cast(MONEY).alias(amount)

    return (
        sums.withColumn("_until", until)
        .withColumnRenamed("month", "_own")
        .withColumn("month", F.explode(F.sequence("_own", "_until", F.expr("INTERVAL 1 MONTH"))))
        .select("sk_location", "month", in_own_month("received"), in_own_month("earned"))
        .withColumn("deferred", F.sum(F.col("received") - F.col("earned")).over(so_far).cast(MONEY))
    )


def dues_recognition(spark: SparkSession, base: str) -> DataFrame:
    """Dues received, earned and still unearned, per venue and month.

    A payment is earned evenly over the days it pays for: a month or a year from
    its day, by the ticket's billing, or that day alone. Each payment is rounded
    on what it has earned so far, so its months add up to it exactly. Months
    without payments are included, and the last month leaves nothing unearned.
    """
    return earned_dues(load_sources(spark, base))


DUES_RECOGNITION_SQL = f"""
WITH p AS (
  SELECT e.sk_ticket, e.sk_date AS day, CAST(e.value * 100 AS HUGEINT) AS cents,
         CAST(CASE f.frequency WHEN 'monthly' THEN e.sk_date + INTERVAL 1 MONTH
                               WHEN 'annual' THEN e.sk_date + INTERVAL 12 MONTH ELSE e.sk_date + 1 END AS DATE) AS until
  FROM (SELECT DISTINCT * FROM ({DECODE_EVENTS_SQL})
        WHERE eventtype IN ('Initial Payment', 'Recurring Payment') AND sk_date IS NOT NULL AND value IS NOT NULL) e
  LEFT JOIN (SELECT sk_ticket, any_value(lower(recurringpaymentfrequency)) AS frequency FROM tickets GROUP BY 1) f USING (sk_ticket)
),
v AS (
  SELECT p.*, d.sk_location FROM p
  LEFT JOIN (SELECT DISTINCT sk_ticket, sk_location FROM ({TICKET_DIMENSIONS_SQL})) d USING (sk_ticket)
),
m AS (
  SELECT sk_location, CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(until - 1)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM v GROUP BY sk_location
),
s AS (
  SELECT m.sk_location, m.month,
         sum(CASE WHEN v.day < m.month + INTERVAL 1 MONTH THEN v.cents ELSE 0 END) AS received,
         sum(sign(v.cents) * ((2 * abs(v.cents) * greatest(0, least(v.until - v.day, CAST(m.month + INTERVAL 1 MONTH AS DATE) - v.day))
              + (v.until - v.day)) // (2 * (v.until - v.day)))) AS earned
  FROM m JOIN v ON v.sk_location IS NOT DISTINCT FROM m.sk_location
  GROUP BY ALL
)
SELECT sk_location, month,
       CAST((received - coalesce(lag(received) OVER w, 0)) / 100 AS DECIMAL(28,2)) AS received,
       CAST((earned - coalesce(lag(earned) OVER w, 0)) / 100 AS DECIMAL(28,2)) AS earned,
       CAST((received - earned) / 100 AS DECIMAL(28,2)) AS deferred
FROM s WINDOW w AS (PARTITION BY sk_location ORDER BY month)
"""

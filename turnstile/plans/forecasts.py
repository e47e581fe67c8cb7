"""Forecasts per venue, and how closed months changed since.

Everything is summed up first, by venue and day or by venue and age, so what the
forecasts work on is bounded by the venues and the calendar, not by the rows.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import as_of_lit, month_start
from turnstile.operators import snapshot
from turnstile.operators.snapshot import CANCEL_RECONCILIATION_SQL, MONTHLY_MEMBERSHIPS_SQL, STATUS_FLAGS_SQL, TICKET_DIMENSIONS_SQL
from turnstile.operators.state import TICKET_STATE_SQL
from turnstile.plans.reports import survival_steps
from turnstile.session import checkpoint_root
from turnstile.sources.tables import Sources, load_sources, load_table

AsOf = date | str

#: Months that dues are forecast for.
MONTHS_AHEAD = 12
#: Days that traffic is forecast for, and the past days that give each venue its level.
DAYS_AHEAD = LEVEL_DAYS = 28
#: Past days from which all venues together learn how weekdays differ.
WEEKDAY_DAYS = 91
#: Days between the two periods whose totals show the trend.
TREND_DAYS = 56
#: Days after its end at which a month's revenue is closed.
CLOSING_DAYS = 3


def expected_dues(src: Sources, as_of: AsOf) -> DataFrame:
    """The forecast of ``dues_forecast`` over already-loaded tables."""
    today = as_of_lit(as_of)
    age = F.datediff(today, "date_join")
    end = snapshot.date_cancel()
    lived = F.when(end.isNotNull(), F.greatest(F.lit(0), F.datediff(end, "date_join"))).otherwise(age)
    members = (
        snapshot.members_in_scope(src, as_of)
        .where(F.col("date_join") <= today)
        .select(
            "locationid",
            age.alias("age"),
            lived.alias("duration"),
            end.isNotNull().alias("ended"),
            (snapshot.status_proj() == 1).alias("live"),
            F.coalesce("recurr_avg_dues", "pay_initial", F.lit(0).cast("decimal(18,2)")).alias("dues"),
        )
        # One row for all members who are alike in what the forecast needs.
        .groupBy("locationid", "age", "duration", "ended", "live")
        .agg(F.count("*").alias("members"), F.sum("dues").alias("dues"))
    )
    checkpoint_root(src.pass_events.sparkSession)
    members = members.checkpoint()
    oldest = members.agg(F.max("age")).first()[0] or 0
    # The curve as one row per day of age: it starts at 1, and each step holds until the next.
    curve = survival_steps(members.withColumnRenamed("members", "n")).select("t", "survival")
    curve = curve.unionByName(curve.sparkSession.sql("SELECT -1L AS t, 1D AS survival"))
    until = F.coalesce(F.lead("t").over(Window.orderBy("t")) - 1, F.greatest("t", F.lit(oldest + 366).cast("long")))
    by_age = curve.withColumn("_until", until).select("survival", F.explode(F.sequence("t", "_until")).alias("day"))
    now = by_age.select(F.col("day").alias("age"), F.col("survival").alias("_now"))
    then = by_age.select(F.col("day").alias("_then_age"), F.col("survival").alias("_then"))

    ahead = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.add_months(today, k).alias("forecast_date")) for k in range(1, MONTHS_AHEAD + 1))))
    chance = F.col("_then") / F.col("_now")
    return (
        members.where("live").withColumn("_at", ahead)
        .withColumn("_then_age", F.col("age") + F.datediff("_at.forecast_date", today))
        .join(now, "age").join(then, "_then_age")
        .groupBy("locationid", "_at.k", "_at.forecast_date")
        .agg(F.sum(chance * F.col("members")).alias("expected_members"), F.sum(chance * F.col("dues").cast("double")).alias("expected_dues"))
    )


def _day(as_of: AsOf) -> date:
    return as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of))


def dues_forecast(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Members and dues that today's memberships still bring in each of the next twelve months.

    A member stays until a day ahead with the chance that a membership of that
    age had, among those that had come as far as this one. Dues are the member's
    average so far. New members are not forecast.
    """
    return expected_dues(load_sources(spark, base), as_of)


def traffic_forecast(attendance: DataFrame, as_of: AsOf) -> DataFrame:
    """The forecast of ``venue_traffic_forecast`` over a loaded attendance table."""
    today = _day(as_of)
    known = attendance.where((F.col("sk_date_checkin") <= F.lit(today)) & (F.col("loaded_at") < F.lit(datetime.combine(today + timedelta(days=1), time()))))
    days = known.groupBy("sk_location", F.col("sk_date_checkin").alias("day")).agg(F.count("*").alias("n"))
    back = F.datediff(F.lit(today), "day")

    def total(first: int, last: int) -> F.Column:
        return F.coalesce(F.sum(F.when(back.between(first, last), F.col("n"))), F.lit(0))

    venues = days.groupBy("sk_location").agg((total(0, LEVEL_DAYS - 1) / LEVEL_DAYS).alias("_level"))
    # The square root halves the trend on its way into the future, and a new chain gets none.
    earlier = total(TREND_DAYS, TREND_DAYS + LEVEL_DAYS - 1)
    growth = F.sqrt(F.when(earlier > 0, total(0, LEVEL_DAYS - 1) / earlier).otherwise(1.0))
    trend = days.agg(F.greatest(F.lit(0.5), F.least(F.lit(2.0), growth)).alias("_trend"))
    whole = Window.partitionBy()
    weekdays = (
        days.where(back < WEEKDAY_DAYS).groupBy(F.weekday("day").alias("_weekday")).agg(F.sum("n").alias("_n"))
        .select("_weekday", (F.col("_n") * 7 / F.sum("_n").over(whole)).alias("_share"))
    )
    ahead = F.explode(F.sequence(F.lit(today + timedelta(days=1)), F.lit(today + timedelta(days=DAYS_AHEAD))))
    return (
        venues.withColumn("forecast_date", ahead)
        .join(weekdays, F.weekday("forecast_date") == F.col("_weekday"), "left")
        .join(F.broadcast(trend))
        .select("sk_location", "forecast_date", (F.col("_level") * F.col("_trend") * F.coalesce("_share", F.lit(0.0))).alias("checkins"))
    )


def venue_traffic_forecast(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Check-ins of every venue on each of the 28 days after a date.

    A venue's level is its mean of the last four weeks. How weekdays differ, and
    the recent trend, are learned from all venues together, where they show
    through the noise. Only rows dated and loaded by the date are used.
    """
    return traffic_forecast(load_sources(spark, base).attendance, as_of)


def restated_revenue(revenue: DataFrame) -> DataFrame:
    """The months of ``revenue_restatements`` over revenue rows with their load time."""
    month = month_start(F.col("recorddate"))
    closing = F.date_add(F.add_months(month, 1), CLOSING_DAYS).cast("timestamp_ntz")
    late = F.col("loaded_at") >= closing
    nothing = F.lit(0).cast("decimal(28,2)")
    amounts = {"closed_amount": ~late, "late_amount": late, "current_amount": F.lit(True)}
    return (
        revenue.where(F.col("recorddate").isNotNull())
        .groupBy("sk_location", month.alias("month"))
        .agg(
            *(F.coalesce(F.sum(F.when(rows, F.col("amount"))), nothing).cast("decimal(28,2)").alias(n) for n, rows in amounts.items()),
            F.count(F.when(late, F.lit(1))).alias("late_records"),
            F.max(F.when(late, F.col("loaded_at"))).alias("last_late_load"),
        )
    )


def revenue_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Net revenue per venue and month, as known at the month's closing and as it stands now.

    A month closes three days after it ends. What is loaded later restates it.
    """
    return restated_revenue(load_table(spark, base, "revenue_loads"))


REVENUE_RESTATEMENTS_SQL = """
WITH r AS (
  SELECT *, CAST(date_trunc('month', recorddate) AS DATE) AS month,
         loaded_at >= date_trunc('month', recorddate) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS late
  FROM revenue_loads WHERE recorddate IS NOT NULL)
SELECT sk_location, month,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS DECIMAL(28,2)) AS closed_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DECIMAL(28,2)) AS late_amount,
       CAST(sum(amount) AS DECIMAL(28,2)) AS current_amount,
       count(*) FILTER (WHERE late) AS late_records, max(loaded_at) FILTER (WHERE late) AS last_late_load
FROM r GROUP BY sk_location, month
"""

DUES_FORECAST_SQL = f"""
WITH m AS (
  SELECT s.sk_ticket, d.locationid, date_diff('day', t.date_join, DATE '$as_of') AS age,
         CASE WHEN c.date_cancel IS NULL THEN date_diff('day', t.date_join, DATE '$as_of')
              ELSE greatest(0, date_diff('day', t.date_join, c.date_cancel)) END AS dur,
         c.date_cancel IS NOT NULL AS ended, f.status_proj = 1 AS live,
         CAST(coalesce(t.recurr_avg_dues, t.pay_initial, 0) AS DOUBLE) AS dues
  FROM (SELECT DISTINCT sk_ticket FROM ({MONTHLY_MEMBERSHIPS_SQL}) x) s
  JOIN ({TICKET_STATE_SQL}) t ON t.sk_ticket = s.sk_ticket
  JOIN ({CANCEL_RECONCILIATION_SQL}) c ON c.sk_ticket = s.sk_ticket
  JOIN ({STATUS_FLAGS_SQL}) f ON f.sk_ticket = s.sk_ticket
  JOIN ({TICKET_DIMENSIONS_SQL}) d ON d.sk_ticket = s.sk_ticket
  WHERE t.date_join <= DATE '$as_of'),
e AS (SELECT dur AS t, count(*) AS n FROM m WHERE ended GROUP BY dur),
steps AS (SELECT t, product(1 - n / (SELECT count(*) FROM m WHERE m.dur >= e.t)) OVER (ORDER BY t) AS s FROM e
          UNION ALL SELECT -1, 1),
ahead AS (SELECT k, CAST(DATE '$as_of' + to_months(CAST(k AS INTEGER)) AS DATE) AS forecast_date FROM range(1, 13) r(k)),
x AS (SELECT m.*, k, forecast_date, age + date_diff('day', DATE '$as_of', forecast_date) AS later FROM m, ahead WHERE live)
SELECT x.locationid, CAST(x.k AS INTEGER) AS k, x.forecast_date, sum(b.s / a.s) AS expected_members, sum(b.s / a.s * x.dues) AS expected_dues
FROM x ASOF JOIN steps a ON x.age >= a.t ASOF JOIN steps b ON x.later >= b.t
GROUP BY ALL
"""

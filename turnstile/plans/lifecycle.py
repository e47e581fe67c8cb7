"""Jobs for the lifecycle operators and the membership snapshot."""

from __future__ import annotations

import string
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import anchor_date, as_of_lit, is_monthly, lapse_date
from turnstile.operators import churn, facts, history, snapshot, state
from turnstile.session import checkpoint_root, run_folder
from turnstile.sources.tables import KNOWN_ON_SQL, Sources, known_on, load_sources, load_timed_sources

AsOf = date | str


def _state(src: Sources) -> DataFrame:
    return state.ticket_state(src.pass_events, src.event_types)


def decode_events(spark: SparkSession, base: str) -> DataFrame:
    """Every event of a known type with its type name, active flag, tie rank and timestamp."""
    src = load_sources(spark, base)
    return history.decode_events(src.pass_events, src.event_types)


def write_event_history(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the ranked history as Parquet, clustered by ticket and rank."""
    src = load_sources(spark, base)
    ranked = history.event_history(src.pass_events, src.event_types)
    ranked.sortWithinPartitions("sk_ticket", "rn").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def event_history(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the event history table; return the stored table."""
    return write_event_history(spark, base, run_folder(spark, "event_history"))


def effective_cancels(spark: SparkSession, base: str) -> DataFrame:
    """Per ticket: payment and upgrade marks, the effective cancel and the events it cuts."""
    src = load_sources(spark, base)
    return history.effective_cancels(history.decode_events(src.pass_events, src.event_types))


def post_cancel_events(spark: SparkSession, base: str) -> DataFrame:
    """The events recorded after a ticket's effective cancel, which the history drops."""
    src = load_sources(spark, base)
    return history.post_cancel_events(history.decode_events(src.pass_events, src.event_types))


def ticket_state(spark: SparkSession, base: str) -> DataFrame:
    """One row per ticket: last and previous event, join, initial payment, dues, refunds, upgrade."""
    return _state(load_sources(spark, base))


def cancel_candidates(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Every cancel reason a ticket qualifies for before resolution (event-based and lapse)."""
    return churn.cancel_candidates(_state(load_sources(spark, base)), as_of)


def cancel_verdict(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Whether, why and when each ticket ended, as of a report date."""
    return churn.cancel_verdict(_state(load_sources(spark, base)), as_of)


def active_status(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Active flag per ticket from its last event and the monthly lapse rule."""
    src = load_sources(spark, base)
    return churn.active_status(_state(src), src.tickets, as_of)


def next_payment(spark: SparkSession, base: str) -> DataFrame:
    """Next billing date of each monthly ticket: one month after its anchor, clamped."""
    src = load_sources(spark, base)
    return churn.next_payment(_state(src), src.tickets)


def latest_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Per booking item, the keys of its latest revenue record."""
    return facts.latest_revenue(load_sources(spark, base).revenue)


def attendance_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per ticket, the customers of its latest check-in and its distinct visit days."""
    return facts.attendance_summary(load_sources(spark, base).attendance)


def latest_feed_status(spark: SparkSession, base: str) -> DataFrame:
    """Per ticket id, the latest status in the external feed and its day."""
    return facts.latest_feed_status(load_sources(spark, base).status_feed)


def ticket_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Product, venue, business group, sales channel and booking id per ticket."""
    src = load_sources(spark, base)
    return snapshot.ticket_dimensions(_state(src), src)


def ticket_customers(spark: SparkSession, base: str) -> DataFrame:
    """Purchasing and attending customer ids per ticket, with the check-in fallback."""
    src = load_sources(spark, base)
    return snapshot.ticket_customers(_state(src), src)


def monthly_memberships(spark: SparkSession, base: str) -> DataFrame:
    """The tickets in scope of the membership report."""
    src = load_sources(spark, base)
    return snapshot.monthly_memberships(snapshot.ticket_dimensions(_state(src), src), src.tickets)


def cancel_reconciliation(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Cancel date, termination date, reason and days to cancel, reconciled with the feed."""
    src = load_sources(spark, base)
    return snapshot.cancel_reconciliation(_state(src), src, as_of)


def status_flags(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Projected retention, current activity and next billing date per ticket id."""
    src = load_sources(spark, base)
    return snapshot.status_flags(_state(src), src, as_of)


def member_snapshot(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """The 38-column membership report."""
    return snapshot.member_snapshot(load_sources(spark, base), as_of)


def point_in_time_snapshot(spark: SparkSession, base: str, as_of: AsOf | None = None) -> DataFrame:
    """The membership report as it stood on a past date.

    Only rows dated and loaded by the end of ``as_of`` take part (see
    ``known_on``), and the lapse clock stops on that day, so the result is
    what a run on that date would have shown, not today's view of it.
    """
    day = EARLIER_AS_OF if as_of is None else as_of
    return snapshot.member_snapshot(known_on(load_timed_sources(spark, base), day), day)


def verdict_changes_between(
    spark: SparkSession, base: str, as_of_1: AsOf | None = None, as_of_2: AsOf = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Tickets whose verdict differs between two report dates.

    Both verdicts are columns of one pass over the state, so the two dates
    cost no join.
    """
    as_of_1 = EARLIER_AS_OF if as_of_1 is None else as_of_1
    st = _state(load_sources(spark, base))
    both = st.select(
        "sk_ticket",
        churn.verdict_action(as_of_1).alias("action_1"),
        churn.verdict_date(as_of_1).alias("date_1"),
        churn.verdict_action(as_of_2).alias("action_2"),
        churn.verdict_date(as_of_2).alias("date_2"),
    )
    same = F.col("action_1").eqNullSafe(F.col("action_2")) & F.col("date_1").eqNullSafe(F.col("date_2"))
    return both.where(~same)


def _live_monthly(src: Sources) -> DataFrame:
    """Tickets still marked active, with a join date and monthly billing."""
    st = _state(src).where((F.col("last_active") == 1) & F.col("date_join").isNotNull())
    monthly = churn.monthly_flags(src.tickets).where("is_monthly")
    return st.join(monthly, "sk_ticket").withColumn("anchor", anchor_date())


def lapse_watchlist(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Monthly members who lapse within seven days unless a payment arrives."""
    live = _live_monthly(load_sources(spark, base)).withColumn("lapse_date", lapse_date(F.col("anchor")))
    days_left = F.datediff(F.col("lapse_date"), as_of_lit(as_of))
    return live.where((days_left >= 1) & (days_left <= 7)).select(
        "sk_ticket", "lapse_date", days_left.alias("days_left")
    )


def lapses_on(src: Sources, run_date: AsOf) -> DataFrame:
    """Monthly tickets whose lapse day is exactly ``run_date``."""
    live = _live_monthly(src)
    return live.where(lapse_date(F.col("anchor")) == as_of_lit(run_date)).select("sk_ticket", "anchor")


LAPSE_LOG = "sk_ticket bigint, anchor date, run_date date, run string"


def append_lapse_log(src: Sources, log_path: str, run_date: AsOf) -> None:
    """Append the day's lapses to a lapse log, and then the run itself.

    The log only grows. A run counts once it is listed, and the latest run of a
    day replaces the earlier ones, so a day can be retried after a failure or
    with corrected data, also when it has no lapses.
    """
    spark = src.pass_events.sparkSession
    run = f"{datetime.now(UTC).isoformat()}-{uuid4().hex[:8]}"
    stamp = {"run_date": as_of_lit(run_date), "run": F.lit(run)}
    lapses_on(src, run_date).withColumns(stamp).write.mode("append").parquet(f"{log_path}/lapses")
    spark.range(1).select(*(c.alias(n) for n, c in stamp.items())).write.mode("append").parquet(f"{log_path}/runs")


def read_lapse_log(spark: SparkSession, log_path: str) -> DataFrame:
    """``run_date``, ``sk_ticket`` and ``anchor`` of each day's latest run."""
    runs = spark.read.schema("run_date date, run string").parquet(f"{log_path}/runs")
    latest = runs.groupBy("run_date").agg(F.max("run").alias("run"))
    lapses = spark.read.schema(LAPSE_LOG).parquet(f"{log_path}/lapses")
    return lapses.join(latest, ["run_date", "run"], "left_semi").select("run_date", "sk_ticket", "anchor")


def lapse_daily_sweep(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Daily entry point: log and return the tickets lapsing on ``as_of``."""
    log = f"{checkpoint_root(spark)}/lapse-log"
    append_lapse_log(load_sources(spark, base), log, as_of)
    return read_lapse_log(spark, log).where(F.col("run_date") == as_of_lit(as_of)).drop("run_date")


def repeat_creations(spark: SparkSession, base: str) -> DataFrame:
    """Tickets with several distinct creation events and the one taken as the join."""
    src = load_sources(spark, base)
    decoded = history.decode_events(src.pass_events, src.event_types)
    creations = (
        history.truncate_after_cancel(decoded)
        .where(F.col("eventtype") == rules.CREATE)
        .groupBy("sk_ticket")
        .agg(F.size(F.collect_set(F.struct("bookingitemid", "sk_datetime"))).cast("long").alias("creations"))
        .where(F.col("creations") >= 2)
    )
    st = state.ticket_state_from_events(decoded).select("sk_ticket", "date_join", "bookingitemid")
    return creations.join(st, "sk_ticket").select("sk_ticket", "creations", "date_join", "bookingitemid")



# Earlier report date used by default when comparing verdicts between runs.
EARLIER_AS_OF = date(2024, 11, 30)

VERDICT_CHANGES_BETWEEN_SQL = f"""
WITH t AS (SELECT DISTINCT sk_ticket FROM ({state.TICKET_STATE_SQL}) s),
v1 AS ({churn.CANCEL_VERDICT_SQL.replace('$as_of', '$as_of_1')}),
v2 AS ({churn.CANCEL_VERDICT_SQL.replace('$as_of', '$as_of_2')})
SELECT t.sk_ticket, v1.cancel_action AS action_1, v1.cancel_date AS date_1,
       v2.cancel_action AS action_2, v2.cancel_date AS date_2
FROM t
LEFT JOIN v1 ON v1.sk_ticket = t.sk_ticket
LEFT JOIN v2 ON v2.sk_ticket = t.sk_ticket
WHERE v1.cancel_action IS DISTINCT FROM v2.cancel_action
   OR v1.cancel_date IS DISTINCT FROM v2.cancel_date
"""

_LIVE_MONTHLY_SQL = f"""
SELECT s.*, coalesce(s.recurr_last_pay_date, s.date_join) AS anchor
FROM ({state.TICKET_STATE_SQL}) s
JOIN ({churn.MONTHLY_TICKETS_SQL}) m ON m.sk_ticket = s.sk_ticket AND m.is_monthly
WHERE s.last_active = 1 AND s.date_join IS NOT NULL
"""

LAPSE_WATCHLIST_SQL = f"""
SELECT sk_ticket, anchor + 33 AS lapse_date,
       CAST(date_diff('day', DATE '$as_of', anchor + 33) AS INTEGER) AS days_left
FROM ({_LIVE_MONTHLY_SQL}) x
WHERE anchor + 33 > DATE '$as_of' AND anchor + 33 <= DATE '$as_of' + 7
"""

LAPSE_DAILY_SWEEP_SQL = f"""
SELECT sk_ticket, anchor FROM ({_LIVE_MONTHLY_SQL}) x WHERE anchor + 33 = DATE '$as_of'
"""

REPEAT_CREATIONS_SQL = f"""
WITH h AS ({history.EVENT_HISTORY_SQL}),
c AS (
  SELECT sk_ticket, count(*) AS creations
  FROM (SELECT DISTINCT sk_ticket, bookingitemid, sk_datetime FROM h WHERE eventtype = 'Creation') d
  GROUP BY sk_ticket HAVING count(*) >= 2
)
SELECT c.sk_ticket, CAST(c.creations AS BIGINT) AS creations, s.date_join, s.bookingitemid
FROM c JOIN ({state.TICKET_STATE_SQL}) s ON s.sk_ticket = c.sk_ticket
"""

# The report over the restricted tables; ``$as_of_1`` is the past report date.
POINT_IN_TIME_SNAPSHOT_SQL = (
    "WITH "
    + string.Template(KNOWN_ON_SQL).substitute(day="${as_of_1}")
    + "SELECT * FROM ("
    + string.Template(snapshot.MEMBER_SNAPSHOT_SQL).safe_substitute(as_of="${as_of_1}")
    + ") s"
)

"""Reporting jobs built on the lifecycle operators.

Aggregates reduce with map-side combine before their shuffle. Distinct
counts over groups that can grow with the data (a venue-day, a household,
a discount code) use ``count(DISTINCT ...)``, which Spark evaluates as a
two-level aggregate instead of gathering a set per group; per-ticket sets,
bounded by the days in the history, use ``collect_set``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import anchor_date, as_of_lit, lapse_date, month_start
from turnstile.operators import churn, facts, history, snapshot, state
from turnstile.operators.churn import CANCEL_VERDICT_SQL
from turnstile.operators.history import DECODE_EVENTS_SQL, EVENT_HISTORY_SQL, KEPT_EVENTS_SQL
from turnstile.operators.snapshot import (
    CANCEL_RECONCILIATION_SQL,
    MONTHLY_MEMBERSHIPS_SQL,
    STATUS_FLAGS_SQL,
    TICKET_DIMENSIONS_SQL,
)
from turnstile.operators.state import TICKET_STATE_SQL
from turnstile.sources.tables import Sources, load_sources

AsOf = date | str


def _state(src: Sources) -> DataFrame:
    return state.ticket_state(src.pass_events, src.event_types)


def _months_between(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def ticket_location(dimensions: DataFrame) -> DataFrame:
    """Per ticket, its venue id when exactly one distinct one is known, else NULL."""
    return dimensions.groupBy("sk_ticket").agg(
        F.when(F.size(F.collect_set("locationid")) == 1, F.max("locationid")).alias("locationid")
    )


def _scoped_members(src: Sources, st: DataFrame, as_of: AsOf) -> DataFrame:
    """Report-scope tickets with venue, group and both retention flags."""
    dims = snapshot.ticket_dimensions(st, src)
    scope = snapshot.monthly_memberships(dims, src.tickets).select("sk_ticket", "ticketid")
    flags = snapshot.status_flags(st, src, as_of).select("sk_ticket", "ticketid", "status_active", "status_proj")
    return scope.join(dims, ["sk_ticket", "ticketid"]).join(flags, ["sk_ticket", "ticketid"])


def churn_by_reason_month(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Ended tickets per month of the cancel date and per cancel action."""
    verdict = churn.cancel_verdict(_state(load_sources(spark, base)), as_of)
    return (
        verdict.where(F.col("cancel_date").isNotNull())
        .groupBy(month_start(F.col("cancel_date")).alias("cancel_month"), "cancel_action")
        .agg(F.count("*").alias("tickets"))
    )


def net_member_growth(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Joins, ends and net change of tickets per venue and month.

    Each ticket contributes a join row and possibly an end row through one
    ``inline`` of a two-element array, so the state is read once.
    """
    src = load_sources(spark, base)
    st = _state(src).where(F.col("date_join").isNotNull())
    place = ticket_location(snapshot.ticket_dimensions(st, src))
    moves = F.array(
        F.struct(month_start(F.col("date_join")).alias("month"), F.lit(1).alias("j"), F.lit(0).alias("e")),
        F.struct(month_start(churn.verdict_date(as_of)).alias("month"), F.lit(0).alias("j"), F.lit(1).alias("e")),
    )
    ticket_moves = st.select(
        "sk_ticket", F.inline(F.filter(moves, lambda m: m["month"].isNotNull()))
    )
    grouped = (
        ticket_moves.join(place, "sk_ticket", "left")
        .groupBy("locationid", "month")
        .agg(F.sum("j").cast("long").alias("joins"), F.sum("e").cast("long").alias("ends"))
    )
    return grouped.select("locationid", "month", "joins", "ends", (F.col("joins") - F.col("ends")).alias("net"))


def _scope_with_join(src: Sources, st: DataFrame) -> DataFrame:
    dims = snapshot.ticket_dimensions(st, src)
    scope = snapshot.monthly_memberships(dims, src.tickets).select("sk_ticket", "ticketid")
    joined = st.select("sk_ticket", month_start(F.col("date_join")).alias("month"))
    return scope.join(dims, ["sk_ticket", "ticketid"]).join(joined, "sk_ticket")


def sales_channel_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of new monthly memberships per sales channel and join month."""
    src = load_sources(spark, base)
    counts = (
        _scope_with_join(src, _state(src))
        .groupBy("month", F.col("conv_type").alias("channel"))
        .agg(F.count("*").alias("signups"))
    )
    # The window runs over the already aggregated (month, channel) rows.
    month_total = F.sum("signups").over(Window.partitionBy("month"))
    return counts.select("month", "channel", "signups", (F.col("signups") / month_total).alias("share"))


def employee_signups(spark: SparkSession, base: str) -> DataFrame:
    """New membership sales per booking-creating employee and join month."""
    src = load_sources(spark, base)
    return (
        _scope_with_join(src, _state(src))
        .groupBy("sk_bookingcreatedbyemployee", "month")
        .agg(F.count_distinct("sk_ticket").alias("signups"))
    )


def _first_then_later(events: DataFrame, first_types, later_types, first_name: str, flag: str) -> DataFrame:
    """Per ticket: earliest time of ``first_types`` and whether ``later_types`` follow it."""
    etype = F.col("eventtype")
    ts = F.col("sk_datetime")
    per_ticket = (
        events.where(ts.isNotNull())
        .groupBy("sk_ticket")
        .agg(
            F.min(F.when(etype.isin(*first_types), ts)).alias(first_name),
            F.max(F.when(etype.isin(*later_types), ts)).alias("_latest_later"),
        )
        .where(F.col(first_name).isNotNull())
    )
    return per_ticket.withColumn(
        flag, F.coalesce(F.col("_latest_later") > F.col(first_name), F.lit(False))
    )


def pause_resume_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per month of a ticket's first pause: paused tickets and those that resumed."""
    src = load_sources(spark, base)
    hist = history.event_history(src.pass_events, src.event_types)
    per_ticket = _first_then_later(hist, [rules.PAUSED], [rules.RESUMED], "first_pause", "resumed")
    return per_ticket.groupBy(month_start(F.col("first_pause")).alias("pause_month")).agg(
        F.count("*").alias("paused_tickets"),
        F.count(F.when(F.col("resumed"), F.lit(1))).alias("resumed_tickets"),
    )


def payment_failure_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Per month of a ticket's first failed payment: failed and later-paid tickets."""
    src = load_sources(spark, base)
    decoded = history.decode_events(src.pass_events, src.event_types)
    per_ticket = _first_then_later(decoded, rules.FAIL_TYPES, [rules.PAY], "first_fail", "recovered")
    return per_ticket.groupBy(month_start(F.col("first_fail")).alias("fail_month")).agg(
        F.count("*").alias("failed_tickets"),
        F.count(F.when(F.col("recovered"), F.lit(1))).alias("recovered_tickets"),
    )


def retention_cohorts(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Of the tickets joining in a month, how many are uncancelled at each later month end.

    A ticket ending in month m of its cohort (m = 0 for the join month) is
    retained at indexes k < m. Tickets are first counted per (cohort, m),
    a table bounded by months squared; the per-index sums run on that.
    """
    src = load_sources(spark, base)
    st = _state(src).where(F.col("date_join").isNotNull())
    cohort = month_start(F.col("date_join"))
    end = churn.verdict_date(as_of)
    last_index = _months_between(as_of_lit(as_of), cohort)
    per_ticket = st.select(
        cohort.alias("cohort_month"),
        last_index.alias("last_index"),
        F.when(end.isNull(), last_index + 1)
        .otherwise(F.least(last_index + 1, F.greatest(F.lit(0), _months_between(end, cohort))))
        .alias("retained_until"),
    )
    counts = per_ticket.groupBy("cohort_month", "last_index", "retained_until").agg(F.count("*").alias("n"))
    spread = counts.where(F.col("last_index") >= 0).select(
        "cohort_month", "retained_until", "n",
        F.explode(F.sequence(F.lit(0), F.col("last_index"))).alias("month_index"),
    )
    return spread.groupBy("cohort_month", "month_index").agg(
        F.sum("n").alias("cohort_size"),
        F.sum(F.when(F.col("retained_until") > F.col("month_index"), F.col("n")).otherwise(0)).alias("retained"),
    ).select("cohort_month", F.col("month_index").cast("int"), "cohort_size", "retained")


def monthly_dues_collected(spark: SparkSession, base: str) -> DataFrame:
    """Dues paid and refunded per venue and month, from all decoded events."""
    src = load_sources(spark, base)
    decoded = history.decode_events(src.pass_events, src.event_types)
    place = ticket_location(snapshot.ticket_dimensions(_state(src), src))
    etype = F.col("eventtype")
    is_payment = etype.isin(rules.INITIAL, rules.PAY)
    is_refund = etype == rules.REFUND
    money = decoded.where(F.col("sk_date").isNotNull() & (is_payment | is_refund))
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        money.join(place, "sk_ticket", "left")
        .groupBy("locationid", month_start(F.col("sk_date")).alias("month"))
        .agg(
            F.count(F.when(is_payment, F.lit(1))).alias("payments"),
            F.coalesce(F.sum(F.when(is_payment, F.col("value"))), zero).alias("paid_amount"),
            F.coalesce(F.sum(F.when(is_refund, F.col("value"))), zero).alias("refunded_amount"),
        )
    )


def member_lifetime_dues(spark: SparkSession, base: str) -> DataFrame:
    """Money taken from each membership cohort: per product and join month.

    Covers the tickets in scope of the membership report. Paid is the sum
    of initial and recurring payments, refunded the (negative) sum of
    refunds, over all of a ticket's decoded events, as in
    ``monthly_dues_collected``; net is their sum. Each ticket's money is
    aggregated on the event side first (map-side partial sums), so only one
    row per ticket meets the scope join.
    """
    return lifetime_dues(load_sources(spark, base))


def lifetime_dues(src: Sources) -> DataFrame:
    """The cohort totals of ``member_lifetime_dues`` over already-loaded tables."""
    st = _state(src)
    scope = (
        snapshot.monthly_memberships(snapshot.ticket_dimensions(st, src), src.tickets)
        .select("sk_ticket", "product_name")
        .distinct()
    )
    etype = F.col("eventtype")
    is_payment = etype.isin(rules.INITIAL, rules.PAY)
    is_refund = etype == rules.REFUND
    money = (
        history.decode_events(src.pass_events, src.event_types)
        .where(is_payment | is_refund)
        .groupBy("sk_ticket")
        .agg(
            F.sum(F.when(is_payment, F.col("value"))).alias("paid"),
            F.sum(F.when(is_refund, F.col("value"))).alias("refunded"),
        )
    )
    zero = F.lit(0).cast("decimal(28,2)")
    paid = F.coalesce(F.sum("paid"), zero)
    refunded = F.coalesce(F.sum("refunded"), zero)
    return (
        scope.join(st.select("sk_ticket", "date_join"), "sk_ticket")
        .join(money, "sk_ticket", "left")
        .groupBy("product_name", month_start(F.col("date_join")).alias("cohort_month"))
        .agg(
            F.count("*").alias("members"),
            paid.cast("decimal(28,2)").alias("paid_amount"),
            refunded.cast("decimal(28,2)").alias("refunded_amount"),
            (paid + refunded).cast("decimal(28,2)").alias("net_amount"),
        )
    )


def member_payment_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Per membership ticket, its longest run of consecutive months with a recurring payment.

    Covers the tickets in scope of the membership report that have at least
    one dated recurring payment. Events are first reduced to distinct
    (ticket, month) pairs, so a ticket contributes at most one row per month
    of history however many events it has; runs are then found as islands
    (month number minus position in the ticket's month order is constant
    along a run). Ties between equally long runs go to the earliest.
    """
    return payment_streaks(load_sources(spark, base))


def payment_streaks(src: Sources) -> DataFrame:
    """The streaks of ``member_payment_streaks`` over already-loaded tables."""
    scope = (
        snapshot.monthly_memberships(snapshot.ticket_dimensions(_state(src), src), src.tickets)
        .select("sk_ticket")
        .distinct()
    )
    paid = history.decode_events(src.pass_events, src.event_types).where(
        (F.col("eventtype") == rules.PAY) & F.col("sk_date").isNotNull()
    )
    months = paid.select("sk_ticket", month_start(F.col("sk_date")).alias("month")).distinct()
    index = F.year("month") * 12 + F.month("month")
    position = F.row_number().over(Window.partitionBy("sk_ticket").orderBy("month"))
    runs = (
        months.join(scope, "sk_ticket")
        .withColumn("_island", index - position)
        .groupBy("sk_ticket", "_island")
        .agg(F.count("*").alias("length"), F.min("month").alias("start"), F.max("month").alias("end"))
    )
    best = F.min_by(F.struct("start", "end", "length"), F.struct((-F.col("length")).alias("l"), F.col("start")))
    return (
        runs.groupBy("sk_ticket")
        .agg(F.sum("length").alias("paid_months"), best.alias("_best"))
        .select(
            "sk_ticket",
            "paid_months",
            F.col("_best.length").alias("longest_streak"),
            F.col("_best.start").alias("streak_start"),
            F.col("_best.end").alias("streak_end"),
        )
    )


STILL_PAUSED = "Still Paused"


def pause_length_profile(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """How pauses of membership tickets end, and how long they last, per product.

    The outcome of a pause is the next newer event in the ticket's kept
    history, or ``Still Paused`` when there is none, in which case the length
    runs to ``as_of``. Lengths are in days. Exact repeats count once, and
    events without a time have no place in the order, so they are left out.
    """
    return pause_lengths(load_sources(spark, base), as_of)


def pause_lengths(src: Sources, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """The per-product pause outcomes of ``pause_length_profile`` over already-loaded tables."""
    scope = (
        snapshot.monthly_memberships(snapshot.ticket_dimensions(_state(src), src), src.tickets)
        .select("sk_ticket", "product_name")
        .distinct()
    )
    decoded = history.decode_events(src.pass_events, src.event_types)
    timed = history.truncate_after_cancel(decoded).where(F.col("sk_datetime").isNotNull()).distinct()
    newest_first = history.history_window()
    following = timed.withColumns({
        "next_type": F.lag("eventtype").over(newest_first), "ended_on": F.lag("sk_date").over(newest_first),
    })
    joined = following.where(F.col("eventtype") == rules.PAUSED).join(scope, "sk_ticket")
    still = F.col("next_type").isNull()
    days = F.datediff(F.when(still, as_of_lit(as_of)).otherwise(F.col("ended_on")), F.col("sk_date"))
    return joined.groupBy("product_name", F.coalesce("next_type", F.lit(STILL_PAUSED)).alias("outcome")).agg(
        F.count("*").alias("pauses"), F.avg(days).alias("avg_days"), F.max(days).alias("max_days")
    )


def location_transfer_flows(spark: SparkSession, base: str) -> DataFrame:
    """Members whose home venue changed from one month to the next, per pair of venues.

    Only check-ins on tickets in scope of the membership report by a known
    jumper (key present and not -1) count. A member's home venue in a
    month is the venue of most check-ins that month (ties: lowest venue
    key). A move is a member whose home in ``month`` differs from the
    previous calendar month's. Check-ins are first counted per (member,
    month, venue); months are paired by an equi-join on (member, month),
    which is unique per row, so no member's history is gathered in one
    task.
    """
    return transfer_flows(load_sources(spark, base))


def transfer_flows(src: Sources) -> DataFrame:
    """The venue-to-venue moves of ``location_transfer_flows`` over already-loaded tables."""
    scope = (
        snapshot.monthly_memberships(snapshot.ticket_dimensions(_state(src), src), src.tickets)
        .select("sk_ticket")
        .distinct()
    )
    jumper = F.col("sk_jumpercustomer")
    visits = src.attendance.where(
        F.col("sk_date_checkin").isNotNull() & F.col("sk_location").isNotNull() & jumper.isNotNull() & (jumper != -1)
    )
    counts = (
        visits.join(scope, "sk_ticket")
        .groupBy("sk_jumpercustomer", month_start(F.col("sk_date_checkin")).alias("month"), "sk_location")
        .agg(F.count("*").alias("checkins"))
    )
    pick = F.struct((-F.col("checkins")).alias("n"), F.col("sk_location").alias("loc"))
    home = counts.groupBy("sk_jumpercustomer", "month").agg(F.min_by("sk_location", pick).alias("home"))
    before = home.select(
        "sk_jumpercustomer", F.add_months("month", 1).alias("month"), F.col("home").alias("from_location")
    )
    moves = before.join(home, ["sk_jumpercustomer", "month"]).where(F.col("from_location") != F.col("home"))
    return moves.groupBy("month", "from_location", F.col("home").alias("to_location")).agg(
        F.count("*").alias("members")
    )


def active_members_by_location(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Members, active members and projected-retained members per venue."""
    src = load_sources(spark, base)
    members = _scoped_members(src, _state(src), as_of)
    return members.groupBy("locationid").agg(
        F.count("*").alias("members"),
        F.count(F.when(F.col("status_active") == 1, F.lit(1))).alias("active"),
        F.count(F.when(F.col("status_proj") == 1, F.lit(1))).alias("projected"),
    )


def members_by_business_group(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Active monthly members by business group and venue, with subtotals and a total."""
    src = load_sources(spark, base)
    active = _scoped_members(src, _state(src), as_of).where(F.col("status_active") == 1)
    rolled = active.rollup("business_group", "locationid").agg(
        F.count("*").alias("active"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "location").when(F.col("_gid") == 1, "group").otherwise("all")
    return rolled.select(level.alias("level"), "business_group", "locationid", "active")


def checkins_by_location_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily venue traffic: check-in rows, distinct tickets, distinct attendees."""
    att = load_sources(spark, base).attendance
    return att.groupBy("sk_location", "sk_date_checkin").agg(
        F.count("*").alias("checkin_rows"),
        F.count_distinct("sk_ticket").alias("tickets"),
        F.count_distinct("sk_jumpercustomer").alias("jumpers"),
    )


def checkin_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Check-ins per venue, ISO weekday and hour of day."""
    att = load_sources(spark, base).attendance.where(F.col("checkindatetime").isNotNull())
    return att.groupBy(
        "sk_location",
        (F.weekday("checkindatetime") + 1).alias("weekday"),
        F.hour("checkindatetime").alias("hour"),
    ).agg(F.count("*").alias("checkins"), F.count_distinct("sk_ticket").alias("tickets"))


def member_engagement_bands(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Band active monthly members by distinct visit days in the 30 days to ``as_of``."""
    src = load_sources(spark, base)
    members = (
        _scoped_members(src, _state(src), as_of)
        .where(F.col("status_active") == 1)
        .select("sk_ticket")
        .distinct()
    )
    day = F.col("sk_date_checkin")
    recent = (
        src.attendance.where((day >= F.date_sub(as_of_lit(as_of), 29)) & (day <= as_of_lit(as_of)))
        .groupBy("sk_ticket")
        .agg(F.size(F.collect_set("sk_date_checkin")).cast("long").alias("visit_days"))
    )
    visits = F.coalesce(F.col("visit_days"), F.lit(0).cast("long"))
    band = (
        F.when(visits == 0, "none").when(visits <= 3, "light").when(visits <= 8, "regular").otherwise("heavy")
    )
    return members.join(recent, "sk_ticket", "left").select("sk_ticket", visits.alias("visit_days"), band.alias("band"))


def billing_calendar(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Tickets due and expected dues per day of the 30 days after ``as_of``."""
    src = load_sources(spark, base)
    flags = snapshot.status_flags(_state(src), src, as_of, keep=("recurr_avg_dues",))
    due = F.col("recurr_next_pay_date")
    window = flags.where((due >= as_of_lit(as_of)) & (due <= F.date_add(as_of_lit(as_of), 30)))
    per_ticket = window.select("sk_ticket", due.alias("due_date"), "recurr_avg_dues").distinct()
    return per_ticket.groupBy("due_date").agg(
        F.count_distinct("sk_ticket").alias("tickets_due"),
        F.coalesce(F.sum("recurr_avg_dues"), F.lit(0).cast("decimal(28,2)")).alias("expected_dues"),
    )


def tenure_by_product(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per membership product: tickets, ended tickets, mean and longest days to cancel."""
    src = load_sources(spark, base)
    st = _state(src)
    scope = snapshot.monthly_memberships(snapshot.ticket_dimensions(st, src), src.tickets)
    days = snapshot.cancel_reconciliation(st, src, as_of).select("sk_ticket", "ticketid", "cancel_days")
    return scope.join(days, ["sk_ticket", "ticketid"]).groupBy("product_name").agg(
        F.count("*").alias("tickets"),
        F.count("cancel_days").alias("ended"),
        F.avg("cancel_days").alias("mean_cancel_days"),
        F.max("cancel_days").alias("max_cancel_days"),
    )


def household_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per household: tickets, distinct attendees, visit days, first and last visit."""
    att = load_sources(spark, base).attendance.where(F.col("sk_household").isNotNull())
    return att.groupBy("sk_household").agg(
        F.count_distinct("sk_ticket").alias("tickets"),
        F.count_distinct("sk_jumpercustomer").alias("jumpers"),
        F.count_distinct("sk_date_checkin").alias("visit_days"),
        F.min("sk_date_checkin").alias("first_visit"),
        F.max("sk_date_checkin").alias("last_visit"),
    )


def discount_usage(spark: SparkSession, base: str) -> DataFrame:
    """Revenue records, booking items and net amount per discount code and month."""
    rev = load_sources(spark, base).revenue.where(F.col("recorddate").isNotNull())
    return rev.groupBy("sk_discount", month_start(F.col("recorddate")).alias("month")).agg(
        F.count("*").alias("records"),
        F.count_distinct("bookingitemid").alias("booking_items"),
        F.sum("amount").alias("net_amount"),
    )


def upgrades_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Tickets whose current state is an upgrade, per month and kind of upgrade."""
    st = _state(load_sources(spark, base))
    current = st.where(F.col("last_event").isin(*rules.UPGRADE_TYPES) & F.col("last_sk_date").isNotNull())
    return current.groupBy(
        month_start(F.col("last_sk_date")).alias("month"), F.col("last_event").alias("upgrade_kind")
    ).agg(F.count_distinct("sk_ticket").alias("tickets"))


def booking_item_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Per booking item: records, tickets sharing it, net amount, time span, venues."""
    rev = load_sources(spark, base).revenue
    return rev.groupBy("bookingitemid").agg(
        F.count("*").alias("records"),
        F.count_distinct("sk_ticket").alias("tickets"),
        F.sum("amount").alias("net_amount"),
        F.min("recorddate").alias("first_record"),
        F.max("recorddate").alias("last_record"),
        F.count_distinct("sk_location").alias("locations"),
    )


def first_visit_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from joining to the first check-in on or after the join day."""
    src = load_sources(spark, base)
    joined = _state(src).where(F.col("date_join").isNotNull()).select("sk_ticket", "date_join")
    visit_days = src.attendance.select("sk_ticket", "sk_date_checkin").distinct()
    after = (
        visit_days.join(joined, "sk_ticket")
        .where(F.col("sk_date_checkin") >= F.col("date_join"))
        .groupBy("sk_ticket")
        .agg(F.min("sk_date_checkin").alias("first_visit"))
    )
    return joined.join(after, "sk_ticket", "left").select(
        "sk_ticket", "date_join", "first_visit",
        F.datediff(F.col("first_visit"), F.col("date_join")).alias("lag_days"),
    )


def top_visitors(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The attending customers with the most distinct visit days (top 100)."""
    att = load_sources(spark, base).attendance
    known = att.where(F.col("sk_jumpercustomer").isNotNull() & (F.col("sk_jumpercustomer") != -1))
    days = known.groupBy("sk_jumpercustomer").agg(F.count_distinct("sk_date_checkin").alias("visit_days"))
    order = [F.col("visit_days").desc(), F.col("sk_jumpercustomer").asc()]
    leaders = days.orderBy(*order).limit(top)
    # Ranking runs over the at most ``top`` rows that survived the limit.
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "sk_jumpercustomer", "visit_days"
    )


def venue_capacity_peaks(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """Per venue, the busiest check-in hours by distinct attendees, with the members' share.

    A slot is one venue, calendar day and hour of check-in. Attendees are
    the distinct known jumpers (customer key present and not -1) checked in
    during the slot; members are those among them who came on a ticket in
    scope of the membership report. Each venue keeps its ``top`` slots by
    attendees, ties going to the earlier day and hour, for staffing against
    membership.

    Jumpers are de-duplicated per slot before counting, so both counts are
    plain aggregates with map-side combine; the per-venue ranking then runs
    over at most 24 slots per day of history, however many check-ins a
    venue has.
    """
    return capacity_peaks(load_sources(spark, base), top)


def capacity_peaks(src: Sources, top: int = 3) -> DataFrame:
    """The busiest venue slots of ``venue_capacity_peaks`` over already-loaded tables."""
    dims = snapshot.ticket_dimensions(_state(src), src)
    scope = (
        snapshot.monthly_memberships(dims, src.tickets)
        .select("sk_ticket")
        .distinct()
        .withColumn("in_scope", F.lit(1))
    )
    jumper = F.col("sk_jumpercustomer")
    visits = src.attendance.where(F.col("checkindatetime").isNotNull() & jumper.isNotNull() & (jumper != -1))
    slot = ["sk_location", "day", "hour"]
    per_jumper = (
        visits.select(
            "sk_location",
            F.to_date("checkindatetime").alias("day"),
            F.hour("checkindatetime").alias("hour"),
            "sk_jumpercustomer",
            "sk_ticket",
        )
        .join(scope, "sk_ticket", "left")
        .groupBy(*slot, "sk_jumpercustomer")
        .agg(F.max(F.coalesce(F.col("in_scope"), F.lit(0))).alias("member"))
    )
    slots = per_jumper.groupBy(*slot).agg(
        F.count("*").alias("attendees"), F.sum("member").cast("long").alias("member_attendees")
    )
    order = Window.partitionBy("sk_location").orderBy(F.col("attendees").desc(), "day", "hour")
    return (
        slots.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(
            "sk_location",
            "rank",
            "day",
            "hour",
            "attendees",
            "member_attendees",
            (F.col("member_attendees") / F.col("attendees")).alias("member_share"),
        )
    )


def survival_curve(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Product-limit (Kaplan-Meier) survival of tenure in days.

    Subjects are first counted per duration (bounded by the days in the
    history); the at-risk counts and the running product are windows over
    that small table.
    """
    st = _state(load_sources(spark, base))
    subjects = st.where(F.col("date_join").isNotNull() & (F.col("date_join") <= as_of_lit(as_of)))
    end = churn.verdict_date(as_of)
    duration = F.when(end.isNotNull(), F.greatest(F.lit(0), F.datediff(end, F.col("date_join")))).otherwise(
        F.datediff(as_of_lit(as_of), F.col("date_join"))
    )
    return survival_steps(subjects.select(duration.alias("duration"), end.isNotNull().alias("ended"), F.lit(1).alias("n")))


def survival_steps(subjects: DataFrame) -> DataFrame:
    """The survival curve of ``n`` subjects per row, with a ``duration`` in days that either ``ended`` or goes on."""
    per_t = subjects.groupBy(F.col("duration").cast("long").alias("t")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("ended"), F.col("n")).otherwise(0)).alias("events")
    )
    from_here = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_risk = per_t.withColumn("at_risk", F.sum("n").over(from_here))
    event_times = with_risk.where(F.col("events") > 0)
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = 1.0 - F.col("events") / F.col("at_risk")
    return event_times.select("t", "at_risk", "events", F.product(factor).over(upto).alias("survival"))


def feed_event_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Tickets where the status feed and the event log disagree about ending."""
    src = load_sources(spark, base)
    tickets = src.tickets.select("sk_ticket", "ticketid").distinct()
    feed = facts.latest_feed_status(src.status_feed)
    joined = _state(src).join(tickets, "sk_ticket").join(feed, "ticketid")
    status = F.col("feed_status")
    kind = F.when(
        status.isin(*rules.CLOSED_FEED_STATUSES) & (F.col("last_active") == 1), "feed_closed_events_active"
    ).when((status == rules.FEED_ACTIVE) & (F.col("last_active") == 0), "events_ended_feed_active")
    return joined.select(
        "sk_ticket", "ticketid", "last_event", "feed_status", "feed_date", kind.alias("kind")
    ).where(F.col("kind").isNotNull())


def approx_distinct_jumpers_location_day(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct attendees per venue and day (1% error)."""
    att = load_sources(spark, base).attendance
    return att.groupBy("sk_location", "sk_date_checkin").agg(
        F.approx_count_distinct("sk_jumpercustomer", rsd=0.01).alias("approx_jumpers")
    )


def approx_monthly_active_visitors(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct attendees per calendar month (1% error)."""
    att = load_sources(spark, base).attendance
    return att.groupBy(month_start(F.col("sk_date_checkin")).alias("month")).agg(
        F.approx_count_distinct("sk_jumpercustomer", rsd=0.01).alias("approx_visitors")
    )


def approx_tenure_quantiles(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of days to cancel per venue."""
    src = load_sources(spark, base)
    st = _state(src)
    dims = snapshot.ticket_dimensions(st, src)
    scope = snapshot.monthly_memberships(dims, src.tickets).select("sk_ticket", "ticketid")
    days = snapshot.cancel_reconciliation(st, src, as_of).where(F.col("cancel_days").isNotNull())
    values = scope.join(days, ["sk_ticket", "ticketid"]).join(
        dims.select("sk_ticket", "ticketid", "locationid"), ["sk_ticket", "ticketid"]
    )
    q = F.percentile_approx("cancel_days", [0.5, 0.9], 10000)
    return values.groupBy("locationid").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "locationid", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


_MONTH = "CAST(date_trunc('month', {}) AS DATE)"
_PAYMENT_TYPES = "('Initial Payment', 'Recurring Payment')"

CHURN_BY_REASON_MONTH_SQL = f"""
SELECT {_MONTH.format('cancel_date')} AS cancel_month, cancel_action,
       CAST(count(DISTINCT sk_ticket) AS BIGINT) AS tickets
FROM ({CANCEL_VERDICT_SQL}) v WHERE cancel_date IS NOT NULL GROUP BY 1, 2
"""

_TICKET_LOCATION_SQL = f"""
SELECT sk_ticket, CASE WHEN count(DISTINCT locationid) = 1 THEN max(locationid) END AS locationid
FROM ({TICKET_DIMENSIONS_SQL}) d GROUP BY sk_ticket
"""

NET_MEMBER_GROWTH_SQL = f"""
WITH t AS (
  SELECT s.sk_ticket, s.date_join, v.cancel_date, loc.locationid
  FROM ({TICKET_STATE_SQL}) s
  LEFT JOIN ({CANCEL_VERDICT_SQL}) v ON v.sk_ticket = s.sk_ticket
  LEFT JOIN ({_TICKET_LOCATION_SQL}) loc ON loc.sk_ticket = s.sk_ticket
  WHERE s.date_join IS NOT NULL),
m AS (
  SELECT locationid, {_MONTH.format('date_join')} AS month, 1 AS j, 0 AS e FROM t
  UNION ALL
  SELECT locationid, {_MONTH.format('cancel_date')}, 0, 1 FROM t WHERE cancel_date IS NOT NULL)
SELECT locationid, month, CAST(sum(j) AS BIGINT) AS joins, CAST(sum(e) AS BIGINT) AS ends,
       CAST(sum(j) - sum(e) AS BIGINT) AS net
FROM m GROUP BY 1, 2
"""

_SCOPE_WITH_JOIN_SQL = f"""
SELECT m.sk_ticket, m.ticketid, d.conv_type, d.sk_bookingcreatedbyemployee,
       {_MONTH.format('s.date_join')} AS month
FROM (SELECT DISTINCT sk_ticket, ticketid FROM ({MONTHLY_MEMBERSHIPS_SQL}) x) m
JOIN ({TICKET_DIMENSIONS_SQL}) d ON d.sk_ticket = m.sk_ticket AND d.ticketid = m.ticketid
JOIN ({TICKET_STATE_SQL}) s ON s.sk_ticket = m.sk_ticket
"""

SALES_CHANNEL_MIX_SQL = f"""
SELECT month, conv_type AS channel, CAST(count(*) AS BIGINT) AS signups,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM ({_SCOPE_WITH_JOIN_SQL}) x GROUP BY month, conv_type
"""

EMPLOYEE_SIGNUPS_SQL = f"""
SELECT sk_bookingcreatedbyemployee, month, CAST(count(DISTINCT sk_ticket) AS BIGINT) AS signups
FROM ({_SCOPE_WITH_JOIN_SQL}) x GROUP BY 1, 2
"""

PAUSE_RESUME_SUMMARY_SQL = f"""
WITH h AS ({EVENT_HISTORY_SQL}),
p AS (SELECT sk_ticket, min(sk_datetime) AS first_pause FROM h
      WHERE eventtype = 'Paused' AND sk_datetime IS NOT NULL GROUP BY sk_ticket),
r AS (SELECT p.sk_ticket, p.first_pause, coalesce(bool_or(h.sk_datetime > p.first_pause), false) AS resumed
      FROM p LEFT JOIN h ON h.sk_ticket = p.sk_ticket AND h.eventtype = 'Resumed'
      GROUP BY p.sk_ticket, p.first_pause)
SELECT {_MONTH.format('first_pause')} AS pause_month, CAST(count(*) AS BIGINT) AS paused_tickets,
       CAST(count(*) FILTER (WHERE resumed) AS BIGINT) AS resumed_tickets
FROM r GROUP BY 1
"""

PAYMENT_FAILURE_RECOVERY_SQL = f"""
WITH d AS ({DECODE_EVENTS_SQL}),
p AS (SELECT sk_ticket, min(sk_datetime) AS first_fail FROM d
      WHERE eventtype IN ('Missed Payment', 'Assumed Tokenization Issue', 'Declined Payment')
        AND sk_datetime IS NOT NULL GROUP BY sk_ticket),
r AS (SELECT p.sk_ticket, p.first_fail, coalesce(bool_or(d.sk_datetime > p.first_fail), false) AS recovered
      FROM p LEFT JOIN d ON d.sk_ticket = p.sk_ticket AND d.eventtype = 'Recurring Payment'
      GROUP BY p.sk_ticket, p.first_fail)
SELECT {_MONTH.format('first_fail')} AS fail_month, CAST(count(*) AS BIGINT) AS failed_tickets,
       CAST(count(*) FILTER (WHERE recovered) AS BIGINT) AS recovered_tickets
FROM r GROUP BY 1
"""

RETENTION_COHORTS_SQL = f"""
WITH t AS (
  SELECT {_MONTH.format('s.date_join')} AS cohort_month, v.cancel_date AS end_date
  FROM ({TICKET_STATE_SQL}) s LEFT JOIN ({CANCEL_VERDICT_SQL}) v ON v.sk_ticket = s.sk_ticket
  WHERE s.date_join IS NOT NULL),
c AS (SELECT DISTINCT cohort_month,
             (year(DATE '$as_of') - year(cohort_month)) * 12 + month(DATE '$as_of') - month(cohort_month)
               AS last_index
      FROM t),
k AS (SELECT cohort_month, unnest(generate_series(0, last_index)) AS k FROM c WHERE last_index >= 0)
SELECT k.cohort_month, CAST(k.k AS INTEGER) AS month_index, CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(*) FILTER (WHERE t.end_date IS NULL
             OR t.end_date > last_day(k.cohort_month + to_months(CAST(k.k AS INTEGER)))) AS BIGINT) AS retained
FROM k JOIN t ON t.cohort_month = k.cohort_month
GROUP BY 1, 2
"""

MEMBER_LIFETIME_DUES_SQL = f"""
WITH scope AS (SELECT DISTINCT sk_ticket, product_name FROM ({MONTHLY_MEMBERSHIPS_SQL}) m),
j AS (SELECT sk_ticket, date_join FROM ({TICKET_STATE_SQL}) s),
money AS (
  SELECT sk_ticket,
         sum(value) FILTER (WHERE eventtype IN {_PAYMENT_TYPES}) AS paid,
         sum(value) FILTER (WHERE eventtype = 'Refund') AS refunded
  FROM ({DECODE_EVENTS_SQL}) d
  WHERE eventtype IN ('Initial Payment', 'Recurring Payment', 'Refund')
  GROUP BY sk_ticket)
SELECT s.product_name, {_MONTH.format('j.date_join')} AS cohort_month, CAST(count(*) AS BIGINT) AS members,
       CAST(coalesce(sum(m.paid), 0) AS DECIMAL(28,2)) AS paid_amount,
       CAST(coalesce(sum(m.refunded), 0) AS DECIMAL(28,2)) AS refunded_amount,
       CAST(coalesce(sum(m.paid), 0) + coalesce(sum(m.refunded), 0) AS DECIMAL(28,2)) AS net_amount
FROM scope s JOIN j ON j.sk_ticket = s.sk_ticket
LEFT JOIN money m ON m.sk_ticket = s.sk_ticket
GROUP BY 1, 2
"""

MEMBER_PAYMENT_STREAKS_SQL = f"""
WITH scope AS (SELECT DISTINCT sk_ticket FROM ({MONTHLY_MEMBERSHIPS_SQL}) m),
months AS (
  SELECT DISTINCT d.sk_ticket, {_MONTH.format('d.sk_date')} AS month
  FROM ({DECODE_EVENTS_SQL}) d JOIN scope s ON s.sk_ticket = d.sk_ticket
  WHERE d.eventtype = 'Recurring Payment' AND d.sk_date IS NOT NULL),
islands AS (
  SELECT sk_ticket, month,
         year(month) * 12 + month(month) - row_number() OVER (PARTITION BY sk_ticket ORDER BY month) AS island
  FROM months),
runs AS (
  SELECT sk_ticket, CAST(count(*) AS BIGINT) AS length, min(month) AS start, max(month) AS "end"
  FROM islands GROUP BY sk_ticket, island),
ranked AS (
  SELECT *, sum(length) OVER (PARTITION BY sk_ticket) AS paid_months,
         row_number() OVER (PARTITION BY sk_ticket ORDER BY length DESC, start) AS pick
  FROM runs)
SELECT sk_ticket, CAST(paid_months AS BIGINT) AS paid_months, length AS longest_streak,
       start AS streak_start, "end" AS streak_end
FROM ranked WHERE pick = 1
"""

PAUSE_LENGTH_PROFILE_SQL = f"""
WITH scope AS (SELECT DISTINCT sk_ticket, product_name FROM ({MONTHLY_MEMBERSHIPS_SQL}) m),
h AS (SELECT DISTINCT * FROM ({KEPT_EVENTS_SQL}) k WHERE sk_datetime IS NOT NULL),
n AS (
  SELECT *, lead(eventtype) OVER w AS next_type, lead(sk_date) OVER w AS ended_on FROM h
  WINDOW w AS (PARTITION BY sk_ticket ORDER BY sk_datetime, sortorder2 NULLS FIRST, sk_eventtype, value NULLS FIRST,
               bookingitemid, flag_refunded NULLS FIRST)),
j AS (
  SELECT s.product_name, n.next_type, date_diff('day', n.sk_date, coalesce(n.ended_on, DATE '$as_of')) AS days
  FROM n JOIN scope s ON s.sk_ticket = n.sk_ticket WHERE n.eventtype = 'Paused')
SELECT product_name, coalesce(next_type, 'Still Paused') AS outcome, CAST(count(*) AS BIGINT) AS pauses,
       avg(days) AS avg_days, CAST(max(days) AS INTEGER) AS max_days
FROM j GROUP BY 1, 2
"""

LOCATION_TRANSFER_FLOWS_SQL = f"""
WITH scope AS (SELECT DISTINCT sk_ticket FROM ({MONTHLY_MEMBERSHIPS_SQL}) m),
c AS (
  SELECT a.sk_jumpercustomer AS jumper, {_MONTH.format('a.sk_date_checkin')} AS month, a.sk_location, count(*) AS n
  FROM attendance a JOIN scope s ON s.sk_ticket = a.sk_ticket
  WHERE a.sk_date_checkin IS NOT NULL AND a.sk_location IS NOT NULL
    AND a.sk_jumpercustomer IS NOT NULL AND a.sk_jumpercustomer <> -1
  GROUP BY 1, 2, 3),
home AS (
  SELECT jumper, month, sk_location FROM (
    SELECT *, row_number() OVER (PARTITION BY jumper, month ORDER BY n DESC, sk_location) AS k FROM c) x
  WHERE k = 1)
SELECT b.month, a.sk_location AS from_location, b.sk_location AS to_location, CAST(count(*) AS BIGINT) AS members
FROM home a JOIN home b ON b.jumper = a.jumper AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
WHERE a.sk_location <> b.sk_location
GROUP BY 1, 2, 3
"""

MONTHLY_DUES_COLLECTED_SQL = f"""
SELECT loc.locationid, {_MONTH.format('d.sk_date')} AS month,
       CAST(count(*) FILTER (WHERE d.eventtype IN {_PAYMENT_TYPES}) AS BIGINT) AS payments,
       CAST(coalesce(sum(d.value) FILTER (WHERE d.eventtype IN {_PAYMENT_TYPES}), 0) AS DECIMAL(28,2)) AS paid_amount,
       CAST(coalesce(sum(d.value) FILTER (WHERE d.eventtype = 'Refund'), 0) AS DECIMAL(28,2)) AS refunded_amount
FROM ({DECODE_EVENTS_SQL}) d
LEFT JOIN ({_TICKET_LOCATION_SQL}) loc ON loc.sk_ticket = d.sk_ticket
WHERE d.sk_date IS NOT NULL AND d.eventtype IN ('Initial Payment', 'Recurring Payment', 'Refund')
GROUP BY 1, 2
"""

_SCOPED_MEMBERS_SQL = f"""
SELECT DISTINCT m.sk_ticket, m.ticketid, d.locationid, d.business_group, f.status_active, f.status_proj
FROM ({MONTHLY_MEMBERSHIPS_SQL}) m
JOIN ({TICKET_DIMENSIONS_SQL}) d ON d.sk_ticket = m.sk_ticket AND d.ticketid = m.ticketid
JOIN ({STATUS_FLAGS_SQL}) f ON f.sk_ticket = m.sk_ticket AND f.ticketid = m.ticketid
"""

ACTIVE_MEMBERS_BY_LOCATION_SQL = f"""
SELECT locationid, CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE status_active = 1) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE status_proj = 1) AS BIGINT) AS projected
FROM ({_SCOPED_MEMBERS_SQL}) x GROUP BY locationid
"""

MEMBERS_BY_BUSINESS_GROUP_SQL = f"""
WITH x AS (SELECT * FROM ({_SCOPED_MEMBERS_SQL}) y WHERE status_active = 1)
SELECT 'location' AS level, business_group, locationid, CAST(count(*) AS BIGINT) AS active
FROM x GROUP BY business_group, locationid
UNION ALL
SELECT 'group', business_group, NULL, CAST(count(*) AS BIGINT) FROM x GROUP BY business_group
UNION ALL
SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT) FROM x
"""

CHECKINS_BY_LOCATION_DAY_SQL = """
SELECT sk_location, sk_date_checkin, CAST(count(*) AS BIGINT) AS checkin_rows,
       CAST(count(DISTINCT sk_ticket) AS BIGINT) AS tickets,
       CAST(count(DISTINCT sk_jumpercustomer) AS BIGINT) AS jumpers
FROM attendance GROUP BY 1, 2
"""

CHECKIN_HOUR_PROFILE_SQL = """
SELECT sk_location, CAST(isodow(checkindatetime) AS INTEGER) AS weekday,
       CAST(hour(checkindatetime) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS checkins, CAST(count(DISTINCT sk_ticket) AS BIGINT) AS tickets
FROM attendance WHERE checkindatetime IS NOT NULL GROUP BY 1, 2, 3
"""

MEMBER_ENGAGEMENT_BANDS_SQL = f"""
WITH m AS (SELECT DISTINCT sk_ticket FROM ({_SCOPED_MEMBERS_SQL}) x WHERE status_active = 1),
v AS (SELECT sk_ticket, count(DISTINCT sk_date_checkin) AS n FROM attendance
      WHERE sk_date_checkin BETWEEN DATE '$as_of' - 29 AND DATE '$as_of' GROUP BY sk_ticket)
SELECT m.sk_ticket, CAST(coalesce(v.n, 0) AS BIGINT) AS visit_days,
       CASE WHEN coalesce(v.n, 0) = 0 THEN 'none' WHEN v.n <= 3 THEN 'light'
            WHEN v.n <= 8 THEN 'regular' ELSE 'heavy' END AS band
FROM m LEFT JOIN v ON v.sk_ticket = m.sk_ticket
"""

BILLING_CALENDAR_SQL = f"""
WITH x AS (SELECT DISTINCT sk_ticket, recurr_next_pay_date AS due_date FROM ({STATUS_FLAGS_SQL}) f
           WHERE recurr_next_pay_date BETWEEN DATE '$as_of' AND DATE '$as_of' + 30)
SELECT x.due_date, CAST(count(DISTINCT x.sk_ticket) AS BIGINT) AS tickets_due,
       CAST(coalesce(sum(s.recurr_avg_dues), 0) AS DECIMAL(28,2)) AS expected_dues
FROM x JOIN ({TICKET_STATE_SQL}) s ON s.sk_ticket = x.sk_ticket
GROUP BY x.due_date
"""

TENURE_BY_PRODUCT_SQL = f"""
SELECT m.product_name, CAST(count(*) AS BIGINT) AS tickets, CAST(count(r.cancel_days) AS BIGINT) AS ended,
       CAST(avg(r.cancel_days) AS DOUBLE) AS mean_cancel_days, CAST(max(r.cancel_days) AS BIGINT) AS max_cancel_days
FROM ({MONTHLY_MEMBERSHIPS_SQL}) m
JOIN ({CANCEL_RECONCILIATION_SQL}) r ON r.sk_ticket = m.sk_ticket AND r.ticketid = m.ticketid
GROUP BY m.product_name
"""

HOUSEHOLD_SUMMARY_SQL = """
SELECT sk_household, CAST(count(DISTINCT sk_ticket) AS BIGINT) AS tickets,
       CAST(count(DISTINCT sk_jumpercustomer) AS BIGINT) AS jumpers,
       CAST(count(DISTINCT sk_date_checkin) AS BIGINT) AS visit_days,
       min(sk_date_checkin) AS first_visit, max(sk_date_checkin) AS last_visit
FROM attendance WHERE sk_household IS NOT NULL GROUP BY sk_household
"""

DISCOUNT_USAGE_SQL = f"""
SELECT sk_discount, {_MONTH.format('recorddate')} AS month, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT bookingitemid) AS BIGINT) AS booking_items,
       CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount
FROM revenue WHERE recorddate IS NOT NULL GROUP BY 1, 2
"""

UPGRADES_BY_MONTH_SQL = f"""
SELECT {_MONTH.format('last_sk_date')} AS month, last_event AS upgrade_kind,
       CAST(count(DISTINCT sk_ticket) AS BIGINT) AS tickets
FROM ({TICKET_STATE_SQL}) s
WHERE last_event IN ('Upgraded From Active', 'Upgraded From Inactive') AND last_sk_date IS NOT NULL
GROUP BY 1, 2
"""

BOOKING_ITEM_REVENUE_SQL = """
SELECT bookingitemid, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT sk_ticket) AS BIGINT) AS tickets,
       CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount, min(recorddate) AS first_record,
       max(recorddate) AS last_record, CAST(count(DISTINCT sk_location) AS BIGINT) AS locations
FROM revenue GROUP BY bookingitemid
"""

FIRST_VISIT_LAG_SQL = f"""
SELECT s.sk_ticket, s.date_join, min(a.sk_date_checkin) AS first_visit,
       CAST(date_diff('day', s.date_join, min(a.sk_date_checkin)) AS INTEGER) AS lag_days
FROM ({TICKET_STATE_SQL}) s
LEFT JOIN attendance a ON a.sk_ticket = s.sk_ticket AND a.sk_date_checkin >= s.date_join
WHERE s.date_join IS NOT NULL
GROUP BY s.sk_ticket, s.date_join
"""

TOP_VISITORS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, sk_jumpercustomer, visit_days FROM (
  SELECT sk_jumpercustomer, visit_days,
         row_number() OVER (ORDER BY visit_days DESC, sk_jumpercustomer ASC) AS rank
  FROM (SELECT sk_jumpercustomer, CAST(count(DISTINCT sk_date_checkin) AS BIGINT) AS visit_days
        FROM attendance WHERE sk_jumpercustomer IS NOT NULL AND sk_jumpercustomer <> -1
        GROUP BY sk_jumpercustomer) d) r
WHERE rank <= 100
"""

VENUE_CAPACITY_PEAKS_SQL = f"""
WITH scope AS (SELECT DISTINCT sk_ticket FROM ({MONTHLY_MEMBERSHIPS_SQL}) m),
v AS (
  SELECT a.sk_location, CAST(a.checkindatetime AS DATE) AS day, CAST(hour(a.checkindatetime) AS INTEGER) AS hour,
         a.sk_jumpercustomer, max(CASE WHEN s.sk_ticket IS NOT NULL THEN 1 ELSE 0 END) AS member
  FROM attendance a LEFT JOIN scope s ON s.sk_ticket = a.sk_ticket
  WHERE a.checkindatetime IS NOT NULL AND a.sk_jumpercustomer IS NOT NULL AND a.sk_jumpercustomer <> -1
  GROUP BY 1, 2, 3, 4),
slots AS (
  SELECT sk_location, day, hour, CAST(count(*) AS BIGINT) AS attendees, CAST(sum(member) AS BIGINT) AS member_attendees
  FROM v GROUP BY 1, 2, 3)
SELECT sk_location, CAST(rank AS INTEGER) AS rank, day, hour, attendees, member_attendees,
       member_attendees / attendees AS member_share
FROM (SELECT *, row_number() OVER (PARTITION BY sk_location ORDER BY attendees DESC, day, hour) AS rank
      FROM slots) r
WHERE rank <= 3
"""

SURVIVAL_CURVE_SQL = f"""
WITH subj AS (
  SELECT CASE WHEN v.cancel_date IS NOT NULL
              THEN greatest(0, date_diff('day', s.date_join, v.cancel_date))
              ELSE date_diff('day', s.date_join, DATE '$as_of') END AS dur,
         v.cancel_date IS NOT NULL AS ev
  FROM ({TICKET_STATE_SQL}) s LEFT JOIN ({CANCEL_VERDICT_SQL}) v ON v.sk_ticket = s.sk_ticket
  WHERE s.date_join IS NOT NULL AND s.date_join <= DATE '$as_of'),
per AS (SELECT dur AS t, count(*) FILTER (WHERE ev) AS events FROM subj GROUP BY dur),
r AS (SELECT per.t, per.events, (SELECT count(*) FROM subj WHERE subj.dur >= per.t) AS at_risk
      FROM per WHERE per.events > 0)
SELECT CAST(t AS BIGINT) AS t, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
       product(1.0 - CAST(events AS DOUBLE) / at_risk)
         OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM r
"""

FEED_EVENT_DISAGREEMENT_SQL = f"""
SELECT * FROM (
  SELECT s.sk_ticket, t.ticketid, s.last_event, f.feed_status, f.feed_date,
         CASE WHEN f.feed_status IN ('Terminated', 'Upgraded') AND s.last_active = 1 THEN 'feed_closed_events_active'
              WHEN f.feed_status = 'Active' AND s.last_active = 0 THEN 'events_ended_feed_active' END AS kind
  FROM ({TICKET_STATE_SQL}) s
  JOIN (SELECT DISTINCT sk_ticket, ticketid FROM tickets) t ON t.sk_ticket = s.sk_ticket
  JOIN ({facts.LATEST_FEED_STATUS_SQL}) f ON f.ticketid = t.ticketid) x
WHERE kind IS NOT NULL
"""


def member_reactivations(spark: SparkSession, base: str) -> DataFrame:
    """Tickets whose cancel was undone by a recurring payment on or after its day.

    Per ticket: the latest cancel day not after the last payment day (so the
    cancel was not effective), the first payment on or after it, and the gap.
    """
    src = load_sources(spark, base)
    decoded = history.decode_events(src.pass_events, src.event_types)
    marks = history.activity_marks(decoded).select("sk_ticket", "last_recurr_pay_date")
    etype, day = F.col("eventtype"), F.col("sk_date")
    undone = (
        decoded.where(etype.isin(*rules.CANCEL_TYPES) & day.isNotNull())
        .join(marks, "sk_ticket")
        .where(day <= F.col("last_recurr_pay_date"))
        .groupBy("sk_ticket")
        .agg(F.max("sk_date").alias("cancel_day"))
    )
    payments = decoded.where((etype == rules.PAY) & day.isNotNull()).select("sk_ticket", "sk_date")
    return (
        payments.join(undone, "sk_ticket")
        .where(F.col("sk_date") >= F.col("cancel_day"))
        .groupBy("sk_ticket", "cancel_day")
        .agg(F.min("sk_date").alias("reinstated_on"))
        .select(
            "sk_ticket", "cancel_day", "reinstated_on",
            F.datediff(F.col("reinstated_on"), F.col("cancel_day")).alias("gap_days"),
        )
    )


def dues_at_risk(spark: SparkSession, base: str, as_of: AsOf = rules.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per venue: monthly members lapsing within ``days`` unless they pay, and their dues."""
    return dues_at_risk_by_venue(load_sources(spark, base), as_of, days)


def dues_at_risk_by_venue(src: Sources, as_of: AsOf = rules.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The venues of ``dues_at_risk``: members in the report's scope that no source has ended."""
    left = F.datediff(lapse_date(anchor_date()), as_of_lit(as_of))
    live = snapshot.member_snapshot(src, as_of, ordered=False).where(F.col("status_proj") == 1)
    return (
        live.where((left >= 1) & (left <= days))
        .groupBy("locationid")
        .agg(
            F.count("*").alias("members_at_risk"),
            F.coalesce(F.sum("recurr_avg_dues"), F.lit(0).cast("decimal(28,2)")).alias("dues_at_risk"),
        )
    )


MEMBER_REACTIVATIONS_SQL = f"""
WITH d AS ({DECODE_EVENTS_SQL}),
m AS (SELECT sk_ticket, max(CASE WHEN eventtype = 'Recurring Payment' THEN sk_date END) AS pay_mark
      FROM d GROUP BY sk_ticket),
c AS (SELECT d.sk_ticket, max(d.sk_date) AS cancel_day FROM d JOIN m ON m.sk_ticket = d.sk_ticket
      WHERE d.eventtype IN ('Cancelled', 'Assumed Cancelled', 'Default Cancelled')
        AND d.sk_date IS NOT NULL AND d.sk_date <= m.pay_mark
      GROUP BY d.sk_ticket)
SELECT c.sk_ticket, c.cancel_day, min(d.sk_date) AS reinstated_on,
       CAST(date_diff('day', c.cancel_day, min(d.sk_date)) AS INTEGER) AS gap_days
FROM c JOIN d ON d.sk_ticket = c.sk_ticket
WHERE d.eventtype = 'Recurring Payment' AND d.sk_date >= c.cancel_day
GROUP BY c.sk_ticket, c.cancel_day
"""

DUES_AT_RISK_SQL = f"""
SELECT locationid, CAST(count(*) AS BIGINT) AS members_at_risk,
       CAST(coalesce(sum(recurr_avg_dues), 0) AS DECIMAL(28,2)) AS dues_at_risk
FROM ({snapshot.MEMBER_SNAPSHOT_SQL}) m
WHERE status_proj = 1
  AND date_diff('day', DATE '$as_of', coalesce(recurr_last_pay_date, date_join) + 33) BETWEEN 1 AND 7
GROUP BY locationid
"""

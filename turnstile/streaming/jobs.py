"""Streaming jobs: ingest, de-duplicate, count, upsert and alert.

Every job reads Parquet files as they land in a folder (oldest first), runs
with a checkpoint folder, and is restartable: rerunning with the same
checkpoint resumes after the last committed batch. ``run_caught_up``
processes everything that has landed and stops, which is how a scheduled
job runs; the same writers also run continuously with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from turnstile.functions import rules
from turnstile.operators import facts, history, state
from turnstile.session import tasks_by_rows
from turnstile.sources.buckets import BUCKET, rows_of
from turnstile.sources.schemas import schema_of
from turnstile.streaming.tables import (
    EPOCH,
    latest_per_key,
    read_epoch_buckets,
    read_epochs,
    write_epoch,
    write_epoch_buckets,
)

ATTENDANCE_KEYS = (
    "sk_ticket", "sk_location", "sk_purchasingcustomer", "sk_jumpercustomer", "sk_household",
    "sk_date_checkin", "checkindatetime",
)
ALERT_TYPES = (*rules.FAIL_TYPES, rules.REFUND, rules.PENDING, *rules.CANCEL_TYPES)
ALERT_KEYS = ("sk_ticket", "eventtype", "sk_date", "sk_time")
STREAM_STATE_COLUMNS = (
    "sk_ticket", "last_active", "last_event", "last_sk_date", "prev_event", "prev_sk_date",
    "date_join", "bookingitemid", "recurr_pay_count", "recurr_avg_dues", "recurr_last_pay_date",
    "refund_count",
)


def read_landing(spark: SparkSession, landing: str, table: str, files_per_batch: int = 2) -> DataFrame:
    """Stream a table's files from a landing folder, oldest files first."""
    return (
        spark.readStream.schema(schema_of(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_caught_up(writer: DataStreamWriter) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -------------------------------------------------------------- ingest

def ingest_pass_events(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> None:
    """Append landed membership events to the raw events table, exactly once.

    The file sink records committed batches in its own log, so a restart
    neither drops nor repeats rows.
    """
    stream = read_landing(spark, landing, "pass_events")
    run_caught_up(
        stream.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(schema_of("pass_events")).parquet(sink)


# --------------------------------------------------------------- dedup

def dedup_attendance(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> None:
    """Keep one row per distinct check-in with its earliest load time.

    Each batch writes its own earliest copies, and the table folds all batches
    by the same minimum. So a copy that arrives months later still matches,
    and no check-in has to stay in memory.
    """
    def earliest(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.groupBy(*ATTENDANCE_KEYS).agg(F.min("loaded_at").alias("loaded_at")), sink, epoch)

    stream = read_landing(spark, landing, "attendance")
    run_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(earliest))


def read_deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    epochs = read_epochs(spark, sink, schema_of("attendance"))
    return epochs.groupBy(*ATTENDANCE_KEYS).agg(F.min("loaded_at").alias("loaded_at"))


# ------------------------------------------------------------- counts

ALLOWANCE_DAYS = 3


def checkins_by_day(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, allowance_days: int = ALLOWANCE_DAYS
) -> None:
    """Running check-in counts per venue and day, closing each day after the allowance.

    A row loaded at or after midnight starting day ``allowance_days + 1``
    after its check-in day is late and never counted. That depends on the row
    alone, so a check-in with a wrong date can't close another day. Each batch
    writes its own counts and the table adds them up.
    """
    on_time = F.col("loaded_at") < F.date_add(F.col("sk_date_checkin"), allowance_days + 1).cast("timestamp_ntz")

    def count(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("sk_location", "sk_date_checkin").agg(
            F.count(F.when(on_time, F.lit(1))).alias("checkins"), F.max("loaded_at").alias("loaded_to")
        )
        write_epoch(counts, sink, epoch)

    stream = read_landing(spark, landing, "attendance")
    run_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count))


def read_checkin_counts(spark: SparkSession, sink: str, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """Counts per venue and day; ``is_final`` once loads have passed the day's allowance."""
    counts = read_epochs(spark, sink)
    loaded_to = counts.agg(F.max("loaded_to").alias("loaded_to"))  # one row
    closes = F.date_add(F.col("sk_date_checkin"), allowance_days + 1).cast("timestamp_ntz")
    return (
        counts.groupBy("sk_location", "sk_date_checkin")
        .agg(F.sum("checkins").alias("checkins"))
        .where("checkins > 0")
        .join(F.broadcast(loaded_to))
        .select("sk_location", "sk_date_checkin", "checkins", (F.col("loaded_to") >= closes).alias("is_final"))
    )


# ------------------------------------------------------------- upserts

def ticket_state_upserts(
    spark: SparkSession, landing: str, event_types: DataFrame, raw: str, sink: str, checkpoint: str
) -> None:
    """Keep a per-ticket state table current from the event stream.

    Each batch appends its events to a raw table, then recomputes the state
    of every ticket it touched from all of that ticket's events so far, so a
    late payment that undoes an earlier cut is honoured. The raw table lies in
    buckets by ticket, and a batch reads only those of its own tickets.
    """
    def upsert(batch: DataFrame, epoch: int) -> None:
        write_epoch_buckets(batch, raw, epoch, "sk_ticket")
        known = read_epoch_buckets(spark, raw, schema_of("pass_events")).where(F.col(EPOCH) <= epoch)
        touched = known.where(F.col(EPOCH) == epoch).select("sk_ticket").distinct()
        seen = rows_of(known, touched, "sk_ticket").drop(EPOCH)
        fresh = state.ticket_state(seen, event_types).select(*STREAM_STATE_COLUMNS)
        with tasks_by_rows(spark, known.count()):
            write_epoch(fresh, sink, epoch)

    stream = read_landing(spark, landing, "pass_events")
    run_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))


def read_ticket_states(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, sink), ["sk_ticket"]).select(*STREAM_STATE_COLUMNS)


def feed_status_upserts(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> None:
    """Keep the latest feed status per ticket id; an older row never wins.

    Each batch stores its own winners; the table folds all batches with the
    same order as the batch operator (later date, then greater status), so
    an old row arriving late cannot overwrite a newer one.
    """
    def upsert(batch: DataFrame, epoch: int) -> None:
        winners = batch.groupBy("ticketid").agg(F.max(F.struct("eventdate", "newstatus")).alias("_w"))
        write_epoch(winners.select("ticketid", "_w.eventdate", "_w.newstatus"), sink, epoch)

    stream = read_landing(spark, landing, "status_feed")
    run_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))


def read_feed_statuses(spark: SparkSession, sink: str) -> DataFrame:
    return facts.latest_feed_status(read_epochs(spark, sink, schema_of("status_feed")).drop(EPOCH))


# -------------------------------------------------------------- alerts

ALERT_SCHEMA = (
    "sk_ticket BIGINT, eventtype STRING, sk_date DATE, sk_time STRING, first_loaded_at TIMESTAMP_NTZ"
)


def churn_alerts(spark: SparkSession, landing: str, event_types: DataFrame, sink: str, checkpoint: str) -> None:
    """Append one alert per churn-signalling event, exactly once.

    Each batch keeps the earliest load of every alert key and drops the keys
    that an earlier batch has raised, which it looks up in the buckets of its
    own tickets. A batch that runs again replaces its own alerts.
    """
    def raise_new(batch: DataFrame, epoch: int) -> None:
        decoded = history.decode_events(batch, event_types, "loaded_at").where(F.col("eventtype").isin(*ALERT_TYPES))
        firsts = decoded.groupBy(*ALERT_KEYS).agg(F.min("loaded_at").alias("first_loaded_at"))
        if epoch:
            earlier = read_epoch_buckets(spark, sink, StructType.fromDDL(ALERT_SCHEMA)).where(F.col(EPOCH) < epoch)
            raised = rows_of(earlier, firsts, "sk_ticket").alias("raised")
            same = [F.col(f"new.{key}").eqNullSafe(F.col(f"raised.{key}")) for key in ALERT_KEYS]
            firsts = firsts.alias("new").join(raised, same, "left_anti")
        write_epoch_buckets(firsts, sink, epoch, "sk_ticket")

    stream = read_landing(spark, landing, "pass_events")
    run_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(raise_new))


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return read_epoch_buckets(spark, sink, StructType.fromDDL(ALERT_SCHEMA)).drop(EPOCH, BUCKET)

"""Data-quality jobs: load validation, quarantine, orphans, conflicts, lateness.

Repeated-row counts group by every column and sum ``count - 1``, so the
table is shuffled once with map-side combine; reference checks count
fact rows per key first and join only those counts to the target keys,
so a hot key (the unknown customer -1) becomes a single row before the
join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, ShortType, ByteType

from turnstile.functions.columns import is_monthly
from turnstile.session import run_folder
from turnstile.sources.schemas import TABLE_NAMES, first_column, schema_of
from turnstile.sources.tables import Sources, load_sources, load_table, table_path

_INTEGRAL_WIDTH = {ByteType(): 1, ShortType(): 2, IntegerType(): 4, LongType(): 8}


def _fits(stored: DataType, declared: DataType) -> bool:
    """Whether every value of the stored type fits the declared type."""
    if stored == declared:
        return True
    if stored in _INTEGRAL_WIDTH and declared in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[stored] <= _INTEGRAL_WIDTH[declared]
    if isinstance(stored, DecimalType) and isinstance(declared, DecimalType):
        return (
            stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    return False


def check_declared_types(spark: SparkSession, base: str, table: str) -> None:
    """Fail when a stored column is missing or does not fit its declared type."""
    stored = {f.name.lower(): f.dataType for f in spark.read.parquet(table_path(base, table)).schema}
    for field in schema_of(table):
        if field.name not in stored:
            raise ValueError(f"{table}.{field.name}: column missing from the stored table")
        if not _fits(stored[field.name], field.dataType):
            raise ValueError(
                f"{table}.{field.name}: stored {stored[field.name].simpleString()} "
                f"does not fit declared {field.dataType.simpleString()}"
            )


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """Rows, repeated rows and rows with a NULL first column, in one aggregate."""
    first = df.columns[0]
    copies = df.groupBy(*df.columns).count()
    return copies.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("count"))), F.lit(0)).cast("long").alias("null_key_rows"),
    )


def source_load_validation(spark: SparkSession, base: str) -> DataFrame:
    """Validate the declared types of the ten sources and profile each one."""
    for table in TABLE_NAMES:
        check_declared_types(spark, base, table)
    profiles = [table_profile(load_table(spark, base, t), t) for t in TABLE_NAMES]
    return reduce(DataFrame.unionByName, profiles)


QUARANTINE_COLUMNS = ("sk_ticket", "bookingitemid", "sk_eventtype", "sk_date", "sk_time", "value", "reason")


def quarantine_reason(known_type: str = "_known_type"):
    return (
        F.when(F.col("sk_eventtype").isNull() | F.col(known_type).isNull(), "unknown_event_type")
        .when(F.col("sk_date").isNull(), "missing_date")
        .when(F.col("sk_time").isNull(), "missing_time")
    )


def split_pass_events(pass_events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Every event row with its quarantine ``reason`` (NULL for usable rows)."""
    known = event_types.select(F.col("sk_eventtype"), F.lit(True).alias("_known_type")).distinct()
    tagged = pass_events.join(known, "sk_eventtype", "left")
    return tagged.select(*pass_events.columns, quarantine_reason().alias("reason"))


def write_quarantine(src: Sources, out: str) -> tuple[str, str]:
    """Write usable and quarantined events as two tables; return both folder paths.

    The clean table has the columns of the input, the quarantine table a
    ``reason`` as well. Either may be empty. The reason depends on nothing but
    the row and the event types, so no row is in both.
    """
    tagged = split_pass_events(src.pass_events, src.event_types)
    clean, quarantined = f"{out}/clean", f"{out}/quarantine"
    tagged.where(F.col("reason").isNull()).drop("reason").write.parquet(clean)
    tagged.where(F.col("reason").isNotNull()).write.parquet(quarantined)
    return clean, quarantined


def pass_events_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine unusable events; return the quarantined rows with reasons."""
    _, quarantined = write_quarantine(load_sources(spark, base), run_folder(spark, "pass_events_split"))
    schema = schema_of("pass_events").add("reason", "string")
    return spark.read.schema(schema).parquet(quarantined).select(*QUARANTINE_COLUMNS)


# Fact column, target table and target column of each reference.
REFERENCES = (
    ("pass_events", "sk_eventtype", "event_types", "sk_eventtype"),
    ("pass_events", "sk_ticket", "tickets", "sk_ticket"),
    ("revenue", "sk_ticket", "tickets", "sk_ticket"),
    ("revenue", "sk_location", "locations", "sk_location"),
    ("revenue", "sk_product", "products", "sk_product"),
    ("revenue", "sk_booking", "bookings", "sk_booking"),
    ("revenue", "sk_customer", "customers", "sk_customer"),
    ("attendance", "sk_ticket", "tickets", "sk_ticket"),
    ("attendance", "sk_location", "locations", "sk_location"),
    ("attendance", "sk_purchasingcustomer", "customers", "sk_customer"),
    ("attendance", "sk_jumpercustomer", "customers", "sk_customer"),
    ("status_feed", "ticketid", "tickets", "ticketid"),
)


def orphan_keys_report(spark: SparkSession, base: str) -> DataFrame:
    """Per reference, fact rows with a key and those whose key matches nothing."""
    tables = load_sources(spark, base).as_dict()
    parts = []
    for fact, column, target, target_column in REFERENCES:
        per_key = tables[fact].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).count()
        keys = tables[target].select(F.col(target_column).alias("_k"), F.lit(True).alias("_hit")).distinct()
        parts.append(
            per_key.join(keys, "_k", "left").agg(
                F.lit(f"{fact}.{column}").alias("reference"),
                F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("count"))), F.lit(0)).cast("long").alias("orphan_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def ticket_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Ticket ids carrying two or more surrogate keys, with the keys in order."""
    pairs = load_sources(spark, base).tickets.select("ticketid", "sk_ticket").distinct()
    counts = pairs.groupBy("ticketid").agg(F.count("*").alias("key_count")).where("key_count >= 2")
    return (
        pairs.join(counts, "ticketid")
        .groupBy("ticketid", "key_count")
        .agg(F.array_sort(F.collect_list("sk_ticket")).alias("sk_tickets"))
    )


def late_arrivals_report(spark: SparkSession, base: str) -> DataFrame:
    """Per fact table and load day: rows, rows more than a day late, worst delay."""
    src = load_sources(spark, base)
    loads = src.pass_events.select(
        F.lit("pass_events").alias("table_name"), F.col("sk_date").alias("event_day"), "loaded_at"
    ).unionByName(
        src.attendance.select(
            F.lit("attendance").alias("table_name"), F.col("sk_date_checkin").alias("event_day"), "loaded_at"
        )
    )
    lag = F.datediff(F.to_date("loaded_at"), F.col("event_day"))
    return loads.groupBy("table_name", F.to_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(lag > 1, F.lit(1))).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )


def repeated_events_report(spark: SparkSession, base: str) -> DataFrame:
    """Tickets whose event log holds exact repeated rows, with the extra copies."""
    events = load_sources(spark, base).pass_events
    copies = events.groupBy(*events.columns).count()
    return (
        copies.groupBy("sk_ticket")
        .agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("extra_copies"))
        .where(F.col("extra_copies") > 0)
        .select("sk_ticket", F.col("rows").cast("long"), F.col("extra_copies").cast("long"))
    )


def frequency_profile(spark: SparkSession, base: str) -> DataFrame:
    """Raw payment-frequency values, their ticket counts and whether they count as monthly."""
    tickets = load_sources(spark, base).tickets
    return tickets.groupBy("recurringpaymentfrequency").agg(
        F.count("*").alias("tickets"),
        F.count_distinct("sk_ticket").alias("distinct_keys"),
        F.first(is_monthly()).alias("counts_as_monthly"),
    )


SOURCE_LOAD_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE {first_column(t)} IS NULL) AS BIGINT) AS null_key_rows
FROM {t}"""
    for t in TABLE_NAMES
)

PASS_EVENTS_QUARANTINE_SQL = """
SELECT p.sk_ticket, p.bookingitemid, p.sk_eventtype, p.sk_date, p.sk_time, p.value,
       CASE WHEN p.sk_eventtype IS NULL OR t.sk_eventtype IS NULL THEN 'unknown_event_type'
            WHEN p.sk_date IS NULL THEN 'missing_date'
            WHEN p.sk_time IS NULL THEN 'missing_time' END AS reason
FROM pass_events p
LEFT JOIN (SELECT DISTINCT sk_eventtype FROM event_types) t ON t.sk_eventtype = p.sk_eventtype
WHERE p.sk_eventtype IS NULL OR t.sk_eventtype IS NULL OR p.sk_date IS NULL OR p.sk_time IS NULL
"""

ORPHAN_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fact}.{col}' AS reference, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {target} x WHERE x.{tcol} = f.{col})) AS BIGINT) AS orphan_rows
FROM {fact} f WHERE f.{col} IS NOT NULL"""
    for fact, col, target, tcol in REFERENCES
)

TICKET_KEY_CONFLICTS_SQL = """
SELECT ticketid, CAST(count(DISTINCT sk_ticket) AS BIGINT) AS key_count,
       list_sort(list(DISTINCT sk_ticket)) AS sk_tickets
FROM tickets GROUP BY ticketid HAVING count(DISTINCT sk_ticket) >= 2
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH l AS (
  SELECT 'pass_events' AS table_name, sk_date AS event_day, loaded_at FROM pass_events
  UNION ALL
  SELECT 'attendance', sk_date_checkin, loaded_at FROM attendance)
SELECT table_name, CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', event_day, CAST(loaded_at AS DATE)) > 1) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', event_day, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1, 2
"""

REPEATED_EVENTS_REPORT_SQL = """
WITH c AS (SELECT sk_ticket, count(*) AS n FROM pass_events
           GROUP BY sk_ticket, bookingitemid, sk_eventtype, sk_date, sk_time, value, flag_refunded, loaded_at)
SELECT sk_ticket, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS extra_copies
FROM c GROUP BY sk_ticket HAVING sum(n - 1) > 0
"""

FREQUENCY_PROFILE_SQL = """
SELECT recurringpaymentfrequency, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(DISTINCT sk_ticket) AS BIGINT) AS distinct_keys,
       coalesce(lower(recurringpaymentfrequency) = 'monthly', false) AS counts_as_monthly
FROM tickets GROUP BY recurringpaymentfrequency
"""

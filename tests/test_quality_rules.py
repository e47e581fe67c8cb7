"""Declared-type checks and the one-pass quarantine split."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from turnstile.plans import quality
from turnstile.sources.schemas import TABLE_NAMES
from turnstile.sources.tables import load_sources, load_table


def test_declared_types_accept_the_tables(spark, sf001):
    for table in TABLE_NAMES:
        quality.check_declared_types(spark, sf001, table)


def test_declared_types_reject_a_narrower_column(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="turnstile-types-")
    try:
        bad = load_table(spark, sf001, "bookings").withColumn("sk_booking", F.col("sk_booking").cast("string"))
        bad.write.parquet(f"{scratch}/bookings.parquet")
        with pytest.raises(ValueError, match="bookings.sk_booking"):
            quality.check_declared_types(spark, scratch, "bookings")
    finally:
        shutil.rmtree(scratch)


def test_quarantine_splits_every_row_once(spark, sf001):
    out = str(Path(tempfile.mkdtemp(prefix="turnstile-split-")) / "events")
    clean, quarantined = quality.write_quarantine(load_sources(spark, sf001), out)
    total = load_table(spark, sf001, "pass_events").count()
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(quarantined).count()
    assert n_clean + n_bad == total
    assert n_bad > 0
    reasons = {r["reason"] for r in spark.read.parquet(quarantined).select("reason").distinct().collect()}
    assert reasons <= {"unknown_event_type", "missing_date", "missing_time"}
    shutil.rmtree(Path(out).parent)

"""Samples by hash: the same rows as a full sort gives."""

from __future__ import annotations

from pyspark.sql import functions as F

from turnstile.llm.staging import pick_rows


def test_picked_rows_are_the_first_by_their_hash(spark):
    rows = spark.range(20_000)
    order = F.xxhash64("id")
    assert pick_rows(rows, order, 100, 20_000).collect() == rows.orderBy(order).limit(100).collect()
    assert pick_rows(rows.limit(7), order, 100, 7).count() == 7
    assert pick_rows(rows.limit(0), order, 100, 0).count() == 0

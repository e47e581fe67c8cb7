"""Bucketed tables: whole rows, and only the touched buckets are read."""

from __future__ import annotations

import re

from turnstile.session import run_folder
from turnstile.sources.buckets import BUCKET, rows_of, write_buckets


def test_only_touched_buckets_are_read(spark):
    rows = [(i % 50 if i % 3 else 7, i) for i in range(600)] + [(None, 600)]
    path = run_folder(spark, "buckets")
    write_buckets(spark.createDataFrame(rows, "ticket long, n long"), path, "ticket", buckets=16)
    table = spark.read.parquet(path)
    assert sorted(map(tuple, table.select("ticket", "n").collect()), key=str) == sorted(rows, key=str)
    keys = spark.createDataFrame([(7,), (7,), (12,), (999,)], "ticket long")
    found = rows_of(table, keys, "ticket", buckets=16)
    assert sorted(map(tuple, found.collect())) == sorted(r for r in rows if r[0] in (7, 12))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*{BUCKET}", plan)


def test_no_keys_and_empty_tables(spark):
    path = run_folder(spark, "buckets")
    write_buckets(spark.createDataFrame([(1, 2)], "ticket long, n long"), path, "ticket")
    table = spark.read.parquet(path)
    assert rows_of(table, table.where("false"), "ticket").count() == 0

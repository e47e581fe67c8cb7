"""Shards: groups stay whole, loads are near equal, slots have no gaps."""

from __future__ import annotations

from pyspark.sql import functions as F

from turnstile.llm.sharding import assign_shards, number_rows, place, text_bytes, text_group


def shard(spark, texts: list, shards: int, units: int = 64) -> list:
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, slot string")
    rows = rows.drop("slot").withColumns({"group": text_group(F.col("text"), F.col("doc_id")), "size": text_bytes(F.col("text"))})
    return number_rows(assign_shards(rows, rows, shards, units), "doc_id").collect()


def test_largest_first_on_the_least_loaded_shard():
    assert place([(0, 1, 5), (0, 2, 9), (0, 3, 4), (0, 4, 4)], 2) == [(0, 2, 0), (0, 1, 1), (0, 3, 1), (0, 4, 0)]


def test_groups_loads_and_slots(spark):
    texts = [f"text {i}" * (1 + i % 7) for i in range(600)] + ["same"] * 300 + [None, None, "", "é" * 50]
    found = shard(spark, texts, 4)
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    by_text: dict = {}
    for r in found:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        if r["text"] is not None:
            by_text.setdefault(r["text"], set()).add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    loads = [sum(r["size"] for r in found if r["shard"] == s) for s in range(4)]
    assert max(loads) - min(loads) < 0.05 * sum(loads)
    for s in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_empty_table(spark):
    assert shard(spark, [], 4) == []

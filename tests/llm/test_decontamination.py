"""Benchmark overlaps against a comparison of every window with every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from turnstile.llm.decontamination import hit_words, is_contaminated, mark_overlaps


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        size = min(window, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_overlaps_match_brute_force_in_any_number_of_blocks(spark):
    rng = random.Random(3)
    vocabulary = [f"Wört{i}" if i % 3 else f"w{i}" for i in range(12)]

    def text(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, text(rng.randrange(1, 9))) for i in range(20)] + [(20, None), (21, ""), (22, "!?"), (3, "again w0")]
    texts = [text(40) for _ in range(30)] + [None, "", "--", items[0][1], items[0][1].upper(), text(3000)]
    kind = "doc_id long, text string, n_words string, hit_items int"
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], kind)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):
        marked = mark_overlaps(documents, benchmark, window=5, block_bytes=block_bytes)
        found = marked.select("doc_id", "n_words", hit_words().alias("hit"), "hit_items", is_contaminated().alias("bad")).collect()
        assert len(found) == len(texts)
        for r in found:
            n, hit, owners = brute_force(texts[r["doc_id"]], items, 5)
            assert (r["n_words"], r["hit"], r["hit_items"]) == (n, hit, owners)
            assert r["bad"] == (hit > 0 and 20 * hit >= n)


def test_empty_benchmark_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert mark_overlaps(documents, benchmark.where("false")).select(F.size("hit_items")).first()[0] == 0
    assert mark_overlaps(documents.where("false"), benchmark).count() == 0

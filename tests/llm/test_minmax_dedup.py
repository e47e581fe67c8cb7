"""Near-duplicates by shingles against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm import minmax_dedup
from turnstile.llm.queries import similar_documents

KIND = "doc_id long, text string, component_id string, kept int"


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    close = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in close:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def made_up_texts(seed: int) -> dict[int, str | None]:
    """Texts of made-up words with copies that change from none to a tenth of them."""
    rng = random.Random(seed)
    texts: dict[int, str | None] = {0: None, 1: " \n", 2: "Two words", 3: "two  WORDS", 4: "one"}
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([20, 60, 200]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(len(base) // 10)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts[rng.randrange(10, 10**6)] = " ".join(copy)
    return texts


def test_components_match_a_comparison_of_all_pairs(spark, tmp_path):
    texts = made_up_texts(3)
    rows = [(i, t, "x", 7) for i, t in texts.items()]
    spark.createDataFrame(rows, KIND).write.parquet(f"{tmp_path}/documents.parquet")
    found = similar_documents(spark, str(tmp_path)).collect()
    label = components(texts)
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == label
    assert all(r["kept"] == (r["doc_id"] == label[r["doc_id"]]) and r["n_shingles"] == len(shingles(texts[r["doc_id"]])) for r in found)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minmax_dedup, "BLOCK", 8)
    texts = made_up_texts(5)
    found = minmax_dedup.near_duplicates(spark.createDataFrame(texts.items(), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(texts)


def test_links_within_a_block_connect_what_is_similar():
    rng = np.random.default_rng(2)
    base = np.sort(rng.integers(0, 1 << 60, 100))
    sets = [np.sort(np.concatenate([base[k:], rng.integers(0, 1 << 60, k)])) for k in (0, 3, 5, 60, 61, 99)]
    assert minmax_dedup.link_block(sets, np.arange(6)) == [(0, 1), (0, 2)]
    assert minmax_dedup.link_block(sets, np.array([0, 0, 0, 3, 4, 5])) == []


def test_repeated_rows_shared_ids_and_no_rows(spark):
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(5, "a b c d"), (5, "a b c d"), (5, "another text"), (3, "A b c d"), (None, "a b c d"), (None, "only here"), (9, long), (8, long + " x"), (7, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in minmax_dedup.near_duplicates(documents).collect()), key=str)
    assert found == sorted(
        [
            (5, 2, 3, False), (5, 2, 3, False), (5, 1, 5, True), (3, 2, 3, True), (None, 2, 3, False), (None, 1, None, False),
            (9, 29_998, 8, False), (8, 29_999, 8, True), (7, 0, 7, True),
        ],
        key=str,
    )
    assert minmax_dedup.near_duplicates(documents.where(F.lit(False))).count() == 0

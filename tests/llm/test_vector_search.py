"""Exact top-k search against a comparison of every query with every row."""

from __future__ import annotations

import random

from turnstile.llm import vector_search
from turnstile.llm.vector_search import integer_vectors, top_products


def brute_force(vectors: dict[int, list[int]], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def search(spark, vectors: dict[int, list[int]], queries: list[int], k: int = 5, **options) -> list[tuple]:
    kind = "vec_id long, vector array<long>, rank string"
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], kind)
    asked = spark.createDataFrame([(i, vectors[i], "x") for i in queries], kind)
    return sorted(map(tuple, top_products(rows, asked, k, **options).collect()))


def test_clusters_ties_and_copies(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE", 16)
    monkeypatch.setattr(vector_search, "PIVOTS", 4)
    rng = random.Random(1)
    centres = [[rng.randrange(-200, 200) for _ in range(6)] for _ in range(5)]
    vectors = {i: [x + rng.randrange(-9, 9) for x in centres[i % 5]] for i in range(400)}
    vectors |= {i: [3, 0, 0, 0, 0, 200] for i in range(400, 600)}  # a third of all rows is one vector
    vectors |= {600: [0] * 6, 601: [0] * 6}
    queries = [i for i in vectors if i % 50 == 0]
    assert search(spark, vectors, queries) == brute_force(vectors, queries, 5)
    assert search(spark, vectors, queries, query_block=4) == brute_force(vectors, queries, 5)


def test_fewer_candidates_than_wanted_and_none(spark):
    assert search(spark, {1: [1, 2], 2: [2, 1]}, [1]) == [(1, 1, 2, 4)]
    assert search(spark, {1: [1, 2]}, [1]) == []
    assert search(spark, {}, []) == []


def test_rows_without_an_id_and_ids_with_several_vectors(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [9, 9]), (2, [3, 0]), (None, [50, 50]), (3, None), (4, [0, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(map(tuple, top_products(table, table.where("vec_id = 1 or vec_id is null")).collect()))
    assert found == [(1, 1, 2, 3), (1, 2, 4, 2)]


def test_missing_components_count_as_zero(spark):
    assert search(spark, {1: [1, 2], 2: [5], 3: []}, [1]) == [(1, 1, 2, 5), (1, 2, 3, 0)]


def test_components_become_integers_and_broken_vectors_go(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [nan, 0.0]), (5, [0.0, -inf]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    assert {r["vec_id"]: r["vector"] for r in integer_vectors(table, "vector").collect()} == {1: [128, -1], 6: []}

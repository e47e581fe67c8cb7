"""The mix: targets by weight, words taken near them, and no document above its limit."""

from __future__ import annotations

import pytest

from turnstile.llm.source_mixing import mix_sources, source_targets, take_documents


def targets(sizes: dict, weights: tuple, share: float, repeats: int) -> dict:
    """Deal the budget by weight; fix the sources above their limit; deal the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, out = share * sum(sizes.values()), {}
    while len(out) < len(sizes):
        free = [s for s in order if s not in out]
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > repeats * sizes[s]]
        out |= {s: repeats * sizes[s] for s in full} or {s: level * weight[s] for s in free}
        left -= sum(repeats * sizes[s] for s in full)
    return out


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 50, None: 400}, {"a": 5}, {"a": 0, "b": 30}, {"a": 9, "b": 9, "c": 9, "d": 9}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert found == pytest.approx(targets(sizes, (5, 2, 1), 1.5, 2))


def test_words_taken(spark):
    rows = [(i, "src" if i % 3 else "big" if i % 2 else None, "word " * (i % 40)) for i in range(900)]
    rows += [(900, "src", None), (901, "src", "")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, rank string")
    found = mix_sources(documents).collect()
    assert len(found) == len(rows)
    source = {r[0]: r[1] for r in rows}
    for name in set(source.values()):
        own = [r for r in found if source[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    assert [r["finish"] for r in found] == sorted((r["finish"] for r in found), key=lambda f: (f is not None, f))
    assert sorted(found) == sorted(mix_sources(documents).collect())
    taken = take_documents(documents, mix_sources(documents))
    assert taken.columns == documents.columns
    assert taken.count() == sum(r["copies"] for r in found)


def test_documents_without_an_id_are_taken(spark):
    rows = [(None, "a", "one two"), (1, "a", "three four")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = take_documents(documents, mix_sources(documents, share=2.0))
    assert sorted(map(tuple, taken.collect()), key=str) == sorted(rows * 2, key=str)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(documents).count() == 0

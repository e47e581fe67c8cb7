"""Language identification by accuracy on texts that training did not see."""

from __future__ import annotations

import random

import pyarrow as pa

from turnstile.llm.language_id import _sample_vectors, features, identify, train, unpack

WORDS = {
    "en": "the and of with that this where thing going house".split(),
    "de": "der und mit das ist nicht schon über straße haus".split(),
    "fr": "le et avec que est où déjà chose maison être".split(),
    "es": "el y con que está dónde ya cosa casa señor".split(),
}


def texts(seed: int, count: int) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=30)), lang) for i in range(count) for lang in [list(WORDS)[i % 4]]]


def test_held_out_accuracy_and_odd_texts(spark):
    kind = "doc_id long, text string, lang string"
    model = train(spark.createDataFrame([*texts(1, 80), (900, None, "en"), (901, "12", "en"), (902, "word", None)], kind))
    new = [(i, text, lang) for i, text, lang in texts(2, 40)]
    odd = [(100, None, "x"), (101, "", "x"), (102, "12 - 34 !", "x"), (103, "the and " * 300_000, "x")]
    rows = spark.createDataFrame([(*r, "old", 7) for r in [*new, *odd, new[0]]], f"{kind}, lang_pred string, score int")
    found = identify(rows, model).collect()
    assert len(found) == 45
    by_id = {r["doc_id"]: r for r in found}
    assert all(by_id[i]["lang_pred"] == lang for i, _, lang in new)
    assert [by_id[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_no_labels_and_one_language(spark):
    kind = "doc_id long, text string, lang string"
    rows = spark.createDataFrame([(1, "house", "en"), (2, "the house", "en")], kind)
    assert {r["lang_pred"] for r in identify(rows, train(rows.where("false"))).collect()} == {"und"}
    assert {r["lang_pred"] for r in identify(rows, train(rows)).collect()} == {"en"}
    assert identify(rows.where("false"), train(rows)).count() == 0


def test_training_vectors_take_the_space_of_their_filled_buckets(spark):
    rows = spark.createDataFrame(texts(3, 40), "doc_id long, text string, lang string")
    packed = [bytes(r["vector"]) for r in _sample_vectors(rows, dict.fromkeys(WORDS, 10), 1000).collect()]
    full = [features(text) for _, text, _ in texts(3, 40)]
    assert len(packed) == 40
    assert sum(map(len, packed)) <= 8 * sum((row > 0).sum() for row in full) < sum(row.nbytes for row in full) / 4
    matrix = unpack(pa.chunked_array([pa.array(sorted(packed), pa.binary())]))
    assert (matrix[:, -1] == 1).all()
    assert [row[:-1].tobytes() for row in matrix] == sorted(row.tobytes() for row in full)

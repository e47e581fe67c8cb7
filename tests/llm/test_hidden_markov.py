"""The language model against a direct sum over all paths, and on texts it did not see."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm import hidden_markov as hmm


def test_likelihood_is_the_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(hmm, "PIECE", 4)
    monkeypatch.setattr(hmm, "TOGETHER", 2)
    random = np.random.default_rng(1)
    uses = random.random((5, 2)) * 99
    model = hmm.fit_model(uses.sum(axis=0), random.random((2, 2)) * 9, random.random(2), 495, 5)
    emits = model.emits(uses)
    texts = [random.integers(0, 5, n) for n in (1, 4, 5, 9)]
    found = hmm.log_likelihoods(model, emits, texts)
    for text, log in zip(texts, found, strict=True):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(text)):
            chance = model.start[path[0]] * emits[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:], strict=False):
                chance *= model.moves[a, b] * emits[symbol, b]
            total += chance
        assert math.isclose(log, math.log(total), rel_tol=1e-9)


def test_expected_counts_are_shares_of_all_paths():
    random = np.random.default_rng(2)
    uses = random.random((3, 2)) * 99
    model = hmm.fit_model(uses.sum(axis=0), random.random((2, 2)) * 9, random.random(2), 297, 3)
    emits = model.emits(uses)
    text = [0, 2, 1, 1]
    uses, moves = np.zeros((3, 2)), np.zeros((2, 2))
    for path in itertools.product(range(2), repeat=4):
        chance = model.start[path[0]] * np.prod([emits[s, k] for s, k in zip(text, path, strict=True)])
        chance *= np.prod([model.moves[a, b] for a, b in itertools.pairwise(path)])
        np.add.at(uses, (text, path), chance)
        np.add.at(moves, (path[:-1], path[1:]), chance)
    rows, lengths, _ = hmm.pieces_of([np.array(text), np.array([1])], 3)
    found = hmm.expected_counts(model, emits, rows[:1], lengths[:1], np.array([True]))
    assert np.allclose(found[0], uses * 4 / uses.sum())
    assert np.allclose(found[1], moves * 3 / moves.sum())


def run(spark, texts: list, training: int) -> dict:
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, note string")
    seen = F.col("doc_id") < training
    encoded = hmm.encode(rows)
    model, table = hmm.train(encoded, seen, hmm.first_pieces(rows.where(seen)), states=3)
    return {r["doc_id"]: r for r in hmm.score(encoded, model, table).collect()}


def test_scores_with_odd_texts(spark):
    rng = random.Random(3)
    kinds = ["a b c d".split(), "v w x y z".split()]
    texts = [" ".join(rng.choices(kinds[i % 2], k=20)) for i in range(120)]
    texts += [None, "", "A new unseen WORD", "a b " * 20_000]
    found = run(spark, texts, 100)
    counts: dict = {}
    for text in texts[:100]:
        for word in text.split():
            counts[word] = counts.get(word, 0) + 1
    total, distinct = sum(counts.values()) + 100, len(counts) + 1
    for i, text in enumerate(texts):
        own = [counts.get(w, 0) for w in (text or "").lower().split()] + [100]
        base = sum(math.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in own)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(c > 0 for c in own))
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9)
        assert found[i]["score"] < 0
    assert all(found[i]["score"] > found[i]["base_score"] for i in range(100, 120))


def test_states_tell_rare_words_apart_in_a_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(hmm, "BLOCK", 20_000)
    rng = random.Random(5)
    kinds = [[f"{side}{i}" for i in range(20_000)] for side in "ab"]
    texts = [" ".join(rng.choices(kinds[i % 2], k=200)) for i in range(1200)]
    # The same rare words, first the kinds apart and then in turn.
    counts = Counter(w for t in texts for w in t.split())
    one, other = ([w for w in kind if counts[w] == 3][:200] for kind in kinds)
    texts += [" ".join(one), " ".join(other), " ".join(w for pair in zip(one, other, strict=True) for w in pair)]
    found = run(spark, texts, 1200)
    excess = [found[i]["score"] - found[i]["base_score"] for i in (1200, 1201, 1202)]
    assert min(excess[:2]) > 20
    assert excess[2] < 0


def test_repeated_rows_and_rows_without_an_id_are_scored_alone(spark):
    text = "a b rare words here"
    rows = [(1, "a b a b"), (2, text), (2, text), (2, "a b"), (None, text), (None, "b")]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, row int, symbols string")
    encoded = hmm.encode(table)
    model, words = hmm.train(encoded, F.lit(True), hmm.first_pieces(table), states=2)
    found = hmm.score(encoded, model, words).collect()
    scores = {(r["n_tokens"], r["n_known"], round(r["base_score"], 9), round(r["score"], 9)) for r in found if r["n_tokens"] == 6}
    assert len(found) == len(rows)
    assert len(scores) == 1


def test_without_training_texts_or_any(spark):
    assert all(abs(r["score"]) < 1e-9 for r in run(spark, ["a b", None], 0).values())
    assert run(spark, [], 0) == {}

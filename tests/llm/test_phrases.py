"""Mined phrases against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm import phrases
from turnstile.llm.queries import common_phrases

KIND = "doc_id long, lang string, text string, n long, rank string"


def expected(rows: list[tuple]) -> set[tuple]:
    """All phrases counted one by one, scored and ranked as the operator promises."""
    counts: dict[str, Counter] = {}
    for _, lang, text, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall("[^ \t]+", piece)]
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        total = sum(n for p, n in found.items() if len(p) == 1)
        kept = {p: n for p, n in found.items() if len(p) > 1 and n >= 30}
        scored = []
        for p, a in kept.items():
            inside = [n for q, n in kept.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * n >= 80 * a for n in inside):
                continue
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:2000], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


def made_up_rows() -> list[tuple]:
    """Texts of made-up words, in which some always follow each other."""
    rng = random.Random(8)
    common = ["New", "york", "é", "\x01x", "the", "of", "ß,", "a.b", "fish", "and\tchips", "\x1f"]
    rows = [(i, rng.choice(["en", "de", None, "und"]), None if i % 97 == 0 else "", 1, "x") for i in range(0, 200, 20)]
    for i in range(900):
        words = []
        for _ in range(rng.randrange(30)):
            words += rng.choice([["new", "YORK", "city"], ["fish", "and", "chips"], [rng.choice(common)], [f"r{rng.randrange(10**6)}"]])
        rows.append((i, rng.choice(["en", "en", "de", None]), rng.choice([" ", "  "]).join(words), 1, "x"))
    return rows + rows[50:60]


def test_phrases_match_plain_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 700)
    monkeypatch.setattr(phrases, "RANGE", 900)
    rows = made_up_rows()
    spark.createDataFrame(rows, KIND).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(r) for r in common_phrases(spark, str(tmp_path)).collect()}
    assert len(found) > 50
    assert found == expected(rows)


def test_phrases_of_a_common_pair_are_spread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE", 900)
    monkeypatch.setattr(phrases, "SHARE", 100)
    rng = random.Random(4)
    # Made-up texts in which one pair of words begins most phrases.
    rows = [(i, "en", f"of the w{rng.randrange(40)} w{rng.randrange(40)}", 1, "x") for i in range(3000)] + made_up_rows()
    table = spark.createDataFrame(rows, KIND).repartition(4)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in common_phrases(spark, str(tmp_path)).collect()} == expected(rows)

    common = phrases.common_pairs(table, 10**4)
    everything = np.full(1 << 17, 255, np.uint8)
    found = phrases.block_transducers(table.where("text like 'of the%'"), everything, {"en": 4}, common)
    by_group = [r["n"] for r in found.groupBy("part", "slice").agg(F.sum(F.expr("sizes[3]")).alias("n")).collect()]
    assert max(by_group) < sum(by_group) / 5


def test_union_adds_weights_and_keeps_what_is_frequent():
    words = [b"a", b"b", b"c"]
    one = phrases.build_transducer(np.array([0, 1, 2, -1, 0, 1]), words)
    other = phrases.build_transducer(np.array([0, 0, 1]), words)
    both = phrases.unite([phrases.Transducer.unpack(*one.pack()), other], 1)
    counted = {b" ".join(p): weights[-1] for p, weights in phrases._phrases(both)}
    assert counted == {b"a b": 3, b"b c": 1, b"a a": 1, b"a b c": 1, b"a a b": 1}
    assert [p for p, _ in phrases._phrases(phrases.unite([one, other], 2))] == [(b"a", b"b")]


def test_filter_knows_the_hashes_of_spark(spark):
    words = [("en", bytes([97 + i % 26]) * (i % 70 + 1)) for i in range(300)]
    frame = spark.createDataFrame(words, "lang string, word binary")
    hashes = phrases.word_hashes("en", [w for _, w in words])
    assert [r[0] % 2**64 for r in frame.select(F.xxhash64("lang", "word")).collect()] == hashes.tolist()
    bits = phrases.frequent_filter(frame)
    assert phrases.passes(bits, hashes).all()
    assert phrases.passes(bits, phrases.word_hashes("de", [w for _, w in words])).mean() < 0.1


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], KIND)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(1, None, None, 1, ""), (2, "en", "one two", 1, "")], KIND)).count() == 0

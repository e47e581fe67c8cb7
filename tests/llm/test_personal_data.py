"""Personal data: rules against plain patterns, the field against all label sequences."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from turnstile.llm.personal_data import LABELS, SHAPES, Field, find_personal_data, label_passages, passes_luhn, rule_spans, train

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_patterns(text: str) -> list[tuple]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            out += [(kind, *m.span())] if good[kind] else []
    return out


def test_rules_match_their_patterns_on_random_texts():
    rng = random.Random(6)
    pieces = ["a@b.co", "_x@y.com", "@", ".", "1", "25", "256", "10.0.0.1", "+", " ", "-", "4111111111111111", "(555)", "é", "x", "0000"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(0, 14)))
        assert rule_spans(text) == plain_patterns(text), text


def test_rules_are_fast_on_long_runs():
    for piece in ("1", "a", "1.", "@", "+1 ", "a@"):
        rule_spans(piece * 200_000)


def test_decoding_finds_the_best_of_all_label_sequences():
    random = np.random.default_rng(8)
    field = Field(random.normal(size=(3, SHAPES, len(LABELS))), random.normal(size=(len(LABELS),) * 2))
    rows = [random.integers(1, SHAPES, n) for n in (1, 4, 2)]
    for row, found in zip(rows, field.decode(rows), strict=True):
        table = np.concatenate([[0], row, [0]])[None]
        scores = field.potentials(table)[0]

        def value(path, scores=scores):
            return sum(s[k] for s, k in zip(scores, path, strict=True)) + sum(field.moves[a, b] for a, b in itertools.pairwise(path))

        assert tuple(found) == max(itertools.product(range(len(LABELS)), repeat=len(row)), key=value)


def test_the_field_finds_numbers_written_in_another_way(spark):
    # Names, numbers and addresses are made up for the test.
    rng = random.Random(9)
    texts = [f"please call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} about item {rng.randrange(99)} now" for _ in range(300)]
    texts += [None, "", "no data", "call (212) 555-0100 today", "write to a@b.org"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rule_spans string")
    examples = [(r["words"], r["labels"]) for r in label_passages(rows).collect()]
    found = {r["doc_id"]: r for r in find_personal_data(rows, train(examples)).collect()}
    assert len(found) == len(texts)
    assert all([tuple(s) for s in found[i]["rule_spans"]] == rule_spans(t or "") for i, t in enumerate(texts))
    more = [[texts[i][s["start"] : s["end"]] for s in found[i]["more_spans"]] for i in range(len(texts))]
    assert more[:303] == [[]] * 303
    assert "555-0100" in more[303][0]
    assert more[304] == []


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "call +1 212 555 0100")], "doc_id long, text string")
    assert find_personal_data(rows, train([])).first()["more_spans"] == []
    assert find_personal_data(rows.where("false"), train([])).count() == 0
    assert label_passages(rows.where("false")).count() == 0

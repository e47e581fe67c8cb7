"""Token counts after edits against counts of the whole new text."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from turnstile.llm.token_counts import Counter, apply_edits, count_tokens, read_ranks, replacements


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_any_edit_gives_the_count_of_the_new_text(ranks):
    counter, rng = Counter(ranks, leaf=3), random.Random(5)
    pieces = ["word", " ", "  ", "\n", "12", "é", "'s", "!?", "\t ", "日本", "A", "\x85", "\x1c", "'", "r", "e"]
    for _ in range(400):
        text = "".join(rng.choices(pieces, k=rng.randrange(0, 60)))
        tree = counter.tree(text)
        for _ in range(4):
            start = rng.randrange(len(text) + 1)
            end = min(len(text), start + rng.choice([0, 0, 1, 5, 40]))
            text, _ = counter.replace(text, tree, start, end, "".join(rng.choices(pieces, k=rng.randrange(0, 6))))
            assert tuple(tree[:, 1]) == (len(text), counter.tokens(text))
            leaves = tree.shape[1] // 2
            assert tuple(tree[:, leaves:].sum(axis=1)) == (len(text), counter.tokens(text))


def test_an_edit_completes_a_contraction_across_leaves(ranks):
    counter = Counter(ranks, leaf=2)
    tree = counter.tree("we'r")
    text, _ = counter.replace("we'r", tree, 4, 4, "e")
    assert (text, tree[1, 1]) == ("we're", counter.tokens("we're"))


def test_only_the_edited_region_is_encoded(ranks):
    counter = Counter(ranks)
    text = "some words here " * 50_000
    tree = counter.tree(text)
    assert counter.replace(text, tree, 400_000, 400_004, "other")[1] < 1000


def test_tables_with_odd_rows(spark, ranks):
    texts = [None, "", "to a@b.org and c@d.org now", "nothing", "a@b.org"]
    kind = "doc_id long, text string, tree string, n_encoded string"
    rows = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], kind)
    counted = count_tokens(rows, ranks).withColumn("edits", replacements(F.col("text"), "[a-z]@[a-z.]+", "<mail>"))
    found = {r["doc_id"]: r for r in apply_edits(counted, ranks).collect()}
    new = [None, "", "to <mail> and <mail> now", "nothing", "<mail>"]
    counter = Counter(ranks)
    assert [found[i]["text"] for i in range(5)] == new
    assert [found[i]["n_tokens"] for i in range(5)] == [counter.tokens(t or "") for t in new]
    assert found[3]["n_encoded"] == 0
    assert count_tokens(rows.where("false"), ranks).count() == 0

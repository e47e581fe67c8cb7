"""The corpus pipeline on a few made-up documents, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_language_id import WORDS


def test_stages_take_effect_and_keep_the_columns(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        (i, " ".join(f"{w}{rng.randrange(30)}" for w in rng.choices(WORDS[lang], k=60)), lang, f"src{i % 3}", 60)
        for i in range(120)
        for lang in [list(WORDS)[i % 4]]
    ]
    passage = " ".join(rng.choices(WORDS["en"], k=20))
    rows += [(200, rows[0][1], "en", "src0", 60), (201, "12 34", "en", None, 5), (202, None, None, None, None), (203, f"the {passage} and", "en", "src1", 9)]
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, documents, str(tmp_path))
        assert after.columns == documents.columns
        ids.append({r["doc_id"] for r in after.select("doc_id").collect()})
        documents = after
    everything = {r[0] for r in rows}
    assert ids[0] == everything - {201, 202}
    assert ids[1] == ids[0] - {200}
    assert ids[2] == ids[1] - {203}
    assert ids[3] <= ids[2]
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in final.collect()} == ids[3]
    assert {r["shard"] for r in final.collect()} <= set(range(8))


def test_other_columns_keep_their_values(spark, tmp_path):
    """Names that the operators use themselves, on documents of made-up words."""
    rng = random.Random(6)
    words = {lang: [f"{lang}{i}" for i in range(80)] for lang in ("en", "de")}
    kind = "doc_id long, text string, lang string, source string, n_chars int, score string, n_words string, group string, shard string, `a.b` string"
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(rng.choices(words[lang], k=60)), lang, f"s{i % 3}", 1, *(f"{name}{i}" for name in ("score", "words", "group", "shard", "dot"))))
    spark.createDataFrame([("x", "no such words")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found
    for r in found:
        i = r["doc_id"]
        assert (r["score"], r["n_words"], r["group"], r["a.b"]) == (f"score{i}", f"words{i}", f"group{i}", f"dot{i}")
        assert r["shard"] in range(8)
    empty = spark.createDataFrame([], kind)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path))
    assert empty.count() == 0

"""Manifest proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from turnstile.llm.merkle_manifest import build_manifest, fold, row_digest, siblings_digest
from turnstile.llm.queries import manifest_proofs

KIND = "doc_id long, source string, lang string, n_chars int, text string, root int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    values = [None if v is None else str(v) for v in (*row[:4], text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of nodes, and for each of them what stands left and right on the way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, at, strict=True):
            run, own = runs[i // 16], i % 16
            path.append(("".join(run[:own]), "".join(run[own + 1 :])))
        nodes, at = [digest("".join(run)) for run in runs], [i // 16 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> set[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources]
    climbed = [climb([leaf(r, r[4]) for r in group]) for group in groups]
    root, tops = climb([subroot for subroot, _ in climbed])
    found = set()
    for group, (subroot, paths), top in zip(groups, climbed, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            altered = row[4]
            if altered is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                altered = "".join(c.lower() if "A" <= c <= "Z" else c for c in altered)
            node = leaf(row, altered)
            for left, right in path + top:
                node = digest(left + node + right)
            proof = digest("".join(left + right for left, right in path + top))
            found.add((row[0], leaf(row, row[4]), subroot, root, proof, node, node == root))
    return found


@pytest.mark.parametrize("sizes", [[1], [17, 1, 16, 300]])
def test_proofs_match_a_plain_tree(spark, tmp_path, sizes):
    names = [None, "ä", "Z", "b"]
    rows = [
        (1000 * g + 7 * i, names[g], None if i % 5 == 0 else "en", i, [f"Text {i} É", None, "", "lower only"][i % 4], 5)
        for g, size in enumerate(sizes)
        for i in range(size)
    ]
    spark.createDataFrame(rows, KIND).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest_proofs(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_groups_on_two_levels_and_repeated_rows(spark):
    rows = [(i // 2, f"s{i % 40:02}", None, 1, "x" * (i % 3), 9) for i in range(400)] + [(None, "s01", None, None, None, None)] * 2
    marked = spark.createDataFrame(rows, KIND).withColumn("own", row_digest(F.col("doc_id"), F.col("text")))
    proven = build_manifest(marked, "source", ["doc_id"], "own").select("*", fold(F.col("own"), F.col("path")).alias("led_to")).collect()
    assert len(proven) == len(rows)
    assert {r["led_to"] for r in proven} == {r["root"] for r in proven} and len({r["root"] for r in proven}) == 1
    assert len({r["subroot"] for r in proven}) == 40
    again = build_manifest(marked.repartition(5), "source", ["doc_id"], "own").first()["root"]
    assert again == proven[0]["root"]


def test_an_empty_table_has_no_proofs(spark):
    rows = spark.createDataFrame([], KIND).withColumn("own", row_digest(F.col("doc_id")))
    found = build_manifest(rows, "source", ["doc_id"], "own").select(siblings_digest(F.col("path")))
    assert found.count() == 0

"""Near-duplicate groups against a comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash

from turnstile.llm.simhash_dedup import fingerprint, keep_first, near_duplicates, near_links


def test_fingerprint_counts_every_shingle():
    text = "One two  three\tone TWO three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(4)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert fingerprint("Ab") == xxhash.xxh64_intdigest(b"ab", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_links_connect_all_fingerprints_within_two_bits(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    prints = set(centres)
    for centre in centres:
        for _ in range(25):
            near = centre
            for _ in range(rng.randrange(1, 5)):
                near ^= 1 << rng.randrange(64)
            prints.add(near)
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    found = [tuple(r) for r in near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()]
    close = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % 2**64).bit_count() <= 2]

    def groups(links: list[tuple[int, int]]) -> dict[int, int]:
        label = {p: p for p in signed}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                low = min(label[a], label[b])
                changed |= label[a] != label[b]
                label[a] = label[b] = low
        return label

    assert groups(found) == groups(close)


def test_groups_of_documents_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(50_000))
    texts = {5: "a b c", 3: "A  b c", 9: None, 7: "", 8: " ", 4: "else entirely", 10: long, 11: long}
    kind = "doc_id long, text string, component_id string, fingerprint int"
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()] + [(4, "else entirely", "x", 1)], kind)
    found = near_duplicates(rows).collect()
    assert len(found) == 9
    assert {r["doc_id"]: r["component_id"] for r in found} == {5: 3, 3: 3, 9: 7, 7: 7, 8: 7, 4: 4, 10: 10, 11: 10}
    assert sorted(r["doc_id"] for r in keep_first(rows).collect()) == [3, 4, 7, 10]
    assert near_duplicates(rows.where("false")).count() == 0


def test_texts_without_an_id_or_with_a_shared_one_are_kept(spark):
    rows = [(1, "a b c"), (1, "quite another text"), (1, "a b c"), (None, "a b c"), (None, "only here"), (None, "only here"), (None, "and here")]
    kept = keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], rows[1], rows[4], rows[6]}, key=str)

"""Benchmark decontamination by a broadcast hash set of word windows.

Benchmark items are cut into windows of 13 words; an item of fewer words is
one shorter window. Their hashes go to the executors. Each document is scanned
once: its words become numbers, all its windows are hashed together, and a hash
that the set holds is verified against the words themselves.

The benchmark is broadcast in blocks of bounded size. A larger benchmark takes
more blocks, and the hits that earlier blocks found travel with the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Bytes of benchmark text that one broadcast block holds, about.
BLOCK_BYTES = 32 << 20

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of all else above ASCII."""
    return [] if text is None else text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _mixed(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WindowSet:
    """The windows of one block of items, by length and hash."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW) -> None:
        self.number: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if ids else 0):
                found.setdefault(length, {}).setdefault(tuple(ids[i : i + length]), set()).add(item)
        self.values = np.concatenate([np.zeros(1, np.uint64), _mixed(len(self.number), 1)])
        self.factors = _mixed(window, 2)
        self.by_length = {}
        for length, windows in found.items():
            rows = np.array(list(windows), np.int64)
            hashes = self._hash(rows.T)
            order = np.argsort(hashes, kind="stable")
            owners = list(windows.values())
            self.by_length[length] = (hashes[order], rows[order], [owners[i] for i in order])

    def _hash(self, columns) -> np.ndarray:
        """Hash of windows given as one array of word numbers per position."""
        total = np.uint64(0)
        for factor, column in zip(self.factors, columns, strict=False):
            total = total + self.values[column] * factor
        return total

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window of the set, and the items they come from."""
        get = self.number.get
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        edges = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        for length, (hashes, rows, owners) in self.by_length.items():
            if len(words) < length:
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            wanted = self._hash(ids[starts + i] for i in range(length))
            first, last = np.searchsorted(hashes, wanted, "left"), np.searchsorted(hashes, wanted, "right")
            for k in np.flatnonzero(first < last):
                start = starts[k]
                for at in range(first[k], last[k]):
                    if np.array_equal(rows[at], ids[start : start + length]):
                        edges[start] += 1
                        edges[start + length] -= 1
                        items |= owners[at]
        return np.cumsum(edges[:-1]) > 0, items


def _spans(hit: np.ndarray) -> list[int]:
    """Starts and ends of the runs of true values, alternating."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna().distinct()
    total = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    count = -(-total // block_bytes)
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block)
        yield [tuple(r) for r in part.collect()]


def mark_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to every document.

    ``hit_spans`` holds word positions: start, end (exclusive), start, end and
    so on. ``hit_items`` holds the items (``item_id`` as text, sorted) with an
    occurring window. ``documents`` needs a ``text`` column and keeps all its
    others. A null text has no words; an item whose id or text is null takes no
    part; repeated items count once. Names of the three new columns replace
    columns of the same name.
    """
    spark = documents.sparkSession
    added = {"n_words": "long", "hit_spans": "array<long>", "hit_items": "array<string>"}
    empty = F.array().cast("array<long>"), F.array().cast("array<string>")
    marked = documents.drop(*added).withColumns(
        dict(zip(added, (F.lit(0).cast("long"), *empty), strict=True))
    )
    blocks = list(_blocks(benchmark, block_bytes)) or [[]]
    for items in blocks:
        shared = spark.sparkContext.broadcast(items)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            windows = WindowSet(shared.value, window)
            for batch in batches:
                counts, spans, owners = [], [], []
                at = {n: batch.schema.get_field_index(n) for n in ("text", *added)}
                for text, old, known in zip(*(batch.column(at[n]) for n in ("text", "hit_spans", "hit_items")), strict=True):
                    words = words_of(text.as_py())
                    hit, found = windows.scan(words)
                    earlier = old.as_py()
                    for a, b in zip(earlier[::2], earlier[1::2], strict=True):
                        hit[a:b] = True
                    counts.append(len(words))
                    spans.append(_spans(hit) if found or earlier else [])
                    owners.append(sorted(found.union(known.as_py())))
                columns = list(batch.columns)
                for name, values in zip(added, (counts, spans, owners), strict=True):
                    columns[at[name]] = pa.array(values, batch.schema.field(at[name]).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        marked = marked.mapInArrow(scan, marked.schema)
    return marked


def hit_words() -> Column:
    """Number of words inside ``hit_spans``."""
    signed = F.transform("hit_spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def is_contaminated() -> Column:
    """At least a twentieth of the words lies in benchmark windows."""
    return (hit_words() > 0) & (hit_words() * 20 >= F.col("n_words"))


def items_digest() -> Column:
    """SHA-256 of the comma-joined items."""
    return F.sha2(F.array_join("hit_items", ","), 256)

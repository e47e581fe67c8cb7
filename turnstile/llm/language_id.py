"""Language identification in two steps: first the family, then the language.

Families are told apart first; within the chosen family, closely related
languages are told apart. Both steps use one-versus-one linear support vector
machines over hashed letter sequences of the whole text.

All machines are trained in one Spark job, one group per pair of classes, from
a bounded sample of labelled documents for each language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.staging import in_share, store

#: ISO 639-1 codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "sd", "si", "ur"),
    "turkic": ("az", "ba", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "uralic": ("et", "fi", "hu"),
}
#: Labelled documents used for each language, chosen by a hash of ``doc_id``.
SAMPLE = 1000
#: Buckets for letter sequences.
BUCKETS = 4096
#: Letters counted at once, and documents judged at once; both bound the memory.
CHUNK, ROWS = 1 << 20, 512
#: A filled bucket of a packed vector. Buckets count down, so packed vectors sort as the full ones do.
FILLED = np.dtype([("left", ">u2"), ("value", "<f4")])
UNKNOWN = "und"


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def features(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed one to three letter sequences, as a unit vector.

    Case, digits and punctuation don't count; a gap between words is one sign.
    A text that is null or has no letter has no features.
    """
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letter = _is_letter()[code]
    if not letter.any():
        return None
    code = np.where(letter, code, 0)[letter | np.concatenate([[True], letter[:-1]])]
    counts = np.zeros(BUCKETS, np.int64)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    for at in range(0, len(code), CHUNK):
        part = code[at : at + CHUNK + 2].astype(np.uint32) + np.uint32(1)
        one = part * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ part[1:]) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ part[2:]) * np.uint32(0xC2B2AE35) if len(part) > 2 else two[:0]
        for hashes in (one[:CHUNK], two[:CHUNK], three[:CHUNK]):
            counts += np.bincount(hashes >> shift, minlength=BUCKETS)
    roots = np.sqrt(counts).astype(np.float32)
    return roots / np.linalg.norm(roots)


def pack(row: np.ndarray) -> bytes:
    """Only the filled buckets of a vector: a text of a few pages fills about one in six."""
    filled = np.flatnonzero(row)
    packed = np.empty(len(filled), FILLED)
    packed["left"], packed["value"] = BUCKETS - filled, row[filled]
    return packed.tobytes()


def unpack(vectors: pa.ChunkedArray) -> np.ndarray:
    """Packed vectors as the rows of a matrix, each followed by a one for the bias."""
    rows = np.zeros((len(vectors), BUCKETS + 1), np.float32)
    rows[:, -1] = 1
    for row, vector in zip(rows, vectors, strict=True):
        packed = np.frombuffer(vector.as_buffer(), FILLED)
        row[BUCKETS - packed["left"].astype(int)] = packed["value"]
    return rows


def train_machine(rows: np.ndarray, sides: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss; ``sides`` are 1 or -1.

    The last column of ``rows`` holds ones, for the bias. Both sides weigh the same, however many rows they have. Minimised by
    accelerated gradient steps from zero, so equal input gives equal weights.
    """
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum()))
    weights = ahead = np.zeros(rows.shape[1])
    rate = 1 / (4 + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - sides * (rows @ ahead.astype(rows.dtype)))
        moved = ahead - rate * (penalty * ahead - 2 * (rows.T @ (share * sides * slack).astype(rows.dtype)))
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


class Duels:
    """One-versus-one machines over some classes."""

    def __init__(self, classes: list[str], weights: dict[tuple[str, str], np.ndarray]) -> None:
        self.classes = classes
        self.pairs = list(combinations(range(len(classes)), 2))
        self.weights = np.array([weights[classes[a], classes[b]] for a, b in self.pairs])

    def judge(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with the most support and its mean support (0 to 1)."""
        if not self.pairs:
            return np.zeros(len(rows), int), np.ones(len(rows))
        support = np.zeros((len(rows), len(self.classes)))
        margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
        for (a, b), margin in zip(self.pairs, margins.T, strict=True):
            first = 1 / (1 + np.exp(-4 * np.clip(margin, -9, 9)))
            support[:, a] += first
            support[:, b] += 1 - first
        best = support.argmax(axis=1)
        return best, support[np.arange(len(rows)), best] / (len(self.classes) - 1)


class LanguageModel:
    """Family machines, and for each family the machines of its languages."""

    def __init__(self, languages: list[str], weights: dict[tuple[str, str], np.ndarray]) -> None:
        members: dict[str, list[str]] = {}
        for language in languages:
            members.setdefault(family_of(language), []).append(language)
        self.families = Duels(sorted(members), weights)
        self.languages = [Duels(members[f], weights) for f in self.families.classes]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        found = [features(text) for text in texts]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = np.array([i for i, row in enumerate(found) if row is not None], int)
        if not len(known) or not self.families.classes:
            return names, scores.tolist()
        rows = np.array([found[i] for i in known])
        family, sure = self.families.judge(rows)
        for f in np.unique(family):
            own = family == f
            best, surer = self.languages[f].judge(rows[own])
            scores[known[own]] = sure[own] * surer
            for i, k in zip(known[own], best, strict=True):
                names[i] = self.languages[f].classes[k]
        return names, scores.tolist()


def _sample_vectors(labelled: DataFrame, languages: dict[str, int], sample: int) -> DataFrame:
    """``lang`` and ``vector`` of at most ``sample`` documents of each language."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ((lang.as_py(), features(text.as_py())) for lang, text in zip(*batch.columns, strict=True))
            kept = [(lang, pack(row)) for lang, row in found if row is not None]
            columns = [pa.array([k[i] for k in kept], kind) for i, kind in enumerate((pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "vector"])

    # Only about twice the sample is ranked: a hash is below a share of its range that often.
    order = F.xxhash64("doc_id")
    shares = F.create_map(*(F.lit(x) for lang, n in languages.items() for x in (lang, (2.0 * sample + 50) / n)))
    near = in_share(order, F.element_at(shares, F.col("lang")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    picked = labelled.where(near).withColumn("rank", rank).where(F.col("rank") <= sample)
    return picked.select("lang", "text").mapInArrow(scan, "lang string, vector binary")


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where one of them is null take no part.

    ``doc_id`` only decides which documents are in the sample. Without any
    labelled text the model calls every text unknown.
    """
    labelled = labelled.dropna(subset=["text", "lang"])
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return LanguageModel([], {})
    vectors = store(_sample_vectors(labelled, counts, sample), "language-sample")
    languages = sorted(r[0] for r in vectors.select("lang").distinct().collect())
    duels = []
    for a, b in combinations(sorted(set(map(family_of, languages))), 2):
        duels += [(a, b, lang, 1 if family_of(lang) == a else -1) for lang in languages if family_of(lang) in (a, b)]
    for a, b in combinations(languages, 2):
        if family_of(a) == family_of(b):
            duels += [(a, b, a, 1), (a, b, b, -1)]
    if not duels:
        return LanguageModel(languages, {})

    def fit(pair: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("side", "ascending"), ("vector", "ascending")])
        weights = train_machine(unpack(rows["vector"]), rows["side"].to_numpy())
        return pa.table({"a": [pair[0].as_py()], "b": [pair[1].as_py()], "weights": [weights.tobytes()]})

    table = labelled.sparkSession.createDataFrame(duels, "a string, b string, lang string, side int")
    fitted = vectors.join(table, "lang").groupBy("a", "b").applyInArrow(fit, "a string, b string, weights binary")
    return LanguageModel(languages, {(r["a"], r["b"]): np.frombuffer(r["weights"]) for r in fitted.collect()})


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole ``text``.

    Texts that are null or have no letter get ``und`` and 0. Columns of these
    two names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                names, scores = shared.value.predict(batch.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    [*batch.schema.names, "lang_pred", "score"],
                )

    schema = documents.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return documents.mapInArrow(scan, schema)

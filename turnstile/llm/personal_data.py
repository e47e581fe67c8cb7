"""Personal data in texts: exact rules, and a conditional random field beside them.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers
that are written in the usual way. A linear-chain conditional random field over
word shapes then finds what is written in other ways. It is trained on a small
table of labelled words and decoded by Viterbi for many passages at once.

Personal data of these kinds has a digit or an @. The field therefore looks at
every run of words with one of them, and two words on either side; all other
words are plain by definition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import in_share

KINDS = ("email", "ip", "card", "phone")
LABELS = ("plain", *KINDS)
#: Labelled passages used for training, chosen by a hash; and the documents they come from.
EXAMPLES, EXAMPLE_DOCUMENTS = 4000, 20000
#: Words on either side of a run, and the longest passage that is decoded as one.
CONTEXT, LONGEST = 2, 512
#: Buckets for word shapes.
SHAPES = 1 << 12

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# After a match comes no digit, so looking back for one loses nothing and keeps long runs of digits fast.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Letters become a or A, digits 9, and all else above ASCII counts as a letter.
_SHAPE = bytes(
    57 if 48 <= b <= 57 else 65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256)
)

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        host = _DOMAIN.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_valid(kind: str, piece: str) -> bool:
    """Whether a piece of text can be what its kind says, whatever way it is written."""
    digits = "".join(re.findall("[0-9]", piece))
    if kind == "email":
        return "@" in piece
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in re.findall("[0-9]+", piece)]
        return len(parts) == 4 and all(len(part) <= 3 and int(part) <= 255 for part in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def rule_spans(text: str) -> list[Span]:
    """Findings of the rules by kind and start; characters, end exclusive."""
    patterns = {"ip": _IP, "card": _CARD, "phone": _PHONE}
    found = [("email", a, b) for a, b in _emails(text)]
    return found + [(kind, *m.span()) for kind, p in patterns.items() for m in p.finditer(text) if is_valid(kind, m[0])]


class Shapes:
    """Numbers for word shapes, kept from text to text."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}
        self.buckets: list[int] = []
        self.marked: list[bool] = []

    def _add(self, shape: bytes) -> int:
        short = re.sub(rb"a+", b"a", re.sub(rb"A+", b"A", shape))[:64]
        hashed = 0
        for byte in short:
            hashed = (hashed * 31 + byte) % 2147483647
        self.buckets.append(1 + hashed % (SHAPES - 1))
        self.marked.append(b"9" in shape or b"@" in shape)
        self.known[shape] = len(self.known)
        return self.known[shape]

    def of(self, text: str) -> np.ndarray:
        get = self.known.get
        shapes = text.encode("utf-8", "replace").translate(_SHAPE).split()
        if len(self.known) > 1 << 18:
            self.__init__()
            get = self.known.get
        return np.array([n if (n := get(s)) is not None else self._add(s) for s in shapes], np.int64)

    def passages(self, text: str) -> list[tuple[int, np.ndarray]]:
        """First word and shape buckets of each passage worth decoding."""
        numbers = self.of(text)
        marked = np.flatnonzero(np.array(self.marked, bool)[numbers]) if len(numbers) else numbers
        if not len(marked):
            return []
        breaks = np.flatnonzero(np.diff(marked) > 2 * CONTEXT) + 1
        buckets, out = np.array(self.buckets), []
        for run in np.split(marked, breaks):
            first, last = max(0, run[0] - CONTEXT), min(len(numbers), run[-1] + CONTEXT + 1)
            out += [(a, buckets[numbers[a : min(a + LONGEST, last)]]) for a in range(first, last, LONGEST)]
        return out


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(r) for r in rows])
    table = np.zeros((len(rows), lengths.max() + 2), np.int64)
    table[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(rows)
    return table, lengths


class Field:
    """Weights of a word's, its left and its right neighbour's shape for each label, and of label pairs."""

    def __init__(self, shapes: np.ndarray, moves: np.ndarray) -> None:
        self.shapes, self.moves = shapes, moves

    def potentials(self, table: np.ndarray) -> np.ndarray:
        left, own, right = self.shapes
        return own[table[:, 1:-1]] + left[table[:, :-2]] + right[table[:, 2:]]

    def decode(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each passage, by Viterbi over all passages at once."""
        order = np.argsort([-len(r) for r in rows], kind="stable")
        table, lengths = _padded([rows[i] for i in order])
        scores = self.potentials(table)
        back = np.zeros(scores.shape, np.int8)
        best = scores[:, 0].copy()
        for t in range(1, scores.shape[1]):
            n = int((lengths > t).sum())
            paths = best[:n, :, None] + self.moves
            back[:n, t] = paths.argmax(axis=1)
            best[:n] = paths.max(axis=1) + scores[:n, t]
        labels = np.zeros(scores.shape[:2], np.int64)
        every = np.arange(len(rows))
        labels[every, lengths - 1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            n = int((lengths > t).sum())
            labels[:n, t - 1] = back[every[:n], t, labels[:n, t]]
        out: list = [None] * len(rows)
        for place, i in enumerate(order):
            out[i] = labels[place, : lengths[place]]
        return out


def _gradient(field: Field, table: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected label uses by position and label pair, over padded passages."""
    scores = field.potentials(table)
    inside = np.arange(scores.shape[1]) < lengths[:, None]
    weights = np.exp(scores - scores.max(axis=2, keepdims=True))
    weights[~inside] = 1.0
    moves = np.exp(field.moves)
    ahead, behind = np.empty_like(weights), np.ones_like(weights)
    for t in range(scores.shape[1]):
        now = weights[:, t] * (ahead[:, t - 1] @ moves if t else 1.0)
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(moves)
    for t in range(scores.shape[1] - 1, 0, -1):
        coming = weights[:, t] * behind[:, t]
        before = coming @ moves.T
        going = inside[:, t]
        joint = ahead[:, t - 1, :, None] * moves * coming[:, None]
        joint = joint[going] / joint[going].sum(axis=(1, 2), keepdims=True)
        pairs -= joint.sum(axis=0)
        np.add.at(pairs, (labels[going, t - 1], labels[going, t]), 1.0)
        behind[:, t - 1] = np.where(going[:, None], before / before.sum(axis=1, keepdims=True), 1.0)
    expected = ahead * behind
    uses = np.eye(len(LABELS))[labels] - expected / expected.sum(axis=2, keepdims=True)
    uses[~inside] = 0
    return uses, pairs


def train(examples: list[tuple[list[str], list[str]]], steps: int = 120, penalty: float = 1e-3) -> Field:
    """Fit the field to labelled passages: words, and one of ``LABELS`` for each.

    Maximises the likelihood by adaptive gradient steps from zero, so equal
    input gives equal weights. Without examples every word is plain.
    """
    shapes = np.zeros((3, SHAPES, len(LABELS)))
    field = Field(shapes, np.zeros((len(LABELS), len(LABELS))))
    examples = [e for e in examples if e[0]]
    if not examples:
        return field
    numbers = Shapes()
    rows = []
    for words, _ in examples:
        own = numbers.of(" ".join(words))
        rows.append(np.array(numbers.buckets)[own])
    table, lengths = _padded(rows)
    labels = np.zeros((len(rows), table.shape[1] - 2), np.int64)
    for row, (_, names) in zip(labels, examples, strict=True):
        row[: len(names)] = [LABELS.index(n) for n in names]
    squares = [np.full_like(shapes, 1e-8), np.full_like(field.moves, 1e-8)]
    for _ in range(steps):
        uses, pairs = _gradient(field, table, lengths, labels)
        slope = np.zeros_like(shapes)
        for position, near in enumerate((table[:, :-2], table[:, 1:-1], table[:, 2:])):
            for k in range(len(LABELS)):
                slope[position, :, k] = np.bincount(near.ravel(), uses[..., k].ravel(), SHAPES)
        for weights, change, square in ((field.shapes, slope, squares[0]), (field.moves, pairs, squares[1])):
            change = change / len(rows) - penalty * weights
            square += change**2
            weights += 0.5 * change / np.sqrt(square)
    return field


def _labelled(text: str, numbers: Shapes) -> Iterator[tuple[list[str], list[str]]]:
    """Passages of a text with the labels that the rules give."""
    passages = numbers.passages(text)
    if not passages:
        return
    words = [m.span() for m in _WORD.finditer(text)]
    ends = np.array([b for _, b in words])
    labels = ["plain"] * len(words)
    for kind, start, end in rule_spans(text):
        at = int(np.searchsorted(ends, start, "right"))
        while at < len(words) and words[at][0] < end:
            labels[at] = kind
            at += 1
    for first, row in passages:
        own = slice(first, first + len(row))
        yield [text[a:b][:200] for a, b in words[own]], labels[own]


def label_passages(documents: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """A small table of labelled passages: ``words`` and ``labels``, at most ``examples`` rows.

    The rules label passages from about ``EXAMPLE_DOCUMENTS`` documents, chosen
    by a hash of ``doc_id``. In half of the passages with a phone number its
    plus sign goes, so that the field learns numbers the rules don't know.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Shapes()
        for batch in batches:
            words, labels = [], []
            for text in batch.column(0):
                for own, names in _labelled(text.as_py() or "", numbers):
                    if "phone" in names and len("".join(own)) % 2:
                        own = [w.replace("+", "") if n == "phone" and len(w.strip("+")) else w for w, n in zip(own, names, strict=True)]
                    words.append(own)
                    labels.append(names)
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(words, kind), pa.array(labels, kind)], ["words", "labels"])

    share = min(1.0, EXAMPLE_DOCUMENTS / max(1, documents.count()))
    picked = documents.where(in_share(F.xxhash64("doc_id"), share)).select("text")
    passages = picked.mapInArrow(scan, "words array<string>, labels array<string>")
    return passages.orderBy(F.xxhash64(F.array_join("words", " ")), "words").limit(examples)


def _joined(text: str, first: int, labels: np.ndarray, words: list[tuple[int, int]]) -> Iterator[Span]:
    """Neighbouring words with one label as a span, without punctuation at its ends, if it is valid."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], labels, [0]])))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if labels[a]:
            start, end = words[first + a][0], words[first + b - 1][1]
            piece = text[start:end]
            start += len(piece) - len(piece.lstrip(".,;:!?\"'()[]<>|*#$%&"))
            end -= len(piece) - len(piece.rstrip(".,;:!?\"'()[]<>|*#$%&"))
            if start < end and is_valid(LABELS[labels[a]], text[start:end]):
                yield LABELS[labels[a]], start, end


def find_personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """Add ``rule_spans`` and ``more_spans`` to every row, from its whole ``text``.

    Both are arrays of kind, start and end (characters, end exclusive), ordered
    by kind as in ``KINDS`` and then by start. ``more_spans`` holds what the
    field found and no rule did. Null and empty texts have none. Columns of
    these two names are replaced.
    """
    documents = documents.drop("rule_spans", "more_spans")
    shared = documents.sparkSession.sparkContext.broadcast(field)
    at = documents.columns.index("text")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Shapes()
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(at)]
            sure = [rule_spans(t) for t in texts]
            passages = [(i, first, row) for i, t in enumerate(texts) for first, row in numbers.passages(t)]
            more: list[list[Span]] = [[] for _ in texts]
            words: tuple[int, list] = (-1, [])
            labels = shared.value.decode([p[2] for p in passages]) if passages else []
            for (i, first, _), found in zip(passages, labels, strict=True):
                if found.any():
                    if words[0] != i:
                        words = i, [m.span() for m in _WORD.finditer(texts[i])]
                    more[i] += _joined(texts[i], first, found, words[1])
            for own, known in zip(more, sure, strict=True):
                own[:] = _apart(own, known)
                own.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            both = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows], kind) for rows in (sure, more)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *both], [*batch.schema.names, "rule_spans", "more_spans"])

    none = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    return documents.mapInArrow(scan, documents.withColumns({"rule_spans": none, "more_spans": none}).schema)


def _apart(spans: list[Span], known: list[Span]) -> list[Span]:
    """Spans that touch no known one."""
    if not spans or not known:
        return spans
    taken = sorted((a, b) for _, a, b in known)
    reach = np.maximum.accumulate([b for _, b in taken])
    starts = [a for a, _ in taken]
    before = np.searchsorted(starts, [b for _, _, b in spans])
    return [s for s, n in zip(spans, before, strict=True) if not n or reach[n - 1] <= s[1]]

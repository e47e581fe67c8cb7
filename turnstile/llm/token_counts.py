"""Token counts that follow edits without encoding whole texts again.

Tokenisers of this kind first split a text into pre-tokens and then encode each
one alone. A document keeps a segment tree over its pre-tokens: each leaf is a
run of them with its number of characters and of tokens, and each inner node
holds the sums of its two children.

After an edit only a part is encoded again: from the leaf that holds the last
character before the edit that is no white space, to the first leaf behind it
where the old and the new splits meet. Nothing before or after can change. The
new leaves take the places of the old ones, and only the sums above them are
updated.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split into pre-tokens that the rank files are made for.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens in a leaf.
LEAF = 32

_EDITS = "array<struct<start:long,end:long,text:string>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Counter:
    """Splits texts into runs of pre-tokens and counts their tokens."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF) -> None:
        self.encoding = tiktoken.Encoding("counts", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.word_after_gap = regex.compile(r"\s\s\S")
        self.one, self.run = regex.compile(PRE_TOKEN), regex.compile(f"(?:{PRE_TOKEN}){{1,{leaf}}}+")

    def tokens(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))

    def tokens_between(self, text: str, start: int, end: int) -> int:
        """Tokens of ``text[start:end]``, which begins and ends between pre-tokens.

        White space before a word is split before its last sign, which an end
        of the text there would hide.
        """
        if self.word_after_gap.match(text, max(start, end - 2)) and end - start > 1:
            return self.tokens(text[start : end - 1]) + self.tokens(text[end - 1 : end])
        return self.tokens(text[start:end])

    def tree(self, text: str) -> np.ndarray:
        """Two rows, characters and tokens: node 1 is the root, node i has children 2i and 2i + 1."""
        runs = [m.span() for m in self.run.finditer(text)]
        leaves = 1 << max(0, len(runs) - 1).bit_length()
        tree = np.zeros((2, 2 * leaves), np.int64)
        tree[0, leaves : leaves + len(runs)] = [b - a for a, b in runs]
        tree[1, leaves : leaves + len(runs)] = [self.tokens_between(text, a, b) for a, b in runs]
        while leaves > 1:
            tree[:, leaves // 2 : leaves] = tree[:, leaves : 2 * leaves : 2] + tree[:, leaves + 1 : 2 * leaves : 2]
            leaves //= 2
        return tree

    def replace(self, text: str, tree: np.ndarray, start: int, end: int, new: str) -> tuple[str, int]:
        """Put ``new`` in place of ``text[start:end]``, update the tree, and say how many characters were encoded."""
        edited = text[:start] + new + text[end:]
        before = start - 1
        while before > 0 and text[before].isspace():  # how white space is split depends on all of it
            before -= 1
        first, begin = _leaf_at(tree, max(0, before))
        if begin and text[begin - 1] == "'":  # the edit may complete a contraction that starts there
            first, begin = _leaf_at(tree, begin - 1)
        last, old_end = _leaf_at(tree, max(0, end - 1))
        old_end += tree[0, last]
        last, at, shift, pieces = last + 1, begin, len(edited) - len(text), []
        leaves = tree.shape[1] // 2
        while True:
            while at < old_end + shift:
                piece = self.one.match(edited, at)
                pieces.append(piece.end() - at)
                at = piece.end()
            if at == old_end + shift or last == 2 * leaves:
                break
            old_end += tree[0, last]
            last += 1
        ends = begin + np.concatenate([[0], np.cumsum(pieces, dtype=np.int64)])
        cuts = ends[np.linspace(0, len(pieces), last - first + 1).astype(int)]
        tree[0, first:last] = np.diff(cuts)
        tree[1, first:last] = [self.tokens_between(edited, a, b) for a, b in itertools.pairwise(cuts.tolist())]
        low, high = first // 2, (last - 1) // 2
        while low:
            nodes = np.arange(low, high + 1)
            tree[:, nodes] = tree[:, 2 * nodes] + tree[:, 2 * nodes + 1]
            low, high = low // 2, high // 2
        return edited, int(at - begin)


def _leaf_at(tree: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf that holds a character (or the last leaf with any), and where it begins."""
    node, begin = 1, 0
    position = min(position, max(0, int(tree[0, 1]) - 1))
    while node < tree.shape[1] // 2:
        node *= 2
        if position >= begin + tree[0, node] and tree[0, node + 1]:
            begin += int(tree[0, node])
            node += 1
    return node, begin


def _with_columns(rows: DataFrame, types: dict[str, str], task: Callable[[], Callable[[dict], tuple]]) -> DataFrame:
    """Replace or add columns computed from each row by what ``task()`` returns, in the order of ``types``."""
    rows = rows.withColumns({name: F.col(name) if name in rows.columns else F.lit(None).cast(kind) for name, kind in types.items()})
    schema = rows.schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = task()
        for batch in batches:
            found = [each(row) for row in batch.select([n for n in ("text", "tree", "edits") if n in batch.schema.names]).to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            for i, name in enumerate(types):
                columns[name] = pa.array([f[i] for f in found], batch.schema.field(name).type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return rows.mapInArrow(scan, schema)


def count_tokens(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``n_tokens`` and ``tree`` to every row, from its whole ``text``.

    Null and empty texts have no tokens. Columns of these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def task() -> Callable[[dict], tuple]:
        counter = Counter(shared.value)

        def each(row: dict) -> tuple[int, bytes]:
            tree = counter.tree(row["text"] or "")
            return int(tree[1, 1] if tree.shape[1] > 1 else 0), tree.tobytes()

        return each

    return _with_columns(documents.drop("n_tokens", "tree"), {"n_tokens": "long", "tree": "binary"}, task)


def apply_edits(counted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply ``edits`` to ``text`` and bring ``n_tokens`` and ``tree`` up to date.

    ``counted`` comes from ``count_tokens`` and has a column ``edits``: an array
    of (``start``, ``end``, ``text``) in characters of the old text, in order
    and not overlapping; null means none. Adds ``n_encoded``, the characters
    that had to be encoded. A null text stays null and takes no edits.
    """
    shared = counted.sparkSession.sparkContext.broadcast(ranks)

    def task() -> Callable[[dict], tuple]:
        counter = Counter(shared.value)

        def each(row: dict) -> tuple[str | None, int, bytes, int]:
            text, encoded = row["text"], 0
            tree = np.frombuffer(row["tree"], np.int64).reshape(2, -1).copy()
            for edit in reversed((row["edits"] or []) if text is not None else []):
                text, more = counter.replace(text, tree, edit["start"], edit["end"], edit["text"] or "")
                encoded += more
            return text, int(tree[1, 1]), tree.tobytes(), encoded

        return each

    types = {"text": "string", "n_tokens": "long", "tree": "binary", "n_encoded": "long"}
    return _with_columns(counted.drop("n_encoded"), types, task)


def replacements(text: Column, pattern: str, new: str) -> Column:
    """Edits that put ``new`` in place of every match of ``pattern``."""
    wanted = regex.compile(pattern)

    @F.pandas_udf(_EDITS)
    def find(texts):
        return texts.map(
            lambda t: [{"start": m.start(), "end": m.end(), "text": new} for m in wanted.finditer(t)] if t else None
        )

    return find(text)

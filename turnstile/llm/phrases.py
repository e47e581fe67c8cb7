"""Phrases whose words belong together, mined with weighted acyclic automata.

Each block of texts turns its phrases into a count transducer: an acyclic
automaton whose arcs are words and whose states carry how often the words that
lead there occur. It is built from the sorted phrases, where a new state is
needed only at the word in which a phrase differs from the one before. Phrases
that start alike share their states, so counts travel in a fraction of the space
that the phrases themselves would take.

Transducers are cut into ranges of the hash of a phrase's first two words. The
union of all cuts of a range adds up the weights, and rare phrases go. To score a
phrase, the transducers are composed with the parts that it can be cut into,
which gives the counts of all parts.

Two words may begin so many phrases that one range would hold far more than the
others. Such pairs are found in a sample of the texts, and their phrases are dealt
by the third word as well. The slices are added up apart and joined once their
rare phrases are gone. What the sample misses costs only memory.

Words that are rare by themselves can't be in a frequent phrase. They end the
phrases around them early on, through a filter of bounded size that lets every
frequent word pass; the few rare ones that slip through cost only time.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.staging import store

#: Words in the longest phrase.
LONGEST = 4
#: Occurrences that make a phrase a candidate.
FREQUENT = 30
#: A phrase is dropped if so many hundredths of its occurrences lie in one longer candidate.
COVERED = 80
#: Phrases reported for each language.
REPORTED = 2000
#: Stands for an unknown language.
NO_LANGUAGE = "und"
#: Words in a block of texts, and in a range of phrases; both bound the memory of a task.
BLOCK, RANGE = 1 << 20, 1 << 20
#: Words in the sample that common pairs are looked for in, and the phrases in a slice of one.
SAMPLE, SHARE = 1 << 22, 1 << 18
#: Bits of the filter for frequent words: about 16 for each of them, up to this many.
MOST_BITS = 1 << 28
SLICE = 1 << 20
#: Ends a piece of text. The byte is in no text.
BREAK = b"\xff"

_PREPARED = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def pieces_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, and ``BREAK`` wherever punctuation or a line's end parts them."""
    return [] if text is None else text.encode("utf-8", "replace").translate(_PREPARED).replace(BREAK, b" \xff ").split()


def word_hashes(language: str, words: list[bytes]) -> np.ndarray:
    """The same numbers as Spark's ``xxhash64`` of language and word."""
    seed = xxhash.xxh64_intdigest(language.encode(), 42)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def count_words(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` in each ``lang``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for language, counts in found.items():
                counts.pop(BREAK, None)
                columns = [pa.array([language] * len(counts)), pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])
            found.clear()

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found.setdefault(language, Counter()).update(pieces_of(text.as_py()))
            if sum(map(len, found.values())) > BLOCK // 2:
                yield from flush()
        yield from flush()

    counted = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)), "text").mapInArrow(scan, "lang string, word binary, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def frequent_filter(frequent: DataFrame) -> np.ndarray:
    """Bits, packed into bytes, of which each row of ``frequent`` sets two."""
    bits = min(MOST_BITS, max(SLICE, 1 << (16 * frequent.count()).bit_length()))
    number = F.xxhash64("lang", "word")
    places = F.array(number.bitwiseAND(bits - 1), F.shiftrightunsigned(number, 32).bitwiseAND(bits - 1))

    def pack(part: pa.Table) -> pa.Table:
        own = np.zeros(SLICE, np.uint8)
        own[part["place"].to_numpy() % SLICE] = 1
        return pa.table({"slice": part["slice"][:1], "bits": pa.array([np.packbits(own).tobytes()], pa.binary())})

    placed = frequent.select(F.explode(places).alias("place")).withColumn("slice", F.floor(F.col("place") / SLICE))
    out = np.zeros(bits // 8, np.uint8)
    for number, packed in placed.groupBy("slice").applyInArrow(pack, "slice long, bits binary").collect():
        out[number * SLICE // 8 : (number + 1) * SLICE // 8] = np.frombuffer(packed, np.uint8)
    return out


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter lets words pass, by their hashes."""
    size = np.uint64(len(bits) * 8 - 1)
    found = np.ones(len(hashes), bool)
    for place in (hashes & size, (hashes >> np.uint64(32)) & size):
        found &= (bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    return found


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for two words, by their hashes."""
    return (first ^ (second >> np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)


def range_of(first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    """The range that phrases belong to, by the hashes of their first two words."""
    return ((mix(first, second) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def common_pairs(documents: DataFrame, total: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Pairs of words that begin more than ``SHARE`` phrases, by language: sorted numbers (see ``mix``) and slices.

    Estimated from about ``SAMPLE`` of the ``total`` words.
    """
    share = min(1.0, SAMPLE / max(1, total))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = pieces_of(text.as_py())
                found.setdefault(language, Counter()).update(p for p in zip(words, words[1:], strict=False) if BREAK not in p)
            for language, counts in found.items():
                columns = [pa.array([language] * len(counts)), *(pa.array([p[i] for p in counts], pa.binary()) for i in (0, 1)), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "first", "second", "n"])

    sample = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)), "text").sample(share, seed=1)
    counted = sample.mapInArrow(scan, "lang string, first binary, second binary, n long").groupBy("lang", "first", "second").agg(F.sum("n").alias("n"))
    found: dict[str, list] = {}
    for language, first, second, n in counted.where(F.col("n") > SHARE * share).collect():
        pair = mix(*(word_hashes(language, [bytes(w)]) for w in (first, second)))
        found.setdefault(language, []).append((int(pair[0]), -(-int(n / share) // SHARE)))
    return {k: (np.array([p for p, _ in sorted(v)], np.uint64), np.array([n for _, n in sorted(v)], np.uint64)) for k, v in found.items()}


def slice_of(pairs: np.ndarray, third: np.ndarray, common: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """The slice of phrases by their first two words (see ``mix``) and the hash of the third: 0 unless the pair is common."""
    if common is None:
        return np.zeros(len(pairs), np.int64)
    known, slices = common
    at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    return np.where(known[at] == pairs, 1 + (third >> np.uint64(8)) % slices[at], np.uint64(0)).astype(np.int64)


@dataclass
class Transducer:
    """Counts of phrases. ``levels[d]`` holds the states that ``d + 2`` words lead to.

    A state has a ``parent`` (for the first level, the phrase's first word), the
    word (``label``) on the arc from there, and a ``weight``. States are sorted by
    parent and label; words are numbered in the order of their bytes.
    """

    words: list[bytes]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def pack(self) -> tuple[list[int], bytes]:
        """Bytes of the words and states by level, and both compressed, equal bytes of all numbers together."""
        words = b" ".join(self.words)
        planes = [words]
        for parent, label, weight in self.levels:
            for numbers in (np.diff(parent, prepend=0), label, weight):
                planes.append(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())
        return [len(words), *(len(level[0]) for level in self.levels)], pa.compress(b"".join(planes), "zstd", asbytes=True)

    @classmethod
    def unpack(cls, sizes: list[int], packed: bytes) -> Transducer:
        at, sizes = sizes[0], sizes[1:]
        plain = pa.decompress(packed, at + sum(sizes) * 24, "zstd", asbytes=True)
        data, words, levels = np.frombuffer(plain, np.uint8), plain[:at].split(b" ") if at else [], []
        for size in sizes:
            numbers = np.ascontiguousarray(data[at : at + 24 * size].reshape(3, 8, size).transpose(0, 2, 1)).view("<i8")[..., 0]
            levels.append((np.cumsum(numbers[0]), numbers[1], numbers[2]))
            at += 24 * size
        return cls(words, levels)

    def cut(self, first: int, last: int) -> Transducer:
        """The part below the states ``first`` to ``last`` of the first level, with its own words."""
        levels, begin, end = [], first, last
        for depth, (parent, label, weight) in enumerate(self.levels):
            if depth:
                above = begin
                begin, end = np.searchsorted(parent, [begin, end])
                parent = parent - above
            levels.append((parent[begin:end], label[begin:end], weight[begin:end]))
        used, numbers = np.unique(np.concatenate([levels[0][0], *(level[1] for level in levels)]), return_inverse=True)
        ends = np.cumsum([0, len(levels[0][0]), *(len(level[0]) for level in levels)])
        named = [numbers[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        levels = [(parent if depth else named[0], named[depth + 1], weight) for depth, (parent, _, weight) in enumerate(levels)]
        return Transducer([self.words[i] for i in used.tolist()], levels)


def phrase_starts(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``symbols`` with an end after them, and the places where a phrase of two or more words begins."""
    padded = np.concatenate([symbols, np.full(LONGEST, -1)])
    return padded, np.flatnonzero((padded[:-1] >= 0) & (padded[1:] >= 0))


def build_transducer(symbols: np.ndarray, words: list[bytes], groups: np.ndarray | int = 0) -> Transducer:
    """Count all phrases of two or more words. ``symbols`` numbers the words in order; -1 lies between phrases.

    With ``groups``, a number for each place where a phrase begins, the phrases of
    each group are counted apart and lie together. A parent in the first level is
    then the group times the number of words, plus the first word.
    """
    padded, starts = phrase_starts(symbols)
    parents, levels = groups * len(words) + padded[starts], []
    for depth in range(1, LONGEST):
        going = padded[starts + depth] >= 0
        starts, parents = starts[going], parents[going]
        states, parents, weights = np.unique(parents * len(words) + padded[starts + depth], return_inverse=True, return_counts=True)
        levels.append((states // max(1, len(words)), states % max(1, len(words)), weights))
    return Transducer(words, levels)


def unite(parts: list[Transducer], least: int, least_pair: int | None = None) -> Transducer:
    """The union of transducers with their weights summed, without states below ``least``.

    ``least_pair`` is the limit for phrases of two words, if it is another.
    """
    words = sorted(set().union(*(part.words for part in parts)))
    number = {word: i for i, word in enumerate(words)}
    names = [np.fromiter(map(number.__getitem__, part.words), np.int64, len(part.words)) for part in parts]
    above, levels = names, []
    for depth in range(LONGEST - 1):
        parents = [known[part.levels[depth][0]] for known, part in zip(above, parts, strict=True)]
        keys = [np.where(p < 0, -1, p * len(words) + name[part.levels[depth][1]]) for p, name, part in zip(parents, names, parts, strict=True)]
        states, merged = np.unique(np.concatenate(keys), return_inverse=True)
        weights = np.zeros(len(states), np.int64)
        np.add.at(weights, merged, np.concatenate([part.levels[depth][2] for part in parts]))
        kept = (weights >= (least if depth or least_pair is None else least_pair)) & (states >= 0)
        moved = np.where(kept, np.cumsum(kept) - 1, -1)[merged]
        above = np.split(moved, np.cumsum([len(k) for k in keys])[:-1])
        levels.append((states[kept] // len(words), states[kept] % len(words), weights[kept]))
    return Transducer(words, levels).cut(0, len(levels[0][0]))


_PACKED = "lang string, part long, slice long, sizes array<long>, packed binary"


def _packed_row(language: str, part: int, number: int, counts: Transducer) -> pa.RecordBatch:
    sizes, packed = counts.pack()
    columns = [
        pa.array([language], pa.string()),
        pa.array([part], pa.int64()),
        pa.array([number], pa.int64()),
        pa.array([sizes], pa.list_(pa.int64())),
        pa.array([packed], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "part", "slice", "sizes", "packed"])


def _unpacked(table: pa.Table) -> Iterator[Transducer]:
    for sizes, packed in zip(table["sizes"].to_pylist(), table["packed"], strict=True):
        yield Transducer.unpack(sizes, packed.as_py())


def block_transducers(documents: DataFrame, bits: np.ndarray, ranges: dict[str, int], common: dict[str, tuple]) -> DataFrame:
    """A transducer for each block of texts, language, range of phrases and slice."""
    shared = documents.sparkSession.sparkContext.broadcast((bits, common))

    def cuts(language: str, numbers: dict[bytes, int], symbols: array) -> Iterator[pa.RecordBatch]:
        words = list(numbers)
        numbers.clear()
        hashes = word_hashes(language, words)
        good = np.flatnonzero(passes(shared.value[0], hashes)).tolist()
        good = np.array(sorted((i for i in good if words[i] != BREAK), key=words.__getitem__), np.int64)
        order = np.full(len(words), -1)
        order[good] = np.arange(len(good))
        hashes, words = hashes[good], [words[i] for i in good.tolist()]
        placed = order[np.frombuffer(symbols, np.int32)]
        padded, starts = phrase_starts(placed)
        if not len(starts):
            return
        first, second, third = (hashes[padded[starts + i]] for i in range(3))
        sliced = slice_of(mix(first, second), np.where(padded[starts + 2] < 0, np.uint64(0), third), shared.value[1].get(language))
        most = int(sliced.max()) + 1
        found, groups = np.unique(range_of(first, second, ranges.get(language, 1)) * most + sliced, return_inverse=True)
        del padded, starts, first, second, third, sliced
        whole = build_transducer(placed, words, groups)
        del placed, groups
        parent, label, weight = whole.levels[0]
        begins = np.searchsorted(parent, np.arange(len(found) + 1) * len(words)).tolist()
        whole.levels[0] = (parent % len(words), label, weight)
        for group, begin, end in zip(found.tolist(), begins, begins[1:], strict=False):
            yield _packed_row(language, *divmod(group, most), whole.cut(begin, end))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, tuple[dict[bytes, int], array]] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            while texts:
                language, (numbers, symbols) = texts.popitem()
                yield from cuts(language, numbers, symbols)

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                numbers, symbols = texts.setdefault(language, ({}, array("i")))
                words = pieces_of(text.as_py())
                symbols.extend([numbers.setdefault(w, len(numbers)) for w in words])
                symbols.append(numbers.setdefault(BREAK, len(numbers)))
                held += len(words) + 1
                if held > BLOCK:
                    yield from flush()
                    held = 0
        yield from flush()

    return documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)), "text").mapInArrow(scan, _PACKED)


def phrase_counts(
    documents: DataFrame, bits: np.ndarray, ranges: dict[str, int], common: dict[str, tuple], least: int = FREQUENT
) -> DataFrame:
    """One transducer per language and range with all phrases that occur ``least`` times or more."""

    def merge(key: tuple, blocks: pa.Table) -> pa.Table:
        language, part, number = (k.as_py() for k in key)
        # A slice has only some of a common pair's phrases, but all that begin with the same three words.
        united = unite(list(_unpacked(blocks)), least, 1 if number else least)
        return pa.Table.from_batches([_packed_row(language, part, number, united)])

    def join(key: tuple, slices: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_packed_row(key[0].as_py(), key[1].as_py(), 0, unite(list(_unpacked(slices)), least))])

    counts = block_transducers(documents, bits, ranges, common).groupBy("lang", "part", "slice").applyInArrow(merge, _PACKED)
    return counts.groupBy("lang", "part").applyInArrow(join, _PACKED) if common else counts


def _phrases(counts: Transducer) -> Iterator[tuple[tuple[bytes, ...], list[int]]]:
    """Every phrase with the weights along its way, from two words on."""
    above = [((counts.words[i],), []) for i in range(len(counts.words))]
    for parent, label, weight in counts.levels:
        above = [((*above[p][0], counts.words[w]), [*above[p][1], n]) for p, w, n in zip(parent.tolist(), label.tolist(), weight.tolist(), strict=True)]
        yield from above


def list_cuts(counts: DataFrame, ranges: dict[str, int]) -> DataFrame:
    """One row for each way to cut a phrase in two: after its first ``k`` of ``size`` words.

    ``l`` is the count of the first part (``head``) where it has more than one
    word, and ``part`` the range that holds such a ``rest``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, counted in zip(batch.column("lang").to_pylist(), _unpacked(pa.Table.from_batches([batch])), strict=True):
                hashes = dict(zip(counted.words, word_hashes(language, counted.words), strict=True))
                rows = [
                    (language, b" ".join(words), len(words), weights[-1], k, b" ".join(words[:k]), weights[k - 2] if k > 1 else None, b" ".join(words[k:]), words[k : k + 2])
                    for words, weights in _phrases(counted)
                    for k in range(1, len(words))
                ]
                starts = [r[8] if len(r[8]) == 2 else (r[8][0], r[8][0]) for r in rows]
                first, second = (np.array([hashes[s[i]] for s in starts], np.uint64) for i in (0, 1))
                alone = np.array([len(r[8]) == 1 for r in rows], bool)
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(_CUT_TYPES)]
                columns.append(pa.array(range_of(first, second, ranges.get(language, 1)), mask=alone))
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "a", "k", "head", "l", "rest", "part"])

    return counts.mapInArrow(scan, "lang string, phrase string, size long, a long, k long, head string, l long, rest string, part long")


_CUT_TYPES = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]


def compose(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The count ``n`` of each wanted phrase (``lang``, ``part``, ``phrase``), followed through its range's transducer."""

    def follow(key: tuple, counted: pa.Table, asked: pa.Table) -> pa.Table:
        phrases = asked["phrase"].to_pylist()
        found = np.zeros(len(phrases), np.int64)
        for transducer in _unpacked(counted):
            number = {word: i for i, word in enumerate(transducer.words)}
            paths = [[number.get(w, -1) for w in p.encode().split(b" ")] for p in phrases]
            length = np.array([len(p) for p in paths])
            steps = np.array([p + [-1] * (LONGEST - len(p)) for p in paths], np.int64).reshape(-1, LONGEST)
            at, alive = steps[:, 0], steps[:, 0] >= 0
            for depth, (parent, label, weight) in enumerate(transducer.levels):
                keys, step = parent * len(number) + label, steps[:, depth + 1]
                place = np.minimum(np.searchsorted(keys, at * len(number) + step), max(0, len(keys) - 1))
                alive = alive & (step >= 0) & (keys[place] == at * len(number) + step if len(keys) else False)
                ended = alive & (length == depth + 2)
                found[ended] = weight[place[ended]]
                at = place
        return pa.table({"lang": asked["lang"], "phrase": asked["phrase"], "n": pa.array(found)})

    keys = ["lang", "part"]
    return counts.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(follow, "lang string, phrase string, n long")


def _score(a: Column, parts: Column) -> Column:
    """Twice the share of a phrase among its parts' counts, in millionths rounded down; exact at any size."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), parts.cast("decimal(20,0)"))


def mine_phrases(documents: DataFrame, reported: int = REPORTED) -> DataFrame:
    """The phrases of each language that hold together best.

    Reads ``lang`` and ``text``; an unknown language counts as ``und``, and a null
    text is empty. Returns ``lang``, ``rank`` (from 1), ``phrase``, its
    occurrences ``a``, those of the two parts (``l`` and ``r``) at the cut that
    scores lowest, the language's words ``n`` and the ``score``. Phrases of two to
    four words that occur at least 30 times take part, unless a longer one covers
    80 of 100 of their occurrences. Ties go to the more frequent phrase, then to
    the order of their bytes. Repeated rows count as often as they occur.
    """
    words = store(count_words(documents), "phrase-words")
    frequent = words.where(F.col("n") >= FREQUENT)
    large = frequent.groupBy("lang").agg(F.sum("n").alias("n")).where(F.col("n") > RANGE).collect()
    ranges = {r["lang"]: -(-r["n"] // RANGE) for r in large}
    common = common_pairs(documents, sum(r["n"] for r in large)) if large else {}
    counts = store(phrase_counts(documents, frequent_filter(frequent), ranges, common), "phrase-counts")

    cuts = store(list_cuts(counts, ranges), "phrase-cuts")
    single = frequent.select("lang", F.col("word").cast("string").alias("phrase"), "n")
    parts = compose(counts, cuts.where("part is not null").select("lang", "part", F.col("rest").alias("phrase")).distinct()).unionByName(single)
    heads = single.select("lang", F.col("phrase").alias("head"), F.col("n").alias("_head"))
    rests = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = (
        cuts.join(heads, ["lang", "head"], "left").withColumn("l", F.coalesce("l", "_head")).join(rests, ["lang", "rest"])
        .withColumn("score", _score(F.col("a"), F.col("l") + F.col("r")))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    longer = cuts.where("k = 1 and size > 2").select("lang", F.col("rest").alias("phrase"), "a")
    longer = longer.unionByName(cuts.where("k = size - 1 and size > 2").select("lang", F.col("head").alias("phrase"), "a"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(f"_longer is null or 100 * _longer < {COVERED} * a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )

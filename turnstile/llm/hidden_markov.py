"""A hidden Markov language model of words, trained and applied on all documents.

Baum-Welch: every block of texts adds up the expected uses of each hidden state,
word and transition under the current model; the sums over all blocks give the
next model. A scaled forward recursion then computes the exact probability of a
text.

Every word has a probability of its own in each state. No task holds them for the
whole vocabulary: each block of texts has a list of its own words, and a table
holds one row for every word of every block. A pass over the texts adds up a
word's uses in each block, and a sum over the blocks brings the total back to all
of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import Rounds, freeing_shuffles, in_share, pick_rows

#: Hidden states.
STATES = 8
#: Passes over all training documents.
PASSES = 2
#: Documents that give one piece each to the first guess, and the passes over those pieces.
FIRST_PIECES, FIRST_PASSES = 2000, 20
#: Words in a piece. Training starts anew at each piece; scoring joins the pieces exactly.
PIECE = 256
#: Pieces computed together; bounds the memory.
TOGETHER = 1024
#: Words after which a block of texts ends. A block and the model of its words are held in memory.
BLOCK = 9 << 18
#: Words of blocks that are added up together.
PART = 1 << 19
#: What each word counts for in all states together besides its uses, in words.
PRIOR = 0.5
#: Steps to which the share of a state in a word's uses is rounded. A byte holds it, and a long those of up to eight states.
GRAIN = 255
#: Takes the place of a word at the end of each text.
END = b""

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return [] if text is None else text.encode("utf-8", "replace").translate(_LOWER).split()


class Numbers(dict):
    """Numbers words in the order they come, and lists the new ones in ``fresh``."""

    def __init__(self) -> None:
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number


def pack(numbers: list[int]) -> bytes:
    """Numbers as bytes: all lowest bytes first, so that the high ones, mostly zero, compress well."""
    return np.array(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def encode(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``symbols``, the numbers of its words within a block of texts.

    Adds ``block``, ``fresh`` (the words that are new to the block) and ``known``
    (how many came before them). Columns of these four names are replaced. Store
    the result before using it, so that the numbers hold.
    """
    documents = documents.drop("symbols", "block", "fresh", "known")
    at = documents.columns.index("text")
    names = [n for n in documents.columns if n != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, numbers = TaskContext.get().partitionId() << 32, 0, Numbers()
        for batch in batches:
            symbols, blocks, fresh, known = [], [], [], []
            for text in batch.column(at):
                if size >= BLOCK:
                    block, size, numbers = block + 1, 0, Numbers()
                known.append(len(numbers))
                found = [numbers[w] for w in (*words_of(text.as_py()), END)]
                size += len(found)
                symbols.append(pack(found))
                blocks.append(block)
                fresh.append(numbers.fresh)
                numbers.fresh = []
            kept = [batch.column(batch.schema.get_field_index(n)) for n in names]
            added = [pa.array(symbols, pa.binary()), pa.array(blocks, pa.int64()), pa.array(fresh, pa.list_(pa.binary())), pa.array(known, pa.int32())]
            yield pa.RecordBatch.from_arrays([*kept, *added], [*names, "symbols", "block", "fresh", "known"])

    kinds = [f"`{n}` {documents.schema[n].dataType.simpleString()}" for n in names]
    return documents.mapInArrow(scan, ", ".join([*kinds, "symbols binary, block long, fresh array<binary>, known int"]))


@dataclass
class Model:
    """Probabilities of states at the start, anywhere and after each state, and what the words' table adds up to."""

    start: np.ndarray
    anywhere: np.ndarray
    moves: np.ndarray
    totals: np.ndarray  # uses of each state
    tokens: int
    distinct: int

    def emits(self, uses: np.ndarray) -> np.ndarray:
        """Probabilities of words (rows) in each state by their uses, and a last row of ones for padding.

        All unseen words together count as one more word.
        """
        prior = PRIOR * self.anywhere
        found = np.ones((len(uses) + 1, len(prior)))
        np.add(uses, prior, out=found[:-1])
        found[:-1] /= self.totals + prior * (self.distinct + 1)
        return found

    def shares(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words by their plain counts."""
        return (counts + PRIOR) / (self.tokens + PRIOR * (self.distinct + 1))


def fit_model(totals: np.ndarray, moves: np.ndarray, start: np.ndarray, tokens: int, distinct: int) -> Model:
    """The model with the highest likelihood for expected counts, slightly smoothed."""
    return Model(
        (start + 1) / (start + 1).sum(),
        (totals + 1) / (totals + 1).sum(),
        (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
        totals,
        tokens,
        distinct,
    )


def pieces_of(texts: list[np.ndarray], padding: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces as rows, padded at the end; each one's length, and the text it belongs to."""
    cut = [(i, t[a : a + PIECE]) for i, t in enumerate(texts) for a in range(0, len(t), PIECE)]
    lengths = np.array([len(p) for _, p in cut])
    rows = np.full((len(cut), PIECE), padding, np.int32)
    rows[np.arange(PIECE) < lengths[:, None]] = np.concatenate(texts) if texts else []
    return rows, lengths, np.array([i for i, _ in cut])


def expected_counts(
    model: Model, emits: np.ndarray, rows: np.ndarray, lengths: np.ndarray, first: np.ndarray, uses: np.ndarray | None = None
) -> tuple:
    """Forward and backward over pieces: expected symbol uses, moves and starts by state.

    The uses are added to ``uses`` if it is given, without a second array of its size.
    """
    order = np.argsort(-lengths, kind="stable")
    rows, lengths, first = rows[order], lengths[order], first[order]
    longest, states = int(lengths[0]), len(model.start)
    going = [int((lengths > t).sum()) for t in range(longest)]
    ahead = np.zeros((longest, len(rows), states))
    scale = np.ones((longest, len(rows), 1))
    now = np.where(first[:, None], model.start, model.anywhere)
    for t in range(longest):
        n = going[t]
        now = (now[:n] if t == 0 else now[:n] @ model.moves) * emits[rows[:n, t]]
        scale[t, :n] = now.sum(axis=1, keepdims=True)
        now = now / scale[t, :n]
        ahead[t, :n] = now
    moves = np.zeros((states, states))
    behind = np.ones((len(rows), states))
    for t in range(longest - 1, 0, -1):
        n = going[t]
        coming = behind[:n] * emits[rows[:n, t]] / scale[t, :n]
        moves += ahead[t - 1, :n].T @ coming
        ahead[t, :n] *= behind[:n]
        behind[:n] = coming @ model.moves.T
    ahead[0] *= behind
    inside = rows[:, :longest].T
    # Each state's uses lie together in memory, which makes them fast to write and to add up.
    uses = np.zeros((states, len(emits) - 1)).T if uses is None else uses
    for k in range(states):
        uses[:, k] += np.bincount(inside.ravel(), ahead[..., k].ravel(), len(emits))[:-1]
    return uses, moves * model.moves, ahead[0][first].sum(axis=0)


def first_pieces(documents: DataFrame) -> list[list[bytes]]:
    """One piece of each of ``FIRST_PIECES`` documents, chosen by a hash of ``doc_id`` and text."""
    total = documents.count()
    rows = documents.select(F.xxhash64("doc_id", "text").alias("hash"), "text")
    near = rows.where(in_share(F.col("hash"), (2.0 * FIRST_PIECES + 50) / max(1, total)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = [*words_of(text.as_py()), END]
                begin = number % -(-len(words) // PIECE) * PIECE
                pieces.append(words[begin : begin + PIECE])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pieces, pa.list_(pa.binary()))], ["hash", "piece"])

    picked = pick_rows(near.mapInArrow(cut, "hash long, piece array<binary>"), F.col("hash"), FIRST_PIECES, total)
    return [[bytes(w) for w in r["piece"]] for r in picked.collect()]


def first_model(pieces: list[list[bytes]], states: int) -> tuple[Model, list[bytes], np.ndarray]:
    """Train on a few pieces, from states that start with random ones; also the words and their uses."""
    random = np.random.default_rng(7)
    numbers = Numbers()
    rows, lengths, _ = pieces_of([np.array([numbers[w] for w in p]) for p in pieces], -1)
    rows[rows < 0] = len(numbers)
    uses = np.zeros((len(numbers) + 1, states))
    if len(rows):
        owner = np.broadcast_to(random.integers(0, states, len(rows))[:, None], rows.shape)
        np.add.at(uses, (rows, owner), 1.0)
    uses, tokens = uses[:-1], int(lengths.sum())
    model = fit_model(uses.sum(axis=0), 50.0 * np.eye(states), np.ones(states), tokens, len(numbers))
    for _ in range(FIRST_PASSES if len(rows) else 0):
        uses, moves, start = expected_counts(model, model.emits(uses), rows, lengths, np.ones(len(rows), bool))
        model = fit_model(uses.sum(axis=0), moves, start, tokens, len(numbers))
    return model, list(numbers), uses


def pack_shares(uses: np.ndarray) -> np.ndarray:
    """The share of each state in every word's uses, as one long per word."""
    shares = np.zeros((len(uses), 8), np.uint8)
    scale = GRAIN / np.maximum(uses.sum(axis=1), 1e-300)
    for k in range(uses.shape[1]):
        shares[:, k] = np.round(uses[:, k] * scale)
    return shares.view("<i8").ravel()


def read_uses(words: pa.Table, size: int, states: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts, and uses in each state, by a word's number in its block; words without a row have none."""
    counts, uses = np.zeros(size, np.int64), np.zeros((size, states))
    at, n = words["at"].to_numpy(), words["n"].to_numpy()
    counts[at] = n
    shares = np.ascontiguousarray(words["states"].to_numpy(), "<i8").view(np.uint8).reshape(-1, 8)[:, :states]
    for k in range(states):
        uses[at, k] = n * (shares[:, k] / GRAIN)
    return counts, uses


def counter(shared: Broadcast, states: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that adds up expected counts over a block of texts under the shared model."""

    def gather(texts: pa.Table, words: pa.Table) -> pa.Table:
        fresh = texts["fresh"].combine_chunks().take(pa.array(np.argsort(texts["known"].to_numpy(), kind="stable"))).flatten()
        current, size = shared.value, len(fresh)
        emits = current.emits(read_uses(words, size, states)[1])
        numbers = [unpack(s.as_py()) for s in texts["symbols"].drop_null()]
        counts = np.zeros(size, np.int64)
        for at in range(0, len(numbers), TOGETHER):
            counts += np.bincount(np.concatenate(numbers[at : at + TOGETHER]), minlength=size)
        rows, lengths, text = pieces_of(numbers, size)
        del numbers
        first = np.diff(text, prepend=-1) != 0
        uses, moves, start = np.zeros((states, size)).T, np.zeros((states, states)), np.zeros(states)
        for at in range(0, len(rows), TOGETHER):
            part = slice(at, at + TOGETHER)
            _, more_moves, more_start = expected_counts(current, emits, rows[part], lengths[part], first[part], uses)
            moves += more_moves
            start += more_start
        del emits, rows
        # Rows without a word carry the starts (at 0) and the moves from each state.
        model = np.vstack([start, moves])
        columns = {
            "block": pa.array(np.full(size + len(model), texts["block"][0].as_py())),
            "word": pa.concat_arrays([fresh, pa.nulls(len(model), pa.binary())]),
            "at": pa.array(np.concatenate([np.arange(size), np.arange(len(model))]).astype(np.int32)),
            "n": pa.array(np.concatenate([counts, np.zeros(len(model), np.int64)])),
            "states": pa.array(np.concatenate([pack_shares(uses), np.zeros(len(model), np.int64)])),
            "moves": pa.array([None] * size + model.tolist(), pa.list_(pa.float64())),
        }
        return pa.table(columns)

    return gather


def total_uses(found: DataFrame, states: int) -> DataFrame:
    """Give every word of every block its uses in all blocks; ``lead`` marks one row of each word.

    Words are dealt into as many parts as keep each at about ``PART`` rows.
    """
    rows = found.where("word is not null").select("word", "block", "at", "n", "states")
    parts = -(-rows.count() // PART) or 1

    def add_up(part: pa.Table) -> pa.Table:
        word = part["word"].combine_chunks().dictionary_encode().indices.to_numpy()
        n = np.bincount(word, part["n"].to_numpy())
        shares = np.ascontiguousarray(part["states"].to_numpy(), "<i8").view(np.uint8).reshape(-1, 8)[:, :states]
        uses = np.stack([np.bincount(word, part["n"].to_numpy() * shares[:, k]) for k in range(states)], axis=1)
        lead = np.zeros(len(word), bool)
        lead[np.unique(word, return_index=True)[1]] = True
        columns = {"block": part["block"], "at": part["at"], "n": n[word].astype(np.int64), "states": pack_shares(uses)[word], "lead": lead}
        return pa.table(columns).filter(pa.array(n[word] > 0))

    dealt = rows.groupBy(F.pmod(F.xxhash64("word"), F.lit(parts)).alias("part"))
    return dealt.applyInArrow(add_up, "block long, at int, n long, states long, lead boolean")


def sum_states(words: DataFrame, states: int) -> tuple[int, int, np.ndarray]:
    """All uses of words, how many words there are, and the uses in each state."""
    lead = words.where("lead")
    shares = [F.sum(F.col("n") * F.shiftrightunsigned("states", 8 * k).bitwiseAND(F.lit(255))) for k in range(states)]
    tokens, distinct, *sums = (value or 0 for value in lead.agg(F.sum("n"), F.count("*"), *shares).first())
    return tokens, distinct, np.array(sums) / GRAIN


def train(encoded: DataFrame, seen: Column, pieces: list[list[bytes]], states: int = STATES, passes: int = PASSES) -> tuple[Model, DataFrame]:
    """Baum-Welch over all rows of ``encoded`` where ``seen`` is true, from a first guess by ``pieces``.

    Also returns the words of each block: the number there (``at``), the count
    ``n`` in all blocks, and the shares of the ``states``, up to eight. Without any
    row all states are alike.
    """
    spark = encoded.sparkSession
    model, known, uses = first_model(pieces, states)
    guess = pa.table({"word": pa.array(known, pa.binary()), "n": np.round(uses.sum(axis=1)).astype(np.int64), "states": pack_shares(uses)})
    listed = encoded.select("block", "known", F.posexplode("fresh").alias("pos", "word"))
    # The guess holds at most the words of FIRST_PIECES pieces, so it fits any executor.
    words = listed.join(F.broadcast(spark.createDataFrame(guess)), "word").select("block", (F.col("known") + F.col("pos")).alias("at"), "n", "states")
    texts = encoded.select("block", F.when(seen, F.col("symbols")).alias("symbols"), "fresh", "known")
    kinds = "block long, word binary, at int, n long, states long, moves array<double>"
    block_uses, all_uses = Rounds(spark, "word-uses"), Rounds(spark, "word-states")
    with freeing_shuffles(spark):
        for _ in range(passes):
            shared = spark.sparkContext.broadcast(model)
            counted = texts.groupBy("block").cogroup(words.withColumnRenamed("block", "of_block").groupBy("of_block")).applyInArrow(counter(shared, states), kinds)
            found = block_uses.store(counted)
            words = all_uses.store(total_uses(found, states))
            moved = found.where("word is null").select("at", F.posexplode("moves").alias("to", "value"))
            own = np.zeros((states + 1, states))
            for row in moved.groupBy("at", "to").agg(F.sum("value")).collect():
                own[row[0], row[1]] = row[2]
            block_uses.clear()
            tokens, distinct, sums = sum_states(words, states)
            model = fit_model(sums, own[1:], own[0], tokens, distinct)
    return model, words.drop("lead")


def log_likelihoods(model: Model, emits: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each text's exact probability.

    The forward recursion is linear, so each piece gives a matrix from the
    states before it to those after it, and a text's matrices are applied in
    order. A long text takes no more steps than a short one.
    """
    states = len(model.start)
    rows, _, text = pieces_of(texts, len(emits) - 1)
    first = np.diff(text, prepend=-1) != 0
    out, now = np.zeros(len(texts)), model.start
    for at in range(0, len(rows), TOGETHER):
        part, fresh = rows[at : at + TOGETHER], first[at : at + TOGETHER]
        steps = np.where(fresh[:, None, None], np.eye(states), model.moves) * emits[part[:, 0]][:, None]
        logs = np.zeros(len(part))
        for t in range(1, PIECE):
            steps = (steps.reshape(-1, states) @ model.moves).reshape(steps.shape) * emits[part[:, t]][:, None]
            if t % 8 == 0 or t == PIECE - 1:
                total = steps.sum(axis=(1, 2))
                steps /= total[:, None, None]
                logs += np.log(total)
        for i, owner in enumerate(text[at : at + TOGETHER]):
            now = (model.start if fresh[i] else now) @ steps[i]
            total = now.sum()
            now = now / total
            out[owner] += logs[i] + np.log(total)
    return out


def score(encoded: DataFrame, model: Model, words: DataFrame) -> DataFrame:
    """Replace what ``encode`` added by the scores of each row of ``encoded``; ``model`` and ``words`` are from ``train``.

    Adds ``n_tokens`` and ``n_known`` (words and the end of the text),
    ``base_score`` (log10 probability under smoothed word counts) and
    ``score`` (log10 probability under the model). Rows that repeat, or have no
    ``doc_id``, are scored like any other.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    names = [n for n in encoded.columns if n not in ("symbols", "block", "fresh", "known")]
    states = len(model.start)

    def scan(texts: pa.Table, words: pa.Table) -> pa.Table:
        current = shared.value
        numbers = [unpack(s.as_py()) for s in texts["symbols"]]
        lengths = np.array([len(t) for t in numbers])
        begins, tokens = np.cumsum(lengths) - lengths, np.concatenate(numbers)
        counts, uses = read_uses(words, int(tokens.max()) + 1, states)
        found = {
            "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64)[tokens], begins)),
            "base_score": pa.array(np.add.reduceat(np.log10(current.shares(counts))[tokens], begins)),
            "score": pa.array(log_likelihoods(current, current.emits(uses), numbers) / np.log(10)),
        }
        return pa.table([*(texts[n] for n in names), *found.values()], [*names, *found])

    kinds = [f"`{n}` {encoded.schema[n].dataType.simpleString()}" for n in names]
    return (
        encoded.drop("fresh", "known").groupBy("block").cogroup(words.withColumnRenamed("block", "of_block").groupBy("of_block"))
        .applyInArrow(scan, ", ".join([*kinds, "n_tokens long, n_known long, base_score double, score double"]))
    )

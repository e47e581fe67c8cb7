"""Near-duplicates by word shingles: min-max hashing proposes, full sets decide.

Every hash function orders a document's shingles, and both ends of that order
are kept, the minimum and the maximum. Each is equal for two documents with the
probability of their Jaccard similarity, so one pass over the shingles gives two
values of a signature. Values are banded: documents that agree in all values of
a band share a bucket. At the default threshold, two similar documents miss each
other in all bands with a probability below one in a million.

Links are confirmed on the full shingle sets, in two steps. First each member of
a bucket is compared with the bucket's most central member, which settles nearly
all groups of copies. Buckets whose other members are still in different groups
go on: these are compared with each other in blocks of bounded size, however
large the bucket is. A block gives at most one link per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import store
from turnstile.plans.groups import connected_components

#: Words in a shingle.
SHINGLE = 3
#: Least similarity of linked documents, in hundredths: shared shingles over all shingles.
SIMILAR = 85
#: Signature: bands, and hash functions in each; each function gives two values.
BANDS, FUNCTIONS = 48, 4
#: Shingles hashed at once; bounds the memory for a long text.
CHUNK = 1 << 12
#: Members, and their shingles, in a block of a bucket that is compared with one other block.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 22

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_RANDOM = np.random.default_rng(11)
_TURNS = _RANDOM.integers(0, 1 << 31, BANDS * FUNCTIONS, np.uint32) * 2 + 1
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * FUNCTIONS, np.uint32)
_MIXERS = _RANDOM.integers(0, 1 << 63, (BANDS, 2 * FUNCTIONS), np.uint64) * 2 + 1


def shingle_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words lie between ASCII white space, with A-Z lower-cased. Fewer words than
    a shingle has are one shingle; a text without words has none.
    """
    words = [] if text is None else text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    pieces = map(joined.__getitem__, map(slice, starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist()))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(7)), np.uint64))


def signature_bands(hashes: np.ndarray) -> np.ndarray:
    """One number for each band: a digest of its minima and maxima."""
    low = np.full(len(_TURNS), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(_TURNS), np.uint32)
    short = hashes.astype(np.uint32)
    for at in range(0, len(short), CHUNK):
        ordered = short[at : at + CHUNK, None] * _TURNS + _SHIFTS
        low, high = np.minimum(low, ordered.min(axis=0)), np.maximum(high, ordered.max(axis=0))
    ends = np.concatenate([low.reshape(BANDS, -1), high.reshape(BANDS, -1)], axis=1).astype(np.uint64)
    mixed = (ends * _MIXERS).sum(axis=1, dtype=np.uint64)
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIXERS[:, 0]).view(np.int64)


def add_signatures(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a hash of the whole set) and ``bands`` of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle) for text in batch.column(1)]
            ids = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            bands = pa.array([signature_bands(s) if len(s) else None for s in sets], pa.list_(pa.int64()))
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(ids), bands], ["doc_id", "n_shingles", "set_id", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_shingles long, set_id long, bands array<long>")


def shared_buckets(sets: DataFrame) -> DataFrame:
    """``bucket``, ``set_id``, ``n_shingles`` and the bucket's ``members`` where different sets share a bucket."""
    entries = sets.select("set_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return entries.join(shared, "bucket")


def read_sets(documents: DataFrame, wanted: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``set_id`` and ``shingles`` for the sets in ``wanted``, from one document (``first``) of each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle) for text in batch.column(0)]
            ids = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(ids), shingles], ["set_id", "shingles"])

    texts = documents.join(wanted.select("first").distinct(), F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").select("text")
    found = texts.mapInArrow(scan, "set_id long, shingles array<long>")
    # Rows that share a doc_id bring sets that nobody wants, or one set twice.
    return found.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def _similar(shared: Column, one: Column, other: Column) -> Column:
    return shared * 100 >= (one + other - shared) * SIMILAR


def central_links(buckets: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links ``u < v`` between each bucket's members and its most central one; also the buckets with their ``centre``.

    The most central set is the one that meets the most others over all buckets.
    """
    meets = buckets.groupBy("set_id").agg(F.sum("members").alias("meets"))
    centres = buckets.join(meets, "set_id").groupBy("bucket").agg(F.max(F.struct("meets", "set_id"))["set_id"].alias("centre"))
    placed = store(buckets.join(centres, "bucket").select("bucket", "set_id", "n_shingles", "centre"), "minmax-buckets")
    pairs = placed.where("set_id <> centre").select("set_id", "centre").distinct()
    others = sets.select(F.col("set_id").alias("centre"), F.col("shingles").alias("_others"))
    compared = pairs.join(sets, "set_id").join(others, "centre")
    alike = _similar(F.size(F.array_intersect("shingles", "_others")), F.size("shingles"), F.size("_others"))
    return store(compared.where(alike).select(F.least("set_id", "centre").alias("u"), F.greatest("set_id", "centre").alias("v")), "minmax-links"), placed


def link_block(sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links (positions) that connect all similar sets of different groups, one per set at most."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, names, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), sizes)
    common = uses[names] > 1
    order = np.argsort(names[common], kind="stable")
    owner, names = owner[common][order], names[common][order]
    names = np.cumsum(np.diff(names, prepend=names[:1]) != 0) if len(names) else names
    shared = np.zeros((count, count), np.float32)
    for first in range(0, int(names[-1]) + 1 if len(names) else 0, CHUNK):
        a, b = np.searchsorted(names, [first, first + CHUNK])
        holds = np.zeros((count, int(names[b - 1]) - first + 1), np.float32)
        holds[owner[a:b], names[a:b] - first] = 1
        shared += holds @ holds.T
    shared = shared.astype(np.int64)
    alike = shared * 100 >= (sizes[:, None] + sizes - shared) * SIMILAR
    alike &= groups[:, None] != groups
    label, before = np.arange(count), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(alike, label, count).min(axis=1))
    return [(int(low), i) for i, low in enumerate(label.tolist()) if low != i]


def remaining_links(placed: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between the members of a bucket that its central one left in different groups.

    ``groups`` gives each set's group so far. Of buckets with the same members
    only one is looked at. A large bucket is dealt into blocks, and every two
    blocks meet in one task.
    """
    members = placed.join(groups, "set_id")
    group = F.when(F.col("set_id") != F.col("centre"), F.col("group_id"))
    open_buckets = members.groupBy("bucket").agg(
        F.min(group).alias("_low"), F.max(group).alias("_high"), F.bit_xor(F.xxhash64("set_id")).alias("_members"), F.count("*").alias("_count"), F.sum("n_shingles").alias("_size")
    )
    chosen = open_buckets.where("_low < _high").groupBy("_members", "_count", "_size").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.greatest(F.col("_count") / BLOCK, F.col("_size") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    rows = (
        members.where("set_id <> centre").join(chosen, "bucket")
        .withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
        .select("bucket", F.least("_own", "_other").alias("a"), F.greatest("_own", "_other").alias("b"), "set_id", "group_id")
    )

    def compare(block: pa.Table) -> pa.Table:
        ids = block["set_id"].to_numpy()
        found = link_block([s.values.to_numpy() for s in block["shingles"]], block["group_id"].to_numpy())
        ends = np.array(found, np.int64).reshape(-1, 2)
        one, other = ids[ends[:, 0]], ids[ends[:, 1]]
        return pa.table({"u": np.minimum(one, other), "v": np.maximum(one, other)})

    return store(rows.join(sets, "set_id").groupBy("bucket", "a", "b").applyInArrow(compare, "u long, v long").distinct(), "minmax-rest")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked when they share at least 85 of 100 of the distinct
    shingles that the two have together. ``component_id`` is the smallest
    ``doc_id`` that links lead to, and that document is the one to keep. Null
    texts and texts without words are linked with nothing. Repeated rows stay
    and share a component. A null ``doc_id`` names no component and is not
    kept; without any other id its component is null.
    """
    spark = documents.sparkSession
    marked = store(add_signatures(documents, shingle), "minmax-signatures")
    filled = marked.where("n_shingles > 0")
    known = store(filled.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")), "minmax-sets")
    buckets = store(shared_buckets(known), "minmax-shared")
    wanted = known.join(buckets.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "first")
    sets = store(read_sets(documents, wanted, shingle), "minmax-shingles")

    links, placed = central_links(buckets, sets)
    alone = wanted.select(F.col("set_id").alias("u"), F.col("set_id").alias("v"))
    groups = store(connected_components(spark, links.unionByName(alone)).withColumnRenamed("node", "set_id"), "minmax-groups")
    more = remaining_links(placed, sets, groups)
    if not more.isEmpty():
        so_far = groups.select(F.col("group_id").alias("u"), F.col("set_id").alias("v"))
        groups = connected_components(spark, so_far.unionByName(more)).withColumnRenamed("node", "set_id")

    joined = known.select("set_id", "first").join(groups, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    smallest = joined.groupBy("group_id").agg(F.min("first").alias("component_id"))
    components = joined.join(smallest, "group_id").select("set_id", "component_id")
    named = marked.join(components, "set_id", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    )

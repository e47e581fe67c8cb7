"""SimHash near-duplicates through a grid of segment popcounts.

A fingerprint's 64 bits are cut into 16 segments of 4 bits, and the number of
set bits in each gives a point in a 16-dimensional grid. Each differing bit
moves that point by at most one step, so the Manhattan distance of two points
never exceeds the bit distance of their fingerprints.

Two points at most two steps apart have a cell in common among the cells within
one step of each. That is the range join: every fingerprint enters its own cell
and the neighbouring ones, and only cells that two different fingerprints enter
go on. There each fingerprint is verified exactly. It flips the one bit that
leads into the cell, and two fingerprints that meet at the same 64 bits differ
in at most two. At most 65 fingerprints can meet at one such value, so even a
group of near copies with most of the rows makes no large group, no pairs, and
as many links as it has members, times a constant.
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

SHINGLE = 3
HASH_SEED = 42
SEGMENT_BITS = 4
#: Shingles whose bits are counted at once; bounds the memory for a long text.
CHUNK = 1 << 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's 64-bit SimHash; 0 without words.

    Words are separated by ASCII white space and A-Z are lower-cased. Every
    shingle counts as often as it occurs. A bit is set if more than half of the
    shingle hashes have it.
    """
    words = [] if text is None else text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    firsts, lasts = starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(firsts), CHUNK):
        pieces = (joined[a:b] for a, b in zip(firsts[at : at + CHUNK], lasts[at : at + CHUNK], strict=True))
        hashes = np.array(list(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED))), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(firsts), bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            signed = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, fingerprint long")


def _shifted(function: str, bits: Column, places: Column) -> Column:
    """A shift by a column; the functions of the same names take only a number."""
    return F.call_function(function, bits, places)


def segment_popcounts(bits: Column) -> Column:
    """Set bits of each 4-bit segment, in the same 4 bits of the result."""
    ones = F.lit(0x1111111111111111)
    first, second, third, fourth = (F.shiftrightunsigned(bits, place).bitwiseAND(ones) for place in range(SEGMENT_BITS))
    return first + second + third + fourth


def _cells(prints: DataFrame) -> DataFrame:
    """Each fingerprint's own grid cell (segment null) and those one step away."""
    steps = [F.struct(F.lit(None).cast("int").alias("segment"), F.lit(0).alias("step"), F.lit(0).cast("long").alias("move"))]
    for segment in range(64 // SEGMENT_BITS):
        for step in (1, -1):
            move = F.lit(step << (SEGMENT_BITS * segment)).cast("long")
            steps.append(F.struct(F.lit(segment).alias("segment"), F.lit(step).alias("step"), move.alias("move")))
    count = _shifted("shiftrightunsigned", F.col("point"), F.col("to.segment") * SEGMENT_BITS).bitwiseAND(F.lit(15))
    inside = F.col("to.segment").isNull() | ((count + F.col("to.step")).between(0, SEGMENT_BITS))
    return (
        prints.withColumn("point", segment_popcounts(F.col("fingerprint")))
        .withColumn("to", F.explode(F.array(*steps)))
        .where(inside)
        .select("fingerprint", "to.segment", "to.step", (F.col("point") + F.col("to.move")).alias("cell"))
    )


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``u < v`` that connect all fingerprints differing in one or two bits.

    ``prints`` holds distinct fingerprints. Fingerprints that meet at one value
    are linked to the smallest of them, which keeps them connected.
    """
    cells = store(_cells(prints), "simhash-cells")
    shared = (
        cells.groupBy("cell")
        .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where("a < b")
        .select("cell")
    )
    close = cells.join(shared, "cell", "left_semi")
    bits = F.explode(F.sequence(F.lit(0), F.when(F.col("segment").isNull(), 0).otherwise(SEGMENT_BITS - 1)))
    place = F.coalesce(F.col("segment"), F.lit(0)) * SEGMENT_BITS + F.col("bit")
    flip = _shifted("shiftleft", F.lit(1).cast("long"), place)
    is_set = _shifted("shiftrightunsigned", F.col("fingerprint"), place).bitwiseAND(F.lit(1)) == 1
    meeting = (
        close.withColumn("bit", bits)
        .where(F.col("segment").isNull() | (is_set == (F.col("step") < 0)))
        .select(
            "fingerprint",
            F.when(F.col("segment").isNull(), F.col("fingerprint"))
            .otherwise(F.col("fingerprint").bitwiseXOR(flip))
            .alias("meeting"),
        )
    )
    return (
        meeting.groupBy("meeting")
        .agg(F.collect_set("fingerprint").alias("met"))
        .where(F.size("met") > 1)
        .select(F.array_min("met").alias("u"), F.explode("met").alias("v"))
        .where("u < v")
        .distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most two bits.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Null and empty texts have fingerprint zero and are
    linked like any other. Repeated rows stay and share a component. A null
    ``doc_id`` names no component; without any other it stays null.
    """
    spark = documents.sparkSession
    marked = store(add_fingerprints(documents, shingle), "simhash-fingerprints")
    first = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = connected_components(spark, near_links(first.select("fingerprint")))
    joined = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("group_id", "fingerprint").alias("group_id")
    )
    smallest = joined.groupBy("group_id").agg(F.min("first").alias("component_id"))
    components = joined.join(smallest, "group_id").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Where different texts share a ``doc_id``, or have none, each is a document
    of its own. One without a ``doc_id`` is kept only if its whole group has none.
    """
    unnamed = F.col("doc_id").isNull().alias("unnamed")
    key = F.struct(unnamed, "doc_id", F.xxhash64("text").alias("text"))
    keys = near_duplicates(documents.select(key.alias("doc_id"), "text"), shingle)
    kept = keys.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return documents.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")

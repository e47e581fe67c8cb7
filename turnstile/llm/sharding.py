"""Balanced shards by longest-processing-time scheduling.

Rows of one group stay together. Groups are placed in order of size, largest
first, each on the shard with the least load so far, which a heap finds.

The heap runs on the driver over a bounded number of units. A group holding at
least 1/``UNITS`` of all bytes is a unit of its own, and there are at most
``UNITS`` of those. The groups below that are hashed into ``UNITS`` bundles,
each placed as one unit. Shards then differ by at most the smallest unit
placed last, unless one group alone outweighs a whole shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.running import running_total

UNITS = 16384


def text_group(text: Column, row_id: Column) -> Column:
    """A long that equal texts share; a null text is a group of its own row."""
    return F.when(text.isNull(), F.xxhash64(F.lit("null"), row_id)).otherwise(F.xxhash64(text))


def text_bytes(text: Column) -> Column:
    """Bytes a text takes in a shard: its UTF-8 bytes and one separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def place(units: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """``(kind, unit, bytes)`` to ``(kind, unit, shard)``; ties by unit, then lowest shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for kind, unit, size in sorted(units, key=lambda u: (-u[2], u[0], u[1])):
        load, shard = heapq.heappop(loads)
        placed.append((kind, unit, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, sized: DataFrame, shards: int, units: int = UNITS) -> DataFrame:
    """Add ``shard`` to ``rows`` by their ``group`` column; no row is shuffled.

    ``sized`` holds ``group`` and ``size`` for every row to be placed. It may
    be a narrower copy of ``rows``. Empty input gives an empty result.
    """
    spark = rows.sparkSession
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    large = F.col("bytes") * units >= F.lit(total)
    merged = (
        groups.select(
            F.when(large, 0).otherwise(1).alias("kind"),
            F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(units))).alias("unit"),
            "bytes",
        )
        .groupBy("kind", "unit")
        .agg(F.sum("bytes").alias("bytes"))
    )
    placed = place([tuple(r) for r in merged.collect()], shards)
    # At most 2 * units rows, so both lookups fit any executor.
    table = spark.createDataFrame(placed, "kind int, unit long, shard int")
    alone = table.where("kind = 0").select(F.col("unit").alias("group"), F.col("shard").alias("_alone"))
    bundled = table.where("kind = 1").select(F.col("unit").alias("_bundle"), F.col("shard").alias("_bundled"))
    return (
        rows.withColumn("_bundle", F.pmod("group", F.lit(units)))
        .join(F.broadcast(alone), "group", "left")
        .join(F.broadcast(bundled), "_bundle", "left")
        .withColumn("shard", F.coalesce("_alone", "_bundled"))
        .drop("_bundle", "_alone", "_bundled")
    )


def number_rows(rows: DataFrame, row_id: str) -> DataFrame:
    """Add ``slot``: a gapless number from 0 for each row of a shard."""
    return running_total(rows, "shard", F.xxhash64(row_id), F.lit(1).cast("long"), "slot")

"""Epoch-versioned tables written from ``foreachBatch``.

Each micro-batch writes its rows into its own ``epoch=<id>`` folder with
overwrite, so a batch replayed after a failure replaces its own output and
never duplicates it. Readers fold the epochs with a grouped aggregate
(latest epoch per key, or an order-free minimum or maximum), which is a
merge-on-read upsert built from plain Parquet and Spark aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from turnstile.sources.buckets import BUCKET, write_buckets

EPOCH = "epoch"


def write_epoch(batch: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows as the epoch's own folder (idempotent)."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{EPOCH}={epoch_id}")


def write_epoch_buckets(batch: DataFrame, path: str, epoch_id: int, key: str) -> None:
    """Like ``write_epoch``, with the rows of each epoch in folders by bucket of ``key``."""
    write_buckets(batch, f"{path.rstrip('/')}/{EPOCH}={epoch_id}", key, mode="overwrite")


def read_epoch_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a bucketed epoch table, with their epoch and bucket."""
    folders = [StructField(EPOCH, LongType()), StructField(BUCKET, IntegerType())]
    return spark.read.schema(StructType([*schema, *folders])).parquet(path)


def read_epochs(spark: SparkSession, path: str, schema=None, upto: int | None = None) -> DataFrame:
    """All epoch rows, optionally only epochs up to ``upto``."""
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema, StructField(EPOCH, LongType())]))
    df = reader.parquet(path)
    return df if upto is None else df.where(F.col(EPOCH) <= upto)


def latest_per_key(epochs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the newest epoch for every key."""
    values = [c for c in epochs.columns if c not in keys and c != EPOCH]
    top = F.max(F.struct(F.col(EPOCH), *values)).alias("_top")
    return epochs.groupBy(*keys).agg(top).select(*keys, *[F.col("_top")[c].alias(c) for c in values])

"""Reading the corpus tables, storing intermediate tables, and drawing samples."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import run_folder, store

__all__ = ["Rounds", "freeing_shuffles", "in_share", "pick_rows", "read_table", "store"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


class Rounds:
    """A table that each round of a loop writes anew. The one before is emptied, so that only the last takes space."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.path = spark, name, None

    def store(self, rows: DataFrame) -> DataFrame:
        path = run_folder(self.spark, self.name)
        rows.write.parquet(path)
        self.clear()
        self.path, self.schema = path, rows.schema
        return self.spark.read.schema(rows.schema).parquet(path)

    def clear(self) -> None:
        if self.path:
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self.path)
            self.path = None


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query built inside as soon as it ends.

    Otherwise they stay until the driver collects its garbage, and those of
    all rounds of a loop add up.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_share(order: Column, share: Column | float) -> Column:
    """Whether a hash (a long) lies in the lowest ``share`` of its range."""
    return order / 2.0**64 + 0.5 <= share


def pick_rows(rows: DataFrame, order: Column, wanted: int, total: int) -> DataFrame:
    """The ``wanted`` rows of ``total`` that come first by a hash.

    Every task of a sort with a limit sends that many rows to the driver. So
    only about twice the wanted rows are sorted, however many tasks there are.
    """
    near = rows.withColumn("_order", order).where(in_share(F.col("_order"), (2.0 * wanted + 50) / max(1, total)))
    return near.orderBy("_order", *rows.columns).limit(wanted).drop("_order")

"""Tables stored by ticket bucket, so that some tickets are read without the rest.

A row's bucket is a hash of its key, and each bucket is a folder. Readers first
find out which buckets their keys fall into and list only those folders. Within
a file the rows are sorted by key, so a filter on single keys also skips row
groups by their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Folder column of a bucketed table.
BUCKET = "bucket"
#: Buckets of a table. Fixed for its life, since the number decides where rows lie.
BUCKETS = 64


def bucket_of(key: str | Column, buckets: int = BUCKETS) -> Column:
    """The bucket of a key; a null key has one as well."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(rows: DataFrame, path: str, key: str, *order: str, buckets: int = BUCKETS, mode: str = "errorifexists") -> None:
    """Write ``rows`` by bucket of ``key``, sorted by it and then by ``order`` within each file.

    Spark chooses the number of tasks from the measured sizes: it joins small
    buckets and splits large ones, so a key with many rows gets several files.
    """
    placed = rows.withColumn(BUCKET, bucket_of(key, buckets)).hint("rebalance", BUCKET)
    placed.sortWithinPartitions(BUCKET, key, *order).write.mode(mode).partitionBy(BUCKET).parquet(path)


def rows_of(table: DataFrame, keys: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """The rows of a bucketed table whose ``key`` is in ``keys``, read from their buckets only.

    The driver receives bucket numbers, at most ``buckets`` of them.
    """
    touched = [r[0] for r in keys.select(bucket_of(key, buckets)).distinct().collect()]
    return table.where(F.col(BUCKET).isin(touched)).join(keys.select(key).distinct(), key, "left_semi").drop(BUCKET)

"""Picking rows per key in a stated order.

``latest_per_key`` keeps the single greatest row of each key as ``max`` of a
struct whose leading fields are the sort keys: an aggregate that combines on
the map side, with NULL sort values ranking lowest. ``nth_per_key`` numbers
rows per key and keeps the first ``n``; Spark plans ``row_number() <= n`` as
a partial top-n before the shuffle and a final one after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Per key, ``values`` of the row greatest in ``order`` (all descending, NULLs lowest)."""
    fields = list(order) + [v for v in values if v not in order]
    top = F.max(F.struct(*fields)).alias("_top")
    return df.groupBy(*keys).agg(top).select(*keys, *[F.col("_top")[v].alias(v) for v in values])


def nth_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows of each key in ``order``, with their position ``rn``."""
    ranked = df.withColumn("rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rn") <= n)

"""Running totals within groups of any size, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the order key, as a power of two; each is summed in its own window.
RANGE_BITS = 12


def running_total(rows: DataFrame, group: str, order: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the group.

    ``order`` is a hash (a long spread over its whole range), so cutting its
    range into equal parts cuts even a group with most of the rows into small
    windows. Sums of the parts before each one are added from a small table.
    ``group`` must not be null. Rows that are equal in ``order`` are ordered
    by value, so only rows that are alike can change places.
    """
    keyed = rows.withColumns(
        {"_order": order, "_value": value, "_range": F.shiftright(order, 64 - RANGE_BITS)}
    )
    keys = [group, "_range"]
    parts = keyed.groupBy(keys).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy("_order", "_value").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    return keyed.join(parts, keys).withColumn(name, total).drop("_order", "_value", "_range", "_before")

"""A Merkle manifest of a table: one root digest, and a proof for every row.

Rows are the leaves. The leaves of one group (such as a source) form a tree, and
the roots of all groups form the tree on top. A proof holds the digests next to
a row on its way up, so a single row can be checked against the published root
without reading any other row, and an altered row leads to another root.

Each step up is one grouped pivot: conditional aggregates spread the children of
a parent into ``FANOUT`` slot columns. The columns together give the parent's
digest, and leaving out a child's own column gives its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.staging import store

#: Children of a node.
FANOUT = 16

_SLOTS = [f"slot_{i}" for i in range(FANOUT)]


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of the values of a row.

    Each value goes in as text behind its length in bytes, so that no two
    different rows read alike; a null goes in as ``-``.
    """
    texts = [v.cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def number_in_order(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``position``, a row's place from 0 within its ``tree`` by ``order``, and ``size``, the tree's rows.

    The rows are range-sorted once, which spreads even a tree with most of the
    rows. What came before each range is added from a table with one row per
    range and tree.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = store(ranged.withColumn("_row", F.monotonically_increasing_id()), "manifest-order")
    ranged = ranged.withColumn("_range", F.shiftright("_row", 33))
    starts = ranged.groupBy(tree, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        tree, "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size")
    )
    return ranged.join(starts, [tree, "_range"]).withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")


def _joined(slots: list[str]) -> str:
    """SQL for the digests in some slot columns, one after another; empty slots add nothing."""
    return f"concat_ws({', '.join(['""', *(f'{name}.digest' for name in slots)])})"


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per parent: its children in the slot columns, and its ``digest``.

    A tree that has come down to one node keeps that node's digest. ``size`` is
    the number of nodes on the children's level.
    """
    spread = [F.expr(f"any_value(if(position % {FANOUT} = {i}, child, null), true) AS {name}") for i, name in enumerate(_SLOTS)]
    grouped = nodes.groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position")).agg(F.max("size").alias("size"), *spread)
    digest = f"if(size = 1, {_SLOTS[0]}.digest, sha2({_joined(_SLOTS)}, 256))"
    return grouped.withColumn("digest", F.expr(digest))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents from the lowest up, and the root (``tree``, ``digest``) of each tree."""
    widest = nodes.agg(F.max("size")).first()[0] or 1
    levels = []
    while not levels or widest > 1:
        levels.append(store(_parents(nodes), "manifest-level"))
        size = F.ceil(F.col("size") / FANOUT).alias("size")
        nodes = levels[-1].select("tree", "position", size, F.struct("digest").alias("child"))
        widest = -(-widest // FANOUT)
    return levels, levels[-1].select("tree", "digest")


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf's ``child`` with the ``path`` from it to the top, and the other columns of its root.

    ``roots`` holds each ``tree`` with the path from its own root upwards.
    """
    carried = [c for c in roots.columns if c not in ("tree", "path")]
    nodes = roots.withColumn("position", F.lit(0).cast("long"))
    for level in reversed(levels):
        ways = [
            f"struct({i} AS slot, {name} AS child, struct({_joined(_SLOTS[:i])} AS left, {_joined(_SLOTS[i + 1 :])} AS right) AS step)"
            for i, name in enumerate(_SLOTS)
        ]
        opened = level.drop("digest").join(nodes, ["tree", "position"])
        opened = opened.select("tree", "position", "size", "path", *carried, F.expr(f"inline(array({', '.join(ways)}))")).where("child is not null")
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array("step"), F.col("path")))
        below = F.col("position") * FANOUT + F.col("slot")
        nodes = opened.select("tree", below.alias("position"), path.alias("path"), *carried, "child")
        if level is not levels[0]:
            nodes = nodes.drop("child")
    return nodes


def build_manifest(rows: DataFrame, group: str, order: list[str], digest: str) -> DataFrame:
    """Prove every row: adds ``subroot`` (its group's root), ``root`` (of all rows) and ``path``.

    ``digest`` names the column with each row's own digest. Leaves ascend by
    ``order``, nulls first; rows equal there go by digest, so reruns agree.
    Groups ascend by the bytes of their text, and a null group comes first.
    ``path`` lists from the row upwards the digests to the ``left`` and
    ``right`` of the node that the row belongs to. A group of one row has that
    row as its root, and an empty table gives an empty result. Input columns
    named ``subroot``, ``root`` or ``path`` are replaced.
    """
    rows = rows.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), *(F.col(c).alias(f"_by_{i}") for i, c in enumerate(order)), F.col(digest).alias("_digest"), F.struct(*rows.columns).alias("_row_values")
    )
    leaves = number_in_order(store(leaves, "manifest-leaves"), "tree", [*(f"_by_{i}" for i in range(len(order))), "_digest"])
    child = F.struct(F.col("_digest").alias("digest"), F.col("_row_values").alias("row"))
    levels, subroots = _grow(leaves.select("tree", "position", "size", child.alias("child")))

    tops = subroots.select(F.lit("").alias("top"), "tree", F.col("digest").alias("subroot"))
    tops = number_in_order(tops, "top", ["tree"]).withColumnRenamed("tree", "group")
    child = F.struct(F.col("subroot").alias("digest"), "group")
    top_levels, root = _grow(tops.select(F.col("top").alias("tree"), "position", "size", child.alias("child")))
    step = "array<struct<left:string,right:string>>"
    above = _descend(top_levels, root.select("tree", F.col("digest").alias("root"), F.array().cast(step).alias("path")))
    above = above.select(F.col("child.group").alias("tree"), F.col("child.digest").alias("subroot"), "root", "path")
    return _descend(levels, above).select("child.row.*", "subroot", "root", "path")


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the row upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))

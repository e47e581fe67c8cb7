"""Customer groups: connected components of who buys for or attends with whom.

Each check-in links its purchasing and attending customer. Components are
found with the alternating large-star / small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014), which need
O(log^2 n) rounds and never gather a component in one task: every round is
a few grouped minimums and joins over the edge list. Each round's edges are
checkpointed to the session's checkpoint folder so lineage stays short and
a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import checkpoint_root
from turnstile.sources.tables import load_sources

UNKNOWN_CUSTOMER = -1


def customer_links(attendance: DataFrame) -> DataFrame:
    """Distinct undirected links (u <= v) between purchaser and attendee."""
    a, b = F.col("sk_purchasingcustomer"), F.col("sk_jumpercustomer")
    known = a.isNotNull() & b.isNotNull() & (a != UNKNOWN_CUSTOMER) & (b != UNKNOWN_CUSTOMER)
    return attendance.where(known).select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    lowest = both.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("m"))
    return (
        both.where(F.col("y") > F.col("x"))
        .join(lowest, "x")
        .select(F.col("m").alias("u"), F.col("y").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("v").agg(F.min("u").alias("m"))
    to_smaller = (
        edges.join(lowest, "v")
        .where(F.col("u") != F.col("m"))
        .select(F.col("m").alias("u"), F.col("u").alias("v"))
    )
    to_self = lowest.select(F.col("m").alias("u"), F.col("v"))
    return to_smaller.unionByName(to_self).distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """Whether every edge joins a center to a leaf with one center per leaf.

    This is the fixed point of both star operations, so it is an exact
    convergence test, and it costs one job instead of comparing edge sets.
    """
    centers = edges.select(F.col("u").alias("n"), F.lit(True).alias("is_center")).distinct()
    leaves = edges.groupBy(F.col("v").alias("n")).agg(F.count("*").alias("centers"))
    broken = leaves.join(centers, "n", "left").where(
        (F.col("centers") > 1) | F.col("is_center").isNotNull()
    )
    return broken.limit(1).count() == 0


def connected_components(spark: SparkSession, links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``links`` holds columns ``u <= v``; a link of a node to itself makes the
    node present without connecting it to anything else.
    """
    checkpoint_root(spark)
    nodes = links.select(F.col("u").alias("node")).unionByName(links.select(F.col("v").alias("node"))).distinct()
    edges = links.where(F.col("u") < F.col("v")).checkpoint()
    for _ in range(max_rounds):
        if is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges)).checkpoint()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = edges.select(F.col("v").alias("node"), F.col("u").alias("group_id"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("group_id"), F.col("node")).alias("group_id")
    )


def customer_groups(spark: SparkSession, base: str) -> DataFrame:
    """One row per linked customer: its group (smallest member) and group size."""
    links = customer_links(load_sources(spark, base).attendance)
    labels = connected_components(spark, links)
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select(
        F.col("node").alias("sk_customer"), "group_id", "group_size"
    )


CUSTOMER_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT sk_purchasingcustomer AS a, sk_jumpercustomer AS b FROM attendance
  WHERE sk_purchasingcustomer IS NOT NULL AND sk_jumpercustomer IS NOT NULL
    AND sk_purchasingcustomer <> -1 AND sk_jumpercustomer <> -1),
und AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT a AS n FROM und UNION SELECT b FROM und),
r(n, lab) AS (SELECT n, n FROM nodes UNION SELECT u.b, r.lab FROM r JOIN und u ON u.a = r.n),
g AS (SELECT n, min(lab) AS group_id FROM r GROUP BY n)
SELECT n AS sk_customer, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM g
"""

"""Connected components over shared keys, without building pairs.

Nodes that share a key (an email, an old-CRM id) are linked. Each key first becomes a star: every
member is linked to the key's least member, so a popular key yields one edge per member instead of
one per pair. The stars are then merged with the large-star / small-star alternation (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014): large-star links every larger neighbour of a
node to the node's least neighbour, small-star links a node and its smaller neighbours to the least
of them. Each step is a partially aggregated ``groupBy`` on the node plus a join back, and the edge
set settles in a number of rounds that grows with the logarithm of the longest chain. At the end
every component is a star around its least node. The edges are checkpointed each round, so the
lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _one_way(e: DataFrame) -> DataFrame:
    return e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    s = _checkpoint(_both_ways(e))
    # Written out, so that the join below has a shuffle on either side and a node with very many
    # neighbours is split over tasks.
    least = _checkpoint(s.groupBy("a").agg(F.min("b").alias("mb")).select("a", F.least("a", "mb").alias("m")))
    return (s.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    lower = _checkpoint(_one_way(e)).select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = _checkpoint(lower.groupBy("a").agg(F.min("b").alias("m")))
    spokes = lower.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = least.select("a", F.col("m").alias("b"))
    return spokes.unionByName(centre).where(F.col("a") != F.col("b"))


def edge_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in the links ``(a, b)``; component = least node it is linked to."""
    edges = _checkpoint(_one_way(edges.where(F.col("a") != F.col("b"))))
    while True:
        merged = _checkpoint(_one_way(_small_star(_large_star(edges))))
        settled = (merged.exceptAll(edges).limit(1).count() == 0
                   and edges.exceptAll(merged).limit(1).count() == 0)
        edges = merged
        if settled:
            break
    return (_both_ways(edges).groupBy("a").agg(F.min("b").alias("mb"))
            .select(F.col("a").alias("node"), F.least("a", "mb").alias("component")))


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` for every node of ``nodes``; component = least node id of its component.

    ``memberships`` holds ``(node, key)`` rows; nodes without keys are components of their own.
    """
    m = _checkpoint(memberships.select(node, key).distinct())
    key_least = _checkpoint(m.groupBy(key).agg(F.min(node).alias("__least")))
    centre = edge_components(m.join(key_least, key).select(F.col(node).alias("a"), F.col("__least").alias("b")))
    return (nodes.select(node).distinct().join(centre.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce(F.col("component"), F.col(node)).alias("component")))

"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.staging import Workspace


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns ``a`` and ``b``): the smallest node that
    can be reached. Nodes without an edge do not appear; loops and repeated edges do no harm.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    node beside it (large star, small star), until all edges lead straight to a root. A node
    with very many edges is one key of a plain join of two stored tables, which adaptive
    execution splits.
    """
    edges = work.stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = work.stage(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        # Every neighbour above a node goes to the node's least neighbour; the node itself follows.
        hung = work.stage(edges.select(F.col("b").alias("node"), F.col("a").alias("above")).join(
            least.withColumnRenamed("a", "node"), "node").select(F.col("above").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        least = work.stage(hung.groupBy("a").agg(F.min("b").alias("m")))
        nearer = work.stage(hung.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        ends = nearer.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            nearer.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        unsettled = seen.agg(F.count_if((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1)))).first()[0]
        work.drop(edges)
        edges = nearer
        if not unsettled:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

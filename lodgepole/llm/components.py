"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.operators.lineage import reuse


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for every node of the edges (`a`, `b`).

    Every round contracts each node into the neighbour of lowest random rank, which at least
    halves the nodes on average, so long chains and large stars alike take few rounds.  Nothing
    but the test for remaining edges reaches the driver.
    """
    edges = reuse(edges.select("a", "b"))
    members = reuse(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct())
    members = members.withColumn("label", F.col("node"))
    turn = 0
    edges = edges.where("a != b")
    while not edges.isEmpty():

        def ranked(node: Column, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), node.alias("into"))

        both = edges.union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min(ranked(F.col("b"))).alias("best"))
        into = reuse(best.select(F.col("a").alias("label"), F.least("best", ranked(F.col("a")))["into"].alias("into")))
        first = edges.join(into, edges.a == into.label).select(F.col("into").alias("a"), "b")
        second = first.join(into, first.b == into.label).select("a", F.col("into").alias("b"))
        edges = reuse(second.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        members = members.join(into, "label", "left").select("node", F.coalesce("into", "label").alias("label"))
        turn += 1
    members = reuse(members)
    smallest = members.groupBy("label").agg(F.min("node").alias("component"))
    return members.join(smallest, "label").select("node", "component")

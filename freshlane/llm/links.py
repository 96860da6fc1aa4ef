"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlane.llm.common import stage


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) from edges a, b.

    Every round merges each node into one of its neighbours, or keeps it, whichever
    comes first in an order drawn anew. Edges inside merged nodes vanish, so the graph
    at least halves on average, long paths and large stars included. Tables of each
    round are written to the shared folder; a node that many edges share is combined
    before the shuffle.
    """
    edges = stage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    named = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("into", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def place(name: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(name, F.lit(turn)).alias("place"), F.col(name).alias("node"))

        sides = edges.select(F.col("a").alias("old"), F.col("b").alias("other")).union(edges.select("b", "a"))
        first = sides.groupBy("old").agg(F.min(place("other")).alias("first"))
        merged = stage(first.select("old", F.least("first", place("old"))["node"].alias("new")), "merged")
        ends = [merged.select(F.col("old").alias(end), F.col("new").alias(f"new_{end}")) for end in "ab"]
        moved = edges.join(ends[0], "a").join(ends[1], "b").where("new_a <> new_b")
        edges = stage(
            moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges"
        )
        named = named.join(merged, F.col("into") == F.col("old"), "left").select("node", F.coalesce("new", "into").alias("into"))
    named = stage(named, "named")
    smallest = named.groupBy("into").agg(F.min("node").alias("component"))
    return named.join(smallest, "into").select("node", "component")

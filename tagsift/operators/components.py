"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.sources.storage import shared_path


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of the edges ``a``, ``b``.

    Each round merges every node into the lowest of its neighbours and itself, by an
    order that is drawn anew, and then once more into that one's choice.  This leaves
    less than half of the nodes, even of a long chain, so the rounds get shorter and
    their number grows with the logarithm of the graph's size.  Each round is written
    below the shared folder.  Self-loops and repeated edges are fine.
    """
    spark, folder = edges.sparkSession, shared_path(edges.sparkSession, "components", uuid.uuid4().hex)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges, rounds = kept(edges.select("a", "b").distinct(), "edges"), []
    while not edges.isEmpty():
        turn = len(rounds)
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("order"), F.col(node).alias("node"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(order("b")).alias("near"))
        first = lowest.select(F.col("a").alias("node"), F.least("near", order("a"))["node"].alias("into"))
        first = kept(first.toDF("node", "into"), f"choice-{turn}")
        second = first.select(F.col("node").alias("into"), F.col("into").alias("last"))
        merged = kept(first.join(second, "into").select("node", F.col("last").alias("into")), f"merged-{turn}")
        rounds.append(merged)
        ends = edges.join(merged.toDF("a", "x"), "a").join(merged.toDF("b", "y"), "b").where("x != y")
        edges = kept(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), f"edges-{turn}")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = rounds.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    found = kept(found, "found")
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")

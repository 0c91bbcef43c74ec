import random
import time

from pyspark.sql import functions as F

from tagsift.operators.components import connected_components


def test_components_equal_a_plain_search(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(7, 7), (900, 900), (1, 2), (1, 2)]
    parent = {n: n for edge in edges for n in edge}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: root(n) for n in parent}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_long_chain_takes_few_rounds(spark):
    """A chain of 100,000 nodes in random order, and a star of as many."""
    node = lambda k: F.pmod(k * 48271, F.lit(1_000_003))
    chain = spark.range(100_000).select(node(F.col("id")).alias("a"), node(F.col("id") + 1).alias("b"))
    star = spark.range(100_000).select(F.lit(-1).cast("long").alias("a"), (-2 - F.col("id")).alias("b"))
    began = time.time()
    found = connected_components(chain.unionByName(star))
    assert found.groupBy("component").count().count() == 2
    assert found.count() == 200_002
    assert time.time() - began < 120

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with ``low``, the smallest of ``u`` and all its neighbours."""
    lows = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    # The hash key makes both sides shuffle for the join, so that a node with very many edges can be split.
    return (edges.withColumn("node", F.xxhash64("u"))
            .join(lows.withColumn("node", F.xxhash64("u")), ["node", "u"]).drop("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Large-star and small-star steps alternate: the first hangs each node's larger
    neighbours on its smallest one, the second does so with the smaller ones.  They
    keep the components, never add edges, and end in stars after a number of rounds
    that grows with the logarithm of the graph.  Each round is stored, so a lost
    executor repeats one round at most.
    """
    def forward(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct()

    def signature(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current = stored(forward(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))), "components")
    before = signature(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = forward(_with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        hung = _with_smallest(large)
        small = hung.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            hung.select("u", F.col("low").alias("v")))
        current = stored(forward(small), "components")
        after = signature(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickframe.llm.storage import saved


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``) that is not its component's smallest.

    Alternates the large-star and small-star steps: each node first links its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Every step is a grouped minimum and a join, so a node with very many
    neighbours is never gathered in one place, and long chains shrink
    geometrically.  Self-links and repeated edges change nothing.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                  .where("node != component").distinct(), "components")
    before = _fingerprint(edges)
    while before[0]:
        turned = edges.select(F.col("component").alias("node"), F.col("node").alias("component"))
        both = edges.unionByName(turned)
        smallest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("smallest"))
        large = (both.join(smallest, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.col("smallest").alias("component")).distinct())
        smallest = large.groupBy("node").agg(F.min("component").alias("smallest"))
        small = (large.join(smallest, "node").where("component != smallest")
                 .select(F.col("component").alias("node"), F.col("smallest").alias("component")))
        edges = saved(small.unionByName(smallest.withColumnRenamed("smallest", "component")).distinct(), "components")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges

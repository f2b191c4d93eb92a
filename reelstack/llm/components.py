"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.llm.staging import staged


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) of every node that has a link, root being its component's smallest id.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours.  The number of rounds grows with the logarithm
    of the longest chain, and every round keeps at most as many links as there were.  A node's
    smallest neighbour is an aggregate, stored before it is joined back, so Spark can split
    the rows of a node with very many links.  Links with a null end and loops are left out.
    """
    edges = staged(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(_smallest(both), "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        larger = staged(larger, "links")
        joined = larger.join(_smallest(larger), "u")
        smaller = joined.select("u", F.col("low").alias("v")).union(
            joined.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = staged(smaller.distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _smallest(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return staged(low.select("u", F.least("u", "low").alias("low")), "lowest")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

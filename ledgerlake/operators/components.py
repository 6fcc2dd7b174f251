"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node in ``edges`` (its first two columns): ``node``, ``component``.

    Each round points every node to the first of its neighbours and itself in
    a hashed order, follows that four steps, and merges nodes that meet.
    Hashing keeps long sorted chains from forming, so a steady share of the
    nodes that still have edges goes in each round: the rounds grow with the
    logarithm of the longest chain, and the edges left shrink.

    Every join is by shuffle: node tables grow with the graph, and Parquet
    packs ids so tightly that one which looks small fills a driver's memory
    when it is broadcast.
    """
    a, b = edges.columns[:2]
    ends = F.array(F.struct(F.col(a).alias("u"), F.col(b).alias("v")), F.struct(F.col(b).alias("u"), F.col(a).alias("v")))
    both = checkpoint(edges.select(F.explode(ends).alias("e")).select("e.u", "e.v").distinct())
    labels = both.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
    both = both.filter("u != v")

    def ranked(node: str):
        return F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("node"))

    def follow(steps: DataFrame) -> DataFrame:
        return steps.join(steps.select(F.col("u").alias("up"), F.col("up").alias("next")).hint("merge"), "up").select("u", F.col("next").alias("up"))

    while not both.isEmpty():
        first = checkpoint(both.groupBy("u").agg(F.min(ranked("v")).alias("v"))
                           .select("u", F.least("v", ranked("u"))["node"].alias("up")))
        parents = checkpoint(follow(follow(first)))
        labels = labels.join(parents.hint("merge"), F.col("root") == F.col("u"), "left").select("node", F.coalesce("up", "root").alias("root"))
        other = parents.select(F.col("u").alias("v"), F.col("up").alias("other"))
        both = checkpoint(both.join(parents.hint("merge"), "u").join(other.hint("merge"), "v").filter("up != other")
                          .select(F.col("up").alias("u"), F.col("other").alias("v")).distinct())
    labels = checkpoint(labels)
    least = labels.groupBy("root").agg(F.min("node").alias("component"))
    return checkpoint(labels.join(least.hint("merge"), "root").select("node", "component"))

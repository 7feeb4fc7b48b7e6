"""Connected components of a graph that may be too large, or too skewed, for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, root.

    `links` has the columns a and b, in either direction, repeats allowed. Each round ties the larger
    neighbours of every node to its smallest one, then the smaller ones likewise, until only stars
    are left; the number of rounds grows with the logarithm of the graph. Rounds are aggregates and
    joins over links, written to the shared checkpoint folder.
    """
    edges, seen = stored(links.filter("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        tied = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = tied.groupBy("a").agg(F.min("b").alias("m"))
        down = tied.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        edges = stored(down.union(low.select("a", "m")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen = now

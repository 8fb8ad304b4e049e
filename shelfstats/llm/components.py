"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.tables import stored


def _digest(links: DataFrame) -> tuple:
    """Number of links and the sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over links (a, b).

    Each round links every node to the smallest node around it and then to the
    smallest node around that one, until nothing changes.  Links shrink to stars
    in logarithmically many rounds; rounds are stored, so lineage stays short.
    """
    both = lambda t: t.select("a", "b").unionAll(t.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while True:
        around = both(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Larger neighbours of a node move to the smallest node around it.
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionAll(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        # Smaller neighbours of a node, and the node itself, move there as well.
        down = stored(large.where("a > b"), "links-large")
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = stored(small.unionAll(lowest.select("a", F.col("m").alias("b"))).distinct(), "links-small")
        if _digest(after) == _digest(edges):
            break
        edges = after
    stars = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return stars.unionAll(stars.select(F.col("component").alias("node"), "component").distinct())

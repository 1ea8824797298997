"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) the smallest node it can reach: (node, root).

    Each round points all larger neighbours of a node to its smallest neighbour, and
    then all smaller ones, until every node points to its root. The rounds grow with
    the logarithm of the longest path. Links of a node to itself keep lone nodes.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"),
                                     F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.union(links.select("b", "b")).distinct().toDF("node", "root")
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                         F.col("low").alias("b"))
        up = up.union(links.where("a = b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a")
        links = materialize(
            down.select(F.col("a"), F.col("low").alias("b"))
            .union(down.where("b != low").select("b", "low")).distinct(), "links")

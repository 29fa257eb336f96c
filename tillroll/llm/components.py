"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``): the smallest node it is connected to.

    Links may come in any direction and repeatedly; NULL ends and links of a node to itself
    are ignored. An empty table gives no rows.

    Every round hangs each node's larger neighbours, then its smaller ones, onto the
    smallest node it sees, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain. Each round is two aggregations and two joins, so the
    neighbours of a node are never gathered in one place, and ends with a checkpoint.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        links = (hung.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                 .union(least.select("a", "low")).distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                roots.select("node", F.col("node").alias("root")))
        before = state

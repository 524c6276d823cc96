"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.session import stable


def only_stars(links: DataFrame) -> bool:
    """Whether every vertex either has links from larger ones or one link to a smaller one."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id reachable from it, for all ends of ``links`` (columns a and b, numbers or texts).

    Each round hooks the larger neighbours of every vertex, then the smaller ones, to
    its smallest neighbour, until only stars around the smallest ids are
    left. Neighbours are never gathered in one place: a vertex with very many is summed
    up before the shuffle.
    """
    stars = stable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not only_stars(stars):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hooked = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = hooked.groupBy("a").agg(F.min("b").alias("low"))
        chained = hooked.join(least, "a")
        stars = stable(
            chained.select("a", F.col("low").alias("b")).union(chained.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        )
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())

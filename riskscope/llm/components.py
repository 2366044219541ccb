"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (a, b).

    Every round hangs each node's neighbours, and then each node itself, under
    the smallest node next to it, so that chains halve and stars stay as they
    are.  Minima are taken before links are joined with them, so a node with
    very many links costs no task more than its share.  Returns node, component.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = stars.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = both.join(lowest, "a").where("b > a or b = low") \
            .select(F.greatest("a", "b").alias("a"), F.col("low").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        stars = written(hung.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
            .where("a != b").distinct(), "links")
        if _are_stars(stars):
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(stars.select("b", "b").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether each node either hangs under one other node or has nodes under it."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))))
    return ends.groupBy("node").agg(F.sum("hangs").alias("links"), F.min("hangs").alias("hangs")) \
        .where("links > hangs").isEmpty()

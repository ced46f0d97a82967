"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``root``, for every
    node in the link columns ``a`` and ``b``.

    Each round lets every node link its larger neighbours, then its smaller
    ones, to the smallest node among them and itself.  Links thereby turn
    into stars around the smallest nodes within a few rounds (their number
    grows with the logarithm of the longest path).  No round adds links,
    and none gathers a component in one task: neighbourhoods are only
    aggregated and joined.
    """
    links = _larger_first(links.select("a", "b"))
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        large = _larger_first(large)
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("to").alias("b")), F.struct(F.col("b").alias("a"), F.col("to").alias("b")))).alias("x"))
            .select("x.*"))
        links = written(_larger_first(small), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now


def _larger_first(links: DataFrame) -> DataFrame:
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

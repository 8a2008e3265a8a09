"""Connected components of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiptally.llm.storage import stored


def _to_lowest(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """``links`` (a, b) with the lowest neighbour m of a. The complement as join key
    gives both sides a shuffle of their own, which Spark can split at a node with very
    many links."""
    return links.withColumn("key", F.bitwise_not("a")).join(
        lowest.select(F.bitwise_not("a").alias("key"), "m"), "key"
    )


def components(links: DataFrame) -> DataFrame:
    """id and component, the smallest id it can reach, for every id in ``links`` (a, b).

    Each step moves links towards the smallest node around, without changing what is
    connected; it ends when all nodes link to their component alone. Repeated links and
    links of a node with itself do no harm. Ids are longs and not null.
    """
    nodes = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    now = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        large = _to_lowest(now.select(F.col("b").alias("a"), F.col("a").alias("b")), lowest).select(
            F.col("b").alias("a"), F.col("m").alias("b")
        ).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _to_lowest(large, lowest).select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        now = stored(small.union(lowest.select("a", "m")).distinct())
        before, state = state, now.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.countDistinct("a")
        ).first()
        if state == before or state[0] == 0:
            break
    return nodes.join(now.select(F.col("a").alias("id"), F.col("b").alias("m")), "id", "left").select(
        "id", F.coalesce("m", "id").alias("component")
    )

"""Connected components of a large set of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage


def lowest_neighbours(links: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def checksum(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of the links (``a``, ``b``) to the smallest node of its component.

    Large and small star steps alternate: each node hands its larger, then its
    smaller, neighbours to the smallest node it knows, until every component
    is one star. Each round is stored in the shared checkpoint folder. Returns
    ``node`` and ``component``; nodes without links do not occur.
    """
    star = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before, after = None, checksum(star)
    while after != before:
        before = after
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(lowest_neighbours(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        low = lowest_neighbours(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        star = cut_lineage(smaller.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        after = checksum(star)
    roots = star.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

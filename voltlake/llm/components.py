"""Connected components of a graph given as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.session import checkpoint_root


def _lowest(links: DataFrame) -> DataFrame:
    """Each ``a`` with its smallest ``b``. Written out, so that joins with it can split hot nodes."""
    return links.groupBy("a").agg(F.min("b").alias("low")).checkpoint()


def _size(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("sum(cast(xxhash64(a, b) as decimal(20, 0)))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node that has a link.

    ``links`` has two columns of the same ordered type; direction and repeats
    don't matter, and rows with a null or with equal ends are ignored. Each
    round hangs a node's larger neighbours, then its smaller ones, under its
    smallest neighbour, until every component is a star around its smallest
    node. The table of links never grows, and nothing but its size reaches
    the driver.
    """
    checkpoint_root(links.sparkSession)
    links = links.toDF("a", "b").where(F.col("a") != F.col("b"))
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while before != (before := _size(stars)):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_lowest(both), "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
            .distinct().checkpoint()
        )
        low = _lowest(larger)
        stars = (
            larger.join(low, "a").where(F.col("b") != F.col("low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b")))
            .distinct().checkpoint()
        )
    leaves = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

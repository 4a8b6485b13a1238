"""Connected components of a table of links, as a few rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``) that is not its group's least.

    Each round turns links towards smaller nodes: first every node's larger
    neighbours are tied to its least neighbour, then its smaller ones are.  The
    links of a group end as a star around its least node.  No task holds a group:
    a node's neighbours are only ever joined to one minimum.
    """
    stars = checkpoint(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _signature(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        centre = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(centre, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        stars = checkpoint(smaller.union(centre.select("a", "least")).distinct())
        if (now := _signature(stars)) == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now

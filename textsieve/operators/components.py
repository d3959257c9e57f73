"""Connected components of a link table, without gathering any group.

Alternating star contraction: each round links every node's larger neighbours
to the smallest node it knows, then the node itself and its smaller ones,
until every component is a star around its smallest node.  Each round is two
joins and two grouped minima over the links, written to the shared checkpoint
folder; only a row count and a checksum reach the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.storage import materialize


def star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links ``a`` < ``b``."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_least"))
    centre = F.least("a", "_least")
    large = (both.join(least, "a").filter(F.col("b") > F.col("a"))
             .select(centre.alias("a"), "b").distinct())
    least = large.groupBy("b").agg(F.min("a").alias("_least"))
    small = large.join(least, "b").select(
        F.col("_least").alias("a"), F.when(F.col("a") == F.col("_least"), F.col("b")).otherwise(F.col("a")).alias("b"))
    return small.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` (its smallest node) for every linked node.

    Links hold two numbers in either order; NULLs and self-links are ignored,
    repeated links count once.  No links give no rows."""
    links = (links.filter(F.col(a) != F.col(b))
             .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    before = None
    while True:
        links = materialize(links, "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before, links = state, star_round(links)
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())

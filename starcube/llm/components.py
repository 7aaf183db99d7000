"""Connected components of links between documents, as a series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest member) of every id in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every id links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step is
    an aggregation and a join, and components of any size shrink to stars in
    a number of rounds that grows with the logarithm of their diameter.
    """
    edges = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = (both.where("b > a").join(smallest, "a")
                  .select(F.col("low").alias("a"), "b").distinct())
        least = larger.groupBy("b").agg(F.min("a").alias("low"))
        smaller = larger.join(least, "b").select("a", "b", "low")
        edges = stored(smaller.select(F.col("low").alias("a"), "b").unionByName(
            smaller.where("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return members.unionByName(edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())


"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest neighbour of u, or u itself, as m."""
    lowest = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return links.join(lowest, "u")


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; component is its smallest node.

    ``links`` has long columns a and b. Large-star and small-star steps
    alternate until the links stop changing, in a number of rounds that grows
    with the logarithm of the graph. Each round is written to shared storage.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = now.union(now.select(F.col("v"), F.col("u")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        kept = _smallest(large)
        small = kept.select(F.col("v").alias("u"), F.col("m").alias("v")).union(kept.select("u", F.col("m").alias("v")))
        now = stored(small.where("u <> v").distinct())
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())

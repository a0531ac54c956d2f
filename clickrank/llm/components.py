"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.tables import stored


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Links are rewired in turns (larger neighbours, then smaller ones, to the
    smallest neighbour) until each component is a star, which takes a number of
    turns that grows with the logarithm of its size.  The links, which a turn reads
    several times, and the result of every turn are written to the shared work
    folder.  Nothing but a count and a checksum reaches the driver.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), name)
    before = None
    while True:
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        low = least.unionByName(stars.select(F.col("v").alias("u"), F.col("v").alias("m"))).groupBy("u").agg(F.min("m").alias("m"))
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v"))).where("v > u")
        up = both.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v"))).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stored(down.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), name)
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

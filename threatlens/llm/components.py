"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Node and component (the smallest node reachable) for every node that has a link.

    Links a, b become stars: in turn, every node's larger neighbours, then its smaller ones, are
    tied to the smallest neighbour. The number of turns grows with the logarithm of a component's
    size. Each turn is aggregated by node and joined back, so no node's links are ever gathered,
    and its result is checkpointed, so a lost executor costs one turn at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").checkpoint()
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = larger.filter("a > b")
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("m").alias("b"))).filter("a > b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = now

"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.plans.storage import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).withColumn("least", F.least("least", "node"))
    return both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    others = down.join(least, (F.col("a") == F.col("node")) & (F.col("b") > F.col("least"))).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("node", "least")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For every number in a link (columns a, b): node, and root, the smallest number it is connected to.

    Alternates two steps that each hang nodes on smaller ones, until nothing
    changes; the number of turns grows with the logarithm of the longest chain.
    Links keep to the executors: only their count and a checksum come back.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = checkpointed(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        seen = now

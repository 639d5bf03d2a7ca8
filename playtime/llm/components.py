"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on the smallest node it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.union(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as rows (node, component).

    `links` has two long columns; direction, repeats and self-links do not matter,
    and nodes without a link to another node are not returned. Links stay
    distributed: each round of alternating stars shuffles them by node, and a node
    with very many neighbours is first reduced to its smallest one. Rounds grow with
    the logarithm of the graph's diameter; each is checkpointed, so lost executors
    never cost more than one round.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = materialize(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        links, before = materialize(_stars(links)), now

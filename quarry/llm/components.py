"""Distributed connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``links(a, b)`` to ``(node, component)``.

    Links are undirected longs. Each pass points every node's neighbours at the least of them, first
    the larger neighbours, then the smaller ones, until each component is a star around its least
    node. Passes are checkpointed. Nodes without a link to another node are not in the result.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    state = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(links.select("lo", "lo")).distinct()
        state = now
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = links.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = links.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = materialize(moved.union(least.select("hi", "m")).distinct())

"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiclime.config import reliable_checkpoint

#: Up to so many links, the smallest neighbours of all nodes are broadcast: at most two numbers for each end of a link.
BROADCAST_LINKS = 500_000


def _minima(links: DataFrame, least: Column, few: bool) -> DataFrame:
    found = links.groupBy("a").agg(F.min("b").alias("m")).select("a", least.alias("m"))
    return F.broadcast(found) if few else found.repartition("a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them, until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of the longest path. Minima
    are taken before the shuffle. They are broadcast to the links of a small
    graph; those of a large one are dealt anew for the join, so that adaptive
    execution can split a node with many links.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, before = reliable_checkpoint(edges), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
        before = now
        few = now[0] <= BROADCAST_LINKS
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.filter("b > a").join(_minima(both, F.least("a", "m"), few), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.join(_minima(large, F.col("m"), few), "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
        edges = reliable_checkpoint(small.select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).filter("a <> b").distinct())

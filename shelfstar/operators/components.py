"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); component is the smallest node reachable.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node among them, which halves the depth of what is left to
    join. A node with very many links is never gathered: its minimum is summed
    before the shuffle and joined back. Rounds are cut by reliable checkpoints,
    so a lost executor costs one round at most. Links of a node to itself and
    links with a null end are ignored.
    """
    links = _downward(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")).checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _downward(_to_smallest(both).where("b > a").select("b", "least"))
        links = _downward(_to_smallest(links).select("b", "least").union(_least(links).select("a", "least"))).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct links from the larger node a to the smaller node b."""
    x, y = pairs.columns
    return pairs.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a != b").distinct()


def _least(links: DataFrame) -> DataFrame:
    """Smallest of each node a and its neighbours b."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links with the smallest node around a."""
    return links.join(_least(links), "a")

"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def _star(links: DataFrame, among: DataFrame) -> DataFrame:
    """Link the nodes ``b`` of ``among`` to the lowest neighbour of their ``a``."""
    low = _lowest(links)
    return among.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _size(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the links ``(a, b)``; the component is its
    lowest node.  Links with a null end and links from a node to itself are ignored.

    Each round links every node's higher neighbours, then its lower ones, to the lowest
    of its neighbours, until each component is a star around its lowest node.  Rounds
    grow with the logarithm of the longest path, and every round is checkpointed."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    size = _size(links)
    while True:
        both = links.union(links.select("b", "a"))
        large = _star(both, both.where("b > a")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = _lowest(down)
        links = (
            _star(down, down)
            .union(low.select("a", F.col("low").alias("b")))
            .where("a <> b").distinct().checkpoint()
        )
        before, size = size, _size(links)
        if size == before:
            lowest = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(lowest)

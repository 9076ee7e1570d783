"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _to_smallest(edges: DataFrame, moved: Column) -> DataFrame:
    """Link the node that ``moved`` names for an edge, if any, to ``m``: the smallest of ``a`` and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    links = edges.join(smallest, "a").select(moved.alias("a"), F.col("m").alias("b"))
    return links.where("a <> b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other one."""
    ends = _both_ways(edges).groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
    return ends.where("least < a and least < most").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Alternating star contraction: neighbours above a node, then those below it,
    move to the smallest neighbour until every component is a star. The number
    of rounds grows with the logarithm of the component's size. Each half of a
    round is written out, so a lost executor costs one half at most, and the
    plans stay small: Spark's driver holds threads and buffers for every
    exchange of a plan.
    """
    falling = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a <> b").select(*falling).distinct(), "edges")
    a, b, m = F.col("a"), F.col("b"), F.col("m")
    while not _are_stars(edges):
        # The edge to the smallest neighbour stands for the node's own link.
        larger = _to_smallest(_both_ways(edges), F.when(b > a, b).when(b == m, a))
        larger = stored(larger.select(*falling), "edges")
        edges = stored(_to_smallest(larger, F.when(b > m, b).otherwise(a)).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())

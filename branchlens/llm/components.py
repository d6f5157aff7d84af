"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); the component is its smallest node.

    Alternates two steps until every node has links with one component only: each node
    hands its larger neighbours, then its smaller ones, to its smallest neighbour.  Links
    that are so from the start need no pass.  The number of passes grows with the logarithm of the longest chain.  A node with very many
    links is a hot join key; both join sides are plain stored tables, so adaptive
    execution can split it.
    """
    edges = stored(_downward(links), "links")
    while not _settled(edges):
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        edges = _to_smallest(both, "larger")
        edges = _to_smallest(edges.select(F.col("b").alias("a"), F.col("a").alias("b")), "smaller")
    nodes = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.union(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether each node is either the smallest of its component or linked with that one alone."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node"), "a")
    return nodes.groupBy("node").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high").isEmpty()


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with ``a`` the smaller node."""
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _to_smallest(neighbours: DataFrame, which: str) -> DataFrame:
    """Link the larger or smaller neighbours ``b`` of each ``a`` with the smallest of ``a`` and its neighbours."""
    low = stored(neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lowest")
    joined = neighbours.join(low, "a")
    if which == "larger":
        return stored(_downward(joined.where("b > a").select(F.col("low").alias("a"), "b")), "links")
    kept = joined.select(F.col("low").alias("a"), "b").union(low.select(F.col("low").alias("a"), F.col("a").alias("b")))
    return stored(_downward(kept), "links")

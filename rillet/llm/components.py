"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.work import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the smallest node it is connected with.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-loops don't matter, and edges with a null end are ignored. Returns
    ``node, component`` for every node of an edge between different nodes; no
    edges give no rows.

    Each round links all neighbours of a node to the smallest of them, first the
    larger neighbours, then the smaller ones, until every component is a star
    around its smallest node. The number of rounds grows with the logarithm of
    the longest path. Minima are aggregated before the shuffle and adaptive
    execution splits the rows of a node with very many neighbours.
    """
    a, b = edges.columns
    stars = saved(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(),
        "edges",
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return stars
        before = now
        stars = saved(_link_smaller(_link_larger(stars)), "stars")


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("low"))
    return (
        both.join(least, "node")
        .where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.least("low", "node").alias("component"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("low"))
    moved = (
        edges.join(least, "node")
        .where(F.col("component") != F.col("low"))
        .select(F.col("component").alias("node"), F.col("low").alias("component"))
    )
    return moved.unionByName(least.select("node", F.col("low").alias("component"))).distinct()

"""Connected components of a graph given as an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest node that the node can see."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("least"))
    smallest = smallest.select("a", F.least("a", "least").alias("least"))
    # The node itself is linked to its smallest neighbour too, so that no connection is lost.
    return (both.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smallest.select("a", F.col("least").alias("b")))
            .where("a > b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has integer columns ``a`` and ``b``. Returns ``node`` and ``component``, the
    smallest node reachable from it, for every node that has an edge to another node.

    Each round links a node's neighbours to the smallest of them, until every component is a
    star around its smallest node; the number of rounds grows with the logarithm of a
    component's width. Each round is checkpointed, so lost executors do not restart the loop.
    Self-links and repeated edges change nothing; an empty table gives an empty table.
    """
    edges = edges.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    edges = edges.where("a > b").distinct().checkpoint()
    print_of = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == print_of or now[0] == 0:
            break
        print_of = now
        edges = _toward_smallest(edges).checkpoint()
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

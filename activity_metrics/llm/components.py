"""Connected components of a large graph, with joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_metrics.workspace import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One step towards stars: neighbours of a node move to its smallest one.

    ``larger`` moves the neighbours above the node, otherwise those below it and
    the node itself.  Every edge has its larger node in ``a``.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame, name: str) -> DataFrame:
    """``node, component`` for every node that has an edge (``a``, ``b``).

    The component is its smallest node.  Alternating steps make each component
    a star within a number of rounds that grows with the logarithm of its size;
    each round is a written table.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a != b").distinct(), name)
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := edges.agg(state.alias("s")).first()["s"]) != before and now[0]:
        before = now
        edges = written(_stars(_stars(edges, larger=True), larger=False), name)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())

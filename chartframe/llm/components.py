"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartframe.session import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``; direction, repeated links and loops do not
    matter, and links with a null end are ignored. Returns ``node, component``, one row
    for each linked node except the smallest of each component.

    Links are rewritten until every node points straight at its component's smallest
    node, alternating two steps: all larger neighbours of a node move to its smallest
    neighbour, then all smaller ones do. Both keep components intact and need a number
    of steps that grows with the logarithm of the graph. Each step's links are written
    to the shared folder, so lost executors cost at most one step.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    ).distinct()
    edges = settle(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        edges = _to_smallest(both).where("other > smallest")
        edges = edges.select(F.col("other").alias("node"), F.col("smallest").alias("to")).distinct()
        smaller = _to_smallest(edges)
        edges = smaller.select(
            F.explode(F.array(
                F.struct(F.col("other").alias("node"), F.col("smallest").alias("to")),
                F.struct("node", F.col("smallest").alias("to")),
            )).alias("link")
        ).select("link.*").where("node <> to").distinct()
        edges = settle(edges, "links")
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return edges.select("node", F.col("to").alias("component"))
        before = now


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each link, its two ends and the smallest of the node and its neighbours."""
    smallest = edges.groupBy("node").agg(F.min("to").alias("smallest"))
    smallest = smallest.select(F.col("node").alias("of"), F.least("smallest", "node").alias("smallest"))
    return edges.join(smallest, F.col("node") == F.col("of")).select(
        "node", F.col("to").alias("other"), "smallest"
    )

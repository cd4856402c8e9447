"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.llm.work import Scratch, kept


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest of each node's neighbours and itself; hot nodes are aggregated before the shuffle."""
    return links.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every neighbour above a node to the node's smallest neighbour."""
    both = edges.select("node", "near").unionAll(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return (both.where("near > node").join(_nearest(both), "node")
            .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them."""
    least = _nearest(edges)
    moved = edges.join(least, "node").where("near <> least").select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.unionAll(least.select("node", F.col("least").alias("near"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge, named after the component's smallest node.

    ``edges`` has two long columns. Every round is written to the shared folder, and only its row
    count and checksum reach the driver. Loops, repeated edges and NULL ends are ignored. The
    number of rounds grows with the logarithm of the component size.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    with Scratch(edges.sparkSession) as scratch:
        current, before = scratch.keep(links, "graph"), None
        while True:
            state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
            if state == before or not state[0]:
                break
            before = state
            current = scratch.keep(_small_star(_large_star(current)), "graph")
            scratch.drop_all_but_last()
        roots = current.select(F.col("near").alias("node")).distinct()
        return kept(current.select("node", F.col("near").alias("component"))
                    .unionAll(roots.select("node", F.col("node").alias("component"))), "components")

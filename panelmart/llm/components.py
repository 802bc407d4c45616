"""Connected components of a graph of any shape, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.lineage import keep_result


def _to_least(edges: DataFrame) -> DataFrame:
    """The least neighbour of every ``a``, as (a, least)."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, as (node, component).

    ``links`` has columns (a, b) of one orderable type.  Two steps take turns:
    a node's greater neighbours are linked to its least neighbour, then its
    smaller ones and itself are.  The graph keeps its components and ends as
    stars around their least nodes, after a number of turns that grows with the
    logarithm of the longest path.  Each turn moves no more rows than there are links.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = keep_result(ordered.distinct()), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _to_least(both).select("a", F.least("a", "least").alias("least"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _to_least(outward)
        inward = outward.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = keep_result(inward.unionByName(least.select("a", F.col("least").alias("b"))).distinct())

"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvelab.session import cut_lineage


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach.

    Returns ``node`` and ``component`` for every node but the smallest of each
    component.  Each round links the larger neighbours of a node, then the
    smaller ones, to the smallest of them, until every node hangs from the
    smallest of its component.  Rows stay within the number of edges and
    nodes; each round is written to the checkpoint folder.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    stars = cut_lineage(edges.where("a <> b").select(larger.alias("node"), smaller.alias("component")).distinct())
    state = None
    while state != (state := _state(stars)):
        both = stars.select(F.col("node").alias("u"), F.col("component").alias("v")).union(stars.select("component", "node"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        stars = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = stars.groupBy("u").agg(F.min("v").alias("low"))
        linked = stars.join(lowest, "u")
        stars = cut_lineage(
            linked.where("v <> low").select(F.col("v").alias("node"), F.col("low").alias("component"))
            .union(lowest.select("u", "low")).distinct()
        )
    return stars

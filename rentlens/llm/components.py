"""Connected components of an edge table, by alternating star operations.

Every round joins each node to the smallest neighbour it knows, first for its larger
neighbours, then for its smaller ones. Groups shrink to stars in a logarithmic number
of rounds; a round only takes minima and joins on a node, so no group is gathered.
Tables that grow with the edges are merge-joined: stored ones compress so well that Spark
would take them for small and gather them on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.tables import store


def _stars(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b) with a > b."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    large = (
        both.where(F.col("b") > F.col("a")).join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    ).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    moved = large.join(least.hint("merge"), "a").where(F.col("b") != F.col("least"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    ).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for all nodes of ``edges`` (a, b).

    Edges may repeat, point either way or join a node to itself; nodes that only have
    such loops, or none, are left out. No edges give an empty table.
    """
    current = store(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen, current = state, store(_stars(current), "components")

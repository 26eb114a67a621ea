"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of 64-bit ids, return (id, component): the smallest id that each id reaches.

    Each turn links every node's larger neighbours, then its smaller ones, to its smallest neighbour,
    until the edges form stars. Nodes of many edges are combined before they are moved. The number of
    turns grows with the logarithm of the longest chain.
    """
    now = stored(_down(edges.select("a", "b").where("a <> b")), "edges")
    before = _summary(now)
    while True:
        now = stored(_to_smallest(_to_smallest(now, larger=True), larger=False), "edges")
        after = _summary(now)
        if after == before:
            break
        before = after
    members = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _down(edges: DataFrame) -> DataFrame:
    """Every edge once, from the larger id to the smaller."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(20)")))
                 .first())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node that are larger (or smaller) than it to the smallest of them
    and itself."""
    pairs = edges.select("a", "b")
    if larger:
        pairs = pairs.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = pairs.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    joined = pairs.join(smallest, "a")
    if larger:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            joined.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()

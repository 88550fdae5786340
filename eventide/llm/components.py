"""Connected components of an edge table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.stage import staged


def _pull(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One step towards stars: each node's neighbours are linked to its smallest one.

    With ``both_ways`` a node hands its smallest neighbour to its larger neighbours
    only, otherwise to its smaller ones and itself; alternating the two ends in stars.
    The minima are staged, so that the join's two sides are plain tables whose large
    nodes Spark can split.
    """
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    ties = edges.unionByName(flipped) if both_ways else edges
    least = staged(ties.groupBy("a").agg(F.min("b").alias("low"))
                   .select("a", F.least("a", "low").alias("low")), "components")
    near = ties.join(least, "a")
    if both_ways:
        out = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    # The larger end stands first.
    return out.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and rows
    with a null do not matter. The component is its smallest node. Works in a number of
    steps that grows with the logarithm of the longest chain; no step gathers a
    component in one task or in the driver.
    """
    plain = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = staged(plain.distinct(), "components")
    mark = _mark(now)
    while mark[0]:
        now = staged(_pull(_pull(now, True), False), "components")
        before, mark = mark, _mark(now)
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _mark(edges: DataFrame) -> tuple[int, int]:
    """Equal for equal edge sets: their number and the sum of their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

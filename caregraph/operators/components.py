"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.session import checkpointed


def _towards_least(edges: DataFrame) -> DataFrame:
    """One round of star building: every node's larger, then smaller neighbours move to its least neighbour."""
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = larger.groupBy("u").agg(F.min("v").alias("m"))
    smaller = larger.join(least, "u")
    moved = smaller.filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.toDF("u", "v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` reaches.

    ``edges`` has two columns of one sortable type, in either direction, repeats and loops
    allowed. Returns ``node`` and ``component`` for every node that has an edge
    to another one. Stars grow round by round until nothing moves, which takes
    about as many rounds as the logarithm of the longest path. Only two sums
    reach the driver; each round's edges are checkpointed.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("decimal(20,0)"))).first())

    edges = edges.toDF("u", "v").filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = checkpointed(edges.distinct())
    before = state(edges)
    while before[0]:
        edges = checkpointed(_towards_least(edges))
        after = state(edges)
        if after == before:
            break
        before = after
    nodes = edges.toDF("node", "component")
    return nodes.union(nodes.select(F.col("component"), F.col("component"))).distinct()

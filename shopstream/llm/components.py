"""Connected components of a graph that Spark holds as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Hang each node's neighbours on its least one: first the greater neighbours, then the rest.

    The least neighbours are written before they are joined, so Spark can split the rows of a node with
    very many neighbours.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    large = (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    ).distinct()
    down = stored(large.groupBy("a").agg(F.min("b").alias("least")))
    small = large.join(down, "a")
    moved = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(down.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's least node.

    Edges may repeat and point either way. Each step is a few joins and is written to shared
    storage; the number of steps grows with the logarithm of the number of nodes.
    """
    ordered = edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    current, before = stored(ordered.distinct()), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, current = state, stored(_stars(current))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)

"""Connected components of a graph that is never held in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratabase.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes of a component share one root.

    In each round every node joins its smallest neighbour, and links between
    nodes that now coincide disappear. Nodes should be random numbers, such as
    hashes: then a constant share of them disappears in a round, whatever the
    shape of the graph.
    """
    links = links.toDF("a", "b").where("a != b")
    roots = links.select("a").union(links.select("b")).distinct().select(
        F.col("a").alias("node"), F.col("a").alias("root"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moved = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moves")
        roots = roots.join(moved, roots.root == moved.a, "left").select(
            "node", F.coalesce("to", "root").alias("root"))
        left, right = moved.select("a", F.col("to").alias("x")), moved.select(F.col("a").alias("b"), F.col("to").alias("y"))
        links = stored(links.join(left, "a").join(right, "b").where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return stored(roots, "roots")

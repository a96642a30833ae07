"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import written


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the component's smallest node, for each node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Each turn links
    every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until all edges point at their
    component's smallest node.  Groups are only ever reduced to a minimum, so a
    node with very many edges needs no memory of its own; the number of turns
    grows with the logarithm of the longest path.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    before = _digest(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = (both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        down = larger.where("a <> b").distinct()
        smallest = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (down.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionAll(smallest.select("a", F.col("m").alias("b"))))
        edges = written(smaller.where("a <> b").distinct(), "edges")
        after = _digest(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after

"""Connected components of a graph of any size, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrack.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are tied to the smallest node around it."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node's smaller neighbours, and the node, are tied to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    tied = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that can be reached) of every node with an edge.

    ``edges`` has two columns of one type. Loops and edges with a null end are ignored; repeated and reversed
    ones count once. Each round is written to the shared work folder; rounds grow with the logarithm of the
    longest path. No edges give no rows.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where((a != b)).distinct(), "edges")
    state = lambda e: e.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).head()
    before, now = None, state(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)), "edges")
        before, now = now, state(edges)
    ends = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(ends)

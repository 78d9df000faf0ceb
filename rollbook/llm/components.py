"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.session import discard, materialize


def _smallest_neighbour(both: DataFrame) -> DataFrame:
    """For edges listed at both ends, each node's smallest neighbour or itself."""
    return both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each step leaves
    at most as many edges as before, so nothing is collected and a node with very
    many neighbours is only ever a join key. Edges that name a node twice or hold a
    null are ignored.
    """
    edges = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        large = both.where("b > a").join(_smallest_neighbour(both).withColumnRenamed("node", "a"), "a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        tops = _smallest_neighbour(both)
        large = large.union(tops.where("node != least")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.a", "e.b")
        merged = materialize(small.where("a != b").distinct(), "edges")
        discard(edges)
        edges = merged
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())

"""Connected components of a graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import settled


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges (a long, b long)`` with the least node that it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its least neighbour, then its smaller ones do. The number of rounds
    grows with the logarithm of the graph's size, and no step gathers a node's
    neighbours in one place: each takes a minimum, combined before the shuffle,
    and a join that Spark can split where one node has very many neighbours.

    Returns ``node, component`` for nodes that have an edge to another.
    """
    edges = settled(_ordered(edges.select("a", "b")))
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _ordered(_to_least(both).where("b > a").select(F.col("least").alias("a"), "b"))
        # here a is the larger end
        down = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        moved = _to_least(down)
        edges = settled(
            _ordered(moved.select(F.col("least").alias("a"), "b").union(moved.select(F.col("least").alias("a"), F.col("a").alias("b"))))
        )
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Different edges between different nodes, the smaller node first."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _to_least(edges: DataFrame) -> DataFrame:
    """Add to each directed edge (a, b) the least of a and all that a points to."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")

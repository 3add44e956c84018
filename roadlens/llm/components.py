"""Connected components of a graph whose edges need not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.plans.common import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; ``root`` is the
    smallest node that can be reached.

    Each round links all larger neighbours of a node to its smallest
    neighbour, then does the same for the smaller ones, so that long chains
    shorten by a factor.  Smallest neighbours are written before they are
    joined: Spark can then split the rows of a node with very many links.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "least_neighbours")
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        edges = materialize(edges, "links")
        least = materialize(edges.groupBy("a").agg(F.min("b").alias("root")), "least_neighbours")
        smaller = edges.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = materialize(smaller.union(least.select("a", F.col("root").alias("b"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """A count and checksum; equal states mean that a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())

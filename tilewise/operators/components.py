"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewise.session import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b of one type).

    Alternating star contraction: each round links the larger neighbours of
    every node to its smallest neighbour, then its smaller neighbours
    likewise, until all nodes hang directly on the smallest node of their
    component.  The number of rounds grows with the logarithm of the longest
    path; smallest neighbours are found by a combinable ``min``, so a hub
    with very many links is never gathered in one place.
    """
    current = materialize(_oriented(edges), "links")
    while True:
        contracted = materialize(_small_star(_large_star(current)), "links")
        settled = _fingerprint(current) == _fingerprint(contracted)
        discard(current)
        current = contracted
        if settled:
            break
    children = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return children.union(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller node ``b``."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _oriented(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _oriented(moved.union(smallest.select("a", F.col("m").alias("b"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and an order-free checksum, enough to see that nothing moved."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(h % 1_000_003), F.sum(F.shiftright(h, 33))).first())

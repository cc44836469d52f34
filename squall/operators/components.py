"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.session import run_dir
from squall.sources.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the pairs ``edges(a, b)``; root is the smallest node.

    Nodes are of any type that can be ordered. Nodes linked to nothing but themselves
    are left out.

    Each pass first links every larger neighbour of a node to the node's
    smallest neighbour, then does the same for its smaller neighbours. Every
    step is a minimum per node, which combines before the shuffle, and a join,
    so a node with very many neighbours is never gathered into one task. Passes
    are written to shared storage and end when they change nothing, which takes
    a number of passes that grows with the logarithm of the graph.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = _stored(links.filter("a <> b").distinct())
    state = _digest(links)
    while True:
        links = _stored(_small_star(_large_star(links)))
        before, state = state, _digest(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )


def _stored(links: DataFrame) -> DataFrame:
    return store(links, run_dir(links.sparkSession, "links"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    joined = both.join(least, "a").filter("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a <> b").unionByName(least.withColumnRenamed("m", "b")).distinct()

"""Connected components of a graph given as an edge table.

Alternates two star operations until the graph is a set of stars: each node
hands its larger neighbours, then its smaller ones, to the smallest node it
knows. Only the minimum per node is aggregated, which combines before the
shuffle, so a node with very many neighbours is no single group; the joins
read written tables and can be split or broadcast by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldnote.llm.staging import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``edges`` has columns ``a`` and ``b`` of one orderable type. Returns
    ``node`` and ``root``, the smallest node of its component, for every node
    that has an edge to another node and is not a root itself. Null ends,
    loops and repeated edges are ignored; without edges the result is empty."""
    stars = scratch.save(_ordered(edges))
    seen = _digest(stars)
    while True:
        stars = scratch.save(_small_star(scratch.save(_large_star(stars, scratch)), scratch))
        now = _digest(stars)
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _ordered(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    lowest = scratch.save(
        edges.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                       F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e"))
        .groupBy(F.col("e.u").alias("u")).agg(F.min("e.v").alias("v"))
        .select("u", F.least("u", "v").alias("m")))
    return edges.join(lowest, F.col("b") == F.col("u")).select("a", F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    lowest = scratch.save(edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")))
    linked = edges.join(lowest, F.col("a") == F.col("u"))
    return (linked.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct())

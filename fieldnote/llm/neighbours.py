"""Nearest neighbours by largest inner product, over a graph.

NN-descent builds a graph that links every vector to near ones: neighbours of a
vector are likely to be neighbours of each other, so each round compares the
neighbours of every vector, forward and reverse, and keeps the best per vector.
A first graph comes from comparing vectors that share the same strongest random
directions, in several drawings, which connects most parts. Queries walk the graph
greedily from their own neighbours to ever nearer ones. Equal vectors are one node.

A graph may miss near vectors, as among vectors without clusters, in very tight ones or
of very unlike lengths. So an exact check follows: what the walk found sets a bound for
each query, and every vector that reaches it is added. It multiplies blocks of queries
with blocks of vectors, and few pairs pass the bounds.

For the graph, vectors get one more component that makes all norms equal, so
that long vectors do not attract every link, and are rounded to bytes. Results
are scored with the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldnote.llm.staging import Scratch

DEGREE = 32
#: Below any nearness, for vectors that still lack links.
NEVER = -1 << 31
#: Reverse links that a vector takes into a round, on average at most.
REVERSE = 16
#: New links that one comparison of neighbours offers each of them.
OFFERS = 6
ROUNDS = 3
#: Rows compared at once for the first graph, and how often rows are grouped.
GROUP, DRAWINGS = 2500, 8
#: Candidates that a query expands at a time, and the rank they must reach.
BEAM, REACH = 32, 128


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only, and one that is not zero."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & number & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``vectors`` has a unique ``id`` (long) and a ``vector`` (array of
    numbers, all of one length); ``queries`` tells which rows are queries.
    Returns for each query its ``k`` nearest other rows:
    ``query``, ``rank`` from 1, ``id`` and ``score``, ties by smaller ``id``.
    Unusable vectors and null ids take no part; a table of one gives nothing."""
    scratch = Scratch(vectors.sparkSession, "neighbours")
    rows = scratch.save(vectors.where(F.col("id").isNotNull() & usable(F.col("vector")))
                        .select("id", F.col("vector").cast("array<double>").alias("vector"), queries.alias("asks")))
    points = scratch.save(rows.groupBy("vector").agg(F.min("id").alias("id"), F.max("asks").alias("asks")))
    copies = scratch.save(rows.join(points.select("vector", F.col("id").alias("node")), "vector").select("node", "id", "asks"))
    # Of equal vectors only those with the smallest ids can be among the nearest.
    least = copies.withColumn("_n", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(
        F.col("_n") <= k + 1).select(F.col("node").alias("at"), F.col("id").alias("copy"))
    least = scratch.save(least)

    def nearest(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "copy")
        return scratch.save(found.join(least, F.col("id") == F.col("at")).withColumn("_n", F.row_number().over(order))
                            .where(F.col("_n") <= k + 1).select(F.col("query").alias("node"), "copy", "score"))

    asked = points.where("asks").select(F.col("id").alias("query"), F.col("vector").alias("sought"))
    itself = _products(asked.select("query", F.col("query").alias("id")), points, asked)
    near = nearest(_walk(points, build_graph(points, scratch), k, scratch).select("query", "id", "score").union(itself))
    bounds = near.groupBy("node").agg(F.when(F.count("*") > k, F.min("score")).alias("bound"))
    missed = _reaching(points, asked.join(bounds, F.col("query") == F.col("node")), k, scratch)
    known = near.select(F.col("node").alias("query"), F.col("copy").alias("id"))
    added = scratch.save(_products(missed.join(known, ["query", "id"], "left_anti"), points, asked))
    near = near.union(added.join(least, F.col("id") == F.col("at")).select(F.col("query").alias("node"), "copy", "score"))
    ranks = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (copies.where("asks").select("node", F.col("id").alias("query")).join(near, "node")
            .where("copy != query").select("query", F.col("copy").alias("id"), "score")
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))


def _reaching(points: DataFrame, asked: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """``query`` and ``id`` of all other points whose product with a query reaches its
    ``bound``, or of the ``k`` nearest in each block of points if these are more."""
    def packed(rows: DataFrame, vector: str, *columns: str) -> DataFrame:
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), GROUP):
                    part = batch.iloc[start:start + GROUP]
                    yield pd.DataFrame({vector: [np.stack(part[vector].to_numpy()).tobytes()]} |
                                       {c: [part[c].to_numpy().tobytes()] for c in columns})

        schema = ", ".join(f"{c} binary" for c in (vector, *columns))
        return scratch.save(rows.select(vector, *columns).mapInPandas(pack, schema))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                queries, ids = np.frombuffer(row.query, np.int64), np.frombuffer(row.id, np.int64)
                order = np.argsort(ids)  # the smaller of equally near ones comes first
                ids, vectors = ids[order], np.frombuffer(row.vector).reshape(len(ids), -1)[order]
                sought, bound = np.frombuffer(row.sought).reshape(len(queries), -1), np.frombuffer(row.bound)
                score = sought @ vectors.T
                score[queries[:, None] == ids] = -np.inf
                # Sums in another order may differ in their last digits.
                slack = 1e-12 * np.linalg.norm(sought, axis=1) * np.linalg.norm(vectors, axis=1).max()
                reach = (score >= (bound - slack)[:, None]) & (score > -np.inf)
                many = np.flatnonzero(reach.sum(axis=1) > k)
                best = np.argsort(-score[many], axis=1, kind="stable")[:, :k]
                reach[many] = False
                reach[many[:, None], best] = True
                at, other = np.nonzero(reach)
                yield pd.DataFrame({"query": queries[at], "id": ids[other]})

    bounded = asked.withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    pairs = packed(bounded, "sought", "query", "bound").crossJoin(packed(points, "vector", "id"))
    return pairs.mapInPandas(compare, "query long, id long")


def build_graph(points: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``links``, its nearest others as (``near``, ``other``)."""
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = points.agg(F.count("*"), F.max(F.sqrt(squared))).first()
    codes = scratch.save(_encode(points, longest or 1.0, max(2, int((count / GROUP) ** 0.5))))
    placed = codes.select("id", "code", F.explode("places").alias("place"))
    large = placed.groupBy("place").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    first = (placed.join(large, "place").withColumn("part", F.pmod(F.xxhash64("id", "place"), F.col("parts")))
             .groupBy("place", "part")
             .agg(F.collect_list("id").alias("ids"), F.collect_list("code").alias("codes"),
                  F.collect_list(F.lit(NEVER)).alias("least")))
    graph = scratch.save(_best(_compare(first, DEGREE)))
    quality = -1
    for _ in range(ROUNDS):
        now = graph.agg(F.sum(F.aggregate("links", F.lit(0).cast("long"), lambda t, x: t + x["near"]))).first()[0] or 0
        if now <= quality * 1.001:
            break
        quality = now
        graph = scratch.save(_round(codes, graph, scratch))
    return graph


def _encode(points: DataFrame, longest: float, directions: int) -> DataFrame:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"].to_numpy()) / longest
                rest = np.sqrt(np.maximum(0, 1 - (rows ** 2).sum(axis=1, keepdims=True)))
                axes = np.random.default_rng(1).normal(size=(rows.shape[1], DRAWINGS * 2 * directions))
                strongest = (rows @ axes).reshape(len(rows), DRAWINGS, 2, directions).argmax(axis=3)
                places = (np.arange(DRAWINGS) * directions + strongest[:, :, 0]) * directions + strongest[:, :, 1]
                codes = np.rint(np.hstack([rows, rest]) * 127).astype(np.int8)
                yield pd.DataFrame({"id": batch["id"], "places": list(places), "code": [c.tobytes() for c in codes]})

    return points.select("id", "vector").mapInPandas(encode, "id long, places array<long>, code binary")


def _compare(groups: DataFrame, offers: int) -> DataFrame:
    """Compare the members of each group with each other. A member is
    offered its best ones, if nearer than the ``least`` near link it has."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for ids, codes, least in zip(batch["ids"], batch["codes"], batch["least"]):
                codes = np.frombuffer(b"".join(codes), np.int8).reshape(len(ids), -1).astype(np.float32)
                near = codes @ codes.T
                near[ids[:, None] == ids] = -np.inf
                width = min(offers, len(ids))
                best = np.argpartition(-near, width - 1, axis=1)[:, :width]
                value = np.take_along_axis(near, best, axis=1)
                row, column = np.nonzero(value > least[:, None])
                found.append(np.stack([ids[row], ids[best[row, column]], value[row, column].astype(np.int64)], axis=1))
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["id", "other", "near"])

    return groups.select("ids", "codes", "least").mapInPandas(compare, "id long, other long, near long")


def _best(links: DataFrame) -> DataFrame:
    """The nearest links of every vector. Each comes from few comparisons, so a
    vector's links are a small group."""
    return links.groupBy("id").agg(F.slice(
        F.sort_array(F.collect_set(F.struct("near", "other")), asc=False), 1, DEGREE).alias("links"))


def _round(codes: DataFrame, graph: DataFrame, scratch: Scratch) -> DataFrame:
    ahead = graph.select("id", F.explode("links").alias("link")).select("id", F.col("link.other").alias("other"))
    popular = ahead.groupBy("other").agg(F.count("*").alias("n"))
    back = (ahead.join(popular, "other")
            .where(F.pmod(F.xxhash64("id", "other"), F.col("n")) < REVERSE)
            .select(F.col("other").alias("id"), F.col("id").alias("other")))
    least = F.when(F.size("links") >= DEGREE, F.element_at("links", -1)["near"]).otherwise(NEVER)
    members = scratch.save(codes.join(graph, "id", "left").select(
        F.col("id").alias("other"), "code", F.coalesce(least, F.lit(NEVER)).cast("long").alias("least")))
    groups = (ahead.union(back).distinct().join(members, "other")
              .groupBy("id")
              .agg(F.collect_list("other").alias("ids"), F.collect_list("code").alias("codes"),
                   F.collect_list("least").alias("least")))
    old = graph.select("id", F.explode("links").alias("link")).select("id", "link.other", "link.near")
    return _best(old.union(_compare(groups, OFFERS)))


def _walk(points: DataFrame, graph: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Greedy search: expand the nearest rows found so far until the nearest
    ``REACH`` of every query have been expanded."""
    asked = points.where("asks").select(F.col("id").alias("query"), F.col("vector").alias("sought"))
    links = scratch.save(graph.select(F.col("id").alias("at"), F.col("links.other").alias("others")))
    found = scratch.save(_scored(asked.select("query", F.col("query").alias("at")), links, points, asked)
                         .withColumn("done", F.lit(False)))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    while True:
        ranked = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 3 * REACH)
        turn = F.sum(F.when(F.col("done"), 0).otherwise(1)).over(order)
        ranked = scratch.save(ranked.withColumn("now", ~F.col("done") & (F.col("place") <= REACH) & (turn <= BEAM)))
        if not ranked.where("now").take(1):
            return ranked.where(F.col("place") <= k).select("query", F.col("place").alias("rank"), "id", "score")
        new = _scored(ranked.where("now").select("query", F.col("id").alias("at")), links, points, asked,
                      ranked.select("query", "id"))
        found = ranked.select("query", "id", "score", (F.col("done") | F.col("now")).alias("done")).union(
            new.withColumn("done", F.lit(False)))


def _scored(expanded: DataFrame, links: DataFrame, points: DataFrame, asked: DataFrame,
            known: DataFrame | None = None) -> DataFrame:
    """The neighbours of expanded rows that are not known yet, with scores."""
    reached = (expanded.join(links, "at").select("query", F.explode("others").alias("id"))
               .where("id != query").distinct())
    if known is not None:
        reached = reached.join(known, ["query", "id"], "left_anti")
    return _products(reached, points, asked)


def _products(reached: DataFrame, points: DataFrame, asked: DataFrame) -> DataFrame:
    """Pairs of ``query`` and ``id`` with their inner product."""
    product = F.aggregate(F.zip_with("sought", "vector", lambda a, b: a * b), F.lit(0.0), lambda t, x: t + x)
    return (reached.join(points.select("id", "vector"), "id").join(asked, "query")
            .select("query", "id", product.alias("score")))

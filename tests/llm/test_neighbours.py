"""Nearest vectors where the graph falls apart, and among equal vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldnote.llm import neighbours


def search(spark, points, k, step=1):
    table = spark.createDataFrame([(i, list(map(float, p))) for i, p in enumerate(points)], "id long, vector array<double>")
    found = {}
    for r in neighbours.search(table, F.col("id") % step == 0, k=k).orderBy("query", "rank").collect():
        found.setdefault(r["query"], []).append(r["id"])
    return found


def all_pairs(points, k, step=1):
    product = np.array(points, float) @ np.array(points, float).T
    return {q: [i for i in sorted(range(len(points)), key=lambda i: (-product[q][i], i)) if i != q][:k]
            for q in range(0, len(points), step)}


@pytest.mark.parametrize("points", [
    [[1, 0], [-1, 0]],
    [[1, i] for i in range(1, 11)] + [[-1, -i] for i in range(1, 11)],
    [[3, 4]] * 5 + [[4, 3]] * 2 + [[0, 1]],
])
def test_opposite_groups_and_copies(spark, points):
    assert search(spark, points, 20) == all_pairs(points, 20)


def test_many_equal_vectors(spark):
    points = [[1, 2, 2]] * 3000 + [[2, 1, 2]] * 10
    assert search(spark, points, 20, step=500) == all_pairs(points, 20, step=500)


def test_vectors_without_clusters_and_of_unlike_lengths(spark):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(6000, 48)) * np.exp(2 * draw.normal(size=(6000, 1)))
    assert search(spark, points, 20, step=200) == all_pairs(points, 20, step=200)

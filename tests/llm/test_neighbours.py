"""Nearest neighbours against products with all vectors, over small invented vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from weatherloom.llm.neighbours import Parts, Search, Tree, nearest

SCHEMA = "vec_id long, embedding array<float>"


def clustered(n: int, size: int = 12, seed: int = 1) -> np.ndarray:
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(15, size))
    return (centres[pick.integers(0, 15, n)] + 0.3 * pick.normal(size=(n, size))).astype(np.float32)


def brute_force(rows, every=20, keep=20) -> list[tuple]:
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    out = []
    for query, vector in rows:
        if query % every == 0:
            score = np.cumsum(matrix * np.array(vector, np.float64), axis=1)[:, -1]
            others = [k for k in np.lexsort((ids, -score)) if ids[k] != query][:keep]
            out += [(query, rank, int(ids[k]), float(score[k])) for rank, k in enumerate(others, 1)]
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({"id": F.lit("x"), "rank": F.lit(0), "leaf": F.lit(None).cast("int")})


def test_recall_and_scores(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(clustered(3000))]
    found = sorted(map(tuple, nearest(frame(spark, rows), how=Search(leaf=60, part=700)).collect()))
    truth = {(q, i): score for q, _, i, score in brute_force(rows)}
    assert len(found) == len(truth) and [r[:2] for r in found] == [r[:2] for r in brute_force(rows)]
    hits = [r for r in found if (r[0], r[2]) in truth]
    assert len(hits) >= 0.9 * len(truth)
    assert all(truth[r[0], r[2]] == r[3] for r in hits)


def test_copies_ties_and_unusable_vectors(spark):
    vectors = clustered(120, 4)
    rows = [(i, vectors[i % 40].tolist()) for i in range(120)]  # three copies of each
    rows += [(i, vectors[7].tolist()) for i in range(1000, 1200)]  # and a large group, queries among it
    odd = [(None, [1.0] * 4), (2000, None), (2020, []), (2040, [0.0] * 4), (2060, [1.0, None, 1.0, 1.0]), (2080, [float("nan")] * 4), (2100, [float("inf"), 1.0, 1.0, 1.0]), (2120, [1.0] * 5)]
    found = nearest(frame(spark, rows + odd + rows[:50]), how=Search(recall=1.0, leaf=16, part=30))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_few_vectors(spark):
    assert nearest(frame(spark, [(0, [1.0, 2.0]), (1, [3.0, 4.0])])).collect() == [(0, 1, 1, 11.0)]
    assert nearest(frame(spark, [(0, [1.0, 2.0])])).count() == 0
    assert nearest(frame(spark, [(0, None)])).count() == nearest(frame(spark, [])).count() == 0


def test_tree_reaches_every_leaf_once():
    rows = clustered(2000).astype(float)
    tree = Tree(rows, 40, 4)
    leaves = tree.assign(rows)
    assert sorted(tree.visits(rows[0], 10**6)) == list(range(tree.leaves)) and set(leaves) <= set(range(tree.leaves))
    assert len(tree.visits(rows[0], 3)) == 3


def test_parts_hold_few_vectors_and_split_large_leaves():
    parts = Parts({0: 5, 1: 4, 2: 35, 3: 2, 5: 10}, 6, 10)
    assert parts.first.tolist() == [0, 0, 1, 5, 0, 6] and parts.count.tolist() == [1, 1, 4, 1, 0, 1]
    assert set(parts.of(np.full(200, 2), np.arange(200))) == {1, 2, 3, 4}
    assert parts.reached([3, 0, 1, 4]) == [{"part": 5, "visits": [3]}, {"part": 0, "visits": [0, 1]}]

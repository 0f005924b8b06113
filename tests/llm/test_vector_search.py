"""Nearest neighbours against brute force, in exact scores and in recall."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from martloom.llm.vector_search import nearest, search


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(2000, 16)) + 2 * rng.normal(size=(10, 16))[rng.integers(0, 10, 2000)]).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    got = search(rows, F.col("vec_id") % 20 == 0, k=10, parts=8, block_rows=150).orderBy("query_id", "rank").collect()
    exact, found = vectors.astype(float) @ vectors.T.astype(float), {}
    for r in got:
        assert r.vec_id != r.query_id and abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert len(found) == 100 and all(len(x) == 10 and x == sorted(x) for x in found.values())
    np.fill_diagonal(exact, -np.inf)
    best = {q: set(np.lexsort((np.arange(2000), -exact[q]))[:10].tolist()) for q in found}
    assert np.mean([len(best[q] & {i for _, i in found[q]}) / 10 for q in found]) >= 0.9


def test_odd_vectors_take_no_part(spark):
    odd = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, [2.0, 5.0]), (20, None)]
    got = search(table(spark, odd), F.col("vec_id") % 20 == 0, k=5).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(0, 1, 1, 2.0), (0, 2, 7, 2.0)]
    assert search(table(spark, []), F.col("vec_id") % 20 == 0).collect() == []


def test_finding_neighbours_keeps_one_block_in_memory():
    vectors = np.random.default_rng(3).normal(size=(6000, 8))
    tracemalloc.start()
    found = nearest(vectors, vectors, 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape == (6000, 5) and most < 4 * 1000 * 6000 * 8

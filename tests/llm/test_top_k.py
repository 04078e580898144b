"""Results against scoring every pair."""

import math

import numpy as np
import pytest

from tillstar.llm import top_k


def brute(vectors, queries, k):
    out = {}
    for q in queries:
        scored = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return {q: found for q, found in out.items() if found}


@pytest.mark.parametrize("block", [10_000, 37])
def test_all_pairs(spark, block):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(0, 0.2, 16).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]  # many equal vectors
    rows += [(500, None), (501, [None] + [0.1] * 15), (502, [math.nan] * 16), (503, [math.inf] * 16), (504, [0.5, -0.5]), (505, [0.25, 0.5]), (550, [9.0])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    scaled = top_k.scaled(frame, "embedding", 256)
    vectors = {r.vec_id: r.vector for r in scaled.collect()}
    assert sorted(vectors) == [*range(420), 504, 505, 550]
    exact = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if i in vectors}
    assert vectors == exact
    wanted = [i for i in vectors if i % 3 == 0]
    got = {}
    for r in top_k.top_k(scaled.where("vec_id % 3 = 0"), scaled, 5, block, block).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == brute(vectors, wanted, 5)


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1]), (50, [2]), (3, [-4])], "vec_id long, vector array<long>")
    rows = top_k.top_k(frame.where("vec_id % 50 = 0"), frame, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 50, 2), (0, 2, 3, -4), (50, 1, 0, 2), (50, 2, 3, -8)]
    assert top_k.top_k(frame.limit(0), frame, 5).collect() == []


def test_stops_early_where_few_can_qualify():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-20, 20, (4000, 2))
    vectors[:5] = 300
    depths = []
    bounds = top_k.SortedLists.bounds
    top_k.SortedLists.bounds = lambda self, depth, first: depths.append(depth) or bounds(self, depth, first)
    try:
        ids = np.arange(4000)
        q, found, _ = top_k.search(np.array([[3, 2]]), np.array([-1]), vectors, ids, 5)
    finally:
        top_k.SortedLists.bounds = bounds
    assert found.tolist() == [0, 1, 2, 3, 4] and max(depths) < 4000

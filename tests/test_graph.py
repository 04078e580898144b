"""Components against a brute-force search, and rounds on long paths."""

import random

import pytest

from tillstar.operators.graph import connected_components


def brute(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def found(spark, edges):
    frame = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.component for r in connected_components(frame).collect()}


def test_random_graph(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(500, 500), (7, 7)]
    edges += [(1000, i) for i in range(1001, 1100)]
    assert found(spark, edges + edges[:20] + [(None, 3)]) == brute(edges)
    assert found(spark, []) == {}


@pytest.mark.parametrize("order", ["ascending", "worst"])
def test_long_path_takes_few_rounds(spark, order, monkeypatch):
    ids = list(range(5000))
    if order == "worst":  # small ids far apart, so that labels travel as far as they can
        ids = [x for pair in zip(ids[:2500], reversed(ids[2500:])) for x in pair]
    rounds = []
    checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda *a: rounds.append(1) or checkpoint(*a))
    assert set(found(spark, list(zip(ids, ids[1:]))).values()) == {0}
    assert len(rounds) <= 24

"""Near vectors against brute force."""

import numpy as np
import pytest

from tillstar.llm.cover_tree import cover_tree, near_groups
from tillstar.llm.vector_copies import near_vectors, unit_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, component_id string, size int"


def clustered(rng, centres, each, dims, spread):
    middle = rng.normal(size=(centres, dims))
    return np.concatenate([m + spread * rng.normal(size=(each, dims)) for m in middle])


def brute(rows):
    def fine(v):
        return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    linked = {i: set() for i in range(len(rows))}
    usable = [i for i, r in enumerate(rows) if r[0] is not None and r[2] is not None and fine(r[1])]
    for i in usable:
        for j in usable:
            a, b = (np.array(rows[k][1]) / np.abs(rows[k][1]).max() for k in (i, j))
            if i != j and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93:
                linked[i].add(j)
    result = []
    for i, (vec_id, *_) in enumerate(rows):
        seen, waiting = {i}, [i]
        while waiting:
            new = linked[waiting.pop()] - seen
            seen |= new
            waiting += new
        low = min((rows[k][0] for k in seen), default=None) if vec_id is not None else None
        result.append((vec_id, len(linked[i]), low, vec_id == low))
    return sorted(result, key=repr)


@pytest.mark.parametrize("spread", [0.0, 0.02, 0.15, 1.0])
def test_trees_find_all_pairs(spread):
    rng = np.random.default_rng(3)
    vectors = unit_vectors(clustered(rng, 12, 40, 16, spread))
    near = vectors @ vectors.T >= 0.93
    for a, b in ((slice(None), slice(None)), (slice(0, 200), slice(200, None)), (slice(0, 1), slice(1, 2))):
        left, right = vectors[a], vectors[b]
        tree = cover_tree(left)
        other = tree if a == b else cover_tree(right)
        found = np.zeros((len(left), len(right)), int)
        for x, y, some in near_groups((left, tree), (right, other), 0.93):
            found[np.ix_(x, y)] += 1 if some is None else some
        if a == b:
            found = np.triu(np.maximum(found, found.T), 1)
            assert (found == np.triu(near, 1)).all()
        else:
            assert (found == near[a, b]).all()


@pytest.mark.parametrize("block_rows", [2048, 40, 3])
def test_links_and_groups(spark, block_rows):
    rng = np.random.default_rng(block_rows)
    vectors = [v.tolist() for v in clustered(rng, 20, 9, 6, 0.12)]  # all made up for this test
    rows = [(1000 - i, v, i % 2, "x", 1) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[0], 0, "x", 1) for i in range(30)]
    odd = [None, [], [0.0] * 6, [1.0, None], [float("nan")] * 6, [float("inf"), 1.0], [1e300, 1e300], [1e-300, 1e-300], [1.0], [2.0], [-1.0]]
    rows += [(i, v, 0, None, None) for i, v in enumerate(odd)]
    rows += [(20, vectors[0], None, "", 0), (21, vectors[0], None, "", 0), (None, vectors[0], 0, "", 0), (2001, vectors[0], 0, "", 0)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute(rows)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []

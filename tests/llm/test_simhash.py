"""Fingerprints and groups against brute force."""

import random
import tracemalloc

import numpy as np
import xxhash

from tillstar.llm import simhash
from tillstar.llm.gray_index import GrayIndex, gray_rank


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(fingerprints):
    group = {d: d for d in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if group[b] < group[a] and (x ^ y).bit_count() <= 3:
                    group[a], changed = group[b], True
    return group


def test_gray_rank():
    n = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(n ^ (n >> np.uint64(1))) == n).all()


def test_index_finds_all_pairs():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 60, np.uint64)
    bits = np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)) for _ in range(9)])
    for part in (bits, bits[:1], bits[:0]):
        part = np.unique(part)
        part = part[np.argsort(gray_rank(part))]
        near = np.bitwise_count(part[:, None] ^ part[None, :]) <= 3
        index = GrayIndex(part)
        pairs = {(i, j) for a, b in index.near_pairs(index, 3) for i, j in zip(a.tolist(), b.tolist())}
        assert pairs == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}
        other = GrayIndex(part[:17])
        pairs = {(i, j) for a, b in index.near_pairs(other, 3) for i, j in zip(a.tolist(), b.tolist())}
        assert pairs == set(zip(*np.nonzero(near[:, :17])))


def test_search_holds_few_pairs():
    bits = np.random.default_rng(2).integers(0, 2**63, 20_000, np.uint64)
    index = GrayIndex(bits[np.argsort(gray_rank(bits))])
    tracemalloc.start()
    for _ in index.near_pairs(index, 3):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 48 << 20


def test_groups(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", " \n", "One", "one", "two words", "É É é", "x " * 3000]  # made up for this test
    for _ in range(25):
        text = rng.choices(words, k=400)
        texts += [" ".join(text), " ".join(text[:-1]), " ".join(text[2:]), " ".join(text).upper()]
    docs = spark.createDataFrame([(1000 - i, t, i) for i, t in enumerate(texts)] + [(1000, None, 0)], "doc_id long, text string, fingerprint int")
    expected = {1000 - i: brute_fingerprint(t) for i, t in enumerate(texts)}
    groups = brute_components(expected)
    for block_rows in (simhash.BLOCK_ROWS, 9):
        rows = simhash.near_copies(docs, block_rows=block_rows).collect()
        assert len(rows) == len(texts) + 1
        assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == expected
        assert {r.doc_id: r.component_id for r in rows} == groups
    assert len(set(groups.values())) < 60
    assert simhash.near_copies(docs.limit(0)).collect() == []

"""Removed bytes against a brute-force search."""

import hashlib
import random

import numpy as np
import pytest

from tillstar.llm import passages, repeats


def brute(documents, length):
    """``doc_id: (bytes, removed, spans, digest)`` for ``(doc_id, text)`` pairs."""
    first = {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    for doc_id, text in texts:
        for i in range(len(text) - length + 1):
            key = text[i : i + length]
            first[key] = min(doc_id, first.get(key, doc_id))
    out = {}
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < doc_id:
                gone[i : i + length] = True
        rest = bytes(b for b, g in zip(text, gone) if not g)
        n_spans = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        out[doc_id] = (len(text), int(gone.sum()), n_spans, hashlib.sha256(rest).hexdigest())
    return out


@pytest.mark.parametrize("length", [50, 21])
def test_random_copies(spark, length, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 700)
    monkeypatch.setattr(repeats, "BYTES_PER_BUCKET", 9000)
    rng = random.Random(length)

    def new(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    shared = [new(rng.randint(30, 200)) for _ in range(12)]
    texts = [None, "", "short", "short", "a" * 400, "a" * 333, "ab" * 90, shared[0], shared[0]]  # made up for this test
    for _ in range(120):
        texts.append("".join(rng.choice([new(rng.randint(0, 90)), rng.choice(shared), rng.choice(shared)[:60]]) for _ in range(rng.randint(1, 6))))
    texts += texts[20:40] + [t[3:-2] + "x" for t in texts[40:60]]
    ids = rng.sample(range(1000), len(texts))
    documents = list(zip(ids, texts))
    frame = spark.createDataFrame([(i, t, "clash") for i, t in documents], "doc_id long, text string, n_spans string").repartition(5)
    rows = repeats.remove_repeats(frame, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == brute(documents, length)
    for r in rows:
        assert len(r.kept_text.encode()) - (r.n_bytes - r.n_removed) in range(0, 2 * r.n_spans + 1)


def test_empty_and_repeated_rows(spark):
    text = "one passage that two rows with the same id hold, and a third row too"  # made up for this test
    frame = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(frame).collect()) == [(1, 0), (1, 0), (2, len(text))]
    assert repeats.remove_repeats(frame.limit(0)).collect() == []


def test_no_task_gets_more_than_a_file_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BYTES_PER_FILE", 2000)
    asked = []
    monkeypatch.setattr(repeats, "new_folder", lambda *a, new=repeats.new_folder: asked.append(new(*a)) or asked[-1])
    texts = [f"{i % 40:03d} is a passage made up for this test, long enough to be found again" for i in range(120)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = repeats.remove_repeats(frame).collect()
    sizes = [r["count"] for r in spark.read.parquet(asked[0]).groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 120 and max(sizes) * len(texts[0]) <= 2000
    assert {r.doc_id: r.n_removed for r in rows} == {k: v[1] for k, v in brute(enumerate(texts), 50).items()}

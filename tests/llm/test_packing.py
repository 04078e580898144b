"""Packed sequences must hold every token once, without gaps, in few sequences."""

import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillstar.llm import packing, word_tokens
from tillstar.llm.tables import tokenizer_file
from tillstar.llm.word_tokens import WordTokenizer

# Texts made up for these tests.
TEXTS = [None, "", "  ", "The cat's 12 hats,\x1c\x85 sat", "É́Σ x Σ", "word " * 30, "same", "same",
         "<|endoftext|> a <|startoftext|>b", "中文　字", "x" * 300]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("word_bpe_49k.json")


def test_words_equal_library(path):
    library = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, WordTokenizer(path).encode(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_characters_equal_library(path):
    words, library = WordTokenizer(path), Tokenizer.from_file(path)
    texts = [f"aA{c}b {c}{c}1 !{c}? '{c}" for c in map(chr, [*range(0x400), 0x4E2D, 0x1F600])]
    texts += ["don't 'S'll rock'n'roll", "<|ENDOFTEXT|>", "a<|endoftext|>'s"]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_of_known_pieces_take_no_memory(path):
    words = WordTokenizer(path)
    letters = [f"ha{a}{b}" for a in "abcdefghij" for b in "abcdefghij"]
    marks = [a + b for a in "!?.,;:#%*+" for b in "!?.,;:#%*+"]
    list(words.encode([" ".join(letters + marks)]))
    before = words.kept_bytes
    list(words.encode([" ".join(word + mark for word in letters for mark in marks)]))
    assert words.kept_bytes == before


def check_sequences(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_documents(spark, path):
    docs = spark.createDataFrame(
        [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(6, "same", "clash")], "doc_id long, text string, piece string"
    )
    rows = packing.pack_documents(docs, path, capacity=16).collect()
    library = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in [*enumerate(TEXTS), (6, "same")]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 16):
            part = ids[k : k + 16]
            expected.append((doc_id, k // 16, k, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    check_sequences(rows, 16)
    assert packing.pack_documents(docs.limit(0), path).collect() == []


def test_few_sequences_over_several_rounds(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(4096, rng.lognormal(6.5, 1, 6000).astype(int) + 1).tolist()
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length int")
    rows = packing.pack_pieces(pieces, items_per_partition=400, partitions_per_merge=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(6000))
    assert check_sequences(rows, 4096) <= 1.01 * -(-sum(lengths) // 4096)


def test_best_fit_takes_the_fullest_bin():
    assert packing.best_fit(np.array([6, 5, 4, 5, 3]), 10) == [[0, 2], [1, 3], [4]]


def test_best_fit_by_count_opens_as_many_bins():
    rng = np.random.default_rng(5)
    for capacity, top in ((10, 10), (97, 60), (97, 97), (4096, 3000)):
        lengths = np.sort(rng.integers(1, top + 1, 3000))[::-1]
        counts = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
        places = packing.best_fit_by_count(counts, capacity)
        spans = defaultdict(list)
        for (item, first, each, offset), end in zip(places.tolist(), [*places[1:, 0].tolist(), len(lengths)]):
            for k in range(end - item):
                spans[first + k // each].append((offset + k % each * lengths[item], lengths[item + k]))
        for places_of_bin in spans.values():
            ends = np.cumsum([n for _, n in sorted(places_of_bin)])
            assert [at for at, _ in sorted(places_of_bin)] == [0, *ends[:-1]] and ends[-1] <= capacity
        assert len(spans) == len(packing.best_fit(lengths, capacity))
    assert len(packing.best_fit_by_count({2500: 10**12, 1500: 10**11, 7: 10**13}, 4096)) < 20


def test_bins_that_nothing_fills_are_not_gathered(spark):
    pieces = spark.range(3000).selectExpr("id AS doc_id", "if(id % 10 = 0, 1500, 2500) AS length")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1k")  # a task for every file, on any number of cores
    try:
        packed = packing.pack_pieces(pieces, items_per_partition=100)
        rows = packed.collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    assert check_sequences(rows, 4096) == 2700
    assert max(pq.read_metadata(f.removeprefix("file://")).num_rows for f in packed.inputFiles()) < 1000


def test_kept_words_stay_within_their_memory(monkeypatch):
    monkeypatch.setattr(word_tokens, "KEPT_BYTES", 8 << 20)
    words = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    for _ in words.encode(" ".join(f"w{i * 7919 + k}" for k in range(200)) for i in range(400)):
        pass
    held = tracemalloc.get_traced_memory()[0] - before
    tracemalloc.stop()
    assert held < 12 << 20

"""Encoding must equal the tokenizers library's, and decoding must restore the text."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillstar.llm import bpe
from tillstar.llm.tables import tokenizer_file

# Texts made up for these tests.
TEXTS = [
    None, "", " ", "\n\n  x", "a", "don't  stop!!'s 123abc", "é" * 700, "ab" * 900, "Straße  　x",
    "mixed ։ 中文 \U0001f600\U0001f600 end", "a<|endoftext|>b <|endoftext|>", "\x00\x1c\x1f \x85", "=" * 1500,
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def joined(codec, text):
    return [i for ids in codec.encode(text) for i in ids.tolist()]


def test_equals_library(path):
    codec, library = bpe.BytePairCodec(path), Tokenizer.from_file(path)
    rng = random.Random(5)
    letters = "aehilnorst" * 3 + " .,'\néß中"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(300)]
    texts += ["".join(rng.choices("aehilnorst", k=3000)) for _ in range(5)]
    for text in texts:
        ids = joined(codec, text)
        assert ids == expected(library, text)
        blocks = [np.array(ids[i : i + 1], np.uint32) for i in range(len(ids))]
        assert "".join(codec.decode(blocks)) == (text or "") == library.decode(ids, skip_special_tokens=False)


def test_windows_emit_what_the_whole_piece_gives(path):
    codec = bpe.BytePairCodec(path)
    assert codec.lookahead < bpe.WINDOW_BYTES
    rng = random.Random(7)
    for _ in range(40):
        data = "".join(rng.choices("neighbourhod", k=rng.randint(300, 2000))).encode()
        assert list(codec.transduce(data)) == codec.merge([codec.byte_ids[b] for b in data])


def test_invalid_bytes_decode_like_the_library(path):
    codec, library = bpe.BytePairCodec(path), Tokenizer.from_file(path)
    ids = joined(codec, "é中")[:1] + joined(codec, "x")
    assert "".join(codec.decode([np.array(ids)])) == library.decode(ids, skip_special_tokens=False)


def test_tables(spark, path):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids int")
    tokens = bpe.encode_texts(docs, path)
    assert tokens.columns == ["doc_id", "text", "token_ids"]
    back = {r.doc_id: r.text for r in bpe.decode_texts(tokens, path).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.round_trip_digests(docs.limit(0), path).collect() == []
    assert bpe.round_trip_digests(docs, path).count() == len(TEXTS)

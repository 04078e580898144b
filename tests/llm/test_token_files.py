"""Files must give back every id, and single documents without reading the rest."""

import io
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tillstar.llm import token_files
from tillstar.llm.tables import new_file_folder, open_filesystem, tokenizer_file


class Source(io.BytesIO):
    """Counts the bytes that are read."""

    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def written(documents, id_type="<u2"):
    sink = io.BytesIO()
    sink.close = lambda: None
    writer = token_files.TokenFileWriter(sink, id_type, frame_bytes=400)
    for doc_id, ids in documents:
        writer.add(doc_id, np.array(ids, "<u4").tobytes())
    writer.close()
    return sink.getvalue()


def test_random_access():
    rng = np.random.default_rng(1)
    documents = [(i * 2, rng.integers(0, 60000, rng.integers(1, 200)).tolist()) for i in range(500)]
    documents.insert(100, documents[100])  # a repeated document
    data = written(documents)
    assert [(d, ids.tolist()) for d, _, ids in token_files.TokenFileReader(io.BytesIO(data)).documents()] == documents
    source = Source(data)
    found = list(token_files.TokenFileReader(source).documents([600, 601, 198, 200]))
    assert [(d, ids.tolist()) for d, _, ids in found] == [x for x in documents if x[0] in (600, 198, 200)]
    assert source.taken < len(data) / 4
    assert len(zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(data)) > 0


def test_damage_is_noticed():
    data = bytearray(written([(1, [5, 6, 7])]))
    reader = token_files.TokenFileReader(io.BytesIO(bytes(data)))
    reader.table[0] = (*reader.table[0][:2], reader.table[0][2] ^ 1)
    with pytest.raises(ValueError, match="damaged"):
        list(reader.documents())


def test_tables(spark):
    texts = ["b " * 50, None, "", "Über alles", "same", "same"]  # made up for this test
    docs = spark.createDataFrame([(9 - i, t, 0) for i, t in enumerate(texts)] + [(5, "same", 0)], "doc_id long, text string, path int")
    path = tokenizer_file("word_bpe_49k.json")
    files = token_files.write_token_files(docs, path, new_file_folder(spark, "test"))
    rows = sorted(map(tuple, token_files.read_token_counts(files).collect()))
    library, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted([*((9 - i, t or "") for i, t in enumerate(texts)), (5, "same")]):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows == expected
    system, name = open_filesystem(files.first().path)
    assert system.get_file_info(name).size > 0
    empty = token_files.write_token_files(docs.limit(0), path, new_file_folder(spark, "test"))
    assert token_files.read_token_counts(empty).collect() == []

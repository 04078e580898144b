"""Token ids as binary files of independent zstandard frames with a trailing seek table.

Layout of a file::

    data frame ...       one zstandard frame for each group of documents
    document index       skippable frame: per data frame, its first doc_id and the
                         number of tokens before it in this file
    seek table           skippable frame in the public zstandard seekable format:
                         compressed size, size and checksum of every frame before it

A data frame holds the number of documents (u32) and the bytes per id (u32), the doc_ids
(i64), their token counts (u32) and all ids, little-endian.  A reader fetches the table
and the index from the end of the file, then decompresses only the frames it needs.
Plain zstandard tools can decompress the files too, as they ignore skippable frames.

Files are in ascending ``doc_id`` order, within a file and from one to the next.  Tasks
write to names of their own, and only the names that successful tasks return belong to
the data set, so a repeated task does no harm.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import new_file_folder, open_filesystem, read, stored, tokenizer_file
from tillstar.llm.word_tokens import ID_BYTES, word_tokenizer

END_OF_TEXT = 1
FRAME_BYTES = 1 << 20  # of ids; a longer document fills a frame of its own
INDEX_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY, INDEX_ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<qq"), struct.Struct("<IBI")
HAS_CHECKSUMS = 0x80


def checksum(data: bytes) -> int:
    """The seek table's checksum: the lower half of XXH64."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents' ids, given as little-endian unsigned 32-bit integers."""

    def __init__(self, sink, id_type: str, frame_bytes: int = FRAME_BYTES):
        self.sink, self.id_type, self.frame_bytes = sink, np.dtype(id_type), frame_bytes
        self.compressor = zstandard.ZstdCompressor()
        self.table: list[tuple[int, int, int]] = []
        self.index: list[tuple[int, int]] = []
        self.waiting: list[tuple[int, bytes]] = []
        self.waiting_bytes = self.tokens = self.documents = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.waiting.append((doc_id, ids))
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        if not self.waiting:
            return
        doc_ids, texts = zip(*self.waiting)
        counts = np.array([len(ids) // ID_BYTES for ids in texts], "<u4")
        content = b"".join(
            [
                struct.pack("<II", len(doc_ids), self.id_type.itemsize),
                np.array(doc_ids, "<i8").tobytes(),
                counts.tobytes(),
                np.frombuffer(b"".join(texts), "<u4").astype(self.id_type).tobytes(),
            ]
        )
        frame = self.compressor.compress(content)
        self.sink.write(frame)
        self.table.append((len(frame), len(content), checksum(content)))
        self.index.append((doc_ids[0], self.tokens))
        self.tokens += int(counts.sum())
        self.documents += len(doc_ids)
        self.waiting, self.waiting_bytes = [], 0

    def close(self) -> None:
        """Write what is left, the document index and the seek table."""
        self._end_frame()
        index = b"".join(INDEX_ENTRY.pack(*entry) for entry in self.index)
        self.sink.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.table.append((len(index) + 8, 0, checksum(b"")))
        table = b"".join(ENTRY.pack(*entry) for entry in self.table)
        footer = FOOTER.pack(len(self.table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", TABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.sink.close()


class TokenFileReader:
    """Random access to one file; ``source`` can seek."""

    def __init__(self, source):
        self.source = source
        source.seek(0, 2)
        end = source.tell()
        frames, _, magic = FOOTER.unpack(self._read(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        at = end - FOOTER.size - frames * ENTRY.size
        self.table = list(ENTRY.iter_unpack(self._read(at, frames * ENTRY.size)))
        index_size = self.table.pop()[0]
        at -= 8 + index_size
        self.index = list(INDEX_ENTRY.iter_unpack(self._read(at + 8, index_size - 8)))
        self.starts = np.cumsum([0, *(size for size, _, _ in self.table)]).tolist()

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def frame(self, k: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """``doc_id``, tokens before it in this file, and ids of each document in frame ``k``."""
        packed_size, size, expected = self.table[k]
        packed = self._read(self.starts[k], packed_size)
        content = zstandard.ZstdDecompressor().decompress(packed, max_output_size=size)
        if checksum(content) != expected:
            raise ValueError(f"frame {k} is damaged")
        documents, width = struct.unpack_from("<II", content)
        doc_ids = np.frombuffer(content, "<i8", documents, 8)
        counts = np.frombuffer(content, "<u4", documents, 8 + 8 * documents)
        ids = np.frombuffer(content, f"<u{width}", offset=8 + 12 * documents)
        start, at = self.index[k][1], 0
        for doc_id, count in zip(doc_ids.tolist(), counts.tolist()):
            yield doc_id, start + at, ids[at : at + count]
            at += count

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """All documents, or the wanted ones, decompressing only the frames that can hold them."""
        if wanted is None:
            for k in range(len(self.table)):
                yield from self.frame(k)
            return
        first, wanted = np.array([doc_id for doc_id, _ in self.index]), set(wanted)
        frames: set[int] = set()
        for doc_id in wanted:
            # a repeated doc_id may go on from one frame to the next
            frames.update(range(max(0, np.searchsorted(first, doc_id) - 1), np.searchsorted(first, doc_id, "right")))
        for k in sorted(frames):
            yield from (found for found in self.frame(k) if found[0] in wanted)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Tokenize ``docs`` and write the ids to files in ``folder``, in ascending doc_id order.

    Every document ends with the end-of-text token; null texts count as empty.  A repeated
    doc_id is written as often as it occurs.  Returns a row per file: ``path, first_doc_id,
    n_documents, n_tokens, tokens_before`` (in all earlier files).
    """

    def write(batches):
        writer, path, first = None, None, None
        words = word_tokenizer(tokenizer)
        id_type = "<u2" if words.library.get_vocab_size() <= 1 << 16 else "<u4"
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, ids in zip(doc_ids, words.encode(batch.column("text").to_pylist())):
                if writer is None:
                    path, first = f"{folder}/{uuid.uuid4().hex}.tokens.zst", doc_id
                    system, name = open_filesystem(path)
                    system.create_dir(name.rpartition("/")[0])
                    writer = TokenFileWriter(system.open_output_stream(name, compression=None), id_type)
                writer.add(doc_id, ids + end)
        if writer:
            writer.close()
            row = {"path": path, "first_doc_id": first, "n_documents": writer.documents, "n_tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "path string, first_doc_id long, n_documents long, n_tokens long"
    files = stored(ordered.mapInArrow(write, schema), "token-files")
    earlier = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_counts(files: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it; the CRC-32 is that of the ids as
    little-endian unsigned 32-bit integers.
    """

    def counts(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, name = open_filesystem(row["path"])
                with system.open_input_file(name) as source:
                    found = [
                        (doc_id, row["tokens_before"] + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, at, ids in TokenFileReader(source).documents()
                    ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    spread = files.select("path", "tokens_before").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(counts, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return what the files hold."""
    target = new_file_folder(spark, "token-files")
    docs = read(spark, folder, "documents")
    return read_token_counts(write_token_files(docs, tokenizer_file("word_bpe_49k.json"), target))

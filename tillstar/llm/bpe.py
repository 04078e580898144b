"""Byte-pair encoding and decoding of whole texts in constant working memory.

Encoding is a left-to-right transducer.  Bytes enter a window, the merge list is applied
to it, and a token is emitted once it is *stable*: no byte that is still to come can
change it.  How far to look ahead follows from the merge list alone (``lookahead``), so
the window never grows, however long a word is.  Decoding runs tokens through an
incremental UTF-8 state machine, which holds back the bytes of an unfinished character.

Null texts count as empty.  An empty text has no tokens.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import itertools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillstar.llm.tables import read, tokenizer_file
from tokenizers import Tokenizer

# How byte-level BPE vocabularies split a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# From here on, character classes differ between Unicode versions of the two libraries.
RARE_CHARACTER = regex.compile("[԰-\U0010ffff]")
WINDOW_BYTES = 256
KEPT_PIECES = 1 << 20
BLOCK = 1 << 16


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in a vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = itertools.count(256)
    return [chr(b if b in plain else next(others)) for b in range(256)]


def lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of a window a token must end to be stable.

    Whether a merge ``(a, b)`` happens can depend on unseen bytes if ``b`` reaches past
    the window or if an earlier merge left it uncertain.  Then ``a`` and ``a + b`` are
    uncertain too, which only later merges can carry further left.  ``reach`` holds, per
    token, how far from the window's end such doubt can begin.
    """
    reach: dict[bytes, int] = {}
    for a, b in merges:
        doubt = len(a) + max(reach.get(b, 0), len(b) - 1)
        for token in (a, a + b):
            reach[token] = max(reach.get(token, 0), doubt)
    return max(reach.values(), default=0)


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        value = {symbol: byte for byte, symbol in enumerate(symbols)}
        
        def text_to_bytes(token: str) -> bytes:
            return bytes(value[c] for c in token)

        self.byte_ids = [vocabulary[symbol] for symbol in symbols]
        self.token_bytes = {i: text_to_bytes(token) for token, i in vocabulary.items()}
        self.merged = [vocabulary[a + b] for a, b in spec["model"]["merges"]]
        self.rank = {
            (vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(spec["model"]["merges"])
        }
        self.lookahead = lookahead(
            (text_to_bytes(a), text_to_bytes(b)) for a, b in spec["model"]["merges"]
        )
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(map(regex.escape, names)) or r"(?!)")
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.kept: dict[str, bytes] = {}

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merge list to ``tokens`` in place: lowest rank first, then leftmost."""
        never = len(self.merged)
        rank = self.rank.get
        ranks = list(map(rank, zip(tokens, tokens[1:]), itertools.repeat(never)))
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            tokens[i : i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), never)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), never)
        return tokens

    def transduce(self, data: bytes) -> Iterator[int]:
        """Tokens of one piece, each emitted as soon as no later byte can change it."""
        waiting, size = b"", WINDOW_BYTES + self.lookahead
        for start in range(0, len(data), WINDOW_BYTES):
            waiting += data[start : start + WINDOW_BYTES]
            last = start + WINDOW_BYTES >= len(data)
            if len(waiting) < size and not last:
                continue
            stable, end = (len(waiting) if last else len(waiting) - self.lookahead), 0
            for token in self.merge([self.byte_ids[b] for b in waiting]):
                if end + len(self.token_bytes[token]) > stable:
                    break
                end += len(self.token_bytes[token])
                yield token
            waiting = waiting[end:]

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        # a piece that fits the window is stable as a whole
        short = len(data) <= WINDOW_BYTES
        tokens = self.merge([self.byte_ids[b] for b in data]) if short else list(self.transduce(data))
        ids = np.array(tokens, np.uint32).tobytes()
        if len(piece) <= 32:
            if len(self.kept) >= KEPT_PIECES:
                self.kept.clear()
            self.kept[piece] = ids
        return ids

    def _pieces(self, text: str) -> Iterator[str]:
        if RARE_CHARACTER.search(text):
            return (text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text))
        return (match[0] for match in PIECES.finditer(text))

    def encode(self, text: str | None) -> Iterator[np.ndarray]:
        """Token ids of ``text`` as blocks of unsigned 32-bit integers.

        Special tokens written out in the text get their own ids.
        """
        text, start = text or "", 0
        kept = self.kept.get
        for match in itertools.chain(self.special_pattern.finditer(text), [None]):
            part = text[start : match.start() if match else len(text)]
            pieces = self._pieces(part)
            while block := list(itertools.islice(pieces, BLOCK)):
                ids = b"".join([kept(piece) or self._piece(piece) for piece in block])
                yield np.frombuffer(ids, np.uint32)
            if match:
                yield np.array([self.special[match[0]]], np.uint32)
                start = match.end()

    def decode(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of token ids, block by block; invalid bytes become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            yield machine.decode(b"".join(map(self.token_bytes.__getitem__, ids.tolist())))
        yield machine.decode(b"", final=True)


@functools.cache
def byte_pair_codec(path: str) -> BytePairCodec:
    """This process's codec for ``path``, with the pieces it has kept from task to task."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every row of ``docs``.

    A column of that name is replaced.
    """
    kept = [c for c in docs.columns if c != "token_ids"]

    def encode(batches):
        codec = byte_pair_codec(tokenizer)
        for batch in batches:
            ids = [
                np.concatenate([np.empty(0, np.uint32), *codec.encode(t)]).astype(np.int32)
                for t in batch.column(text).to_pylist()
            ]
            columns = [batch.column(c) for c in kept]
            columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [*kept, "token_ids"])

    fields = docs.select(kept).schema.add("token_ids", T.ArrayType(T.IntegerType()))
    return docs.select(kept).mapInArrow(encode, fields)


def decode_texts(tokens: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace ``token_ids`` by the text they stand for; null ids give an empty text."""
    kept = [c for c in tokens.columns if c not in ("token_ids", text)]

    def decode(batches):
        codec = byte_pair_codec(tokenizer)
        for batch in batches:
            texts = [
                "".join(codec.decode([np.array(ids or [], np.int64)]))
                for ids in batch.column("token_ids").to_pylist()
            ]
            columns = [batch.column(c) for c in kept]
            columns.append(pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*kept, text])

    fields = tokens.select(kept).schema.add(text, "string")
    return tokens.select(*kept, "token_ids").mapInArrow(decode, fields)


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every document, block by block, keeping only counts and digests.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas)
    and ``decoded_sha256`` (of the decoded text).  Ids and texts never leave the task.
    """

    def digests(batches):
        codec = byte_pair_codec(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                count, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()

                def seen(blocks):
                    nonlocal count
                    for ids in blocks:
                        if len(ids):
                            joined = ",".join(map(str, ids.tolist()))
                            ids_digest.update(("," * bool(count) + joined).encode())
                            count += len(ids)
                            yield ids

                for part in codec.decode(seen(codec.encode(text))):
                    text_digest.update(part.encode())
                rows.append((count, ids_digest.hexdigest(), text_digest.hexdigest()))
            counts, ids, texts = zip(*rows) if rows else ((), (), ())
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(ids, pa.string()),
                "decoded_sha256": pa.array(texts, pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digests, schema)


def run_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document after encoding and decoding it."""
    return round_trip_digests(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))

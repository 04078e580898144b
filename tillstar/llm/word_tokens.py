"""Fast token ids for byte-pair tokenizers that lower-case texts and drop white space.

Such a tokenizer treats every white-space separated word on its own, so the ids of a text
are those of its words, joined.  A word in turn is split into pieces (letters, digits,
punctuation) by the pattern in the tokenizer's file, and merges never cross pieces.

Texts are split some at a time as Arrow arrays, in which every different word is split only
once.  Pieces repeat from text to text, so each Python worker keeps the ids of those it has
seen, from task to task, and applies the merge list only to new ones.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillstar.llm.bpe import byte_symbols
from tokenizers import Tokenizer

KEPT_BYTES = 96 << 20  # of memory for pieces and their ids
ENTRY_BYTES = 180  # of a piece and its ids in a dictionary, besides their own bytes
CHARACTERS_AT_ONCE = 1 << 21  # of texts, unless one alone is longer
ID_BYTES = 4
# Outside these ranges, normal forms and character classes may need the library's own rules.
# So do apostrophes, which may belong to the letters after them, and letters whose lower case
# lies outside.
PLAIN_CHARACTERS = "!-&(-~\xa1-įı-ȹȻ-Ƚȿ-˿"
ALONE, LETTER, OTHER = range(3)


def _joined(parts: pa.LargeBinaryArray, starts: np.ndarray) -> pa.LargeBinaryArray:
    """Join the ``parts`` from each of ``starts`` up to the next one."""
    _, offsets, data = parts.buffers()
    ends = np.frombuffer(offsets, np.int64)[starts]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(ends), data])


class WordTokenizer:
    """Little-endian unsigned 32-bit token ids of whole texts, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        spec = json.loads(self.library.to_str())
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.unusual = regex.compile("|".join([f"[^{PLAIN_CHARACTERS}]", *special]))
        pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # of all characters that take one or two bytes: which others they form a piece with
        self.kinds = np.array(
            [LETTER if pieces.fullmatch("a" + c) else OTHER if pieces.fullmatch("!" + c) else ALONE for c in map(chr, range(1 << 11))],
            np.uint8,
        )
        self.symbols = dict(enumerate(byte_symbols()))
        self.id_bytes = [i.to_bytes(ID_BYTES, "little") for i in range(self.library.get_vocab_size())]
        self.kept: dict[str, bytes] = {}
        self.kept_bytes = 0

    def _split(self, words: pa.LargeStringArray, whole: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The pieces of all words, and where each word's begin; words marked ``whole`` are one piece."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(words) + 1]
        text = np.frombuffer(data or b"", np.uint8)[: offsets[-1]]
        kinds = self.kinds[text]
        first = np.flatnonzero(text[:-1] >= 0xC0)  # of two bytes, except in words that stay whole
        kinds[first] = kinds[first + 1] = self.kinds[(text[first] & 31).astype(np.int64) << 6 | text[first + 1] & 63]
        begins = np.zeros(len(text) + 1, bool)
        begins[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == ALONE)
        begins[:-1] &= (text & 0xC0 != 0x80) & ~np.repeat(whole, np.diff(offsets))
        begins[offsets] = True
        places = np.flatnonzero(begins)
        pieces = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), data])
        return pieces, np.cumsum(begins)[offsets] - 1

    def _learn(self, piece: str) -> bytes:
        if self.unusual.search(piece):
            ids = np.array(self.library.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.symbols)
            ids = b"".join([self.id_bytes[token.id] for token in self.model.tokenize(symbols)])
        self.kept[piece] = ids
        self.kept_bytes += ENTRY_BYTES + len(piece) + len(ids)
        return ids

    def _words(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of each word."""
        unusual = pc.match_substring_regex(words, self.unusual.pattern)
        as_read = pc.if_else(unusual, words, pc.utf8_lower(words))
        pieces, starts = self._split(as_read, unusual.to_numpy(zero_copy_only=False))
        pieces = pieces.dictionary_encode()
        if self.kept_bytes > KEPT_BYTES:
            self.kept.clear()
            self.kept_bytes = 0
        found = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [self.kept.get(piece) for piece in found]
        ids = [self._learn(piece) if known is None else known for piece, known in zip(found, ids)]
        return _joined(pa.array(ids, pa.large_binary()).take(pieces.indices), starts)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.values.dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        yield from _joined(ids, split.offsets.to_numpy()).to_pylist()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; null counts as empty."""
        some, characters = [], 0
        for text in texts:
            some.append(text or "")
            characters += len(some[-1])
            if characters >= CHARACTERS_AT_ONCE:
                yield from self._encode(some)
                some, characters = [], 0
        if some:
            yield from self._encode(some)


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for ``path``, with the pieces it has kept."""
    return WordTokenizer(path)

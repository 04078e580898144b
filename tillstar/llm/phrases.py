"""Phrases whose words stand together more often than chance, mined by partitioning.

The corpus is cut into shards of bounded size, each of one language.

1. Every shard is mined completely.  Its support is the asked support times the shard's share
   of all words: a phrase that falls short in every shard is too rare altogether.
2. Fingerprints of locally frequent phrases are united.  Those that may reach the asked
   support, given what the shards counted, are candidates.  Many shards lower the local
   support to one, and then the counts alone decide here.
3. Each shard counts its candidates word by word, and the counts are added up.

Colliding fingerprints only bring in candidates that the exact count removes.  A phrase is
sent once per shard, however often it occurs there, so no common phrase fills one task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.passages import pair
from tillstar.llm.tables import read, stored

SHARD_WORDS = 1 << 21
BYTES_AT_ONCE = 1 << 20
ENTRIES_PER_BUCKET = 1 << 22
BREAK = b"."
BLANKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", BREAK * 9 + b" ")
NO_LANGUAGE = "und"
SHARES = 16  # of a language, ranked on their own first

SHARD = "shard long, lang string, n_words long, before int, vocabulary binary, tokens binary"
PACKS = "bucket int, shard long, keys binary, counts binary, wants_all boolean"
COUNTED = "lang string, phrase string, words int, n long"


class Numbers(dict):
    """Words numbered in the order they come; 0 is a break between pieces of text."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def token_lists(text: str | None) -> Iterator[list[bytes]]:
    """Lower-cased words and breaks of a text, a part at a time; A to Z only are lower-cased."""
    data = (text or "").encode().lower().translate(BLANKS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + BYTES_AT_ONCE)
        end = len(data) if end < 0 else end
        yield data[at:end].replace(BREAK, b" . ").split()
        at = end


class ShardWriter:
    """Collects tokens by language until a shard is full.

    A text may go on in the next shard.  That begins with the last few tokens again
    (``before``), so phrases across the border are seen; they belong to the later shard.
    """

    def __init__(self, longest: int, size: int):
        self.longest, self.size = longest, size
        self.first, self.made = TaskContext.get().partitionId() << 32, 0
        self._clear()

    def _clear(self) -> None:
        self.held, self.waiting = 0, {}

    def _start(self, lang: str, before: list[bytes]) -> tuple:
        numbers = Numbers()
        tokens = np.fromiter(map(numbers.__getitem__, before), np.int32, len(before))
        return self.waiting.setdefault(lang, (numbers, [tokens]))

    def add(self, lang: str, text: str | None) -> Iterator[dict]:
        for words in token_lists(text):
            for at in range(0, len(words), self.size):
                part = words[at : at + self.size]
                numbers, tokens = self.waiting.get(lang) or self._start(lang, [])
                tokens.append(np.fromiter(map(numbers.__getitem__, part), np.int32, len(part)))
                self.held += len(part)
                if self.held >= self.size:
                    last = np.concatenate(tokens)[-(self.longest - 1) :] if self.longest > 1 else []
                    names = list(numbers)
                    yield from self.flush()
                    self._start(lang, [names[i] for i in last])
        if lang in self.waiting:
            self.waiting[lang][1].append(np.zeros(1, np.int32))

    def flush(self) -> Iterator[dict]:
        for lang, (numbers, tokens) in self.waiting.items():
            joined = np.concatenate(tokens)
            yield {
                "shard": self.first + self.made,
                "lang": lang,
                "n_words": int(np.count_nonzero(joined[len(tokens[0]) :])),
                "before": len(tokens[0]),
                "vocabulary": b"\n".join(numbers),
                "tokens": joined.tobytes(),
            }
            self.made += 1
        self._clear()


def cut_shards(docs: DataFrame, longest: int, size: int) -> DataFrame:
    """The corpus as numbered words, in shards of about ``size`` words of one language."""
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    schema = pa.schema(list(zip([part.split()[0] for part in SHARD.split(", ")], kinds)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardWriter(longest, size)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for shard in writer.add(lang, text.as_py()):
                    yield pa.RecordBatch.from_pylist([shard], schema)
        for shard in writer.flush():
            yield pa.RecordBatch.from_pylist([shard], schema)

    lang = F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")
    return docs.select(lang, "text").mapInArrow(cut, SHARD)


@dataclass
class Phrases:
    """The different phrases of one length in a shard.

    ``seen`` counts all that occur, ``own`` those that belong to the shard.  Phrase i goes on
    from phrase ``start[i]`` of the length before with the word ``word[i]``.
    """

    marks: np.ndarray
    seen: np.ndarray
    own: np.ndarray
    start: np.ndarray
    word: np.ndarray


class Shard:
    def __init__(self, row: dict):
        self.lang, self.before = row["lang"], row["before"]
        self.vocabulary = row["vocabulary"].split(b"\n")
        self.tokens = np.frombuffer(row["tokens"], np.int32).astype(np.int64)

    def mine(self, longest: int, keep: Callable[[Phrases], np.ndarray]) -> Iterator[tuple[Phrases, np.ndarray]]:
        """Phrases of 1 to ``longest`` words, and which of them ``keep`` chose.

        Only chosen phrases are carried on to the next length.
        """
        seed = zlib.crc32(self.lang.encode())
        words = np.array([xxhash.xxh64_intdigest(word, seed) for word in self.vocabulary], np.uint64)
        ends = np.flatnonzero(self.tokens)  # last words of the phrases at hand
        reached = np.zeros(len(self.tokens), np.int64)  # number of the phrase that ends at a token, from 1
        for length in range(1, longest + 1):
            keys = self.tokens[ends]
            if length > 1:
                keys = (reached[ends - 1] - 1) * len(words) + keys
            different, number = np.unique(keys, return_inverse=True)
            start, word = np.divmod(different, len(words))
            marks = pair(marks[start], words[word]) if length > 1 else words[word]
            found = Phrases(
                marks=marks,
                seen=np.bincount(number, minlength=len(different)),
                own=np.bincount(number[ends >= self.before], minlength=len(different)),
                start=start,
                word=word,
            )
            chosen = keep(found)
            yield found, chosen
            going_on = chosen[number]
            reached[:] = 0
            reached[ends[going_on]] = number[going_on] + 1
            ends = np.flatnonzero((reached[:-1] > 0) & (self.tokens[1:] > 0)) + 1


def _rows(table: pa.Table) -> Iterator[dict]:
    for at in range(table.num_rows):
        yield table.slice(at, 1).to_pylist()[0]


def _candidates(shards: DataFrame, longest: int, support: int) -> DataFrame:
    """For each shard, keys of the phrases in it that may reach ``support``, by bucket.

    A shard that kept rare phrases to itself gets all candidates.  Its share of the words is
    more than one in ``support``, so there are never many such shards for many candidates.
    """
    totals = shards.agg(F.sum("n_words").alias("n")).first().n or 0
    share = F.greatest(F.lit(1), F.ceil(F.col("n_words") * support / F.lit(max(1, totals))))
    slack = shards.agg(F.sum(share - 1)).first()[0] or 0  # occurrences that shards may have kept to themselves
    buckets = totals * longest // ENTRIES_PER_BUCKET + 1
    counts_as = np.min_scalar_type(support)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(pa.Table.from_batches([batch])):
                local = max(1, math.ceil(row["n_words"] * support / max(1, totals)))
                parts = [
                    (found.marks[chosen], np.clip(found.own[chosen] - local + 1, 0, support))
                    for found, chosen in Shard(row).mine(longest, lambda phrases: phrases.seen >= local)
                ]
                marks, counts = (np.concatenate(column) for column in zip(*parts))
                bucket = (marks >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                keys, counts = marks.astype(np.uint32)[order], counts.astype(counts_as)[order]
                spans = [(b, slice(*edges[b : b + 2])) for b in range(buckets) if local > 1 or edges[b] < edges[b + 1]]
                packs = [(b, row["shard"], keys[at].tobytes(), counts[at].tobytes(), local > 1) for b, at in spans]
                yield from _packs(packs).to_batches()

    def unite(asked: pa.Table) -> pa.Table:
        bucket, shards, keys, counts, wants_all = (column.to_pylist() for column in asked.columns)
        joined = np.frombuffer(b"".join(keys), np.uint32)
        different, number = np.unique(joined, return_inverse=True)
        most = np.bincount(number, np.frombuffer(b"".join(counts), counts_as), len(different)) + slack
        likely = most >= support
        told, everything = likely[number], different[likely].tobytes()
        edges = np.cumsum([0, *(len(k) // 4 for k in keys)])
        back = [everything if w else joined[i:j][told[i:j]].tobytes() for w, i, j in zip(wants_all, edges, edges[1:])]
        return _packs([(b, s, k, b"", w) for b, s, k, w in zip(bucket, shards, back, wants_all)])

    return shards.mapInArrow(ask, PACKS).groupBy("bucket").applyInArrow(unite, PACKS).withColumn("buckets", F.lit(buckets))


def _packs(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * 5
    arrays = [pa.array(c, k) for c, k in zip(columns, [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()])]
    return pa.Table.from_arrays(arrays, ["bucket", "shard", "keys", "counts", "wants_all"])


def frequent_phrases(shards: DataFrame, longest: int, support: int) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of up to ``longest`` words found ``support`` times."""

    def count(shard: pa.Table, packs: pa.Table) -> pa.Table:
        rows: list[pa.Table] = []
        if shard.num_rows and packs.num_rows:
            buckets = np.uint64(packs.column("buckets")[0].as_py())
            keys = [np.frombuffer(k, np.uint32) for k in packs.column("keys").to_pylist()]
            owner = np.repeat(packs.column("bucket").to_numpy().astype(np.uint64), [len(k) for k in keys])
            told = np.sort(owner << np.uint64(32) | np.concatenate(keys))

            def asked_back(phrases: Phrases) -> np.ndarray:
                bucket = (phrases.marks >> np.uint64(32)) % buckets
                key = bucket << np.uint64(32) | phrases.marks.astype(np.uint32)
                return told[np.minimum(np.searchsorted(told, key), len(told) - 1)] == key if len(told) else key < 0

            mined, names = Shard(next(_rows(shard))), {}
            for length, (found, chosen) in enumerate(mined.mine(longest, asked_back), 1):
                at = np.flatnonzero(chosen)
                words = [mined.vocabulary[i] for i in found.word[at].tolist()]
                if length > 1:
                    words = [names[i] + b" " + word for i, word in zip(found.start[at].tolist(), words)]
                names = dict(zip(at.tolist(), words))
                own = found.own[at]
                phrase = pa.array(words, pa.binary()).cast(pa.string()).filter(pa.array(own > 0))
                columns = [pa.repeat(mined.lang, len(phrase)), phrase, pa.repeat(pa.scalar(length, pa.int32()), len(phrase)), pa.array(own[own > 0])]
                rows.append(pa.Table.from_arrays(columns, ["lang", "phrase", "words", "n"]))
        kinds = [("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())]
        return pa.concat_tables(rows) if rows else pa.schema(kinds).empty_table()

    told = _candidates(shards, longest, support)
    counted = shards.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(count, COUNTED)
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= support)


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _inner_phrases(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, n``: all shorter phrases of two words or more inside each phrase."""
    lengths = F.sequence(F.lit(2), F.col("words") - 1)
    spans = F.flatten(
        F.transform(
            lengths,
            lambda length: F.transform(
                F.sequence(F.lit(1), F.col("words") - length + 1),
                lambda start: _part(F.split("phrase", " "), start, length),
            ),
        )
    )
    return phrases.select("lang", F.explode(spans).alias("phrase"), "n")


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the counts of both parts at their lowest-scoring cut."""
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), cut)
    is_left = F.explode(F.array(F.lit(True), F.lit(False))).alias("is_left")
    left, right = _part(words, F.lit(1), F.col("cut")), _part(words, F.col("cut") + 1, F.col("words"))
    counts = phrases.select("lang", F.col("phrase").alias("part"), "n")
    sides = cuts.select("*", is_left).withColumn("part", F.when(F.col("is_left"), left).otherwise(right))
    sides = sides.join(counts, ["lang", "part"])
    both = sides.groupBy(*cuts.columns).agg(F.max(F.expr("if(is_left, n, null)")).alias("l"), F.max(F.expr("if(is_left, null, n)")).alias("r"))
    # decimals keep products beyond 64 bits exact
    score = F.expr("(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    scored = both.withColumn("score", score)
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("w")
    return scored.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "w.l", "w.r", "w.score")


def collocations(
    docs: DataFrame, longest: int = 3, support: int = 10, covered_percent: int = 50, top: int = 2000, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how they stick together.

    A phrase must occur ``support`` times within pieces between punctuation or line ends.  Its
    score is a million times its count squared, over the counts of its two parts, at the cut
    where that is lowest.  Phrases are dropped if a longer frequent phrase holds them in at
    least ``covered_percent`` of their occurrences.  Null texts are empty; a null ``lang`` is
    ``und``.  Repeated rows count each time.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of the phrase and its parts
    and the number of words in the language.
    """
    shards = stored(cut_shards(docs, longest, shard_words), "word-shards")
    phrases = stored(frequent_phrases(shards, longest, support), "phrases")
    inner = _inner_phrases(phrases.where("words > 2"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    open_phrases = _weakest_cuts(phrases).join(longer, ["lang", "phrase"], "left")
    kept = open_phrases.where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # first within shares of each language, so that one task sees a bounded number of rows
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES)).alias("share")
    ranked = kept.select("*", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best)))
    ranked = ranked.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    totals = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of two or three words in each language of the documents."""
    return collocations(read(spark, folder, "documents"))

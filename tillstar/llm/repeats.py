"""Removal of passages that an earlier document has already.

A byte goes if a string of ``length`` bytes that covers it also starts in a document with a
smaller id.  Equal strings are found by prefix doubling: strings of half the length are
ranked first, unique ones drop out, and pairs of ranks at a distance of half the length
rank the rest (see ``passages``).  A rank is a 64-bit fingerprint.  Ranking every position
would take many times the corpus in shuffled data, so three rounds narrow it down:

1. the smallest half-length rank in each passage: shared by several texts?
2. runs of passages around shared ones: their whole contents, one entry for many copies;
3. single passages, only where runs with one anchor differ.

Texts are written once, in files of limited size, and stay where they are.  A round sends packed ranks from each file
to buckets, where they are sorted, and the verdicts back to the file.  A rank leaves a file
once, with the smallest and largest value that goes with it, so a passage that a large share
of all documents holds does not pile up in a bucket, whatever surrounds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.passages import Block, blocks, mix
from tillstar.llm.tables import new_folder, open_filesystem, read, stored, text_or_empty

LENGTH = 50
BYTES_PER_BUCKET = 1 << 25
BYTES_PER_FILE = 1 << 25  # of text; one task holds what is known about the passages of a file
ROWS_AT_ONCE = 1000
RANK_BYTES = 6  # of an anchor; two that differ only beyond are told apart in later rounds
PACKS = "bucket int, file string, round int, ranks binary, others binary, docs binary, flags binary"
NOTHING = b""
ANCHORS, RUNS, PASSAGES, MIXED = 1, 2, 3, 4  # what packs are about


def _pack(file: str, number: int, ranks, others=None, docs=None, flags=None, bucket: int = 0) -> dict:
    return {
        "bucket": bucket,
        "file": file,
        "round": number,
        "ranks": ranks.tobytes(),
        "others": NOTHING if others is None else others.tobytes(),
        "docs": NOTHING if docs is None else docs.tobytes(),
        "flags": NOTHING if flags is None else flags.tobytes(),
    }


def _table(packs: list[dict]) -> pa.Table:
    kinds = [pa.int32(), pa.string(), pa.int32(), *[pa.binary()] * 4]
    names = ["bucket", "file", "round", "ranks", "others", "docs", "flags"]
    return pa.Table.from_pylist(packs, pa.schema(list(zip(names, kinds))))


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _shorten(ranks: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(ranks.view(np.uint8).reshape(-1, 8)[:, :RANK_BYTES])


def _lengthen(packed: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(packed) // RANK_BYTES, 8), np.uint8)
    whole[:, :RANK_BYTES] = packed.reshape(-1, RANK_BYTES)
    return whole.view(np.uint64).ravel()


def _deal(file: str, number: int, buckets: range, keys: np.ndarray, columns: dict[str, np.ndarray]) -> list[dict]:
    """Packs of ``columns``, one for each of the ``buckets`` that the keys fall into."""
    bucket = (mix(keys) % np.uint64(len(buckets))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(len(buckets) + 1))
    parts = [(b, order[i:j]) for b, i, j in zip(buckets, ends, ends[1:]) if i < j]
    return [_pack(file, number, bucket=b, **{k: v[at] for k, v in columns.items()}) for b, at in parts]


class Verdicts:
    """What the rounds so far have found about the passages of one file."""

    def __init__(self, packs: pa.Table, length: int):
        self.length = length
        number = packs.column("round").to_numpy()
        of = {k: packs.filter(pa.array(number == k)) for k in (ANCHORS, RUNS, PASSAGES, MIXED)}
        self.shared, self.mixed = (np.sort(_lengthen(_column(of[k], "ranks", np.uint8))) for k in (ANCHORS, MIXED))
        self.runs, self.passages = (self._firsts(of[k]) for k in (RUNS, PASSAGES))

    def _firsts(self, packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ranks, first = _column(packs, "ranks", np.uint64), _column(packs, "docs", np.int64)
        order = np.argsort(ranks)
        return ranks[order], first[order]

    def shared_runs(self, block: Block) -> np.ndarray:
        return _within(_short_ranks(block.anchors), self.shared)

    def judged(self, block: Block, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs that an earlier document has whole, and runs whose passages must be looked up.

        ``doc_ids`` has the id of every numbered text.
        """
        known = self.shared_runs(block)
        contents, first = self.runs
        own = doc_ids[block.text[known]]
        is_earlier = first[np.searchsorted(contents, block.contents[known])] < own
        earlier, unsure = known.copy(), known.copy()
        earlier[known] = is_earlier
        unsure[known] = ~is_earlier & _within(_short_ranks(block.anchors[known]), self.mixed)
        return earlier, unsure

    def repeated(self, passages: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which of the passages that were looked up an earlier document has."""
        ranks, first = self.passages
        found = _within(passages, ranks)
        found[found] = first[np.searchsorted(ranks, passages[found])] < docs[found]
        return found


def _short_ranks(ranks: np.ndarray) -> np.ndarray:
    """Ranks as they are after they were sent in ``RANK_BYTES``."""
    return _lengthen(_shorten(ranks).ravel())


def _within(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def _texts(chosen: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Row numbers, ids and texts of the chosen rows of one file, some at a time."""
    rows, doc_ids = (chosen.column(c).to_numpy() for c in ("row", "doc_id"))
    order = np.argsort(rows)
    rows, doc_ids = rows[order], doc_ids[order]
    system, name = open_filesystem(chosen.column("file")[0].as_py())
    with system.open_input_file(name) as source:
        start = 0
        for batch in pq.ParquetFile(source).iter_batches(ROWS_AT_ONCE, columns=["text"]):
            part = slice(*np.searchsorted(rows, [start, start + batch.num_rows]))
            texts = batch.column(0).take(pa.array(rows[part] - start)).cast(pa.binary()).to_pylist()
            yield rows[part], doc_ids[part], [text or b"" for text in texts]
            start += batch.num_rows


def _each_block(chosen: pa.Table, length: int) -> Iterator[tuple[np.ndarray, Block]]:
    for _, doc_ids, texts in _texts(chosen):
        for block in blocks(texts, length):
            yield doc_ids, block


def _joined(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts)]


def _ends(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, each with its smallest and largest value."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    fresh = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[fresh], values[fresh], values[np.append(fresh[1:], len(keys))[: len(fresh)] - 1]


def _all_ends(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, low, high = _joined(parts)
    return _ends(np.append(keys, keys), np.append(low, high))


def _ask(number: int, buckets: int, length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What a file sends to the buckets in one round, given the verdicts so far."""

    def ask(chosen: pa.Table, packs: pa.Table) -> pa.Table:
        if not chosen.num_rows:
            return _table([])
        verdicts, parts, around, file = Verdicts(packs, length), [], [], chosen.column("file")[0].as_py()
        for doc_ids, block in _each_block(chosen, length):
            docs = doc_ids[block.text]
            if number == ANCHORS:
                parts.append(_ends(_short_ranks(block.anchors), docs))
            elif number == RUNS:
                shared = verdicts.shared_runs(block)
                parts.append(_ends(block.contents[shared], docs[shared]))
                around.append(_ends(_short_ranks(block.anchors[shared]), block.contents[shared]))
            else:
                _, unsure = verdicts.judged(block, doc_ids)
                ranks, run, _ = block.passages(unsure)
                parts.append(_ends(ranks, docs[run]))
        if not parts:
            return _table([])
        ranks, first, last = _all_ends(parts)
        if number == ANCHORS:
            return _table(_deal(file, ANCHORS, range(buckets), ranks, {"ranks": _shorten(ranks), "flags": first < last}))
        sent = _deal(file, number, range(buckets), ranks, {"ranks": ranks, "docs": first, "flags": first < last})
        if number == RUNS:
            anchors, low, high = _all_ends(around)
            columns = {"ranks": _shorten(anchors), "others": low, "docs": high}
            sent += _deal(file, MIXED, range(buckets, 2 * buckets), anchors, columns)
        return _table(sent)

    return ask


def _sort(asked: pa.Table) -> pa.Table:
    """Sort the ranks of one bucket and tell each file what it needs to know."""
    number, files = asked.column("round")[0].as_py(), asked.column("file").to_pylist()
    short = number in (ANCHORS, MIXED)
    sizes = [len(ranks) // (RANK_BYTES if short else 8) for ranks in asked.column("ranks").to_pylist()]
    ends = np.cumsum([0, *sizes])
    ranks = _lengthen(_column(asked, "ranks", np.uint8)) if short else _column(asked, "ranks", np.uint64)
    columns = {"ranks": _shorten(ranks) if short else ranks}
    if number == MIXED:  # anchors that occur in different runs
        low, high = _column(asked, "others", np.uint64), _column(asked, "docs", np.uint64)
        anchors, low, high = _ends(np.append(ranks, ranks), np.append(low, high))
        told = (low < high)[np.searchsorted(anchors, ranks)]
    else:
        different, at, counts = np.unique(ranks, return_inverse=True, return_counts=True)
        several = counts > 1
        several[at[_column(asked, "flags", bool)]] = True
        told = several[at] if number != RUNS else np.ones(len(ranks), bool)
        if number != ANCHORS:
            _, first, _ = _ends(ranks, _column(asked, "docs", np.int64))
            columns["docs"] = first[at]
    parts = [(file, np.flatnonzero(told[a:b]) + a) for file, a, b in zip(files, ends, ends[1:])]
    return _table([_pack(file, number, **{k: v[at] for k, v in columns.items()}) for file, at in parts if len(at)])


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Stretches of bytes that passages at the sorted ``starts`` cover."""
    if not len(starts):
        return []
    fresh = np.flatnonzero(np.diff(starts) > length) + 1
    return list(zip(starts[np.append(0, fresh)].tolist(), (starts[np.append(fresh, len(starts)) - 1] + length).tolist()))


def cut(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    """The bytes outside the removed stretches."""
    edges = [0, *(edge for span in removed for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def whole_characters(text: bytes, removed: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches without the characters that they hold only in part."""

    def next_start(at: int) -> int:
        while at < len(text) and text[at] & 0xC0 == 0x80:
            at += 1
        return at

    def last_start(at: int) -> int:
        while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
            at -= 1
        return at

    inner = [(next_start(a), last_start(b)) for a, b in removed]
    return [(a, b) for a, b in inner if a < b]


def _cut_texts(length: int, with_text: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def result(chosen: pa.Table, packs: pa.Table) -> pa.Table:
        out = []
        verdicts = Verdicts(packs, length) if chosen.num_rows else None
        for rows, doc_ids, texts in _texts(chosen) if chosen.num_rows else ():
            found: list[list[np.ndarray]] = [[] for _ in texts]
            for block in blocks(texts, length):
                earlier, unsure = verdicts.judged(block, doc_ids)
                ranks, run, at = block.passages(earlier | unsure)
                repeated = earlier[run]
                text = block.text[run]
                repeated[~repeated] = verdicts.repeated(ranks[~repeated], doc_ids[text[~repeated]])
                text, at = text[repeated], at[repeated]
                edges = np.flatnonzero(np.diff(text)) + 1
                for number, part in zip(text[np.append(0, edges)].tolist() if len(text) else (), np.split(at, edges)):
                    found[number].append(part)
            for row, text, starts in zip(rows.tolist(), texts, found):
                removed = spans(np.concatenate(starts), length) if starts else []
                kept = cut(text, removed)
                shown = cut(text, whole_characters(text, removed)).decode() if with_text else None
                out.append((row, len(text) - len(kept), len(removed), hashlib.sha256(kept).hexdigest(), shown))
        file = chosen.column("file")[0].as_py() if out else ""
        columns = list(zip(*out)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        arrays = [pa.array([file] * len(out), pa.string()), *(pa.array(c, k) for c, k in zip(columns, kinds))]
        return pa.Table.from_arrays(arrays, ["file", "row", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return result


RESULT = "file string, row long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def _rows_per_file(docs: DataFrame) -> int:
    """How many documents of average length make a file of ``BYTES_PER_FILE``."""
    average = docs.agg(F.avg(F.octet_length(text_or_empty()))).first()[0] or 0
    return max(1, int(BYTES_PER_FILE / max(1, average)))


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Cut passages that a document with a smaller ``doc_id`` has too.

    Texts are compared as UTF-8 bytes, as they were before anything was removed; null texts
    count as empty.  Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept_sha256``, and with ``with_text`` also ``kept_text``, where characters that were hit
    only in part stay whole.  Columns of those names are replaced.  Rows that repeat a doc_id
    do not count as earlier than each other.
    """
    spark = docs.sparkSession
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept_text"] * with_text]
    kept = [c for c in docs.columns if c not in added]
    path = new_folder(spark, "texts")
    # other columns stay apart, so they may have any name
    others = F.struct(*[c for c in kept if c != "text"]).alias("doc")
    docs.select(others, "text").write.options(compression="zstd", maxRecordsPerFile=_rows_per_file(docs)).parquet(path)
    texts = spark.read.parquet(path).withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    digest = F.md5(text_or_empty().cast("binary"))
    index = stored(
        texts.select("_file", "_row", F.col("doc.doc_id").alias("_doc"), digest.alias("_digest"), F.octet_length(text_or_empty()).cast("long").alias("n_bytes")),
        "text-index",
    )
    # of equal texts only the first can hold anything new
    firsts = stored(
        index.groupBy("_digest", "n_bytes").agg(F.min(F.struct("_doc", "_file", "_row")).alias("f")).select(
            "_digest", "n_bytes", F.col("f._file").alias("file"), F.col("f._row").alias("row"), F.col("f._doc").alias("doc_id")
        ),
        "first-texts",
    )
    chosen = firsts.select("file", "row", "doc_id")
    # a task per file: the rows are few, but the texts they stand for are not
    files = max(1, chosen.select("file").distinct().count())

    def by_file(rows: DataFrame):
        return rows.repartition(files, "file").groupBy("file")

    buckets = -(-(firsts.agg(F.sum("n_bytes")).first()[0] or 0) // BYTES_PER_BUCKET) or 1
    verdicts = spark.createDataFrame([], PACKS)
    for number in (ANCHORS, RUNS, PASSAGES):
        asked = by_file(chosen).cogroup(by_file(verdicts)).applyInArrow(_ask(number, buckets, length), PACKS)
        told = asked.groupBy("bucket").applyInArrow(_sort, PACKS)
        verdicts = verdicts.unionByName(stored(told, "verdicts"))
    cut_firsts = by_file(chosen).cogroup(by_file(verdicts)).applyInArrow(_cut_texts(length, with_text), RESULT)
    cut_texts = stored(cut_firsts, "cut-texts")
    result = cut_texts.drop("kept_text").join(firsts, ["file", "row"])

    later = (F.col("_doc") > F.col("doc_id")) & (F.col("n_bytes") >= length)
    by_row = index.join(result, ["_digest", "n_bytes"]).select(
        "_file",
        "_row",
        F.col("file").alias("_first_file"),
        F.col("row").alias("_first_row"),
        later.alias("_later"),
        "n_bytes",
        F.when(later, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(later, F.lit(1)).otherwise(F.col("n_spans")).cast("long").alias("n_spans"),
        F.when(later, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
    )
    found = texts.select("doc", "text", "_file", "_row").join(by_row, ["_file", "_row"])
    if with_text:  # texts move once, after everything else is known
        text = cut_texts.select(
            F.col("file").alias("_first_file"), F.col("row").alias("_first_row"), F.col("kept_text").alias("_kept_text")
        )
        shown = F.when(F.col("_later"), F.lit("")).otherwise(F.col("_kept_text"))
        found = found.join(text, ["_first_file", "_first_row"]).withColumn("kept_text", shown)
    return found.select(*["text" if c == "text" else F.col("doc").getField(c).alias(c) for c in kept], *added)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents have already, and a digest of the rest."""
    found = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"), with_text=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")

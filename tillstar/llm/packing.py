"""Packing of documents into training sequences of fixed length.

Hierarchical residual packing: every partition packs its pieces best-fit, longest first.
Bins that are full, or nearly so, are finished.  The underfull ones travel on as items, a
few partitions' worth to one, where they are packed best-fit again.  Rounds end when the
bins that are left would not fit into fewer partitions.

The last round packs all that is left, however much: items of one length are interchangeable,
so best fit needs only their number.  Items are numbered where they are and look up their
places by number.  Only lengths and ids move.
"""

from __future__ import annotations

import functools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.llm.tables import read, stored, texts_of, tokenizer_file
from tillstar.llm.word_tokens import word_tokenizer

CAPACITY = 4096
END_OF_TEXT = 1
ITEMS_PER_PARTITION = 100_000
PARTITIONS_PER_MERGE = 8
NEARLY_FULL = 0.995
BINS_PER_BATCH = 5_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and cut those that are longer than a sequence.

    Every document ends with the end-of-text token, so an empty or null text is one token
    long.  Returns ``doc_id, piece, start, length, ids_crc32`` per piece.
    """

    def cut(batches):
        words = word_tokenizer(tokenizer)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        step = capacity * len(end)
        for batch in batches:
            rows = []
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, ids in zip(doc_ids, words.encode(texts_of(batch))):
                ids += end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, k, k * capacity, len(part) // len(end), zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items, longest first, each into the fullest bin that still has room for it.

    Returns the item numbers of each bin.  Bins are grouped by the room left in them;
    ``rooms`` has a bit for every group in use, so the best one is the lowest bit at or
    above the item's length.
    """
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def best_fit_by_count(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Pack as ``best_fit`` does, from the number of items of each length.

    Items are numbered from 0, longest first.  Returns rows of ``item, bin, each, offset``:
    from ``item`` on, up to the next row's, items go into bins from ``bin`` on, ``each`` into
    one, beginning at ``offset``.  Bins with equal room are kept as ranges, so there are a few
    rows for each length.
    """
    places: list[tuple[int, int, int, int]] = []
    by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms = item = opened = 0

    def keep(first: int, bins: int, room: int) -> None:
        nonlocal rooms
        if bins and room:
            by_room[room].append((first, bins))
            rooms |= 1 << room

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, bins = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, first, bins = capacity, opened, -(-left // (capacity // length))
                opened += bins
            # a bin that has just got an item is the fullest with room, so it gets all it can hold
            each = room // length
            for filled, n in ((min(bins, left // each), each), (1, left % each)):
                if filled and n and bins:
                    places.append((item, first, n, capacity - room))
                    keep(first, filled, room - n * length)
                    item, left = item + filled * n, left - filled * n
                    first, bins = first + filled, bins - filled
            keep(first, bins, room)
    return np.array(places, np.int64).reshape(-1, 4)


def _pack_round(items: DataFrame, capacity: int, full: float, level: int) -> DataFrame:
    """Merge the items of each partition into bins of at most ``capacity`` tokens."""

    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        members = table.column("members").to_pylist()
        used = table.column("used").to_numpy()
        first_id = (level << 24 | TaskContext.get().partitionId()) << 32
        bins, totals = [], []
        for chosen in best_fit(used, capacity):
            total, content = 0, []
            for item in chosen:
                content += [m | {"offset": m["offset"] + total} for m in members[item]]
                total += int(used[item])
            bins.append(content)
            totals.append(total)
        ids = range(first_id, first_id + len(bins))
        for at in range(0, len(bins), BINS_PER_BATCH):
            part = slice(at, at + BINS_PER_BATCH)
            columns = {
                "used": pa.array(totals[part], pa.int32()),
                "members": pa.array(bins[part], table.schema.field("members").type),
                "sequence_id": pa.array(ids[part], pa.int64()),
                "done": pa.array([t >= full for t in totals[part]]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*items.schema])
    return items.mapInArrow(pack, schema.add("sequence_id", "long").add("done", "boolean"))


def _numbered(items: DataFrame, capacity: int) -> DataFrame:
    """Number the items of each length within their partition, ``part``, from 0."""

    def number(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            used = batch.column("used").to_numpy()
            order = np.argsort(used, kind="stable")
            ordered = used[order]
            nth = np.empty(len(used), np.int64)
            nth[order] = seen[ordered] + np.arange(len(used)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(used, minlength=capacity + 1)
            columns = [*batch.columns, pa.array(np.full(len(used), part, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "part", "nth"])

    return items.mapInArrow(number, T.StructType([*items.schema]).add("part", "integer").add("nth", "long"))


def _pack_rest(items: DataFrame, capacity: int, first_id: int) -> DataFrame:
    """Pack all items without gathering them: add ``sequence_id`` and ``shift``, their place."""
    numbered = stored(_numbered(items, capacity), "numbered")
    counts = {r["used"]: r["count"] for r in numbered.groupBy("used").count().collect()}
    places = best_fit_by_count(counts, capacity)
    first_item, at = np.zeros(capacity + 1, np.int64), 0
    for length in sorted(counts, reverse=True):
        first_item[length], at = at, at + counts[length]

    def place(batches):
        for batch in batches:
            used = batch.column("used").to_numpy()
            item = first_item[used] + batch.column("nth").to_numpy() + batch.column("before").to_numpy()
            start, first, each, offset = places[np.searchsorted(places[:, 0], item, "right") - 1].T
            bins, nth = np.divmod(item - start, each)
            columns = [batch.column("members"), pa.array(first_id + first + bins), pa.array(offset + nth * used)]
            yield pa.RecordBatch.from_arrays(columns, ["members", "sequence_id", "shift"])

    earlier = Window.partitionBy("used").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = numbered.groupBy("part", "used").agg(F.count("*").alias("n"))
    before = per_part.select("part", "used", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    schema = T.StructType([items.schema["members"]]).add("sequence_id", "long").add("shift", "long")
    return numbered.join(before, ["part", "used"]).mapInArrow(place, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    items_per_partition: int = ITEMS_PER_PARTITION,
    partitions_per_merge: int = PARTITIONS_PER_MERGE,
    nearly_full: float = NEARLY_FULL,
) -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``capacity`` tokens.

    ``length`` is a row's number of tokens, 1 to ``capacity``.  Adds ``sequence_id`` and
    ``offset``, the place in the sequence; offsets follow on without gaps.  Columns of
    those names are replaced.  A repeated row is packed as often as it occurs.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    partitions = max(1, -(-pieces.count() // items_per_partition))
    item = F.struct(*kept, F.lit(0).alias("offset"))
    items = pieces.select(F.col("length").cast("int").alias("used"), F.array(item).alias("members"))
    finished: list[DataFrame] = []
    more = True
    while more:
        # dealt by what an item holds, so that a repeated task gets the same rows
        dealt = items.repartition(partitions, F.xxhash64("members"))
        packed = stored(_pack_round(dealt, capacity, nearly_full * capacity, len(finished)), "packed")
        finished.append(packed.where("done").select("members", "sequence_id", F.lit(0).cast("long").alias("shift")))
        items = packed.where("NOT done").select("used", "members")
        fewer = max(-(-partitions // partitions_per_merge), -(-items.count() // items_per_partition))
        more, partitions = fewer < partitions, fewer
    rest = stored(_pack_rest(items, capacity, len(finished) << 56), "packed")
    sequences = functools.reduce(DataFrame.unionByName, finished, rest)
    placed = sequences.select("sequence_id", "shift", F.explode("members").alias("m"))
    offset = (F.col("m.offset") + F.col("shift")).cast("int").alias("offset")
    return placed.select(*[F.col("m").getField(c).alias(c) for c in kept], "sequence_id", offset)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its place in a sequence."""
    return pack_pieces(stored(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    packed = pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("offset", F.col("offset").cast("long"))

"""A trie of conversation openings, with totals of every subtree.

A node is a sequence of first turns that at least one conversation has.  It is known by a
digest chained over its turns, so equal openings meet without comparing texts.

Subtree totals are rolled up in bands of fixed height.  Within its band a node gives its own
values to its ancestors, so it is copied a few times however deep it lies.  The band roots
form a trie of their own, much lower than the first, which is rolled up the same way.  Their
completed totals then pass to the band above.  The number of rounds grows with the logarithm
of the longest conversation.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import stored, text_or_empty

BAND_HEIGHT = 8
ROWS_AT_ONCE = 1_000
ROOT = bytes(16)
SUMS = ["n_leaves", "saved_tokens"]
OPENING = "conv_id long, depth int, node binary, above array<binary>, n_chars long, is_last boolean"
KINDS = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.int64(), pa.bool_()]
NAMES = ["conv_id", "depth", "node", "above", "n_chars", "is_last"]


def _node(above: bytes, role: str, text: str) -> bytes:
    name = role.encode()
    return hashlib.blake2b(above + len(name).to_bytes(8) + name + text.encode(), digest_size=16).digest()


def _ancestors(path: list[bytes], height: int) -> list[bytes]:
    """Ancestors of the last node of ``path``, nearest first.

    First those up to the nearest band root above.  A band root also lists the band roots up
    to the nearest root of a higher band, and so on.
    """
    depth, unit, found = len(path) - 1, 1, []
    while depth and depth % unit == 0:
        steps = (depth // unit - 1) % height + 1
        found += path[depth - steps * unit : depth : unit][::-1]
        unit *= height
    return found


def _openings(turns: DataFrame, height: int) -> DataFrame:
    """A row for each conversation and each number of its first turns, none included.

    ``turns`` has all rows of a conversation together and in order; rows that are no turns
    only tell that the conversation exists.
    """

    def openings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, path, waiting, rows = None, [ROOT], None, []
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for conv_id, is_turn, role, text in zip(*(column.to_pylist() for column in part.columns)):
                    if conv_id != conversation:
                        rows += [(*waiting, True)] if waiting else []
                        conversation, path, waiting = conv_id, [ROOT], (conv_id, 0, ROOT, [], 0)
                    if is_turn:
                        rows.append((*waiting, False))
                        path.append(_node(path[-1], role, text))
                        waiting = (conv_id, len(path) - 1, path[-1], _ancestors(path, height), len(text))
                yield _batch(rows)
                rows = []
        yield _batch([(*waiting, True)] if waiting else [])

    return turns.mapInArrow(openings, OPENING)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, KINDS)], NAMES)


def _subtree_totals(nodes: DataFrame, height: int, deepest: int, level: int = 0) -> DataFrame:
    """``SUMS`` of every node added up over its subtree.

    ``nodes`` are those whose depth is a multiple of ``height ** level``.
    """
    ancestors = F.slice("above", level * height + 1, height)
    is_band_root = F.col("depth") % height ** (level + 1) == 0
    given = F.when(is_band_root, F.array("node")).otherwise(F.concat(F.array("node"), ancestors))
    sums = [F.sum(name).alias(name) for name in SUMS]
    within = nodes.select(F.explode(given).alias("node"), *SUMS).groupBy("node").agg(*sums)
    if deepest < height ** (level + 1):
        return within
    within = stored(within, "band-totals")
    roots = nodes.where(is_band_root).select("node", "depth", "above")
    whole = stored(_subtree_totals(roots.join(within, "node"), height, deepest, level + 1), "root-totals")
    # the furthest ancestor is the band root above, which has its whole total already
    passed = roots.join(whole, "node").select(F.explode(F.slice("above", level * height + 1, height - 1)).alias("node"), *SUMS)
    completed = within.unionByName(passed).groupBy("node").agg(*sums)
    known = whole.select("node", *[F.col(name).alias(f"whole_{name}") for name in SUMS])
    return completed.join(known, "node", "left").select(
        "node", *[F.coalesce(f"whole_{name}", name).alias(name) for name in SUMS]
    )


def _id_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the comma-joined, ascending ``conv_id`` of each node.

    Ids are sorted over all tasks and joined to pieces first, so the one task that must read
    a node's ids in order reads a few long strings, and keeps only the state of the hash.
    """

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            pieces = []
            for node, group in itertools.groupby(rows, key=lambda row: row[0]):
                ids = [conv_id for _, conv_id in group]
                pieces.append((node, ids[0], ",".join(map(str, ids))))
            columns = zip(*pieces) if pieces else [()] * 3
            kinds = [pa.binary(), pa.int64(), pa.string()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["node", "first", "ids"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == current:
                    state.update(b",")
                else:
                    if state:
                        nodes.append(current)
                        digests.append(state.hexdigest())
                    current, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], names)

    names = ["node", "ends_sha256"]
    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ordered.mapInArrow(join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``, ordered by ``turn`` with null first, then by
    role and text; null roles and texts are empty.  A repeated row is a turn of its own.
    ``conversations`` may name further conversations (``conv_id``), which have no turns.
    Rows without a ``conv_id`` are left out.  Without conversations there are no nodes.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree (characters
    that need not be read again by members after the first), and ``ends_sha256``, a digest of
    the conversations that end here.
    """
    rows = turns.select("conv_id", "turn", F.lit(True).alias("is_turn"), text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    if conversations is not None:
        nothing = [F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), F.lit(False), F.lit(""), F.lit("")]
        rows = rows.union(conversations.select("conv_id", *nothing))
    together = rows.where("conv_id IS NOT NULL").repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    openings = stored(_openings(ordered, height), "openings")
    counts = openings.groupBy("node", "above", "depth", "n_chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("is_last").alias("n_ends")
    )
    counts = counts.withColumns({
        "n_leaves": (F.col("n_ends") == F.col("n_convs")).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars"),
    })
    nodes = stored(counts, "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(nodes, height, deepest)
    parent = F.get("above", F.lit(0))
    children = nodes.where("depth > 0").groupBy(parent.alias("node")).agg(F.count("*").alias("n_children"))
    digests = _id_digests(openings.where("is_last").select("node", "conv_id"))
    own = nodes.drop(*SUMS).withColumn("parent", parent).drop("above")
    found = own.join(totals, "node").join(children, "node", "left").join(digests, "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, "parent", "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        *SUMS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )

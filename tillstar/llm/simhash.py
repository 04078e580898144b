"""Groups of near copies by SimHash.

1. Every text gets a 64-bit fingerprint of its word shingles.
2. Equal fingerprints are reduced to one row each, before and after the shuffle.
3. These rows are sorted by Gray rank into blocks of about ``BLOCK_ROWS``.  A block knows
   the bits that all its fingerprints share, so only pairs of blocks that can hold near
   fingerprints meet, each pair in one task, which searches two hierarchical indexes.
4. A task returns a link per fingerprint, not per pair: to the first one of its group.
5. Connected components over these links give the groups.

So no step gathers a group of copies, however large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.gray_index import GrayIndex, Groups, gray_rank
from tillstar.llm.tables import read, stored, texts_of
from tillstar.operators.graph import connected_components

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
BLOCK_ROWS = 1 << 17
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles, repeats included; 0 without words.

    A bit is set if more than half of the shingles' hashes have it.  A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], ">u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (its 64 bits as a long) of every document."""

    def hashed(batches):
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in texts_of(batch)]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _gray_blocks(groups: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of fingerprints in Gray order: packed arrays and the bits that all share."""

    def rank(batches):
        for batch in batches:
            bits = batch.column("fingerprint").to_numpy().view(np.uint64)
            signed = (gray_rank(bits) ^ np.uint64(1 << 63)).view(np.int64)  # keeps the order
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signed)], ["fingerprint", "node", "rank"])

    def block(batches):
        table = pa.Table.from_batches([b for b in batches if b.num_rows] or [], schema=ranked_schema)
        if table.num_rows:
            bits = table.column("fingerprint").to_numpy()
            low, high = np.bitwise_and.reduce(bits), np.bitwise_or.reduce(bits)
            row = {
                "block": TaskContext.get().partitionId(),
                "mask": int(~(low ^ high)),
                "pattern": int(low),
                "bits": bits.tobytes(),
                "nodes": table.column("node").to_numpy().tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    ranked_schema = pa.schema([(name, pa.int64()) for name in ("fingerprint", "node", "rank")])
    ranked = groups.mapInArrow(rank, "fingerprint long, node long, rank long")
    partitions = max(1, -(-groups.count() // block_rows))
    ordered = ranked.repartitionByRange(partitions, "rank").sortWithinPartitions("rank")
    return ordered.mapInArrow(block, "block long, mask long, pattern long, bits binary, nodes binary")


def near_links(groups: DataFrame, distance: int = DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``src, dst`` that connect all rows with near fingerprints, directly or not.

    ``groups`` has a ``node`` (long) for each different ``fingerprint``.
    """
    blocks = stored(_gray_blocks(groups.select("fingerprint", "node"), block_rows), "gray-blocks")
    last = blocks.agg(F.max("block")).first()[0] or 0
    later = F.explode(F.sequence("block", F.lit(last).cast("long"))).alias("other")
    there = blocks.select(
        F.col("block").alias("other"), F.col("mask").alias("other_mask"), F.col("pattern").alias("other_pattern")
    )
    # a row per block and later block: far fewer than fingerprints
    cells = blocks.select("block", "mask", "pattern", later).join(there, "other")
    shared = F.col("mask").bitwiseAND(F.col("other_mask"))
    differing = F.bit_count(F.col("pattern").bitwiseXOR(F.col("other_pattern")).bitwiseAND(shared))
    cells = cells.where(differing <= distance)
    cells = cells.select(
        F.struct("block", "other").alias("cell"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block")
    )

    def search(table: pa.Table) -> pa.Table:
        sides = [np.frombuffer(x, np.uint64) for x in table.column("bits").to_pylist()]
        nodes = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("nodes").to_pylist()])
        indexes = [GrayIndex(side) for side in sides]
        found = Groups(len(nodes))
        offset = len(sides[0]) if len(sides) > 1 else 0
        for a, b in indexes[0].near_pairs(indexes[-1], distance):
            found.join(a, b + offset)
        linked = np.flatnonzero(found.first != np.arange(len(nodes)))
        return pa.table({"src": nodes[linked], "dst": nodes[found.first[linked]]})

    return cells.join(blocks, "block").select("cell", "bits", "nodes").groupBy("cell").applyInArrow(search, "src long, dst long")


def near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links reach.  Null and empty texts have
    fingerprint zero and are linked like any other.  Repeated rows are all returned.
    """
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-groups")
    components = connected_components(near_links(groups, distance, block_rows))
    labels = groups.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and its group of near copies."""
    found = near_copies(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

"""Insert-if-absent loads keyed on declared key columns.

Rules: rows already stored never change; within a batch the first row per
key in source order wins; a key already stored is skipped.

Most rows of a load have a key that comes once and is not stored.  They are told
apart by their keys alone (``known_keys``, ``split_by_keys``) and stay where they are;
only the others are shuffled.

Finding the first row per key is an aggregate (``min_by`` over the source
order), so a key repeated many times is reduced map-side before the shuffle
and never gathered into one task.  Skipping stored keys avoids shuffling the
(large) target: when the batch's distinct keys take at most ``BROADCAST_BYTES``
(measured, not assumed) they are broadcast into a scan of the target's key
column; otherwise both sides are shuffled on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.tables import stored as written

# Most bytes of batch keys that are broadcast into a scan of the stored keys.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 16  # of a broadcast row besides its values
BITS_PER_KEY = 16
BLOCK_WORDS = 64  # 64-bit words of a bitmap's block
BLOCK_BITS = 64 * BLOCK_WORDS


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row for each key by ``order`` (ascending)."""
    rest = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*rest), F.struct(*order)).alias("_w")
    picked = df.groupBy(*keys).agg(winner).select(*keys, "_w.*")
    return picked.select(*df.columns)


def broadcast_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of ``df`` take when they are broadcast."""
    width = F.lit(ROW_BYTES).cast("long")
    for column in df.columns:
        width = width + F.coalesce(F.octet_length(F.col(column).cast("string")), F.lit(0)) + 8
    return df.agg(F.sum(width)).first()[0] or 0


def stored_keys_among(stored: DataFrame, batch_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of ``batch_keys`` that ``stored`` already holds (distinct).

    When the batch's distinct keys are few enough to broadcast, the result
    (a subset of them) is returned with a broadcast hint too, so joining it
    back to a large table never shuffles that table.
    """
    distinct_batch = batch_keys.select(*keys).distinct()
    small = broadcast_bytes(distinct_batch) <= BROADCAST_BYTES
    side = F.broadcast(distinct_batch) if small else distinct_batch
    present = stored.select(*keys).join(side, keys, "left_semi").distinct()
    return F.broadcast(present) if small else present


def known_keys(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of ``batch`` that come more than once in it or are in ``stored``; only keys are shuffled."""
    counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = counts.where("_rows > 1").select(*keys)
    return written(repeated.unionByName(stored_keys_among(stored, batch, keys)), "known-keys")


def split_by_keys(df: DataFrame, among: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that may have a key in ``among``, and those that have none, without a shuffle.

    The keys' hashes are marked in a broadcast bitmap of about two bytes a key, at most
    ``BROADCAST_BYTES``.  A few rows of other keys share a mark, so the first part needs an exact
    join where that matters; the second part is always right.
    """
    # equal keys have equal hashes only if their types are the same
    among = among.select(*[F.col(k).cast(df.schema[k].dataType).alias(k) for k in keys])
    blocks = min(BROADCAST_BYTES * 8, among.count() * BITS_PER_KEY) // BLOCK_BITS + 1
    place = F.pmod(F.xxhash64(*keys), F.lit(blocks * BLOCK_BITS))
    block = F.shiftright(place, 12).alias("_block")
    word, bit = (F.pmod(p, F.lit(64)).cast("int") for p in (F.shiftright(place, 6), place))

    bits = among.select(block, word.alias("_word"), bit.alias("_bit")).groupBy("_block", "_word")
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = F.map_from_entries(F.collect_list(F.struct("_word", "_bits")))
    marks = bits.groupBy("_block").agg(found.alias("_found"))
    words = F.transform(F.sequence(F.lit(0), F.lit(BLOCK_WORDS - 1)), lambda i: F.coalesce(F.try_element_at("_found", i), F.lit(0).cast("long")))
    marks = marks.select("_block", words.alias("_words")).checkpoint()

    placed = df.withColumn("_block", block).join(F.broadcast(marks), "_block", "left")
    marked = F.coalesce(F.bit_get(F.get("_words", word), bit) == 1, F.lit(False))
    return placed.where(marked).select(df.columns), placed.where(~marked).select(df.columns)


def rows_to_insert(
    batch: DataFrame, stored: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Batch rows whose key is new, first per key by ``order``; null keys never load."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    batch = batch.where(not_null)
    others, new = split_by_keys(batch, known_keys(batch, stored, keys), keys)
    candidates = first_per_key(others, keys, order)
    present = stored_keys_among(stored, candidates, keys)
    return new.unionByName(candidates.join(present, keys, "left_anti"))

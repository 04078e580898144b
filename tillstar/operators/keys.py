"""Gap-free surrogate keys and distinct member sets.

A global ``row_number()`` over an unpartitioned window moves every row into
one task, and ``monotonically_increasing_id`` leaves gaps.  ``number_rows``
instead keeps the data distributed:

1. optionally range-partition and sort on the ordering columns;
2. materialise the rows with a reliable ``checkpoint`` so the partition
   layout cannot change between the two passes below (range bounds are
   sampled, and a shuffle may hand rows to partitions in another order);
3. count rows per partition (one small row per partition);
4. turn the counts into running offsets with a window over that tiny table
   and broadcast it (its size is the partition count, not the data size);
5. key = start + offset of the partition + position inside the partition.

The result is the same for any input partitioning when an order is given,
and is always a gap-free permutation of ``start .. start+n-1``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.tables import shared_scratch

_PART = "_ts_part"
_POS = "_ts_pos"
_OFFSET = "_ts_offset"


def number_rows(
    df: DataFrame,
    key: str,
    start: int = 101,
    order_by: list[str | Column] | None = None,
    partitions: int | None = None,
    stable: bool = False,
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Add a gap-free ``key`` column (bigint) numbering the rows from ``start``.

    ``order_by``: number in this order (nulls last for ascending columns);
    without it the assignment follows the current layout.  ``partitions``
    fixes the number of range partitions; by default the session's shuffle
    partitions apply and AQE may merge small ones.  ``stable=True``
    skips the checkpoint when the caller guarantees ``df`` is recomputed
    identically (for example a file scan followed only by narrow
    operations and broadcast joins).  ``count_source``: a cheaper plan with
    the same partitions and the same number of rows in each (for example the
    bare file scan under one-to-one broadcast joins); rows per partition are
    counted on it instead of on ``df``.
    """
    spark = df.sparkSession
    if order_by:
        ordering = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
        # without an explicit count AQE may merge adjacent range partitions (order is
        # kept), so a small member set does not become thousands of tiny files
        ranged = (
            df.repartitionByRange(partitions, *ordering)
            if partitions
            else df.repartitionByRange(*ordering)
        )
        df = ranged.sortWithinPartitions(*ordering)
        stable = False
    if not stable:
        shared_scratch(spark)
        df = df.checkpoint(eager=True)
        count_source = None

    positioned = df.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
    )
    counted = positioned if count_source is None else count_source.select(
        F.spark_partition_id().alias(_PART)
    )
    counts = counted.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    # row index inside the partition: the id minus the partition's base (id >> 33)
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        positioned.join(F.broadcast(offsets), _PART)
        .withColumn(key, F.lit(start).cast("long") + F.col(_OFFSET) + local)
        .drop(_PART, _POS, _OFFSET)
    )


def from_files(df: DataFrame) -> bool:
    """Whether every row of ``df`` still knows its place in the file it was read from."""
    try:
        return "row_index" in df.select("_metadata.row_index").columns
    except AnalysisException:
        return False


def number_file_rows(df: DataFrame, key: str, start: int = 101) -> DataFrame:
    """Add a gap-free ``key`` that numbers the rows of whole files in order of file and row.

    A row's place in its file does not depend on how a scan is split, so the files can be
    read again at any time, by any number of tasks, and every row keeps its number.
    """
    placed = df.select("*", F.col("_metadata.file_path").alias(_PART), F.col("_metadata.row_index").alias(_POS))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(_PART).agg(F.count("*").alias("_n")).select(
        _PART, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_OFFSET)
    )
    # one row per file
    numbered = placed.join(F.broadcast(offsets), _PART)
    return numbered.withColumn(key, F.lit(start).cast("long") + F.col(_OFFSET) + F.col(_POS)).drop(_PART, _POS, _OFFSET)


def distinct_members(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct tuples of ``columns``; nulls compare equal (SQL DISTINCT semantics).

    Spark plans this as a partial hash aggregate before the shuffle, so each
    task sends at most one row per distinct tuple it saw.
    """
    return df.select(*columns).distinct()

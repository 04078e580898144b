"""Rows whose key comes once and is not stored are told apart by their keys and never shuffled."""

import pytest
from pyspark.sql import functions as F

from tillstar.operators import keyed_load
from tillstar.plans import loads
from tillstar.schemas import SHEET_ROW_SCHEMA, STAGING_SCHEMA


@pytest.fixture
def compared(monkeypatch):
    """How many rows are compared to find the first of their key, per call."""
    counts = []

    def first(df, keys, order, real=keyed_load.first_per_key):
        counts.append(df.count())
        return real(df, keys, order)

    for module in (keyed_load, loads):
        monkeypatch.setattr(module, "first_per_key", first)
    return counts


def made_up_rows(spark):
    """1,000 sheet rows: row_ids 0 to 989, the first ten twice with other sales."""
    n = F.col("id")
    values = {"source_file": F.lit("a"), "exported_at": F.lit("2024-07-02").cast("timestamp_ntz"), "sheet_row": n, "row_id": n % 990, "sales": n.cast("double")}
    return spark.range(1000).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SHEET_ROW_SCHEMA])


def test_insert(spark, compared):
    batch = made_up_rows(spark)
    held = spark.createDataFrame([(500,), (5000,)], "row_id long")
    new = keyed_load.rows_to_insert(batch, held, ["row_id"], ["sheet_row"])
    assert sorted(r.sheet_row for r in new.collect()) == [i for i in range(990) if i != 500]
    assert compared[0] < 200


def test_conflicts(spark, compared):
    found = loads.conflicting_reloads(made_up_rows(spark), spark.createDataFrame([], STAGING_SCHEMA))
    assert sorted((r.sheet_row, *r.changed) for r in found.collect()) == [(i, "sales") for i in range(990, 1000)]
    assert compared[0] < 200


def test_split_keeps_every_row(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 7 > 0, F.col("id")).alias("key"))
    among = spark.range(0, 5000, 100).select(F.col("id").cast("int").alias("key"))
    maybe, never = (sorted(r.id for r in part.collect()) for part in keyed_load.split_by_keys(rows, among, ["key"]))
    assert sorted(maybe + never) == list(range(5000))
    assert {i for i in range(0, 5000, 100) if i % 7} <= set(maybe) and len(maybe) < 1000

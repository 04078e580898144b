"""Stops, retries and repeats must leave the tables as one clean run would."""

import datetime as dt
import os

import pytest
from conftest import rows_of

from tillstar.plans import audit_log, loads, star
from tillstar.sources.csv_landing import read_landing, write_landing
from tillstar.sources.tables import Warehouse, read_input
from tillstar.streaming.run_log_stream import latest_rows, start_run_log_stream


@pytest.fixture
def inputs(spark, sf0001):
    return [read_input(spark, sf0001, name) for name in ("sheet_orders", "sheet_headers", "target_columns")]


def staging(spark, folder, label):
    return loads.staging_warehouse(spark, Warehouse.fresh(spark, label), f"{folder}/staged_orders.parquet")


def fail_once(monkeypatch, owner, name, when=lambda *args: True):
    """Make a method raise the first time that ``when`` holds."""
    whole, left = getattr(owner, name), [1]

    def broken(*args, **kw):
        if left and when(*args):
            left.pop()
            raise OSError("disk full")
        return whole(*args, **kw)

    monkeypatch.setattr(owner, name, broken)


def test_load_stopped_after_its_rows_were_committed(spark, sf0001, inputs, monkeypatch):
    want = rows_of(loads.load_orders(*inputs, staging(spark, sf0001, "whole")).staging)
    w = staging(spark, sf0001, "stopped")
    log = audit_log.RunLog(w)
    fail_once(monkeypatch, Warehouse, "append", lambda _, table, rows: table == loads.LOADED_FILES_TABLE)
    with pytest.raises(OSError, match="disk full"):
        loads.load_orders(*inputs, w, audit=log.recorder(1001, "orders_load"))
    failed = log.events().where("status = 'error'").collect()
    assert [(r.step, r.message) for r in failed] == [("insert_data", "disk full")]
    assert rows_of(loads.load_orders(*inputs, w, audit=log.recorder(1001, "orders_load")).staging) == want
    row = log.latest().first()
    assert row.errore == " " and row.rows_count == len(want)


def test_readers_never_see_part_of_an_append(spark, sf0001, inputs):
    w = staging(spark, sf0001, "aside")
    before = w.read_appended(loads.ORDERS_TABLE).count()
    half = spark.read.parquet(f"{sf0001}/staged_orders.parquet").limit(5)
    half.write.parquet(f"{w.location(loads.ORDERS_TABLE)}/_incoming/stopped")  # what a stopped load leaves
    assert w.read_appended(loads.ORDERS_TABLE).count() == before


def test_star_rebuild_failure_and_retry(spark, sf0001, monkeypatch):
    w = Warehouse.fresh(spark, "star_retry")
    log = audit_log.RunLog(w)
    orders = spark.read.parquet(f"{sf0001}/staged_orders.parquet")
    fail_once(monkeypatch, Warehouse, "write_version", lambda _, table, rows: table == star.STAR_TABLES["geo_dim"])
    with pytest.raises(OSError, match="disk full"):
        star.refresh_star(orders, w, audit=log.recorder(1002, "star"))
    assert log.events().where("status = 'error'").first().step == "create_geo_dim"
    assert w.current_version(star.STAR_TABLES["customer_dim"]) is None
    star.refresh_star(orders, w, audit=log.recorder(1002, "star"))
    assert log.latest().first().rows_count == orders.count()
    marks = [f for f in os.listdir(f"{w.root}/_published") if f.startswith("part-")]
    assert len(marks) == 1


def test_own_error_is_raised_when_logging_fails(spark, inputs):
    def no_log(*_):
        raise RuntimeError("log unavailable")

    with pytest.raises(Exception) as raised:
        loads.load_orders(inputs[0].drop("row_id"), *inputs[1:], staging(spark, "/nowhere", "no_log"), audit=no_log)
    assert "log unavailable" not in str(raised.value) and "log unavailable" in raised.value.__notes__[0]


def test_run_log_stream_replays_a_stopped_batch(spark, sf0001, monkeypatch):
    events = read_input(spark, sf0001, "run_events")
    w = Warehouse.fresh(spark, "replay")
    landing, checkpoint = f"{w.root}/landing", f"{w.root}/checkpoint"
    events.coalesce(1).write.parquet(landing)
    fail_once(monkeypatch, Warehouse, "replace")
    with pytest.raises(Exception, match="disk full"):
        start_run_log_stream(spark, landing, w, checkpoint).awaitTermination()
    start_run_log_stream(spark, landing, w, checkpoint).awaitTermination()
    assert rows_of(latest_rows(w)) == rows_of(audit_log.run_run_log_upsert(spark, sf0001))


def test_monthly_merge_can_be_repeated(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/staged_orders.parquet")
    path = f"{Warehouse.fresh(spark, 'monthly').root}/summary"
    a, b = lines.where("row_id % 50 = 1"), lines.where("row_id % 50 = 2")
    loads.write_monthly_summary(loads.monthly_summary(lines.where("row_id % 50 NOT IN (1, 2)")), path)
    one = lines.orderBy("row_id").limit(1)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    for inserted in (a, b, a):
        loads.merge_monthly_summary(path, inserted, lines)
    assert rows_of(loads.read_monthly_summary(spark, path)) == rows_of(loads.monthly_summary(lines))
    before = files()
    loads.merge_monthly_summary(path, one, lines)
    assert len(before - files()) == 1 and rows_of(loads.read_monthly_summary(spark, path)) == rows_of(loads.monthly_summary(lines))


def test_monthly_merge_keeps_empty_and_null_segments_apart(spark):
    day = dt.date(2024, 12, 31)
    rows = [(day, None, 1), (day, "", 2), (dt.date(2025, 1, 1), "", 3), (None, "a", 4)]
    lines = spark.createDataFrame(rows, "order_date date, segment string, sales int")
    path = f"{Warehouse.fresh(spark, 'monthly').root}/summary"
    loads.write_monthly_summary(loads.monthly_summary(lines), path)
    for n in range(4):
        loads.merge_monthly_summary(path, lines.where(f"sales > {n}"), lines)
        loads.merge_monthly_summary(path, lines.where(f"sales = {n + 1}"), lines)
    loads.merge_monthly_summary(path, lines.limit(0), lines)
    assert rows_of(loads.read_monthly_summary(spark, path)) == rows_of(loads.monthly_summary(lines))


def test_landing_file_with_an_unknown_header_stops_the_read(spark):
    path = f"{Warehouse.fresh(spark, 'landing').root}/csv"
    frame = spark.createDataFrame([(1, "x")], "row_id int, city string")
    write_landing(frame, path)
    write_landing(frame.withColumnRenamed("city", "City"), path, mode="append")
    with pytest.raises(Exception, match="no header line with the expected columns in .*csv"):
        read_landing(spark, path, frame.schema).collect()

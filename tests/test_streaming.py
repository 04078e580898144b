import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tillstar.operators.audit import latest_run_rows
from tillstar.plans import load_jobs, loads
from tillstar.sources.tables import Warehouse
from tillstar.streaming import refunds_stream
from tillstar.streaming.monthly_stream import monthly_sales, start_monthly_sales_stream
from tillstar.streaming.run_log_stream import latest_rows, start_run_log_stream


def _land_in_waves(df, key, order, landing):
    keys = [r[0] for r in df.select(key, *order).distinct().orderBy(*order, key).select(key).collect()]
    half = max(1, len(keys) // 2)
    for wave in (keys[:half], keys[half:]):
        for k in wave:
            part = df.where(F.col(key) == k)
            part = part.drop(key) if key.startswith("_") else part
            part.coalesce(1).write.mode("append").parquet(landing)
        yield


@pytest.fixture(scope="module")
def folder(sf0001):
    return sf0001


def test_monthly_stream_equals_batch_summary(spark, folder):
    rows = spark.read.parquet(f"{folder}/sheet_orders.parquet")
    staged = spark.read.parquet(f"{folder}/staged_orders.parquet")
    w = Warehouse.fresh(spark, "monthly_test")
    landing = f"{w.root}/landing"
    for _ in _land_in_waves(rows, "source_file", ["exported_at"], landing):
        start_monthly_sales_stream(spark, landing, staged, w, f"{w.root}/ckpt").awaitTermination()
    new = loads.new_sheet_rows(rows, staged).where(F.col("order_date").isNotNull())
    want = new.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "segment").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)").alias("sales")
    )
    assert rows_of(monthly_sales(w)) == rows_of(want)


def test_run_log_stream_equals_batch_fold(spark, folder):
    events = spark.read.parquet(f"{folder}/run_events.parquet")
    tagged = events.withColumn("_m", F.date_format("logged_at", "yyyy-MM"))
    w = Warehouse.fresh(spark, "runlog_test")
    landing = f"{w.root}/landing"
    for _ in _land_in_waves(tagged, "_m", [], landing):
        start_run_log_stream(spark, landing, w, f"{w.root}/ckpt").awaitTermination()
    assert rows_of(latest_rows(w)) == rows_of(latest_run_rows(events))


@pytest.mark.parametrize("returns_first", [True, False])
def test_refunds_do_not_depend_on_order(spark, folder, returns_first, monkeypatch):
    rows, headers, tc, returns = load_jobs._inputs(spark, folder, "sheet_orders", "sheet_headers", "target_columns", "returns_sheet")
    w = load_jobs._warehouse(spark, folder, "refunds_test")
    rows.write.parquet(f"{w.root}/orders")
    returns.write.parquet(f"{w.root}/returns")

    def take_returns():
        refunds_stream.start_returns_stream(spark, f"{w.root}/returns", w, f"{w.root}/c1").awaitTermination()

    def take_orders():
        refunds_stream.start_order_lines_stream(spark, f"{w.root}/orders", headers, tc, w, f"{w.root}/c2").awaitTermination()

    first, second = (take_returns, take_orders) if returns_first else (take_orders, take_returns)
    first()
    with monkeypatch.context() as patch:  # stops after the batch is stored and before it is booked
        patch.setattr(refunds_stream, "book_refunds", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            second()
    second()
    second()
    staging = load_jobs.run_ingest_orders(spark, folder)
    yes = returns.where(F.lower(F.trim("returned")) == "yes").groupBy("order_id").agg(F.min("exported_at").alias("at"))
    want = staging.join(yes, "order_id").groupBy("order_id").agg(F.count("*"), F.sum("sales").cast("decimal(38,4)"), F.min("at"))
    assert want.count() > 0 and rows_of(refunds_stream.refunds(w)) == rows_of(want)
    assert w.read(refunds_stream.REFUNDED_TABLE).groupBy("row_id").count().where("count > 1").count() == 0


def test_a_backlog_of_many_files_is_one_batch(spark, folder):
    rows = spark.read.parquet(f"{folder}/sheet_orders.parquet")
    w = Warehouse.fresh(spark, "backlog_test")
    rows.repartition(12).write.parquet(f"{w.root}/landing")
    query = start_monthly_sales_stream(spark, f"{w.root}/landing", rows.limit(0), w, f"{w.root}/ckpt")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1


def test_refunds_of_a_backlog_are_booked_in_one_batch(spark, folder):
    rows, headers, tc = load_jobs._inputs(spark, folder, "sheet_orders", "sheet_headers", "target_columns")
    w = load_jobs._warehouse(spark, folder, "refund_backlog_test")
    rows.repartition(12).write.parquet(f"{w.root}/landing")
    query = refunds_stream.start_order_lines_stream(spark, f"{w.root}/landing", headers, tc, w, f"{w.root}/ckpt")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1

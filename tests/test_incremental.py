"""Loads that add to what is stored: the star, buckets, and commits of a few files."""

import pytest
from conftest import rows_of

from tillstar.plans import load_jobs, loads, star
from tillstar.sources.buckets import BucketedWarehouse
from tillstar.sources.tables import Warehouse, read_input


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_star_after_a_load(spark, sf001, folder_name):
    folder = sf001.replace("sf0.01", folder_name)
    found = load_jobs.run_incremental_star_load(spark, folder)
    staging = load_jobs.run_ingest_orders(spark, folder)
    stored = read_input(spark, folder, "staged_orders").count()
    rows = found.collect()
    assert sorted(r.sales_id for r in rows) == list(range(101, 101 + staging.count()))
    want = staging.selectExpr(
        "int(date_format(order_date, 'yyyyMMdd'))", "int(date_format(ship_date, 'yyyyMMdd'))", "order_id", "customer_id",
        "customer_name", "product_id", "product_name", "category", "subcategory", "segment", "ship_mode", "country", "city",
        "state", "string(postal_code)", "cast(sales as decimal(9,4))", "cast(profit as decimal(21,16))",
        "int(round(quantity))", "cast(round(discount, 2) as decimal(4,2))",
    )
    assert rows_of(found.drop("sales_id")) == rows_of(want)
    old = read_input(spark, folder, "staged_orders").select("order_id", "product_id").collect()
    assert sorted((r.order_id, r.product_id) for r in rows if r.sales_id < 101 + stored) == sorted(tuple(r) for r in old)


def test_added_load_keeps_keys_and_is_whole_or_absent(spark, sf0001, monkeypatch):
    w, result = load_jobs.orders_load(spark, sf0001, "added")
    star.refresh_star(read_input(spark, sf0001, "staged_orders"), w)
    tables = list(star.STAR_TABLES.values())
    before = {t: set(w.read(t).collect()) for t in tables}
    lines = loads.loaded_lines(w, result.load_id)
    too_large = lines.withColumn("sales", lines.sales + 100000)
    with pytest.raises(Exception, match="numeric field overflow"):
        star.add_load(too_large, result.load_id, w)
    assert {t: set(w.read(t).collect()) for t in tables} == before
    n = star.add_load(lines, result.load_id, w)
    after = {t: set(w.read(t).collect()) for t in tables}
    assert all(before[t] <= after[t] for t in tables) and n == len(after[tables[-1]]) > len(before[tables[-1]])
    assert star.add_load(lines, result.load_id, w) == n
    assert {t: set(w.read(t).collect()) for t in tables} == after


def test_fact_numbers_do_not_depend_on_splits(spark, sf0001):
    orders = read_input(spark, sf0001, "staged_orders")
    numbers = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        w = Warehouse.fresh(spark, "splits")
        star.refresh_star(orders, w)
        numbers.append(rows_of(w.read(star.STAR_TABLES["sales_fact"]).select("sales_id", "order_id", "sales", "profit")))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbers[0] == numbers[1]


def test_buckets_hold_the_same_rows(spark, sf001):
    found = load_jobs.run_staging_buckets(spark, sf001)
    assert rows_of(found.drop("bucket")) == rows_of(load_jobs.run_ingest_orders(spark, sf001))
    assert found.select("bucket").distinct().count() > 1


def test_only_touched_buckets_are_read(spark, sf0001):
    staged = read_input(spark, sf0001, "staged_orders")
    w = loads.staging_warehouse(spark, BucketedWarehouse(spark, Warehouse.fresh(spark, "touched").root, {loads.ORDERS_TABLE: "row_id"}))
    some = staged.limit(3)
    assert w.read_among(loads.ORDERS_TABLE, some).count() == 0
    w.append(loads.ORDERS_TABLE, staged)
    touched = {r[0] for r in some.select(w.bucket_of(loads.ORDERS_TABLE)).collect()}
    near = w.read_among(loads.ORDERS_TABLE, some)
    assert {int(f.split("bucket=")[1].split("/")[0]) for f in near.inputFiles()} == touched
    assert near.join(some, "row_id", "left_semi").count() == 3
    assert w.read_among(loads.ORDERS_TABLE, staged.limit(0)).count() == 0


def test_each_task_writes_its_own_rows_of_a_bucket(spark):
    w = BucketedWarehouse(spark, Warehouse.fresh(spark, "unshuffled").root, {"staging.t": "row_id"}, buckets=2)
    rows = spark.range(0, 400, 1, 4).withColumnRenamed("id", "row_id")
    w.declare("staging.t", rows.schema)
    w.append("staging.t", rows)
    assert sum("bucket=0" in f for f in w.read_appended("staging.t").inputFiles()) == 4
    assert w.read_appended("staging.t").count() == 400


class StoppingWarehouse(Warehouse):
    """Stops after the first commit."""

    commits = 1

    def append(self, table, rows, name=None):
        if table == loads.ORDERS_TABLE:
            if not self.commits:
                raise OSError("stopped")
            self.commits -= 1
        super().append(table, rows, name)


def test_load_goes_on_after_the_last_commit(spark, sf0001):
    inputs = [read_input(spark, sf0001, name) for name in ("sheet_orders", "sheet_headers", "target_columns")]
    base = f"{sf0001}/staged_orders.parquet"
    whole = loads.load_orders(*inputs, loads.staging_warehouse(spark, Warehouse.fresh(spark, "at_once"), base))
    root = Warehouse.fresh(spark, "stopping").root
    with pytest.raises(OSError, match="stopped"):
        loads.load_orders(*inputs, loads.staging_warehouse(spark, StoppingWarehouse(spark, root), base), files_per_commit=1)
    w = loads.staging_warehouse(spark, Warehouse(spark, root), base)
    done = w.read_appended(loads.LOADED_FILES_TABLE).count()
    assert done == 1
    resumed = loads.load_orders(*inputs, w, files_per_commit=1)
    assert rows_of(resumed.staging) == rows_of(whole.staging)
    files = [r.source_file for r in w.read_appended(loads.LOADED_FILES_TABLE).collect()]
    assert len(files) == len(set(files)) == whole.verdicts.where("accepted").count()

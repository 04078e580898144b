"""The daily run, the salvage of rejected files, and restated months."""

import brute
import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from tillstar.functions import month_label
from tillstar.plans import corrections, daily, load_jobs, loads, salvage, star
from tillstar.plans.audit_log import RunLog
from tillstar.schemas import SHEET_ROW_SCHEMA
from tillstar.sources.tables import Warehouse, read_input


def brute_salvage(folder):
    """Staging after the load and then the good rows of rejected files, row by row."""
    rows = brute.read(folder, "sheet_orders").drop_duplicates(["source_file", "sheet_row"])
    rows.loc[(rows.city == "Burlington") & rows.postal_code.isna(), "postal_code"] = 5401.0
    headers = brute.read(folder, "sheet_headers").drop_duplicates(["source_file", "col_pos"])
    columns = [c for c in brute.declared(folder, "staging", "orders").itertuples() if c.column_name in brute.SHEET_FIELDS]
    cut = {c.column_name: int(c.char_max) for c in columns if c.data_type == "varchar"}
    names = {c.column_name for c in columns}
    headers["name"] = headers.header.map(brute.normalise)
    good_header = headers.groupby("source_file").name.agg(lambda n: set(n) <= names and n.is_unique)
    out = brute.load(folder)
    have, bad = {t[0] for t in out}, set()
    loaded = brute.file_verdicts(folder)
    rejected = rows[~rows.source_file.map(loaded) & rows.source_file.map(good_header).fillna(True).astype(bool)]
    for r in rejected.sort_values(["exported_at", "source_file", "sheet_row"]).itertuples(index=False):
        values = {c: brute.value(getattr(r, c.column_name)) for c in columns}
        if (
            any(c.not_null and v is None for c, v in values.items())
            or any(c.data_type == "varchar" and v is not None and len(v.rstrip(" ")) > c.char_max for c, v in values.items())
            or any(c.data_type == "numeric" and v is not None and abs(v) >= 1e16 for c, v in values.items())
        ):
            bad.add((r.source_file, r.sheet_row))
        elif int(r.row_id) not in have:
            have.add(int(r.row_id))
            out.append(brute.convert(r, cut))
    return out, bad


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_salvage(spark, sf001, folder_name):
    folder = sf001.replace("sf0.01", folder_name)
    want, bad = brute_salvage(folder)
    warehouse, load = load_jobs.orders_load(spark, folder, "salvage")
    rows, columns = read_input(spark, folder, "sheet_orders", SHEET_ROW_SCHEMA), read_input(spark, folder, "target_columns")
    for _ in range(2):  # the second time adds nothing
        got = salvage.salvage_rejected(rows, columns, warehouse, load)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)
        stored = warehouse.read(salvage.BAD_ROWS_TABLE).collect()
        assert len(stored) == len(bad) and {(r.source_file, r.sheet_row) for r in stored} == bad
        assert all(r.broken for r in stored)
        load = loads.load_orders(rows, read_input(spark, folder, "sheet_headers"), columns, warehouse)
    assert len(want) > len(brute.load(folder)) or folder_name == "odd"


def test_reports_equal_those_made_one_by_one(spark, sf001, odd):
    for folder in (sf001, odd):
        staging = read_input(spark, folder, "staged_orders")
        staging = staging.unionByName(staging.limit(3).withColumns({"segment": F.lit(None), "region": F.lit(None), "customer_name": F.lit(None)}))
        together = daily.all_reports(staging).checkpoint()
        assert together.select("report").distinct().count() == 10
        for report, columns in daily.REPORTS:
            alone = report(staging)
            kinds = dict(alone.dtypes)
            mine = together.where(F.col("report") == report.__name__).withColumnRenamed("label", columns[-1])
            assert rows_of(mine.select([F.col(c).cast(kinds[c]) for c in alone.columns])) == rows_of(alone)


def test_failed_star_keeps_the_former_one(spark, sf0001):
    staging = read_input(spark, sf0001, "staged_orders")
    warehouse = Warehouse.fresh(spark, "daily")
    daily.after_load(staging, warehouse)
    fact = star.STAR_TABLES["sales_fact"]
    former = warehouse.current_version(fact)
    too_large = staging.withColumn("sales", F.when(F.col("row_id") == staging.first().row_id, 100000).otherwise(F.col("sales")).cast("decimal(20,4)"))
    published = daily.after_load(too_large, warehouse)
    assert warehouse.current_version(fact) == former
    assert rows_of(published) == rows_of(daily.all_reports(too_large))
    (run,) = RunLog(warehouse).latest().collect()
    assert run.job_id == 1002 and run.rows_count == 0 and "error" in run.etl_status


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_restatements_explain_every_month(spark, sf001, folder_name):
    folder = sf001.replace("sf0.01", folder_name)
    changes = corrections.run_monthly_restatements(spark, folder)

    def months(lines):
        return lines.select(month_label("order_date").alias("month"), F.lit(1).alias("lines"), "sales")

    def totals(parts):
        sums = parts.groupBy("month").agg(F.sum("lines").alias("lines"), F.sum("sales").cast("decimal(38,4)").alias("sales"))
        return rows_of(sums)

    before = months(read_input(spark, folder, "staged_orders"))
    explained = before.union(changes.select("month", "lines_change", "sales_change"))
    assert totals(explained) == totals(months(corrections.run_order_corrections(spark, folder)))
    assert changes.groupBy("source_file", "month").count().where("count > 1").count() == 0


def test_line_that_moves_to_another_month(spark):
    version = "struct<order_date: date, sales: decimal(20,4)>"
    steps = spark.sql(f"""
        SELECT 'f' AS source_file, timestamp_ntz'2025-01-02 00:00:00' AS exported_at, before IS NOT NULL AS is_change,
               CAST(before AS {version}) AS before, CAST(version AS {version}) AS version
        FROM VALUES (named_struct('d', date'2024-11-05', 's', 10), named_struct('d', date'2024-12-05', 's', 12)),
                    (NULL, named_struct('d', date'2024-12-06', 's', 5)),
                    (named_struct('d', date'2024-10-01', 's', 7), named_struct('d', date'2024-10-02', 's', 7)) AS t(before, version)
    """)
    got = corrections.monthly_restatements(steps).orderBy("month").collect()
    assert [(r.month, r.lines_change, float(r.sales_change)) for r in got] == [("2024-11", -1, -10.0), ("2024-12", 2, 17.0)]

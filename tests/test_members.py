"""Corrections, name history, labels, pairs of products and the fact by month."""

import datetime as dt

import brute
import pytest
from conftest import duck, rows_of, sql_rows
from pyspark.sql import functions as F

from tillstar.plans import corrections, load_jobs, loads, members, star
from tillstar.sources.tables import Warehouse, read_input


def brute_corrections(folder):
    ok, cols = brute.file_verdicts(folder), brute.declared(folder, "staging", "orders")
    cut = {c.column_name: int(c.char_max) for c in cols.itertuples() if c.data_type == "varchar"}
    rows = brute.read(folder, "sheet_orders").drop_duplicates(["source_file", "sheet_row"])
    rows.loc[(rows.city == "Burlington") & rows.postal_code.isna(), "postal_code"] = 5401.0
    rows = rows[rows.source_file.map(ok) & rows.row_id.notna()].sort_values(["exported_at", "source_file", "sheet_row"])
    lines = {t[0]: (t, 0) for t in brute.staged_tuples(folder)}
    replaced = []
    for r in rows.itertuples(index=False):
        new = brute.convert(r, cut)
        old, n = lines.get(new[0], (None, 0))
        changed = old is not None and old[:21] != new[:21]
        if changed:
            replaced.append((*old[:21], r.source_file))
        lines[new[0]] = (new[:21] + (old[21:] if old else (None, None)), n + changed)
    return sorted(((*t, n) for t, n in lines.values()), key=repr), sorted(replaced, key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_corrections(spark, sf001, folder_name):
    folder = sf001.replace("sf0.01", folder_name)
    inputs = [read_input(spark, folder, name) for name in ("sheet_orders", "sheet_headers", "target_columns")]
    w = loads.staging_warehouse(spark, Warehouse.fresh(spark, "corrections"), f"{folder}/staged_orders.parquet")
    want, replaced = brute_corrections(folder)
    for _ in range(2):  # the second time changes nothing
        got = corrections.apply_corrections(*inputs, w)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == want
        history = w.read(corrections.REPLACED_TABLE).drop("exported_at", "sheet_row")
        assert sorted((tuple(r) for r in history.collect()), key=repr) == replaced
    assert replaced or folder_name == "odd"


@pytest.mark.parametrize("name", ["products_bought_together", "customer_name_history", "customer_retention"])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_members_match_sql(spark, sf001, folder_name, name):
    folder = sf001.replace("sf0.01", folder_name)
    got = rows_of(getattr(members, "run_" + name)(spark, folder))
    assert got == sql_rows(duck(folder), getattr(members, name.upper() + "_SQL"))


def test_large_orders_are_split(spark):
    rows = [("big", f"p{i:03}") for i in range(60)] * 2 + [("small", "p001"), ("small", "p002"), ("one", "p001")]
    orders = spark.createDataFrame(rows, "order_id string, product_id string")
    got = members.products_bought_together(orders, products_per_part=7)
    assert got.count() == 60 * 59 // 2
    pair = got.where("product_a = 'p001' AND product_b = 'p002'").first()
    assert tuple(pair)[2:] == (2, 3, 2, 1.0)


def test_name_that_returns(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 6)]
    rows = [(1, "C", "Ann", day[0]), (2, "C", "Bea", day[0]), (3, "C", "Ann", day[2]), (4, "C", "Ann", day[3]), (5, "C", "Bea", day[4])]
    orders = spark.createDataFrame(rows, "row_id long, customer_id string, customer_name string, order_date date")
    got = members.customer_name_history(orders).orderBy("valid_from").collect()
    assert [tuple(r)[1:] for r in got] == [("Bea", day[0], day[1], False), ("Ann", day[2], day[3], False), ("Bea", day[4], None, True)]


def test_labels_have_one_spelling(spark, sf001):
    got = members.run_unified_labels(spark, sf001)
    staging = load_jobs.run_ingest_orders(spark, sf001)
    lines = {r.row_id: r for r in staging.collect()}
    counts = {}
    for line in lines.values():
        for c in members.LABELS:
            if line[c] is not None:
                spelling = line[c].strip(" ")
                counts.setdefault((c, spelling.lower()), {}).setdefault(spelling, []).append(1)
    best = {k: min(v, key=lambda s: (-len(v[s]), s)) for k, v in counts.items()}
    rows = got.collect()
    assert len(rows) == len(lines)
    for r in rows:
        assert all(r[c] == (None if lines[r.row_id][c] is None else best[c, lines[r.row_id][c].strip(" ").lower()]) for c in members.LABELS)
    assert rows_of(members.unify_labels(got)) == rows_of(got)


def test_fact_by_month(spark, sf0001):
    w = Warehouse.fresh(spark, "by_month")
    star.refresh_star(read_input(spark, sf0001, "staged_orders"), w)
    star.write_monthly_fact(w)
    fact = star.read_monthly_fact(w)
    assert rows_of(fact.drop("month")) == rows_of(w.read(star.STAR_TABLES["sales_fact"]))
    assert fact.where(F.col("month") != F.date_format(F.to_date(F.col("order_date_id").cast("string"), "yyyyMMdd"), "yyyy-MM")).count() == 0
    month = fact.first().month
    plan = fact.where(F.col("month") == month)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_calendar_covers_staging(spark, sf0001):
    days = star.run_calendar_dim(spark, sf0001)
    assert days.columns == ["dateid", "year", "quarter", "month", "week", "date", "week_day", "leap"]
    assert days.count() == 10959
    assert tuple(days.where("dateid = 20000101").first())[1:5] == (2000, 1, 1, 52)

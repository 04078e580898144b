import datetime as dt

import pytest

import brute
from conftest import duck, rows_of, sql_rows
from tillstar.operators import clean, validate
from tillstar.plans import load_jobs, loads
from tillstar.schemas import SHEET_ROW_SCHEMA, STAGING_SCHEMA
from tillstar.sources.catalog import declared_columns, declared_key


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: t[0])


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, folder_name, sf001):
    folder = sf001.replace("sf0.01", folder_name)
    got = _sorted(load_jobs.run_ingest_orders(spark, folder).collect())
    assert got == _sorted(brute.load(folder))


def test_load_sheet_does_not_impute(spark, sf001):
    got = _sorted(load_jobs.run_load_sheet(spark, sf001).collect())
    assert got == _sorted(brute.load(sf001, impute=False))


def test_insert_if_absent_matches_brute_force(spark, sf001):
    got = _sorted(load_jobs.run_insert_if_absent(spark, sf001).collect())
    assert got == _sorted(brute.load(sf001, impute=False, validate=False, clean=False))


def test_verdicts_match_brute_force(spark, sf001):
    got = {r["source_file"]: r["accepted"] for r in load_jobs.run_constraint_check(spark, sf001).collect()}
    assert got == brute.file_verdicts(sf001)


def test_people_and_returns_match_brute_force(spark, sf001):
    people = sorted(tuple(r) for r in load_jobs.run_load_people(spark, sf001).collect())
    assert people == sorted(brute.keyed_sheet(sf001, "people_sheet", "people", "person"))
    returns = sorted(tuple(r) for r in load_jobs.run_load_returns(spark, sf001).collect())
    want = [(order_id, returned) for returned, order_id in brute.keyed_sheet(sf001, "returns_sheet", "returns", "order_id")]
    assert returns == sorted(want)


def test_second_load_adds_nothing_and_resume_equals_one_run(spark, sf001):
    rows, headers, tc = load_jobs._inputs(spark, sf001, "sheet_orders", "sheet_headers", "target_columns")
    w = load_jobs._warehouse(spark, sf001, "twice")
    first = loads.load_orders(rows, headers, tc, w)
    n = first.staging.count()
    again = loads.load_orders(rows, headers, tc, w)
    assert again.staging.count() == n and again.inserted.count() == 0
    w = load_jobs._warehouse(spark, sf001, "resumed")
    older = rows.orderBy("exported_at").first().exported_at
    loads.load_orders(rows.where(rows.exported_at == older), headers, tc, w)
    resumed = loads.load_orders(rows, headers, tc, w)
    assert _sorted(resumed.staging.collect()) == _sorted(first.staging.collect())


def test_load_counts_add_up(spark, sf001):
    counts = load_jobs.run_load_counts(spark, sf001).collect()
    rows = spark.read.parquet(f"{sf001}/sheet_orders.parquet")
    assert sum(r["rows_read"] for r in counts) == rows.count()
    staged = spark.read.parquet(f"{sf001}/staged_orders.parquet").count()
    assert sum(r["rows_inserted"] for r in counts) == len(brute.load(sf001)) - staged
    for r in counts:
        if not r["accepted"]:
            assert r["rows_inserted"] == 0 and r["rows_skipped"] == 0


def _sheet(spark, rows):
    base = {f.name: None for f in SHEET_ROW_SCHEMA.fields}
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(tuple(d[f.name] for f in SHEET_ROW_SCHEMA.fields))
    return spark.createDataFrame(data, SHEET_ROW_SCHEMA)


def _full(**kw):
    row = dict(
        source_file="a.xlsx", exported_at=dt.datetime(2024, 7, 1, 9), sheet_row=2, row_id=1,
        order_id="O-1", order_date=dt.datetime(2024, 6, 1, 23, 59, 59), ship_date=dt.datetime(2024, 6, 2),
        ship_mode="Ground", customer_id="C-1", customer_name="Ann", segment="Retail", country="US",
        city="Burlington", state="VT", postal_code=None, region="East", product_id="P-1",
        category="Tools", subcategory="Saws", product_name="Saw", sales=100.00005, quantity=2.5,
        discount=0.125, profit=-2.5,
    )
    row.update(kw)
    return row


def test_cleaning_rules_on_made_up_rows(spark, sf001):
    tc = spark.read.parquet(f"{sf001}/target_columns.parquet")
    cols = declared_columns(tc, "staging", "orders")
    rows = _sheet(spark, [
        _full(),
        _full(sheet_row=3, row_id=2, city="Burlington ", customer_name="Bo" + " " * 30),
        _full(source_file="b.xlsx", sheet_row=2, row_id=3, customer_name="x" * 23),
        _full(source_file="c.xlsx", sheet_row=2, row_id=4, order_id=None),
        _full(source_file="d.xlsx", sheet_row=2, row_id=5, sales=1e16),
    ])
    imputed = {r["row_id"]: r["postal_code"] for r in clean.impute_postal_code(rows).collect()}
    assert imputed[1] == 5401.0 and imputed[2] is None
    found = {(r["source_file"], r["column_name"], r["rule"]) for r in validate.cell_violations(clean.impute_postal_code(rows), cols).collect()}
    assert found == {
        ("b.xlsx", "customer_name", "too_long"),
        ("c.xlsx", "order_id", "not_null"),
        ("d.xlsx", "sales", "out_of_range"),
    }
    cleaned = {r["row_id"]: r for r in loads.clean.conform(loads.clean.cut_text(rows, cols), loads.SOURCED_STAGING).collect()}
    assert cleaned[2]["customer_name"] == "Bo" + " " * 20
    assert cleaned[1]["order_date"] == dt.date(2024, 6, 1)
    assert str(cleaned[1]["sales"]) == "100.0001" and str(cleaned[1]["discount"]) == "0.1250"


def test_header_rules(spark, sf001):
    tc = spark.read.parquet(f"{sf001}/target_columns.parquet")
    cols = declared_columns(tc, "staging", "orders")
    heads = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1), 1, "Sub-Category"), ("a", dt.datetime(2024, 1, 1), 2, "SubCategory"),
         ("a", dt.datetime(2024, 1, 1), 3, "Order Date "), ("a", dt.datetime(2024, 1, 1), 4, "ROW ID")],
        "source_file string, exported_at timestamp_ntz, col_pos int, header string",
    )
    got = {r["col_pos"]: (r["column_name"], r["valid"]) for r in validate.header_names(heads, cols).collect()}
    assert got == {1: ("subcategory", False), 2: ("subcategory", False), 3: ("order_date_", False), 4: ("row_id", True)}


def test_declared_key_discovery(spark, sf001):
    tc = spark.read.parquet(f"{sf001}/target_columns.parquet")
    assert declared_key(tc, "staging", "orders") == ["row_id"]
    with pytest.raises(LookupError, match="core_layer.geo_dim"):
        declared_key(tc, "core_layer", "geo_dim")
    keys = {(r[0], r[1]): r[2] for r in load_jobs.run_load_by_declared_key(spark, sf001).collect()}
    assert keys == {("staging", "orders"): ["row_id"], ("staging", "people"): ["person"],
                    ("staging", "returns"): ["order_id"]}


def test_staging_table_keeps_comments_and_is_idempotent(spark, sf001):
    rows = {(r[0], r[1], r[2]): r for r in load_jobs.run_staging_table(spark, sf001).collect()}
    assert rows[("staging", "orders", "row_id")]["comment"] == "Ключ"
    assert rows[("staging", "orders", "row_id")]["data_type"] == "decimal(20,4)"
    assert rows[("staging", "orders", "postal_code")]["nullable"] is True
    assert rows[("data_mart_layer", "sales_fact", "quantity")]["data_type"] == "int"
    assert len(rows) == spark.read.parquet(f"{sf001}/target_columns.parquet").count()


def test_table_row_count_matches_sql(spark, sf001):
    assert rows_of(load_jobs.run_table_row_count(spark, sf001)) == sql_rows(duck(sf001), load_jobs.TABLE_ROW_COUNT_SQL)


def test_monthly_upsert_equals_full_summary(spark, sf001):
    got = rows_of(load_jobs.run_monthly_sales_upsert(spark, sf001))
    staging = load_jobs.run_ingest_orders(spark, sf001)
    want = rows_of(loads.monthly_summary(staging))
    assert got == want


def test_incremental_dim_merge_keeps_keys(spark, sf001):
    from tillstar.plans.star import customer_dim

    staged = spark.read.parquet(f"{sf001}/staged_orders.parquet")
    before = {(r[1], r[2]): r[0] for r in customer_dim(staged).collect()}
    merged = {(r[1], r[2]): r[0] for r in load_jobs.run_incremental_dim_merge(spark, sf001).collect()}
    assert all(merged[k] == v for k, v in before.items())
    n = len(before)
    assert sorted(merged.values()) == list(range(101, 101 + len(merged)))
    assert all(merged[k] > 100 + n for k in merged if k not in before)
    staging = load_jobs.run_ingest_orders(spark, sf001)
    assert set(merged) == {(r[0], r[1]) for r in staging.select("customer_id", "customer_name").distinct().collect()}


def test_conform_rejects_undeclared_columns(spark):
    df = spark.createDataFrame([(1, "x")], "row_id bigint, colour string")
    with pytest.raises(ValueError, match="colour"):
        clean.conform(df, STAGING_SCHEMA)
    filled = clean.conform(df.select("row_id"), STAGING_SCHEMA).first()
    assert filled["row_id"] == 1 and filled["persone"] is None and filled["sales"] is None


@pytest.mark.parametrize(
    "name",
    [
        "impute_postal_code", "dates_to_iso", "normalize_headers", "load_by_declared_key", "staging_table",
        "conform_schema", "insert_if_absent", "late_order_lines", "conflicting_reloads",
        "load_people", "load_returns", "sales_by_manager", "enrich_person_returned",
        "constraint_check", "ingest_orders", "load_sheet", "load_counts", "rejected_order_rows",
    ],
)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sheet_queries_match_sql(spark, sf001, folder_name, name):
    folder = sf001.replace("sf0.01", folder_name)
    got = rows_of(getattr(load_jobs, "run_" + name)(spark, folder))
    assert got == sql_rows(duck(folder), getattr(load_jobs, name.upper() + "_SQL"))


def test_only_repeated_sheet_rows_are_shuffled(spark):
    # made-up rows: one delivered three times, two without a row number
    keys = [("a", 2), ("a", 3), ("b", 2), ("a", 3), ("a", 3), ("b", None), ("b", None)]
    rows = spark.createDataFrame([(f, n, f"{f}{n}") for f, n in keys], "source_file string, sheet_row long, city string")
    found = loads.distinct_rows(rows)
    assert sorted(r.city for r in found.collect()) == ["a2", "a3", "b2", "bNone"]
    first = found._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in first and "Aggregate" not in first

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from tillstar.plans import star
from tillstar.plans.reports import staged_orders
from tillstar.schemas import STAGING_SCHEMA
from tillstar.sources.tables import Warehouse


@pytest.fixture(scope="module")
def built(spark, sf001):
    orders = staged_orders(spark, sf001)
    w = Warehouse.fresh(spark, "test_star")
    counts = {r["table_name"]: r["rows"] for r in star.refresh_star(orders, w).collect()}
    return orders, w, counts


def _keys_are_gap_free(df, key):
    keys = sorted(r[key] for r in df.select(key).collect())
    assert keys == list(range(101, 101 + len(keys)))


def test_dimension_sizes_and_keys(built):
    orders, w, counts = built
    expect = {
        "customer_dim": orders.select("customer_id", "customer_name").distinct().count(),
        "shipping_dim": orders.select("ship_mode").distinct().count(),
        "geo_dim": orders.select("country", "city", "state", "postal_code").distinct().count(),
        "product_dim": orders.select(
            "product_id", "product_name", "category", "subcategory", "segment"
        ).distinct().count(),
        "calendar_dim": 10959,
        "sales_fact": orders.count(),
    }
    assert counts == expect
    for name, key in [("customer_dim", "cust_id"), ("shipping_dim", "ship_id"),
                      ("geo_dim", "geo_id"), ("product_dim", "prod_id"), ("sales_fact", "sales_id")]:
        _keys_are_gap_free(w.read(star.STAR_TABLES[name]), key)


def test_fact_matches_staging_and_keys_resolve(built):
    orders, w, _ = built
    fact = w.read(star.STAR_TABLES["sales_fact"])
    s = orders.agg(F.sum("sales"), F.sum("profit")).first()
    f = fact.agg(F.sum("sales"), F.sum("profit")).first()
    assert s[0] == f[0] and s[1] == f[1]
    for name, key in [("customer_dim", "cust_id"), ("shipping_dim", "ship_id"),
                      ("geo_dim", "geo_id"), ("product_dim", "prod_id")]:
        dim = w.read(star.STAR_TABLES[name])
        assert fact.join(dim, key, "left_anti").count() == 0
    cal = w.read(star.STAR_TABLES["calendar_dim"])
    assert dict(cal.dtypes)["dateid"] == "int"


def test_star_reports_match_sql(spark, sf001):
    con = duck(sf001)
    for name in ["star_sales_by_quarter_category", "sales_by_week_day", "star_reconciliation"]:
        got = rows_of(getattr(star, "run_" + name)(spark, sf001))
        assert got == sql_rows(con, getattr(star, name.upper() + "_SQL")), name


def test_calendar_rows(spark):
    cal = {r["dateid"]: r for r in star.calendar_dim(spark).collect()}
    assert len(cal) == 10959
    expected = {
        20000101: (52, "sat", "true", True),
        20000102: (52, "sun", "false", True),
        20010101: (1, "mon", "false", False),
        20010130: (5, "tue", "true", False),
        20031231: (1, "wed", "false", False),
        20300101: (1, "tue", "false", False),
    }
    for k, (week, day, leap, is_leap) in expected.items():
        r = cal[k]
        assert (r["week"], r["week_day"], r["leap"], r["is_leap_year"]) == (week, day, leap, is_leap)
    assert cal[20000101]["date"] == dt.date(2000, 1, 1)
    assert sum(1 for r in cal.values() if r["leap"] == "true") == 338


def _edge(spark, big_sale="99999.9999"):
    rows = [
        (1, "O-1", "Ann", "Consumer", "Burlington", Decimal("5401"), "100.5", "2.5", "0.125", "10.05"),
        (2, "O-2", "Bo", "Corporate", "Burlington", Decimal("27217"), "100.6", "1", "0", "-2.5"),
        (3, "O-3", "Cy", "Consumer", "Austin", None, "0", "1", "0", "0"),
        (4, "O-4", "Di", "Home Office", "Austin", Decimal("78701"), big_sale, "1", "0", "12344.9996"),
    ]
    data = [
        (rid, oid, dt.date(2024, 1, 2), dt.date(2024, 1, 3), "Standard", f"C-{rid}", name, seg,
         "US", city, "TX", code, "South", "P-1", "Tools", "Saws", "Saw", Decimal(s), Decimal(q),
         Decimal(d), Decimal(p), None, None)
        for rid, oid, name, seg, city, code, s, q, d, p in rows
    ]
    return spark.createDataFrame(data, STAGING_SCHEMA)


def test_edge_fact_rounding_and_null_safe_geo(spark):
    w = Warehouse.fresh(spark, "edge_star")
    star.refresh_star(_edge(spark), w)
    fact = {r["order_id"]: r for r in w.read(star.STAR_TABLES["sales_fact"]).collect()}
    assert len(fact) == 4
    assert fact["O-1"]["quantity"] == 3 and fact["O-1"]["discount"] == Decimal("0.13")
    geo = w.read(star.STAR_TABLES["geo_dim"]).collect()
    assert sorted(r["postal_code"] for r in geo if r["postal_code"]) == ["27217.0000", "5401.0000", "78701.0000"]
    strict = Warehouse.fresh(spark, "edge_star_strict")
    star.refresh_star(_edge(spark), strict, null_safe=False)
    assert strict.read(star.STAR_TABLES["sales_fact"]).count() == 3


def test_failed_rebuild_keeps_previous_star(spark):
    w = Warehouse.fresh(spark, "edge_fail")
    star.refresh_star(_edge(spark), w)
    before = sorted(r["sales_id"] for r in w.read(star.STAR_TABLES["sales_fact"]).collect())
    with pytest.raises(Exception, match="numeric field overflow: sales 100000"):
        star.refresh_star(_edge(spark, big_sale="100000"), w)
    after = sorted(r["sales_id"] for r in w.read(star.STAR_TABLES["sales_fact"]).collect())
    assert before == after
    assert w.read(star.STAR_TABLES["customer_dim"]).count() == 4


def test_lookups_attach_one_key_per_line(spark, sf001):
    n = staged_orders(spark, sf001).count()
    for name, key in [("lookup_customer", "cust_id"), ("lookup_geo", "geo_id"),
                      ("lookup_product", "prod_id"), ("lookup_shipping", "ship_id")]:
        df = getattr(star, "run_" + name)(spark, sf001)
        assert df.count() == n and df.select("row_id").distinct().count() == n
        assert df.where(F.col(key).isNull()).count() == 0


MEMBER_COLUMNS = {
    "customer_dim": ("cust_id", ["customer_id", "customer_name"]),
    "shipping_dim": ("ship_id", ["ship_mode"]),
    "product_dim": ("prod_id", ["product_id", "product_name", "category", "subcategory", "segment"]),
    "geo_dim": ("geo_id", ["country", "city", "state"]),
}


def _member(w, name):
    """A written dimension with its columns named as in staging."""
    key, columns = MEMBER_COLUMNS[name]
    dim = w.read(star.STAR_TABLES[name]).withColumnsRenamed({"shipping_mode": "ship_mode", "sub_category": "subcategory"})
    return dim.select(key, *columns)


@pytest.mark.parametrize("name", MEMBER_COLUMNS)
def test_looked_up_keys_belong_to_the_lines_own_members(built, name):
    orders, w, _ = built
    key, columns = MEMBER_COLUMNS[name]
    lookup = getattr(star, "lookup_" + name.removesuffix("_dim"))
    found = lookup(orders, w.read(star.STAR_TABLES[name])).select("row_id", key).join(_member(w, name), key)
    lines = orders.select("row_id", *columns)
    assert found.select("row_id", *columns).exceptAll(lines).count() == 0
    assert found.count() == lines.count()


def test_fact_keys_belong_to_the_lines_own_members(built):
    orders, w, _ = built
    fact = w.read(star.STAR_TABLES["sales_fact"])
    columns = ["order_id"]
    for name, (key, own) in MEMBER_COLUMNS.items():
        fact = fact.join(_member(w, name), key)
        columns += own
    assert fact.select(*columns).exceptAll(orders.select(*columns)).count() == 0
    assert fact.count() == orders.count()


def test_fact_numbering_for_shuffled_input(spark, sf0001):
    orders = staged_orders(spark, sf0001).repartition(5, "customer_id")
    w = Warehouse.fresh(spark, "shuffled_star")
    star.refresh_star(orders, w)
    ids = sorted(r[0] for r in w.read(star.STAR_TABLES["sales_fact"]).select("sales_id").collect())
    assert ids == list(range(101, 101 + orders.count()))

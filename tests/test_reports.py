from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from tillstar.functions import margin_pct
from tillstar.plans import reports
from tillstar.schemas import STAGING_SCHEMA

REPORTS = [
    "profit_by_segment", "margin_by_segment", "margin_by_order", "sales_by_customer",
    "customer_sales_profit", "monthly_sales_by_segment", "monthly_sales_by_product",
    "sales_by_category", "sales_by_region",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    got = rows_of(getattr(reports, "run_" + name)(spark, sf001))
    want = sql_rows(duck(sf001), getattr(reports, name.upper() + "_SQL"))
    assert got == want


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_odd_rows(spark, odd, name):
    got = rows_of(getattr(reports, "run_" + name)(spark, odd))
    want = sql_rows(duck(odd), getattr(reports, name.upper() + "_SQL"))
    assert got == want


def test_margin_rounds_once_half_away_from_zero(spark):
    cases = [
        ("12344.9996", "100000.0000", Decimal("12.34")),
        ("-2.485", "100", Decimal("-2.49")),
        ("2.485", "100", Decimal("2.49")),
        ("2.4849", "100", Decimal("2.48")),
        ("1", "3", Decimal("33.33")),
        ("-1", "-3", Decimal("33.33")),
        ("1", "-3", Decimal("-33.33")),
        ("0", "5", Decimal("0.00")),
        ("5", "0", None),
    ]
    df = spark.createDataFrame(
        [(Decimal(p), Decimal(s)) for p, s, _ in cases], "p decimal(30,4), s decimal(30,4)"
    )
    got = [r[0] for r in df.select(margin_pct(F.col("p"), F.col("s"))).collect()]
    assert got == [c[2] for c in cases]


def _edge_lines(spark):
    rows = [
        (1, "O-1", "Ann", "100.5", "10.05"),
        (2, "O-2", "Bo", "100.6", "-2.5"),
        (3, "O-3", "Cy", "0", "0"),
        (4, "O-4", "Di", "99999.9999", "12344.9996"),
    ]
    data = []
    for rid, oid, name, sales, profit in rows:
        data.append(
            (rid, oid, None, None, "Standard", f"C-{rid}", name, "Consumer", "US", "Austin", "TX",
             None, "South", "P-1", "Tools", "Saws", "Saw", Decimal(sales), Decimal(1), Decimal(0),
             Decimal(profit), None, None)
        )
    return spark.createDataFrame(data, STAGING_SCHEMA)


def test_edge_rows_margins_and_ranks(spark):
    lines = _edge_lines(spark)
    margins = {r["order_id"]: r["margin_pct"] for r in reports.margin_by_order(lines).collect()}
    assert margins == {
        "O-1": Decimal("10.00"),
        "O-2": Decimal("-2.49"),
        "O-3": None,
        "O-4": Decimal("12.34"),
    }
    ranked = {r["customer_name"]: r for r in reports.customer_ranking(lines).collect()}
    by_sales = sorted(ranked, key=lambda n: ranked[n]["sales_rank"])
    by_profit = sorted(ranked, key=lambda n: ranked[n]["profit_rank"])
    assert by_sales == ["Di", "Ann", "Bo", "Cy"]
    assert by_profit == ["Di", "Ann", "Cy", "Bo"]
    assert ranked["Bo"]["profit"] == Decimal("-3")


def test_customer_ranking_is_a_permutation_ordered_by_value(spark, sf001):
    rows = reports.run_customer_ranking(spark, sf001).collect()
    base = {r["customer_name"]: (r["sales"], r["profit"]) for r in reports.run_customer_sales_profit(spark, sf001).collect()}
    assert {r["customer_name"]: (r["sales"], r["profit"]) for r in rows} == base
    n = len(rows)
    for rank, value in (("sales_rank", "sales"), ("profit_rank", "profit")):
        assert sorted(r[rank] for r in rows) == list(range(1, n + 1))
        ordered = sorted(rows, key=lambda r: r[rank])
        values = [r[value] for r in ordered]
        assert values == sorted(values, reverse=True)

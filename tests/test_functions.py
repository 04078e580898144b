import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.functions import (
    cut_trailing_excess,
    date_key,
    exceeds_length,
    iso_date,
    month_label,
    normalize_header,
    round_half_away,
    to_money,
    week_day_name,
)


def test_date_expressions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 7, 3, 23, 59, 59), dt.date(2000, 1, 1)), (None, dt.date(2030, 1, 1))],
        "ts timestamp_ntz, d date",
    )
    rows = df.select(
        iso_date("ts"), month_label("ts"), date_key("d"), week_day_name("d"), month_label("d")
    ).collect()
    assert tuple(rows[0]) == ("2024-07-03", "2024-07", 20000101, "sat", "2000-01")
    assert tuple(rows[1]) == (None, None, 20300101, "tue", "2030-01")


def test_header_normalisation(spark):
    heads = ["Sub-Category", "Order Date ", "ROW ID", "Postal Code", "SubCategory", "Ship-Mode x"]
    df = spark.createDataFrame([(h,) for h in heads], "h string")
    got = [r[0] for r in df.select(normalize_header("h")).collect()]
    assert got == ["subcategory", "order_date_", "row_id", "postal_code", "subcategory", "shipmode_x"]


def test_length_rules(spark):
    df = spark.createDataFrame(
        [("abc",), ("abcdef   ",), ("abc   def",), ("Yes ",), ("Ñandú",), (None,)], "s string"
    )
    rows = df.select(exceeds_length(F.col("s"), 6), cut_trailing_excess(F.col("s"), 6)).collect()
    assert [tuple(r) for r in rows] == [
        (False, "abc"), (False, "abcdef"), (True, "abc   "), (False, "Yes "), (False, "Ñandú"), (None, None),
    ]
    assert df.select(cut_trailing_excess(F.col("s"), 3)).collect()[3][0] == "Yes"


def test_money_conversion_and_rounding(spark):
    df = spark.createDataFrame([(100.00005,), (-2.5,), (0.125,), (1e16,), (None,)], "x double")
    got = [r[0] for r in df.select(to_money(F.col("x"))).collect()]
    assert got == [Decimal("100.0001"), Decimal("-2.5000"), Decimal("0.1250"), None, None]
    d = spark.createDataFrame([(Decimal("-2.5"),), (Decimal("2.5"),), (Decimal("-2.4999"),)], "x decimal(20,4)")
    assert [r[0] for r in d.select(round_half_away(F.col("x"))).collect()] == [Decimal(-3), Decimal(3), Decimal(-2)]

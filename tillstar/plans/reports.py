"""Sales and profit reports over the staging order lines.

Each report is a function of the staging DataFrame, so Catalyst plans it as
a pruned Parquet scan, a partial (map-side) aggregate, one shuffle on the
grouping key and a final aggregate.  Sums stay exact in decimals; results are
cast to explicit types so they do not depend on Spark's widening rules.

``run_<report>(spark, folder)`` reads ``staged_orders`` from ``folder`` and
runs the report.  The ``*_SQL`` constants state the same results in plain SQL
over a view named ``staged_orders``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import margin_pct, month_label, round_half_away
from tillstar.operators.keys import number_rows
from tillstar.sources.tables import read_input

SUM4 = "decimal(38,4)"


def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "staged_orders")


# --------------------------------------------------------------- segment
def profit_by_segment(orders: DataFrame) -> DataFrame:
    """Total profit per segment, unrounded."""
    return orders.groupBy("segment").agg(F.sum("profit").cast(SUM4).alias("profit"))


PROFIT_BY_SEGMENT_SQL = """
select segment, cast(sum(profit) as decimal(38,4)) as profit
from staged_orders group by segment
"""


def margin_by_segment(orders: DataFrame) -> DataFrame:
    """Profit over sales per segment, as a percentage rounded once to 2 places."""
    sums = orders.groupBy("segment").agg(F.sum("profit").alias("_p"), F.sum("sales").alias("_s"))
    return sums.select("segment", margin_pct(F.col("_p"), F.col("_s")).alias("margin_pct"))


# Exact hundredths on 128-bit integers of the sums scaled by 10^4.
_MARGIN_SQL = """
select {key},
  case when s = 0 then null
       else cast(cast(((20000 * abs(p) + abs(s)) // (2 * abs(s))) as decimal(30,0))
                 * cast(0.01 as decimal(3,2)) * (case when sign(p) * sign(s) < 0 then -1 else 1 end)
                 as decimal(38,2)) end as margin_pct
from (select {key}, cast(sum(profit) * 10000 as hugeint) as p,
             cast(sum(sales) * 10000 as hugeint) as s
      from staged_orders group by {key})
"""
MARGIN_BY_SEGMENT_SQL = _MARGIN_SQL.format(key="segment")


def margin_by_order(orders: DataFrame) -> DataFrame:
    """Profit over sales per order, as a percentage rounded once to 2 places."""
    sums = orders.groupBy("order_id").agg(F.sum("profit").alias("_p"), F.sum("sales").alias("_s"))
    return sums.select("order_id", margin_pct(F.col("_p"), F.col("_s")).alias("margin_pct"))


MARGIN_BY_ORDER_SQL = _MARGIN_SQL.format(key="order_id")


# -------------------------------------------------------------- customer
def sales_by_customer(orders: DataFrame) -> DataFrame:
    """Unrounded sales per customer name; namesakes merge."""
    return orders.groupBy("customer_name").agg(F.sum("sales").cast(SUM4).alias("sales"))


SALES_BY_CUSTOMER_SQL = """
select customer_name, cast(sum(sales) as decimal(38,4)) as sales
from staged_orders group by customer_name
"""


def customer_sales_profit(orders: DataFrame) -> DataFrame:
    """Sales and profit per customer name, each rounded half away from zero."""
    return orders.groupBy("customer_name").agg(
        round_half_away(F.sum("sales")).alias("sales"),
        round_half_away(F.sum("profit")).alias("profit"),
    )


CUSTOMER_SALES_PROFIT_SQL = """
select customer_name, cast(round(sum(sales)) as decimal(38,0)) as sales,
       cast(round(sum(profit)) as decimal(38,0)) as profit
from staged_orders group by customer_name
"""


def customer_ranking(orders: DataFrame) -> DataFrame:
    """Rank names by rounded sales and, separately, by rounded profit, descending.

    Ranks number the rows 1..n; ties on the rounded value are broken by name.
    Each ranking is a distributed gap-free numbering (range partitioning on
    the ranking order plus per-partition offsets), never a single-task window.
    """
    base = customer_sales_profit(orders)
    ranked = number_rows(
        base, "sales_rank", start=1, order_by=[F.desc("sales"), F.asc("customer_name")]
    )
    ranked = number_rows(
        ranked, "profit_rank", start=1, order_by=[F.desc("profit"), F.asc("customer_name")]
    )
    return ranked.select(
        "customer_name",
        "sales",
        "profit",
        F.col("sales_rank").cast("int").alias("sales_rank"),
        F.col("profit_rank").cast("int").alias("profit_rank"),
    )


# ----------------------------------------------------------------- month
def monthly_sales_by_segment(orders: DataFrame) -> DataFrame:
    """Sales per order month ('yyyy-MM') and segment; empty months are absent."""
    return orders.groupBy(month_label("order_date").alias("month"), "segment").agg(
        F.sum("sales").cast(SUM4).alias("sales")
    )


MONTHLY_SALES_BY_SEGMENT_SQL = """
select strftime(order_date, '%Y-%m') as month, segment, cast(sum(sales) as decimal(38,4)) as sales
from staged_orders group by 1, 2
"""


def monthly_sales_by_product(orders: DataFrame) -> DataFrame:
    """Sales per order month and product name; products sharing a name merge."""
    return orders.groupBy(month_label("order_date").alias("month"), "product_name").agg(
        F.sum("sales").cast(SUM4).alias("sales")
    )


MONTHLY_SALES_BY_PRODUCT_SQL = """
select strftime(order_date, '%Y-%m') as month, product_name,
       cast(sum(sales) as decimal(38,4)) as sales
from staged_orders group by 1, 2
"""


# ------------------------------------------------------- category, region
def sales_by_category(orders: DataFrame) -> DataFrame:
    """Sales per category, rounded half away from zero to whole units."""
    return orders.groupBy("category").agg(round_half_away(F.sum("sales")).alias("sales"))


SALES_BY_CATEGORY_SQL = """
select category, cast(round(sum(sales)) as decimal(38,0)) as sales
from staged_orders group by category
"""


def sales_by_region(orders: DataFrame) -> DataFrame:
    """Sales per region, rounded half away from zero to whole units."""
    return orders.groupBy("region").agg(round_half_away(F.sum("sales")).alias("sales"))


SALES_BY_REGION_SQL = """
select region, cast(round(sum(sales)) as decimal(38,0)) as sales
from staged_orders group by region
"""


# ------------------------------------------------------------- entries
def run_profit_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per segment."""
    return profit_by_segment(staged_orders(spark, folder))


def run_margin_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Profit margin per segment."""
    return margin_by_segment(staged_orders(spark, folder))


def run_margin_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Profit margin per order."""
    return margin_by_order(staged_orders(spark, folder))


def run_sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per customer name."""
    return sales_by_customer(staged_orders(spark, folder))


def run_customer_sales_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded sales and profit per customer name."""
    return customer_sales_profit(staged_orders(spark, folder))


def run_customer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names ranked by rounded sales and by rounded profit."""
    return customer_ranking(staged_orders(spark, folder))


def run_monthly_sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per order month and segment."""
    return monthly_sales_by_segment(staged_orders(spark, folder))


def run_monthly_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per order month and product name."""
    return monthly_sales_by_product(staged_orders(spark, folder))


def run_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded sales per category."""
    return sales_by_category(staged_orders(spark, folder))


def run_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded sales per region."""
    return sales_by_region(staged_orders(spark, folder))

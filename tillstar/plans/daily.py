"""The whole daily run: load new Orders sheets, rebuild the star, publish the sales reports.

The ten reports are published as one table, so readers never see some of today's and some of
yesterday's.  All come from one scan of staging: lines are summed by the columns of every
report at once, and each report is then made from its own sums.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import reports
from tillstar.plans.audit_log import RunLog
from tillstar.plans.load_jobs import orders_load
from tillstar.plans.star import refresh_star
from tillstar.sources.tables import Warehouse

REPORTS_TABLE = "data_mart_layer.sales_reports"
MONTH = "order_date"  # in the sums: the first day of the order month

# Every report with the columns that it groups staging lines by.
REPORTS = [
    (reports.profit_by_segment, ["segment"]),
    (reports.margin_by_segment, ["segment"]),
    (reports.margin_by_order, ["order_id"]),
    (reports.sales_by_customer, ["customer_name"]),
    (reports.customer_sales_profit, ["customer_name"]),
    (reports.customer_ranking, ["customer_name"]),
    (reports.monthly_sales_by_segment, [MONTH, "segment"]),
    (reports.monthly_sales_by_product, [MONTH, "product_name"]),
    (reports.sales_by_category, ["category"]),
    (reports.sales_by_region, ["region"]),
]
VALUES = {
    "sales": "decimal(38,4)",
    "profit": "decimal(38,4)",
    "margin_pct": "decimal(38,2)",
    "sales_rank": "int",
    "profit_rank": "int",
}


def sums_for_reports(orders: DataFrame) -> DataFrame:
    """Sales and profit by the columns of each report; ``grouped_by`` names the columns."""
    groups = sorted({tuple(columns) for _, columns in REPORTS})
    columns = sorted({c for group in groups for c in group})
    lines = orders.select(*[F.trunc(c, "month").alias(c) if c == MONTH else c for c in columns], "sales", "profit")
    is_in = [F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]  # a null value is a group, too
    return lines.groupingSets([[F.col(c) for c in group] for group in groups], *columns).agg(
        F.concat_ws(",", *is_in).alias("grouped_by"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )


def all_reports(orders: DataFrame) -> DataFrame:
    """The rows of all ten reports: ``report``, ``month``, ``label`` and the report's values.

    ``label`` is the segment, order, customer, product, category or region; values and months
    that a report does not have are null.
    """
    sums = sums_for_reports(orders).checkpoint()
    parts = []
    for report, columns in REPORTS:
        rows = report(sums.where(F.col("grouped_by") == ",".join(sorted(columns))))
        (label,) = set(columns) - {MONTH}
        month = F.col("month") if "month" in rows.columns else F.lit(None).cast("string")
        values = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in VALUES.items()]
        parts.append(rows.select(F.lit(report.__name__).alias("report"), month.alias("month"), F.col(label).alias("label"), *values))
    return functools.reduce(DataFrame.unionByName, parts)


def after_load(staging: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the star and publish the reports, both from ``staging``; returns the reports.

    If the star can't be rebuilt, the former one stays, the run log has the error, and the
    reports are published all the same.
    """
    try:
        refresh_star(staging, warehouse, audit=RunLog(warehouse).recorder(1002, "sales_fact_load"))
    except Exception:
        logging.getLogger(__name__).exception("The star was not rebuilt; its former version stays")
    warehouse.replace(REPORTS_TABLE, all_reports(staging))
    return warehouse.read(REPORTS_TABLE)


def run_daily_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """All sales reports after the folder's Orders sheets were loaded and the star rebuilt."""
    warehouse, load = orders_load(spark, folder, "daily_run")
    return after_load(load.staging, warehouse)

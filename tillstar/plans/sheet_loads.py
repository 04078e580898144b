"""Loading any named sheet of a folder of workbooks into its declared table.

Every value goes into the column that its own file's header names, so columns may stand in
any order.  The table's key, types and limits come from its declaration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.plans import loads
from tillstar.sources.catalog import DeclaredColumn, declared_columns
from tillstar.sources.tables import Warehouse, stored
from tillstar.sources.workbook import read_sheet_by_headers, read_workbook_headers


def sheet_fields(columns: list[DeclaredColumn]) -> T.StructType:
    """The declared columns as sheets hold them: text, numbers and date-times."""
    kinds = {"varchar": T.StringType(), "text": T.StringType(), "date": T.TimestampNTZType()}
    return T.StructType([T.StructField(c.name, kinds.get(c.data_type, T.DoubleType())) for c in columns])


def load_workbook_sheets(
    spark: SparkSession, root: str, sheet: str, table: str, target_columns: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append the rows of ``sheet`` in every workbook under ``root`` to ``staging.<table>``.

    Only rows with a new key are added; a file with a bad header or value is rejected whole.
    A workbook without the sheet fails the load, which then adds nothing.  Returns the table.
    """
    columns = declared_columns(target_columns, "staging", table)
    found = stored(read_sheet_by_headers(spark, root, sheet_fields(columns), sheet), "sheet-rows")
    rows = found.drop("misfits")
    misfits = found.select("source_file", "sheet_row", F.explode("misfits").alias("column_name"), F.lit(loads.MISFIT).alias("rule"))
    if f"staging.{table}" == loads.ORDERS_TABLE:
        headers = read_workbook_headers(spark, root, sheet, export_time=True)
        return loads.load_orders(rows, headers, target_columns, warehouse, impute=False, misfits=misfits).staging
    return loads.load_keyed_sheet(rows, target_columns, "staging", table, warehouse, misfits.select("source_file").distinct())

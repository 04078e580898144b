"""Good rows of Orders files that the load rejected for a few bad cells.

The Orders load takes a file whole or not at all.  Afterwards the rows of rejected files are
looked at one by one: rows without a bad cell go to staging if their key is new, the others to
a table of bad rows with the rules that they break.  Files with a bad header stay out, because
their values may be in the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators import clean
from tillstar.operators.keyed_load import rows_to_insert
from tillstar.plans import loads
from tillstar.plans.load_jobs import orders_load
from tillstar.schemas import SHEET_ROW_SCHEMA, SOURCE_ORDER, STAGING_SCHEMA
from tillstar.sources.tables import Warehouse, read_input, stored

BAD_ROWS_TABLE = "etl.rejected_order_rows"
BAD_ROWS_SCHEMA = T.StructType([*SHEET_ROW_SCHEMA.fields, T.StructField("broken", T.ArrayType(T.StringType()))])


def salvage_rejected(
    rows: DataFrame, target_columns: DataFrame, warehouse: Warehouse, load: loads.OrdersLoad
) -> DataFrame:
    """Add the good rows of files that ``load`` rejected; returns staging afterwards.

    ``broken`` of a bad row lists its bad cells as ``column: rule``.  Rows of either kind that
    are stored already are not stored again, so the job can be repeated or restarted.
    """
    columns = loads.orders_columns(target_columns)
    keys = loads.key_of(columns, loads.ORDERS_TABLE)
    files = load.verdicts.where("header_ok AND NOT accepted").select("source_file")
    rejected = rows.join(files, "source_file", "left_semi").select(rows.columns)
    batch = stored(clean.impute_postal_code(loads.distinct_rows(rejected)), "rejected-rows")

    row = ["source_file", "sheet_row"]
    cells = warehouse.read_append(loads.QUARANTINE_TABLE, load.load_id).where("sheet_row IS NOT NULL")
    rule = F.concat_ws(": ", "column_name", "rule")
    broken = cells.groupBy(*row).agg(F.array_sort(F.collect_set(rule)).alias("broken"))  # a few rules for each column

    good = clean.conform(clean.cut_text(batch.join(broken, row, "left_anti").select(batch.columns), columns), loads.SOURCED_STAGING)
    new = rows_to_insert(good, warehouse.read_among(loads.ORDERS_TABLE, good), keys, SOURCE_ORDER)
    warehouse.append(loads.ORDERS_TABLE, new.select(*STAGING_SCHEMA.names), name=f"{load.load_id}-salvaged")

    warehouse.declare(BAD_ROWS_TABLE, BAD_ROWS_SCHEMA)
    known = warehouse.read_appended(BAD_ROWS_TABLE).select(*row)
    warehouse.append(BAD_ROWS_TABLE, batch.join(broken, row).join(known, row, "left_anti"))
    return warehouse.read_appended(loads.ORDERS_TABLE)


def run_salvage_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after an Orders load and the salvage of the files that it rejected."""
    warehouse, load = orders_load(spark, folder, "salvage")
    rows = read_input(spark, folder, "sheet_orders", SHEET_ROW_SCHEMA)
    return salvage_rejected(rows, read_input(spark, folder, "target_columns"), warehouse, load)

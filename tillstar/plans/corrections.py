"""Edited re-deliveries of known order lines, applied to staging in the order they came.

The Orders load never changes a stored line.  Here a line takes all its sheet fields from its
last delivery, and every version that was replaced is kept, with the file that replaced it.
A ledger says which file changed the sales of which month.  The corrected table, the replaced
versions, the ledger and the list of applied files are published together, so a stopped run
leaves no trace and applied files are never applied again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions import month_label
from tillstar.operators import clean, validate
from tillstar.operators.keyed_load import known_keys, split_by_keys
from tillstar.plans import loads
from tillstar.schemas import SHEET_FIELDS, SHEET_ROW_SCHEMA, SOURCE_ORDER, STAGING_COLUMNS
from tillstar.sources.tables import Warehouse, read_input, stored

CORRECTED_TABLE = "staging.corrected_orders"
REPLACED_TABLE = "staging.replaced_order_lines"
RESTATED_TABLE = "data_mart_layer.monthly_sales_restatements"
APPLIED_TABLE = "etl.corrected_order_files"
FIELDS = [c for c in SHEET_FIELDS if c != "row_id"]


def deliveries(rows: DataFrame, headers: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Sheet rows of acceptable files as the Orders load cleans them: ``row_id``, source and ``version``."""
    cols = loads.orders_columns(target_columns)
    batch = stored(clean.impute_postal_code(loads.distinct_rows(rows)), "orders-batch")
    accepted = validate.file_verdicts(batch, cols, headers).where("accepted").select("source_file").checkpoint()
    cleaned = clean.conform(clean.cut_text(batch, cols), loads.SOURCED_STAGING)
    lines = cleaned.join(F.broadcast(accepted), "source_file", "left_semi").where("row_id IS NOT NULL")
    return lines.select("row_id", *SOURCE_ORDER, F.struct(*FIELDS).alias("version"))


def monthly_restatements(steps: DataFrame) -> DataFrame:
    """By file and order month: how many lines and sales the month gained on balance.

    ``steps`` are deliveries with the ``version`` of their line ``before``.  A version leaves its
    own month and the next one enters its own, which may be another.  Each delivery is reduced
    to its month and amounts before the shuffle.
    """

    def entry(version: str, sign: int) -> Column:
        sales = F.coalesce(F.col(f"{version}.sales"), F.lit(0)).cast("decimal(20,4)") * sign
        month = month_label(F.col(f"{version}.order_date")).alias("month")
        return F.struct(month, F.lit(sign).cast("long").alias("lines"), sales.cast("decimal(28,4)").alias("sales"))

    entries = F.when(F.col("before").isNull(), F.array(entry("version", 1)))
    entries = entries.when(F.col("is_change"), F.array(entry("before", -1), entry("version", 1)))
    moved = steps.select("source_file", "exported_at", F.explode(entries).alias("e"))
    sums = moved.groupBy("source_file", F.col("e.month").alias("month"), "exported_at").agg(
        F.sum("e.lines").alias("lines_change"), F.sum("e.sales").cast("decimal(38,4)").alias("sales_change")
    )
    return sums.where("lines_change != 0 OR sales_change != 0")


def apply_corrections(rows: DataFrame, headers: DataFrame, target_columns: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply the files that were not applied before; returns the corrected table.

    ``corrections`` counts how often a line was changed.  The first version of a new line is no
    correction, nor is a delivery equal to the version before it; null equals null.
    """
    new = deliveries(rows, headers, target_columns)
    if warehouse.current_version(APPLIED_TABLE):
        new = new.join(F.broadcast(warehouse.read(APPLIED_TABLE)), "source_file", "left_anti")
    if warehouse.current_version(CORRECTED_TABLE):
        current = warehouse.read(CORRECTED_TABLE)
    else:
        current = warehouse.read_appended(loads.ORDERS_TABLE).withColumn("corrections", F.lit(0).cast("long"))

    # lines delivered once and not stored, and stored lines without a delivery, stay where they are
    known = known_keys(new, current, ["row_id"])
    repeated, single = split_by_keys(new, known, ["row_id"])
    touched, untouched = split_by_keys(current, known, ["row_id"])

    extra = ["persone", "returned", "corrections"]
    in_order = Window.partitionBy("row_id").orderBy(*SOURCE_ORDER)
    before = F.coalesce(F.lag("version").over(in_order), F.col("stored"))
    is_change = F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("version"))
    steps = (
        repeated.join(touched.select("row_id", F.struct(*FIELDS).alias("stored"), *extra), "row_id", "left")
        .withColumns({"before": before, "is_last": F.lead(F.lit(True)).over(in_order).isNull()})
        .withColumn("is_change", is_change)
        .withColumn("corrections", F.coalesce("corrections", F.lit(0)) + F.count_if("is_change").over(in_order))
        .drop("stored")
    )
    first = {"is_last": F.lit(True), "is_change": F.lit(False), "corrections": F.lit(0).cast("long")}
    steps = stored(steps.unionByName(single.withColumns(first), allowMissingColumns=True), "correction-steps")

    last = steps.where("is_last").select("row_id", "version.*", *extra)
    undelivered = untouched.unionByName(touched.join(steps.select("row_id"), "row_id", "left_anti"))
    corrected = undelivered.unionByName(last)
    replaced = steps.where("is_change").select("row_id", "before.*", F.col("source_file").alias("replaced_by"), "exported_at", "sheet_row")
    version, _ = warehouse.write_version(CORRECTED_TABLE, corrected.select(*STAGING_COLUMNS, "corrections"))
    warehouse.publish({
        CORRECTED_TABLE: version,
        REPLACED_TABLE: warehouse.write_addition(REPLACED_TABLE, replaced),
        RESTATED_TABLE: warehouse.write_addition(RESTATED_TABLE, monthly_restatements(steps)),
        APPLIED_TABLE: warehouse.write_addition(APPLIED_TABLE, steps.select("source_file").distinct()),
    })
    return warehouse.read(CORRECTED_TABLE)


def _corrected(spark: SparkSession, folder: str) -> Warehouse:
    headers, columns = (read_input(spark, folder, name) for name in ("sheet_headers", "target_columns"))
    rows = read_input(spark, folder, "sheet_orders", SHEET_ROW_SCHEMA)
    warehouse = Warehouse.fresh(spark, "order_corrections")
    loads.staging_warehouse(spark, warehouse, base=f"{folder.rstrip('/')}/staged_orders.parquet")
    apply_corrections(rows, headers, columns, warehouse)
    return warehouse


def run_order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with every edited re-delivery applied."""
    return _corrected(spark, folder).read(CORRECTED_TABLE)


def run_monthly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Which Orders file changed the sales of which month, through new lines or corrections."""
    return _corrected(spark, folder).read(RESTATED_TABLE)

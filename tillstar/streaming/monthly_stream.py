"""Running sales per order month and segment over newly arriving sheet lines.

A line is new when its ``row_id`` is neither staged nor seen in an earlier
batch, and it is the first row for that ``row_id`` in source order.  Each
micro-batch appends its new lines (row_id, month, segment, sales) to a
keyed table of seen lines; that table is the stream's state, kept next to
the stream checkpoint.  A replayed batch finds its lines already seen and
adds nothing, so every row_id counts once across restarts.  Late lines
update old months because the summary groups the seen lines by order month,
with no watermark dropping anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions import month_label
from tillstar.operators.keyed_load import rows_to_insert
from tillstar.plans.loads import conform_sheet_rows
from tillstar.schemas import SOURCE_ORDER
from tillstar.sources.tables import Warehouse
from tillstar.streaming.orders_stream import sheet_row_stream

SEEN_TABLE = "data_mart_layer.new_order_lines"
SEEN_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("segment", T.StringType()),
        T.StructField("sales", T.DecimalType(20, 4)),
    ]
)


def start_monthly_sales_stream(
    spark: SparkSession,
    landing: str,
    staged: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    warehouse.declare(SEEN_TABLE, SEEN_SCHEMA)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        seen = warehouse.read_appended(SEEN_TABLE).select("row_id")
        known = staged.select("row_id").unionByName(seen)
        new = rows_to_insert(conform_sheet_rows(batch), known, ["row_id"], SOURCE_ORDER)
        warehouse.append(SEEN_TABLE, new.select(*SEEN_SCHEMA.names))

    writer = (
        sheet_row_stream(spark, landing)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_sales(warehouse: Warehouse) -> DataFrame:
    """Current totals per (month, segment) over the lines seen so far."""
    lines = warehouse.read_appended(SEEN_TABLE).where(F.col("order_date").isNotNull())
    return lines.groupBy(month_label("order_date").alias("month"), "segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)").alias("sales"),
    )

"""Refunds booked continuously as Orders and Returns sheets arrive, whichever comes first.

Two tables hold the state: the orders returned so far and the lines refunded so far.  Either
stream first stores what its batch brings and then books the lines of the batch's orders that
are returned and not booked yet.  So the later of line and return does the booking, however far
apart they are, and nothing has to be kept in memory or given up after a while.  A batch that
was stopped half way is replayed and books what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators import clean
from tillstar.plans.loads import ORDERS_TABLE, orders_columns
from tillstar.sources.tables import Warehouse
from tillstar.streaming.orders_stream import start_orders_stream

RETURNED_TABLE = "data_mart_layer.returned_orders"
REFUNDED_TABLE = "data_mart_layer.refunded_lines"
TABLES = {
    RETURNED_TABLE: "order_id string, returned_at timestamp_ntz",
    REFUNDED_TABLE: "row_id long, order_id string, sales decimal(20,4)",
}
RETURNS_SHEET = "source_file string, exported_at timestamp_ntz, sheet_row long, returned string, order_id string"


def declare_refunds(warehouse: Warehouse) -> None:
    """Create the tables that hold returned orders and refunded lines, if absent."""
    for table, schema in TABLES.items():
        warehouse.declare(table, T.DataType.fromDDL(schema))


def note_returns(rows: DataFrame, warehouse: Warehouse) -> None:
    """Store which orders the Returns rows list as returned; a later listing adds nothing."""
    listed = rows.where((F.lower(F.trim("returned")) == "yes") & F.col("order_id").isNotNull())
    first = listed.groupBy("order_id").agg(F.min("exported_at").alias("returned_at"))
    known = warehouse.read_appended(RETURNED_TABLE).select("order_id", F.col("returned_at").alias("known_at"))
    is_known = (first["order_id"] == known["order_id"]) & (known["known_at"] <= first["returned_at"])
    warehouse.append(RETURNED_TABLE, first.join(known, is_known, "left_anti"))


def book_refunds(orders: DataFrame, warehouse: Warehouse) -> None:
    """Book the staging lines of those ``orders`` that are returned, except lines booked before."""
    returned = warehouse.read_appended(RETURNED_TABLE)
    due = orders.select("order_id").distinct().join(returned, "order_id", "left_semi")
    lines = warehouse.read_appended(ORDERS_TABLE).select("row_id", "order_id", "sales").join(due, "order_id", "left_semi")
    booked = warehouse.read_appended(REFUNDED_TABLE)
    warehouse.append(REFUNDED_TABLE, lines.join(booked, "row_id", "left_anti"))


def start_returns_stream(
    spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Take in Returns sheets from ``landing`` and refund the lines that are stored already."""
    declare_refunds(warehouse)

    def take(batch: DataFrame, batch_id: int) -> None:
        note_returns(batch, warehouse)
        book_refunds(batch, warehouse)

    stream = spark.readStream.schema(RETURNS_SHEET).parquet(landing)
    writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_order_lines_stream(
    spark: SparkSession,
    landing: str,
    headers: DataFrame,
    target_columns: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """The continuous Orders load, which also refunds new lines of orders returned before."""
    declare_refunds(warehouse)
    columns = orders_columns(target_columns)

    def book(batch: DataFrame) -> None:
        book_refunds(clean.cut_text(batch.select("order_id"), columns), warehouse)

    return start_orders_stream(
        spark, landing, headers, target_columns, warehouse, checkpoint, available_now, after_load=book
    )


def refunds(warehouse: Warehouse) -> DataFrame:
    """Per returned order with lines: their number, the refund and when it was first listed."""
    # the two streams may book a line at the same time, each before it sees the other's entry
    lines = warehouse.read_appended(REFUNDED_TABLE).distinct()
    sums = lines.groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("sales").cast("decimal(38,4)").alias("refund"))
    returned = warehouse.read_appended(RETURNED_TABLE).groupBy("order_id").agg(F.min("returned_at").alias("returned_at"))
    return sums.join(returned, "order_id").select("order_id", "lines", "refund", "returned_at")

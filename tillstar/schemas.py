"""Table shapes of the retail warehouse.

The staging table mirrors the Orders sheet: 21 sheet fields plus two
columns (``persone``, ``returned``) that no sheet fills.  Money and
quantities are ``decimal(20,4)`` so that every sum is exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Comment text that marks the key column of a staging table ("key" in Russian).
KEY_MARKER = "Ключ"

MONEY = T.DecimalType(20, 4)

# The 21 Orders-sheet fields, in sheet order, under their staging names.
SHEET_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "subcategory",
    "product_name", "sales", "quantity", "discount", "profit",
]

STAGING_COLUMNS = SHEET_FIELDS + ["persone", "returned"]

SHEET_TEXT_FIELDS = [
    "order_id", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "region", "product_id", "category",
    "subcategory", "product_name",
]
SHEET_DATE_FIELDS = ["order_date", "ship_date"]
SHEET_NUMBER_FIELDS = ["postal_code", "sales", "quantity", "discount", "profit"]

# Columns that identify the order of rows within a delivery of sheets.
SOURCE_ORDER = ["exported_at", "source_file", "sheet_row"]


def _staging_type(name: str) -> T.DataType:
    if name == "row_id":
        return T.LongType()
    if name in SHEET_DATE_FIELDS:
        return T.DateType()
    if name in SHEET_NUMBER_FIELDS:
        return MONEY
    return T.StringType()


STAGING_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            _staging_type(c),
            True,
            {"comment": KEY_MARKER} if c == "row_id" else {},
        )
        for c in STAGING_COLUMNS
    ]
)


def _sheet_type(name: str) -> T.DataType:
    if name == "row_id":
        return T.LongType()
    if name in SHEET_DATE_FIELDS:
        return T.TimestampNTZType()
    if name in SHEET_NUMBER_FIELDS:
        return T.DoubleType()
    return T.StringType()


# Raw Orders-sheet rows as decoded from workbooks.
SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("exported_at", T.TimestampNTZType(), False),
        T.StructField("sheet_row", T.LongType(), False),
    ]
    + [T.StructField(c, _sheet_type(c), True) for c in SHEET_FIELDS]
)

SHEET_HEADER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("exported_at", T.TimestampNTZType(), False),
        T.StructField("col_pos", T.IntegerType(), False),
        T.StructField("header", T.StringType(), False),
    ]
)

RUN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("job_id", T.LongType(), False),
        T.StructField("command", T.StringType(), False),
        T.StructField("run_date", T.DateType(), False),
        T.StructField("step", T.StringType(), False),
        T.StructField("step_no", T.IntegerType(), False),
        T.StructField("started_at", T.TimestampNTZType(), False),
        T.StructField("seconds", T.DoubleType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows_count", T.LongType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("logged_at", T.TimestampNTZType(), False),
    ]
)

"""Loading Orders, People and Returns sheets into staging (job 1001 and friends).

The Orders load:

1. find the staging key from the column comment marker (``check_pk``);
2. check each file's headers (normalised names must be declared columns and
   must not collide) and cells (NOT NULL, ``varchar(n)`` lengths, numeric
   ranges) after imputing the Burlington postal code; a file loads whole or
   not at all, and the verdicts and every violation are recorded
   (``extracting_data``);
3. clean accepted rows: cut length excess made only of spaces, keep the day
   of dates, round numbers half away from zero to 4 places;
4. append rows whose ``row_id`` is new, the first per key by
   (exported_at, source_file, sheet_row) winning (``insert_data``);
5. log per-step durations and the staging row count, or the error.

Everything is keyed on ``row_id`` and idempotent: running a load again, or
resuming one that stopped, inserts nothing twice.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions import month_label
from tillstar.operators import clean, validate
from tillstar.operators.keyed_load import (
    BROADCAST_BYTES,
    broadcast_bytes,
    first_per_key,
    known_keys,
    rows_to_insert,
    split_by_keys,
    stored_keys_among,
)
from tillstar.operators.keys import number_rows
from tillstar.plans.steps import JobSteps
from tillstar.schemas import SHEET_FIELDS, SOURCE_ORDER, STAGING_SCHEMA
from tillstar.sources.catalog import declared_columns, declared_schema, key_of
from tillstar.sources.tables import Warehouse, new_version, stored

ORDERS_TABLE = "staging.orders"
PEOPLE_TABLE = "staging.people"
RETURNS_TABLE = "staging.returns"
VERDICTS_TABLE = "etl.order_file_verdicts"
LOADED_FILES_TABLE = "etl.loaded_order_files"
QUARANTINE_TABLE = "etl.rejected_order_cells"
MISFIT = "misplaced_value"  # a value without a header, or of another kind than its column

_SOURCE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("sheet_row", T.LongType()),
    ]
)
SOURCED_STAGING = T.StructType(_SOURCE.fields + STAGING_SCHEMA.fields)

VERDICT_SCHEMA = (
    "source_file string, header_ok boolean, null_cells bigint, long_cells bigint, "
    "range_cells bigint, accepted boolean, load_id string"
)
LOADED_FILES_SCHEMA = "source_file string, load_id string"
QUARANTINE_SCHEMA = "source_file string, sheet_row bigint, column_name string, rule string, load_id string"


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per (source_file, sheet_row); repeated deliveries are copies.

    Most rows come once, so the repeated ones are found by their keys and only they are
    shuffled.  Their copies collapse map-side, so a row delivered a great many times never
    lands whole in one task.  ``rows`` are read three times; store them if that is costly.
    """
    keys = ["source_file", "sheet_row"]
    counts = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = counts.where("_copies > 1").drop("_copies").checkpoint()
    if broadcast_bytes(repeated) > BROADCAST_BYTES:
        return rows.dropDuplicates(keys)
    same = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    once, copies = (rows.join(F.broadcast(repeated), same, how) for how in ("left_anti", "left_semi"))
    return once.unionByName(copies.dropDuplicates(keys))


def orders_columns(target_columns: DataFrame):
    return declared_columns(target_columns, "staging", "orders")


def order_verdicts(
    rows: DataFrame, headers: DataFrame, target_columns: DataFrame, impute: bool = True
) -> DataFrame:
    """Per Orders file: header_ok, violation counts and whether it may load."""
    r = distinct_rows(rows)
    if impute:
        r = clean.impute_postal_code(r)
    return validate.file_verdicts(r, orders_columns(target_columns), headers)


def order_violations(
    rows: DataFrame, headers: DataFrame, target_columns: DataFrame, impute: bool = True
) -> DataFrame:
    """Every bad header and bad cell of the Orders sheets (the quarantine report)."""
    cols = orders_columns(target_columns)
    r = distinct_rows(rows)
    if impute:
        r = clean.impute_postal_code(r)
    return validate.header_violations(headers, cols).unionByName(validate.cell_violations(r, cols))


def conform_sheet_rows(rows: DataFrame) -> DataFrame:
    """Distinct sheet rows converted to staging types with no cleaning at all."""
    return clean.conform(distinct_rows(rows), SOURCED_STAGING)


@dataclass
class OrdersLoad:
    """Outcome of one Orders load."""

    load_id: str
    staging: DataFrame
    inserted: DataFrame
    verdicts: DataFrame


def staging_warehouse(
    spark: SparkSession, warehouse: Warehouse, base: str | None = None
) -> Warehouse:
    """Declare the staging and bookkeeping tables; ``base`` holds earlier staging rows."""
    warehouse.declare(ORDERS_TABLE, STAGING_SCHEMA, bases=[base] if base else None)
    warehouse.declare(VERDICTS_TABLE, T.DataType.fromDDL(VERDICT_SCHEMA))
    warehouse.declare(QUARANTINE_TABLE, T.DataType.fromDDL(QUARANTINE_SCHEMA))
    warehouse.declare(LOADED_FILES_TABLE, T.DataType.fromDDL(LOADED_FILES_SCHEMA))
    return warehouse


def load_orders(
    rows: DataFrame,
    headers: DataFrame,
    target_columns: DataFrame,
    warehouse: Warehouse,
    impute: bool = True,
    audit=None,
    files_per_commit: int | None = None,
    misfits: DataFrame | None = None,
) -> OrdersLoad:
    """Load Orders sheet rows into ``staging.orders`` of ``warehouse``.

    Files are committed whole, oldest first, ``files_per_commit`` at a time (all at once by
    default), and then recorded in the loaded-files ledger.  A restarted load goes on after
    the last commit: it skips files in the ledger and, through the key check, rows that a
    stopped run already committed.  The load's lines can be read again by its ``load_id``
    (``loaded_lines``).  ``misfits`` may hold violations found while reading the sheets, which
    reject their files like any other.  ``audit`` receives ``(steps, rows_count, error, failed_step)``.

    The batch's distinct rows are stored once in the shared folder; validation,
    the quarantine report and the append all read that copy instead of re-reading
    and re-cleaning the sheets.
    """
    load_id = new_version()
    job = JobSteps(audit)
    with job.reported():
        with job.step("check_pk"):
            cols = orders_columns(target_columns)
            keys = key_of(cols, "staging.orders")

        with job.step("extracting_data"):
            batch = distinct_rows(rows)
            if impute:
                batch = clean.impute_postal_code(batch)
            batch = stored(batch, "orders-batch")
            batch_headers = headers.join(batch.select("source_file").distinct(), "source_file", "left_semi")
            violations = validate.header_violations(batch_headers, cols).unionByName(
                validate.cell_violations(batch, cols)
            )
            if misfits is not None:
                violations = violations.unionByName(misfits)
            warehouse.append(QUARANTINE_TABLE, violations.withColumn("load_id", F.lit(load_id)), name=load_id)
            found = warehouse.read_append(QUARANTINE_TABLE, load_id)
            verdicts = verdicts_from_violations(batch, found).checkpoint()
            done = warehouse.read_appended(LOADED_FILES_TABLE).select("source_file")
            pending = verdicts.join(done, "source_file", "left_anti").checkpoint()
            warehouse.append(VERDICTS_TABLE, pending.withColumn("load_id", F.lit(load_id)))
            accepted, commits = _commits(pending.where("accepted").select("source_file"), batch, files_per_commit)
            cleaned = clean.conform(clean.cut_text(batch, cols), SOURCED_STAGING)

        with job.step("insert_data"):
            groups = []
            for commit in range(commits):
                files = accepted.where(F.col("commit") == commit).select("source_file")
                part = cleaned.join(F.broadcast(files), "source_file", "left_semi").select(*cleaned.columns)
                staged = warehouse.read_among(ORDERS_TABLE, part)
                groups.append(stored(rows_to_insert(part, staged, keys, SOURCE_ORDER), "new-orders"))
                warehouse.append(ORDERS_TABLE, groups[-1].select(*STAGING_SCHEMA.names), name=f"{load_id}-{commit}")
                warehouse.append(LOADED_FILES_TABLE, files.withColumn("load_id", F.lit(load_id)))
            inserted = functools.reduce(DataFrame.unionByName, groups)
            staging = warehouse.read_appended(ORDERS_TABLE)
            job.rows_count = staging.count()
    return OrdersLoad(load_id, staging, inserted, verdicts)


def _commits(accepted: DataFrame, batch: DataFrame, files_per_commit: int | None) -> tuple[DataFrame, int]:
    """Accepted files with the number of their ``commit``, oldest first, and how many there are."""
    if files_per_commit is None:
        return accepted.withColumn("commit", F.lit(0)), 1
    exported = batch.groupBy("source_file").agg(F.min("exported_at").alias("exported_at"))
    # one row per file
    nth = F.row_number().over(Window.orderBy("exported_at", "source_file")) - 1
    numbered = accepted.join(exported, "source_file").withColumn("commit", F.floor(nth / files_per_commit)).checkpoint()
    return numbered, (numbered.agg(F.max("commit")).first()[0] or 0) + 1


def loaded_lines(warehouse: Warehouse, load_id: str) -> DataFrame:
    """The staging lines that one load inserted, read from its own files only."""
    return warehouse.read_append(ORDERS_TABLE, load_id)


def verdicts_from_violations(batch: DataFrame, violations: DataFrame) -> DataFrame:
    """Per file of ``batch``: header_ok, violation counts by rule, and acceptance."""
    files = batch.select("source_file").distinct()
    counts = violations.groupBy("source_file").agg(
        F.count_if(F.col("rule").isin("unknown_header", "repeated_header")).alias("_headers"),
        F.count_if(F.col("rule") == "not_null").alias("null_cells"),
        F.count_if(F.col("rule") == "too_long").alias("long_cells"),
        F.count_if(F.col("rule") == "out_of_range").alias("range_cells"),
        F.count_if(F.col("rule") == MISFIT).alias("_misfits"),
    )
    zero = F.lit(0).cast("long")
    out = files.join(counts, "source_file", "left").select(
        "source_file",
        (F.coalesce("_headers", zero) == 0).alias("header_ok"),
        F.coalesce("null_cells", zero).alias("null_cells"),
        F.coalesce("long_cells", zero).alias("long_cells"),
        F.coalesce("range_cells", zero).alias("range_cells"),
        F.coalesce("_misfits", zero).alias("_misfits"),
    )
    accepted = out.withColumn(
        "accepted",
        F.col("header_ok")
        & (F.col("_misfits") == 0)
        & (F.col("null_cells") == 0)
        & (F.col("long_cells") == 0)
        & (F.col("range_cells") == 0),
    )
    return accepted.drop("_misfits")


def insert_sheet_rows(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append converted sheet rows with new keys, no cleaning or validation."""
    batch = conform_sheet_rows(rows)
    staged = warehouse.read_appended(ORDERS_TABLE)
    new = stored(rows_to_insert(batch, staged, ["row_id"], SOURCE_ORDER), "new-orders")
    warehouse.append(ORDERS_TABLE, new.select(*STAGING_SCHEMA.names))
    return new


def load_counts(rows: DataFrame, result: OrdersLoad) -> DataFrame:
    """Per file: rows read (repeats included), acceptance, rows inserted and skipped."""
    read = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.min("exported_at").alias("exported_at"),
        F.countDistinct("sheet_row").alias("_distinct"),
    )
    ins = result.inserted.groupBy("source_file").agg(F.count(F.lit(1)).alias("_ins"))
    zero = F.lit(0).cast("long")
    out = read.join(result.verdicts.select("source_file", "accepted"), "source_file", "left").join(
        ins, "source_file", "left"
    )
    inserted = F.coalesce("_ins", zero)
    accepted = F.coalesce("accepted", F.lit(False))
    return out.select(
        "source_file",
        "exported_at",
        "rows_read",
        accepted.alias("accepted"),
        F.when(accepted, inserted).otherwise(zero).alias("rows_inserted"),
        F.when(accepted, F.col("_distinct") - inserted).otherwise(zero).alias("rows_skipped"),
    )


# ------------------------------------------------------ people, returns
def load_keyed_sheet(
    rows: DataFrame,
    target_columns: DataFrame,
    schema: str,
    table: str,
    warehouse: Warehouse,
    misfits: DataFrame | None = None,
) -> DataFrame:
    """Load a People or Returns sheet by the table's declared key.

    Files with a null in a NOT NULL column or text over its length (excess
    that is only spaces is cut instead) are rejected whole, as are those in ``misfits``.
    """
    cols = declared_columns(target_columns, schema, table)
    keys = key_of(cols, f"{schema}.{table}")
    target = f"{schema}.{table}"
    warehouse.declare(target, declared_schema(cols))
    r = distinct_rows(rows)
    files = validate.file_verdicts(r, cols).where("accepted").select("source_file")
    if misfits is not None:
        files = files.join(misfits, "source_file", "left_anti")
    accepted = r.join(F.broadcast(files.checkpoint()), "source_file", "left_semi").select(rows.columns)
    typed = clean.conform(
        clean.cut_text(accepted, cols),
        T.StructType(_SOURCE.fields + [T.StructField(c.name, T.DataType.fromDDL(c.spark_type)) for c in cols]),
    )
    new = rows_to_insert(typed, warehouse.read_appended(target), keys, SOURCE_ORDER)
    warehouse.append(target, new.select(*[c.name for c in cols]))
    return warehouse.read_appended(target)


def load_people(people_rows: DataFrame, target_columns: DataFrame, warehouse: Warehouse) -> DataFrame:
    return load_keyed_sheet(people_rows, target_columns, "staging", "people", warehouse)


def load_returns(returns_rows: DataFrame, target_columns: DataFrame, warehouse: Warehouse) -> DataFrame:
    return load_keyed_sheet(returns_rows, target_columns, "staging", "returns", warehouse)


def enrich_person_returned(orders: DataFrame, people: DataFrame, returns: DataFrame) -> DataFrame:
    """Fill ``persone`` (the region's managers, sorted, ', '-joined) and ``returned``."""
    managers = people.groupBy("region").agg(
        F.array_join(F.array_sort(F.collect_set("person")), ", ").alias("persone")
    )
    flags = returns.select("order_id", "returned")
    lines = orders.select("row_id", "region", "order_id")
    return (
        lines.join(managers, "region", "left")
        .join(flags, "order_id", "left")
        .select("row_id", "persone", "returned")
    )


def sales_by_manager(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Sales of each loaded person's region (0 when the region has no lines)."""
    region_sales = orders.groupBy("region").agg(F.sum("sales").alias("_s"))
    return people.join(region_sales, "region", "left").select(
        "person",
        "region",
        F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(38,4)").alias("sales"),
    )


# ------------------------------------------------------- reload checks
def new_sheet_rows(rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Converted sheet rows that an insert-if-absent load of all rows would add."""
    return rows_to_insert(conform_sheet_rows(rows), staged, ["row_id"], SOURCE_ORDER)


def conflicting_reloads(rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Sheet rows repeating a known row_id with different values, and which fields differ.

    A repeat is compared with the staged row of its row_id, else with the
    first sheet row for it by source order.  Rows whose row_id comes only once are left out
    first, so neither they nor the staged rows that no sheet repeats are shuffled.
    """
    sheet = conform_sheet_rows(rows).where(F.col("row_id").isNotNull())
    known = known_keys(sheet, staged, ["row_id"])
    # read three times below, so materialised once
    sheet = stored(split_by_keys(sheet, known, ["row_id"])[0], "sheet-rows")
    staged = split_by_keys(staged, known, ["row_id"])[0]
    fields = [c for c in SHEET_FIELDS if c != "row_id"]
    present = stored_keys_among(staged, sheet, ["row_id"])
    staged_ref = staged.join(present, "row_id", "left_semi").select(
        "row_id",
        *[F.col(c).alias(f"_r_{c}") for c in fields],
        F.lit(None).cast("string").alias("_r_file"),
        F.lit(None).cast("long").alias("_r_row"),
    )
    first = first_per_key(sheet.join(present, "row_id", "left_anti"), ["row_id"], SOURCE_ORDER)
    sheet_ref = first.select(
        "row_id",
        *[F.col(c).alias(f"_r_{c}") for c in fields],
        F.col("source_file").alias("_r_file"),
        F.col("sheet_row").alias("_r_row"),
    )
    ref = staged_ref.unionByName(sheet_ref)
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_r_{c}")), F.lit(c)) for c in fields])
    )
    is_ref = F.col("source_file").eqNullSafe(F.col("_r_file")) & F.col("sheet_row").eqNullSafe(
        F.col("_r_row")
    )
    return (
        sheet.join(ref, "row_id")
        .where(~is_ref)
        .select("source_file", "sheet_row", "row_id", F.array_sort(diffs).alias("changed"))
        .where(F.size("changed") > 0)
    )


def late_order_lines(rows: DataFrame, staged: DataFrame, days: int = 30) -> DataFrame:
    """Order months touched by new lines dated more than ``days`` before their file."""
    new = new_sheet_rows(rows, staged)
    late = new.where(
        F.col("order_date").isNotNull()
        & (F.datediff(F.to_date("exported_at"), F.col("order_date")) > days)
    )
    return late.groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)").alias("sales"),
    )


# -------------------------------------------------- incremental merges
SUMMARY_TABLE = "data_mart_layer.monthly_sales"


def monthly_summary(lines: DataFrame) -> DataFrame:
    return lines.groupBy(month_label("order_date").alias("month"), "segment").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(38,4)").alias("sales")
    )


def write_monthly_summary(summary: DataFrame, path: str) -> None:
    """Write summary rows, replacing only the files of the (month, segment) groups present.

    Folders are named by a digest of the segment, because Spark would store an empty text and
    null in the same one.
    """
    (
        summary.withColumns({"of_month": F.col("month"), "of_segment": F.coalesce(F.sha2("segment", 256), F.lit("none"))})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("of_month", "of_segment")
        .parquet(path)
    )


def read_monthly_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("month", "segment", "lines", "sales")


def in_months_of(lines: DataFrame) -> Column | None:
    """Whether ``order_date`` is in a month of ``lines``, as date ranges that a scan can skip files by.

    None if there are no lines.  Neighbouring months make one range.
    """
    months = [r[0] for r in lines.select(F.trunc("order_date", "month")).distinct().collect()]
    ranges: list[list[dt.date]] = []
    for first in sorted(m for m in months if m is not None):
        following = (first + dt.timedelta(days=31)).replace(day=1)
        if ranges and ranges[-1][1] == first:
            ranges[-1][1] = following
        else:
            ranges.append([first, following])
    day = F.col("order_date")
    parts = [(day >= F.lit(first)) & (day < F.lit(end)) for first, end in ranges]
    parts += [day.isNull()] if None in months else []
    return functools.reduce(lambda a, b: a | b, parts) if parts else None


def merge_monthly_summary(path: str, inserted: DataFrame, staging: DataFrame) -> None:
    """Bring the summary up to date after a load, rewriting only the groups it touched.

    Touched groups are computed anew from the touched months of ``staging``, which holds the
    load's lines already, so merging any load again changes nothing.
    """
    in_months = in_months_of(inserted)
    if in_months is None:
        return
    keys = [month_label("order_date").alias("_month"), F.col("segment").alias("_segment")]
    touched = inserted.select(*keys).distinct()
    lines = staging.where(in_months).select("order_date", "segment", "sales", keys[0])
    same = lines["_month"].eqNullSafe(touched["_month"]) & lines["segment"].eqNullSafe(touched["_segment"])
    write_monthly_summary(monthly_summary(lines.join(touched, same, "left_semi")), path)


def merge_customer_dim(stored: DataFrame, inserted: DataFrame) -> DataFrame:
    """Members of ``stored`` unchanged plus new (customer_id, customer_name) pairs.

    New members are keyed after the largest stored key, gap-free.
    """
    pairs = inserted.select("customer_id", "customer_name").distinct()
    new = pairs.join(stored, ["customer_id", "customer_name"], "left_anti")
    top = stored.agg(F.max("cust_id").alias("m")).first()["m"] or 100
    keyed = number_rows(new, "cust_id", start=top + 1, order_by=["customer_id", "customer_name"])
    return stored.unionByName(
        keyed.select(F.col("cust_id").cast("int"), "customer_id", "customer_name")
    )

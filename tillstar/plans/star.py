"""The star schema: five dimensions and the sales fact, rebuilt from staging.

Rebuild order (job 1002):

1. build each dimension as ``distinct`` members numbered gap-free from 101
   (ordered by their columns, so keys are reproducible for equal input);
2. write every dimension as a new, unpublished version;
3. build the fact against the *written* dimensions, so its keys are exactly
   the stored ones, and write it; a measure too large for the fact's
   narrowed types fails this write with a message naming the order;
4. publish all six versions in one mark, then append the audit events.

Until step 4 readers keep seeing the previous star; a failure anywhere
earlier leaves it untouched.

A later load can be added to the stored star (``add_load``): new members and new
fact rows are published together, and nothing that is stored changes.

Fact lines are numbered by their place in the staging files, before the joins, so
Spark is free to join by broadcast or by shuffle, whatever the dimensions' size.
"""

from __future__ import annotations

import datetime as _dt
import functools
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import date_key, month_label, week_day_name
from tillstar.operators.keys import distinct_members, from_files, number_file_rows, number_rows
from tillstar.plans.reports import staged_orders
from tillstar.plans.steps import JobSteps
from tillstar.sources.tables import Warehouse

# Measures of the fact must stay below these magnitudes (numeric(9,4) and numeric(21,16)).
SALES_LIMIT = 100000
PROFIT_LIMIT = 100000

CALENDAR_START = "2000-01-01"
CALENDAR_END = "2030-01-01"

STAR_TABLES = {
    "customer_dim": "core_layer.customer_dim",
    "shipping_dim": "core_layer.shipping_dim",
    "calendar_dim": "core_layer.calendar_dim",
    "geo_dim": "core_layer.geo_dim",
    "product_dim": "core_layer.product_dim",
    "sales_fact": "data_mart_layer.sales_fact",
}


# ------------------------------------------------------------ dimensions
def customer_dim(orders: DataFrame) -> DataFrame:
    """One member per distinct (customer_id, customer_name), keyed ``cust_id``."""
    members = distinct_members(orders, ["customer_id", "customer_name"])
    keyed = number_rows(members, "cust_id", order_by=["customer_id", "customer_name"])
    return keyed.select(F.col("cust_id").cast("int"), "customer_id", "customer_name")


def shipping_dim(orders: DataFrame) -> DataFrame:
    """One member per distinct ship mode, as ``shipping_mode``, keyed ``ship_id``."""
    members = distinct_members(orders, ["ship_mode"])
    keyed = number_rows(members, "ship_id", order_by=["ship_mode"])
    return keyed.select(F.col("ship_id").cast("int"), F.col("ship_mode").alias("shipping_mode"))


def geo_dim(orders: DataFrame) -> DataFrame:
    """One member per distinct place; the postal code is kept as text ('5401.0000')."""
    cols = ["country", "city", "state", "postal_code"]
    members = distinct_members(orders, cols)
    keyed = number_rows(members, "geo_id", order_by=cols)
    return keyed.select(
        F.col("geo_id").cast("int"),
        "country",
        "city",
        "state",
        F.col("postal_code").cast("string").alias("postal_code"),
    )


def product_dim(orders: DataFrame) -> DataFrame:
    """One member per distinct product id, name, category, subcategory and segment."""
    cols = ["product_id", "product_name", "category", "subcategory", "segment"]
    members = distinct_members(orders, cols)
    keyed = number_rows(members, "prod_id", order_by=cols)
    return keyed.select(
        F.col("prod_id").cast("int"),
        "product_id",
        "product_name",
        "category",
        F.col("subcategory").alias("sub_category"),
        "segment",
    )


def calendar_dim(
    spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``leap`` keeps the historical rule as text: the day of (date + 2 months
    - 1 day) is the 29th.  It flags leap years only on some days, so the
    true answer is added as ``is_leap_year``.  ``week`` is the ISO week.
    """
    first = _dt.date.fromisoformat(start)
    days = (_dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("date"))
    shifted = F.date_sub(F.add_months(F.col("date"), 2), 1)
    year = F.year("date")
    return base.select(
        date_key("date").alias("dateid"),
        year.alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week"),
        "date",
        week_day_name("date").alias("week_day"),
        F.when(F.dayofmonth(shifted) == 29, "true").otherwise("false").alias("leap"),
        ((year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))).alias("is_leap_year"),
    )


# ------------------------------------------------------------------ fact
def within_limit(c: Column, name: str, limit: int) -> Column:
    """``c`` unchanged, or a clear job failure when its magnitude reaches ``limit``.

    Checked while the fact is written, so no separate pass over staging is
    needed; a failed write leaves the previous star published.
    """
    return F.when(
        F.abs(F.round(c, 4)) >= F.lit(limit),
        F.raise_error(
            F.concat(
                F.lit(f"sales_fact: numeric field overflow: {name} "),
                c.cast("string"),
                F.lit(f" reaches the limit {limit} on order "),
                F.coalesce(F.col("order_id"), F.lit("?")),
            )
        ),
    ).otherwise(c)


def lookup_customer(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach ``cust_id`` by exact (customer_id, customer_name)."""
    return orders.join(dim, ["customer_id", "customer_name"], "inner")


def lookup_shipping(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach ``ship_id`` by ship_mode = shipping_mode."""
    return orders.join(dim.withColumnRenamed("shipping_mode", "ship_mode"), ["ship_mode"], "inner")


def lookup_product(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach ``prod_id`` matching all five product-dimension columns."""
    columns = ["product_id", "product_name", "category", "subcategory", "segment"]
    return orders.join(dim.withColumnRenamed("sub_category", "subcategory"), columns, "inner")


def lookup_geo(orders: DataFrame, dim: DataFrame, null_safe: bool = True) -> DataFrame:
    """Attach ``geo_id``: exact country, city, state; postal codes compared as numbers.

    With ``null_safe`` (default) a line without a postal code matches the
    member without one; ``null_safe=False`` drops such lines like a plain
    equality join.
    """
    g = dim.select(
        "geo_id",
        F.col("country").alias("_g_country"),
        F.col("city").alias("_g_city"),
        F.col("state").alias("_g_state"),
        F.col("postal_code").cast("decimal(20,4)").alias("_g_code"),
    )
    code = F.col("postal_code").cast("decimal(20,4)")
    code_match = code.eqNullSafe(F.col("_g_code")) if null_safe else code == F.col("_g_code")
    cond = (
        (F.col("country") == F.col("_g_country"))
        & (F.col("city") == F.col("_g_city"))
        & (F.col("state") == F.col("_g_state"))
        & code_match
    )
    return orders.join(g, cond, "inner").drop("_g_country", "_g_city", "_g_state", "_g_code")


def sales_fact(
    orders: DataFrame,
    customers: DataFrame,
    shipping: DataFrame,
    geography: DataFrame,
    products: DataFrame,
    null_safe: bool = True,
    start: int = 101,
) -> DataFrame:
    """One row per staging line with surrogate keys, date keys and narrowed measures.

    ``sales_id`` counts gap-free from ``start``.  Lines read from files get it at the scan:
    each meets exactly one member of every dimension, so none is lost later.  Other lines,
    and a strict match that may drop some, are numbered after the joins.
    """
    at_scan = null_safe and from_files(orders)
    lines = (number_file_rows(orders, "sales_id", start) if at_scan else orders).select(
        "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
        "segment", "country", "city", "state", "postal_code", "product_id", "category",
        "subcategory", "product_name", "sales", "quantity", "discount", "profit", *["sales_id"] * at_scan,
    )
    joined = lookup_shipping(lines, shipping)
    joined = lookup_geo(joined, geography, null_safe=null_safe)
    joined = lookup_product(joined, products)
    joined = lookup_customer(joined, customers)
    fact = joined.select(
        *["sales_id"] * at_scan,
        "cust_id",
        date_key("order_date").alias("order_date_id"),
        date_key("ship_date").alias("ship_date_id"),
        "prod_id",
        "ship_id",
        "geo_id",
        "order_id",
        within_limit(F.col("sales"), "sales", SALES_LIMIT).cast("decimal(9,4)").alias("sales"),
        within_limit(F.col("profit"), "profit", PROFIT_LIMIT).cast("decimal(21,16)").alias("profit"),
        F.round("quantity", 0).cast("int").alias("quantity"),
        F.round("discount", 2).cast("decimal(4,2)").alias("discount"),
    )
    keyed = fact if at_scan else number_rows(fact, "sales_id", start)
    return keyed.select(F.col("sales_id").cast("int"), *[c for c in fact.columns if c != "sales_id"])


# -------------------------------------------------------------- rebuild
def refresh_star(
    orders: DataFrame,
    warehouse: Warehouse,
    null_safe: bool = True,
    audit=None,
    parallel: int = 5,
) -> DataFrame:
    """Rebuild all six star tables from one staging snapshot and publish them together.

    The five dimensions are independent and are built as concurrent Spark
    jobs (``parallel`` at a time).  Returns ``(table_name, rows)`` for every
    written table.  ``audit`` is an optional callable receiving
    ``(steps, fact_rows, error, failed_step)`` for the run log.
    """
    spark = orders.sparkSession
    job = JobSteps(audit)
    with job.reported():
        builders = {
            "customer_dim": lambda: customer_dim(orders),
            "shipping_dim": lambda: shipping_dim(orders),
            "calendar_dim": lambda: calendar_dim(spark),
            "geo_dim": lambda: geo_dim(orders),
            "product_dim": lambda: product_dim(orders),
        }

        def build(name: str):
            started = time.time()
            version, count = warehouse.write_version(STAR_TABLES[name], builders[name]())
            return version, count, time.time() - started

        versions: dict[str, str] = {}
        written: dict[str, DataFrame] = {}
        rows: dict[str, int] = {}
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            building = {name: pool.submit(build, name) for name in builders}
            for name, built in building.items():
                table = STAR_TABLES[name]
                job.current = f"create_{name}"
                versions[table], rows[name], seconds = built.result()
                job.done.append((f"create_{name}", seconds))
                written[name] = spark.read.parquet(warehouse.version_path(table, versions[table]))

        with job.step("create_sales_fact"):
            fact = sales_fact(
                orders,
                written["customer_dim"],
                written["shipping_dim"],
                written["geo_dim"],
                written["product_dim"],
                null_safe=null_safe,
            )
            table = STAR_TABLES["sales_fact"]
            versions[table], rows["sales_fact"] = warehouse.write_version(table, fact)
            warehouse.publish(versions)
        job.rows_count = rows["sales_fact"]
    return spark.createDataFrame(
        [(name, rows[name]) for name in STAR_TABLES], "table_name string, rows bigint"
    )


# ------------------------------------------------------------- additions
# Per dimension: its key, its columns, and the staging columns they come from.
MEMBERS = {
    "customer_dim": ("cust_id", ["customer_id", "customer_name"], ["customer_id", "customer_name"]),
    "shipping_dim": ("ship_id", ["shipping_mode"], ["ship_mode"]),
    "geo_dim": ("geo_id", ["country", "city", "state", "postal_code"], ["country", "city", "state", "postal_code"]),
    "product_dim": (
        "prod_id",
        ["product_id", "product_name", "category", "sub_category", "segment"],
        ["product_id", "product_name", "category", "subcategory", "segment"],
    ),
}
LOADS_TABLE = "data_mart_layer.star_loads"


def new_members(lines: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """Members of dimension ``name`` that ``lines`` have and ``stored`` lacks, keyed after the last.

    Text is compared exactly, and null equals null.
    """
    key, columns, sources = MEMBERS[name]
    types = stored.schema
    found = distinct_members(lines.select(*[F.col(s).cast(types[c].dataType).alias(c) for s, c in zip(sources, columns)]), columns)
    same = functools.reduce(lambda a, b: a & b, [found[c].eqNullSafe(stored[c]) for c in columns])
    last = stored.agg(F.max(key)).first()[0] or 100
    numbered = number_rows(found.join(stored, same, "left_anti"), key, last + 1, order_by=columns)
    return numbered.select(F.col(key).cast("int").alias(key), *columns)


def add_load(lines: DataFrame, load_id: str, warehouse: Warehouse, audit=None) -> int:
    """Add the ``lines`` that one load brought to the stored star; returns the fact's row count.

    New members, new fact rows and the note that this load is in are published by one mark:
    readers see the star before or after, and a load that is in already adds nothing.  Stored
    rows and keys never change.  ``audit`` as for ``refresh_star``.
    """
    job = JobSteps(audit)
    with job.reported():
        with job.step("check_load"):
            fact_table = STAR_TABLES["sales_fact"]
            stored = warehouse.read(fact_table)
            known = warehouse.current_version(LOADS_TABLE)
            is_in = bool(known and warehouse.read_version(LOADS_TABLE, known).where(F.col("load_id") == load_id).count())
            job.rows_count = stored.count()
        if is_in:
            return job.rows_count
        versions, dims = {}, {}
        for name in MEMBERS:
            with job.step(f"add_{name}"):
                table = STAR_TABLES[name]
                versions[table] = warehouse.write_addition(table, new_members(lines, warehouse.read(table), name))
                dims[name] = warehouse.read_version(table, versions[table])
        with job.step("add_sales_fact"):
            order = [dims[name] for name in ("customer_dim", "shipping_dim", "geo_dim", "product_dim")]
            last = stored.agg(F.max("sales_id")).first()[0] or 100
            versions[fact_table] = warehouse.write_addition(fact_table, sales_fact(lines, *order, start=last + 1))
            note = lines.sparkSession.createDataFrame([(load_id,)], "load_id string")
            versions[LOADS_TABLE] = warehouse.write_addition(LOADS_TABLE, note)
            job.rows_count = warehouse.read_version(fact_table, versions[fact_table]).count()
            warehouse.publish(versions)
    return job.rows_count


def described_fact(warehouse: Warehouse) -> DataFrame:
    """The stored fact with the columns of its members in place of their keys."""
    fact = warehouse.read(STAR_TABLES["sales_fact"])
    for name, (key, _, _) in MEMBERS.items():
        fact = fact.join(warehouse.read(STAR_TABLES[name]), key)
    return fact.select(
        "sales_id", "order_date_id", "ship_date_id", "order_id", "customer_id", "customer_name", "product_id",
        "product_name", "category", "sub_category", "segment", "shipping_mode", "country", "city", "state",
        "postal_code", "sales", "profit", "quantity", "discount",
    )


# ------------------------------------------------------- star reports
def star_sales_by_quarter_category(
    fact: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Sales and line counts per calendar year, quarter and product category."""
    cal = F.broadcast(calendar.select("dateid", "year", "quarter"))
    joined = fact.join(cal, fact.order_date_id == cal.dateid).join(
        products.select("prod_id", "category"), "prod_id"
    )
    return joined.groupBy("year", "quarter", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(38,4)").alias("sales")
    )


def sales_by_week_day(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales and line counts per weekday of the order date ('mon' .. 'sun')."""
    cal = F.broadcast(calendar.select("dateid", "week_day"))
    joined = fact.join(cal, fact.order_date_id == cal.dateid)
    return joined.groupBy("week_day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(38,4)").alias("sales")
    )


def star_reconciliation(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Per order month: line counts and sales and profit totals from staging and fact."""
    staging = orders.groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("staging_lines"),
        F.sum("sales").cast("decimal(38,4)").alias("staging_sales"),
        F.sum("profit").cast("decimal(38,4)").alias("staging_profit"),
    )
    fact_month = F.concat_ws(
        "-",
        (F.col("order_date_id") / 10000).cast("int").cast("string"),
        F.lpad(((F.col("order_date_id") / 100).cast("int") % 100).cast("string"), 2, "0"),
    )
    facts = fact.groupBy(fact_month.alias("month")).agg(
        F.count(F.lit(1)).alias("fact_lines"),
        F.sum("sales").cast("decimal(38,4)").alias("fact_sales"),
        F.sum("profit").cast("decimal(38,4)").alias("fact_profit"),
    )
    return staging.join(facts, "month", "left").select(
        "month",
        "staging_lines",
        F.coalesce("fact_lines", F.lit(0)).cast("long").alias("fact_lines"),
        "staging_sales",
        F.coalesce("fact_sales", F.lit(0).cast("decimal(38,4)")).alias("fact_sales"),
        "staging_profit",
        F.coalesce("fact_profit", F.lit(0).cast("decimal(38,4)")).alias("fact_profit"),
    )


# ------------------------------------------------------------- entries
def _fresh_star(spark: SparkSession, folder: str, label: str) -> tuple[DataFrame, Warehouse]:
    orders = staged_orders(spark, folder)
    warehouse = Warehouse.fresh(spark, label)
    refresh_star(orders, warehouse)
    return orders, warehouse


def _dim_only(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    warehouse = Warehouse.fresh(spark, name)
    warehouse.replace(STAR_TABLES[name], build(staged_orders(spark, folder)))
    return warehouse.read(STAR_TABLES[name])


def run_customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension built from the folder's staging lines and published."""
    return _dim_only(spark, folder, "customer_dim", customer_dim)


def run_shipping_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping dimension built from the folder's staging lines and published."""
    return _dim_only(spark, folder, "shipping_dim", shipping_dim)


def run_geo_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Geography dimension built from the folder's staging lines and published."""
    return _dim_only(spark, folder, "geo_dim", geo_dim)


def run_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension built from the folder's staging lines and published."""
    return _dim_only(spark, folder, "product_dim", product_dim)


def run_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact of a full star rebuild from the folder's staging lines."""
    _, warehouse = _fresh_star(spark, folder, "sales_fact")
    return warehouse.read(STAR_TABLES["sales_fact"])


def run_refresh_star(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star from the folder's staging lines (job 1002); rows per written table."""
    from tillstar.plans.audit_log import RunLog

    orders = staged_orders(spark, folder)
    warehouse = Warehouse.fresh(spark, "refresh_star")
    log = RunLog(warehouse)
    counts = refresh_star(orders, warehouse, audit=log.recorder(1002, "sales_fact_load"))
    return counts


def _dim_lookup(spark: SparkSession, folder: str, name: str, build, attach, cols) -> DataFrame:
    orders = staged_orders(spark, folder)
    warehouse = Warehouse.fresh(spark, name)
    warehouse.replace(STAR_TABLES[name], build(orders))
    dim = warehouse.read(STAR_TABLES[name])
    return attach(orders, dim).select(*cols)


def run_lookup_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer key of every staging line, from a freshly built customer dimension."""
    return _dim_lookup(
        spark, folder, "customer_dim", customer_dim, lookup_customer, ["row_id", "cust_id"]
    )


def run_lookup_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Ship-mode key of every staging line, from a freshly built shipping dimension."""
    return _dim_lookup(
        spark, folder, "shipping_dim", shipping_dim, lookup_shipping,
        ["row_id", "ship_mode", "ship_id"],
    )


def run_lookup_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Geography key of every staging line, postal codes compared as numbers."""
    return _dim_lookup(spark, folder, "geo_dim", geo_dim, lookup_geo, ["row_id", "geo_id"])


def run_lookup_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product key of every staging line, matched on all five product columns."""
    return _dim_lookup(
        spark, folder, "product_dim", product_dim, lookup_product, ["row_id", "prod_id"]
    )


def run_calendar_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar, widened to hold every order and ship date of the folder's staging lines."""
    dates = F.least(F.min("order_date"), F.min("ship_date")), F.greatest(F.max("order_date"), F.max("ship_date"))
    first, last = staged_orders(spark, folder).agg(*dates).first()
    start = min(CALENDAR_START, str(first or CALENDAR_START))
    end = max(CALENDAR_END, str(last or CALENDAR_END))
    table, warehouse = STAR_TABLES["calendar_dim"], Warehouse.fresh(spark, "calendar_dim")
    warehouse.replace(table, calendar_dim(spark, start, end).drop("is_leap_year"))
    return warehouse.read(table)


MONTHLY_FACT_TABLE = "data_mart_layer.sales_fact_by_month"
MONTHLY_FACT_SCHEMA = (
    "sales_id int, cust_id int, order_date_id int, ship_date_id int, prod_id int, ship_id int, geo_id int, order_id string, "
    "sales decimal(9,4), profit decimal(21,16), quantity int, discount decimal(4,2), month string"
)
ROWS_PER_FILE = 5_000_000


def write_monthly_fact(warehouse: Warehouse) -> None:
    """Replace the copy of the stored fact that has a folder for each order month.

    The former copy stays until the new one is complete.  A large month is written by several tasks.
    """
    fact = warehouse.read(STAR_TABLES["sales_fact"])
    month = F.format_string("%04d-%02d", F.expr("order_date_id div 10000"), F.expr("order_date_id div 100 % 100"))
    placed = fact.withColumn("month", month).repartition("month", F.floor(F.col("sales_id") / ROWS_PER_FILE))
    version, _ = warehouse.write_version(MONTHLY_FACT_TABLE, placed, partition_by="month")
    warehouse.publish({MONTHLY_FACT_TABLE: version})


def read_monthly_fact(warehouse: Warehouse) -> DataFrame:
    """The fact by month; a filter on ``month`` reads only the folders of those months."""
    version = warehouse.current_version(MONTHLY_FACT_TABLE)
    path = warehouse.version_path(MONTHLY_FACT_TABLE, version)
    fact = warehouse.spark.read.schema(MONTHLY_FACT_SCHEMA).parquet(path)
    return fact.select("month", *[c for c in fact.columns if c != "month"])


def run_monthly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact of a full star rebuild, stored by order month."""
    _, warehouse = _fresh_star(spark, folder, "monthly_fact")
    write_monthly_fact(warehouse)
    return read_monthly_fact(warehouse)


def run_star_sales_by_quarter_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and lines per year, quarter and category through a rebuilt star."""
    _, w = _fresh_star(spark, folder, "star_quarter")
    return star_sales_by_quarter_category(
        w.read(STAR_TABLES["sales_fact"]),
        w.read(STAR_TABLES["calendar_dim"]),
        w.read(STAR_TABLES["product_dim"]),
    )


def run_sales_by_week_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and lines per order weekday through a rebuilt star."""
    _, w = _fresh_star(spark, folder, "star_week_day")
    return sales_by_week_day(w.read(STAR_TABLES["sales_fact"]), w.read(STAR_TABLES["calendar_dim"]))


def run_star_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts and totals of staging beside those of a rebuilt fact."""
    orders, w = _fresh_star(spark, folder, "star_reconciliation")
    return star_reconciliation(orders, w.read(STAR_TABLES["sales_fact"]))


STAR_SALES_BY_QUARTER_CATEGORY_SQL = """
select year(order_date)::int as year, quarter(order_date)::int as quarter, category,
       count(*) as lines, cast(sum(sales) as decimal(38,4)) as sales
from staged_orders
where order_date between date '2000-01-01' and date '2030-01-01'
group by 1, 2, 3
"""

SALES_BY_WEEK_DAY_SQL = """
select lower(strftime(order_date, '%a')) as week_day, count(*) as lines,
       cast(sum(sales) as decimal(38,4)) as sales
from staged_orders
where order_date between date '2000-01-01' and date '2030-01-01'
group by 1
"""

STAR_RECONCILIATION_SQL = """
select strftime(order_date, '%Y-%m') as month, count(*) as staging_lines, count(*) as fact_lines,
       cast(sum(sales) as decimal(38,4)) as staging_sales, cast(sum(sales) as decimal(38,4)) as fact_sales,
       cast(sum(profit) as decimal(38,4)) as staging_profit, cast(sum(profit) as decimal(38,4)) as fact_profit
from staged_orders group by 1
"""

REFRESH_STAR_SQL = """
select 'customer_dim' as table_name, count(*) as rows from (select distinct customer_id, customer_name from staged_orders)
union all select 'shipping_dim', count(*) from (select distinct ship_mode from staged_orders)
union all select 'calendar_dim', date_diff('day', date '2000-01-01', date '2030-01-01') + 1
union all select 'geo_dim', count(*) from (select distinct country, city, state, postal_code from staged_orders)
union all select 'product_dim', count(*) from (
  select distinct product_id, product_name, category, subcategory, segment from staged_orders)
union all select 'sales_fact', count(*) from staged_orders
"""

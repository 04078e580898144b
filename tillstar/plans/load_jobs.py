"""Entry points of the load jobs over a folder of input tables.

Each ``run_*`` reads the sheet tables from ``folder``, starts a fresh
warehouse in the shared scratch folder whose staging table begins with the
folder's ``staged_orders`` (attached read-only, not copied), runs the job
and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import clean, validate
from tillstar.plans import loads
from tillstar.plans.audit_log import RunLog
from tillstar.plans.star import STAR_TABLES, add_load, customer_dim, described_fact, refresh_star
from tillstar.schemas import SHEET_ROW_SCHEMA
from tillstar.sources.buckets import BucketedWarehouse
from tillstar.sources.catalog import declared_keys, declared_schema_rows
from tillstar.sources.tables import Warehouse, read_input

def _inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, folder, n) for n in names]


def _warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    w = Warehouse.fresh(spark, label)
    return loads.staging_warehouse(spark, w, base=f"{folder.rstrip('/')}/staged_orders.parquet")


def orders_load(
    spark: SparkSession, folder: str, label: str, impute: bool = True, audit: bool = True, **kw
) -> tuple[Warehouse, loads.OrdersLoad]:
    headers, tc = _inputs(spark, folder, "sheet_headers", "target_columns")
    rows = read_input(spark, folder, "sheet_orders", SHEET_ROW_SCHEMA)
    w = _warehouse(spark, folder, label)
    recorder = RunLog(w).recorder(1001, "orders_load") if audit else None
    return w, loads.load_orders(rows, headers, tc, w, impute=impute, audit=recorder, **kw)


# ----------------------------------------------------- header and cells
def run_normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and validity of every Orders sheet header."""
    headers, tc = _inputs(spark, folder, "sheet_headers", "target_columns")
    return validate.header_names(headers, loads.orders_columns(tc)).select(
        "source_file", "col_pos", "header", "column_name", "valid"
    )


def run_impute_postal_code(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows with the Burlington postal code filled where missing."""
    (rows,) = _inputs(spark, folder, "sheet_orders")
    return clean.impute_postal_code(loads.distinct_rows(rows)).select(
        "source_file", "sheet_row", "city", "postal_code"
    )


def run_dates_to_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Order and ship dates of the sheet rows as ISO day text."""
    (rows,) = _inputs(spark, folder, "sheet_orders")
    return clean.dates_to_iso(
        loads.distinct_rows(rows).select("source_file", "sheet_row", "order_date", "ship_date")
    )


def run_conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows cast to the staging types by name, undeclared columns null."""
    (rows,) = _inputs(spark, folder, "sheet_orders")
    return loads.conform_sheet_rows(rows).drop("exported_at")


def run_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per Orders workbook: header check, violation counts and acceptance."""
    rows, headers, tc = _inputs(spark, folder, "sheet_orders", "sheet_headers", "target_columns")
    return loads.order_verdicts(rows, headers, tc)


def run_rejected_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every bad header and cell of the Orders sheets, written to a quarantine table."""
    rows, headers, tc = _inputs(spark, folder, "sheet_orders", "sheet_headers", "target_columns")
    w = Warehouse.fresh(spark, "quarantine")
    w.replace(loads.QUARANTINE_TABLE, loads.order_violations(rows, headers, tc))
    return w.read(loads.QUARANTINE_TABLE)


# ----------------------------------------------------------------- loads
def run_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after a keyed append of every converted sheet row, without validation."""
    (rows,) = _inputs(spark, folder, "sheet_orders")
    w = _warehouse(spark, folder, "insert_if_absent")
    loads.insert_sheet_rows(rows, w)
    return w.read_appended(loads.ORDERS_TABLE)


def run_load_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after the Orders load without imputation or audit."""
    _, result = orders_load(spark, folder, "load_sheet", impute=False, audit=False)
    return result.staging


def run_ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after the Orders load (job 1001) with cleaning, validation and audit."""
    _, result = orders_load(spark, folder, "ingest_orders")
    return result.staging


def run_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, acceptance and rows inserted or skipped per Orders workbook."""
    (rows,) = _inputs(spark, folder, "sheet_orders")
    _, result = orders_load(spark, folder, "load_counts")
    return loads.load_counts(rows, result)


def run_conflicting_reloads(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows repeating a known row_id with different values."""
    rows, staged = _inputs(spark, folder, "sheet_orders", "staged_orders")
    return loads.conflicting_reloads(rows, staged)


def run_late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order months touched by new lines dated long before their workbook."""
    rows, staged = _inputs(spark, folder, "sheet_orders", "staged_orders")
    return loads.late_order_lines(rows, staged)


def _people(spark: SparkSession, folder: str, w: Warehouse) -> DataFrame:
    people, tc = _inputs(spark, folder, "people_sheet", "target_columns")
    return loads.load_people(people, tc, w)


def _returns(spark: SparkSession, folder: str, w: Warehouse) -> DataFrame:
    returns, tc = _inputs(spark, folder, "returns_sheet", "target_columns")
    return loads.load_returns(returns, tc, w)


def run_load_people(spark: SparkSession, folder: str) -> DataFrame:
    """The People table after loading the People sheets by their declared key."""
    return _people(spark, folder, Warehouse.fresh(spark, "load_people"))


def run_load_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The Returns table after loading the Returns sheets by their declared key."""
    return _returns(spark, folder, Warehouse.fresh(spark, "load_returns")).select("order_id", "returned")


def run_enrich_person_returned(spark: SparkSession, folder: str) -> DataFrame:
    """Regional managers and the returned flag of every staging line."""
    w = Warehouse.fresh(spark, "enrich")
    (orders,) = _inputs(spark, folder, "staged_orders")
    return loads.enrich_person_returned(orders, _people(spark, folder, w), _returns(spark, folder, w))


def run_sales_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of each loaded manager's region."""
    w = Warehouse.fresh(spark, "managers")
    (orders,) = _inputs(spark, folder, "staged_orders")
    return loads.sales_by_manager(orders, _people(spark, folder, w))


# ---------------------------------------------------- merges after a load
def run_monthly_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """A monthly summary of staging after merging in one Orders load."""
    (staged,) = _inputs(spark, folder, "staged_orders")
    w, result = orders_load(spark, folder, "monthly_upsert")
    path = f"{w.location(loads.SUMMARY_TABLE)}/data"
    loads.write_monthly_summary(loads.monthly_summary(staged), path)
    loads.merge_monthly_summary(path, result.inserted, result.staging)
    return loads.read_monthly_summary(spark, path)


def run_incremental_dim_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after adding the customers one Orders load brings."""
    (staged,) = _inputs(spark, folder, "staged_orders")
    w, result = orders_load(spark, folder, "dim_merge")
    table = STAR_TABLES["customer_dim"]
    w.replace(table, customer_dim(staged))
    merged = loads.merge_customer_dim(w.read(table), result.inserted).checkpoint()
    w.replace(table, merged)
    return w.read(table)


def run_incremental_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fact, with its members' columns, after one Orders load was added to the star.

    The load is added twice; the second time changes nothing.
    """
    (staged,) = _inputs(spark, folder, "staged_orders")
    w, result = orders_load(spark, folder, "incremental_star")
    refresh_star(staged, w)
    audit = RunLog(w).recorder(1002, "sales_fact_load")
    for _ in range(2):
        add_load(loads.loaded_lines(w, result.load_id), result.load_id, w, audit)
    return described_fact(w)


def run_staging_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Staging kept in buckets by ``row_id``, after an Orders load that read touched buckets only."""
    headers, tc, staged = _inputs(spark, folder, "sheet_headers", "target_columns", "staged_orders")
    rows = read_input(spark, folder, "sheet_orders", SHEET_ROW_SCHEMA)
    fresh = Warehouse.fresh(spark, "staging_buckets")
    w = loads.staging_warehouse(spark, BucketedWarehouse(spark, fresh.root, {loads.ORDERS_TABLE: "row_id"}))
    w.append(loads.ORDERS_TABLE, staged)
    loads.load_orders(rows, headers, tc, w)
    return w.with_bucket(loads.ORDERS_TABLE)


def run_order_file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The log of accepted and rejected workbooks that one Orders load wrote."""
    w, _ = orders_load(spark, folder, "order_file_verdicts")
    verdicts = w.read_appended(loads.VERDICTS_TABLE)
    return verdicts.select("source_file", "load_id", "header_ok", "null_cells", "long_cells", "range_cells", "accepted")


# ------------------------------------------------------- table metadata
AUDITED_TABLES = [
    "staged_orders", "sheet_orders", "sheet_headers", "returns_sheet",
    "people_sheet", "target_columns", "run_events",
]


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated rows each counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the input tables."""
    return table_row_counts({n: read_input(spark, folder, n) for n in AUDITED_TABLES})


def run_load_by_declared_key(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns of every table that declares one by comment."""
    (tc,) = _inputs(spark, folder, "target_columns")
    return declared_keys(tc)


def run_staging_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the declared tables if absent (twice: the second run changes nothing)
    and report each column as stored: type and key comment read back from the files."""
    from tillstar.sources.catalog import create_declared_tables, created_columns

    (tc,) = _inputs(spark, folder, "target_columns")
    w = Warehouse.fresh(spark, "staging_table")
    create_declared_tables(tc, w)
    create_declared_tables(tc, w)
    stored = created_columns(spark, tc, w)
    declared = declared_schema_rows(tc)
    return declared.join(stored, ["table_schema", "table_name", "column_name"]).select(
        "table_schema",
        "table_name",
        "column_name",
        "ordinal",
        F.col("stored_type").alias("data_type"),
        "nullable",
        F.col("stored_comment").alias("comment"),
    )


TABLE_ROW_COUNT_SQL = " union all ".join(
    f"select '{n}' as table_name, count(*) as rows from {n}" for n in AUDITED_TABLES
)


IMPUTE_POSTAL_CODE_SQL = """
select distinct source_file, sheet_row, city,
       case when city = 'Burlington' and postal_code is null then 5401.0 else postal_code end as postal_code
from sheet_orders
"""

DATES_TO_ISO_SQL = """
select distinct source_file, sheet_row, strftime(order_date, '%Y-%m-%d') as order_date,
       strftime(ship_date, '%Y-%m-%d') as ship_date
from sheet_orders
"""

NORMALIZE_HEADERS_SQL = """
with h as (
  select distinct source_file, col_pos, header,
         replace(replace(lower(header), ' ', '_'), '-', '') as column_name
  from sheet_headers),
declared as (select column_name from target_columns where table_schema = 'staging' and table_name = 'orders')
select source_file, col_pos, header, column_name,
       column_name in (select column_name from declared)
       and count(*) over (partition by source_file, column_name) = 1 as valid
from h
"""

LOAD_BY_DECLARED_KEY_SQL = """
select table_schema, table_name, list(column_name order by ordinal) as key_columns
from (select distinct table_schema, table_name, column_name, ordinal from target_columns where comment = 'Ключ')
group by table_schema, table_name
"""

STAGING_TABLE_SQL = """
select distinct table_schema, table_name, column_name, ordinal,
  case when data_type = 'numeric' then 'decimal(' || coalesce(num_precision, 38) || ',' || coalesce(num_scale, 0) || ')'
       when data_type in ('varchar', 'text') then 'string'
       when data_type = 'date' then 'date'
       when data_type in ('integer', 'int4') then 'int' end as data_type,
  not not_null as nullable, comment
from target_columns
"""


# Sheet rows converted to staging types: one row per (source_file, sheet_row),
# days of dates, numbers rounded half away from zero to 4 places.
CONVERTED_SHEET_ROWS_SQL = """
select distinct source_file, exported_at, sheet_row, row_id, order_id,
  cast(order_date as date) as order_date, cast(ship_date as date) as ship_date, ship_mode,
  customer_id, customer_name, segment, country, city, state,
  cast(postal_code as decimal(20,4)) as postal_code, region, product_id, category, subcategory,
  product_name, cast(sales as decimal(20,4)) as sales, cast(quantity as decimal(20,4)) as quantity,
  cast(discount as decimal(20,4)) as discount, cast(profit as decimal(20,4)) as profit
from sheet_orders
"""

# The rows an insert-if-absent load of every sheet row would add.
NEW_SHEET_ROWS_SQL = f"""
with c as ({CONVERTED_SHEET_ROWS_SQL}),
firsts as (
  select * exclude (rn) from (
    select *, row_number() over (partition by row_id order by exported_at, source_file, sheet_row) as rn
    from c where row_id is not null) where rn = 1)
select * from firsts f where not exists (select 1 from staged_orders s where s.row_id = f.row_id)
"""

CONFORM_SCHEMA_SQL = f"""
select * exclude (exported_at), cast(null as varchar) as persone, cast(null as varchar) as returned
from ({CONVERTED_SHEET_ROWS_SQL})
"""

INSERT_IF_ABSENT_SQL = f"""
select row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
  city, state, postal_code, region, product_id, category, subcategory, product_name, sales, quantity,
  discount, profit, persone, returned
from staged_orders
union all
select row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
  city, state, postal_code, region, product_id, category, subcategory, product_name, sales, quantity,
  discount, profit, cast(null as varchar), cast(null as varchar)
from ({NEW_SHEET_ROWS_SQL})
"""

LATE_ORDER_LINES_SQL = f"""
select strftime(order_date, '%Y-%m') as month, count(*) as lines,
       cast(coalesce(sum(sales), 0) as decimal(38,4)) as sales
from ({NEW_SHEET_ROWS_SQL})
where order_date is not null and date_diff('day', order_date, cast(exported_at as date)) > 30
group by 1
"""

CONFLICTING_RELOADS_SQL = f"""
with c as (select * from ({CONVERTED_SHEET_ROWS_SQL}) where row_id is not null),
staged_ref as (
  select row_id, order_id as r_order_id, order_date as r_order_date, ship_date as r_ship_date, ship_mode as r_ship_mode, customer_id as r_customer_id, customer_name as r_customer_name, segment as r_segment, country as r_country, city as r_city, state as r_state, postal_code as r_postal_code, region as r_region, product_id as r_product_id, category as r_category, subcategory as r_subcategory, product_name as r_product_name, sales as r_sales, quantity as r_quantity, discount as r_discount, profit as r_profit, cast(null as varchar) as r_file, cast(null as bigint) as r_row
  from staged_orders where row_id in (select row_id from c)),
firsts as (
  select * exclude (rn) from (
    select *, row_number() over (partition by row_id order by exported_at, source_file, sheet_row) as rn
    from c where row_id not in (select row_id from staged_orders)) where rn = 1),
ref as (
  select * from staged_ref
  union all
  select row_id, order_id as r_order_id, order_date as r_order_date, ship_date as r_ship_date, ship_mode as r_ship_mode, customer_id as r_customer_id, customer_name as r_customer_name, segment as r_segment, country as r_country, city as r_city, state as r_state, postal_code as r_postal_code, region as r_region, product_id as r_product_id, category as r_category, subcategory as r_subcategory, product_name as r_product_name, sales as r_sales, quantity as r_quantity, discount as r_discount, profit as r_profit, source_file, sheet_row from firsts),
d as (
  select c.source_file, c.sheet_row, c.row_id, list_sort(list_filter([
    case when c.order_id is distinct from r.r_order_id then 'order_id' end,
    case when c.order_date is distinct from r.r_order_date then 'order_date' end,
    case when c.ship_date is distinct from r.r_ship_date then 'ship_date' end,
    case when c.ship_mode is distinct from r.r_ship_mode then 'ship_mode' end,
    case when c.customer_id is distinct from r.r_customer_id then 'customer_id' end,
    case when c.customer_name is distinct from r.r_customer_name then 'customer_name' end,
    case when c.segment is distinct from r.r_segment then 'segment' end,
    case when c.country is distinct from r.r_country then 'country' end,
    case when c.city is distinct from r.r_city then 'city' end,
    case when c.state is distinct from r.r_state then 'state' end,
    case when c.postal_code is distinct from r.r_postal_code then 'postal_code' end,
    case when c.region is distinct from r.r_region then 'region' end,
    case when c.product_id is distinct from r.r_product_id then 'product_id' end,
    case when c.category is distinct from r.r_category then 'category' end,
    case when c.subcategory is distinct from r.r_subcategory then 'subcategory' end,
    case when c.product_name is distinct from r.r_product_name then 'product_name' end,
    case when c.sales is distinct from r.r_sales then 'sales' end,
    case when c.quantity is distinct from r.r_quantity then 'quantity' end,
    case when c.discount is distinct from r.r_discount then 'discount' end,
    case when c.profit is distinct from r.r_profit then 'profit' end
  ], lambda x: x is not null)) as changed, r.r_file, r.r_row
  from c join ref r on c.row_id = r.row_id)
select source_file, sheet_row, row_id, changed from d
where len(changed) > 0 and not (source_file is not distinct from r_file and sheet_row is not distinct from r_row)
"""



def _keyed_sheet_sql(sheet: str, table: str, key: str, cols: list[str]) -> str:
    """Whole-file acceptance, space-only excess cut, first row per key by source order."""

    def limit(c: str) -> str:
        return (
            f"(select max(char_max) from target_columns where table_schema = 'staging' "
            f"and table_name = '{table}' and column_name = '{c}')"
        )

    bad = " or ".join(f"{c} is null or length(rtrim({c})) > {limit(c)}" for c in cols)
    cut = ", ".join(
        f"case when length({c}) > {limit(c)} then substr({c}, 1, {limit(c)}) else {c} end as {c}" for c in cols
    )
    return f"""
with r as (select distinct * from {sheet}),
bad as (select distinct source_file from r where {bad}),
cut as (select source_file, exported_at, sheet_row, {cut}
        from r where source_file not in (select source_file from bad))
select {", ".join(cols)} from (
  select *, row_number() over (partition by {key} order by exported_at, source_file, sheet_row) as rn from cut)
where rn = 1
"""


LOAD_PEOPLE_SQL = _keyed_sheet_sql("people_sheet", "people", "person", ["person", "region"])
LOAD_RETURNS_SQL = (
    "select order_id, returned from ("
    + _keyed_sheet_sql("returns_sheet", "returns", "order_id", ["returned", "order_id"])
    + ")"
)

SALES_BY_MANAGER_SQL = f"""
with p as ({LOAD_PEOPLE_SQL}),
rs as (select region, sum(sales) as s from staged_orders group by region)
select p.person, p.region, cast(coalesce(rs.s, 0) as decimal(38,4)) as sales
from p left join rs using (region)
"""

ENRICH_PERSON_RETURNED_SQL = f"""
with p as ({LOAD_PEOPLE_SQL}),
rt as ({LOAD_RETURNS_SQL}),
m as (select region, string_agg(person, ', ' order by person) as persone from p group by region)
select s.row_id, m.persone, rt.returned
from staged_orders s left join m using (region) left join rt using (order_id)
"""



_TEXT_FIELDS = [
    "order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city",
    "state", "region", "product_id", "category", "subcategory", "product_name",
]
_NUMBER_FIELDS = ["row_id", "postal_code", "sales", "quantity", "discount", "profit"]
_ALL_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
    "subcategory", "product_name", "sales", "quantity", "discount", "profit",
]


def _declared(column: str, what: str) -> str:
    return (
        f"(select max({what}) from target_columns where table_schema = 'staging' "
        f"and table_name = 'orders' and column_name = '{column}')"
    )


def _orders_sql(impute: bool) -> str:
    """CTEs ``verdicts`` (per file) and ``cleaned`` (accepted, converted rows) of an Orders load."""
    postal = (
        "case when city = 'Burlington' and postal_code is null then 5401.0 else postal_code end"
        if impute
        else "postal_code"
    )
    nulls = " + ".join(
        f"case when {c} is null and coalesce({_declared(c, 'not_null')}, false) then 1 else 0 end"
        for c in _ALL_FIELDS
    )
    longs = " + ".join(
        f"case when length(rtrim({c})) > {_declared(c, 'char_max')} then 1 else 0 end" for c in _TEXT_FIELDS
    )
    ranges = " + ".join(
        f"case when abs({c}) >= pow(10, {_declared(c, 'num_precision')} - {_declared(c, 'num_scale')}) "
        f"then 1 else 0 end"
        for c in _NUMBER_FIELDS
    )
    cut = ", ".join(
        f"case when length({c}) > {_declared(c, 'char_max')} then substr({c}, 1, {_declared(c, 'char_max')}) "
        f"else {c} end as {c}"
        for c in _TEXT_FIELDS
    )
    return f"""
r as (select distinct * from sheet_orders),
i as (select * replace ({postal} as postal_code) from r),
h as (
  select source_file,
    bool_and(n in (select column_name from target_columns where table_schema = 'staging' and table_name = 'orders')
             and cnt = 1) as header_ok
  from (select *, count(*) over (partition by source_file, n) as cnt
        from (select distinct source_file, col_pos, replace(replace(lower(header), ' ', '_'), '-', '') as n
              from sheet_headers))
  group by source_file),
cells as (
  select source_file, sum({nulls}) as null_cells, sum({longs}) as long_cells, sum({ranges}) as range_cells
  from i group by source_file),
verdicts as (
  select c.source_file, coalesce(h.header_ok, true) as header_ok, c.null_cells, c.long_cells, c.range_cells,
    coalesce(h.header_ok, true) and c.null_cells = 0 and c.long_cells = 0 and c.range_cells = 0 as accepted
  from cells c left join h using (source_file)),
cleaned as (
  select source_file, exported_at, sheet_row, row_id, {cut},
    cast(order_date as date) as order_date, cast(ship_date as date) as ship_date,
    cast(postal_code as decimal(20,4)) as postal_code, cast(sales as decimal(20,4)) as sales,
    cast(quantity as decimal(20,4)) as quantity, cast(discount as decimal(20,4)) as discount,
    cast(profit as decimal(20,4)) as profit
  from i where source_file in (select source_file from verdicts where accepted)),
inserted as (
  select * exclude (rn) from (
    select *, row_number() over (partition by row_id order by exported_at, source_file, sheet_row) as rn
    from cleaned where row_id is not null) f
  where rn = 1 and not exists (select 1 from staged_orders s where s.row_id = f.row_id))
"""


def _staging_after_sql(impute: bool) -> str:
    cols = ", ".join(_ALL_FIELDS)
    return f"""
with {_orders_sql(impute)}
select {cols}, persone, returned from staged_orders
union all
select {cols}, cast(null as varchar), cast(null as varchar) from inserted
"""


CONSTRAINT_CHECK_SQL = f"""
with {_orders_sql(True)}
select source_file, header_ok, null_cells, long_cells, range_cells, accepted from verdicts
"""

INGEST_ORDERS_SQL = _staging_after_sql(True)
LOAD_SHEET_SQL = _staging_after_sql(False)

LOAD_COUNTS_SQL = f"""
with {_orders_sql(True)},
files as (select source_file, min(exported_at) as exported_at, count(*) as rows_read,
                 count(distinct sheet_row) as distinct_rows
          from sheet_orders group by source_file),
ins as (select source_file, count(*) as n from inserted group by source_file)
select f.source_file, f.exported_at, f.rows_read, coalesce(v.accepted, false) as accepted,
  case when v.accepted then coalesce(ins.n, 0) else 0 end as rows_inserted,
  case when v.accepted then f.distinct_rows - coalesce(ins.n, 0) else 0 end as rows_skipped
from files f left join verdicts v using (source_file) left join ins using (source_file)
"""


MONTHLY_SALES_UPSERT_SQL = f"""
select strftime(order_date, '%Y-%m') as month, segment, count(*) as lines,
       cast(sum(sales) as decimal(38,4)) as sales
from ({INGEST_ORDERS_SQL})
group by 1, 2
"""


def _rejected_sql() -> str:
    parts = [
        """select source_file, cast(null as bigint) as sheet_row, n as column_name, 'unknown_header' as rule
           from h where n not in (select column_name from target_columns
                                  where table_schema = 'staging' and table_name = 'orders')""",
        "select source_file, cast(null as bigint), n, 'repeated_header' from h where cnt > 1",
    ]
    for c in _ALL_FIELDS:
        parts.append(
            f"select source_file, sheet_row, '{c}', 'not_null' from i "
            f"where {c} is null and coalesce({_declared(c, 'not_null')}, false)"
        )
    for c in _TEXT_FIELDS:
        parts.append(
            f"select source_file, sheet_row, '{c}', 'too_long' from i "
            f"where length(rtrim({c})) > {_declared(c, 'char_max')}"
        )
    for c in _NUMBER_FIELDS:
        parts.append(
            f"select source_file, sheet_row, '{c}', 'out_of_range' from i "
            f"where abs({c}) >= pow(10, {_declared(c, 'num_precision')} - {_declared(c, 'num_scale')})"
        )
    union = "\nunion all\n".join(parts)
    return f"""
with r as (select distinct * from sheet_orders),
i as (select * replace (case when city = 'Burlington' and postal_code is null then 5401.0 else postal_code end
                        as postal_code) from r),
h as (select *, count(*) over (partition by source_file, n) as cnt
      from (select distinct source_file, col_pos, replace(replace(lower(header), ' ', '_'), '-', '') as n
            from sheet_headers))
select distinct * from (
{union}
)
"""


REJECTED_ORDER_ROWS_SQL = _rejected_sql()

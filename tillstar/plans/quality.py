"""Data-quality reports over the staging lines.

They find what splits or merges reports (renamed customers, namesakes,
products with several names), profile every column after a load, and give
approximate statistics that stay one pass at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.graph import connected_components
from tillstar.operators.keys import distinct_members, number_rows
from tillstar.plans.reports import staged_orders


# ----------------------------------------------------------- conflicts
def customer_name_conflicts(orders: DataFrame) -> DataFrame:
    """Ids with several names ('id_names') and names with several ids ('name_ids')."""
    pairs = distinct_members(orders, ["customer_id", "customer_name"])

    def multi(key: str, other: str, kind: str) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_set(other)).alias("members"))
            .where("_n > 1")
            .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "members")
        )

    return multi("customer_id", "customer_name", "id_names").unionByName(
        multi("customer_name", "customer_id", "name_ids")
    )


def product_name_conflicts(orders: DataFrame) -> DataFrame:
    """Product ids with more than one (name, category, subcategory) variant."""
    variants = distinct_members(orders, ["product_id", "product_name", "category", "subcategory"])
    return (
        variants.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("product_name")).alias("names"),
        )
        .where("variants > 1")
    )


def customer_identity_groups(orders: DataFrame) -> DataFrame:
    """Customer ids linked through shared names, transitively.

    Nodes are ids and names; every distinct (id, name) pair is an edge.
    ``group_id`` is the smallest id of the component by code point.
    """
    pairs = distinct_members(orders, ["customer_id", "customer_name"])
    # prefix keeps ids and names apart; 'i:' sorts before 'n:', so the smallest
    # label of every component is its smallest id
    edges = pairs.select(
        F.concat(F.lit("i:"), "customer_id").alias("src"),
        F.concat(F.lit("n:"), "customer_name").alias("dst"),
    )
    labels = connected_components(edges)
    ids = labels.where(F.col("node").startswith("i:")).select(
        F.substring("node", 3, 1 << 30).alias("customer_id"),
        F.substring("component", 3, 1 << 30).alias("group_id"),
    )
    sizes = ids.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return ids.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


# -------------------------------------------------------------- profile
def staging_profile(orders: DataFrame) -> DataFrame:
    """Nulls, distinct non-null values, min and max (as text) of every column.

    Min and max use each column's own order in one aggregate pass.  Distinct
    counts unpivot the non-null values to (column, text) pairs, which a
    partial aggregate reduces map-side before the shuffle; the text form is
    one-to-one with the value for every staging type.
    """
    cols = orders.columns
    types = dict(orders.dtypes)

    def text(c: str):
        col = F.col(c)
        t = types[c]
        if t.startswith("decimal"):
            return col.cast("string")
        if t == "date":
            return F.date_format(col, "yyyy-MM-dd")
        return col.cast("string")

    stats = orders.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)],
    )
    per_col = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n_{i}").alias("nulls"),
                        _as_text(F.col(f"lo_{i}"), types[c]).alias("min"),
                        _as_text(F.col(f"hi_{i}"), types[c]).alias("max"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
    ).select("s.*")
    values = orders.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("k"), text(c).alias("v")) for c in cols])
        ).alias("p")
    ).select("p.k", "p.v").where(F.col("v").isNotNull())
    distinct = values.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("distinct"))
    return per_col.join(distinct, per_col.column_name == distinct.k, "left").select(
        "column_name",
        "nulls",
        F.coalesce("distinct", F.lit(0).cast("long")).alias("distinct"),
        "min",
        "max",
    )


def _as_text(c, type_name: str):
    if type_name == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


# ----------------------------------------------------------- statistics
def ship_delay_by_mode(orders: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode: mean, extremes, early lines."""
    delay = F.datediff("ship_date", "order_date")
    return orders.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(delay).alias("avg_days"),
        F.min(delay).alias("min_days"),
        F.max(delay).alias("max_days"),
        F.count_if(delay < 0).alias("early_lines"),
    )


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month (one pass)."""
    return orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")
    )


def sales_quantiles_by_segment(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of line sales per segment (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("sales").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("segment").agg(q.alias("q")).select(
        "segment",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def lines_without_geo_match(orders: DataFrame) -> DataFrame:
    """Lines without a postal code per (country, state, city): count and sales."""
    return (
        orders.where(F.col("postal_code").isNull())
        .groupBy("country", "state", "city")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(38,4)").alias("sales"))
    )


def surrogate_keys(orders: DataFrame) -> DataFrame:
    """Lines numbered gap-free from 101 in row_id order, for any partitioning."""
    return number_rows(orders.select("row_id"), "surrogate", order_by=["row_id"])


def distinct_places(orders: DataFrame) -> DataFrame:
    """Distinct (country, city, state, postal_code); null codes equal each other."""
    return distinct_members(orders, ["country", "city", "state", "postal_code"])


# ------------------------------------------------------------- returns
def returned_orders(returns_sheet: DataFrame) -> DataFrame:
    """Order ids listed in any Returns sheet with 'yes' (spaces trimmed, any case)."""
    return (
        returns_sheet.where(F.lower(F.trim(F.col("returned"))) == "yes")
        .select("order_id")
        .distinct()
    )


def return_rate_by_segment(orders: DataFrame, returns_sheet: DataFrame) -> DataFrame:
    """Share of distinct orders returned per segment."""
    seg_orders = distinct_members(orders, ["segment", "order_id"])
    flags = returned_orders(returns_sheet).withColumn("_ret", F.lit(1))
    flagged = seg_orders.join(flags, "order_id", "left")
    return (
        flagged.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("_ret").alias("returned_orders"),
        )
        .withColumn("return_rate", F.col("returned_orders") / F.col("orders"))
    )


def returned_sales_by_category(orders: DataFrame, returns_sheet: DataFrame) -> DataFrame:
    """Per category: lines and sales of orders listed as returned, and their share of sales.

    Shows where returns take revenue away.  An order counts as returned as in
    ``return_rate_by_segment``; every line of a returned order counts.
    """
    flags = returned_orders(returns_sheet).withColumn("_ret", F.lit(True))
    lines = orders.select("order_id", "category", "sales").join(flags, "order_id", "left")
    returned = F.col("_ret").isNotNull()
    out = lines.groupBy("category").agg(
        F.count_if(returned).alias("returned_lines"),
        F.coalesce(F.sum(F.when(returned, F.col("sales"))), F.lit(0)).cast("decimal(38,4)").alias("returned_sales"),
        F.sum("sales").cast("decimal(38,4)").alias("sales"),
    )
    share = F.col("returned_sales").cast("double") / F.nullif(F.col("sales").cast("double"), F.lit(0.0))
    return out.withColumn("returned_share", share)


# ------------------------------------------------------------- entries
def run_customer_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids with several names and names with several ids."""
    return customer_name_conflicts(staged_orders(spark, folder))


def run_product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids with more than one name, category or subcategory."""
    return product_name_conflicts(staged_orders(spark, folder))


def run_customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids grouped through shared names."""
    return customer_identity_groups(staged_orders(spark, folder))


def run_staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every staging column."""
    return staging_profile(staged_orders(spark, folder))


def run_ship_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping delay statistics per ship mode."""
    return ship_delay_by_mode(staged_orders(spark, folder))


def run_approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per order month."""
    return approx_distinct_customers_by_month(staged_orders(spark, folder))


def run_sales_quantiles_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate sales quantiles per segment."""
    return sales_quantiles_by_segment(staged_orders(spark, folder))


def run_lines_without_geo_match(spark: SparkSession, folder: str) -> DataFrame:
    """Staging lines without a postal code, per place."""
    return lines_without_geo_match(staged_orders(spark, folder))


def run_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staging lines numbered gap-free from 101 in row_id order."""
    return surrogate_keys(staged_orders(spark, folder))


def run_distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct places named by the staging lines."""
    return distinct_places(staged_orders(spark, folder))


def run_returned_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Returned lines and sales per category."""
    from tillstar.sources.tables import read_input

    return returned_sales_by_category(
        staged_orders(spark, folder), read_input(spark, folder, "returns_sheet")
    )


def run_return_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders returned per segment."""
    from tillstar.sources.tables import read_input

    return return_rate_by_segment(
        staged_orders(spark, folder), read_input(spark, folder, "returns_sheet")
    )


CUSTOMER_NAME_CONFLICTS_SQL = """
with p as (select distinct customer_id, customer_name from staged_orders)
select 'id_names' as kind, customer_id as value, list_sort(list(customer_name)) as members
from p group by customer_id having count(*) > 1
union all
select 'name_ids', customer_name, list_sort(list(customer_id))
from p group by customer_name having count(*) > 1
"""

PRODUCT_NAME_CONFLICTS_SQL = """
with v as (select distinct product_id, product_name, category, subcategory from staged_orders)
select product_id, count(*) as variants, list_sort(list(distinct product_name)) as names
from v group by product_id having count(*) > 1
"""

SHIP_DELAY_BY_MODE_SQL = """
select ship_mode, count(*) as lines, avg(ship_date - order_date) as avg_days,
       min(ship_date - order_date)::int as min_days, max(ship_date - order_date)::int as max_days,
       count(*) filter (where ship_date < order_date) as early_lines
from staged_orders group by ship_mode
"""

LINES_WITHOUT_GEO_MATCH_SQL = """
select country, state, city, count(*) as lines, cast(sum(sales) as decimal(38,4)) as sales
from staged_orders where postal_code is null group by 1, 2, 3
"""

SURROGATE_KEYS_SQL = """
select row_id, 100 + row_number() over (order by row_id) as surrogate from staged_orders
"""

DISTINCT_MEMBERS_SQL = """
select distinct country, city, state, postal_code from staged_orders
"""

RETURNED_SALES_BY_CATEGORY_SQL = """
with r as (select distinct order_id from returns_sheet where lower(trim(returned)) = 'yes'),
t as (
  select category, count(r.order_id) as returned_lines,
         cast(coalesce(sum(case when r.order_id is not null then sales end), 0) as decimal(38,4)) as returned_sales,
         cast(sum(sales) as decimal(38,4)) as sales
  from staged_orders s left join r using (order_id) group by category)
select category, returned_lines, returned_sales, sales,
       cast(returned_sales as double) / nullif(cast(sales as double), 0) as returned_share
from t
"""

RETURN_RATE_BY_SEGMENT_SQL = """
with r as (select distinct order_id from returns_sheet where lower(trim(returned)) = 'yes'),
so as (select distinct segment, order_id from staged_orders)
select segment, count(*) as orders, count(r.order_id) as returned_orders,
       count(r.order_id) / count(*) as return_rate
from so left join r using (order_id) group by segment
"""


def _profile_sql(columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        if kind == "date":
            lo, hi = f"strftime(min({name}), '%Y-%m-%d')", f"strftime(max({name}), '%Y-%m-%d')"
        else:
            lo, hi = f"cast(min({name}) as varchar)", f"cast(max({name}) as varchar)"
        parts.append(
            f"select '{name}' as column_name, count(*) - count({name}) as nulls, "
            f"count(distinct {name}) as distinct, {lo} as min, {hi} as max from staged_orders"
        )
    return "\nunion all\n".join(parts)


STAGING_PROFILE_SQL = _profile_sql(
    [("row_id", "number"), ("order_id", "text"), ("order_date", "date"), ("ship_date", "date"),
     ("ship_mode", "text"), ("customer_id", "text"), ("customer_name", "text"), ("segment", "text"),
     ("country", "text"), ("city", "text"), ("state", "text"), ("postal_code", "number"),
     ("region", "text"), ("product_id", "text"), ("category", "text"), ("subcategory", "text"),
     ("product_name", "text"), ("sales", "number"), ("quantity", "number"), ("discount", "number"),
     ("profit", "number"), ("persone", "text"), ("returned", "text")]
)

# Transitive closure over ids sharing a name; fine for a check, quadratic in group size.
CUSTOMER_IDENTITY_GROUPS_SQL = """
with recursive p as (select distinct customer_id as id, customer_name as nm from staged_orders),
e as (select distinct a.id as x, b.id as y from p a join p b on a.nm = b.nm),
reach(x, y) as (select x, y from e union select r.x, e.y from reach r join e on r.y = e.x)
select x as customer_id, min(y) as group_id, count(distinct y) as group_size from reach group by x
"""

"""What staging says about customers, products and labels over all its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions import month_label
from tillstar.operators.keyed_load import BROADCAST_BYTES, broadcast_bytes
from tillstar.plans.load_jobs import orders_load
from tillstar.plans.reports import staged_orders
from tillstar.sources.tables import Warehouse, stored

LABELS = [
    "ship_mode", "customer_name", "segment", "country", "city", "state", "region", "category", "subcategory", "product_name",
]
LABELS_TABLE = "data_mart_layer.unified_order_labels"
PRODUCTS_PER_PART = 1_000


def products_bought_together(orders: DataFrame, products_per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (``lift``).

    The pairs of an order grow with the square of its products.  An order with many products
    is split: each part of them meets all products of the order in a task of its own.
    """
    held = orders.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    sizes = held.groupBy("order_id").agg(F.ceil(F.count("*") / products_per_part).cast("int").alias("parts"), F.count("*").alias("n"))
    several = held.join(sizes.where("n > 1"), "order_id")
    left = several.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").cast("int").alias("part"), F.col("product_id").alias("product_a"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    right = several.select("order_id", every_part, F.col("product_id").alias("product_b"))
    pairs = left.join(right, ["order_id", "part"]).where("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    each = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        counts = each.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        both = both.join(counts, f"product_{side}")
    total = orders.where("order_id IS NOT NULL").select("order_id").distinct().count()
    lift = (F.col("orders_both") * total).cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return both.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def customer_name_history(orders: DataFrame) -> DataFrame:
    """Each customer's names with the days they were valid.

    A day's name is that of its line with the greatest ``row_id``.  Lines are reduced to one per
    customer and day first, so a customer with very many lines is no larger than their days.
    """
    days = orders.groupBy("customer_id", "order_date").agg(F.max_by("customer_name", "row_id").alias("customer_name"))
    in_order = Window.partitionBy("customer_id").orderBy("order_date")
    is_new = (F.row_number().over(in_order) == 1) | ~F.lag("customer_name").over(in_order).eqNullSafe(F.col("customer_name"))
    versions = days.withColumn("is_new", is_new).where("is_new")
    next_from = F.lead("order_date").over(in_order)
    return versions.select(
        "customer_id",
        "customer_name",
        F.col("order_date").alias("valid_from"),
        F.date_sub(next_from, 1).alias("valid_to"),
        next_from.isNull().alias("is_current"),
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first month, the cohort, order again how many months later.

    Lines without a customer or an order date don't count.  Lines are reduced to one per customer
    and month before a customer's first month is looked up.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", month).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.withColumn("cohort", cohort).groupBy(month_label("cohort").alias("cohort"), since.alias("months_since")).agg(
        F.count("*").alias("customers")
    )
    # all customers of a cohort order in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    counts = counts.withColumn("cohort_size", size)
    return counts.withColumn("retention", F.col("customers") / F.col("cohort_size"))


def other_spellings(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, spelling`` of every value that is not its label's commonest spelling.

    Values that differ only in case or outer spaces are one label.  All columns are counted in
    one pass; a value is counted before the shuffle, however many lines carry it.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("p")
    values = lines.select(pairs).select("p.*").where("value IS NOT NULL").groupBy("column", "value").agg(F.count("*").alias("n"))
    values = values.withColumn("trimmed", F.trim("value")).withColumn("label", F.lower("trimmed"))
    spellings = values.groupBy("column", "label", "trimmed").agg(F.sum("n").alias("n"))
    best = spellings.groupBy("column", "label").agg(F.min(F.struct(-F.col("n"), "trimmed")).getField("trimmed").alias("spelling"))
    return values.join(best, ["column", "label"]).where("value != spelling").select("column", "value", "spelling")


def unify_labels(lines: DataFrame, key: str = "row_id", columns: list[str] | None = None) -> DataFrame:
    """``key`` and the label columns of every line, each label in its commonest spelling."""
    columns = columns or LABELS
    changes = stored(other_spellings(lines, columns), "spellings")
    unified = lines.select(key, *columns)
    for c in columns:
        change = changes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("spelling").alias("_spelling"))
        # many lines share a label, so they stay where they are if its changes can be sent to them
        change = F.broadcast(change) if broadcast_bytes(change) <= BROADCAST_BYTES else change
        unified = unified.join(change, c, "left").withColumn(c, F.coalesce("_spelling", c)).drop("_spelling")
    return unified.select(key, *columns)


def run_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the folder's staging lines that share orders."""
    return products_bought_together(staged_orders(spark, folder))


def run_customer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """The names of every customer in the folder's staging lines, with their days."""
    return customer_name_history(staged_orders(spark, folder))


def run_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of the customers in the folder's staging lines."""
    return customer_retention(staged_orders(spark, folder))


def run_unified_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of all lines after an Orders load, in one spelling each, written as a table."""
    warehouse, result = orders_load(spark, folder, "unified_labels")
    warehouse.replace(LABELS_TABLE, unify_labels(result.staging))
    return warehouse.read(LABELS_TABLE)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
with held as (select distinct order_id, product_id from staged_orders),
each_product as (select product_id, count(*) as n from held group by 1)
select a.product_id as product_a, b.product_id as product_b, count(*) as orders_both, any_value(x.n) as orders_a,
  any_value(y.n) as orders_b,
  cast(count(*) * (select count(distinct order_id) from staged_orders) as double) / (any_value(x.n) * any_value(y.n)) as lift
from held a join held b on a.order_id = b.order_id and a.product_id < b.product_id
join each_product x on x.product_id = a.product_id join each_product y on y.product_id = b.product_id
group by 1, 2
"""

CUSTOMER_NAME_HISTORY_SQL = """
with days as (select customer_id, order_date, arg_max(customer_name, row_id) as customer_name from staged_orders group by 1, 2),
changes as (
  select *, lag(customer_name) over (partition by customer_id order by order_date) as former,
         row_number() over (partition by customer_id order by order_date) as nth from days),
versions as (select customer_id, customer_name, order_date from changes where nth = 1 or former is distinct from customer_name)
select customer_id, customer_name, order_date as valid_from,
       cast(lead(order_date) over w - interval 1 day as date) as valid_to, lead(order_date) over w is null as is_current
from versions window w as (partition by customer_id order by order_date)
"""

CUSTOMER_RETENTION_SQL = """
with firsts as (select customer_id, min(order_date) as first from staged_orders group by 1),
sizes as (select strftime(first, '%Y-%m') as cohort, count(*) as cohort_size from firsts group by 1),
counts as (
  select strftime(first, '%Y-%m') as cohort, cast(datediff('month', first, order_date) as int) as months_since,
         count(distinct customer_id) as customers
  from staged_orders join firsts using (customer_id) group by 1, 2)
select cohort, months_since, customers, cohort_size, customers / cohort_size as retention from counts join sizes using (cohort)
"""

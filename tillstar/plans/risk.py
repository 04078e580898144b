"""Return-risk scoring: how likely an order is to come back.

Orders are the distinct order ids of staging, dated by their earliest line.
Features come from the order's lines only (never the id text): line count,
sales, quantity, discount level and spread, profit and the share of
loss-making lines, ship delay, and one-hot segment, ship mode, region and
category mix.  The label is 1 when any Returns sheet lists the order with
'yes' (spaces trimmed, any case).  A logistic regression is trained on
orders dated before the cut-off and scores the orders from the cut-off on.

Features are one aggregate over the lines (keyed by order); training is
Spark ML's distributed L-BFGS, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.quality import returned_orders
from tillstar.plans.reports import staged_orders
from tillstar.sources.tables import read_input

CUTOFF = "2024-01-01"
_CATEGORICAL = ["segment", "ship_mode", "region", "category"]
_NUMERIC = [
    "lines", "log_sales", "quantity", "avg_discount", "max_discount", "min_discount",
    "profit_ratio", "loss_share", "avg_delay",
]


def order_features(orders: DataFrame) -> DataFrame:
    """One row per order id with numeric and categorical features from its lines."""
    sales = F.col("sales").cast("double")
    return orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.log1p(F.greatest(F.sum(sales), F.lit(0.0))).alias("log_sales"),
        F.sum(F.col("quantity").cast("double")).alias("quantity"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"),
        F.max(F.col("discount").cast("double")).alias("max_discount"),
        F.min(F.col("discount").cast("double")).alias("min_discount"),
        (F.sum(F.col("profit").cast("double")) / F.greatest(F.sum(F.abs(sales)), F.lit(1e-9))).alias(
            "profit_ratio"
        ),
        F.avg((F.col("profit") < 0).cast("double")).alias("loss_share"),
        F.avg(F.datediff("ship_date", "order_date").cast("double")).alias("avg_delay"),
        F.min("segment").alias("segment"),
        F.min("ship_mode").alias("ship_mode"),
        F.min("region").alias("region"),
        F.min("category").alias("category"),
    )


def labelled_orders(orders: DataFrame, returns_sheet: DataFrame) -> DataFrame:
    flags = returned_orders(returns_sheet).withColumn("label", F.lit(1.0))
    return order_features(orders).join(flags, "order_id", "left").fillna(0.0, ["label"])


def return_risk(orders: DataFrame, returns_sheet: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Score orders dated on or after ``cutoff`` with a model fitted on earlier orders."""
    data = labelled_orders(orders, returns_sheet)
    day = F.lit(cutoff).cast("date")
    train = data.where(F.col("order_date") < day)
    score = data.where(F.col("order_date") >= day)
    stages = [
        StringIndexer(inputCols=_CATEGORICAL, outputCols=[f"{c}_ix" for c in _CATEGORICAL],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in _CATEGORICAL],
                      outputCols=[f"{c}_oh" for c in _CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=_NUMERIC, outputCol="num", handleInvalid="keep"),
        StandardScaler(inputCol="num", outputCol="num_scaled"),
        VectorAssembler(inputCols=["num_scaled"] + [f"{c}_oh" for c in _CATEGORICAL],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train.fillna(0.0, _NUMERIC))
    scored = model.transform(score.fillna(0.0, _NUMERIC))
    return scored.select("order_id", vector_to_array("probability")[1].alias("risk"))


def run_return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk of recent orders from a model trained on older ones."""
    return return_risk(staged_orders(spark, folder), read_input(spark, folder, "returns_sheet"))

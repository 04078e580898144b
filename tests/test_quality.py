import pandas as pd
import pytest

from conftest import duck, rows_of, sql_rows
from tillstar.plans import quality, risk

SQL_CHECKED = [
    "customer_identity_groups", "customer_name_conflicts", "product_name_conflicts", "ship_delay_by_mode",
    "lines_without_geo_match", "return_rate_by_segment", "returned_sales_by_category",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, sf001, name):
    got = rows_of(getattr(quality, "run_" + name)(spark, sf001))
    assert got == sql_rows(duck(sf001), getattr(quality, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql_on_odd_rows(spark, odd, name):
    got = rows_of(getattr(quality, "run_" + name)(spark, odd))
    assert got == sql_rows(duck(odd), getattr(quality, name.upper() + "_SQL"))


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, name in pairs:
        a, b = find(("i", cid)), find(("n", name))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for cid, _ in pairs:
        groups.setdefault(find(("i", cid)), set()).add(cid)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, sf001, folder_name):
    folder = sf001.replace("sf0.01", folder_name)
    pairs = pd.read_parquet(f"{folder}/staged_orders.parquet")[["customer_id", "customer_name"]]
    pairs = pairs.dropna().drop_duplicates()
    want = _union_find_groups(list(pairs.itertuples(index=False, name=None)))
    got = {r[0]: (r[1], r[2]) for r in quality.run_customer_identity_groups(spark, folder).collect()}
    assert got == want


def test_identity_groups_follow_long_chains(spark):
    # a made-up chain of renames: id k shares a name with id k+1
    pairs = [(f"C{k:03d}", f"name{k}") for k in range(40)] + [(f"C{k + 1:03d}", f"name{k}") for k in range(39)]
    df = spark.createDataFrame(pairs, "customer_id string, customer_name string")
    got = {r[0]: (r[1], r[2]) for r in quality.customer_identity_groups(df).collect()}
    assert set(got.values()) == {("C000", 40)}


def test_profile_matches_pandas(spark, sf001):
    df = pd.read_parquet(f"{sf001}/staged_orders.parquet")
    got = {r["column_name"]: r for r in quality.run_staging_profile(spark, sf001).collect()}
    assert set(got) == set(df.columns)
    for c in df.columns:
        s = df[c]
        assert got[c]["nulls"] == int(s.isna().sum()), c
        assert got[c]["distinct"] == int(s.dropna().nunique()), c
    assert got["persone"]["min"] is None and got["persone"]["distinct"] == 0
    assert got["row_id"]["min"] == str(df.row_id.min())
    assert got["order_date"]["max"] == str(df.order_date.max())
    assert got["sales"]["max"] == str(df.sales.max())
    assert got["city"]["min"] == min(df.city)


def test_approximations_within_bounds(spark, sf001):
    df = pd.read_parquet(f"{sf001}/staged_orders.parquet")
    df["month"] = pd.to_datetime(df.order_date).dt.strftime("%Y-%m")
    exact = df.groupby("month").customer_id.nunique().to_dict()
    got = {r[0]: r[1] for r in quality.run_approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    for r in quality.run_sales_quantiles_by_segment(spark, sf001).collect():
        s = sorted(float(x) for x in df[df.segment == r["segment"]].sales)
        n = len(s)

        def q(p):
            import math

            return s[max(0, min(n - 1, math.ceil(p * n) - 1))]

        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[name]
            assert q(p - 0.01) <= v <= q(min(p + 0.01, 1.0)) or abs(v - q(p)) <= 0.05 * abs(q(p))


def test_return_risk_has_useful_ranking(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = risk.run_return_risk_model(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/staged_orders.parquet")
    returns = spark.read.parquet(f"{sf001}/returns_sheet.parquet")
    labels = risk.labelled_orders(orders, returns).select("order_id", "order_date", "label")
    joined = scored.join(labels, "order_id")
    assert scored.count() == labels.where("order_date >= date'2024-01-01'").count() == joined.count()
    assert joined.where("risk < 0 or risk > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(joined)
    assert auc >= 0.60


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, sf001, folder_name):
    folder = sf001.replace("sf0.01", folder_name)
    got = rows_of(quality.run_staging_profile(spark, folder))
    assert got == sql_rows(duck(folder), quality.STAGING_PROFILE_SQL)

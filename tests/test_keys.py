from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from tillstar.operators.keys import distinct_members, number_rows
from tillstar.plans import quality


def test_numbering_is_gap_free_and_partition_independent(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    results = []
    for parts in (1, 3, 17):
        df = number_rows(base.repartition(parts), "key", order_by=["k"])
        results.append(sorted((r["k"], r["key"]) for r in df.collect()))
    assert results[0] == results[1] == results[2]
    keys = [k for _, k in results[0]]
    assert keys == list(range(101, 101 + 5000))
    assert [k for k, _ in results[0]] == sorted(k for k, _ in results[0])


def test_numbering_without_order_is_a_permutation(spark):
    df = number_rows(spark.range(0, 1234).repartition(5), "key", start=1)
    keys = sorted(r["key"] for r in df.collect())
    assert keys == list(range(1, 1235))


def test_numbering_of_empty_input(spark):
    df = number_rows(spark.range(0, 0), "key", order_by=["id"])
    assert df.count() == 0


def test_surrogate_keys_match_sql(spark, sf001):
    got = rows_of(quality.run_surrogate_keys(spark, sf001))
    assert got == sql_rows(duck(sf001), quality.SURROGATE_KEYS_SQL)


def test_distinct_members_treat_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("a", "1"), (None, None), (None, None)], "x string, y string"
    )
    assert sorted(distinct_members(df, ["x", "y"]).collect(), key=repr) == sorted(
        [("a", None), ("a", "1"), (None, None)], key=repr
    )


def test_distinct_places_match_sql(spark, sf001):
    got = rows_of(quality.run_distinct_members(spark, sf001))
    assert got == sql_rows(duck(sf001), quality.DISTINCT_MEMBERS_SQL)


def test_numbering_counts_on_an_equivalent_source(spark):
    base = spark.range(0, 3000, numPartitions=4)
    derived = base.select((F.col("id") * 2).alias("twice"))
    keyed = number_rows(derived, "key", start=1, stable=True, count_source=base)
    assert sorted(r["key"] for r in keyed.collect()) == list(range(1, 3001))

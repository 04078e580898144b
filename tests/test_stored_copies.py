"""Jobs keep their copies of order lines compressed, and leave lines where they are if they can."""

import pytest

from tillstar.plans import corrections, load_jobs, members, salvage

JOBS = [
    load_jobs.run_ingest_orders,
    load_jobs.run_staging_buckets,
    load_jobs.run_conflicting_reloads,
    corrections.run_order_corrections,
    corrections.run_monthly_restatements,
    salvage.run_salvage_rejected_files,
]


@pytest.mark.parametrize("job", JOBS)
def test_order_lines_are_not_checkpointed(spark, sf0001, monkeypatch, job):
    frame, kept = type(spark.range(0)), []

    def checkpoint(self, *args, real=frame.checkpoint, **options):
        kept.append(self.schema.simpleString())
        return real(self, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    assert job(spark, sf0001).count() > 0
    assert not [schema for schema in kept if "product_name" in schema]


def test_lines_with_a_common_label_stay_where_they_are(spark):
    # labels made up for this test
    lines = spark.createDataFrame([(i, "Consumer" if i % 3 else "consumer ") for i in range(60)], "row_id long, segment string")
    unified = members.unify_labels(lines, columns=["segment"])
    assert {r.segment for r in unified.collect()} == {"Consumer"}
    assert "SortMergeJoin" not in unified._jdf.queryExecution().executedPlan().toString()


def test_lines_delivered_once_are_not_shuffled(spark, sf0001, monkeypatch):
    plans = {}

    def stored(df, purpose, real=corrections.stored):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan()
        return real(df, purpose)

    monkeypatch.setattr(corrections, "stored", stored)
    corrections.run_order_corrections(spark, sf0001)
    single = plans["correction-steps"].children().last().toString()
    assert "Window" not in single and "LeftOuter, (_block" in single

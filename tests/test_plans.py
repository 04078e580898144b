"""Physical plans: pruned scans, no cartesian joins, no Python stages, staging never shuffled."""

import contextlib
import io

from tillstar.operators.keyed_load import rows_to_insert
from tillstar.plans import loads, reports, star
from tillstar.plans.reports import staged_orders
from tillstar.sources.tables import Warehouse


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas"]


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(reports.margin_by_segment(staged_orders(spark, sf001)))
    assert "ReadSchema: struct<segment:string,sales:decimal(20,4),profit:decimal(20,4)>" in plan
    assert "HashAggregate" in plan
    assert not any(f in plan for f in FORBIDDEN)


def test_fact_joins_are_broadcast_and_keep_staging_unshuffled(spark, sf001):
    orders = staged_orders(spark, sf001)
    w = Warehouse.fresh(spark, "plan_star")
    star.refresh_star(orders, w)
    dims = {n: w.read(star.STAR_TABLES[n]) for n in ("customer_dim", "shipping_dim", "geo_dim", "product_dim")}
    fact = star.sales_fact(orders, dims["customer_dim"], dims["shipping_dim"], dims["geo_dim"],
                           dims["product_dim"])
    plan = plan_of(fact)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 5
    assert not any(f in plan for f in FORBIDDEN)
    # the only exchanges are over the counts per file, never over the lines
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "_ts_part" in line


def test_keyed_load_probes_staging_key_column_only(spark, sf001):
    staged = staged_orders(spark, sf001)
    batch = loads.conform_sheet_rows(spark.read.parquet(f"{sf001}/sheet_orders.parquet"))
    plan = plan_of(rows_to_insert(batch, staged, ["row_id"], ["exported_at", "source_file", "sheet_row"]))
    assert "ReadSchema: struct<row_id:bigint>" in plan
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan
    assert not any(f in plan for f in FORBIDDEN)

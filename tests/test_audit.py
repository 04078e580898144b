import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from tillstar.functions import hhmmss, json_object, json_string
from tillstar.operators import audit
from tillstar.plans import audit_log
from tillstar.schemas import RUN_EVENT_SCHEMA


def test_json_text_escapes_like_json_dumps(spark):
    # made-up messages with quotes, a backslash, a line break and Cyrillic text
    texts = ['null value in column "order_date"', "a\\b", "line one\nline two", "Файл не найден: «x»"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(json_string(F.col("t"))).collect()]
    assert got == [json.dumps(t, ensure_ascii=False) for t in texts]
    obj = df.select(
        json_object(F.array(F.struct(F.lit("error").alias("key"), F.col("t").alias("value"))))
    ).collect()
    assert [r[0] for r in obj] == [json.dumps({"error": t}, ensure_ascii=False) for t in texts]


def test_hhmmss_truncates_and_wraps(spark):
    df = spark.createDataFrame([(3.99,), (70.0,), (86399.9,), (86400.0,), (90061.5,), (None,)], "s double")
    got = [r[0] for r in df.select(hhmmss(F.col("s"))).collect()]
    assert got == ["00:00:03", "00:01:10", "23:59:59", "00:00:00", "01:01:01", None]


def _event(eid, job, day, step, no, seconds, status="success", rows=None, msg=None, logged=0):
    t = dt.datetime(2024, 7, day, 8, 0, 0)
    return (eid, job, f"{job}_job", dt.date(2024, 7, day), step, no, t, seconds, status, rows, msg,
            t + dt.timedelta(minutes=logged))


def test_folds_with_retries_duplicates_and_late_events(spark):
    events = [
        _event(1, 1001, 1, "check_pk", 1, 3.2),
        _event(2, 1001, 1, "insert_data", 2, 70.9, rows=10),
        _event(2, 1001, 1, "insert_data", 2, 70.9, rows=10),  # delivered twice
        _event(3, 1001, 2, "check_pk", 1, 1.0),
        _event(4, 1001, 2, "insert_data", 2, 5.0, "error", msg='bad "x"'),
        _event(5, 1001, 2, "insert_data", 2, 6.0, rows=12, logged=30),  # retried, later
        _event(6, 1002, 1, "create_dim", 1, None),
        _event(7, 1002, 1, "create_fact", 2, 2.0, "error", msg=None),
        _event(8, 1002, 1, "create_dim", 1, 1.0, "error", msg="first"),
    ]
    df = spark.createDataFrame(events, RUN_EVENT_SCHEMA)
    status = {(r["job_id"], r["run_date"].day): r["etl_status"] for r in audit.run_status_json(df).collect()}
    assert status[(1001, 1)] == '{"check_pk": "00:00:03", "insert_data": "00:01:10"}'
    assert status[(1001, 2)] == '{"check_pk": "00:00:01", "insert_data": "00:00:06"}'
    assert status[(1002, 1)] == '{"error": " "}'
    latest = {r["job_id"]: r for r in audit.latest_run_rows(df).collect()}
    assert latest[1001]["rows_count"] == 12 and latest[1001]["errore"] == " "
    assert latest[1002]["rows_count"] == 0 and latest[1002]["etl_status"] == '{"error": " "}'
    errors = audit.run_error_events(df).collect()
    assert [(r["job_id"], r["step"]) for r in errors] == [(1002, "create_fact")]
    stats = {(r["job_id"], r["step"]): r for r in audit.run_duration_stats(df).collect()}
    assert stats[(1001, "insert_data")]["runs"] == 2
    assert stats[(1001, "insert_data")]["total_seconds"] == 76.9
    assert (1002, "create_dim") in stats and stats[(1002, "create_dim")]["runs"] == 1


def test_duration_stats_and_lookup_match_sql(spark, sf001):
    con = duck(sf001)
    assert rows_of(audit_log.run_run_duration_stats(spark, sf001)) == sql_rows(con, audit_log.RUN_DURATION_STATS_SQL)
    assert rows_of(audit_log.run_job_lookup(spark, sf001)) == sql_rows(con, audit_log.JOB_LOOKUP_SQL)


def test_latest_row_per_job_from_table(spark, sf001):
    events = spark.read.parquet(f"{sf001}/run_events.parquet")
    latest = audit_log.run_run_log_upsert(spark, sf001).collect()
    assert len(latest) == events.select("job_id").distinct().count()
    for r in latest:
        parsed = json.loads(r["etl_status"])
        assert isinstance(parsed, dict)
        if "error" in parsed:
            assert r["rows_count"] == 0 and parsed["error"] == r["errore"]
        else:
            assert r["errore"] == " "


import pytest


@pytest.mark.parametrize("name", ["run_status_json", "run_error_events", "run_log_upsert", "missed_daily_runs"])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_audit_folds_match_sql(spark, sf001, folder_name, name):
    folder = sf001.replace("sf0.01", folder_name)
    got = rows_of(getattr(audit_log, "run_" + name)(spark, folder))
    assert got == sql_rows(duck(folder), getattr(audit_log, name.upper() + "_SQL"))


def test_missed_days(spark):
    events = [
        _event(1, 1, 1, "s", 1, 1.0, "error"),  # the first run failed
        _event(2, 1, 3, "s", 1, 1.0),
        _event(3, 1, 4, "s", 1, 1.0, "error"),
        _event(4, 1, 4, "s", 1, 1.0, logged=5),  # its retry succeeded
        _event(5, 1, 7, "s", 1, 1.0, "error"),
        _event(6, 2, 8, "s", 1, 1.0),
        _event(7, 3, 7, "s", 1, 1.0),
        _event(8, 3, 8, "s", 1, 1.0),
    ]
    df = spark.createDataFrame(events, RUN_EVENT_SCHEMA)
    got = [(r[0], r[1].day, r[2].day, r[3], r[4]) for r in audit.missed_runs(df).collect()]
    assert sorted(got) == [(1, 1, 2, 2, 1), (1, 5, 8, 4, 1)]
    assert audit.missed_runs(df.limit(0)).collect() == []

"""The run audit log: event history plus a latest-run view per job.

Jobs append one event per finished step to ``etl.run_events`` (history is
never rewritten).  The one-row-per-job view that operators look at
(``latest_run_rows``) is derived from that history, so late, repeated and
retried events are handled by the fold rules in ``tillstar.operators.audit``.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import time

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import audit
from tillstar.schemas import RUN_EVENT_SCHEMA
from tillstar.sources.tables import Warehouse, read_input

EVENTS_TABLE = "etl.run_events"
_ids = itertools.count()


class RunLog:
    """Appends audit events for job runs to a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        warehouse.declare(EVENTS_TABLE, RUN_EVENT_SCHEMA)

    def events(self) -> DataFrame:
        return self.warehouse.read_appended(EVENTS_TABLE)

    def record(
        self,
        job_id: int,
        command: str,
        steps: list[tuple[str, float]],
        rows_count: int | None,
        error: BaseException | None,
        failed_step: str | None = None,
    ) -> None:
        """Append one event per step; a failure adds an error event with its message."""
        now = _dt.datetime.now()
        run_date = now.date()
        base = time.time_ns() // 1000 * 100
        rows = []
        started = now - _dt.timedelta(seconds=sum(s for _, s in steps))
        for i, (name, seconds) in enumerate(steps, start=1):
            last = i == len(steps) and error is None
            rows.append(
                (base + next(_ids), job_id, command, run_date, name, i, started, float(seconds),
                 "success", rows_count if last else None, None, now)
            )
            started += _dt.timedelta(seconds=seconds)
        if error is not None:
            rows.append(
                (base + next(_ids), job_id, command, run_date, failed_step or "failed_step",
                 len(steps) + 1, started, None, "error", None, str(error), now)
            )
        self.warehouse.append(
            EVENTS_TABLE, self.warehouse.spark.createDataFrame(rows, RUN_EVENT_SCHEMA)
        )

    def recorder(self, job_id: int, command: str):
        """Callback ``(steps, rows_count, error, failed_step)`` for jobs that time their steps."""

        def _record(steps, rows_count, error, failed_step):
            self.record(job_id, command, steps, rows_count, error, failed_step)

        return _record

    def latest(self) -> DataFrame:
        return audit.latest_run_rows(self.events())


# ------------------------------------------------------------- entries
def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "run_events")


def run_run_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-run row per job, kept as a view over the appended event history."""
    warehouse = Warehouse.fresh(spark, "run_log")
    log = RunLog(warehouse)
    warehouse.append(EVENTS_TABLE, _events(spark, folder))
    return log.latest()


def run_run_status_json(spark: SparkSession, folder: str) -> DataFrame:
    """Status JSON of every run in the folder's audit events."""
    return audit.run_status_json(_events(spark, folder))


def run_run_error_events(spark: SparkSession, folder: str) -> DataFrame:
    """An error audit entry for every failed run in the folder's audit events."""
    return audit.run_error_events(_events(spark, folder))


def run_run_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded durations per job and step over the folder's audit events."""
    return audit.run_duration_stats(_events(spark, folder))


def run_job_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The audit events of the Orders load (job 1001), each once."""
    return audit.job_events(_events(spark, folder), 1001)


def run_missed_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Days without a successful run per job, to be run again."""
    return audit.missed_runs(_events(spark, folder))


JOB_LOOKUP_SQL = """
select distinct * from run_events where job_id = 1001
"""

RUN_DURATION_STATS_SQL = """
with ev as (select distinct on (event_id) * from run_events),
outcome as (
  select * from (
    select *, row_number() over (partition by job_id, run_date, step
                                 order by logged_at desc, event_id desc) as rn
    from ev) where rn = 1)
select job_id, step, count(*) as runs,
       cast(sum(cast(seconds as decimal(38,9))) as double) as total_seconds, max(seconds) as max_seconds
from outcome where seconds is not null group by job_id, step
"""

# Each run's outcome per step, its status JSON and its error (shared by the audit oracles).
_RUNS_SQL = """
ev as (select distinct on (event_id) * from run_events),
o as (
  select * exclude (rn) from (
    select *, row_number() over (partition by job_id, run_date, step order by logged_at desc, event_id desc) as rn
    from ev) where rn = 1),
hms as (
  select *, case when seconds is null then null else
    lpad(cast((((floor(seconds)::bigint % 86400) + 86400) % 86400) // 3600 as varchar), 2, '0') || ':' ||
    lpad(cast(((((floor(seconds)::bigint % 86400) + 86400) % 86400) % 3600) // 60 as varchar), 2, '0') || ':' ||
    lpad(cast((((floor(seconds)::bigint % 86400) + 86400) % 86400) % 60 as varchar), 2, '0') end as hhmmss
  from o),
steps as (
  select job_id, run_date,
    bool_or(status = 'error') as failed,
    arg_max(step, row(step_no, step)) filter (where status = 'error') as failed_step,
    arg_max(message, row(step_no, step)) filter (where status = 'error') as failed_message,
    '{' || string_agg(to_json(step) || ': ' || coalesce(to_json(hhmmss), 'null'), ', ' order by step_no, step) || '}'
      as durations
  from hms group by job_id, run_date),
facts as (
  select job_id, run_date,
    arg_max(command, row(logged_at, event_id)) as command,
    arg_max(rows_count, row(logged_at, event_id)) filter (where rows_count is not null) as last_rows
  from ev group by job_id, run_date),
runs as (
  select s.job_id, s.run_date, s.failed,
    case when s.failed then s.failed_step end as step,
    case when s.failed then coalesce(s.failed_message, ' ') else ' ' end as errore,
    case when s.failed then '{"error": ' || to_json(coalesce(s.failed_message, ' ')) || '}' else s.durations end
      as etl_status,
    f.command,
    case when s.failed then 0 else coalesce(f.last_rows, 0) end as rows_count
  from steps s join facts f using (job_id, run_date))
"""

RUN_STATUS_JSON_SQL = f"with {_RUNS_SQL} select job_id, run_date, etl_status from runs"

RUN_ERROR_EVENTS_SQL = f"""
with {_RUNS_SQL}
select job_id, run_date, step, errore, cast(0 as bigint) as rows_count, etl_status from runs where failed
"""

RUN_LOG_UPSERT_SQL = f"""
with {_RUNS_SQL}
select job_id, command, rows_count, errore, etl_status from (
  select *, row_number() over (partition by job_id order by run_date desc) as rn from runs) where rn = 1
"""

# Lists every due day and joins neighbouring ones without a success.
MISSED_DAILY_RUNS_SQL = f"""
with {_RUNS_SQL},
due as (
  select job_id, unnest(generate_series(min(run_date), (select max(run_date) from run_events), interval 1 day))::date as day
  from run_events group by job_id),
missed as (
  select due.job_id, day, coalesce(failed, false) as failed
  from due left join runs on runs.job_id = due.job_id and run_date = day where failed is distinct from false),
numbered as (select *, day - row_number() over (partition by job_id order by day)::int as stretch from missed)
select job_id, min(day) as missed_from, max(day) as missed_to, count(*) as days, count(*) filter (where failed) as failed_days
from numbered group by job_id, stretch
"""

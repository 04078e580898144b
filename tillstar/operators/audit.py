"""Folding job audit events into run results.

Events arrive late, twice, or retried.  The rules:

* an event counts once per ``event_id`` (repeated deliveries are copies);
* a run is ``(job_id, run_date)``;
* a step's *outcome* is its latest event by ``(logged_at, event_id)``, so a
  retried step keeps its last result;
* a run failed when some outcome has status ``error``; its error is the
  message of the failed step with the greatest ``step_no`` (' ' when empty).

Every fold is an aggregate keyed by run or job.  The per-run step list is
bounded by the job's step count, so collecting it into one array is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import hhmmss, json_object, json_string

RUN = ["job_id", "run_date"]
_LATEST = ["logged_at", "event_id"]


def unique_events(events: DataFrame) -> DataFrame:
    """One event per ``event_id``."""
    return events.dropDuplicates(["event_id"])


def step_outcomes(events: DataFrame) -> DataFrame:
    """Latest event per (job_id, run_date, step)."""
    cols = [c for c in events.columns if c not in ("job_id", "run_date", "step")]
    latest = F.max_by(F.struct(*cols), F.struct(*_LATEST)).alias("o")
    return (
        unique_events(events)
        .groupBy("job_id", "run_date", "step")
        .agg(latest)
        .select("job_id", "run_date", "step", "o.*")
    )


def _error_text(message: Column) -> Column:
    return F.coalesce(message, F.lit(" "))


def run_results(events: DataFrame) -> DataFrame:
    """One row per run with its status JSON, error text and failed step.

    Columns: job_id, run_date, failed, step (failed step or null), errore,
    etl_status, command (of the run's latest event), rows_count (latest
    non-null, 0 when none or when the run failed).
    """
    ev = unique_events(events)
    outcomes = step_outcomes(ev)
    steps = outcomes.groupBy(*RUN).agg(
        F.array_sort(
            F.collect_list(F.struct("step_no", "step", "seconds", "status", "message"))
        ).alias("steps")
    )
    facts = ev.groupBy(*RUN).agg(
        F.max(F.struct("logged_at", "event_id", "command")).alias("_last"),
        F.max(
            F.when(
                F.col("rows_count").isNotNull(), F.struct("logged_at", "event_id", "rows_count")
            )
        ).alias("_last_rows"),
    )
    errors = F.filter("steps", lambda s: s["status"] == "error")
    failed_step = F.array_max(errors)
    durations = json_object(
        F.transform(
            "steps",
            lambda s: F.struct(s["step"].alias("key"), hhmmss(s["seconds"]).alias("value")),
        )
    )
    errore = _error_text(failed_step["message"])
    failed = F.size(errors) > 0
    return steps.join(facts, RUN).select(
        *RUN,
        failed.alias("failed"),
        F.when(failed, failed_step["step"]).alias("step"),
        F.when(failed, errore).otherwise(F.lit(" ")).alias("errore"),
        F.when(failed, F.concat(F.lit('{"error": '), json_string(errore), F.lit("}")))
        .otherwise(durations)
        .alias("etl_status"),
        F.col("_last.command").alias("command"),
        F.when(failed, F.lit(0).cast("long"))
        .otherwise(F.coalesce(F.col("_last_rows.rows_count"), F.lit(0).cast("long")))
        .alias("rows_count"),
    )


def run_status_json(events: DataFrame) -> DataFrame:
    """JSON status per run: step name to HH:MM:SS, or an error object."""
    return run_results(events).select(*RUN, "etl_status")


def run_error_events(events: DataFrame) -> DataFrame:
    """An error audit entry for each failed run."""
    return (
        run_results(events)
        .where("failed")
        .select(*RUN, "step", "errore", F.lit(0).cast("long").alias("rows_count"), "etl_status")
    )


def latest_run_rows(events: DataFrame) -> DataFrame:
    """One audit row per job: the results of its run with the greatest run_date."""
    runs = run_results(events)
    latest = runs.groupBy("job_id").agg(
        F.max_by(F.struct("command", "rows_count", "errore", "etl_status"), "run_date").alias("r")
    )
    return latest.select("job_id", "r.command", "r.rows_count", "r.errore", "r.etl_status")


def run_duration_stats(events: DataFrame) -> DataFrame:
    """Per job and step: outcomes with a duration, their total and longest seconds."""
    return (
        step_outcomes(events)
        .where(F.col("seconds").isNotNull())
        .groupBy("job_id", "step")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            # summed as decimals so the total does not depend on row order
            F.sum(F.col("seconds").cast("decimal(38,9)")).cast("double").alias("total_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def job_events(events: DataFrame, job_id: int) -> DataFrame:
    """The audit events of one job, each event once."""
    return unique_events(events.where(F.col("job_id") == F.lit(job_id)))


def missed_runs(events: DataFrame) -> DataFrame:
    """Unbroken stretches of days on which a daily job had no successful run.

    Every job is due each day from its first run to the last run of any job.  ``failed_days``
    counts the days with a failed run; on the others there was none.  A job's runs are split at
    its successes, so no row is made for a day without a run.
    """
    runs = step_outcomes(events).groupBy(*RUN).agg((F.count_if(F.col("status") == "error") > 0).alias("failed"))
    in_order = Window.partitionBy("job_id").orderBy("run_date")
    successes = F.count_if(~F.col("failed")).over(in_order).alias("successes")
    stretches = runs.select(*RUN, "failed", successes).groupBy("job_id", "successes").agg(
        F.min("run_date").alias("first"),
        F.max(F.when(~F.col("failed"), F.col("run_date"))).alias("success"),
        F.count_if("failed").alias("failed_days"),
    )
    last_day = F.lit(events.agg(F.max("run_date")).first()[0]).cast("date")
    next_success = F.lead("success").over(Window.partitionBy("job_id").orderBy("successes"))
    missed = stretches.select(
        "job_id",
        F.coalesce(F.date_add("success", 1), "first").alias("missed_from"),
        F.coalesce(F.date_sub(next_success, 1), last_day).alias("missed_to"),
        "failed_days",
    )
    days = (F.datediff("missed_to", "missed_from") + 1).cast("long").alias("days")
    return missed.select("job_id", "missed_from", "missed_to", days, "failed_days").where("days > 0")

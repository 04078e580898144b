"""The latest-run audit row per job, maintained from a stream of audit events.

Each micro-batch appends the events whose ``event_id`` is not yet in the
history table (so a repeated delivery or a replayed batch adds nothing),
then recomputes the latest-run row of only the jobs the batch names, from
their history, and republishes the small per-job table.  A batch that was stopped
after its append is replayed with the same jobs, so their rows still get published.  A late event
therefore changes a job's row when it belongs to the latest run or starts
a later one, exactly as the batch fold over all events would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.audit import latest_run_rows
from tillstar.operators.keyed_load import stored_keys_among
from tillstar.schemas import RUN_EVENT_SCHEMA
from tillstar.sources.tables import Warehouse

HISTORY_TABLE = "etl.run_events"
LATEST_TABLE = "etl.logs"
LATEST_SCHEMA = "job_id bigint, command string, rows_count bigint, errore string, etl_status string"


def run_event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 2) -> DataFrame:
    return (
        spark.readStream.schema(RUN_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def start_run_log_stream(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    warehouse.declare(HISTORY_TABLE, RUN_EVENT_SCHEMA)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        events = batch.dropDuplicates(["event_id"])
        history = warehouse.read_appended(HISTORY_TABLE)
        held = stored_keys_among(history, events, ["event_id"])
        new = events.join(held, "event_id", "left_anti").checkpoint()
        warehouse.append(HISTORY_TABLE, new)
        touched = events.select("job_id").distinct()
        history = warehouse.read_appended(HISTORY_TABLE)
        fresh = latest_run_rows(history.join(touched, "job_id", "left_semi"))
        if warehouse.current_version(LATEST_TABLE) is None:
            old = spark.createDataFrame([], LATEST_SCHEMA)
        else:
            old = warehouse.read(LATEST_TABLE)
        merged = old.join(touched, "job_id", "left_anti").unionByName(fresh).checkpoint()
        warehouse.replace(LATEST_TABLE, merged)

    writer = (
        run_event_stream(spark, landing)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_rows(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(LATEST_TABLE).select(F.col("job_id"), "command", "rows_count", "errore", "etl_status")

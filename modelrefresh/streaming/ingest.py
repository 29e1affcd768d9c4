"""Streaming ingest of the job service's status events.

Events arrive in arrival order, out of order in event time, and are
redelivered as exact copies. The ingest keeps one row per ``event_id``: a
watermark on the event time bounds the de-duplication state by the allowed
lateness. The file sink and the checkpoint make the table contents
exactly-once across stops and restarts: a restarted query replays only
uncommitted micro-batches and the sink ignores files of uncommitted ones.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelrefresh.plans.settings import STREAM_LATENESS_S
from modelrefresh.session import state_dir
from modelrefresh.sources.schemas import STATUS_EVENTS
from modelrefresh.sources.store import committed_children, is_folder, write_once

EVENT_COLUMNS = [f.name for f in STATUS_EVENTS.fields]


def stream_table(spark: SparkSession, root: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream with its declared schema.

    The table is one file, or a folder of part files ``<root>/<name>.parquet/``
    or ``<root>/<name>/``, as a landing folder is; new files are picked up as
    they arrive.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for folder in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if is_folder(spark, folder):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def deduplicated_events(events: DataFrame, lateness_s: int = STREAM_LATENESS_S) -> DataFrame:
    """Events once per ``event_id``, with de-duplication state bounded by the lateness."""
    return (events.withWatermark("ts", f"{lateness_s} seconds")
            .dropDuplicatesWithinWatermark(["event_id"]))


def start_ingest(events: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 lateness_s: int = STREAM_LATENESS_S) -> StreamingQuery:
    """Append de-duplicated events to the Parquet table at ``table``."""
    writer = (deduplicated_events(events, lateness_s).select(EVENT_COLUMNS).writeStream
              .format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()


def _paths(spark: SparkSession, root: str, job: str, *params) -> tuple[str, str]:
    base = state_dir(spark, job, root, *params)
    return f"{base}/table", f"{base}/checkpoint"


def ingest_status_events_stream(spark: SparkSession, root: str,
                                lateness_s: int = STREAM_LATENESS_S) -> DataFrame:
    """Append the status events to an events table, each event once, and return the table."""
    table, checkpoint = _paths(spark, root, "ingest", lateness_s)
    start_ingest(stream_table(spark, root, "status_events", STATUS_EVENTS), table, checkpoint,
                 lateness_s=lateness_s).awaitTermination()
    return spark.read.schema(STATUS_EVENTS).parquet(table)


def stop_midway(query: StreamingQuery, wait_s: float = 30.0) -> None:
    """Stop a running query once it has started work, as a lost driver would."""
    deadline = time.monotonic() + wait_s
    while time.monotonic() < deadline and query.isActive:
        status = query.status
        if status.get("isTriggerActive") or query.lastProgress:
            break
        time.sleep(0.05)
    query.stop()


def ingest_status_events_restart(spark: SparkSession, root: str,
                                 lateness_s: int = STREAM_LATENESS_S) -> DataFrame:
    """Stop the ingest while it works, restart it from its checkpoint, and check the table.

    The table after the restart must hold every distinct event exactly once.
    """
    table, checkpoint = _paths(spark, root, "ingest-restart", lateness_s)
    events = stream_table(spark, root, "status_events", STATUS_EVENTS)
    stop_midway(start_ingest(events, table, checkpoint, available_now=False,
                             lateness_s=lateness_s))
    start_ingest(stream_table(spark, root, "status_events", STATUS_EVENTS), table, checkpoint,
                 lateness_s=lateness_s).awaitTermination()
    result = spark.read.schema(STATUS_EVENTS).parquet(table)
    n, n_ids = result.agg(F.count("*"), F.count_distinct("event_id")).first()
    if n != n_ids:
        raise AssertionError(f"restart wrote {n - n_ids} events twice")
    return result


def current_status(events: DataFrame, lateness_s: int = STREAM_LATENESS_S) -> DataFrame:
    """Streaming current status per run: the event with the greatest ``(ts, seq)``.

    A late event with an older ``(ts, seq)`` never replaces a newer status,
    and a redelivery is counted once.
    """
    last = F.max_by(F.struct("status", "ts"), F.struct("ts", "seq", "event_id"))
    return (deduplicated_events(events, lateness_s).groupBy("run_name")
            .agg(last.alias("last"), F.count("*").alias("n_events"))
            .select("run_name", "last.status", "last.ts", "n_events"))


def _batch_writer(spark: SparkSession, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch finds its committed output and writes nothing.
        write_once(spark, f"{table}/batch={batch_id:012d}",
                   lambda: batch.withColumn("batch", F.lit(batch_id).cast("bigint")))
    return write


def read_current_status(spark: SparkSession, table: str) -> DataFrame:
    """The current-status table: each run's row from the latest batch that updated it."""
    parts = committed_children(spark, table)
    if not parts:
        return spark.createDataFrame([], "run_name string, status string, ts timestamp, n_events long")
    rows = spark.read.parquet(*parts)
    latest = F.max_by(F.struct("status", "ts", "n_events"), F.col("batch"))
    return rows.groupBy("run_name").agg(latest.alias("r")).select(
        "run_name", "r.status", "r.ts", "r.n_events")


def latest_run_status_stream(spark: SparkSession, root: str,
                             lateness_s: int = STREAM_LATENESS_S) -> DataFrame:
    """Keep each run's current status up to date from the event stream; return the table.

    The aggregation state lives in the checkpoint; every micro-batch's
    updated rows are written once, and the table view takes each run's row
    from the latest batch.
    """
    base = state_dir(spark, "current-status", root, lateness_s)
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    events = stream_table(spark, root, "status_events", STATUS_EVENTS)
    (current_status(events, lateness_s).writeStream.outputMode("update")
     .option("checkpointLocation", checkpoint)
     .foreachBatch(_batch_writer(spark, table))
     .trigger(availableNow=True).start().awaitTermination())
    return read_current_status(spark, table)

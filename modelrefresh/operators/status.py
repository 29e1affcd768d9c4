"""Run status rebuilt from the job service's status events.

Events are stored in arrival order, redelivered as exact copies, and may
arrive days late. A run's status at time ``T`` is that of its event with the
greatest ``(ts, seq)`` among those with ``ts <= T``; a run with no such event
has not started. Exact copies never change which status that is, so the
as-of reads need no de-duplication; counts of events do.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrefresh.functions.assets import utc
from modelrefresh.sources.store import materialize

NOT_STARTED = "NotStarted"
COMPLETED = "Completed"
FAILED = "Failed"


def event_order() -> Column:
    """The order of a run's events: time, then the service's sequence, then id."""
    return F.struct(F.col("ts"), F.col("seq"), F.col("event_id"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id; redeliveries are exact copies."""
    return events.dropDuplicates(["event_id"])


def status_as_of(events: DataFrame, at: datetime) -> DataFrame:
    """Per run, the status in effect at ``at`` and the time it took effect.

    Events after ``at`` are ignored even when they were received earlier.
    The arg-max is aggregated partially on the map side, so a run with many
    heartbeats is reduced before the shuffle.
    """
    last = F.max_by(F.struct(F.col("status"), F.col("ts")), event_order())
    return (events.where(F.col("ts") <= F.lit(utc(at)))
            .groupBy("run_name").agg(last.alias("last"))
            .select("run_name", F.col("last.status").alias("status"),
                    F.col("last.ts").alias("since")))


def pending_runs(wave_runs: DataFrame, events: DataFrame, at: datetime) -> DataFrame:
    """One poll of all open waves: every wave run not completed at ``at``, with its status then.

    Failed runs stay in the list; events that took effect after ``at`` are
    ignored even if they were received before it.
    """
    members = wave_runs.where(F.col("started_at") <= F.lit(utc(at))).select("wave_id", "run_name").distinct()
    return (members.join(status_as_of(events, at), "run_name", "left")
            .select("wave_id", "run_name", F.coalesce(F.col("status"), F.lit(NOT_STARTED)).alias("status"))
            .where(F.col("status") != COMPLETED))


# A run is busy with more events than this, and than this fraction of all events.
BUSY_EVENTS = 100_000
MOST_BUSY_RUNS = 2_000
# The history of a busy run is cut at so many quantiles of its event times.
CUTS = 100


def busy_runs(events: DataFrame, busy_events: int = BUSY_EVENTS) -> DataFrame:
    """Runs whose events are too many for one task: ``run_name, n_events, least``.

    ``least`` is the number of events above which a run is busy. It grows with
    all events, so there are never more than ``MOST_BUSY_RUNS`` such runs and
    the result can be broadcast at any scale.
    """
    least = F.lit(max(busy_events, events.count() // MOST_BUSY_RUNS))
    return (events.groupBy("run_name").agg(F.count("*").alias("n_events"))
            .where(F.col("n_events") > least).withColumn("least", least))


def status_intervals(events: DataFrame, busy_events: int = BUSY_EVENTS) -> DataFrame:
    """Each run's timeline as intervals of unchanged status.

    Consecutive events with one status merge, so heartbeats vanish. A run
    may hold any share of all events, so no step sorts a busy run in one
    task: its history is cut into chunks at quantiles of its event times,
    which hold about as many events each. Islands of one status are numbered
    inside each chunk and written, one row per island; per-run offsets over
    the (few) chunks then stitch them together, joining an island that
    continues the previous chunk's last one.
    """
    ev = distinct_events(events).select("run_name", "status", "ts", "seq", "event_id")
    busy = F.broadcast(busy_runs(events, busy_events).select("run_name"))
    cuts = (events.join(busy, "run_name", "left_semi").groupBy("run_name")
            .agg(F.percentile_approx(F.unix_micros("ts"), [i / CUTS for i in range(1, CUTS)]).alias("cuts")))
    earlier = F.filter("cuts", lambda cut: cut < F.unix_micros("ts"))
    chunked = (ev.join(F.broadcast(cuts), "run_name", "left")
               .select("run_name", "status", "ts", "seq", "event_id",
                       F.when(F.col("cuts").isNull(), 0).otherwise(F.size(earlier)).alias("chunk"))
               .repartition("run_name", "chunk"))
    in_chunk = Window.partitionBy("run_name", "chunk").orderBy("ts", "seq", "event_id")
    changed = F.coalesce(F.lag("status").over(in_chunk) != F.col("status"), F.lit(True)).cast("int")
    numbered = chunked.withColumn("_new", changed).withColumn("local_no", F.sum("_new").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    by_island = Window.partitionBy("run_name", "chunk").orderBy("local_no")
    islands = materialize(
        numbered.groupBy("run_name", "chunk", "local_no")
        .agg(F.first("status").alias("status"), F.min("ts").alias("from_ts"), F.count("*").alias("n_events"))
        .withColumn("next_ts", F.lead("from_ts").over(by_island)), "status-islands")
    chunks = islands.groupBy("run_name", "chunk").agg(
        F.max("local_no").alias("n_local"), F.min_by("status", "local_no").alias("first_status"),
        F.max_by("status", "local_no").alias("last_status"), F.min("from_ts").alias("first_ts"))
    by_chunk = Window.partitionBy("run_name").orderBy("chunk")
    merge = F.coalesce(F.lag("last_status").over(by_chunk) == F.col("first_status"),
                       F.lit(False)).cast("bigint")
    offsets = (chunks.withColumn("merge", merge)
               .withColumn("offset", F.coalesce(F.sum(F.col("n_local") - F.col("merge")).over(
                   by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("next_first_ts", F.lead("first_ts").over(by_chunk))
               .withColumn("next_merges", F.coalesce(F.lead("merge").over(by_chunk), F.lit(0)))
               .select("run_name", "chunk", "n_local", "merge", "offset", "next_first_ts", "next_merges"))
    # A chunk's last island ends where the next chunk starts, unless that one continues it.
    to_ts = (F.when(F.col("local_no") < F.col("n_local"), F.col("next_ts"))
             .when(F.col("next_merges") == 0, F.col("next_first_ts")))
    return (islands.join(offsets, ["run_name", "chunk"])
            .withColumn("interval_no",
                        (F.col("offset") + F.col("local_no") - F.col("merge")).cast("bigint"))
            .groupBy("run_name", "interval_no")
            .agg(F.first("status").alias("status"), F.min("from_ts").alias("from_ts"),
                 F.max(to_ts).alias("to_ts"), F.sum("n_events").alias("n_events"))
            .select("run_name", "interval_no", "status", "from_ts", "to_ts", "n_events"))


def recovered_runs(events: DataFrame) -> DataFrame:
    """Runs with a Failed event followed later by a Completed event.

    Two aggregations by run: the first Failed event and the Failed count,
    then the first Completed event after it. Both are partial aggregates,
    and the second reuses the partitioning of the first.
    """
    ev = distinct_events(events)
    order = F.struct("ts", "seq", "event_id")
    first_failed = (ev.where(F.col("status") == FAILED).groupBy("run_name")
                    .agg(F.min(order).alias("ff"), F.count("*").alias("n_failed_events")))
    completions = ev.where(F.col("status") == COMPLETED).select("run_name", order.alias("c"))
    return (completions.join(first_failed, "run_name")
            .where(F.col("c") > F.col("ff"))
            .groupBy("run_name")
            .agg(F.min("ff").alias("ff"), F.min("c").alias("c"),
                 F.first("n_failed_events").alias("n_failed_events"))
            .select("run_name", F.col("ff.ts").alias("first_failed_ts"),
                    F.col("c.ts").alias("completed_ts"), "n_failed_events"))

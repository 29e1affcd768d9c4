"""Live wave monitoring over the status-event stream.

The monitor applies the wait-loop rules of
:mod:`modelrefresh.operators.waves` to a stream, per wave, with
``applyInPandasWithState``. Every wave has its own timeout and poll delay.
These feeds meet:

* the job service's status events, joined with the static wave membership,
  which also gives each event its first poll; events past the wave's last
  poll are dropped there;
* one start record per submitted wave, naming its runs and wait settings, and
  the events that were stored before the monitor knew the wave;
* optional clock records that move event time forward when no events flow;
* the waves that a run closed when it had read all events.

A watermark over the events and clock records (the allowed lateness behind
the greatest event time seen) decides what is final; the other records join
above it, so starts published ahead of their events never move it. An event
older than the watermark is dropped, so a poll before the watermark can no
longer change. A wave is emitted once its settling poll, or its deadline, is
behind the watermark; a timer at the next poll that could decide it wakes it
up when no event of its own arrives. After the verdict the wave keeps a marker
until its deadline passes, and later events of the wave are ignored, so a
verdict is never emitted twice. A wave with no events is closed at its
deadline by its start record alone, and a wave without valid settings is
``Invalid`` at once. The state of a wave holds the last event per run and
poll up to the deadline, so it stays small.

A monitor that has read all stored events takes time as past every deadline
and closes the waves still open (:func:`judge_stored_waves`). It does so beside the
stream, whose event time stays where the events have brought it, so the next
run goes on from the checkpoint and judges the waves that were added since.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from modelrefresh.operators import waves as W
from modelrefresh.operators.status import COMPLETED, NOT_STARTED
from modelrefresh.plans.monitoring import INVALID, OUTCOME_COLUMNS, wave_settings
from modelrefresh.plans.planning import validated_configs
from modelrefresh.plans.settings import (DEFAULT_DELAY_S, DEFAULT_FAILED_STATUSES,
                                         DEFAULT_TIMEOUT_S, STREAM_LATENESS_S)
from modelrefresh.session import ship_package, state_dir
from modelrefresh.sources.schemas import STATUS_EVENTS
from modelrefresh.sources.store import committed_attempts, committed_in_children, write_once
from modelrefresh.sources.tables import input_identity, read_table
from modelrefresh.streaming.ingest import stop_midway, stream_table

START_SCHEMA = ("wave_id string, members array<string>, started_at timestamp, timeout_s long, delay_s long, "
                "known string")
CLOSED_SCHEMA = "wave_id string"
CLOCK_SCHEMA = "ts timestamp"
VERDICT_SCHEMA = ("wave_id string, started_at timestamp, n_runs long, outcome string, "
                  "settled_tick long, settled_at timestamp, n_failed long")
STATE_SCHEMA = "blob string"
# Names the form of the state and feeds; a checkpoint serves as long as it stays the same.
STATE_FORM = 2
_US = 1_000_000


# Kinds of records that reach a wave's state.
EVENT, START, CLOSED = "event", "start", "closed"


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def settling_poll(members: list[str], polls: dict, failed: set[str]) -> tuple[int, int] | None:
    """The first poll where every run is done or failed, and how many are failed there.

    ``polls`` maps a poll to the runs whose status changed by then, each with
    its last event ``[ts, seq, event_id, status]``.
    """
    status = dict.fromkeys(members, NOT_STARTED)
    done: set[str] = set()
    for poll in sorted(polls):
        for run, event in polls[poll].items():
            status[run] = event[3]
            if event[3] == COMPLETED:
                done.add(run)
        if all(m in done or status[m] in failed for m in members):
            return poll, len(members) - len(done)
    return None


def wave_judge(lateness_s: int, failed_statuses):
    """The per-wave state function for ``applyInPandasWithState``."""
    failed = set(failed_statuses)

    def note(st: dict, run: str, tick: int, event: list) -> None:
        """Keep an event ``[ts, seq, event_id, status]`` if it is its run's last up to its poll."""
        st["seen"] = max(st["seen"], event[0])
        runs = st["polls"].setdefault(tick, {})
        if run not in runs or event[:3] > runs[run][:3]:
            runs[run] = event

    def take(st: dict, pdf: pd.DataFrame) -> None:
        for row in pdf.itertuples(index=False):
            if row.record == CLOSED:
                st.update(emitted=True, polls={})
            elif row.record == START:
                st.update(start=_us(row.started_at), members=sorted(row.members),
                          timeout=None if pd.isna(row.timeout_s) else int(row.timeout_s),
                          delay=None if pd.isna(row.delay_s) else int(row.delay_s))
                for e in json.loads(row.known or "[]"):
                    note(st, e["run_name"], e["tick"], [e["ts"], e["seq"], e["event_id"], e["status"]])
            elif not st["emitted"]:
                note(st, row.run_name, int(row.tick), [_us(row.ts), int(row.seq), int(row.event_id), row.status])

    def verdict(wave_id: str, st: dict, outcome: str, poll=None, n_failed=None) -> pd.DataFrame:
        at = None if poll is None else pd.Timestamp((st["start"] + poll * st["delay"] * _US) * 1000, tz="UTC")
        return pd.DataFrame([{
            "wave_id": wave_id, "started_at": pd.Timestamp(st["start"] * 1000, tz="UTC"),
            "n_runs": len(st["members"]), "outcome": outcome, "settled_tick": poll, "settled_at": at,
            "n_failed": n_failed}]).astype({"settled_tick": "Int64", "n_failed": "Int64"})

    def judge(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        wave_id = key[0]
        if wave_id is None:                                   # clock records
            for _ in pdfs:
                pass
            return
        st = json.loads(state.get[0]) if state.exists else {
            "start": None, "members": [], "polls": {}, "emitted": False, "seen": 0}
        st["polls"] = {int(poll): runs for poll, runs in st["polls"].items()}
        if not state.hasTimedOut:
            for pdf in pdfs:
                take(st, pdf)
        watermark = state.getCurrentWatermarkMs() * 1000

        def wait_until(us: int) -> None:
            state.update((json.dumps(st),))
            state.setTimeoutTimestamp(max(us, watermark) // 1000 + 1)

        if st["start"] is None:
            # Events of a wave whose start is not known yet are held for the lateness.
            if state.hasTimedOut or st["emitted"]:
                if state.exists:
                    state.remove()
            else:
                wait_until(max(st["seen"], watermark) + lateness_s * _US)
            return
        if st["delay"] is None:
            yield verdict(wave_id, st, INVALID)
            if state.exists:
                state.remove()
            return
        deadline = st["start"] + st["timeout"] // st["delay"] * st["delay"] * _US
        if not st["emitted"]:
            settled = settling_poll(st["members"], st["polls"], failed)
            decided_at = deadline if settled is None else st["start"] + settled[0] * st["delay"] * _US
            if decided_at >= watermark:
                wait_until(decided_at)
                return
            st.update(emitted=True, polls={})
            if settled is None:
                yield verdict(wave_id, st, W.TIMED_OUT)
            else:
                yield verdict(wave_id, st, W.WAVE_FAILED if settled[1] else W.SUCCEEDED, *settled)
        if watermark > deadline:
            state.remove()
        else:
            wait_until(deadline)

    return judge


def verdict_stream(events: DataFrame, starts: DataFrame, members: DataFrame, closed: DataFrame | None = None,
                   clock: DataFrame | None = None, lateness_s: int = STREAM_LATENESS_S,
                   failed_statuses=DEFAULT_FAILED_STATUSES) -> DataFrame:
    """Streaming verdicts, one row per wave.

    ``members`` is the static table of :func:`modelrefresh.operators.waves.wave_members`.
    Status events and clock records define the watermark; start records and
    closed waves join above it, without a time of their own, so publishing
    them never moves event time and they are never late.
    """
    timed = events.select("run_name", "status", "ts", "seq", "event_id")
    if clock is not None:
        timed = timed.unionByName(clock.select("ts"), allowMissingColumns=True)
    # Clock records have no run and keep a null wave, whose group the judge ignores.
    feed = (timed.withWatermark("ts", f"{lateness_s} seconds")
            .join(members, "run_name", "left").withColumn("tick", W.first_poll())
            .where(F.col("run_name").isNull() | (F.col("tick") <= F.col("last_tick")))
            .select("wave_id", F.lit(EVENT).alias("record"), "ts", "run_name", "seq", "event_id", "status", "tick")
            .unionByName(starts.withColumn("record", F.lit(START)), allowMissingColumns=True))
    if closed is not None:
        feed = feed.unionByName(closed.select("wave_id", F.lit(CLOSED).alias("record")), allowMissingColumns=True)
    return feed.groupBy("wave_id").applyInPandasWithState(
        wave_judge(lateness_s, failed_statuses), VERDICT_SCHEMA, STATE_SCHEMA,
        "append", GroupStateTimeout.EventTimeTimeout)


def start_rows(members: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """A start record per wave, with the last event per run and poll among the ``stored`` ones."""
    starts = members.groupBy("wave_id").agg(
        F.collect_set("run_name").alias("members"), F.min("started_at").alias("started_at"),
        F.min("timeout_s").alias("timeout_s"), F.min("delay_s").alias("delay_s"))
    if stored is None:
        return starts.withColumn("known", F.lit(None).cast("string"))
    last = F.max(F.struct(F.unix_micros("ts").alias("ts"), "seq", "event_id", "status"))
    known = (stored.select("run_name", "ts", "seq", "event_id", "status").join(members, "run_name")
             .withColumn("tick", W.first_poll()).where(F.col("tick") <= F.col("last_tick"))
             .groupBy("wave_id", "run_name", "tick").agg(last.alias("e"))
             .groupBy("wave_id").agg(F.to_json(F.collect_list(F.struct("run_name", "tick", "e.*"))).alias("known")))
    return starts.join(known, "wave_id", "left")


def publish_wave_starts(members: DataFrame, folder: str) -> None:
    """Append a start record per wave to the feed of starts."""
    start_rows(members).write.mode("append").parquet(folder)


def publish_clock(spark: SparkSession, folder: str, at_us: int) -> None:
    """Append a clock record that moves the monitor's event time to ``at_us``."""
    (spark.range(1).select(F.timestamp_micros(F.lit(at_us)).alias("ts"))
     .write.mode("append").parquet(folder))


def start_monitor(verdicts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the monitor; it appends the verdicts to the Parquet table at ``out``."""
    ship_package(verdicts.sparkSession)
    writer = (verdicts.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()


def judge_stored_waves(spark: SparkSession, root: str, base: str, state: tuple, members: DataFrame,
                       lateness_s: int = STREAM_LATENESS_S, failed_statuses=DEFAULT_FAILED_STATUSES,
                       stop_first: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Judge the waves of ``members`` from all stored events; return every verdict so far.

    Each run goes on from the checkpoint under ``base``. It publishes a start
    record for every new wave, lets the stream read the events that are new, and
    then closes the waves that are still open, as if time had passed their
    deadlines. The next run tells the stream which waves those were. A verdict is
    final: later events, runs and changes of settings never touch it.

    ``state`` names the state of the stored tables; a second call on the same
    tables only returns the verdicts, and one after a stop resumes.
    ``stop_first`` stops the stream midway and restarts it. ``files_per_batch``
    bounds a micro-batch where the events lie in files that follow their arrival.
    """
    runs, out = f"{base}/runs", f"{base}/verdicts"
    run = f"{runs}/{hashlib.sha1(repr(state).encode()).hexdigest()[:20]}"

    def judged() -> DataFrame:
        verdicts = spark.read.schema(VERDICT_SCHEMA).parquet(out)
        closed = committed_in_children(spark, runs, "closed")
        return verdicts.unionByName(spark.read.schema(VERDICT_SCHEMA).parquet(*closed)) if closed else verdicts

    def new_starts() -> DataFrame:
        earlier = committed_in_children(spark, runs, "starts")
        if not earlier:
            return start_rows(members)
        known = spark.read.schema(START_SCHEMA).parquet(*earlier).select("wave_id")
        # Events of new waves may have been read before, so their starts bring them along.
        return start_rows(members.join(known, "wave_id", "left_anti"), read_table(spark, root, "status_events"))

    def still_open() -> DataFrame:
        started = spark.read.schema(START_SCHEMA).parquet(*committed_in_children(spark, runs, "starts"))
        waves = (started.join(judged().select("wave_id"), "wave_id", "left_anti")
                 .withColumn("run_name", F.explode("members")))
        decided = W.wave_outcomes(waves, read_table(spark, root, "status_events"), F.col("timeout_s"), F.col("delay_s"),
                                  failed_statuses)
        return decided.select(OUTCOME_COLUMNS)

    if not committed_attempts(spark, f"{run}/closed"):
        write_once(spark, f"{run}/starts", new_starts)

        def start(available_now: bool = True) -> StreamingQuery:
            verdicts = verdict_stream(
                stream_table(spark, root, "status_events", STATUS_EVENTS, files_per_batch),
                spark.readStream.schema(START_SCHEMA).parquet(f"{runs}/*/starts/*"), members,
                spark.readStream.schema(CLOSED_SCHEMA).parquet(f"{runs}/*/closed/*"),
                lateness_s=lateness_s, failed_statuses=failed_statuses)
            return start_monitor(verdicts, out, f"{base}/checkpoint", available_now)

        if stop_first:
            stop_midway(start(available_now=False))
        start().awaitTermination()
        write_once(spark, f"{run}/closed", still_open)
    return judged()


def monitor_waves_stream(spark: SparkSession, root: str, timeout_s: int = DEFAULT_TIMEOUT_S,
                         delay_s: int = DEFAULT_DELAY_S, lateness_s: int = STREAM_LATENESS_S,
                         failed_statuses=DEFAULT_FAILED_STATUSES, stop_first: bool = False,
                         files_per_batch: int | None = None) -> DataFrame:
    """Judge waves live from the status-event stream; return every emitted verdict.

    Run again after waves and events were added, it judges those and repeats none.
    """
    base = state_dir(spark, "monitor", STATE_FORM, root, timeout_s, delay_s, lateness_s, tuple(failed_statuses), stop_first,
                     files_per_batch)
    members = W.wave_members(read_table(spark, root, "wave_runs"), timeout_s, delay_s)
    return judge_stored_waves(spark, root, base, input_identity(spark, root, "wave_runs", "status_events"), members,
                              lateness_s, failed_statuses, stop_first, files_per_batch)


def monitor_waves_stream_restart(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """Stop the monitor midway, restart it from its checkpoint; each verdict appears once."""
    verdicts = monitor_waves_stream(spark, root, stop_first=True, **kwargs)
    n, n_waves = verdicts.agg(F.count("*"), F.count_distinct("wave_id")).first()
    if n != n_waves:
        raise AssertionError(f"{n - n_waves} wave verdicts were emitted twice")
    return verdicts


def wave_outcomes_stream_by_config(spark: SparkSession, root: str, lateness_s: int = STREAM_LATENESS_S,
                                   stop_first: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Judge waves live, each with the timeout and delay of the configuration that launched it.

    Waves whose configuration is missing or invalid are ``Invalid`` from the start.
    """
    waves = read_table(spark, root, "wave_runs")
    settings = wave_settings(waves, validated_configs(read_table(spark, root, "retrain_configs")))
    own = settings.select("wave_id", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in ("timeout_s", "delay_s")])
    members = W.wave_members(waves.join(own, "wave_id"), F.col("timeout_s"), F.col("delay_s"))
    base = state_dir(spark, "monitor-by-config", STATE_FORM, root, lateness_s, stop_first, files_per_batch)
    state = input_identity(spark, root, "wave_runs", "status_events", "retrain_configs")
    verdicts = judge_stored_waves(spark, root, base, state, members, lateness_s, stop_first=stop_first,
                                  files_per_batch=files_per_batch)
    return verdicts.drop("n_runs", "started_at").join(settings, "wave_id").select(
        "wave_id", "config_id", "timeout_s", "delay_s", "n_runs", "outcome", "settled_tick", "settled_at", "n_failed")

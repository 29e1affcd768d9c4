"""Jobs that monitor retraining runs and judge retraining waves in batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelrefresh.errors import SomeJobsFailed, TimeoutReached
from modelrefresh.functions.assets import utc
from modelrefresh.functions.naming import group_part, matches_name_rule, run_name_pattern
from modelrefresh.operators import status as S
from modelrefresh.operators import waves as W
from modelrefresh.plans.planning import validated_configs
from modelrefresh.plans.settings import (DEFAULT_DELAY_S, DEFAULT_FAILED_STATUSES,
                                         DEFAULT_TIMEOUT_S, LATE_AFTER_S, POLL_AT)
from modelrefresh.sources.tables import read_table

OUTCOME_COLUMNS = ["wave_id", "started_at", "n_runs", "outcome", "settled_tick", "settled_at",
                   "n_failed"]
# The outcome of a wave whose configuration is missing or cannot be used.
INVALID = "Invalid"
# The error each wave outcome ends the retraining job with; "ok" means none.
VERDICTS = {W.SUCCEEDED: "ok", W.WAVE_FAILED: "Some jobs failed.", W.TIMED_OUT: "Timeout reached"}


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "wave_runs"), read_table(spark, root, "status_events")


def wave_outcomes(spark: SparkSession, root: str, timeout_s: int = DEFAULT_TIMEOUT_S,
                  delay_s: int = DEFAULT_DELAY_S,
                  failed_statuses: Sequence[str] = DEFAULT_FAILED_STATUSES) -> DataFrame:
    """Judge every wave as the wait loop would: Succeeded, Failed or TimedOut.

    Waves whose runs have no events at all time out.
    """
    waves, events = _inputs(spark, root)
    return W.wave_outcomes(waves, events, timeout_s, delay_s, failed_statuses).select(OUTCOME_COLUMNS)


def wave_outcomes_cancel_final(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """As :func:`wave_outcomes`, with cancelled runs ending the wait like failed ones."""
    return wave_outcomes(spark, root, failed_statuses=("Failed", "Canceled"), **kwargs)


def wave_settings(waves: DataFrame, configs: DataFrame) -> DataFrame:
    """One small row per wave: its run count, configuration, wait settings and whether they are valid."""
    return (waves.groupBy("wave_id")
            .agg(F.min("config_id").alias("config_id"), F.count_distinct("run_name").alias("n_runs"))
            .join(configs.select("config_id", "timeout_s", "delay_s", "valid"), "config_id", "left")
            .withColumn("valid", F.coalesce(F.col("valid"), F.lit(False))))


def wave_outcomes_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Judge every wave with the timeout and delay of the configuration that launched it.

    Waves whose configuration is missing or invalid are not judged: their
    outcome is ``Invalid``.
    """
    waves, events = _inputs(spark, root)
    settings = wave_settings(waves, validated_configs(read_table(spark, root, "retrain_configs")))
    judged_waves = waves.drop("config_id").join(
        settings.where("valid").select("wave_id", "timeout_s", "delay_s"), "wave_id")
    judged = W.wave_outcomes(judged_waves, events, F.col("timeout_s"), F.col("delay_s"))
    return (settings.join(judged.select("wave_id", "outcome", "settled_tick", "settled_at",
                                        "n_failed"), "wave_id", "left")
            .select("wave_id", "config_id",
                    "timeout_s", "delay_s", "n_runs",
                    F.coalesce(F.col("outcome"), F.lit(INVALID)).alias("outcome"),
                    "settled_tick", "settled_at", "n_failed"))


def check_wave_success(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """The verdict of each retraining invocation: ``ok`` or the error it raises."""
    out = wave_outcomes(spark, root, **kwargs)
    verdict = F.when(F.col("outcome") == W.SUCCEEDED, F.lit(VERDICTS[W.SUCCEEDED]))
    for outcome in (W.WAVE_FAILED, W.TIMED_OUT):
        verdict = verdict.when(F.col("outcome") == outcome, F.lit(VERDICTS[outcome]))
    return out.select("wave_id", verdict.alias("verdict"))


def raise_unless_ok(verdicts: DataFrame, wave_id: str) -> None:
    """End a single-wave invocation: return on ``ok``, else raise its error."""
    row = verdicts.where(F.col("wave_id") == wave_id).select("verdict").first()
    if row is None:
        raise KeyError(f"no wave {wave_id!r}")
    if row["verdict"] == VERDICTS[W.WAVE_FAILED]:
        raise SomeJobsFailed()
    if row["verdict"] == VERDICTS[W.TIMED_OUT]:
        raise TimeoutReached()


def failed_runs_report(spark: SparkSession, root: str, timeout_s: int = DEFAULT_TIMEOUT_S,
                       delay_s: int = DEFAULT_DELAY_S) -> DataFrame:
    """The runs that made a wave fail, with the error text of their failing event."""
    waves, events = _inputs(spark, root)
    judged = W.analyse(W.wave_members(waves, timeout_s, delay_s), events)
    failed = judged.outcomes.where(F.col("outcome") == W.WAVE_FAILED)
    statuses = W.run_statuses_at_decision(judged.members, events, failed, judged.ticks)
    return (statuses.where(F.col("status") == S.FAILED)
            .join(failed.select("wave_id", "settled_at"), "wave_id")
            .select("wave_id", "run_name", "settled_at", "detail"))


def wave_run_statuses(spark: SparkSession, root: str, timeout_s: int = DEFAULT_TIMEOUT_S,
                      delay_s: int = DEFAULT_DELAY_S) -> DataFrame:
    """Each wave run's status where its wave was decided.

    That is the settling poll, or the last poll before the deadline for a
    wave that timed out. Runs missing from the run listing are reported too.
    """
    waves, events = _inputs(spark, root)
    judged = W.analyse(W.wave_members(waves, timeout_s, delay_s), events)
    return W.run_statuses_at_decision(judged.members, events, judged.outcomes,
                                      judged.ticks).select("wave_id", "run_name", "tick", "status")


def wave_timeline(spark: SparkSession, root: str, timeout_s: int = DEFAULT_TIMEOUT_S,
                  delay_s: int = DEFAULT_DELAY_S) -> DataFrame:
    """Per wave and poll, runs done, failed and still awaited, up to the decision."""
    waves, events = _inputs(spark, root)
    judged = W.analyse(W.wave_members(waves, timeout_s, delay_s), events)
    return W.timeline(judged.members, events, judged.outcomes, ticks=judged.ticks)


def pending_runs_at_poll(spark: SparkSession, root: str, at: datetime = POLL_AT) -> DataFrame:
    """One poll of all open waves: every wave run not completed at ``at``."""
    return S.pending_runs(*_inputs(spark, root), at)


def run_status_as_of(spark: SparkSession, root: str, at: datetime = POLL_AT) -> DataFrame:
    """The status of every listed run at ``at``, and since when it holds."""
    runs = (read_table(spark, root, "job_runs")
            .where(F.col("created_at") <= F.lit(utc(at))).select("name").distinct())
    current = S.status_as_of(read_table(spark, root, "status_events"), at)
    return (runs.join(current.withColumnRenamed("run_name", "name"), "name", "left")
            .select("name", F.coalesce(F.col("status"), F.lit(S.NOT_STARTED)).alias("status"),
                    "since"))


def run_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each run's timeline as intervals of unchanged status."""
    return S.status_intervals(read_table(spark, root, "status_events"))


def recovered_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that failed and later completed: the flaky runs that keep a wave waiting."""
    return S.recovered_runs(read_table(spark, root, "status_events"))


def late_status_events(spark: SparkSession, root: str, late_after_s: int = LATE_AFTER_S,
                       timeout_s: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Status events that arrived too late for live monitoring.

    ``in_wave_wait`` tells whether the event took effect while a wave of
    its run was still being waited for.
    """
    waves, events = _inputs(spark, root)
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    late = events.where(delay_us > F.lit(late_after_s * 1_000_000))
    windows = waves.select("run_name", "started_at").distinct()
    in_wait = ((F.col("ts") >= F.col("started_at"))
               & (F.col("ts") <= F.col("started_at") + F.expr(f"make_interval(0,0,0,0,0,0,{timeout_s})")))
    return (late.join(windows, "run_name", "left")
            .groupBy("event_id")
            .agg(F.first("run_name").alias("run_name"), F.first("status").alias("status"),
                 F.first("ts").alias("ts"), F.first("received_at").alias("received_at"),
                 F.coalesce(F.max(in_wait), F.lit(False)).alias("in_wave_wait"))
            .select("event_id", "run_name", "status", "ts", "received_at",
                    ((F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6).alias("delay_s"),
                    "in_wave_wait"))


def wave_settle_stats_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Per configuration, how its retraining waves end and how long they take to settle.

    Waves are judged with their configuration's own timeout and delay; the
    settle time is the settling poll's offset from the wave start. A
    configuration whose waves cannot be judged shows them as invalid.
    """
    judged = wave_outcomes_by_config(spark, root)
    seconds = F.col("settled_tick") * F.col("delay_s")
    return judged.groupBy("config_id").agg(
        F.count("*").alias("n_waves"),
        F.sum("n_runs").alias("n_runs"),
        F.count_if(F.col("outcome") == W.SUCCEEDED).alias("n_succeeded"),
        F.count_if(F.col("outcome") == W.WAVE_FAILED).alias("n_failed"),
        F.count_if(F.col("outcome") == W.TIMED_OUT).alias("n_timed_out"),
        F.count_if(F.col("outcome") == INVALID).alias("n_invalid"),
        F.avg(seconds).alias("mean_settle_s"),
        F.max(seconds).alias("max_settle_s"))



def failure_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why retraining runs fail: failed status events by error class.

    The error class is the text of an event's detail before its first ``:``
    (the whole text without one, ``unknown`` without detail). Per class: distinct failed events, distinct
    runs, and the first and last time it was seen. Redeliveries count once.
    """
    failed = S.distinct_events(read_table(spark, root, "status_events")).where(
        F.col("status") == S.FAILED)
    cause = F.coalesce(F.substring_index(F.col("detail"), ":", 1), F.lit("unknown"))
    return (failed.withColumn("error_class", cause).groupBy("error_class")
            .agg(F.count("*").alias("n_events"), F.count_distinct("run_name").alias("n_runs"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def completion_time_curves(spark: SparkSession, root: str) -> DataFrame:
    """Each group's chance that a run is still unfinished after a given time, to choose timeouts.

    A run that never completed counts as long as it was observed: it was at risk
    up to its last event and says nothing about later times. Runs are first
    counted by group and second, so the order of times is found on few rows.
    """
    runs = (read_table(spark, root, "job_runs")
            .where(matches_name_rule(F.col("display_name"), run_name_pattern()))
            .select("name", group_part(F.col("display_name")).alias("group_name")).dropDuplicates(["name"]))
    done = F.min(F.when(F.col("status") == S.COMPLETED, F.unix_micros("ts")))
    seen = read_table(spark, root, "status_events").groupBy(F.col("run_name").alias("name")).agg(
        F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last"), done.alias("done"))
    took = F.coalesce("done", "last") - F.col("first")
    times = (seen.join(runs, "name").withColumn("took", took)
             .groupBy("group_name", F.expr("(took + 999999) div 1000000").alias("time_s"))
             .agg(F.count("*").alias("n"), F.count("done").alias("n_completed")))
    longest_first = Window.partitionBy("group_name").orderBy(F.desc("time_s"))
    at_risk = times.withColumn("n_at_risk", F.sum("n").over(longest_first)).where("n_completed > 0")
    so_far = Window.partitionBy("group_name").orderBy("time_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.product(1 - F.col("n_completed") / F.col("n_at_risk")).over(so_far)
    return at_risk.select("group_name", "time_s", "n_at_risk", "n_completed", left.alias("unfinished"))

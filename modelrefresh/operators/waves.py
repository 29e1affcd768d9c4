"""Judging retraining waves from status events, as the wait loop would.

A wave is the set of runs one retraining submitted together. The wait loop
polls at ``started_at + k * delay`` for ``k = 0, 1, ...`` while
``k * delay <= timeout``. At each poll a run's status is that of its last
event (by ``(ts, seq)``) at or before the poll time, ``NotStarted`` without
one. A run is done for good from its first poll showing ``Completed``; every
other run is polled again, so a failed run can still recover. The wave
settles at the first poll where every run not done has a failed status:
``Succeeded`` if none remain, ``Failed`` otherwise. Without such a poll the
wave times out.

No row per poll is materialised. Each event is assigned to the first poll
that sees it, ``max(0, ceil((ts - started_at) / delay))``; the last event
per run and poll is the run's status from that poll on. A run's "done or
failed" flag then changes only at those polls, so a running sum of its
changes per wave, ordered by poll, counts the settled runs at every poll;
the wave settles where that count reaches its run count. All windows are
partitioned by wave (at most a few dozen runs and one row per run and poll
with an event), so no task ever holds more than one wave's events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrefresh.operators.status import COMPLETED, NOT_STARTED, busy_runs
from modelrefresh.sources.store import materialize

SUCCEEDED, WAVE_FAILED, TIMED_OUT = "Succeeded", "Failed", "TimedOut"
_MICROS = 1_000_000


def wave_members(wave_runs: DataFrame, timeout_s: int | Column, delay_s: int | Column) -> DataFrame:
    """Distinct ``(wave_id, run_name)`` with the wave's start and wait settings.

    ``timeout_s`` and ``delay_s`` are numbers for one setting, or columns
    of ``wave_runs`` when each wave has its own. ``delay_s`` must be > 0.
    """
    t = F.lit(timeout_s) if isinstance(timeout_s, int) else timeout_s
    d = F.lit(delay_s) if isinstance(delay_s, int) else delay_s
    return (wave_runs
            .select("wave_id", "run_name", "started_at",
                    t.cast("bigint").alias("timeout_s"), d.cast("bigint").alias("delay_s"))
            .groupBy("wave_id", "run_name")
            .agg(F.min("started_at").alias("started_at"), F.min("timeout_s").alias("timeout_s"),
                 F.min("delay_s").alias("delay_s"))
            .withColumn("last_tick", F.expr("timeout_s div delay_s")))


def wave_summary(members: DataFrame) -> DataFrame:
    """One row per wave: start, run count, settings and last poll."""
    return members.groupBy("wave_id").agg(
        F.min("started_at").alias("started_at"),
        F.count("*").alias("n_runs"),
        F.min("timeout_s").alias("timeout_s"),
        F.min("delay_s").alias("delay_s"),
        F.min("last_tick").alias("last_tick"))


def poll_time(started_at: Column, tick: Column, delay_s: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(started_at) + tick * delay_s * F.lit(_MICROS))


def first_poll() -> Column:
    """The first poll that sees an event, from its ``ts`` and the wave's ``started_at`` and ``delay_s``."""
    return F.expr("""CASE WHEN ts <= started_at THEN 0L ELSE
        (unix_micros(ts) - unix_micros(started_at) + delay_s * 1000000 - 1) div (delay_s * 1000000) END""")


def run_ticks(members: DataFrame, events: DataFrame) -> DataFrame:
    """Per wave, run and poll with an event: the run's status from that poll on.

    Only polls up to the wave's last poll are kept. ``detail`` is that of
    the event giving the status, and ``done_tick`` is the run's first poll
    showing ``Completed`` (null if none).

    The events of a busy run are dealt into slices that meet the run's waves
    in separate tasks. The last event per run and poll is a partial arg-max,
    so each slice is cut down before its rows are shuffled by wave; the
    windows that follow hold at most one row per run and poll of one wave.
    """
    busy = F.broadcast(busy_runs(events).select(
        "run_name", F.ceil(F.col("n_events") / F.col("least")).cast("int").alias("slices")))
    n_slices = F.coalesce("slices", F.lit(1))
    ev = (events.select("run_name", "status", "ts", "seq", "event_id", "detail").join(busy, "run_name", "left")
          .withColumn("slice", F.pmod(F.xxhash64("event_id"), n_slices).cast("int")).drop("slices"))
    sliced = (members.join(busy, "run_name", "left")
              .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1))).drop("slices"))
    j = sliced.join(ev, ["run_name", "slice"])
    j = j.withColumn("tick", first_poll()).where(F.col("tick") <= F.col("last_tick"))
    last = F.max_by(F.struct("status", "detail"), F.struct("ts", "seq", "event_id"))
    per_tick = (j.groupBy("wave_id", "run_name", "started_at", "timeout_s", "delay_s", "last_tick",
                          "tick")
                .agg(last.alias("l"))
                .select("wave_id", "run_name", "started_at", "timeout_s", "delay_s", "last_tick",
                        "tick", "l.status", "l.detail")
                # One shuffle by wave serves every later window: per run, and per wave.
                .repartition("wave_id"))
    per_run = Window.partitionBy("wave_id", "run_name")
    return per_tick.withColumn(
        "done_tick", F.min(F.when(F.col("status") == COMPLETED, F.col("tick"))).over(per_run))


def tick_changes(ticks: DataFrame, failed_statuses: Sequence[str]) -> DataFrame:
    """Per run and poll, the change in its settled, done and failed flags.

    Rows after a run's first ``Completed`` poll are dropped: it is done.
    """
    live = ticks.where(F.col("done_tick").isNull() | (F.col("tick") <= F.col("done_tick")))
    is_done = F.col("status") == COMPLETED
    is_failed = F.col("status").isin(list(failed_statuses)) & ~is_done
    by_tick = Window.partitionBy("wave_id", "run_name").orderBy("tick")
    flags = live.withColumns({
        "_ok": (is_done | is_failed).cast("int"),
        "_failed": is_failed.cast("int"),
        "d_done": is_done.cast("int"),
    })
    return flags.withColumns({
        "d_ok": F.col("_ok") - F.lag("_ok", 1, 0).over(by_tick),
        "d_failed": F.col("_failed") - F.lag("_failed", 1, 0).over(by_tick),
    }).select("wave_id", "run_name", "tick", "d_ok", "d_done", "d_failed")


def _running(col: str) -> Column:
    w = (Window.partitionBy("wave_id").orderBy("tick")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(col).over(w)


def wave_decisions(members: DataFrame, events: DataFrame,
                   failed_statuses: Sequence[str], ticks: DataFrame | None = None) -> DataFrame:
    """Per wave: summary, and the settling poll with done and failed counts there.

    ``settled_tick`` is null for a wave that timed out. ``ticks`` is the
    result of :func:`run_ticks` when the caller already has it.
    """
    summary = wave_summary(members)
    ticks = ticks if ticks is not None else run_ticks(members, events)
    changes = tick_changes(ticks, failed_statuses)
    counted = (changes.join(summary.select("wave_id", "n_runs"), "wave_id")
               .withColumns({"cum_ok": _running("d_ok"), "cum_done": _running("d_done"),
                             "cum_failed": _running("d_failed")}))
    settled = (counted.where(F.col("cum_ok") == F.col("n_runs"))
               .groupBy("wave_id")
               .agg(F.min_by(F.struct("tick", "cum_done", "cum_failed"), F.col("tick")).alias("s"))
               .select("wave_id", F.col("s.tick").alias("settled_tick"),
                       F.col("s.cum_done").alias("n_done_at_settle"),
                       F.col("s.cum_failed").alias("n_failed_at_settle")))
    return summary.join(settled, "wave_id", "left")


def outcomes(decisions: DataFrame) -> DataFrame:
    """Outcome, settling poll and time, and failed count of every wave."""
    settled = F.col("settled_tick").isNotNull()
    return decisions.select(
        "wave_id", "started_at", "n_runs",
        F.when(~settled, F.lit(TIMED_OUT))
        .when(F.col("n_done_at_settle") == F.col("n_runs"), F.lit(SUCCEEDED))
        .otherwise(F.lit(WAVE_FAILED)).alias("outcome"),
        "settled_tick",
        F.when(settled, poll_time(F.col("started_at"), F.col("settled_tick"), F.col("delay_s")))
        .alias("settled_at"),
        F.when(settled, F.col("n_failed_at_settle").cast("bigint")).alias("n_failed"),
        "timeout_s", "delay_s", "last_tick")


def wave_outcomes(wave_runs: DataFrame, events: DataFrame, timeout_s: int | Column,
                  delay_s: int | Column, failed_statuses: Sequence[str] = ("Failed",)) -> DataFrame:
    """Outcome of every wave; see the module docstring for the rules."""
    members = wave_members(wave_runs, timeout_s, delay_s)
    return outcomes(wave_decisions(members, events, failed_statuses))


def decision_tick(outcome_rows: DataFrame) -> DataFrame:
    """The poll each wave was decided at: its settling poll, or its last poll."""
    return outcome_rows.select(
        "wave_id", "outcome", "settled_tick", "settled_at", "started_at", "n_runs", "delay_s",
        F.coalesce(F.col("settled_tick"), F.col("last_tick")).alias("decided_tick"))


def run_statuses_at_decision(members: DataFrame, events: DataFrame,
                             outcome_rows: DataFrame, ticks: DataFrame | None = None) -> DataFrame:
    """Each wave run's status at the poll its wave was decided at.

    ``Completed`` if the run was done at or before that poll, else its
    status there, ``NotStarted`` without events.
    """
    decided = decision_tick(outcome_rows).select("wave_id", "decided_tick")
    ticks = ticks if ticks is not None else run_ticks(members, events)
    ticks = ticks.join(decided, "wave_id").where(
        F.col("tick") <= F.col("decided_tick"))
    last = (ticks.groupBy("wave_id", "run_name")
            .agg(F.max_by(F.struct("status", "detail"), F.col("tick")).alias("last"),
                 F.min("done_tick").alias("done_tick")))
    return (members.select("wave_id", "run_name").join(decided, "wave_id")
            .join(last, ["wave_id", "run_name"], "left")
            .select("wave_id", "run_name", F.col("decided_tick").alias("tick"),
                    F.when(F.col("done_tick") <= F.col("decided_tick"), F.lit(COMPLETED))
                    .otherwise(F.coalesce(F.col("last.status"), F.lit(NOT_STARTED)))
                    .alias("status"),
                    F.col("last.detail").alias("detail")))


def timeline(members: DataFrame, events: DataFrame, outcome_rows: DataFrame,
             failed_statuses: Sequence[str] = ("Failed",), ticks: DataFrame | None = None) -> DataFrame:
    """Per wave and poll up to its decision: runs done, failed and still awaited."""
    decided = decision_tick(outcome_rows)
    ticks = ticks if ticks is not None else run_ticks(members, events)
    grid = decided.select("wave_id", "started_at", "n_runs", "delay_s",
                          F.explode(F.sequence(F.lit(0).cast("bigint"),
                                               F.col("decided_tick"))).alias("tick"))
    deltas = (tick_changes(ticks, failed_statuses)
              .groupBy("wave_id", "tick")
              .agg(F.sum("d_done").alias("d_done"), F.sum("d_failed").alias("d_failed")))
    rows = grid.join(deltas, ["wave_id", "tick"], "left").na.fill(0, ["d_done", "d_failed"])
    w = Window.partitionBy("wave_id").orderBy("tick").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    rows = rows.withColumns({"n_done": F.sum("d_done").over(w).cast("bigint"),
                             "n_failed": F.sum("d_failed").over(w).cast("bigint")})
    return rows.select("wave_id", "tick",
                       poll_time(F.col("started_at"), F.col("tick"), F.col("delay_s")).alias("at"),
                       "n_done", "n_failed",
                       (F.col("n_runs") - F.col("n_done") - F.col("n_failed")).alias("n_waiting"))


@dataclass
class WaveAnalysis:
    """Members, per-poll statuses and outcomes of every wave, each computed once."""
    members: DataFrame
    ticks: DataFrame
    outcomes: DataFrame


def analyse(members: DataFrame, events: DataFrame,
            failed_statuses: Sequence[str] = ("Failed",)) -> WaveAnalysis:
    """Judge every wave and keep what reports on runs need.

    The per-poll statuses (at most one row per run and poll with an event)
    are written once, so reports that need them and the outcomes read the
    events once instead of once per use; outcomes are cheap to derive from them.
    """
    ticks = materialize(run_ticks(members, events), "wave-ticks")
    outs = outcomes(wave_decisions(members, events, failed_statuses, ticks))
    return WaveAnalysis(members, ticks, outs)


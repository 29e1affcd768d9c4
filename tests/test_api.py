"""The operator names of the workflow, on small made-up tables and the test tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from modelrefresh import api
from modelrefresh.errors import SomeJobsFailed, TimeoutReached
from modelrefresh.operators import waves as W
from modelrefresh.plans import monitoring, snapshots
from modelrefresh.plans.settings import SNAPSHOT_AT
from modelrefresh.sources.schemas import STATUS_EVENTS, WAVE_RUNS
from modelrefresh.sources.tables import read_table
from modelrefresh.streaming import monitor


def test_snapshot_as_of_matches_the_job(spark):
    log = read_table(spark, data_dir(), "feature_log")
    got = api.snapshot_as_of(log, SNAPSHOT_AT, "commit_ts", ["entity_id"], "commit_seq",
                             F.col("op") == "delete")
    want = snapshots.snapshot_changelog_as_of(spark, data_dir())
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    appended = api.snapshot_as_of(read_table(spark, data_dir(), "status_events"), SNAPSHOT_AT,
                                  "received_at")
    assert appended.count() == snapshots.snapshot_append_only_as_of(spark, data_dir()).count()


def test_wave_operators(spark):
    waves = read_table(spark, data_dir(), "wave_runs")
    events = read_table(spark, data_dir(), "status_events")
    outcomes = api.wave_outcome(waves, events, 2700, 10)
    want = monitoring.wave_outcomes(spark, data_dir())
    cols = want.columns
    assert outcomes.select(cols).exceptAll(want).isEmpty()
    failed = api.failed_runs(waves, events, outcomes)
    assert failed.count() == monitoring.failed_runs_report(spark, data_dir()).count()
    with pytest.raises((SomeJobsFailed, TimeoutReached)):
        api.check_success(outcomes)
    api.check_success(outcomes.where(F.col("outcome") == "Succeeded"))
    with pytest.raises(ValueError):
        api.wave_outcome(waves, events, 2700, 0)
    at = datetime(2026, 4, 1, 12, tzinfo=timezone.utc)
    assert api.pending_runs(waves, events, at).count() == \
        monitoring.pending_runs_at_poll(spark, data_dir()).count()


def test_monitor_waves_emits_what_can_no_longer_change(spark, tmp_path):
    def at(seconds):
        return datetime(2026, 4, 1, 12, tzinfo=timezone.utc) + timedelta(seconds=seconds)

    # Made-up waves: one completes, one fails, one never ends before its deadline, one starts too late to be judged.
    waves = spark.createDataFrame([(w, r, None, "g", None, at(s), 1) for w, r, s in [
        ("done", "a", 0), ("done", "b", 0), ("failed", "c", 0), ("slow", "d", 0), ("open", "e", 9_000)]], WAVE_RUNS)
    events = [("a", "Completed", 35), ("b", "Failed", 5), ("b", "Completed", 31), ("c", "Failed", 20), ("d", "Running", 3),
              ("e", "Completed", 9_001), ("x", "Running", 10_000)]
    spark.createDataFrame([(i, r, s, at(t), i, at(t), None) for i, (r, s, t) in enumerate(events)], STATUS_EVENTS).write.parquet(
        f"{tmp_path}/events")
    monitor.publish_wave_starts(W.wave_members(waves, 600, 10), f"{tmp_path}/starts")
    verdicts = api.monitor_waves(
        waves, spark.readStream.schema(STATUS_EVENTS).parquet(f"{tmp_path}/events"),
        spark.readStream.schema(monitor.START_SCHEMA).parquet(f"{tmp_path}/starts"), 600, 10, lateness_s=3_600)
    monitor.start_monitor(verdicts, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    found = {r.wave_id: (r.outcome, r.settled_tick, r.n_failed) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert found == {"done": ("Succeeded", 4, 0), "failed": ("Failed", 2, 1), "slow": ("TimedOut", None, None)}


def test_planning_operators(spark):
    runs = api.load_runs(spark, f"{data_dir()}/job_runs.parquet")
    scoped = api.parse_run_names(api.filter_by_assets(api.filter_by_name(runs), [
        ("training_data", "azureml:fleet-lake-wear-daily-mltable")]))
    templates = api.latest_per_group(scoped)
    assert templates.count() == templates.select("group_name").distinct().count()
    rebound = api.rebind_inputs(templates, [("training_data", "azureml:x")], "7")
    assert all(r.inputs["training_data"] == "azureml:x:7" for r in rebound.collect())


def test_register_datasets_is_idempotent(spark):
    at = datetime(2026, 7, 6, 8, tzinfo=timezone.utc)
    catalog = read_table(spark, data_dir(), "asset_versions")
    sources = read_table(spark, data_dir(), "data_sources")
    once, version = api.register_datasets(catalog, sources, at)
    twice, again = api.register_datasets(once, sources, at)
    assert version == again == "20260706080000"
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_runs_load_from_json_lines(spark, tmp_path):
    runs = read_table(spark, data_dir(), "job_runs")
    (runs.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreNullFields", "false").json(str(tmp_path / "job_runs.json")))
    loaded = api.load_runs(spark, str(tmp_path / "job_runs.json"), format="json")
    assert loaded.schema == runs.schema

    def comparable(df):
        return df.withColumns({c: F.array_sort(F.map_entries(c)) for c in ("inputs", "tags")})

    a, b = comparable(loaded), comparable(runs)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_retraining_appends_new_runs_to_the_history(spark):
    from modelrefresh.plans import training
    result = training.retrain(spark, data_dir(), at=datetime(2026, 7, 7, 9, tzinfo=timezone.utc))
    history = training.run_history(spark, data_dir())
    new = {r.name: r.status for r in result.rows.collect()}
    recorded = {r.name: r.status for r in history.where(F.col("name").isin(list(new))).collect()}
    assert recorded == new
    again = training.retrain(spark, data_dir(), at=datetime(2026, 7, 7, 9, tzinfo=timezone.utc))
    assert again.history_path == result.history_path
    assert training.run_history(spark, data_dir()).count() == history.count()

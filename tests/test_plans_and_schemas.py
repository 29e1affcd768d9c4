"""Physical plans and schema checks."""

from __future__ import annotations

import pytest

from conftest import data_dir
from modelrefresh.operators import planning as P
from modelrefresh.operators import snapshot as SN
from modelrefresh.plans.settings import DEFAULT_BINDINGS, SCHEDULED_AT, SNAPSHOT_AT
from modelrefresh.sources.tables import SchemaMismatch, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_planning_has_one_shuffle_and_no_python(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        runs = read_table(spark, data_dir(), "job_runs")
        text = plan_text(P.plan_retraining(runs, DEFAULT_BINDINGS, "20260706080000", SCHEDULED_AT))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1            # one shuffle: by name and group share it
    assert "WindowGroupLimit" in text                              # top-1 cut before the shuffle
    assert "Python" not in text and "ArrowEval" not in text


def test_snapshot_time_filter_reaches_the_scan(spark):
    log = read_table(spark, data_dir(), "feature_log")
    text = plan_text(SN.snapshot(log, SNAPSHOT_AT))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "commit_ts" in scan.split("PushedFilters:")[1].split("]")[0]


def test_projection_is_pruned(spark):
    runs = read_table(spark, data_dir(), "job_runs").select("name", "status")
    scan = [line for line in plan_text(runs).splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<name:string,status:string>" in scan


def test_mismatched_schema_is_rejected(spark, tmp_path):
    bad = spark.createDataFrame([("x", "1")], "name string, list_pos string")
    bad.write.parquet(str(tmp_path / "job_runs.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "job_runs")


def test_declared_schema_reads_the_tables(spark):
    for name in ["data_sources", "asset_versions", "retrain_configs", "job_runs", "wave_runs",
                 "status_events", "feature_log"]:
        assert read_table(spark, data_dir("0.001"), name).limit(1).count() == 1


def test_wave_judge_runs_in_the_jvm_and_cuts_heartbeats_before_the_shuffle(spark):
    from modelrefresh.operators import waves as W
    waves = read_table(spark, data_dir(), "wave_runs")
    events = read_table(spark, data_dir(), "status_events")
    text = plan_text(W.wave_outcomes(waves, events, 2700, 10))
    assert "Python" not in text and "ArrowEval" not in text
    assert "partial_max_by" in text                               # last event per poll, map side


def test_snapshot_and_training_aggregate_before_shuffling(spark):
    from modelrefresh.operators import training as T
    log = read_table(spark, data_dir(), "feature_log")
    snap = SN.snapshot(log, SNAPSHOT_AT)
    assert "partial_max_by" in plan_text(snap)                    # a hot entity collapses per task
    stats = T.least_squares_stats(snap)
    text = plan_text(stats)
    assert "partial_regr" in text or "partial_" in text           # a hot group is pre-aggregated

"""Retraining over restarts, and groups chosen by their last run, on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir

from modelrefresh.errors import TimeoutReached
from modelrefresh.plans import training
from modelrefresh.sources.schemas import ASSET_VERSIONS, STATUS_EVENTS, WAVE_RUNS

MONDAY = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)


def test_time_spent_counts_over_restarts(spark):
    first = training.retrain(spark, data_dir("0.001"), at=MONDAY)
    again = training.retrain(spark, data_dir("0.001"), at=MONDAY)
    assert first.elapsed_s == again.elapsed_s > 0
    with pytest.raises(TimeoutReached):
        training.check_retraining(again, timeout_s=0)


def test_only_groups_whose_last_run_never_completed_are_retried(spark):
    def member(wave, run, group, days=0):
        return (wave, run, None, group, None, MONDAY + timedelta(days=days), 1)

    def event(i, run, status):
        return (i, run, status, MONDAY + timedelta(minutes=i), i, MONDAY, None)

    waves = spark.createDataFrame([
        member("w1", "a1", "aa"), member("w2", "a2", "aa", 7),      # completed, then failed
        member("w1", "b1", "bb"), member("w2", "b2", "bb", 7),      # failed, then recovered
        member("w2", "c2", "cc", 7), member("w1", "c1", "cc", 7),   # equal starts: the smaller wave id
        member("w1", "d1", "dd")], WAVE_RUNS)
    events = spark.createDataFrame([
        event(1, "a1", "Completed"), event(2, "a2", "Failed"), event(3, "b1", "Failed"), event(4, "b2", "Failed"),
        event(5, "b2", "Completed"), event(6, "c2", "Completed"), event(7, "c1", "Running")], STATUS_EVENTS)
    found = {r.group_name: (r.run_name, r.last_status) for r in training.unfinished_groups(waves, events).collect()}
    assert found == {"aa": ("a2", "Failed"), "cc": ("c1", "Running"), "dd": ("d1", "NotStarted")}


def test_a_table_version_resolves_to_one_path_and_pin(spark):
    def row(version, path="lake/a", pin=MONDAY, kind="mltable"):
        return ("lake-a-mltable", version, kind, "lake", path, None, pin, MONDAY)

    catalog = spark.createDataFrame([
        row("1"), row("1"), row("2"), row("2", path="lake/b"), row("3", pin=None), row("4", kind="uri_folder"),
        row("5"), row("5", pin=None)], ASSET_VERSIONS)
    assert [r.version for r in training.resolved_tables(catalog).collect()] == ["1"]

"""Continuous fits and the overlap of training and validation rows, on small made-up rows with results worked out by hand."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from test_drift_and_curves import DAY0, write
from modelrefresh.operators import lifetimes
from modelrefresh.operators.lifetimes import standing_rows
from modelrefresh.operators.totals import running_totals
from modelrefresh.plans.evaluation import validation_overlap_per_run
from modelrefresh.session import state_dir
from modelrefresh.sources.schemas import TABLES
from modelrefresh.streaming.refits import continuous_retraining_stream, published_models


def change(entity, day, seq, group="g", x=None, y=None, op="update", source=1):
    at = DAY0 + timedelta(days=day)
    return dict(entity_id=entity, source_id=source, model_group=group, op=op, commit_ts=at, commit_seq=seq, event_time=at, f_load=x, label=y)


def append(spark, root, rows):
    schema = TABLES["feature_log"]
    spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema).coalesce(1).write.mode(
        "append").parquet(f"{root}/feature_log.parquet")


def fits(spark, root, **how):
    return {r.model_group: (r.n_rows, r.slope and round(r.slope, 9), r.intercept and round(r.intercept, 9), r.status)
            for r in continuous_retraining_stream(spark, root, **how).collect()}


def test_fits_follow_the_changes(spark, tmp_path):
    root = write(spark, tmp_path, feature_log=[
        change(1, 1, 1, x=0.0, y=1.0), change(2, 1, 2, x=1.0, y=3.0), change(3, 1, 3, x=2.0, y=9.0),
        change(4, 1, 4, "flat", 0.1, 1.0), change(5, 1, 5, "flat", 0.1, 2.0), change(6, 1, 6, "gone", 1.0, 1.0),
        change(7, 1, 7, None, 1.0, 1.0), change(8, 1, 8, "empty"), change(9, 5, 90, op="delete")])
    ways = [{}, {"stop_first": True}, {"files_per_batch": 1}]
    first = {"g": (3, 4.0, pytest.approx(1 / 3), "Completed"), "flat": (2, None, None, "Failed"),
             "gone": (1, None, None, "Failed"), "empty": (0, None, None, "Failed")}
    for how in ways:
        assert fits(spark, root, **how) == first
    append(spark, root, [
        change(3, 2, 10, "flat", 1.1, 5.0), change(3, 2, 10, "flat", 1.1, 5.0),  # moves to another group, delivered twice
        change(6, 2, 11, "gone", op="delete"),  # the last row of its group
        change(9, 4, 12, x=50.0, y=50.0),  # older than the delete that came before it
        change(1, 0, 0, x=70.0, y=70.0)])  # older than the row it would replace
    second = {"g": (2, 2.0, 1.0, "Completed"), "flat": (3, 3.5, pytest.approx(1.15), "Completed"), "empty": (0, None, None, "Failed")}
    for how in ways:
        assert fits(spark, root, **how) == second
    # The second batch published the groups that it changed, and no others.
    models = published_models(spark, state_dir(spark, "continuous-fits", root, False, None))
    last = models.agg({"batch": "max"}).first()[0]
    assert {r.model_group: r.status for r in models.where(models.batch == last).collect()} == {
        "g": "Completed", "flat": "Completed", "gone": None}


def test_standing_rows_equal_a_count_per_question(spark):
    rng = random.Random(5)
    rows, seen = [], set()
    for seq in range(600):
        # One entity holds a third of all changes; several changes share a commit time.
        entity, path = (0 if rng.random() < 0.33 else rng.randint(1, 40)), "a"
        if entity > 30:
            path = "b"
        rows.append((path, entity, DAY0 + timedelta(hours=seq // 4), seq, rng.choice(["insert", "update", "update", "delete"]), rng.choice("xyz")))
    rows += rng.sample(rows, 30)
    times = [DAY0 + timedelta(hours=h) for h in range(-2, 160, 9)]
    while len(seen) < 80:
        seen.add((rng.choice("abc"), rng.choice("xyw"), rng.choice(times), rng.choice([None, *times[::3]])))

    def standing(path, at):
        newest = {}
        for p, entity, since, seq, op, group in sorted(rows, key=lambda r: r[3]):
            if p == path and since <= at:
                newest[entity] = (seq, op, group)
        return {(seq, group) for seq, op, group in newest.values() if op != "delete"}

    changes = spark.createDataFrame(rows, "path string, entity_id long, commit_ts timestamp, commit_seq long, op string, model_group string")
    asked = spark.createDataFrame(sorted(seen, key=str), "path string, group_name string, at timestamp, also_at timestamp")
    found = standing_rows(changes, asked).selectExpr("path", "group_name", "unix_seconds(at) at", "unix_seconds(also_at) also", "n").collect()
    want = {}
    for path, group, at, also in seen:
        rows_then = standing(path, at) if also is None else standing(path, at) & standing(path, also)
        want[path, group, int(at.timestamp()), also and int(also.timestamp())] = sum(g == group for _, g in rows_then)
    assert {(r.path, r.group_name, r.at, r.also): r.n for r in found} == want and len(found) == len(seen)
    assert any(n and also for (_, _, _, also), n in want.items())


def test_a_change_is_counted_once_however_many_times_are_asked(spark, monkeypatch):
    # 40 rows of one group, each updated weekly, with a pin between any two updates.
    rows = [("a", entity, DAY0 + timedelta(days=7 * week, minutes=entity), 100 * week + entity, "update", "g") for week in range(6) for entity in range(40)]
    asked = [("a", "g", DAY0 + timedelta(days=7 * week + 2), DAY0 + timedelta(days=7 * week + 1)) for week in range(6)]
    summed = []
    monkeypatch.setattr(lifetimes, "running_totals", lambda df, *how: summed.append(df.count()) or running_totals(df, *how))
    found = standing_rows(
        spark.createDataFrame(rows, "path string, entity_id long, commit_ts timestamp, commit_seq long, op string, model_group string"),
        spark.createDataFrame(asked, "path string, group_name string, at timestamp, also_at timestamp")).collect()
    assert [r.n for r in found] == [40] * 6
    # Besides the changes there are a few rows for each time asked for.
    assert summed[0] < 1.2 * len(rows)


def test_overlap_of_training_and_validation_rows(spark, tmp_path):
    def listed(name, day, training="azureml:t:1", validation="azureml:v:1", display="gg_20260501000000_x"):
        inputs = {k: v for k, v in (("training_data", training), ("validation_data", validation)) if v}
        return dict(name=name, list_pos=1, display_name=display, status="Completed", created_at=DAY0 + timedelta(days=day), inputs=inputs, tags={})

    def asset(name, kind, path, as_of=None, version="1"):
        return dict(name=name, version=version, kind=kind, datastore="lake", source_path=path, as_of=as_of, registered_at=DAY0)

    def source(source_id, path):
        return dict(source_id=source_id, container_name="lake", container_path=path, ml_workspace_name="w", resource_group="r",
                    storage_account_name="s")
    root = write(
        spark, tmp_path, data_sources=[source(1, "a"), source(2, "b")],
        asset_versions=[asset("t", "mltable", "lake/a", DAY0 + timedelta(days=2)), asset("v", "uri_folder", "lake/a"),
                        asset("v", "uri_folder", "lake/b", version="2"), asset("v", "uri_folder", "lake/a", version="3"),
                        asset("v", "uri_folder", "lake/b", version="3")],
        job_runs=[listed("later", 5), listed("later", 5), listed("earlier", 1), listed("other folder", 5, validation="azureml:v:2"),
                  listed("two paths", 5, validation="azureml:v:3"), listed("raw", 5, training="azureml://lake/a:1"),
                  listed("none", 5, validation=None), listed("no rows", 5, display="hh_20260501000000_x"), listed("unnamed", 5, display="G")],
        feature_log=[
            change(entity, day, seq, group, source=source) for entity, day, seq, group, source in [
                (1, 1, 1, "gg", 1), (2, 1, 2, "gg", 1), (3, 2, 3, "gg", 1), (3, 2, 3, "gg", 1), (4, 2, 4, "kk", 1), (2, 3, 5, "gg", 1),
                (1, 6, 6, "gg", 1), (5, 4, 7, "gg", 1), (6, 1, 8, "gg", 2)]])
    found = {r.name: (r.group_name, r.n_training, r.n_validation, r.n_overlap) for r in validation_overlap_per_run(spark, root).collect()}
    unknown = ("gg", None, None, None)
    assert found == {
        # Entities 1 and 3 stand unchanged since the pin; 2 was updated and 5 is new.
        "later": ("gg", 3, 4, 2), "earlier": ("gg", 3, 2, 2), "other folder": ("gg", 3, 1, 0), "no rows": ("hh", 0, 0, 0),
        "two paths": unknown, "raw": unknown, "none": unknown}

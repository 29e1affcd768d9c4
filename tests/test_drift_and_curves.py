"""Fits over spans, feature shift, completion curves and clean retraining on small made-up rows, with results worked out by hand."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from modelrefresh.operators import training as T
from modelrefresh.operators.totals import running_totals
from modelrefresh.plans import monitoring, training
from modelrefresh.sources.schemas import TABLES

DAY0 = datetime(2026, 5, 1, tzinfo=timezone.utc)


def write(spark, folder, **tables):
    """Tables from rows of named values; values that are not given are null."""
    for name, rows in tables.items():
        schema = TABLES[name]
        spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema).write.parquet(
            f"{folder}/{name}.parquet")
    return str(folder)


def run(name, group, stamp="20260501000000", version=None):
    inputs = {"training_data": f"azureml:lake-a-mltable:{version}"} if version else {}
    return dict(name=name, list_pos=1, display_name=f"{group}_{stamp}_x", status="Completed", created_at=DAY0, inputs=inputs, tags={})


def test_fits_over_spans_equal_a_fit_per_position(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        first = rng.randint(1, 20)
        rows.append(("g" if i % 3 else "h", first, rng.randint(first, 20), rng.gauss(1e3, 3), rng.gauss(5, 2)))
    rows += [("flat", 1, 20, 0.1, float(i)) for i in range(5)] + [("flat", 7, 7, 0.2, 1.0), ("one", 3, 4, 1.0, 1.0), ("g", 1, 20, None, 1.0)]
    table = spark.createDataFrame(rows, "g string, first int, last int, f_load double, label double")
    found = {(r.g, r.pin): r for r in T.least_squares_over_spans(table, ["g"], "first", "last", "pin").collect()}
    for group in ("g", "h", "flat", "one"):
        for pin in range(1, 21):
            seen = [(x, y) for g, a, b, x, y in rows if g == group and a <= pin <= b and x is not None]
            assert ((group, pin) in found) == bool(seen)
            if seen:
                r = found[group, pin]
                assert r.n_rows == len(seen) and r.fit_ok == (len({x for x, _ in seen}) > 1)
                if r.fit_ok:
                    x, y = np.array(seen).T
                    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
                    assert r.slope == pytest.approx(slope, rel=1e-9, abs=1e-10)
                    assert r.intercept == pytest.approx(y.mean() - slope * x.mean(), rel=1e-9, abs=1e-7)
                else:
                    assert r.slope is None and r.intercept is None


def test_running_totals_go_on_from_task_to_task(spark):
    rows = [("hot", i, i % 5) for i in range(500)] + [("b", i, 1) for i in range(3)]
    found = running_totals(spark.createDataFrame(rows, "k string, x int, v long"), ["k"], "x", ["v"]).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.v_to == sum(v for k, x, v in rows if k == r.k and x <= r.x)


def test_completion_curve_counts_unfinished_runs_while_observed(spark, tmp_path):
    def event(i, name, status, seconds):
        return dict(event_id=i, run_name=name, status=status, ts=DAY0 + timedelta(seconds=seconds), seq=i, received_at=DAY0)

    events = [event(1, "a", "Running", 0), event(2, "a", "Completed", 10), event(3, "b", "Running", 5), event(4, "b", "Failed", 25),
              event(5, "b", "Completed", 34.5), event(6, "c", "Running", 0), event(7, "c", "Failed", 20), event(8, "d", "Completed", 3),
              event(9, "e", "Completed", 1), event(2, "a", "Completed", 10), event(10, "f", "Running", 0)]
    root = write(spark, tmp_path, status_events=events, job_runs=[
        run("a", "aa"), run("b", "aa"), run("c", "aa"), run("c", "aa"), run("d", "aa"), run("e", "Not-a-group"), run("f", "ff")])
    found = [tuple(r) for r in monitoring.completion_time_curves(spark, root).orderBy("time_s").collect()]
    # d completes with its first event; b after 30 s, rounded up from 29.5; c is last seen after 20 s.
    assert found == [("aa", 0, 4, 1, 0.75), ("aa", 10, 3, 1, pytest.approx(0.5)), ("aa", 30, 1, 1, 0.0)]


@pytest.fixture
def lake(spark, tmp_path):
    """A table with a version before and one after a load; group aa trained on the first, bb on the second."""
    def change(seq, entity, day, load, label=1.0, op="insert", group="aa"):
        return dict(entity_id=entity, source_id=1, model_group=group, op=op, commit_ts=DAY0 + timedelta(days=day), commit_seq=seq,
                    f_load=load, f_temp=float("nan"), label=label)

    def version(name, day):
        return dict(name="lake-a-mltable", version=name, kind="mltable", datastore="lake", source_path="lake/a",
                    as_of=DAY0 + timedelta(days=day), registered_at=DAY0)

    changes = [change(1, 1, 0, 1.0), change(2, 2, 0, 2.0, 2.0), change(3, 3, 0, 3.0, 3.0), change(4, 9, 0, 5.0, group="bb"),
               change(5, 8, 0, 6.0, 2.0, group="bb"), change(6, 1, 4, 9.0, op="update"), change(7, 8, 4, None, None, "delete", "bb"),
               change(8, 2, 12, 7.0, 4.0, "update"), change(8, 2, 12, 7.0, 4.0, "update")]
    return write(spark, tmp_path, feature_log=changes, data_sources=[dict(
        source_id=1, subscription_id="s", resource_group="r", ml_workspace_name="w", storage_account_name="s", container_name="lake",
        container_path="a")], asset_versions=[version("20260502000000", 1), version("20260510000000", 9), version("20260514000000", 13)],
        job_runs=[run("a", "aa", version="20260502000000"), run("b", "bb", version="20260510000000"), run("c", "cc")])


def test_feature_shift_is_the_greatest_gap_of_the_distributions(spark, lake):
    found = {(r.group_name, r.variable): tuple(r)[4:] for r in training.feature_shift_per_group(spark, lake).collect()}
    assert len(found) == 10
    # Loads 1, 2, 3 became 9, 7, 3; labels 1, 2, 3 became 1, 4, 3; all temperatures are NaN.
    assert found["aa", "f_load"] == (3, 3, 0, 0, pytest.approx(2 / 3))
    assert found["aa", "label"] == (3, 3, 0, 0, pytest.approx(1 / 3))
    assert found["aa", "f_temp"] == (0, 0, 3, 3, None)
    assert found["bb", "f_load"] == (1, 1, 0, 0, 0.0)


def test_groups_are_retrained_without_the_bad_load(spark, lake):
    found = {r.group_name: r for r in training.retrain_without_bad_load(spark, lake).collect()}
    # Only bb trained on the load of 4 to 11 May, which deleted one of its rows; without it, both rows count.
    assert set(found) == {"bb"}
    r = found["bb"]
    assert (r.base_name, r.old_version, r.new_version, r.n_affected, r.n_rows, r.status) == (
        "b", "20260510000000", "20260514000000", 1, 2, "Completed")
    assert (r.slope, r.intercept) == (pytest.approx(1.0), pytest.approx(-4.0))

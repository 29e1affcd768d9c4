"""Classifiers per group and the backtest of weekly versions, on small made-up rows."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from conftest import data_dir
from test_drift_and_curves import DAY0, write
from modelrefresh.operators.logistic import fit_classifiers
from modelrefresh.plans import evaluation, training

FEATURES = ["a", "b", "c"]


def classifier_rows():
    rng = random.Random(8)
    rows = []
    for group, n in [(1, 400), (2, 9), (3, 40)]:
        for _ in range(n):
            a, b = rng.gauss(1e4, 3), rng.random()
            # The labels of group 3 follow one feature without noise, so its classes are apart.
            label = a if group == 3 else a / 3 + b + rng.gauss(0, 1)
            rows.append((group, a, b, 0.3 if group == 2 else rng.random() * 1e-6, label))
    rows += [(4, 1.0, float(i), 2.0, 5.0) for i in range(4)] + [(5, 1.0, 2.0, 3.0, 4.0), (6, None, 1.0, 1.0, 1.0)]
    return rows + [(1, float("nan"), 1.0, 1.0, 1.0), (1, 1.0, float("inf"), 1.0, 1.0), (1, 1.0, 1.0, 1.0, None)]


def test_classifiers_reach_the_minimum_of_the_loss(spark):
    rows = classifier_rows()
    table = spark.createDataFrame(rows, "group_id bigint, a double, b double, c double, label double").repartition(5)
    found = {r.group_id: r for r in fit_classifiers(table, FEATURES).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    for group in (1, 2, 3):
        data = np.array([r[1:] for r in rows if r[0] == group and all(v is not None and math.isfinite(v) for v in r)])
        x, label, r = data[:, :3], data[:, 3], found[group]
        cut = np.sort(label)[(len(label) - 1) // 2]
        spread = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
        z = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / spread])
        score = z @ np.array(r.coefficients)
        slope = z.T @ (1 / (1 + np.exp(-score)) - (label > cut)) + [0, *r.coefficients[1:]]
        assert (r.n_rows, r.n_positive, r.cut) == (len(x), (label > cut).sum(), cut)
        assert np.abs(slope).max() < 1e-9                                     # the loss is convex: no slope, no better fit
        assert r.log_loss == pytest.approx(np.logaddexp(0, np.where(label > cut, -score, score)).mean(), rel=1e-9)
    assert found[2].coefficients[3] == 0                                      # a feature that never varies
    for group, n in [(4, 4), (5, 1)]:                                         # no label above the cut
        assert (found[group].n_rows, found[group].n_positive, found[group].coefficients, found[group].log_loss) == (n, 0, None, None)
    assert fit_classifiers(table.limit(0), FEATURES).count() == 0


def test_classifiers_are_fitted_for_every_planned_group(spark):
    root = data_dir("0.001")
    found = evaluation.retrain_groups_logistic(spark, root).collect()
    planned = training.retrain_all_configs(spark, root).collect()
    assert sorted((r.config_id, r.group_name) for r in found) == sorted((r.config_id, r.group_name) for r in planned)
    assert {r.status for r in found} <= {"Completed", "Failed"} and any(r.status == "Completed" for r in found)
    assert all((r.status == "Failed") == (r.n_positive == 0) == (r.cut is None) == (r.intercept is None) for r in found)


def test_backtest_tests_each_version_on_the_changes_after_it(spark, tmp_path):
    def change(seq, day, load, label, group="g", op="insert", entity=None):
        return dict(entity_id=entity or seq, source_id=1, model_group=group, op=op, commit_ts=DAY0 + timedelta(days=day), commit_seq=seq,
                    f_load=load, label=label)
    # label = load up to the first version, then 2 * load + 1 from the second on.
    log = [change(1, 0, 0.0, 0.0), change(2, 0, 1.0, 1.0),
           change(3, 2, 2.0, 5.0), change(3, 2, 2.0, 5.0), change(4, 2, None, 1.0), change(5, 2, 1.0, 1.0, "new"),
           change(6, 3, 0.0, 1.0, op="update", entity=1), change(7, 3, 1.0, 3.0, op="update", entity=2),
           change(8, 5, 4.0, 9.0), change(9, 5, None, None, op="delete", entity=1), change(10, 9, 1.0, 1.0)]
    versions = [dict(name="lake-a-mltable", version=f"2026050{d}000000", kind="mltable", datastore="lake", source_path="lake/a",
                     as_of=DAY0 + timedelta(days=d - 1), registered_at=DAY0) for d in (2, 5, 8)]
    root = write(spark, tmp_path, feature_log=log, asset_versions=versions,
                 data_sources=[dict(source_id=1, ml_workspace_name="w", resource_group="r", storage_account_name="s",
                                    container_name="lake", container_path="a")])
    found = {(r.version[7], r.model_group): (r.n_test, r.rmse, r.rmse_before)
             for r in evaluation.backtest_weekly_retraining(spark, root).collect()}
    assert found.keys() == {("2", "g"), ("2", "new"), ("5", "g")}
    # Off by 3, 1 and 2 from label = load.
    assert found["2", "g"] == (3, pytest.approx(math.sqrt(14 / 3)), None)
    assert found["2", "new"] == (1, None, None)
    assert found["5", "g"] == (1, pytest.approx(0, abs=1e-6), pytest.approx(5))

"""Per-group training on small made-up rows, against numpy fits."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from modelrefresh.operators import training as T
from modelrefresh.session import ship_package

ROWS = "model_group string, f_temp double, f_load double, f_speed double, f_vib double, label double"
PLAN = "name string, group_name string"


def make_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for g, n in [("hot", 300), ("small", 7), ("const", 5), ("one", 1), ("nan", 4)]:
        for _ in range(n):
            load = 0.7 if g == "const" else rnd.random()
            temp, speed, vib = rnd.random(), rnd.random(), rnd.random()
            label = 2.0 + 3.0 * load - temp + 0.5 * speed + rnd.gauss(0, 0.01)
            if g == "nan" and rnd.random() < 0.5:
                label = float("nan")
            rows.append((g, temp, load, speed, vib, label))
    rows.append(("hot", 1.0, None, 1.0, 1.0, 1.0))                  # unusable row
    return rows


def test_least_squares_matches_numpy(spark):
    rows = make_rows(3)
    plan = spark.createDataFrame([(f"n_{g}", g) for g in ["hot", "small", "const", "one", "nan", "none"]], PLAN)
    stats = T.least_squares_stats(spark.createDataFrame(rows, ROWS))
    got = {r.group_name: r for r in T.fit_plan(plan, stats, [("group_name", "model_group")]).collect()}
    for g in ["hot", "small"]:
        xs = [(r[2], r[5]) for r in rows if r[0] == g and r[2] is not None and not math.isnan(r[5])]
        slope, intercept = np.polyfit([x for x, _ in xs], [y for _, y in xs], 1)
        assert got[g].status == "Completed" and got[g].n_rows == len(xs)
        assert got[g].slope == pytest.approx(slope, rel=1e-9)
        assert got[g].intercept == pytest.approx(intercept, rel=1e-9)
    for g, n in [("const", 5), ("one", 1), ("none", 0)]:
        assert (got[g].status, got[g].n_rows, got[g].slope, got[g].intercept) == ("Failed", n, None, None)
    assert got["nan"].n_rows == sum(1 for r in rows if r[0] == "nan" and not math.isnan(r[5]))


def test_custom_trainer_matches_numpy_and_isolates_failures(spark):
    class Exploding(T.LinearTrainer):
        """A trainer that fails on one group, to show that the others are not affected."""

        def partial(self, pdf):
            if (pdf["model_group"] == "boom").any():
                raise RuntimeError("made-up failure for the test")
            return T.LinearTrainer.partial(self, pdf)

    ship_package(spark)
    rows = make_rows(5) + [("boom", 1.0, 0.1, 0.2, 0.3, 0.4)] * 10
    df = spark.createDataFrame(rows, ROWS).repartition(6)           # groups are split across chunks
    plan = spark.createDataFrame([(f"n_{g}", g) for g in ["hot", "small", "const", "boom", "none"]], PLAN)
    got = {r.group_name: r for r in T.train_with(df, plan, Exploding()).collect()}
    hot = np.array([r[1:] for r in rows if r[0] == "hot" and None not in r and not math.isnan(r[5])])
    x = np.column_stack([np.ones(len(hot)), hot[:, :4]])
    coef = np.linalg.lstsq(x, hot[:, 4], rcond=None)[0]
    assert got["hot"].status == "Completed" and got["hot"].n_rows == len(hot)
    for name, want in zip(["intercept", "f_temp", "f_load", "f_speed", "f_vib"], coef):
        assert got["hot"].coefficients[name] == pytest.approx(want, rel=1e-6, abs=1e-9)
    assert got["boom"].status == "Failed" and "made-up failure" in got["boom"].error
    assert got["small"].status == "Completed"
    assert got["const"].status == "Failed"                          # singular: constant feature
    assert got["none"].status == "Failed" and got["none"].n_rows == 0


def test_merged_summaries_equal_one_summary():
    trainer = T.LinearTrainer()
    frame = pd.DataFrame([r for r in make_rows(9) if r[0] == "hot"], columns=["g", *trainer.columns])
    parts = [trainer.partial(frame.iloc[i::7]) for i in range(7)]
    merged = trainer.merge([trainer.merge(parts[:3]), trainer.merge(parts[3:])])
    whole, stepwise = trainer.finish(trainer.partial(frame)), trainer.finish(merged)
    assert stepwise["n_rows"] == whole["n_rows"]
    assert stepwise["coefficients"] == pytest.approx(whole["coefficients"])

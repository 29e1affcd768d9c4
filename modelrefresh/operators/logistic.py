"""A classifier per group: logistic regression on the standardised features.

All groups are fitted together by Newton's method. A step is one aggregation
over the rows, partial before the shuffle, that sums up each group's gradient
and curvature; the small systems are then solved in batches, and a group that
has converged takes no part in the next step. A step that would raise a group's
loss is halved until it lowers it, so every group reaches its minimum.
Between steps only one row per group is written.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrefresh.operators.totals import running_totals
from modelrefresh.session import ship_package
from modelrefresh.sources.store import materialize

# A group has converged when a further step would lower its loss by less than this share.
PRECISION = 1e-18
MODEL_SCHEMA = "group_id bigint, start array<double>, start_loss double, at array<double>, loss double, done boolean"


def finite(*columns: str) -> Column:
    """None of the columns is null, NaN or infinite."""
    return functools.reduce(Column.__and__, [F.coalesce(F.abs(c) < float("inf"), F.lit(False)) for c in columns])


def label_cuts(rows: DataFrame, sizes: DataFrame, label: str) -> DataFrame:
    """``group_id, cut, n_positive``: the lower median of each group's labels, and how many are above it.

    Running totals over the sorted labels find it, so no task holds a whole group.
    """
    totals = running_totals(rows.groupBy("group_id", label).agg(F.count("*").alias("n")), ["group_id"], label, ["n"])
    half = (totals.join(sizes, "group_id").where(2 * F.col("n_to") >= F.col("n_rows"))
            .groupBy("group_id").agg(F.min(F.struct(label, (F.col("n_rows") - F.col("n_to")).alias("above"))).alias("c")))
    return half.select("group_id", F.col(f"c.{label}").alias("cut"), F.col("c.above").alias("n_positive"))


def slopes(rows: DataFrame, models: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per group, the summed log loss at the coefficients ``at`` with its first and second derivatives."""
    scaled = [F.when(F.col("scale")[i] > 0, (F.col(c) - F.col("centre")[i]) / F.col("scale")[i]).otherwise(0.0).alias(f"z{i + 1}")
              for i, c in enumerate(features)]
    z = [F.lit(1.0), *[F.col(f"z{i + 1}") for i in range(len(features))]]
    score = functools.reduce(Column.__add__, [F.col("at")[i] * x for i, x in enumerate(z)])
    # Log loss of the true class, written so that large scores do not overflow.
    towards = F.when(F.col("positive"), F.col("score")).otherwise(-F.col("score"))
    loss = F.log1p(F.exp(-F.abs("score"))) + F.greatest(-towards, F.lit(0.0))
    chance = 1 / (1 + F.exp(-F.col("score")))
    return (rows.join(models, "group_id")
            .select("group_id", "at", (F.col(label) > F.col("cut")).alias("positive"), *scaled)
            .withColumn("score", score)
            .withColumns({"loss": loss, "chance": chance})
            .withColumns({"off": F.col("chance") - F.col("positive").cast("double"), "bend": F.col("chance") * (1 - F.col("chance"))})
            .groupBy("group_id").agg(
                F.sum("loss").alias("loss"), F.array(*[F.sum(F.col("off") * x) for x in z]).alias("gradient"),
                F.array(*[F.sum(F.col("bend") * x * y) for x, y in combinations_with_replacement(z, 2)]).alias("curvature")))


def newton_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The next coefficients of every group, from the sums at its last ones.

    The penalty, half the sum of the squared weights, is added here; the
    intercept carries none.
    """
    for pdf in batches:
        if not len(pdf):
            continue
        start, at, gradient = (np.stack(pdf[c].to_numpy()) for c in ("start", "at", "gradient"))
        k = at.shape[1]
        curvature = np.zeros((len(pdf), k, k))
        upper = np.triu_indices(k)
        curvature[:, upper[0], upper[1]] = curvature[:, upper[1], upper[0]] = np.stack(pdf["curvature"].to_numpy())
        penalty = np.diag([0.0] + [1.0] * (k - 1))
        gradient = gradient + at @ penalty
        log_loss, start_loss = pdf["loss"].to_numpy(), pdf["start_loss"].to_numpy()
        loss = log_loss + (at[:, 1:] ** 2).sum(axis=1) / 2
        lower = loss <= start_loss * (1 + 1e-10) + 1e-10
        curvature = np.where(lower[:, None, None], curvature + penalty, np.eye(k))
        step = -np.linalg.solve(curvature, gradient[:, :, None])[:, :, 0]
        gain = -(gradient * step).sum(axis=1)
        yield pd.DataFrame({
            "group_id": pdf["group_id"], "start": list(np.where(lower[:, None], at, start)),
            "start_loss": np.where(lower, loss, start_loss),
            "at": list(np.where(lower[:, None], at + step, (start + at) / 2)),
            "loss": log_loss, "done": lower & (gain <= PRECISION * np.maximum(1, loss))})


def fit_classifiers(rows: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """One classifier per ``group_id`` that tells labels above the group's lower median from the others.

    Rows with a missing or infinite value are left out, and a group without
    any other has no row in the result. A feature is centred and divided by its
    standard deviation; one that never varies counts as 0. A group whose
    labels are all at or below the cut has null ``coefficients`` and ``log_loss``.

    Returns ``group_id, n_rows, n_positive, cut, coefficients`` (intercept first, then
    a weight per feature) and the mean ``log_loss``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = materialize(rows.select("group_id", label, *features).where(finite(label, *features)), "classifier-rows")
    scale = [F.when(F.min(c) != F.max(c), F.stddev_pop(c)).otherwise(0.0) for c in features]
    stats = materialize(usable.groupBy("group_id").agg(
        F.count("*").alias("n_rows"), F.array(*[F.avg(c) for c in features]).alias("centre"), F.array(*scale).alias("scale")),
        "classifier-scales")
    groups = materialize(stats.join(label_cuts(usable, stats.select("group_id", "n_rows"), label), "group_id"), "classifier-groups")
    origin = F.array(*[F.lit(0.0)] * (len(features) + 1))
    models = groups.where("n_positive > 0").select(
        "group_id", origin.alias("start"), F.lit(float("inf")).alias("start_loss"), origin.alias("at"))
    fixed = groups.select("group_id", "cut", "centre", "scale")
    finished = []
    while not models.isEmpty():
        sums = slopes(usable, models.select("group_id", "at").join(fixed, "group_id"), features, label)
        stepped = materialize(models.join(sums, "group_id").mapInPandas(newton_steps, MODEL_SCHEMA), "classifier-steps")
        finished.append(stepped.where("done").select("group_id", F.col("at").alias("coefficients"), "loss"))
        models = stepped.where("not done").select("group_id", "start", "start_loss", "at")
    none = spark.createDataFrame([], "group_id bigint, coefficients array<double>, loss double")
    return (groups.join(functools.reduce(DataFrame.unionByName, finished, none), "group_id", "left")
            .select("group_id", "n_rows", "n_positive", "cut", "coefficients", (F.col("loss") / F.col("n_rows")).alias("log_loss")))

"""Retraining model groups on Spark.

The built-in trainer fits ``label = intercept + slope * f_load`` by ordinary
least squares per group with Spark's ``regr_*`` aggregates. They aggregate
partially on the map side, so the work is linear and a group holding a third
of all rows is cut down before the shuffle. The training rows are
aggregated per group first and only then joined with the plan, which has
one row per group, so the large side is never shuffled by a skewed key.

A custom trainer follows a mergeable protocol instead of receiving a whole
group at once: ``partial`` summarises a chunk of a group's rows, ``merge``
turns several summaries into one, and ``finish`` makes the model from the
last. Each task keeps one summary per group, and summaries are merged in two
steps, so no call gets a whole group or a summary of every task. A failure in
one group marks that group ``Failed`` and never touches another group's row.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPLETED, FAILED = "Completed", "Failed"


def usable(label: str = "label", feature: str = "f_load") -> Column:
    """A training row has a label and a feature, neither null nor NaN."""
    return (F.col(label).isNotNull() & ~F.isnan(label)
            & F.col(feature).isNotNull() & ~F.isnan(feature))


def fit_aggregates(label: Column, feature: Column) -> list[Column]:
    """Aggregates of one group's usable rows: count, least-squares fit and whether it exists.

    A fit needs two rows or more and a feature that takes two values or more.
    """
    ok = label.isNotNull() & ~F.isnan(label) & feature.isNotNull() & ~F.isnan(feature)
    y, x = F.when(ok, label), F.when(ok, feature)
    fit_ok = F.coalesce((F.count(x) >= 2) & (F.min(x) != F.max(x)), F.lit(False))
    return [F.count(x).alias("n_rows"), F.when(fit_ok, F.regr_slope(y, x)).alias("slope"),
            F.when(fit_ok, F.regr_intercept(y, x)).alias("intercept"), fit_ok.alias("fit_ok")]


def least_squares_stats(rows: DataFrame, group_cols: Sequence[str] = ("model_group",),
                        label: str = "label", feature: str = "f_load") -> DataFrame:
    """Per group: usable rows, and the fit when the feature takes two values or more."""
    return (rows.where(usable(label, feature)).groupBy(*group_cols)
            .agg(*fit_aggregates(F.col(label), F.col(feature))))


def aligned_runs(first: str, last: str) -> Column:
    """The positions from ``first`` (1 or more) to ``last`` as runs ``start, width``.

    Widths are powers of two and starts are aligned to them, as in a segment
    tree: a span of n positions has at most two runs of each width, and spans
    that overlap share most of theirs.
    """
    return F.expr(f"""flatten(transform(sequence(0, length(bin({last} - {first} + 1)) - 1), h -> transform(filter(array(
        struct(shiftright({first} - 1 + shiftleft(1, h) - 1, h) AS l, shiftright({last}, h) AS r, true AS left),
        struct(shiftright({first} - 1 + shiftleft(1, h) - 1, h) AS l, shiftright({last}, h) AS r, false AS left)),
        s -> s.l < s.r AND if(s.left, s.l, s.r) % 2 = 1),
        s -> struct(shiftleft(if(s.left, s.l, s.r - 1), h) + 1 AS start, shiftleft(1, h) AS width))))""")


def fit_moments(label: Column, feature: Column) -> list[Column]:
    """Aggregates of usable rows that :func:`merged_fits` puts together: their count, means and moments about them."""
    return [F.count("*").alias("n"), F.avg(feature).alias("mx"), F.avg(label).alias("my"), F.regr_sxx(label, feature).alias("sxx"),
            F.regr_sxy(label, feature).alias("sxy"), F.min(feature).alias("low"), F.max(feature).alias("high")]


def merged_fits(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The least-squares fit per ``keys`` over parts given by their :func:`fit_moments`.

    Parts are put together around their common mean, so nothing is ever taken
    off a sum and a fit is as precise as one over all rows.
    """
    centre = Window.partitionBy(*keys)
    dx = F.col("mx") - F.sum(F.col("n") * F.col("mx")).over(centre) / F.sum("n").over(centre)
    dy = F.col("my") - F.sum(F.col("n") * F.col("my")).over(centre) / F.sum("n").over(centre)
    total = (parts.withColumns({"dx": dx, "dy": dy}).groupBy(*keys)
             .agg(F.sum("n").alias("n_rows"), (F.sum(F.col("n") * F.col("mx")) / F.sum("n")).alias("mx"),
                  (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("my"),
                  F.sum(F.expr("sxx + n * dx * dx")).alias("sxx"), F.sum(F.expr("sxy + n * dx * dy")).alias("sxy"),
                  (F.min("low") != F.max("high")).alias("fit_ok")))
    slope = F.when(F.col("fit_ok"), F.col("sxy") / F.col("sxx"))
    return total.select(*keys, "n_rows", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"), "fit_ok")


def least_squares_over_spans(rows: DataFrame, group_cols: Sequence[str], first: str, last: str, at: str,
                             label: str = "label", feature: str = "f_load") -> DataFrame:
    """As :func:`least_squares_stats`, at every position ``at`` where rows are present from ``first`` to ``last``.

    A row adds to the few aligned runs of positions that make up its span, not
    to each position.
    """
    runs = (rows.where(usable(label, feature)).select(*group_cols, label, feature, F.inline(aligned_runs(first, last)))
            .groupBy(*group_cols, "start", "width").agg(*fit_moments(F.col(label), F.col(feature))))
    return merged_fits(runs.withColumn(at, F.explode(F.expr("sequence(start, start + width - 1)"))), [*group_cols, at])


def fit_plan(plan: DataFrame, stats: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Attach each plan row's fit; a group without usable rows fails with ``n_rows`` 0.

    ``on`` pairs plan columns with statistics columns, e.g.
    ``[("group_name", "model_group")]``.
    """
    renamed = stats
    for plan_col, stat_col in on:
        renamed = renamed.withColumnRenamed(stat_col, "_k_" + plan_col)
    cond = [F.col(p).eqNullSafe(F.col("_k_" + p)) for p, _ in on]
    joined = plan.join(renamed, cond[0] if len(cond) == 1 else _and(cond), "left")
    ok = F.coalesce(F.col("fit_ok"), F.lit(False))
    return joined.withColumns({
        "n_rows": F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint"),
        "slope": F.when(ok, F.col("slope")),
        "intercept": F.when(ok, F.col("intercept")),
        "status": F.when(ok, F.lit(COMPLETED)).otherwise(F.lit(FAILED)),
    }).drop("fit_ok", *["_k_" + p for p, _ in on])


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


class LinearTrainer:
    """Least squares on several features, from mergeable sufficient statistics.

    ``partial`` returns a chunk's ``X'X`` and ``X'y`` (with an intercept
    column) and row count, ``merge`` adds them up and ``finish`` solves the
    normal equations. A singular system (too few rows, a constant feature)
    fails the group.
    """

    def __init__(self, features: Sequence[str] = ("f_temp", "f_load", "f_speed", "f_vib"),
                 label: str = "label") -> None:
        self.features = list(features)
        self.label = label

    @property
    def columns(self) -> list[str]:
        return self.features + [self.label]

    def partial(self, pdf: pd.DataFrame) -> dict:
        data = pdf[self.columns].astype("float64").dropna()
        x = np.column_stack([np.ones(len(data))] + [data[c].to_numpy() for c in self.features])
        y = data[self.label].to_numpy()
        return {"n": int(len(data)), "xtx": (x.T @ x).tolist(), "xty": (x.T @ y).tolist()}

    def merge(self, partials: list[dict]) -> dict:
        return {"n": sum(p["n"] for p in partials),
                "xtx": np.sum([p["xtx"] for p in partials], axis=0).tolist(),
                "xty": np.sum([p["xty"] for p in partials], axis=0).tolist()}

    def finish(self, total: dict) -> dict:
        n, xtx, k = total["n"], np.asarray(total["xtx"]), len(self.features) + 1
        if n < k or np.linalg.matrix_rank(xtx) < k:
            raise ValueError(f"singular fit: {n} usable rows for {k} coefficients")
        coef = np.linalg.solve(xtx, np.asarray(total["xty"]))
        return {"n_rows": n,
                "coefficients": dict(zip(["intercept"] + self.features, map(float, coef)))}


# Summaries of one group that meet in one merge: the tasks' are first merged in so many sets.
MERGE_SETS = 256
# A task passes its summaries on when it holds this many groups.
HELD_GROUPS = 10_000
SUMMARY_SCHEMA = "g string, n long, partial string, error string"


def train_with(rows: DataFrame, plan: DataFrame, trainer, group_col: str = "model_group",
               plan_group_col: str = "group_name", keep: Sequence[str] = ("name",)) -> DataFrame:
    """Train every planned group with a mergeable ``trainer``; one row per plan row.

    Only planned groups reach Python. Output columns: ``keep``, ``group_name``,
    ``n_rows`` (the usable rows if the trainer counts them as ``n``),
    ``coefficients`` (a map of names to values), ``status`` and ``error``.
    """
    def merged(summaries: list[tuple]) -> tuple:
        """One summary ``(n, partial, error)`` of several; an error fails them all."""
        n = sum(s[0] for s in summaries)
        errors = [s[2] for s in summaries if s[2] is not None]
        if errors or len(summaries) == 1:
            return n, None if errors else summaries[0][1], errors[0] if errors else None
        try:
            return n, trainer.merge([s[1] for s in summaries]), None
        except Exception as exc:  # isolate the group: it fails, others go on
            return n, None, repr(exc)

    def summaries_of(pdf: pd.DataFrame) -> list[tuple]:
        return [(int(n), json.loads(p) if isinstance(p, str) else None, e if isinstance(e, str) else None)
                for n, p, e in zip(pdf["n"], pdf["partial"], pdf["error"])]

    def table(found: dict) -> pd.DataFrame:
        return pd.DataFrame([(g, n, None if p is None else json.dumps(p), e) for g, (n, p, e) in found.items()],
                            columns=["g", "n", "partial", "error"])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        for pdf in batches:
            for g, sub in pdf.groupby(group_col, dropna=False, sort=False):
                g = None if pd.isna(g) else g
                try:
                    new = (len(sub), trainer.partial(sub), None)
                except Exception as exc:  # isolate the group: it fails, others go on
                    new = (len(sub), None, repr(exc))
                held[g] = merged([held[g], new]) if g in held else new
            if len(held) > HELD_GROUPS:
                yield table(held)
                held = {}
        if held:
            yield table(held)

    def merge_set(pdf: pd.DataFrame) -> pd.DataFrame:
        return table({pdf["g"].iloc[0]: merged(summaries_of(pdf))})

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        n_rows, total, error = merged(summaries_of(pdf))
        coefficients = None
        if error is None:
            n_rows = int(total.get("n", n_rows))
            try:
                model = trainer.finish(total)
                n_rows, coefficients = int(model["n_rows"]), model["coefficients"]
            except Exception as exc:  # the group fails alone
                error = repr(exc)
        return pd.DataFrame([(pdf["g"].iloc[0], n_rows, coefficients, FAILED if error else COMPLETED, error)],
                            columns=["g", "n_rows", "coefficients", "status", "error"])

    planned = plan.select(F.col(plan_group_col).alias("g")).distinct()
    needed = rows.select(group_col, *[c for c in trainer.columns if c != group_col])
    models = (needed.join(planned, needed[group_col].eqNullSafe(planned["g"]), "left_semi")
              .mapInPandas(summarise, SUMMARY_SCHEMA)
              .withColumn("set", F.spark_partition_id() % MERGE_SETS)
              .groupBy("g", "set").applyInPandas(merge_set, SUMMARY_SCHEMA)
              .groupBy("g").applyInPandas(
                  finish, "g string, n_rows long, coefficients map<string,double>, status string, error string"))
    wanted = plan.select(*keep, plan_group_col)
    joined = wanted.join(models, wanted[plan_group_col].eqNullSafe(models.g), "left")
    return joined.select(
        *keep, plan_group_col,
        F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"), "coefficients",
        F.coalesce(F.col("status"), F.lit(FAILED)).alias("status"),
        F.when(F.col("status").isNull(), F.lit("no training rows"))
        .otherwise(F.col("error")).alias("error"))

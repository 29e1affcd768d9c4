"""Jobs that judge and extend retraining: backtests of its models, and classifiers beside its fits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelrefresh.functions import assets as A
from modelrefresh.operators import planning as P
from modelrefresh.operators import snapshot as SN
from modelrefresh.operators import training as T
from modelrefresh.operators.lifetimes import standing_rows
from modelrefresh.operators.logistic import fit_classifiers
from modelrefresh.plans.settings import SCHEDULED_AT
from modelrefresh.plans.snapshots import logged_paths
from modelrefresh.plans.training import (fits_per_pin, planned_groups, resolved_tables, rows_asked_for,
                                         with_training_reference)
from modelrefresh.session import job_dir
from modelrefresh.sources.store import materialize, write_once
from modelrefresh.sources.tables import input_identity, read_table

VALIDATION_SLOT = "validation_data"
CLASSIFIED = ("f_temp", "f_load", "f_speed", "f_vib")


def squared_error(slope: str, intercept: str) -> Column:
    """The summed squared error of a line over rows given by their count, means and centred moments."""
    b, off = F.col(slope), F.col("my") - F.col(intercept) - F.col(slope) * F.col("mx")
    return F.greatest(F.col("syy") - 2 * b * F.col("sxy") + b * b * F.col("sxx"), F.lit(0.0)) + F.col("n") * off * off


def backtest_weekly_retraining(spark: SparkSession, root: str) -> DataFrame:
    """Whether retraining pays off: each version's models on the data that came after it, beside those of the version before.

    A version is tested on the changes committed between its pin and the next
    one's. They are summed up per group and interval before they meet any
    model, so the log is read once for all versions and a hot group costs no more
    than others. ``rmse_before`` is the error of the preceding version's model on the same rows.
    """
    in_order = Window.partitionBy("asset", "path").orderBy("as_of", "version")
    tables = resolved_tables(read_table(spark, root, "asset_versions")).where(A.is_version_stamp(F.col("version")))
    pins = materialize(tables.select("path", "as_of").distinct(), "tested-pins")
    tested = (tables.join(SN.pin_numbers(pins), ["path", "as_of"])
              .withColumns({"before": F.lag("as_of").over(in_order), "next": F.lead("pin").over(in_order)})
              .where(F.col("next") > F.col("pin"))
              .select("asset", "version", "path", "as_of", "before", F.explode(F.sequence(F.col("pin") + 1, F.col("next"))).alias("pin")))

    changes = (logged_paths(spark, root).where((F.col("op") != SN.DELETE) & F.col("model_group").isNotNull() & T.usable())
               .select("path", "commit_ts", "commit_seq", "model_group", "f_load", "label").dropDuplicates(["commit_seq"]))
    sums = (SN.changes_between_pins(changes.join(pins.select("path").distinct(), "path", "left_semi"), pins)
            .groupBy("path", "pin", "model_group")
            .agg(F.count("*").alias("n"), F.avg("f_load").alias("mx"), F.avg("label").alias("my"),
                 F.regr_sxx("label", "f_load").alias("sxx"), F.regr_sxy("label", "f_load").alias("sxy"),
                 F.regr_syy("label", "f_load").alias("syy")))

    fits = materialize(fits_per_pin(spark, root, pins).select("path", "as_of", "model_group", "slope", "intercept"), "tested-fits")
    earlier = fits.select("path", F.col("as_of").alias("before"), "model_group", F.col("slope").alias("slope_before"),
                          F.col("intercept").alias("intercept_before"))
    judged = (tested.join(sums, ["path", "pin"]).join(fits, ["path", "as_of", "model_group"], "left")
              .join(earlier, ["path", "before", "model_group"], "left"))
    return (judged.groupBy(F.col("asset").alias("name"), "version", "model_group")
            .agg(F.sum("n").alias("n_test"), F.sqrt(F.sum(squared_error("slope", "intercept")) / F.sum("n")).alias("rmse"),
                 F.sqrt(F.sum(squared_error("slope_before", "intercept_before")) / F.sum("n")).alias("rmse_before")))


def retrain_groups_logistic(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT) -> DataFrame:
    """Retrain every configuration's groups with a classifier on all four features that tells high labels from low ones.

    Groups and training rows are those of the scheduled retraining of all
    configurations; configurations that train a group on the same pin share its
    fit. A group without high labels fails alone.
    """
    def build() -> DataFrame:
        plan = materialize(planned_groups(spark, root, at), "planned-groups")
        # Written before use, so that the ids stay the same whenever a task is repeated.
        asked = materialize(plan.select("group_name", "path", "as_of").distinct()
                            .withColumn("group_id", F.monotonically_increasing_id()), "asked-groups")
        models = fit_classifiers(rows_asked_for(spark, root, asked), CLASSIFIED)
        fitted = F.col("coefficients").isNotNull()
        weights = [F.col("coefficients")[i].alias(c) for i, c in enumerate(("intercept", "w_temp", "w_load", "w_speed", "w_vib"))]
        same = [plan[c].eqNullSafe(asked[c]) for c in ("group_name", "path", "as_of")]
        return (plan.join(asked, same).join(models, "group_id", "left").select(
            "config_id", plan["group_name"], F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"), F.when(fitted, F.col("cut")).alias("cut"), *weights,
            "log_loss", F.when(fitted, T.COMPLETED).otherwise(T.FAILED).alias("status")))

    state = input_identity(spark, root, "retrain_configs", "job_runs", "asset_versions", "data_sources", "feature_log")
    return write_once(spark, job_dir(spark, "trained-classifiers", root, state, A.utc(at).isoformat()), build)[0]


def validation_overlap_per_run(spark: SparkSession, root: str) -> DataFrame:
    """How many rows each run was validated on, and how many of them it had been trained on.

    Training rows are pinned by the run's data version. The validation folder has no
    pin: it is read as it stood when the run was created. A row is in both if it
    is the same change, so one updated since the pin doesn't count. Runs whose
    data can't be found have null counts.
    """
    catalog = read_table(spark, root, "asset_versions")
    folders = (catalog.where(F.col("kind") == A.FOLDER_KIND).groupBy(F.col("name").alias("folder"), F.col("version").alias("folder_version"))
               .agg(F.count_distinct("source_path").alias("n"), F.min("source_path").alias("folder_path")).where("n = 1"))
    validated = P.slot_path(VALIDATION_SLOT)
    named = A.is_asset_reference(validated)
    runs = with_training_reference(P.distinct_runs(P.in_scope(read_table(spark, root, "job_runs"), ()))).withColumns({
        "folder": F.when(named, A.reference_name(validated)), "folder_version": F.when(named, A.reference_version(validated))})

    # A run asks for its rows at the pin, those at its start, and those that stood at both.
    both = F.when(F.col("path") == F.col("folder_path"), F.col("as_of"))
    asked = F.expr("""filter(array(
        struct('n_training' AS count, path, as_of AS at, CAST(NULL AS timestamp) AS also_at),
        struct('n_validation' AS count, folder_path AS path, created_at AS at, CAST(NULL AS timestamp) AS also_at),
        struct('n_overlap' AS count, path, created_at AS at, both AS also_at)), q -> q.count != 'n_overlap' OR q.also_at IS NOT NULL)""")
    questions = materialize(runs.join(resolved_tables(catalog), ["asset", "version"]).join(folders, ["folder", "folder_version"])
                            .withColumn("both", both).select("name", "group_name", F.inline(asked)), "asked-rows")
    what = ["path", "group_name", "at", "also_at"]
    counted = standing_rows(logged_paths(spark, root), questions.select(*what).distinct()).alias("c")
    same = [F.col(f"q.{c}").eqNullSafe(F.col(f"c.{c}")) for c in what]
    answers = (questions.alias("q").join(counted, same).groupBy("q.name")
               .agg(*[F.coalesce(F.sum(F.when(F.col("count") == c, F.col("n"))), F.lit(0)).alias(c)
                      for c in ("n_training", "n_validation", "n_overlap")]))
    return runs.select("name", "group_name").join(answers, "name", "left")

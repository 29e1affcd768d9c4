"""Jobs over the run history: ingest, audit and plan retraining.

Each job is a function of ``(spark, root, ...)`` that reads the tables under
``root`` and returns a DataFrame; parameters default to the scheduled job's
settings in :mod:`modelrefresh.plans.settings`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrefresh.errors import NoJobsInScope
from modelrefresh.functions.naming import group_part, matches_name_rule, run_name_pattern, run_name_patterns
from modelrefresh.functions.parsing import whole_seconds
from modelrefresh.operators import planning as P
from modelrefresh.plans.settings import DEFAULT_BINDINGS, SCHEDULED_AT, SCHEDULED_VERSION
from modelrefresh.session import job_dir
from modelrefresh.sources.store import write_once
from modelrefresh.sources.tables import check_part_files, input_identity, read_table

# The group list the prefix-narrowed example plan retrains.
EXAMPLE_PREFIX = "fleetwear,Fleetwear"


def ingest_run_history(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Load the job service's run listing into a typed runs table, one row per run.

    The listing is read with its declared schema (a listing with other
    columns or types is rejected whole), repeated listings collapse to one
    row, and the result is written once to the working folder. Malformed
    names and null paths are kept: planning treats them as out of scope.
    """
    def build() -> DataFrame:
        if fmt == "parquet":
            check_part_files(spark, root, "job_runs")
        return P.distinct_runs(read_table(spark, root, "job_runs", fmt))
    runs, _ = write_once(spark, job_dir(spark, "runs", root, input_identity(spark, root, "job_runs", fmt=fmt)), build)
    return runs


def _write_plan(spark: SparkSession, plan: DataFrame, *key) -> DataFrame:
    """Write the plan once, before any training, and fail if it is empty."""
    written, _ = write_once(spark, job_dir(spark, "plan", *key), lambda: plan)
    if written.isEmpty():
        raise NoJobsInScope()
    return written


def written_plan(spark: SparkSession, root: str, bindings: Sequence[tuple[str, str]],
                 version: str, at: datetime, model_name_prefix: str | None = None,
                 history: DataFrame | None = None, journal: str | None = None) -> DataFrame:
    """The plan with the template columns each new run inherits, written once.

    Templates come from the run listing, or from ``history``, the runs that the
    jobs of ``journal`` know.
    """
    run_name_pattern(model_name_prefix)  # reject a bad prefix before reading anything
    runs = read_table(spark, root, "job_runs") if history is None else history
    plan = P.plan_retraining(runs, bindings, version, at, model_name_prefix)
    return _write_plan(spark, plan, root, input_identity(spark, root, "job_runs"), tuple(bindings), version, at,
                       model_name_prefix, journal)


def plan_retraining(spark: SparkSession, root: str,
                    bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS,
                    version: str = SCHEDULED_VERSION, at: datetime = SCHEDULED_AT,
                    model_name_prefix: str | None = None) -> DataFrame:
    """Choose each group's newest in-scope run and plan its retraining on ``version``.

    The plan is written once to the working folder before any training, so
    a restarted job reuses it; an empty scope fails with
    ``No jobs in scope to retrain.``
    """
    return written_plan(spark, root, bindings, version, at, model_name_prefix).select(P.PLAN_COLUMNS)


def plan_retraining_for_prefix(spark: SparkSession, root: str,
                               model_name_prefix: str = EXAMPLE_PREFIX, **kwargs) -> DataFrame:
    """Plan retraining only for the groups of a comma-separated list.

    The group part of a name must equal one item exactly, so ``fleetwear``
    does not select ``fleetwear2``; items are case-sensitive regular
    expressions. A list containing ``_`` is rejected before any run is read.
    """
    return plan_retraining(spark, root, model_name_prefix=model_name_prefix, **kwargs)


def _named_runs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs under the default naming rule, narrowed to the columns counts need."""
    runs = (read_table(spark, root, "job_runs")
            .where(matches_name_rule(F.col("display_name"), run_name_pattern()))
            .select("name", "display_name", "list_pos", "status"))
    return P.with_name_parts(runs.dropDuplicates(["name"]))


def latest_run_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The newest run of every group under the naming rule, with the group's run count.

    One aggregation: the count and the arg-max are both computed partially
    before the shuffle by group, so a hot group costs no more than others.
    """
    runs = _named_runs(spark, root)
    newest = F.max_by(F.struct("name", "list_pos", "status"),
                      F.struct("training_timestamp", (-F.col("list_pos")).alias("p")))
    return (runs.groupBy("group_name")
            .agg(newest.alias("t"), F.max("training_timestamp").alias("training_timestamp"),
                 F.count("*").alias("n_runs"))
            .select("group_name", "t.name", "training_timestamp", "t.list_pos", "t.status",
                    "n_runs"))


def group_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per group, the size and health of its run history and its template's status."""
    runs = _named_runs(spark, root)
    template_status = F.max_by(F.col("status"),
                               F.struct("training_timestamp", (-F.col("list_pos")).alias("p")))
    return (runs.groupBy("group_name")
            .agg(F.count("*").alias("n_runs"),
                 F.count_if(F.col("status") == "Completed").alias("n_completed"),
                 F.count_if(F.col("status") == "Failed").alias("n_failed"),
                 F.min("training_timestamp").alias("first_stamp"),
                 F.max("training_timestamp").alias("last_stamp"),
                 template_status.alias("template_status")))


def scope_audit(spark: SparkSession, root: str,
                bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS) -> DataFrame:
    """For every run, why it is or is not in scope: name rule, missing slots, wrong prefixes."""
    runs = read_table(spark, root, "job_runs")
    name_ok = matches_name_rule(F.col("display_name"), run_name_pattern())
    missing = [F.when(P.slot_path(slot).isNull(), F.lit(slot)) for slot, _ in bindings]
    wrong = [F.when(P.slot_path(slot).isNotNull() & ~P.slot_path(slot).startswith(F.lit(value)),
                    F.lit(slot)) for slot, value in bindings]

    def sorted_list(items):
        if not items:
            return F.array().cast("array<string>")
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))

    return (runs.select(
        "name", name_ok.alias("name_ok"),
        sorted_list(missing).alias("missing_slots"),
        sorted_list(wrong).alias("wrong_prefix"),
        F.when(name_ok, group_part(F.col("display_name"))).alias("group_name"))
        .dropDuplicates(["name"])
        .withColumn("in_scope", F.col("name_ok") & (F.size("missing_slots") == 0)
                    & (F.size("wrong_prefix") == 0))
        .select("name", "name_ok", "missing_slots", "wrong_prefix", "in_scope", "group_name"))


def validated_configs(configs: DataFrame) -> DataFrame:
    """Each configuration with its parsed wait settings and whether it can be run.

    Invalid configurations are quarantined rather than failing the others:
    a null asset list, an entry with a null name or value, a repeated slot,
    a missing or negative timeout, a missing or non-positive delay, or a
    group list containing ``_``.
    """
    da = F.col("data_assets")
    names = F.transform(da, lambda x: x["name"])
    entries_ok = F.forall(da, lambda x: x["name"].isNotNull() & x["value"].isNotNull())
    distinct_ok = F.size(F.array_distinct(names)) == F.size(da)
    prefix_ok = F.col("model_name_prefix").isNull() | ~F.col("model_name_prefix").contains("_")
    return (configs
            .withColumns({"timeout_s": whole_seconds(F.col("refresh_timeout")),
                          "delay_s": whole_seconds(F.col("refresh_delay")),
                          "n_bindings": F.coalesce(F.size(da), F.lit(0)).cast("int")})
            .withColumn("valid", F.coalesce(
                da.isNotNull() & entries_ok & distinct_ok
                & (F.col("timeout_s") >= 0) & (F.col("delay_s") > 0) & prefix_ok,
                F.lit(False))))


def validate_retrain_configs(spark: SparkSession, root: str) -> DataFrame:
    """Parse and check every retraining configuration before any run is planned.

    Invalid rows are written, with their parsed fields, to a quarantine table
    in the working folder so that they can be fixed and replayed.
    """
    configs = validated_configs(read_table(spark, root, "retrain_configs"))
    result = configs.select("config_id", "timeout_s", "delay_s", "n_bindings", "valid")
    write_once(spark, job_dir(spark, "config-quarantine", root, input_identity(spark, root, "retrain_configs")),
               lambda: configs.where(~F.col("valid")))
    return result


def runnable_configs(spark: SparkSession, root: str) -> DataFrame:
    """The valid configurations."""
    return (validated_configs(read_table(spark, root, "retrain_configs")).where("valid")
            .select("config_id", "data_assets", "model_name_prefix", "timeout_s", "delay_s"))


def config_bindings(configs: DataFrame) -> DataFrame:
    """One row per watched slot of each configuration; one empty slot where it watches none."""
    none = F.array(F.struct(F.lit("").alias("name"), F.lit("").alias("value")))
    assets = F.when(F.size("data_assets") == 0, none).otherwise(F.col("data_assets"))
    return (configs.select("config_id", F.greatest(F.size("data_assets"), F.lit(1)).alias("n_bindings"),
                           F.explode(assets).alias("b"))
            .select("config_id", "n_bindings", F.col("b.name").alias("slot"), F.col("b.value").alias("value")))


def watched_inputs(runs: DataFrame, watched: DataFrame) -> DataFrame:
    """``name`` and ``met``: the ``(slot, value)`` pairs of ``watched`` that a run's inputs start with.

    Input paths are cut to the lengths that watched values of their slot have,
    so both sides meet on equal slots and prefixes.
    """
    lengths = watched.select("slot", F.length("value").alias("length")).distinct()
    slots = F.concat(F.map_entries(F.coalesce("inputs", F.create_map().cast("map<string,string>"))),
                     F.array(F.struct(F.lit("").alias("key"), F.lit("").alias("value"))))
    return (runs.select("name", F.explode(slots).alias("i"))
            .select("name", F.col("i.key").alias("slot"), F.col("i.value").alias("path"))
            .join(lengths, "slot")
            .select("name", "slot", F.substring("path", F.lit(1), F.col("length")).alias("value"))
            .join(watched, ["slot", "value"], "left_semi")
            .groupBy("name").agg(F.array_sort(F.collect_set(F.struct("slot", "value"))).alias("met")))


def templates_per_config(runs: DataFrame, configs: DataFrame, *keys: str) -> DataFrame:
    """The newest run in scope per configuration and group, and per value of the columns ``keys``.

    A configuration has a run in scope if all its bindings are met and the
    run's name follows its rule. Both are the same for all runs of a group that
    meet the same watched inputs, so only the newest of them meets the
    configurations. Names with further ``_`` or line breaks, which a group list
    may split in another way, stand for themselves.
    """
    bindings = config_bindings(configs)
    ruled = runs.where(matches_name_rule(F.col("display_name"), "_[0-9]{14}_"))
    plain = F.col("display_name").rlike(r"^[^_\n]*_[0-9]{14}_[^_\n]*$")
    narrow = P.with_name_parts(ruled).select(
        "name", "display_name", "group_name", "training_timestamp", "list_pos", *keys,
        F.when(~plain, F.col("display_name")).alias("own_name"))
    met = watched_inputs(ruled, bindings.select("slot", "value").distinct())
    newest = P.latest_per_group(narrow.join(met, "name"), "met", "own_name", *keys)
    in_scope = (newest.select("name", F.explode("met").alias("m")).select("name", "m.*")
                .join(bindings, ["slot", "value"])
                .groupBy("name", "config_id", "n_bindings").agg(F.count_distinct("slot").alias("n"))
                .where(F.col("n") == F.col("n_bindings")).select("name", "config_id"))
    named = (newest.drop("met", "own_name").join(in_scope, "name")
             .join(configs.select("config_id", "data_assets", "model_name_prefix"), "config_id")
             .where(matches_name_rule(F.col("display_name"), run_name_patterns(F.col("model_name_prefix")))))
    chosen = P.latest_per_group(named, "config_id", *keys)
    rest = P.distinct_runs(runs.join(chosen.select("name"), "name", "left_semi")).drop(*[c for c in chosen.columns if c != "name"])
    return chosen.join(rest, "name")


def rebound_to_configs(version: F.Column) -> F.Column:
    """Inputs with every slot that the row's ``data_assets`` watch set to ``<value>:<version>``."""
    values = F.map_from_entries("data_assets")
    return F.transform_values("inputs", lambda slot, path: F.coalesce(
        F.concat(F.try_element_at(values, slot), F.lit(":"), version), path))


def plan_all_configs(runs: DataFrame, configs: DataFrame, version_col: F.Column, at: datetime) -> DataFrame:
    """Plans of several configurations over one run history, keyed by ``config_id``.

    New run names hash in the configuration, so they are unique across the
    whole output even when two configurations plan the same group.
    """
    templates = templates_per_config(runs, configs)
    cols = P.new_run_columns(at, version_col, scope=F.col("config_id").cast("string"))
    rebound = rebound_to_configs(version_col)
    return templates.select(
        "config_id", "group_name", "training_timestamp",
        cols["base_name"].alias("base_name"), cols["name"].alias("name"),
        cols["display_name"].alias("display_name"), cols["status"].alias("status"),
        rebound.alias("inputs"), *P.INHERITED)


def plan_retraining_all_configs(spark: SparkSession, root: str,
                                version: str = SCHEDULED_VERSION,
                                at: datetime = SCHEDULED_AT) -> DataFrame:
    """Plan retraining for every valid configuration at once over one run history.

    A configuration with nothing in scope contributes no rows and does not
    fail the others.
    """
    configs = runnable_configs(spark, root)
    runs = read_table(spark, root, "job_runs")
    plan = plan_all_configs(runs, configs, F.lit(version), at)
    written, _ = write_once(spark, job_dir(
        spark, "plan-all", root, input_identity(spark, root, "job_runs", "retrain_configs"), version, at), lambda: plan)
    return written.select("config_id", *P.PLAN_COLUMNS)

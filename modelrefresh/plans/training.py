"""Retraining jobs: fit every planned group on the pinned data version.

The scheduled workflow is: resolve (or register) the data version, write
the plan, train every planned group, record the new runs in the run history
and fail if a group failed or training outlasted the timeout. Every step
writes once to the working folder under a key of its inputs and
parameters, so a job restarted after a stop reuses what was written and
appends each new run exactly once.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelrefresh.errors import NoJobsInScope, RejectedSource, SomeJobsFailed, TimeoutReached
from modelrefresh.functions import assets as A
from modelrefresh.operators import catalog as C
from modelrefresh.operators import planning as P
from modelrefresh.operators import snapshot as SN
from modelrefresh.operators import training as T
from modelrefresh.operators.status import COMPLETED, NOT_STARTED
from modelrefresh.operators.totals import running_totals
from modelrefresh.plans.catalog import current_catalog, register, registrations, resolve_version
from modelrefresh.plans.planning import rebound_to_configs, runnable_configs, templates_per_config, written_plan
from modelrefresh.plans.settings import DEFAULT_BINDINGS, DEFAULT_TIMEOUT_S, SCHEDULED_AT, SCHEDULED_VERSION
from modelrefresh.plans.snapshots import logged_paths, lookup_asset, table_asset_rows
from modelrefresh.session import job_dir, ship_package, state_dir
from modelrefresh.sources.schemas import JOB_RUNS
from modelrefresh.sources.store import committed_attempts, committed_children, materialize, write_once
from modelrefresh.sources.tables import input_identity, read_table

log = logging.getLogger(__name__)

TRAINING_SLOT = "training_data"
# The first week of the half-year backfill.
FIRST_MONDAY = datetime(2026, 1, 12, 8, tzinfo=timezone.utc)
RESULT_COLUMNS = ["group_name", "training_timestamp", "base_name", "name", "display_name",
                  "inputs", "n_rows", "slope", "intercept", "status"]


def training_value(bindings: Sequence[tuple[str, str]]) -> str:
    """The binding value of the training table: the ``training_data`` slot, else the first."""
    for slot, value in bindings:
        if slot == TRAINING_SLOT:
            return value
    return bindings[0][1]


def _fit(plan: DataFrame, rows: DataFrame) -> DataFrame:
    return T.fit_plan(plan, T.least_squares_stats(rows), [("group_name", "model_group")])


def retrain_groups_least_squares(spark: SparkSession, root: str,
                                 bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS,
                                 at: datetime = SCHEDULED_AT) -> DataFrame:
    """Retrain every planned group on the pinned version with the built-in least-squares fit."""
    catalog = read_table(spark, root, "asset_versions")
    version = resolve_version(spark, catalog, bindings)
    plan = written_plan(spark, root, bindings, version, at)
    asset = lookup_asset(catalog, f"{A.strip_scheme(training_value(bindings))}:{version}",
                         A.TABLE_KIND)
    return _fit(plan, table_asset_rows(spark, root, asset)).select(
        "name", "group_name", "n_rows", "slope", "intercept", "status")


def retrain_groups_custom_trainer(spark: SparkSession, root: str, trainer=None,
                                  bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS,
                                  at: datetime = SCHEDULED_AT) -> DataFrame:
    """Retrain every planned group with a user trainer (by default a multi-feature linear fit).

    The trainer follows the mergeable protocol of
    :class:`modelrefresh.operators.training.LinearTrainer`; its ``finish``
    runs once per group on that group's partial summaries.
    """
    trainer = trainer or T.LinearTrainer()
    ship_package(spark)
    catalog = read_table(spark, root, "asset_versions")
    version = resolve_version(spark, catalog, bindings)
    plan = written_plan(spark, root, bindings, version, at)
    asset = lookup_asset(catalog, f"{A.strip_scheme(training_value(bindings))}:{version}",
                         A.TABLE_KIND)
    return T.train_with(table_asset_rows(spark, root, asset), plan, trainer)


class Stopped(RuntimeError):
    """Raised by a job told to stop at a given step, as a lost driver would."""


@dataclass
class Retraining:
    """A finished retraining: its rows, version and how long training took."""
    rows: DataFrame
    version: str
    elapsed_s: float
    history_path: str


def new_runs(trained: DataFrame, at: Column, before: int = 0) -> DataFrame:
    """The trained runs as run-history rows, created at ``at`` and each listed before position ``before``."""
    return trained.select(
        "name", (F.lit(before - 1) - F.monotonically_increasing_id()).alias("list_pos"), "display_name",
        "experiment_name", "status", at.alias("created_at"), "compute", "inputs", "tags", "base_name")


def retrain(spark: SparkSession, root: str,
            bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS,
            version: str | None = None, at: datetime = SCHEDULED_AT,
            catalog: DataFrame | None = None, stop_after: str | None = None,
            model_name_prefix: str | None = None, batches: int = 1, journal: str | None = None) -> Retraining:
    """Resolve, plan, train and record; see the module docstring.

    Versions and templates come from the exported catalog and run listing. A
    job of a ``journal`` also sees what the journal's earlier jobs registered and
    trained, so it finds the newest of both.

    ``model_name_prefix`` limits retraining to a comma-separated list of groups.
    Groups are trained in ``batches``, each one pass over the training table
    that is written once, so a stop loses at most the batch in progress. The
    time spent counts from the first start of training, whatever stops came
    between.

    ``stop_after`` (``"plan"``, ``"batch"`` or ``"training"``) ends the job
    after that step with :class:`Stopped`, as a lost driver would.
    """
    if catalog is None:
        catalog = current_catalog(spark, root, journal) if version or journal else read_table(spark, root, "asset_versions")
    version = version or resolve_version(spark, catalog, bindings)
    history = run_history(spark, root, journal, before=at) if journal else None
    plan = written_plan(spark, root, bindings, version, at, model_name_prefix, history, journal)
    if stop_after == "plan":
        raise Stopped("stopped after writing the plan")
    asset = lookup_asset(catalog, f"{A.strip_scheme(training_value(bindings))}:{version}",
                         A.TABLE_KIND)
    key = (root, input_identity(spark, root, "job_runs", "feature_log", "data_sources"), tuple(bindings), version,
           A.utc(at).isoformat(), asset.source_path, asset.as_of, model_name_prefix, journal)
    base = job_dir(spark, "trained", *key, batches)
    started = _clock(spark, f"{base}/started")
    rows = table_asset_rows(spark, root, asset)
    parts = []
    for i in range(batches):
        def fit_batch(i: int = i) -> DataFrame:
            if batches == 1:
                return _fit(plan, rows)
            def in_batch(group: str) -> Column:
                return F.pmod(F.xxhash64(group), F.lit(batches)) == i
            return _fit(plan.where(in_batch("group_name")), rows.where(in_batch("model_group")))
        part, _ = write_once(spark, f"{base}/batch-{i}", fit_batch)
        parts.append(part)
        if stop_after == "batch":
            raise Stopped("stopped after training some of the groups")
    trained = functools.reduce(DataFrame.unionByName, parts)
    elapsed = (_clock(spark, f"{base}/finished") - started).total_seconds()
    if stop_after == "training":
        raise Stopped("stopped after training, before recording the new runs")
    recorded = f"{recorded_runs(spark, root, journal)}/{job_dir(spark, 'run', *key).rsplit('/', 1)[1]}"
    record_runs(spark, root, recorded, trained, F.lit(A.utc(at)), journal)
    return Retraining(trained.select(RESULT_COLUMNS), version, elapsed, recorded)


def _clock(spark: SparkSession, base: str) -> datetime:
    """The time at which a step was first reached, the same after every restart."""
    reached, _ = write_once(spark, base, lambda: spark.range(1).select(F.current_timestamp().alias("at")))
    return reached.first()["at"]


def record_runs(spark: SparkSession, root: str, history: str, trained: DataFrame, at: Column,
                journal: str | None = None) -> None:
    """Append trained runs to the run history, once per ``history`` folder."""
    write_once(spark, history, lambda: new_runs(
        trained, at, run_history(spark, root, journal).agg(F.min("list_pos")).first()[0] or 0))


def check_retraining(result: Retraining, timeout_s: int = DEFAULT_TIMEOUT_S) -> None:
    """End the job as the scheduler expects: time out, fail on a failed group, or return."""
    if result.elapsed_s > timeout_s:
        raise TimeoutReached()
    failed = result.rows.where(F.col("status") == T.FAILED)
    if not failed.isEmpty():
        for run in failed.select("display_name").toLocalIterator():
            log.error("Run failed: %s", run["display_name"])
        raise SomeJobsFailed()


def recorded_runs(spark: SparkSession, root: str, journal: str | None = None) -> str:
    """The folder that holds the new runs of the retraining jobs over ``root``."""
    return state_dir(spark, "run-history", root, *([journal] if journal else []))


def run_history(spark: SparkSession, root: str, journal: str | None = None, before: datetime | None = None) -> DataFrame:
    """The listed runs plus every run recorded by the retraining jobs of ``journal`` over ``root``.

    With ``before``, only runs recorded by jobs of earlier times are added, so
    that a job sees the same history when it is run again.
    """
    listed = P.distinct_runs(read_table(spark, root, "job_runs"))
    recorded = committed_children(spark, recorded_runs(spark, root, journal))
    if not recorded:
        return listed
    added = P.distinct_runs(spark.read.schema(JOB_RUNS).parquet(*recorded))
    return listed.unionByName(added if before is None else added.where(F.col("created_at") < F.lit(A.utc(before))))


def retrain_history_after_append(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT,
                                 next_at: datetime = SCHEDULED_AT + timedelta(days=7)) -> DataFrame:
    """The run history with one retraining's new runs, marking the next retraining's templates.

    New runs name the template they were cloned from. The next retraining
    plans from this history, so it clones them in turn.
    """
    result = retrain(spark, root, at=at)
    recorded = committed_attempts(spark, result.history_path)[0]

    def extended() -> DataFrame:
        listed = P.distinct_runs(read_table(spark, root, "job_runs"))
        return listed.unionByName(spark.read.parquet(recorded), allowMissingColumns=True)

    history, _ = write_once(spark, f"{state_dir(spark, 'extended-history', root)}/{result.history_path.rsplit('/', 1)[1]}", extended)
    plan = P.plan_retraining(history, DEFAULT_BINDINGS, SCHEDULED_VERSION, next_at)
    chosen = plan.select(F.col("base_name").alias("name"), F.lit(True).alias("next_template"))
    return history.join(chosen, "name", "left").select(
        *[f.name for f in JOB_RUNS.fields], "base_name",
        F.coalesce("next_template", F.lit(False)).alias("next_template"))


def retrain_models(spark: SparkSession, root: str,
                   bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS,
                   version: str | None = None, at: datetime = SCHEDULED_AT) -> DataFrame:
    """The retraining entry point's result: one row per planned group with its fit and status.

    The plan is written before training and the new runs are appended to the
    run history either way; :func:`run_retrain_models` then fails the job
    with ``Some jobs failed.`` or ``Timeout reached`` as appropriate.
    """
    return retrain(spark, root, bindings, version, at).rows


def run_retrain_models(spark: SparkSession, root: str,
                       bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS,
                       version: str | None = None, at: datetime = SCHEDULED_AT,
                       timeout_s: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Retrain and end like the scheduled job: raise if a group failed or time ran out."""
    result = retrain(spark, root, bindings, version, at)
    check_retraining(result, timeout_s)
    return result.rows


def refresh(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT,
            bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS,
            model_name_prefix: str | None = None, journal: str | None = None) -> Retraining:
    """Register a new data version at ``at``, then retrain on exactly that version."""
    reg = register(spark, root, at, journal=journal)
    watched_names = sorted({A.strip_scheme(v) for _, v in bindings})
    accepted = {r["name"] for r in reg.accepted.where(F.col("name").isin(watched_names))
                .select("name").distinct().collect()}
    if reg.version is None or set(watched_names) - accepted:
        raise RejectedSource(f"watched assets {sorted(set(watched_names) - accepted)}; "
                             "no version is passed to retraining")
    return retrain(spark, root, bindings, reg.version, at, catalog=reg.catalog,
                   model_name_prefix=model_name_prefix, journal=journal)


def refresh_and_retrain(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT) -> DataFrame:
    """The scheduled workflow: register a new data version, then retrain on it."""
    return refresh(spark, root, at).rows


def run_refresh_and_retrain(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT,
                            timeout_s: int = DEFAULT_TIMEOUT_S) -> DataFrame:
    """The scheduled workflow, ending like the scheduler expects: raise on failure or timeout."""
    result = refresh(spark, root, at)
    check_retraining(result, timeout_s)
    return result.rows


def retrain_after_refresh(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT,
                          again_at: datetime = SCHEDULED_AT + timedelta(days=2)) -> DataFrame:
    """Retrain by hand after the scheduled refresh, naming no version.

    The second job finds the version that the refresh registered and takes the
    refresh's new runs as templates. A refresh that fails before it plans is
    logged, and the second job works on what it left.
    """
    journal = "refresh-then-retrain"
    fresh = spark.createDataFrame([], "base_name string, from_new_run boolean")
    try:
        fresh = refresh(spark, root, at, journal=journal).rows.select(
            F.col("name").alias("base_name"), F.lit(True).alias("from_new_run"))
    except (RejectedSource, NoJobsInScope) as failure:
        log.warning("The refresh failed: %s", failure)
    result = retrain(spark, root, at=again_at, journal=journal)
    return result.rows.join(fresh, "base_name", "left").select(
        "group_name", F.lit(result.version).alias("version"), "training_timestamp",
        F.coalesce("from_new_run", F.lit(False)).alias("from_new_run"), "n_rows", "slope", "intercept", "status")


def resume_retraining_after_stop(spark: SparkSession, root: str,
                                 at: datetime = SCHEDULED_AT) -> DataFrame:
    """Retrain in two batches, stopped after the plan, the first batch and the second.

    Every restart reuses what was written; the final rows equal those of one
    uninterrupted run and the run history gains each new run exactly once.
    """
    for step in ("plan", "batch", "training"):
        try:
            retrain(spark, root, at=at, stop_after=step, batches=2)
        except Stopped:
            pass
    result = retrain(spark, root, at=at, batches=2)
    recorded = spark.read.parquet(committed_attempts(spark, result.history_path)[0])
    n, n_names = recorded.agg(F.count("*"), F.count_distinct("name")).first()
    if not n == n_names == result.rows.count():
        raise AssertionError("a restart duplicated or lost new runs")
    return result.rows


def resolved_tables(catalog: DataFrame) -> DataFrame:
    """``asset, version, path, as_of`` of every table version that names one path and one pin."""
    pin = F.struct(F.col("source_path").alias("path"), "as_of")
    return (catalog.where(F.col("kind") == A.TABLE_KIND).groupBy(F.col("name").alias("asset"), "version")
            .agg(F.count_distinct(pin).alias("n"), F.min(pin).alias("pin"))
            .where((F.col("n") == 1) & F.col("pin.as_of").isNotNull()).select("asset", "version", "pin.*"))


def with_training_reference(runs: DataFrame) -> DataFrame:
    """Runs with the ``asset`` and ``version`` of their training table, null if they name none."""
    path = P.slot_path(TRAINING_SLOT)
    named = A.is_asset_reference(path)
    return runs.withColumns({"asset": F.when(named, A.reference_name(path)),
                             "version": F.when(named, A.reference_version(path))})


# A group's rows meet the versions asked for in so many tasks, so that a hot group is split.
SLICES = 64


def rows_asked_for(spark: SparkSession, root: str, asked: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """The live rows of single groups at single pins, for many groups and pins in one pass.

    ``asked`` has ``group_name, path, as_of`` and any columns to keep; a row of
    the result is a live row of that group, as it stood at that pin. ``changes``
    is the log to read, by default the whole one.
    """
    pins = asked.select("path", "as_of").distinct()
    log_rows = logged_paths(spark, root) if changes is None else changes
    changes = log_rows.join(pins.select("path").distinct(), "path", "left_semi")
    rows = (SN.row_versions(changes.drop("source_id", "event_time"), pins)
            .withColumn("slice", F.pmod(F.xxhash64("entity_id"), F.lit(SLICES)).cast("int")).alias("r"))
    wanted = (asked.join(SN.pin_numbers(pins), ["path", "as_of"])
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))).alias("a"))
    shown = ((F.col("r.path") == F.col("a.path")) & (F.col("r.model_group") == F.col("a.group_name"))
             & (F.col("r.slice") == F.col("a.slice")) & F.col("a.pin").between(F.col("first_pin"), F.col("last_pin")))
    kept = [F.col(f"a.{c}") for c in asked.columns if c not in ("path", "as_of")]
    return rows.join(wanted, shown).select(*kept, "r.entity_id", *[f"r.{c}" for c in FEATURES])


FEATURES = ["f_temp", "f_load", "f_speed", "f_vib", "label"]


def _clones(templates: DataFrame, at: datetime, version: str = "version") -> DataFrame:
    """New runs of ``templates`` that train on their ``asset`` at ``version``; the rest is inherited."""
    names = P.new_run_columns(at, F.col(version))
    reference = F.concat(F.lit(A.REFERENCE_SCHEME), "asset", F.lit(":"), version)
    inputs = F.transform_values("inputs", lambda slot, path: F.when(slot == TRAINING_SLOT, reference).otherwise(path))
    return templates.select(names["base_name"].alias("base_name"), names["name"].alias("name"),
                            names["display_name"].alias("display_name"), inputs.alias("inputs"), "status", *P.INHERITED)


def _record_clones(spark: SparkSession, root: str, job: str, state: tuple, retrained: DataFrame,
                   at: datetime, version: str = "version") -> None:
    """Append the runs that retrained a group to the run history; ``status`` is the training's."""
    runs = read_table(spark, root, "job_runs").dropDuplicates(["name"]).select("name", "inputs", *P.INHERITED)
    folder = job_dir(spark, job, root, state, A.utc(at).isoformat()).rsplit("/", 1)[1]
    record_runs(spark, root, f"{recorded_runs(spark, root)}/{folder}",
                _clones(retrained.join(runs, "name"), at, version), F.lit(A.utc(at)))


def groups_and_versions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Each group's newest run, and the versions that it trained on and would train on now.

    The first table has ``group_name, name, asset, old_version``. The second lacks the
    groups whose run names no version that can be read; it adds ``new_version``, the
    newest of the same asset, and where both are read, ``old`` and ``new``.
    """
    catalog = read_table(spark, root, "asset_versions")
    tables = resolved_tables(catalog)
    newest = (catalog.where((F.col("kind") == A.TABLE_KIND) & A.is_version_stamp(F.col("version")))
              .groupBy(F.col("name").alias("asset")).agg(F.max("version").alias("new_version")))
    groups = with_training_reference(P.latest_per_group(P.in_scope(read_table(spark, root, "job_runs"), ()))).select(
        "group_name", "name", "asset", F.col("version").alias("old_version"))
    old = tables.select("asset", F.col("version").alias("old_version"), F.struct("path", "as_of").alias("old"))
    new = tables.select("asset", F.col("version").alias("new_version"), F.struct("path", "as_of").alias("new"))
    return groups, groups.join(old, ["asset", "old_version"]).join(newest, "asset").join(new, ["asset", "new_version"])


def old_and_new(known: DataFrame) -> DataFrame:
    """What to ask for to read each group's rows at both its versions; ``is_new`` tells them apart."""
    sides = F.array(F.struct(F.lit(False).alias("is_new"), F.col("old").alias("pin")),
                    F.struct(F.lit(True).alias("is_new"), F.col("new").alias("pin")))
    return known.select("group_name", F.explode(sides).alias("s")).select("group_name", "s.is_new", "s.pin.*")


def paired_rows(rows: DataFrame) -> DataFrame:
    """Each group's entities with their rows ``o`` and ``n``, by ``is_new``; null where there is none."""
    row = F.struct(*FEATURES)
    return rows.groupBy("group_name", "entity_id").agg(
        F.max(F.when(~F.col("is_new"), row)).alias("o"), F.max(F.when(F.col("is_new"), row)).alias("n"))


def differences() -> list[Column]:
    """Aggregates of :func:`paired_rows`: entities that came, went, and changed a value."""
    o, n = F.col("o"), F.col("n")
    return [F.count_if(o.isNull()).alias("n_added"), F.count_if(n.isNull()).alias("n_removed"),
            F.count_if(o.isNotNull() & n.isNotNull() & ~SN.same_values(o, n, FEATURES)).alias("n_changed")]


def feature_shift_per_group(spark: SparkSession, root: str) -> DataFrame:
    """How far each group's features and label moved since the version that its newest run trained on.

    ``distance`` is the greatest difference between the shares of old and of new
    values up to any value, from 0 for equal distributions to 1 for ranges apart.
    The values of all groups are counted first, and running totals over the sorted
    values give the shares, so a group of any size is compared exactly.
    """
    _, known = groups_and_versions(spark, root)
    known = materialize(known.select("group_name", "old_version", "new_version", "old", "new"), "known-versions")
    variables = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.nanvl(c, F.lit(None)).alias("value")) for c in FEATURES]))
    counts = materialize(
        rows_asked_for(spark, root, old_and_new(known)).select("group_name", "is_new", variables.alias("v"))
        .groupBy("group_name", "v.variable", "v.value")
        .agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")), "value-counts")
    has = F.col("value").isNotNull()

    def total(side: str, when: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(side))), F.lit(0)).alias(name)

    sizes = counts.groupBy("group_name", "variable").agg(
        total("old", has, "n_old"), total("new", has, "n_new"), total("old", ~has, "missing_old"), total("new", ~has, "missing_new"))
    steps = running_totals(counts.where(has), ["group_name", "variable"], "value", ["old", "new"])
    apart = F.abs(F.try_divide("old_to", "n_old") - F.try_divide("new_to", "n_new"))
    distance = (steps.join(sizes, ["group_name", "variable"]).groupBy("group_name", "variable")
                .agg(F.max(apart).alias("distance")))
    none = [F.lit(0).cast("bigint").alias(c) for c in ("n_old", "n_new", "missing_old", "missing_new")]
    every = known.select("group_name", "old_version", "new_version", F.explode(F.array(*map(F.lit, FEATURES))).alias("variable"))
    return (every.join(sizes, ["group_name", "variable"], "left").join(distance, ["group_name", "variable"], "left")
            .select("group_name", "variable", "old_version", "new_version",
                    *[F.coalesce(c, zero).alias(c) for c, zero in zip(("n_old", "n_new", "missing_old", "missing_new"), none)], "distance"))


# The example load that turned out to be bad, from its start up to its end.
BAD_LOAD = (datetime(2026, 5, 4, tzinfo=timezone.utc), datetime(2026, 5, 11, tzinfo=timezone.utc))


def retrain_without_bad_load(spark: SparkSession, root: str, load: tuple[datetime, datetime] = BAD_LOAD,
                             at: datetime = SCHEDULED_AT) -> DataFrame:
    """Retrain the groups whose newest run trained on a bad load, as if the load had never happened.

    A group is affected if its rows at its run's version differ from those that a
    change log without the load gives. It is retrained on the newest version, also
    read without the load; the log and the catalog stay as they are.
    """
    start, end = (F.lit(A.utc(t)) for t in load)

    def build() -> DataFrame:
        known = materialize(groups_and_versions(spark, root)[1], "known-versions")
        changes = logged_paths(spark, root)
        clean = changes.where(~((F.col("commit_ts") >= start) & (F.col("commit_ts") < end)))
        trained_on = known.select("group_name", "old.*")
        both = (rows_asked_for(spark, root, trained_on, changes).withColumn("is_new", F.lit(False))
                .unionByName(rows_asked_for(spark, root, trained_on, clean).withColumn("is_new", F.lit(True))))
        n_affected = F.col("n_added") + F.col("n_removed") + F.col("n_changed")
        affected = materialize(known.join(paired_rows(both).groupBy("group_name").agg(*differences()), "group_name")
                               .withColumn("n_affected", n_affected).where("n_affected > 0"), "affected-groups")
        stats = T.least_squares_stats(rows_asked_for(spark, root, affected.select("group_name", "new.*"), clean), ("group_name",))
        return T.fit_plan(affected.select("group_name", "name", "asset", "old_version", "new_version", "n_affected"), stats,
                          [("group_name", "group_name")])

    state = (input_identity(spark, root, "job_runs", "asset_versions", "data_sources", "feature_log"), load)
    done, _ = write_once(spark, job_dir(spark, "trained-without-load", root, state, A.utc(at).isoformat()), build)
    _record_clones(spark, root, "without-load", state, done, at, "new_version")
    return done.select("group_name", F.col("name").alias("base_name"), "old_version", "new_version", "n_affected",
                       "n_rows", "slope", "intercept", "status")


def retrain_models_with_new_data(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT) -> DataFrame:
    """Retrain only the groups whose training rows changed since their newest run's version.

    Each group's rows at the version its newest run read are compared with
    those at the newest version of the same asset. A group whose run names no
    version that can be read is ``unknown``, one without differences is
    ``current``, and every other group is fitted on the newest version. One
    pass over the change log serves all groups and versions.
    """
    groups, known = groups_and_versions(spark, root)

    def build() -> DataFrame:
        compared = paired_rows(rows_asked_for(spark, root, old_and_new(known))).groupBy("group_name").agg(
            *differences(), *T.fit_aggregates(F.col("n.label"), F.col("n.f_load")))
        counts = {c: F.when(F.col("new_version").isNotNull(), F.coalesce(c, F.lit(0)))
                  for c in ("n_added", "n_removed", "n_changed")}
        judged = (groups.select("group_name", "name", "asset")
                  .join(known.select("group_name", "old_version", "new_version"), "group_name", "left")
                  .join(compared, "group_name", "left").withColumns(counts)
                  .withColumn("decision", F.when(F.col("new_version").isNull(), "unknown")
                              .when(F.col("n_added") + F.col("n_removed") + F.col("n_changed") == 0, "current")
                              .otherwise("retrain")))
        again = F.col("decision") == "retrain"
        fit_ok = F.coalesce("fit_ok", F.lit(False))
        return judged.withColumns({
            "n_rows": F.when(again, F.coalesce("n_rows", F.lit(0))),
            "slope": F.when(again, F.col("slope")), "intercept": F.when(again, F.col("intercept")),
            "status": F.when(again, F.when(fit_ok, T.COMPLETED).otherwise(T.FAILED))}).drop("fit_ok")

    state = input_identity(spark, root, "job_runs", "asset_versions", "data_sources", "feature_log")
    done, _ = write_once(spark, job_dir(spark, "trained-new-data", root, state, A.utc(at).isoformat()), build)
    _record_clones(spark, root, "new-data", state, done.where(F.col("decision") == "retrain").select(
        "group_name", "name", "asset", "new_version", "status"), at, "new_version")
    return done.select("group_name", F.col("name").alias("base_name"), "old_version", "new_version", "n_added", "n_removed",
                       "n_changed", "decision", "n_rows", "slope", "intercept", "status")


def unfinished_groups(waves: DataFrame, events: DataFrame) -> DataFrame:
    """Groups whose last wave run has no ``Completed`` event, with that run and its last status.

    A group's last wave run started last; ties go to the smaller wave id,
    then run name.
    """
    newest_first = Window.partitionBy("group_name").orderBy(F.col("started_at").desc(), "wave_id", "run_name")
    last = (waves.select("group_name", "wave_id", "run_name", "started_at")
            .withColumn("_rank", F.row_number().over(newest_first)).where("_rank = 1"))
    reached = events.groupBy("run_name").agg(
        F.max_by("status", F.struct("ts", "seq")).alias("last_status"),
        F.bool_or(F.col("status") == COMPLETED).alias("completed"))
    return (last.join(reached, "run_name", "left").where(~F.coalesce("completed", F.lit(False)))
            .select("group_name", "wave_id", "run_name", F.coalesce("last_status", F.lit(NOT_STARTED)).alias("last_status")))


def retry_unfinished_groups(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT) -> DataFrame:
    """Retrain the groups whose last wave run never completed, on the version that run was given.

    Every unfinished run is named in the log. A group whose run is not listed,
    or names no version that can be read, fails alone.
    """
    def build() -> DataFrame:
        unfinished = unfinished_groups(read_table(spark, root, "wave_runs"), read_table(spark, root, "status_events"))
        runs = with_training_reference(read_table(spark, root, "job_runs").dropDuplicates(["name"])).select(
            F.col("name").alias("run_name"), "asset", "version")
        tables = resolved_tables(read_table(spark, root, "asset_versions"))
        # Read by the search for training rows and by the result, so found once.
        found = materialize(unfinished.join(runs, "run_name", "left").join(tables, ["asset", "version"], "left"),
                            "unfinished-groups")
        asked = found.where(F.col("path").isNotNull()).select("group_name", "path", "as_of")
        stats = T.least_squares_stats(rows_asked_for(spark, root, asked), ("group_name",))
        return T.fit_plan(found, stats, [("group_name", "group_name")])

    state = input_identity(spark, root, "wave_runs", "status_events", "job_runs", "asset_versions", "data_sources", "feature_log")
    done, wrote = write_once(spark, job_dir(spark, "trained-again", root, state, A.utc(at).isoformat()), build)
    if wrote:
        for run in done.select("run_name", "last_status").toLocalIterator():
            log.warning("Run never completed: %s (%s)", run["run_name"], run["last_status"])
    _record_clones(spark, root, "retry", state, done.where(F.col("path").isNotNull()).select(
        "group_name", F.col("run_name").alias("name"), "asset", "version", "status"), at)
    return done.select("group_name", "wave_id", "run_name", "last_status", "n_rows", "slope", "intercept", "status")


def config_versions(spark: SparkSession, root: str, configs: DataFrame) -> DataFrame:
    """Per configuration: newest common version of its watched assets and its training pin.

    One plan over all configurations: their watched names are joined with
    the catalog, versions that every name of a configuration has are kept,
    and the greatest wins. A configuration without one drops out.
    """
    bound = (configs.select("config_id", F.explode("data_assets").alias("b"))
             .select("config_id", F.col("b.name").alias("slot"), A.reference_body(F.col("b.value")).alias("name")))
    trains = bound.where(F.col("slot") == TRAINING_SLOT).select("config_id", F.col("name").alias("train"))
    names = bound.select("config_id", "name").distinct()
    sizes = names.groupBy("config_id").agg(F.count("*").alias("n_names"))
    watched = names.join(sizes, "config_id").join(trains, "config_id")
    catalog = read_table(spark, root, "asset_versions")
    stamped = catalog.where(A.is_version_stamp(F.col("version"))).select("name", "version").distinct()
    common = (watched.join(stamped, "name")
              .groupBy("config_id", "version", "n_names", "train")
              .agg(F.count_distinct("name").alias("n"))
              .where(F.col("n") == F.col("n_names"))
              .groupBy("config_id", "train").agg(F.max("version").alias("version")))
    pins = (catalog.where(F.col("kind") == A.TABLE_KIND)
            .select(F.col("name").alias("train"), "version", F.col("source_path").alias("path"),
                    "as_of").distinct())
    return common.join(pins, ["train", "version"]).select("config_id", "version", "path", "as_of")


def fits_per_pin(spark: SparkSession, root: str, pins: DataFrame) -> DataFrame:
    """The least-squares fit of every group at every pin ``(path, as_of)``, in one pass over the change log."""
    changes = logged_paths(spark, root).join(pins.select("path").distinct(), "path", "left_semi")
    rows = SN.row_versions(changes.drop("source_id", "event_time"), pins)
    return (T.least_squares_over_spans(rows, ("path", "model_group"), "first_pin", "last_pin", "pin")
            .join(SN.pin_numbers(pins), ["path", "pin"]).drop("pin"))


def planned_groups(spark: SparkSession, root: str, at: datetime) -> DataFrame:
    """``config_id, group_name, name, version, path, as_of``: every configuration's new runs and the pins that they train on."""
    configs = runnable_configs(spark, root)
    versions = config_versions(spark, root, configs)
    runs = read_table(spark, root, "job_runs")
    templates = templates_per_config(runs, configs.join(versions, "config_id", "left_semi")).join(
        versions.select("config_id", "version"), "config_id")
    cols = P.new_run_columns(at, F.col("version"), scope=F.col("config_id").cast("string"))
    return templates.select("config_id", "group_name", cols["name"].alias("name"), "version").join(
        versions.select("config_id", "path", "as_of"), "config_id")


def retrain_all_configs(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT) -> DataFrame:
    """Retrain, for every valid configuration at once, its groups on its own newest version.

    All configurations share one scan of the run history and one pass over
    the change log: each change is placed once in the interval between two
    pins of its folder, and the last state per interval and entity serves
    every pin that shows it. The fits are aggregated per pin and group before
    meeting the plans. A configuration without a version or without runs in
    scope gives no rows and never affects the others.
    """
    plan = materialize(planned_groups(spark, root, at), "planned-groups")
    pins = plan.select("path", "as_of").distinct()
    stats = fits_per_pin(spark, root, pins)
    fitted = T.fit_plan(plan, stats, [("path", "path"), ("as_of", "as_of"),
                                      ("group_name", "model_group")])
    written, _ = write_once(spark, job_dir(spark, "trained-all", root, input_identity(
        spark, root, "job_runs", "feature_log", "retrain_configs", "asset_versions", "data_sources"), A.utc(at).isoformat()),
                            lambda: fitted.select("config_id", "group_name", "name", "n_rows",
                                                  "slope", "intercept", "status"))
    return written


def backfill_weekly_refreshes(spark: SparkSession, root: str, first: datetime = FIRST_MONDAY,
                              last: datetime = SCHEDULED_AT) -> DataFrame:
    """Register a version every week and retrain each configuration's groups on it.

    A week's templates are the runs listed by then and the configuration's own
    new runs of the weeks before. A new run is in scope again and the newest of
    its group's own, so every week's template follows from the listing alone
    and all weeks are planned and trained in one pass. The versions and the new
    runs are recorded once, where later jobs over ``root`` find them.
    """
    weeks = [first + timedelta(days=7 * i) for i in range((last - first).days // 7 + 1)]
    state = input_identity(spark, root, "data_sources", "asset_versions", "retrain_configs", "job_runs", "feature_log")
    base = job_dir(spark, "backfill", root, state, A.utc(first).isoformat(), A.utc(last).isoformat())
    sources = read_table(spark, root, "data_sources")
    registered, _ = write_once(spark, f"{base}/registered", lambda: C.accepted_rows(
        functools.reduce(DataFrame.unionByName, [C.describe(sources, at) for at in weeks])))
    write_once(spark, f"{base}/catalog", lambda: C.upsert(read_table(spark, root, "asset_versions"), registered))
    write_once(spark, f"{registrations(spark, root)}/{A.version_of(first)}-{A.version_of(last)}", lambda: registered)

    configs = runnable_configs(spark, root)
    names = (configs.select("config_id", F.explode("data_assets").alias("b"))
             .select("config_id", (F.col("b.name") == TRAINING_SLOT).alias("trains"), A.reference_body(F.col("b.value")).alias("name")))
    known = registered.select("name").distinct().withColumn("known", F.lit(True))
    usable = (names.join(known, "name", "left").groupBy("config_id")
              .agg(F.max(F.when(F.col("trains"), F.col("name"))).alias("name"), F.count_if(F.col("known").isNull()).alias("n_unknown"))
              .where(F.col("name").isNotNull() & (F.col("n_unknown") == 0)).select("config_id", "name"))

    def build() -> DataFrame:
        calendar = spark.createDataFrame([(i, A.version_of(at), A.utc(at)) for i, at in enumerate(weeks)],
                                         "week int, version string, at timestamp")
        # The first week that sees a run, and the newest of the runs that each week sees first.
        since = F.greatest(F.lit(0), F.ceil((F.unix_micros("created_at") - F.lit(int(A.utc(first).timestamp()) * 1_000_000))
                                            / F.lit(7 * 86_400_000_000)).cast("int"))
        runs = read_table(spark, root, "job_runs").withColumn("since", since).where(F.col("since") < len(weeks))
        listed = templates_per_config(runs, configs.join(usable, "config_id", "left_semi"), "since").select(
            "config_id", "group_name", "since", F.struct(F.col("training_timestamp").alias("stamp"),
                                                         (-F.col("list_pos")).alias("place"), "name").alias("run"))
        by_week = Window.partitionBy("config_id", "group_name").orderBy("since")
        spans = listed.select(
            "config_id", "group_name", "since", F.max("run").over(by_week).alias("run"),
            F.min("since").over(by_week).alias("start"), F.lead("since", 1, len(weeks)).over(by_week).alias("until"))
        best = spans.select("config_id", "group_name", "run.stamp", F.col("run.name").alias("listed_name"), "start",
                            F.explode(F.sequence("since", F.col("until") - 1)).alias("week"))
        own = calendar.select((F.col("week") + 1).alias("week"), F.col("version").alias("own_stamp"))
        from_new = F.coalesce((F.col("week") > F.col("start")) & (F.col("own_stamp") >= F.col("stamp")), F.lit(False))
        tables = registered.where(F.col("kind") == A.TABLE_KIND).select("name", "version", F.col("source_path").alias("path"), "as_of")
        plan = (best.join(own, "week", "left").withColumn("from_new_run", from_new)
                .withColumn("training_timestamp", F.when(F.col("from_new_run"), F.col("own_stamp")).otherwise(F.col("stamp")))
                .join(calendar.select("week", "version"), "week").join(usable, "config_id").join(tables, ["name", "version"]))
        pins = tables.join(usable.select("name").distinct(), "name", "left_semi").select("path", "as_of").distinct()
        # A new run inherits the listed run that its line of templates began with.
        weekly = Window.partitionBy("config_id", "group_name").orderBy("week")
        line = F.last(F.when(~F.col("from_new_run"), F.col("listed_name")), ignorenulls=True).over(weekly)
        named = plan.withColumn("name", line).join(calendar.select("week", "at"), "week")
        names = P.new_run_columns(F.col("at"), F.col("version"), F.col("config_id").cast("string"))
        named = (named.withColumn("first_template", F.col("name"))
                 .withColumns({"name": names["name"], "display_name": names["display_name"]})
                 .withColumn("base_name", F.when(F.col("from_new_run"), F.lag("name").over(weekly)).otherwise(F.col("listed_name"))))
        return T.fit_plan(named, fits_per_pin(spark, root, pins), [("path", "path"), ("as_of", "as_of"), ("group_name", "model_group")]).select(
            "config_id", "version", "group_name", "training_timestamp", "from_new_run", "n_rows", "slope", "intercept", "status",
            "at", "name", "display_name", "base_name", "first_template")

    done, _ = write_once(spark, f"{base}/trained", build)
    inherited = P.distinct_runs(read_table(spark, root, "job_runs")).select(
        F.col("name").alias("first_template"), "inputs", *P.INHERITED)
    trained = (done.join(inherited, "first_template").join(configs.select("config_id", "data_assets"), "config_id")
               .withColumn("inputs", rebound_to_configs(F.col("version"))).orderBy("at"))
    record_runs(spark, root, f"{recorded_runs(spark, root)}/{base.rsplit('/', 1)[1]}", trained, F.col("at"))
    return done.select("config_id", "version", "group_name", "training_timestamp", "from_new_run", "n_rows", "slope",
                       "intercept", "status")

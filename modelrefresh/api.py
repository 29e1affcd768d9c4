"""The workflow's operators under one roof, with the names data teams use for them.

Every function takes and returns DataFrames (or a ``SparkSession`` and
paths) and only builds a lazy plan, except where noted: resolving one
version, reading one catalog row and the success checks bring a single value
or row to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrefresh.errors import SomeJobsFailed, TimeoutReached
from modelrefresh.functions import assets as A
from modelrefresh.functions.naming import matches_name_rule, run_name_pattern
from modelrefresh.operators import catalog as C
from modelrefresh.operators import planning as P
from modelrefresh.operators import snapshot as SN
from modelrefresh.operators import status as S
from modelrefresh.operators import training as T
from modelrefresh.operators import waves as W
from modelrefresh.sources.schemas import JOB_RUNS

Bindings = Sequence[tuple[str, str]]


# Dataset versioning: scans, sources and sinks.

def snapshot_as_of(df: DataFrame, as_of: datetime, commit_col: str,
                   keys: Sequence[str] | None = None, seq_col: str | None = None,
                   deleted: Column | None = None) -> DataFrame:
    """The table as it stood at ``as_of``, inclusive.

    Without keys: every row committed by then (an append-only log). With
    keys: the last change per key by ``(commit_col, seq_col)``, dropped when
    ``deleted`` (a boolean column over the change) is true.
    """
    rows = df.where(F.col(commit_col) <= F.lit(A.utc(as_of)))
    if not keys:
        return rows
    flagged = rows.withColumn("_deleted", deleted if deleted is not None else F.lit(False))
    order = [commit_col] + ([seq_col] if seq_col else [])
    last = SN.latest_changes(flagged, keys, None, order)
    return last.where(~F.col("_deleted")).drop("_deleted").select(df.columns)


def describe_assets(sources: DataFrame, at: datetime) -> DataFrame:
    """Two catalog rows per clean source, a pinned table and a live folder, sharing one version."""
    return C.describe(sources, at)


def register_assets(catalog: DataFrame, new_assets: DataFrame) -> DataFrame:
    """Upsert by ``(name, version)``: conflicting new rows are rejected, older versions stay."""
    return C.upsert(catalog, C.accepted_rows(new_assets))


def resolve_versions(spark: SparkSession, catalog: DataFrame, bindings: Bindings,
                     version: str | None = None) -> DataFrame:
    """Each watched asset's catalog rows at ``version``, or at the newest version all share."""
    from modelrefresh.plans.catalog import resolve_given, resolve_latest_common
    if version is None:
        return resolve_latest_common(spark, catalog, bindings)
    return resolve_given(spark, catalog, bindings, version)


def read_asset(spark: SparkSession, catalog: DataFrame, ref: str, root: str,
               kind: str = A.TABLE_KIND) -> DataFrame:
    """The rows behind ``name:version``: a table asset as of its pin, a folder asset live.

    ``root`` holds the storage sources and the change log of the training
    table. The catalog row is a one-row lookup on the driver.
    """
    from modelrefresh.plans.snapshots import lookup_asset, rows_of, table_asset_rows
    asset = lookup_asset(catalog, ref, kind)
    if kind == A.TABLE_KIND:
        return table_asset_rows(spark, root, asset)
    return rows_of(spark, root, [asset.source_path])


# Retrain planning: filters, projections and top-1.

def load_runs(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Full scan of a run history in the runs schema (Parquet or JSON lines)."""
    reader = spark.read.schema(JOB_RUNS)
    if format == "json":
        return reader.option("mode", "FAILFAST").json(path)
    return reader.format(format).load(path)


def filter_by_name(runs: DataFrame, model_name_prefix: str | None = None) -> DataFrame:
    """Runs whose display name follows the naming rule, optionally narrowed to some groups."""
    return runs.where(matches_name_rule(F.col("display_name"), run_name_pattern(model_name_prefix)))


def filter_by_assets(runs: DataFrame, bindings: Bindings) -> DataFrame:
    """Runs whose inputs hold every bound slot with a path starting with its value."""
    return runs.where(P.inputs_in_scope(bindings))


def parse_run_names(runs: DataFrame) -> DataFrame:
    """Adds ``group_name`` and ``training_timestamp`` from the display name."""
    return P.with_name_parts(runs)


def latest_per_group(runs: DataFrame) -> DataFrame:
    """One run per group: the greatest stamp, the first listed on a tie."""
    return P.latest_per_group(runs)


def rebind_inputs(runs: DataFrame, bindings: Bindings, version: str) -> DataFrame:
    """Sets each bound slot to ``<value>:<version>``; other slots are untouched."""
    return runs.withColumn("inputs", P.rebound_inputs(bindings, version))


def clone_runs(templates: DataFrame, at: datetime, version: str) -> DataFrame:
    """A new run per template with a derived name and display name, status ``NotStarted``."""
    return P.plan_from_templates(templates, [], version, at)


def plan_retraining(runs: DataFrame, bindings: Bindings, version: str, at: datetime,
                    model_name_prefix: str | None = None) -> DataFrame:
    """Name and asset filters, newest template per group, rebind and clone."""
    return P.plan_retraining(runs, bindings, version, at, model_name_prefix)


def retrain_groups(plan: DataFrame, data: DataFrame, group_col: str = "model_group",
                   trainer=None) -> DataFrame:
    """Train each planned group on its rows; one row per plan row, failures isolated.

    Without a trainer the built-in least-squares fit of ``label`` on
    ``f_load`` runs as Spark aggregates; a trainer follows the mergeable
    protocol of :class:`modelrefresh.operators.training.LinearTrainer`.
    """
    if trainer is None:
        return T.fit_plan(plan, T.least_squares_stats(data, (group_col,)), [("group_name", group_col)])
    return T.train_with(data, plan, trainer, group_col=group_col)


# Run monitoring.

def pending_runs(wave_runs: DataFrame, status_events: DataFrame, at: datetime) -> DataFrame:
    """One poll: every wave run not completed at ``at``, with its status then."""
    return S.pending_runs(wave_runs, status_events, at)


def wave_outcome(wave_runs: DataFrame, status_events: DataFrame, timeout_s: int, delay_s: int,
                 failed_statuses: Sequence[str] = ("Failed",)) -> DataFrame:
    """Per wave: Succeeded, Failed or TimedOut, the settling poll and the failed count."""
    if delay_s <= 0:
        raise ValueError("the poll delay must be positive")
    return W.wave_outcomes(wave_runs, status_events, timeout_s, delay_s, failed_statuses)


def failed_runs(wave_runs: DataFrame, status_events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The runs failed at the settling poll of every failed wave."""
    failed = outcomes.where(F.col("outcome") == W.WAVE_FAILED)
    members = W.wave_members(wave_runs.join(failed.select("wave_id", "timeout_s", "delay_s"),
                                            "wave_id"), F.col("timeout_s"), F.col("delay_s"))
    statuses = W.run_statuses_at_decision(members, status_events, failed)
    return statuses.where(F.col("status") == S.FAILED).select("wave_id", "run_name", "detail")


def check_success(outcomes: DataFrame) -> None:
    """Raise ``Some jobs failed.`` or ``Timeout reached`` as the wait would; else return."""
    counts = {r["outcome"]: r["n"] for r in outcomes.groupBy("outcome").agg(
        F.count("*").alias("n")).collect()}
    if counts.get(W.TIMED_OUT):
        raise TimeoutReached()
    if counts.get(W.WAVE_FAILED):
        raise SomeJobsFailed()


# Workflows.

def register_datasets(catalog: DataFrame, sources: DataFrame, at: datetime) -> tuple[DataFrame, str]:
    """The catalog after registering every clean source at ``at``, and the new version.

    Lazy: nothing is written. :func:`modelrefresh.plans.catalog.register`
    writes the new catalog state once and publishes the version.
    """
    return register_assets(catalog, describe_assets(sources, at)), A.version_of(at)


def refresh_and_retrain(spark: SparkSession, root: str, at: datetime,
                        bindings: Bindings | None = None) -> DataFrame:
    """Register a new data version at ``at``, then retrain every in-scope group on it."""
    from modelrefresh.plans.settings import DEFAULT_BINDINGS
    from modelrefresh.plans.training import refresh
    return refresh(spark, root, at, tuple(bindings) if bindings else DEFAULT_BINDINGS).rows


def monitor_waves(wave_runs: DataFrame, status_stream: DataFrame, wave_starts: DataFrame, timeout_s: int,
                  delay_s: int, lateness_s: int, failed_statuses: Sequence[str] = ("Failed",),
                  clock: DataFrame | None = None) -> DataFrame:
    """Live wave verdicts from a status-event stream: one final row per wave.

    ``wave_starts`` streams the records that
    :func:`modelrefresh.streaming.monitor.publish_wave_starts` appends for every
    submitted wave, and ``clock``, where no events flow for long, those of
    ``publish_clock``. The result is a streaming DataFrame for an append-mode sink;
    a wave appears once its verdict can no longer change.
    """
    from modelrefresh.session import ship_package
    from modelrefresh.streaming.monitor import verdict_stream
    if delay_s <= 0:
        raise ValueError("the poll delay must be positive")
    ship_package(status_stream.sparkSession)
    return verdict_stream(status_stream, wave_starts, W.wave_members(wave_runs, timeout_s, delay_s), clock=clock,
                          lateness_s=lateness_s, failed_statuses=failed_statuses)

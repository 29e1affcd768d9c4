"""Retrain planning over a run history.

A run is in scope when its display name follows the naming rule and, for
every binding ``(slot, value)``, its inputs hold the slot with a path that
starts with ``value``. Each model group's newest in-scope run becomes the
template of one new run that reads the new data version.

Both filters run before the top-1, so a group whose newest run is out of
scope falls back to an older one. The top-1 is a ``row_number`` window that
Spark plans with a partial group limit before the shuffle, so a hot group is
cut down on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrefresh.functions.assets import utc, version_of
from modelrefresh.functions.naming import group_part, matches_name_rule, run_name_pattern, stamp_part

Binding = tuple[str, str]
NOT_STARTED = "NotStarted"
PLAN_COLUMNS = ["group_name", "training_timestamp", "base_name", "name", "display_name",
                "status", "inputs"]
# Template columns a new run inherits unchanged.
INHERITED = ["experiment_name", "compute", "tags"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run name; repeated listings are exact copies."""
    return runs.dropDuplicates(["name"])


def slot_path(slot: str) -> Column:
    """The path a run's inputs hold for ``slot``, null when the slot is absent."""
    return F.try_element_at(F.col("inputs"), F.lit(slot))


def inputs_in_scope(bindings: Sequence[Binding]) -> Column:
    """Every binding's slot is present with a non-null path starting with its value."""
    cond = F.lit(True)
    for slot, value in bindings:
        cond = cond & F.coalesce(slot_path(slot).startswith(F.lit(value)), F.lit(False))
    return cond


def with_name_parts(runs: DataFrame) -> DataFrame:
    return runs.withColumns({
        "group_name": group_part(F.col("display_name")),
        "training_timestamp": stamp_part(F.col("display_name")),
    })


def in_scope(runs: DataFrame, bindings: Sequence[Binding],
             model_name_prefix: str | None = None) -> DataFrame:
    """Runs whose name follows the rule and whose inputs read every binding."""
    pattern = run_name_pattern(model_name_prefix)
    return with_name_parts(
        runs.where(matches_name_rule(F.col("display_name"), pattern) & inputs_in_scope(bindings)))


def newest_first(*partition_cols: str) -> Window:
    """Greatest stamp (as text) first; a tie goes to the run listed first."""
    return (Window.partitionBy(*partition_cols)
            .orderBy(F.col("training_timestamp").desc(), F.col("list_pos").asc_nulls_last(),
                     F.col("name").asc()))


def latest_per_group(runs: DataFrame, *extra_keys: str) -> DataFrame:
    """The template of each group (and of each ``extra_keys`` value)."""
    w = newest_first(*extra_keys, "group_name")
    return runs.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def rebound_inputs(bindings: Sequence[Binding], version: Column | str) -> Column:
    """Inputs with each bound slot set to ``<value>:<version>``; other slots untouched."""
    version_col = F.lit(version) if isinstance(version, str) else version
    if not bindings:
        return F.col("inputs")

    def rebind(k: Column, v: Column) -> Column:
        expr = None
        for slot, value in bindings:
            new = F.concat(F.lit(value), F.lit(":"), version_col)
            expr = F.when(k == F.lit(slot), new) if expr is None else expr.when(k == F.lit(slot), new)
        return expr.otherwise(v)

    return F.transform_values(F.col("inputs"), rebind)


def new_run_columns(at: datetime | Column, version: Column | str, scope: Column | None = None) -> dict[str, Column]:
    """Name, display name and status of the clone of each template, made at ``at`` (to the second, if a column).

    Both names derive from a hash of group, version, time and scope (such as
    the configuration), so a rerun after a stop produces the same new runs.
    """
    if isinstance(at, Column):
        time, stamp = F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss'+00:00'"), F.date_format(at, "yyyyMMddHHmmss")
    else:
        time, stamp = F.lit(utc(at).isoformat()), F.lit(version_of(at))
    version_col = F.lit(version) if isinstance(version, str) else version
    seed = F.concat_ws("\x1f", F.col("group_name"), version_col, time, scope if scope is not None else F.lit(""))
    digest = F.sha2(seed, 256)
    return {
        "base_name": F.col("name"),
        "name": F.concat(F.lit("retrain_"), F.substring(digest, 1, 24)),
        "display_name": F.concat(F.col("group_name"), F.lit("_"), stamp,
                                 F.lit("_"), F.substring(digest, 59, 6)),
        "status": F.lit(NOT_STARTED),
    }


def plan_from_templates(templates: DataFrame, bindings: Sequence[Binding], version: Column | str,
                        at: datetime, scope: Column | None = None,
                        keep: Sequence[str] = ()) -> DataFrame:
    """The new runs that retrain each template on ``version``."""
    cols = new_run_columns(at, version, scope)
    return templates.select(
        *keep,
        "group_name", "training_timestamp",
        cols["base_name"].alias("base_name"),
        cols["name"].alias("name"),
        cols["display_name"].alias("display_name"),
        cols["status"].alias("status"),
        rebound_inputs(bindings, version).alias("inputs"),
        *INHERITED,
    )


def plan_retraining(runs: DataFrame, bindings: Sequence[Binding], version: str, at: datetime,
                    model_name_prefix: str | None = None) -> DataFrame:
    """Scope, newest template per group, rebind and clone, as one lazy plan.

    Repeated listings of a run are exact copies and tie on every ordering
    column, so the top-1 returns one of them without a separate
    de-duplication: the plan has a single shuffle, by group.
    """
    templates = latest_per_group(in_scope(runs, bindings, model_name_prefix))
    return plan_from_templates(templates, bindings, version, at)

"""Retrain planning on a small run listing made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from modelrefresh.operators import planning as P
from modelrefresh.sources.schemas import JOB_RUNS
from modelrefresh.sources.tables import SchemaMismatch
from modelrefresh.plans.planning import ingest_run_history

MONDAY = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
WEAR, CHECK = "azureml:depot-brakes-mltable", "azureml:depot-brakes-uri"
WATCHED = (("training_data", WEAR), ("validation_data", CHECK))


def listing(spark, *runs):
    """Runs given as ``(name, display name, inputs)``, listed in this order."""
    return spark.createDataFrame(
        [(name, pos, display, f"exp-{name}", "Completed", MONDAY, "pool", inputs, {"owner": name})
         for pos, (name, display, inputs) in enumerate(runs)], JOB_RUNS)


def reads(version, **other):
    return {"training_data": f"{WEAR}:{version}", "validation_data": f"{CHECK}:{version}", **other}


def templates(plan):
    return {r.group_name: r.base_name for r in plan.collect()}


def test_a_group_falls_back_to_its_newest_run_in_scope(spark):
    runs = listing(spark,
                   ("raw", "brakes_20260223080000_k", reads(7) | {"training_data": "azureml://datastores/depot/paths/x"}),
                   ("half", "brakes_20260216080000_k", {"training_data": f"{WEAR}:6"}),
                   ("nopath", "brakes_20260209080000_k", reads(5) | {"validation_data": None}),
                   ("good", "brakes_20260202080000_k", reads(4)),
                   ("older", "brakes_20260126080000_k", reads(3)))
    assert templates(P.plan_retraining(runs, WATCHED, "9", MONDAY)) == {"brakes": "good"}
    assert templates(P.plan_retraining(runs, (), "9", MONDAY)) == {"brakes": "raw"}


def test_equal_stamps_go_to_the_run_listed_first(spark):
    runs = listing(spark, ("second", "doors_20260202080000_b", reads(1)), ("third", "doors_20260202080000_a", reads(1)))
    assert templates(P.plan_retraining(runs, WATCHED, "9", MONDAY)) == {"doors": "second"}
    assert templates(P.plan_retraining(runs.union(runs), WATCHED, "9", MONDAY)) == {"doors": "second"}


@pytest.mark.parametrize("display", [None, "Doors_20260202080000_b", "doors_202602020800_b", "doors_20260202080000",
                                     " doors_20260202080000_b", "d_20260202080000_b"])
def test_names_outside_the_rule_are_never_planned(spark, display):
    assert P.plan_retraining(listing(spark, ("x", display, reads(1))), WATCHED, "9", MONDAY).isEmpty()


def test_a_new_run_changes_only_what_it_must(spark):
    run = P.plan_retraining(listing(spark, ("t", "lamps_20260202080000_b", reads("old", settings="lamps.yaml"))),
                            WATCHED, "20260302080000", MONDAY).first()
    assert run.inputs == reads("20260302080000", settings="lamps.yaml")
    assert (run.experiment_name, run.tags, run.status) == ("exp-t", {"owner": "t"}, "NotStarted")
    group, stamp, suffix = run.display_name.split("_")
    assert (group, stamp, len(suffix)) == ("lamps", "20260302080000", 6)


def test_a_watched_value_is_a_plain_prefix(spark):
    lookalike = reads(1) | {"training_data": f"{WEAR}-old:3"}
    plan = P.plan_retraining(listing(spark, ("t", "lamps_20260202080000_b", lookalike)), WATCHED, "9", MONDAY)
    assert plan.first().inputs == reads(9)


def test_plans_repeat_and_can_be_narrowed(spark):
    runs = listing(spark, *[(f"r{i}", f"{g}_2026020{i}080000_b", reads(1)) for i, g in enumerate(["aa", "ab", "aa2"], 1)])
    first, again = (sorted(map(str, P.plan_retraining(r, WATCHED, "9", MONDAY).collect()))
                    for r in (runs, runs.repartition(5)))
    assert first == again and len(first) == 3
    assert templates(P.plan_retraining(runs, WATCHED, "9", MONDAY, "aa,ab")) == {"aa": "r1", "ab": "r2"}


def test_a_part_file_lacking_columns_rejects_the_listing(spark, tmp_path):
    runs, path = listing(spark, ("t", "lamps_20260202080000_b", reads(1))).coalesce(1), f"{tmp_path}/job_runs.parquet"
    runs.write.parquet(path)
    assert ingest_run_history(spark, str(tmp_path)).count() == 1
    runs.drop("tags", "compute").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        ingest_run_history(spark, str(tmp_path))

"""Retraining triggered by new versions: splits, stops and repeated registrations change nothing."""

from __future__ import annotations

from datetime import timedelta

from test_drift_and_curves import DAY0, write
from modelrefresh.sources.schemas import TABLES
from modelrefresh.streaming.triggers import retrain_on_new_versions_stream


def registered(*assets):
    return [dict(name=name, version=version, kind="mltable", datastore="lake", source_path="lake/a", as_of=DAY0, registered_at=DAY0)
            for name, version in assets]


def listed(name, group, day, position):
    return dict(name=name, list_pos=position, display_name=f"{group}_2026050{day}000000_x", status="Completed",
                created_at=DAY0 + timedelta(days=day - 1), inputs={"training_data": "azureml:a:1", "other": "azureml:b:1"}, tags={})


def plans(spark, root, **how):
    found = retrain_on_new_versions_stream(spark, root, **how).collect()
    assert len({r.name for r in found}) == len(found)
    return {(r.config_id, r.version[:8], r.group_name): (r.base_name, r.inputs["training_data"]) for r in found}, len(found)


def test_each_version_triggers_once(spark, tmp_path):
    def config(config_id, *watched):
        return dict(config_id=config_id, job_type="t", refresh_timeout="9", refresh_delay="1",
                    data_assets=[dict(name=slot, value=value) for slot, value in watched])
    second, third, tenth = "20260502000000", "20260503000000", "20260510000000"
    root = write(
        spark, tmp_path,
        job_runs=[listed("r1", "group", 1, 3), listed("r3", "group", 3, 2), listed("r4", "late", 4, 1), listed("r4", "late", 4, 1)],
        retrain_configs=[config(1, ("training_data", "azureml:a")), config(2, ("training_data", "azureml:a"), ("other", "azureml:b")),
                         config(3), config(4, ("training_data", "azureml:none"))],
        asset_versions=registered(("a", second), ("a", second), ("a", third), ("b", third), ("a", "v3"), ("a", "20260230000000"), ("b", tenth)))
    first = {(1, "20260502", "group"): ("r1", f"azureml:a:{second}"), (1, "20260503", "group"): ("r3", f"azureml:a:{third}"),
             (2, "20260503", "group"): ("r3", f"azureml:a:{third}")}
    ways = [{}, {"stop_first": True}, {"files_per_batch": 1}]
    for how in ways:
        assert plans(spark, root, **how) == (first, 3)
    # A repeated registration, and the asset that the second configuration still lacked.
    schema = TABLES["asset_versions"]
    rows = [tuple(row.get(f) for f in schema.fieldNames()) for row in registered(("a", second), ("a", third), ("a", tenth))]
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/asset_versions.parquet")
    added = {(c, "20260510", g): (run, f"azureml:a:{tenth}") for c in (1, 2) for g, run in (("group", "r3"), ("late", "r4"))}
    for how in ways:
        assert plans(spark, root, **how) == (first | added, 7)

"""Retraining every configuration at once equals retraining each configuration alone."""

from __future__ import annotations


from conftest import data_dir
from modelrefresh.errors import NoCommonVersion, UnknownAsset
from modelrefresh.functions import assets as A
from modelrefresh.operators import planning as P
from modelrefresh.operators import training as T
from modelrefresh.plans import training
from modelrefresh.plans.catalog import resolve_version
from modelrefresh.plans.planning import runnable_configs
from modelrefresh.plans.settings import SCHEDULED_AT, bindings_of
from modelrefresh.plans.snapshots import lookup_asset, table_asset_rows
from modelrefresh.sources.tables import read_table


def one_config(spark, root, config):
    """The fits of one configuration, computed on its own."""
    bindings = bindings_of(config["data_assets"])
    if not any(slot == "training_data" for slot, _ in bindings):
        return {}
    catalog = read_table(spark, root, "asset_versions")
    try:
        version = resolve_version(spark, catalog, bindings)
        asset = lookup_asset(catalog, f"{A.strip_scheme(training.training_value(bindings))}:{version}",
                             A.TABLE_KIND)
    except (NoCommonVersion, UnknownAsset):
        return {}
    plan = P.plan_retraining(read_table(spark, root, "job_runs"), bindings, version, SCHEDULED_AT,
                             config["model_name_prefix"])
    fitted = T.fit_plan(plan, T.least_squares_stats(table_asset_rows(spark, root, asset)),
                        [("group_name", "model_group")])
    return {r.group_name: (r.n_rows, r.slope, r.intercept, r.status) for r in fitted.collect()}


def test_all_configs_equal_each_config_alone(spark):
    root = data_dir("0.01")
    together = training.retrain_all_configs(spark, root)
    got: dict = {}
    for r in together.collect():
        got.setdefault(r.config_id, {})[r.group_name] = (r.n_rows, r.slope, r.intercept, r.status)
    want = {}
    for config in runnable_configs(spark, root).collect():
        fits = one_config(spark, root, config)
        if fits:
            want[config["config_id"]] = fits
    assert set(got) == set(want)
    for cid in want:
        assert set(got[cid]) == set(want[cid])
        for g, (n, slope, intercept, status) in want[cid].items():
            gn, gs, gi, gst = got[cid][g]
            assert (gn, gst) == (n, status)
            assert (gs is None) == (slope is None) and (gs is None or abs(gs - slope) < 1e-9 * max(1, abs(slope)))
            assert (gi is None) == (intercept is None) and (gi is None or abs(gi - intercept) < 1e-9 * max(1, abs(intercept)))
    assert together.select("name").distinct().count() == together.count()

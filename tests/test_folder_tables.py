"""Tables stored as folders of part files, long references and narrowed retraining."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from modelrefresh.functions import assets as A
from modelrefresh.plans import catalog, monitoring, planning, training
from modelrefresh.sources.tables import read_table
from modelrefresh.streaming import ingest, monitor

TABLES = ("status_events", "wave_runs", "job_runs")


@pytest.fixture(scope="module")
def folder_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        read_table(spark, data_dir("0.001"), name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("job", [ingest.ingest_status_events_stream, ingest.latest_run_status_stream])
def test_streams_read_part_files(spark, folder_root, job):
    found = rows(job(spark, folder_root))
    assert found and found == rows(job(spark, data_dir("0.001")))


def test_monitor_reads_part_files(spark, folder_root):
    found = monitor.monitor_waves_stream(spark, folder_root)
    batch = monitoring.wave_outcomes(spark, data_dir("0.001")).select(found.columns)
    assert rows(found) == rows(batch)


def test_references_of_any_length(spark):
    name = "n" * (1 << 20) + "end"
    path = F.concat(F.lit("azureml:"), F.repeat(F.lit("n"), 1 << 20), F.lit("end:7"))
    found = spark.range(1).select(A.is_asset_reference(path).alias("is"), A.reference_name(path).alias("name")).first()
    assert found["is"] and found["name"] == name


def test_prefix_narrows_retraining(spark):
    whole = {r.group_name for r in training.retrain(spark, data_dir("0.01")).rows.collect()}
    assert "fleetwear" in whole and len(whole) > 1
    narrowed = training.retrain(spark, data_dir("0.01"), model_name_prefix="fleetwear").rows.collect()
    assert {r.group_name for r in narrowed} == {"fleetwear"}


def test_registered_versions_can_be_retrained_on(spark):
    root = data_dir("0.001")
    first, second = (datetime(2026, 7, day, 8, tzinfo=timezone.utc) for day in (8, 15))
    versions = [catalog.register(spark, root, at).version for at in (first, second)]
    assert {r.version for r in catalog.current_catalog(spark, root).select("version").distinct().collect()} >= set(versions)
    assert training.retrain(spark, root, version=versions[0], at=second).version == versions[0]


def test_new_runs_are_the_next_templates(spark):
    history = training.retrain_history_after_append(spark, data_dir("0.01")).collect()
    new = [r for r in history if r.base_name]
    old = {r.name: r for r in history if not r.base_name}
    assert new and len({r.list_pos for r in new}) == len(new)
    assert max(r.list_pos for r in new) < min(r.list_pos for r in old.values())
    assert all(r.tags == old[r.base_name].tags for r in new)
    latest = {}
    for r in history:
        if r.next_template:
            latest[r.display_name.split("_")[0]] = r
    for r in new:
        group, stamp, _ = r.display_name.split("_")
        chosen = latest[group]
        assert chosen.name == r.name or chosen.display_name.split("_")[1] > stamp


def test_a_replaced_listing_is_read_anew(spark, tmp_path):
    listing = read_table(spark, data_dir("0.001"), "job_runs").dropDuplicates(["name"])
    for n in (5, 9):
        listing.limit(n).write.mode("overwrite").parquet(f"{tmp_path}/job_runs.parquet")
        assert planning.ingest_run_history(spark, str(tmp_path)).count() == n

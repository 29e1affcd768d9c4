"""Registration into the asset catalog, from storage sources made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from modelrefresh.operators import catalog as C
from modelrefresh.sources.schemas import ASSET_VERSIONS, DATA_SOURCES

MONDAY = datetime(2026, 3, 2, 8, 0, 0, 250_000, tzinfo=timezone.utc)
VERSION = "20260302080000"


def sources(spark, *places, **fields):
    """Sources at ``(container, path)``, numbered from 1; ``fields`` overrides the rest for all."""
    rest = {"subscription": "s1", "group": "g1", "workspace": "w1", "account": "a1"} | fields
    return spark.createDataFrame([(i, *rest.values(), *place) for i, place in enumerate(places, 1)], DATA_SOURCES)


def test_a_source_gives_a_pinned_table_and_a_live_folder(spark):
    rows = {r.kind: r for r in C.describe(sources(spark, ("depot-lake", "//Brakes/2026/")), MONDAY).collect()}
    table, folder = rows["mltable"], rows["uri_folder"]
    assert (table.name, folder.name) == ("depot-lake-Brakes-2026-mltable", "depot-lake-Brakes-2026-uri")
    assert {(r.version, r.datastore, r.source_path) for r in rows.values()} == {
        (VERSION, "depot_lake", "depot-lake///Brakes/2026/")}
    assert table.uri == "azureml://subscriptions/s1/resourcegroups/g1/workspaces/w1/datastores/depot_lake/paths///Brakes/2026/"
    assert table.as_of.microsecond == 0 and folder.as_of is None


def test_conflicting_names_are_rejected_and_equal_rows_kept_once(spark):
    found = C.accepted_rows(C.describe(sources(
        spark, ("lake", "doors/left"), ("lake", "doors-left"), ("lake", "lamps"), ("lake", "lamps"), ("lake", None)), MONDAY))
    assert sorted(r.name for r in found.collect()) == ["lake-lamps-mltable", "lake-lamps-uri"]


def test_registering_replaces_its_own_version_only(spark):
    new = C.accepted_rows(C.describe(sources(spark, ("lake", "lamps")), MONDAY))
    stale = ("lake-lamps-uri", VERSION, "uri_folder", "moved", "elsewhere", None, None, MONDAY)
    legacy = ("lake-lamps-uri", "v3", "uri_folder", "lake", "lake/lamps", None, None, MONDAY)
    catalog = spark.createDataFrame([stale, legacy, legacy], ASSET_VERSIONS)
    once = C.upsert(catalog, new)
    assert sorted((r.name, r.version, r.datastore) for r in once.collect()) == [
        ("lake-lamps-mltable", VERSION, "lake"), ("lake-lamps-uri", VERSION, "lake"), ("lake-lamps-uri", "v3", "lake")]
    assert sorted(map(str, C.upsert(once, new).collect())) == sorted(map(str, once.collect()))


def test_problems_name_nulls_and_conflicts(spark):
    places = sources(spark, ("lake", "doors/left"), ("lake", "doors-left"), ("lake", "lamps"), ("depot", None))
    elsewhere = sources(spark, ("lake", "lamps"), account="a2").selectExpr("source_id + 10 AS source_id", "* EXCEPT (source_id)")
    got = {r.source_id: r.problems for r in C.source_problems(places.union(elsewhere)).collect()}
    assert got == {1: ["name_conflict"], 2: ["name_conflict"], 3: [], 4: ["null_field"], 11: []}

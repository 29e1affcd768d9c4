"""Jobs over storage sources and the asset catalog: register, resolve and audit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrefresh.errors import MissingVersion, NoCommonVersion
from modelrefresh.functions import assets as A
from modelrefresh.functions.naming import group_part, matches_name_rule, run_name_pattern
from modelrefresh.operators import catalog as C
from modelrefresh.operators import planning as P
from modelrefresh.plans.settings import DEFAULT_BINDINGS, SCHEDULED_AT
from modelrefresh.session import job_dir, state_dir
from modelrefresh.sources.schemas import ASSET_VERSIONS, CATALOG_COLUMNS
from modelrefresh.sources.store import committed_attempts, committed_children, write_once
from modelrefresh.sources.tables import input_identity, read_table

# A legacy version the example lookup by explicit version asks for.
EXAMPLE_GIVEN_VERSION = "2"


def describe_assets(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT) -> DataFrame:
    """Preview the asset rows a registration at ``at`` would write; the catalog is untouched."""
    return C.describe(read_table(spark, root, "data_sources"), at)


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Check every storage source before registration and say which would be rejected and why.

    Rejected sources are written, with their problems, to a quarantine
    table in the working folder.
    """
    sources = read_table(spark, root, "data_sources")
    checked = C.source_problems(sources)
    write_once(spark, job_dir(spark, "source-quarantine", root, input_identity(spark, root, "data_sources")),
               lambda: sources.join(checked.where(~F.col("valid")), "source_id"))
    return checked


@dataclass
class Registration:
    """What one registration wrote: the new catalog, where, and the published version."""
    catalog: DataFrame
    catalog_path: str
    version: str | None
    accepted: DataFrame


def read_catalog(spark: SparkSession, root: str, catalog_path: str | None = None) -> DataFrame:
    """The catalog as exported under ``root``, or a catalog state written by a registration."""
    if catalog_path is None:
        return read_table(spark, root, "asset_versions")
    return spark.read.schema(ASSET_VERSIONS).parquet(catalog_path).select(CATALOG_COLUMNS)


def registrations(spark: SparkSession, root: str, journal: str | None = None) -> str:
    """The folder that holds what the jobs over ``root`` registered; see :func:`current_catalog`."""
    return state_dir(spark, "registered", root, *([journal] if journal else []))


def current_catalog(spark: SparkSession, root: str, journal: str | None = None) -> DataFrame:
    """The exported catalog with the rows of every registration over ``root`` so far.

    A ``journal`` names a chain of jobs that build on each other's work and on
    no other's; without one, all jobs that name none share their work.
    """
    exported = read_table(spark, root, "asset_versions")
    written = committed_children(spark, registrations(spark, root, journal))
    if not written:
        return exported
    return C.upsert(exported, spark.read.schema(ASSET_VERSIONS).parquet(*written).dropDuplicates())


def register(spark: SparkSession, root: str, at: datetime = SCHEDULED_AT,
             catalog_path: str | None = None, publish: bool = True, journal: str | None = None) -> Registration:
    """Register every clean source at ``at`` and publish the version.

    Table and folder assets of all sources go in one write of the whole new
    catalog state, to a folder of its own: the catalog being read is never
    overwritten, and a stop leaves either the old state or the complete new
    one. The version is published only after that write, so a rerun with
    the same ``at`` finds the written catalog, reuses it and publishes the
    same version.
    """
    sources = read_table(spark, root, "data_sources")
    old = read_catalog(spark, root, catalog_path)
    accepted = C.accepted_rows(C.describe(sources, at))
    base = job_dir(spark, "register", root, catalog_path, A.utc(at).isoformat())
    catalog, _ = write_once(spark, f"{base}/catalog", lambda: C.upsert(old, accepted))
    path = committed_attempts(spark, f"{base}/catalog")[0]
    # What this registration added, where later jobs look versions up.
    write_once(spark, f"{registrations(spark, root, journal)}/{A.version_of(at)}", lambda: accepted)
    version = None
    if publish:
        published, _ = write_once(
            spark, f"{base}/published",
            lambda: spark.createDataFrame([(A.version_of(at),)], "version string"))
        version = published.first()["version"]
    return Registration(catalog, path, version, accepted)


def register_dataset_version(spark: SparkSession, root: str,
                             at: datetime = SCHEDULED_AT) -> DataFrame:
    """Register a new version of every storage source and return the new catalog."""
    return register(spark, root, at).catalog


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def register_dataset_version_replay(spark: SparkSession, root: str,
                                    at: datetime = SCHEDULED_AT) -> DataFrame:
    """Register, then retry with the same time as a restarted job would, and check nothing moved.

    The retry runs on the catalog the first run wrote; a third run is
    stopped after its catalog write and before publishing, and then rerun.
    The final catalog must equal the first, row for row, and every run
    must publish the same version.
    """
    first = register(spark, root, at)
    retry = register(spark, root, at, catalog_path=first.catalog_path)
    register(spark, root, at, catalog_path=retry.catalog_path, publish=False)
    rerun = register(spark, root, at, catalog_path=retry.catalog_path)
    versions = {first.version, retry.version, rerun.version}
    if versions != {A.version_of(at)}:
        raise AssertionError(f"replays published {sorted(map(str, versions))}")
    if not _same_rows(first.catalog, rerun.catalog):
        raise AssertionError("replaying the registration changed the catalog")
    return rerun.catalog


def asset_slug_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Asset names that stand for more than one source path, because slugs collide."""
    cat = read_table(spark, root, "asset_versions").dropDuplicates()
    per_version = (cat.groupBy("name", "version")
                   .agg(F.count_distinct("source_path").alias("n_paths_at")))
    shared = per_version.groupBy("name").agg(
        F.count("*").alias("n_versions"),
        F.count_if(F.col("n_paths_at") >= 2).alias("shared_versions"))
    paths = (cat.select("name", "source_path").distinct().groupBy("name")
             .agg(F.count("*").alias("n_paths"),
                  F.array_sort(F.collect_list("source_path")).alias("paths"))
             .where(F.col("n_paths") >= 2))
    return paths.join(shared, "name").select("name", "n_paths", "paths", "n_versions",
                                             "shared_versions")


def catalog_version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Versions where a source has only one of its two assets: half-finished registrations."""
    cat = read_table(spark, root, "asset_versions")
    name = F.col("name")
    ending = (F.when(name.endswith(A.TABLE_SUFFIX), F.lit("mltable"))
              .when(name.endswith(A.FOLDER_SUFFIX), F.lit("uri")))
    base = (F.when(name.endswith(A.TABLE_SUFFIX),
                   F.expr(f"substring(name, 1, length(name) - {len(A.TABLE_SUFFIX)})"))
            .when(name.endswith(A.FOLDER_SUFFIX),
                  F.expr(f"substring(name, 1, length(name) - {len(A.FOLDER_SUFFIX)})")))
    ends = (cat.select(base.alias("base"), "version", ending.alias("ending"))
            .where(F.col("ending").isNotNull()).distinct())
    return (ends.groupBy("base", "version")
            .agg(F.count("*").alias("n"), F.first("ending").alias("present"))
            .where("n = 1")
            .select("base", "version",
                    F.when(F.col("present") == "mltable", F.lit("uri"))
                    .otherwise(F.lit("mltable")).alias("missing")))


def catalog_latest_per_asset(spark: SparkSession, root: str) -> DataFrame:
    """The newest timestamp version of every asset, with its pin and its version count."""
    cat = read_table(spark, root, "asset_versions").dropDuplicates()
    latest = cat.groupBy("name").agg(
        F.max(F.when(A.is_version_stamp(F.col("version")), F.col("version"))).alias("version"),
        F.count_distinct("version").alias("n_versions"))
    return (cat.join(latest.where(F.col("version").isNotNull()), ["name", "version"])
            .select("name", "version", "kind", "source_path", "as_of", "registered_at",
                    "n_versions"))


def resolve_latest_common(spark: SparkSession, catalog: DataFrame,
                          bindings: Sequence[tuple[str, str]]) -> DataFrame:
    """Each watched asset's catalog rows at the newest version all of them share."""
    names = C.watched(spark, bindings)
    n_names = len({A.strip_scheme(v) for _, v in bindings})
    return C.rows_at_version(catalog, names, C.latest_common_version(catalog, names, n_names))


def resolve_version(spark: SparkSession, catalog: DataFrame,
                    bindings: Sequence[tuple[str, str]]) -> str:
    """The newest version every watched asset has, or ``NoCommonVersion``."""
    names = C.watched(spark, bindings)
    n_names = len({A.strip_scheme(v) for _, v in bindings})
    row = C.latest_common_version(catalog, names, n_names).first()
    if row is None:
        raise NoCommonVersion([A.strip_scheme(v) for _, v in bindings])
    return row["version"]


def resolve_versions_latest_common(spark: SparkSession, root: str,
                                   bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS) -> DataFrame:
    """Pick the newest version all watched assets share and return their rows at it.

    The result is empty when there is none; :func:`resolve_version` then
    fails with ``no common version``.
    """
    return resolve_latest_common(spark, read_table(spark, root, "asset_versions"), bindings)


def resolve_given(spark: SparkSession, catalog: DataFrame,
                  bindings: Sequence[tuple[str, str]], version: str) -> DataFrame:
    """Each watched asset's rows at ``version``; a binding lacking it gets one row of nulls."""
    names = C.watched(spark, bindings).withColumn("version", F.lit(version))
    rows = catalog.dropDuplicates().select("name", "version", "kind", "source_path", "as_of")
    return (names.join(rows, ["name", "version"], "left")
            .select("slot", "name", "version", "kind", "source_path", "as_of"))


def check_given(resolved: DataFrame, version: str) -> None:
    """Fail naming the slots whose asset lacks the given version."""
    missing = [r["slot"] for r in resolved.where(F.col("kind").isNull()).select("slot").collect()]
    if missing:
        raise MissingVersion(version, sorted(missing))


def resolve_versions_given(spark: SparkSession, root: str,
                           bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS,
                           version: str = EXAMPLE_GIVEN_VERSION) -> DataFrame:
    """Look up every watched asset at a version the caller names, showing which lack it."""
    return resolve_given(spark, read_table(spark, root, "asset_versions"), bindings, version)


def _references(spark: SparkSession, root: str) -> DataFrame:
    # Repeated listings are copies: they only repeat references, which counts of
    # distinct runs and the final distinct absorb.
    return C.asset_references(read_table(spark, root, "job_runs"))


def asset_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which asset versions the run history consumed, by runs and by model groups."""
    refs = _references(spark, root)
    named = matches_name_rule(F.col("display_name"), run_name_pattern())
    usage = refs.groupBy("asset_name", "version").agg(
        F.count_distinct("name").alias("n_runs"),
        F.count_distinct(F.when(named, group_part(F.col("display_name")))).alias("n_groups"))
    known = (read_table(spark, root, "asset_versions")
             .select(F.col("name").alias("asset_name"), "version").distinct()
             .withColumn("in_catalog", F.lit(True)))
    return (usage.join(known, ["asset_name", "version"], "left")
            .select(F.col("asset_name").alias("name"), "version", "n_runs", "n_groups",
                    F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")))


def unresolved_input_references(spark: SparkSession, root: str) -> DataFrame:
    """Run inputs that point to an asset name and version missing from the catalog."""
    known = (read_table(spark, root, "asset_versions")
             .select(F.col("name").alias("asset_name"), "version").distinct())
    return (_references(spark, root).join(known, ["asset_name", "version"], "left_anti")
            .select("name", "slot", "asset_name", "version").distinct())


def groups_already_current(spark: SparkSession, root: str,
                           bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS) -> DataFrame:
    """For the newest common version, which planned groups' templates already read it."""
    version = resolve_version(spark, read_table(spark, root, "asset_versions"), bindings)
    runs = read_table(spark, root, "job_runs")
    templates = P.latest_per_group(P.in_scope(runs, bindings))
    current = F.lit(True)
    for slot, value in bindings:
        current = current & F.coalesce(P.slot_path(slot) == F.lit(f"{value}:{version}"),
                                       F.lit(False))
    return templates.select("group_name", F.col("name").alias("base_name"),
                            "training_timestamp", current.alias("current"))

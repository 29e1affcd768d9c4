"""Jobs that read data assets: pinned table snapshots, live folders and audits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrefresh.errors import UnknownAsset
from modelrefresh.functions import assets as A
from modelrefresh.operators import snapshot as SN
from modelrefresh.plans.catalog import resolve_version
from modelrefresh.plans.settings import DEFAULT_BINDINGS, SNAPSHOT_AT
from modelrefresh.session import job_dir
from modelrefresh.sources.store import materialize, write_once
from modelrefresh.sources.tables import input_identity, read_table

SNAPSHOT_COLUMNS = ["entity_id", "source_id", "model_group", "commit_ts", "commit_seq",
                    "event_time", "f_temp", "f_load", "f_speed", "f_vib", "label"]
# The newest version at or before this one is the "old" side of the example comparison.
EXAMPLE_OLD_VERSION_BOUND = "20260401000000"


def snapshot_changelog_as_of(spark: SparkSession, root: str,
                             as_of: datetime = SNAPSHOT_AT) -> DataFrame:
    """The training table as it stood at ``as_of``, rebuilt from its change log."""
    return SN.snapshot(read_table(spark, root, "feature_log"), as_of)


def snapshot_append_only_as_of(spark: SparkSession, root: str,
                               as_of: datetime = SNAPSHOT_AT) -> DataFrame:
    """The status-event log as it stood at ``as_of``, arrival time taken as commit time."""
    return SN.append_only_as_of(read_table(spark, root, "status_events"), as_of, "received_at")


@dataclass(frozen=True)
class AssetVersion:
    """One catalog entry resolved for reading: its storage path and, for tables, its pin."""
    name: str
    version: str
    kind: str
    source_path: str
    as_of: datetime | None


def lookup_asset(catalog: DataFrame, reference: str, kind: str) -> AssetVersion:
    """The catalog row behind ``name:version`` of ``kind``; fails when there is none.

    This is a one-row lookup: the catalog is filtered on the Spark side and
    only the matching row reaches the driver.
    """
    name, version = A.split_reference(reference)
    rows = (catalog.where((F.col("name") == name) & (F.col("version") == version)
                          & (F.col("kind") == kind))
            .select("source_path", "as_of").distinct().limit(2).collect())
    if not rows:
        raise UnknownAsset(reference, kind)
    if len(rows) > 1:
        raise UnknownAsset(f"{reference} (ambiguous: several paths or pins)", kind)
    return AssetVersion(name, version, kind, rows[0]["source_path"], rows[0]["as_of"])


def sources_of(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """``source_id`` and ``path`` of the storage sources at the given source paths."""
    sources = read_table(spark, root, "data_sources")
    path = A.source_path(F.col("container_name"), F.col("container_path"))
    return sources.select("source_id", path.alias("path")).where(F.col("path").isin(list(paths)))


def rows_of(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Change-log rows of the sources behind ``paths``."""
    ids = sources_of(spark, root, paths).select("source_id")
    return read_table(spark, root, "feature_log").join(ids, "source_id", "left_semi")


def table_asset_rows(spark: SparkSession, root: str, asset: AssetVersion) -> DataFrame:
    """The training rows behind a table asset: its sources' log, snapshot at the pin."""
    return SN.snapshot(rows_of(spark, root, [asset.source_path]), asset.as_of).select(SNAPSHOT_COLUMNS)


def default_reference(spark: SparkSession, root: str, slot_index: int,
                      bindings: Sequence[tuple[str, str]] = DEFAULT_BINDINGS) -> str:
    """``<asset>:<V>`` for a watched asset, V being the newest version all share."""
    version = resolve_version(spark, read_table(spark, root, "asset_versions"), bindings)
    return f"{A.strip_scheme(bindings[slot_index][1])}:{version}"


def read_table_asset(spark: SparkSession, root: str, reference: str | None = None) -> DataFrame:
    """The rows behind a table asset reference ``name:version``, as they stood at its pin.

    Without a reference, the watched training asset at its newest common
    version is read.
    """
    reference = reference or default_reference(spark, root, 0)
    asset = lookup_asset(read_table(spark, root, "asset_versions"), reference, A.TABLE_KIND)
    return table_asset_rows(spark, root, asset)


def read_folder_asset(spark: SparkSession, root: str, reference: str | None = None) -> DataFrame:
    """The rows behind a folder asset reference, read live: the version only selects the entry."""
    reference = reference or default_reference(spark, root, 1)
    asset = lookup_asset(read_table(spark, root, "asset_versions"), reference, A.FOLDER_KIND)
    return rows_of(spark, root, [asset.source_path]).select(read_table(spark, root, "feature_log").columns)


def snapshot_row_counts_per_version(spark: SparkSession, root: str) -> DataFrame:
    """Size of the pinned training table at every registered version of every table asset."""
    catalog = read_table(spark, root, "asset_versions")
    keys = (catalog.where((F.col("kind") == A.TABLE_KIND) & F.col("as_of").isNotNull())
            .select("name", "version", "source_path", "as_of").distinct())
    pins = keys.select(F.col("source_path").alias("path"), "as_of").distinct()
    sources = read_table(spark, root, "data_sources").select(
        "source_id", A.source_path(F.col("container_name"), F.col("container_path")).alias("path"))
    changes = (read_table(spark, root, "feature_log")
               .select("source_id", "entity_id", "commit_ts", "commit_seq", "op", "model_group",
                       "label")
               .join(sources.join(pins.select("path").distinct(), "path", "left_semi"), "source_id"))
    counts = SN.live_counts_per_pin(changes, pins)
    return (keys.join(counts.withColumnRenamed("path", "source_path"), ["source_path", "as_of"])
            .select("name", "version", "source_path", "as_of", "n_rows", "n_groups", "n_labelled"))


def logged_paths(spark: SparkSession, root: str) -> DataFrame:
    """The change log with the source path of each change, null where the source has none."""
    paths = read_table(spark, root, "data_sources").select(
        "source_id", A.source_path(F.col("container_name"), F.col("container_path")).alias("path"))
    return read_table(spark, root, "feature_log").join(paths, "source_id", "left")


def compact_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log without the changes that no registered or future version needs.

    Every registered table version, and any snapshot later than a path's
    newest pin, reads the same rows from the compacted log. It is written to
    a folder of its own; the log being read stays as it is.
    """
    pins = (read_table(spark, root, "asset_versions")
            .where((F.col("kind") == A.TABLE_KIND) & F.col("as_of").isNotNull())
            .select(F.col("source_path").alias("path"), "as_of").distinct())
    columns = read_table(spark, root, "feature_log").columns
    state = input_identity(spark, root, "feature_log", "asset_versions", "data_sources")
    written, _ = write_once(spark, job_dir(spark, "compacted-log", root, state), lambda: SN.needed_changes(
        logged_paths(spark, root), pins).select(columns))
    return written


def snapshot_changes_between_versions(spark: SparkSession, root: str,
                                      name: str = "fleet-lake-wear-daily-mltable",
                                      old_bound: str = EXAMPLE_OLD_VERSION_BOUND) -> DataFrame:
    """Training rows a newer table asset version added, removed or changed.

    Old is the asset's newest 14-digit version at or before ``old_bound``,
    new its newest 14-digit version. Bookkeeping columns are ignored, so a
    rewrite with equal values is not a change.
    """
    catalog = read_table(spark, root, "asset_versions")
    stamped = catalog.where((F.col("name") == name) & (F.col("kind") == A.TABLE_KIND)
                            & A.is_version_stamp(F.col("version")))
    bounds = stamped.agg(F.max(F.when(F.col("version") <= old_bound, F.col("version"))).alias("old"),
                         F.max("version").alias("new")).first()
    if bounds["old"] is None or bounds["new"] is None:
        raise UnknownAsset(f"{name}:<14-digit version>", A.TABLE_KIND)
    old = lookup_asset(catalog, f"{name}:{bounds['old']}", A.TABLE_KIND)
    new = lookup_asset(catalog, f"{name}:{bounds['new']}", A.TABLE_KIND)
    if old.source_path == new.source_path:
        return SN.changes_between(rows_of(spark, root, [new.source_path]), old.as_of, new.as_of)
    # The two versions read different folders: compare two separate snapshots.
    o = table_asset_rows(spark, root, old).select("entity_id", F.struct(*SN.VALUE_COLUMNS).alias("o"))
    n = table_asset_rows(spark, root, new).select("entity_id", F.struct(*SN.VALUE_COLUMNS).alias("n"))
    j = o.join(n, "entity_id", "full")
    same = SN.same_values(F.col("o"), F.col("n"), SN.VALUE_COLUMNS)
    change = (F.when(F.col("o").isNull(), F.lit("added")).when(F.col("n").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return j.select("entity_id", change.alias("change")).where(F.col("change").isNotNull())


def training_rows_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Per model group, training rows in the newest pinned version and their share."""
    rows = read_table_asset(spark, root)
    usable = (F.col("label").isNotNull() & ~F.isnan("label")
              & F.col("f_load").isNotNull() & ~F.isnan("f_load"))
    # The per-group counts are small; writing them once lets the total come from them
    # instead of a second snapshot of the training table.
    per_group = materialize(rows.groupBy("model_group").agg(
        F.count("*").alias("n_rows"), F.count_if(usable).alias("n_usable")), "group-rows")
    total = per_group.agg(F.sum("n_rows")).first()[0]
    return per_group.withColumn("share", F.col("n_rows") / F.lit(float(total) if total else None))

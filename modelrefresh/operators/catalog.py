"""The versioned asset catalog: describe, validate, register and resolve.

A registration at time ``at`` turns every clean storage source into two
catalog rows sharing version ``yyyyMMddHHmmss``: a table asset pinned at
``at`` and a folder asset without pin. The catalog is upserted by
``(name, version)``: replaying a registration changes nothing, and older
versions are never removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrefresh.functions import assets as A
from modelrefresh.sources.schemas import CATALOG_COLUMNS

SOURCE_FIELDS = ["source_id", "subscription_id", "resource_group", "ml_workspace_name",
                 "storage_account_name", "container_name", "container_path"]
# Fields whose difference makes two sources with one asset name a conflict.
IDENTITY_FIELDS = ["container_path", "subscription_id", "resource_group", "ml_workspace_name"]


def no_null_field() -> Column:
    cond = F.lit(True)
    for f in SOURCE_FIELDS:
        cond = cond & F.col(f).isNotNull()
    return cond


def describe(sources: DataFrame, at: datetime) -> DataFrame:
    """The two asset rows each clean source gets from a registration at ``at``.

    A source with a null field gives no rows. Rows keep ``source_id``, so
    identical rows from two sources both appear.
    """
    c, p = F.col("container_name"), F.col("container_path")
    common = {
        "version": F.lit(A.version_of(at)),
        "datastore": A.datastore_name(c),
        "source_path": A.source_path(c, p),
        "uri": A.asset_uri(F.col("subscription_id"), F.col("resource_group"),
                           F.col("ml_workspace_name"), c, p),
        "registered_at": F.lit(A.utc(at)),
    }
    table = F.struct(A.table_asset_name(c, p).alias("name"), F.lit(A.TABLE_KIND).alias("kind"),
                     F.lit(A.pin_of(at)).alias("as_of"))
    folder = F.struct(A.folder_asset_name(c, p).alias("name"), F.lit(A.FOLDER_KIND).alias("kind"),
                      F.lit(None).cast("timestamp").alias("as_of"))
    return (sources.where(no_null_field())
            .withColumns(common)
            .select("source_id", "version", "datastore", "source_path", "uri", "registered_at",
                    F.explode(F.array(table, folder)).alias("a"))
            .select("source_id", "a.name", "version", "a.kind", "datastore", "source_path", "uri",
                    "a.as_of", "registered_at"))


def accepted_rows(described: DataFrame) -> DataFrame:
    """New rows that can be written: identical rows once, conflicting ones all dropped.

    Two distinct rows sharing a name and version (different paths giving one
    slug) are both rejected rather than one silently winning.
    """
    rows = described.select(CATALOG_COLUMNS).dropDuplicates()
    keys = (rows.groupBy("name", "version").count().where("count = 1")
            .select("name", "version"))
    return rows.join(keys, ["name", "version"], "left_semi")


def upsert(catalog: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Distinct old rows whose ``(name, version)`` is not written anew, plus the new rows."""
    old = catalog.select(CATALOG_COLUMNS).dropDuplicates()
    return (old.join(new_rows.select("name", "version"), ["name", "version"], "left_anti")
            .unionByName(new_rows.select(CATALOG_COLUMNS)))


def source_problems(sources: DataFrame) -> DataFrame:
    """Per source: its table asset name, whether it can register, and why not.

    ``null_field``: a field is null. ``name_conflict``: another clean source
    gives the same asset name from a different location (path, subscription,
    resource group or workspace). The storage account plays no part.
    """
    c, p = F.col("container_name"), F.col("container_path")
    named = sources.withColumns({"mltable_name": A.table_asset_name(c, p),
                                 "_slug": A.path_slug(p)})
    location = F.struct(*IDENTITY_FIELDS)
    # A source differs from some clean source of its name if it differs from the least or the greatest.
    locations = (named.where(no_null_field()).groupBy("container_name", "_slug")
                 .agg(F.min(location).alias("_least"), F.max(location).alias("_greatest")))
    conflict = F.col("_least").isNotNull() & ~(
        location.eqNullSafe(F.col("_least")) & location.eqNullSafe(F.col("_greatest")))
    problems = F.array_compact(F.array(
        F.when(~no_null_field(), F.lit("null_field")),
        F.when(conflict, F.lit("name_conflict"))))
    return (named.join(locations, ["container_name", "_slug"], "left")
            .select("source_id", "mltable_name", (F.size(problems) == 0).alias("valid"),
                    problems.alias("problems")))


def watched(spark: SparkSession, bindings: Sequence[tuple[str, str]]) -> DataFrame:
    """The bindings as a small table: slot and asset name (scheme removed)."""
    rows = [(slot, A.strip_scheme(value)) for slot, value in bindings]
    return spark.createDataFrame(rows, "slot string, name string")


def latest_common_version(catalog: DataFrame, names: DataFrame, n_names: int) -> DataFrame:
    """One row with the newest 14-digit version all ``n_names`` watched names have; none if none."""
    stamped = (catalog.where(A.is_version_stamp(F.col("version")))
               .join(names.select("name").distinct(), "name", "left_semi"))
    return (stamped.groupBy("version").agg(F.count_distinct("name").alias("n"))
            .where(F.col("n") == F.lit(n_names))
            .agg(F.max("version").alias("version"))
            .where(F.col("version").isNotNull()))


def rows_at_version(catalog: DataFrame, names: DataFrame, version: DataFrame) -> DataFrame:
    """Each binding's distinct catalog rows at the version in ``version`` (one row)."""
    rows = catalog.dropDuplicates().select("name", "version", "kind", "source_path", "as_of")
    return (names.join(rows, "name").join(version, "version")
            .select("slot", "name", "version", "kind", "source_path", "as_of"))


def asset_references(runs: DataFrame) -> DataFrame:
    """Every run input that names an asset version: run, slot, asset name and version."""
    return (runs.select("name", "display_name", F.explode("inputs").alias("slot", "path"))
            .where(A.is_asset_reference(F.col("path")))
            .select("name", "display_name", "slot",
                    A.reference_name(F.col("path")).alias("asset_name"),
                    A.reference_version(F.col("path")).alias("version")))

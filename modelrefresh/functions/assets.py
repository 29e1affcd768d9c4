"""Naming of data assets, their versions, and references to them.

A storage location ``<container>/<path>`` is registered as two assets that
share one version: a pinned table ``<container>-<slug>-mltable`` and a live
folder ``<container>-<slug>-uri``. Runs refer to an asset version as
``azureml:<asset name>:<version>``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE_KIND = "mltable"
FOLDER_KIND = "uri_folder"
TABLE_SUFFIX = "-mltable"
FOLDER_SUFFIX = "-uri"
# Scheme of an asset reference; a path starting with the URI form is raw storage.
REFERENCE_SCHEME = "azureml:"
RAW_URI_SCHEME = "azureml://"
# Versions printed from the registration time, and the pin written with it.
VERSION_FORMAT = "%Y%m%d%H%M%S"
VERSION_PATTERN = "^[0-9]{14}$"


def utc(at: datetime) -> datetime:
    """``at`` as an aware UTC time; naive values are taken to be UTC."""
    return at.replace(tzinfo=timezone.utc) if at.tzinfo is None else at.astimezone(timezone.utc)


def version_of(at: datetime) -> str:
    """The catalog version a registration at ``at`` writes: ``yyyyMMddHHmmss`` in UTC."""
    return utc(at).strftime(VERSION_FORMAT)


def pin_of(at: datetime) -> datetime:
    """The pin of a table asset registered at ``at``: ``at`` truncated to the second."""
    return utc(at).replace(microsecond=0)


def path_slug(container_path: Column) -> Column:
    """Every ``/`` becomes ``-``, then all leading and trailing ``-`` go; the rest stays."""
    return F.btrim(F.replace(container_path, F.lit("/"), F.lit("-")), F.lit("-"))


def table_asset_name(container: Column, container_path: Column) -> Column:
    # concat, not concat_ws: a null part must give a null name.
    return F.concat(container, F.lit("-"), path_slug(container_path), F.lit(TABLE_SUFFIX))


def folder_asset_name(container: Column, container_path: Column) -> Column:
    return F.concat(container, F.lit("-"), path_slug(container_path), F.lit(FOLDER_SUFFIX))


def datastore_name(container: Column) -> Column:
    return F.replace(container, F.lit("-"), F.lit("_"))


def source_path(container: Column, container_path: Column) -> Column:
    return F.concat(container, F.lit("/"), container_path)


def asset_uri(subscription: Column, resource_group: Column, workspace: Column,
              container: Column, container_path: Column) -> Column:
    """Descriptive URI of the folder behind an asset; the raw path is kept as is."""
    return F.concat(
        F.lit("azureml://subscriptions/"), subscription,
        F.lit("/resourcegroups/"), resource_group,
        F.lit("/workspaces/"), workspace,
        F.lit("/datastores/"), datastore_name(container),
        F.lit("/paths/"), container_path)


def is_version_stamp(version: Column) -> Column:
    """True for a 14-digit timestamp version; legacy versions such as ``v3`` are not."""
    return F.coalesce(version.rlike(VERSION_PATTERN), F.lit(False))


def is_asset_reference(path: Column) -> Column:
    """A run input naming an asset version, as opposed to raw storage."""
    return (path.startswith(REFERENCE_SCHEME) & ~path.startswith(RAW_URI_SCHEME)
            & F.substr(path, F.lit(len(REFERENCE_SCHEME) + 1)).contains(":"))


def reference_body(path: Column) -> Column:
    """A reference without its scheme, if it has one."""
    return F.when(path.startswith(REFERENCE_SCHEME), F.substr(path, F.lit(len(REFERENCE_SCHEME) + 1))).otherwise(path)


def reference_name(path: Column) -> Column:
    """Asset name of an ``azureml:<name>:<version>`` reference: split at the last ``:``."""
    body = F.substr(path, F.lit(len(REFERENCE_SCHEME) + 1))
    return F.regexp_extract(body, r"(?s)^(.*):[^:]*$", 1)


def reference_version(path: Column) -> Column:
    return F.substring_index(path, ":", -1)


def split_reference(ref: str) -> tuple[str, str]:
    """Split ``name:version`` at its last colon; the name may hold colons."""
    name, sep, version = ref.rpartition(":")
    if not sep or not name:
        raise ValueError(f"asset reference {ref!r} has no ':<version>'")
    return name, version


def strip_scheme(value: str) -> str:
    """An asset name from a binding value: one leading ``azureml:`` removed."""
    return value[len(REFERENCE_SCHEME):] if value.startswith(REFERENCE_SCHEME) else value

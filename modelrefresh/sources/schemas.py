"""Declared schemas of the workload's tables.

Every table is read with its schema declared rather than inferred, so a file
whose columns or types differ is rejected instead of silently coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, TS, D = T.StringType(), T.LongType(), T.TimestampType(), T.DoubleType()
STR_MAP = T.MapType(S, S)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DATA_SOURCES = _schema(
    ("source_id", L), ("subscription_id", S), ("resource_group", S),
    ("ml_workspace_name", S), ("storage_account_name", S),
    ("container_name", S), ("container_path", S))

ASSET_VERSIONS = _schema(
    ("name", S), ("version", S), ("kind", S), ("datastore", S),
    ("source_path", S), ("uri", S), ("as_of", TS), ("registered_at", TS))

BINDING = T.StructType([T.StructField("name", S, True), T.StructField("value", S, True)])

RETRAIN_CONFIGS = _schema(
    ("config_id", L), ("job_type", S), ("data_assets", T.ArrayType(BINDING)),
    ("refresh_timeout", S), ("refresh_delay", S), ("model_name_prefix", S))

JOB_RUNS = _schema(
    ("name", S), ("list_pos", L), ("display_name", S), ("experiment_name", S),
    ("status", S), ("created_at", TS), ("compute", S), ("inputs", STR_MAP),
    ("tags", STR_MAP))

WAVE_RUNS = _schema(
    ("wave_id", S), ("run_name", S), ("base_name", S), ("group_name", S),
    ("data_asset_version", S), ("started_at", TS), ("config_id", L))

STATUS_EVENTS = _schema(
    ("event_id", L), ("run_name", S), ("status", S), ("ts", TS), ("seq", L),
    ("received_at", TS), ("detail", S))

FEATURE_LOG = _schema(
    ("entity_id", L), ("source_id", L), ("model_group", S), ("op", S),
    ("commit_ts", TS), ("commit_seq", L), ("event_time", TS),
    ("f_temp", D), ("f_load", D), ("f_speed", D), ("f_vib", D), ("label", D))

TABLES: dict[str, T.StructType] = {
    "data_sources": DATA_SOURCES,
    "asset_versions": ASSET_VERSIONS,
    "retrain_configs": RETRAIN_CONFIGS,
    "job_runs": JOB_RUNS,
    "wave_runs": WAVE_RUNS,
    "status_events": STATUS_EVENTS,
    "feature_log": FEATURE_LOG,
}

# The catalog's columns, in the order the catalog is written.
CATALOG_COLUMNS = [f.name for f in ASSET_VERSIONS.fields]

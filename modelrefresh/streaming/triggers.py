"""Retraining triggered by new data versions as they appear in the catalog.

The catalog is read as a stream. Its state holds, per configuration and
version, which of the watched assets have been registered; once all are, the
configuration is triggered. Each micro-batch first records its new triggers and
then their plans, both written once under the batch's number, so a batch that is
repeated after a stop finds what it wrote and emits nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelrefresh.functions import assets as A
from modelrefresh.operators import planning as P
from modelrefresh.operators import snapshot as SN
from modelrefresh.plans.planning import rebound_to_configs, runnable_configs, templates_per_config
from modelrefresh.session import state_dir
from modelrefresh.sources.schemas import TABLES
from modelrefresh.sources.store import committed_children, write_once
from modelrefresh.sources.tables import read_table
from modelrefresh.streaming.ingest import stop_midway, stream_table

TRIGGER_SCHEMA = "config_id bigint, version string, at timestamp"
PLAN_SCHEMA = ("config_id bigint, version string, group_name string, training_timestamp string, base_name string, name string, "
               "display_name string, status string, inputs map<string,string>")


def registered_assets(catalog: DataFrame, configs: DataFrame) -> DataFrame:
    """Streaming ``config_id, version, at, complete``: whether all assets that a configuration watches have the version.

    Only versions that are a real time count; ``at`` is that time.
    """
    names = F.array_distinct(F.transform("data_assets", lambda b: A.reference_body(b["value"])))
    watched = (configs.select("config_id", names.alias("names"))
               .select("config_id", F.size("names").alias("n_names"), F.explode("names").alias("name")))
    at = F.when(A.is_version_stamp(F.col("version")), F.try_to_timestamp("version", F.lit("yyyyMMddHHmmss")))
    return (catalog.select("name", "version", at.alias("at")).where(F.col("at").isNotNull()).join(watched, "name")
            .groupBy("config_id", "version", "at", "n_names").agg(F.collect_set("name").alias("found"))
            .select("config_id", "version", "at", (F.size("found") == F.col("n_names")).alias("complete")))


def triggered_plans(runs: DataFrame, configs: DataFrame, triggers: DataFrame) -> DataFrame:
    """The new runs of every trigger ``(config_id, version, at)``, cloned from the runs created by then.

    Every run is placed once, at the first trigger time that sees it, and only the
    newest per configuration, group and such time is kept. The newest so far
    is the template at each later time, so the history isn't read per trigger.
    """
    times = triggers.select(F.lit("").alias("path"), F.col("at").alias("as_of")).distinct()
    numbered = triggers.join(SN.pin_numbers(times).select(F.col("as_of").alias("at"), "pin"), "at")
    seen = (SN.changes_between_pins(runs.withColumns({"path": F.lit(""), "commit_ts": F.col("created_at")}), times)
            .drop("path", "commit_ts").withColumnRenamed("pin", "since"))
    listed = templates_per_config(seen, configs.join(triggers, "config_id", "left_semi"), "since")
    ranked = listed.withColumn("place", F.row_number().over(P.newest_first("config_id", "group_name")))
    by_time = Window.partitionBy("config_id", "group_name").orderBy("since")
    run = F.struct("place", "name", "training_timestamp")
    spans = ranked.select("config_id", "group_name", "since", F.min(run).over(by_time).alias("run"),
                          F.lead("since").over(by_time).alias("until")).alias("s")
    shown = ((F.col("s.config_id") == F.col("t.config_id")) & (F.col("pin") >= F.col("since"))
             & (F.col("until").isNull() | (F.col("pin") < F.col("until"))))
    chosen = spans.join(numbered.alias("t"), shown).select("t.config_id", "version", "at", "group_name", "run.name", "run.training_timestamp")
    inherited = listed.select("config_id", "name", "inputs", "data_assets").dropDuplicates(["config_id", "name"])
    new = P.new_run_columns(F.col("at"), F.col("version"), F.col("config_id").cast("string"))
    return chosen.join(inherited, ["config_id", "name"]).select(
        "config_id", "version", "group_name", "training_timestamp", *[new[c].alias(c) for c in ("base_name", "name", "display_name", "status")],
        rebound_to_configs(F.col("version")).alias("inputs"))


def start_triggers(spark: SparkSession, root: str, base: str, available_now: bool = True,
                   files_per_batch: int | None = None) -> StreamingQuery:
    """Start watching the catalog under ``root``; triggers and plans are written under ``base``."""
    configs = runnable_configs(spark, root).where(F.size("data_assets") > 0)

    def plan_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def new_triggers() -> DataFrame:
            complete = batch.where("complete").select("config_id", "version", "at")
            earlier = committed_children(session, f"{base}/triggers")
            # A repeated registration updates a version that has triggered before.
            return complete.join(session.read.schema(TRIGGER_SCHEMA).parquet(*earlier), ["config_id", "version"], "left_anti") if earlier else complete

        triggers, _ = write_once(session, f"{base}/triggers/batch-{batch_id:012d}", new_triggers)
        if not triggers.isEmpty():
            write_once(session, f"{base}/plans/batch-{batch_id:012d}",
                       lambda: triggered_plans(read_table(session, root, "job_runs"), configs, triggers))

    writer = (registered_assets(stream_table(spark, root, "asset_versions", TABLES["asset_versions"], files_per_batch), configs)
              .writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(plan_batch))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def retrain_on_new_versions_stream(spark: SparkSession, root: str, stop_first: bool = False,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Detect new data versions and plan, once each, the retraining of every configuration whose watched assets all have them.

    Returns all plans so far. Run again after versions were registered, it adds
    theirs and repeats none. ``stop_first`` stops the stream midway and restarts it.
    """
    base = state_dir(spark, "version-triggers", root, stop_first, files_per_batch)
    if stop_first:
        stop_midway(start_triggers(spark, root, base, available_now=False, files_per_batch=files_per_batch))
    start_triggers(spark, root, base, files_per_batch=files_per_batch).awaitTermination()
    plans = committed_children(spark, f"{base}/plans")
    return spark.read.schema(PLAN_SCHEMA).parquet(*plans) if plans else spark.createDataFrame([], PLAN_SCHEMA)

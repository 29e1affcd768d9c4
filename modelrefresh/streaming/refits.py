"""Model fits kept up to date while changes to the training table stream in.

The table's current rows are dealt into slices by a hash of their key. A
micro-batch rewrites only the slices that its changes touch, and sums up each group's
rows in them; the sums of all slices give the fits. A fit is therefore always made
from rows that are in the table: nothing is taken off older sums, whose rounding
errors would pile up.

Every step of a micro-batch is written once under the batch's number, so a batch that is
repeated after a stop goes on from what it wrote. Slices that a later batch
replaced stay in the working folder until its owner clears it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelrefresh.operators import snapshot as SN
from modelrefresh.operators import training as T
from modelrefresh.session import state_dir
from modelrefresh.sources.schemas import FEATURE_LOG
from modelrefresh.sources.store import committed_attempts, committed_children, write_once
from modelrefresh.streaming.ingest import stop_midway, stream_table

# Slices of the training table. More slices mean less to rewrite where few rows change.
SLICES = 256
ROW_COLUMNS = ["commit_ts", "commit_seq", "op", "model_group", "f_load", "label"]
ROW_SCHEMA = ("slice int, entity_id bigint, commit_ts timestamp, commit_seq bigint, op string, model_group string, f_load double, "
              "label double, left_group string, changed boolean, batch bigint")
SUM_SCHEMA = ("slice int, model_group string, n_entities bigint, n bigint, mx double, my double, sxx double, sxy double, "
              "low double, high double, batch bigint")
MODEL_SCHEMA = "model_group string, n_rows bigint, slope double, intercept double, status string, batch bigint"


def merged_rows(held: DataFrame, changes: DataFrame) -> DataFrame:
    """The newest change of every entity; ``left_group`` is the group of the row that a change replaced.

    A change older than the held one, or a repeat of it, has no effect. Deletes
    are held too, so that they outlast older changes that arrive later.
    """
    both = (held.select("slice", "entity_id", *ROW_COLUMNS, F.lit(False).alias("changed"))
            .unionByName(changes.select("slice", "entity_id", *ROW_COLUMNS, F.lit(True).alias("changed"))))
    order = F.struct("commit_ts", "commit_seq", ~F.col("changed"))
    return (both.groupBy("slice", "entity_id")
            .agg(F.max_by(F.struct(*ROW_COLUMNS, "changed"), order).alias("row"),
                 F.max(F.when(~F.col("changed") & (F.col("op") != SN.DELETE), F.col("model_group"))).alias("left_group"))
            .select("slice", "entity_id", *[f"row.{c}" for c in ROW_COLUMNS], "left_group", "row.changed"))


def slice_sums(rows: DataFrame) -> DataFrame:
    """Per slice and group, the entities and the moments of their usable rows; every slice has a row."""
    alive = F.col("op") != SN.DELETE
    group = F.when(alive, F.col("model_group")).alias("model_group")
    ok = F.coalesce(T.usable(), F.lit(False)) & alive
    entities = rows.groupBy("slice", group).agg(F.count_if(alive).alias("n_entities"))
    moments = rows.where(ok).groupBy("slice", "model_group").agg(*T.fit_moments(F.col("label"), F.col("f_load"))).alias("m")
    same = (F.col("e.slice") == F.col("m.slice")) & F.col("e.model_group").eqNullSafe(F.col("m.model_group"))
    return entities.alias("e").join(moments, same, "left").select(
        "e.*", F.coalesce("n", F.lit(0)).alias("n"), "mx", "my", "sxx", "sxy", "low", "high")


def fits_of(sums: DataFrame) -> DataFrame:
    """``model_group, n_rows, slope, intercept, status`` of every group that has an entity."""
    named = sums.where(F.col("model_group").isNotNull())
    groups = named.where("n_entities > 0").select("model_group").distinct()
    return T.fit_plan(groups, T.merged_fits(named.where("n > 0"), ["model_group"]), [("model_group", "model_group")]).select(
        "model_group", "n_rows", "slope", "intercept", "status")


def latest_sums(spark: SparkSession, base: str, before: int | None = None) -> DataFrame:
    """The sums of all slices after the last batch, or after the last one before batch ``before``."""
    done = [p for p in committed_children(spark, f"{base}/sums") if before is None or f"/{batch_name(before)}/" not in p]
    return spark.read.schema(SUM_SCHEMA).parquet(done[-1]) if done else spark.createDataFrame([], SUM_SCHEMA)


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def refit(changes: DataFrame, batch_id: int, base: str) -> None:
    """Bring rows, sums and models under ``base`` up to date with one batch of changes."""
    spark, name = changes.sparkSession, batch_name(batch_id)

    def written(step: str, build) -> DataFrame:
        return write_once(spark, f"{base}/{step}/{name}", build)[0]

    slice_of = F.pmod(F.xxhash64("entity_id"), F.lit(SLICES)).cast("int").alias("slice")
    new = written("changes", lambda: SN.latest_changes(changes.select("entity_id", *ROW_COLUMNS)).select("*", slice_of))
    before = latest_sums(spark, base, batch_id)
    # At most one entry per slice reaches the driver here.
    touched = [r["slice"] for r in new.select("slice").distinct().collect()]
    current = before.where(F.col("slice").isin(touched)).select("slice", "batch").distinct()
    folders = [committed_attempts(spark, f"{base}/rows/{batch_name(r['batch'])}")[0] for r in current.select("batch").distinct().collect()]

    def rows() -> DataFrame:
        held = spark.createDataFrame([], ROW_SCHEMA)
        if folders:
            stored = spark.read.schema(ROW_SCHEMA).parquet(*folders).where(F.col("slice").isin(touched))
            held = stored.join(current, ["slice", "batch"], "left_semi")
        # Sorted by slice, so that later reads skip the others.
        return (merged_rows(held, new).withColumn("batch", F.lit(batch_id).cast("bigint"))
                .repartitionByRange("slice", "entity_id").sortWithinPartitions("slice"))

    table = written("rows", rows)
    sums = written("sums", lambda: before.where(~F.col("slice").isin(touched)).unionByName(
        slice_sums(table).withColumn("batch", F.lit(batch_id).cast("bigint"))))
    joined = F.when(F.col("op") != SN.DELETE, F.col("model_group"))
    groups = (table.where("changed").select(F.explode(F.array(joined, "left_group")).alias("model_group"))
              .where(F.col("model_group").isNotNull()).distinct())
    written("models", lambda: groups.join(fits_of(sums), "model_group", "left").withColumn("batch", F.lit(batch_id).cast("bigint")))


def start_refits(spark: SparkSession, root: str, base: str, available_now: bool = True,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Start following the change log under ``root``; each batch publishes the models of the groups it changed."""
    writer = (stream_table(spark, root, "feature_log", FEATURE_LOG, files_per_batch).writeStream
              .option("checkpointLocation", f"{base}/checkpoint").foreachBatch(lambda batch, batch_id: refit(batch, batch_id, base)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def published_models(spark: SparkSession, base: str) -> DataFrame:
    """Every model published so far, with its ``batch``; a group that lost all its entities has a last row without status."""
    done = committed_children(spark, f"{base}/models")
    return spark.read.schema(MODEL_SCHEMA).parquet(*done) if done else spark.createDataFrame([], MODEL_SCHEMA)


def continuous_retraining_stream(spark: SparkSession, root: str, stop_first: bool = False,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Keep every group's fit up to date with the change log, and return the fits once all of it is read.

    Run again after changes were added, it reads only those. ``stop_first`` stops the
    stream midway and restarts it.
    """
    base = state_dir(spark, "continuous-fits", root, stop_first, files_per_batch)
    if stop_first:
        stop_midway(start_refits(spark, root, base, available_now=False, files_per_batch=files_per_batch))
    start_refits(spark, root, base, files_per_batch=files_per_batch).awaitTermination()
    return fits_of(latest_sums(spark, base))

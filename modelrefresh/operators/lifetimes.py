"""How many rows of a changing table stood at any number of given times.

A snapshot per time would read the change log once for each. Instead every
change is read once and compared with the change of the same row before it. A group's count at a
time is then a running sum over the rows that entered and left it, and all times are looked up in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrefresh.operators import snapshot as SN
from modelrefresh.operators.totals import running_totals
from modelrefresh.operators.training import aligned_runs
from modelrefresh.sources.store import materialize

# Keys are counted by so many buckets of their hash, to find those too large for one task.
KEY_BUCKETS = 4096


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column) -> DataFrame:
    """``df`` with ``before``: the ``value`` (never null) of the row that precedes within the same keys, null for the first.

    Rows are shuffled once, by their keys. Only keys that may hold more than
    a task's share of all rows are spread over many tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
    sizes = df.groupBy(bucket.alias("bucket")).count().collect()
    share = sum(r["count"] for r in sizes) * max(1 / n, 8 / KEY_BUCKETS)
    large = [r["bucket"] for r in sizes if r["count"] > share]
    in_order = Window.partitionBy(*keys).orderBy(*order)
    if not large:
        return df.withColumn("before", F.lag(value).over(in_order))
    return (df.where(~bucket.isin(large)).withColumn("before", F.lag(value).over(in_order))
            .unionByName(_with_previous_in_ranges(df.where(bucket.isin(large)), keys, order, value, n)))


def _with_previous_in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, n: int) -> DataFrame:
    """The same for keys of any size: rows are range-partitioned by keys and order.

    The first row of a task looks up the last of the nearest earlier task that holds its key.
    """
    placed = materialize(df.withColumn("own", value).repartitionByRange(n, *keys, *order)
                         .withColumn("part", F.spark_partition_id()), "rows-in-order")
    in_part = Window.partitionBy(*keys, "part").orderBy(*order)
    across = Window.partitionBy(*keys).orderBy("part")
    lasts = (placed.groupBy(*keys, "part").agg(F.max_by("own", F.struct(*order)).alias("last"))
             .select(*keys, "part", F.lag("last").over(across).alias("earlier")).where(F.col("earlier").isNotNull()))
    return (placed.withColumn("before", F.lag("own").over(in_part)).join(lasts, [*keys, "part"], "left")
            .select(*df.columns, F.coalesce("before", "earlier").alias("before")))


def group_moves(changes: DataFrame, groups: DataFrame, pins: DataFrame) -> DataFrame:
    """``place, start, width, at, d``: what every change adds to the counts of the groups it touches.

    ``groups`` numbers each ``path, model_group`` by its ``place``. With a width of 0, ``d`` is 1 where a row enters a
    group and -1 where it leaves; a row updated within its group moves nothing. Other widths stand for
    runs of pins: -1 for every row that stood at those pins and was replaced or deleted at ``at``.
    """
    known = (changes.select("path", "entity_id", "commit_ts", "commit_seq", "op", "model_group")
             .join(groups.select("path").distinct(), "path", "left_semi").join(groups, ["path", "model_group"], "left")
             .select("path", "entity_id", "commit_ts", "commit_seq", F.when(F.col("op") != SN.DELETE, F.col("place")).alias("place")))
    newest = SN.pin_numbers(pins).groupBy("path").agg(F.max("pin").alias("newest"))
    states = (with_previous(SN.with_first_pin(known, pins), ["path", "entity_id"], SN.CHANGE_ORDER, F.struct("place", "pin"))
              .join(newest, "path", "left")
              .select("place", F.col("commit_ts").alias("at"), F.col("before.place").alias("left"), F.col("before.pin").alias("first_pin"),
                      F.coalesce(F.col("pin") - 1, "newest").alias("last_pin")))
    ended = F.when(F.col("left").isNotNull() & (F.col("last_pin") >= F.col("first_pin")), aligned_runs("first_pin", "last_pin"))
    return (states.withColumn("ended", ended).select("at", F.inline(F.expr("""concat(
                if(place <=> left, array(), array(struct(place, 0 AS start, 0 AS width, 1L AS d), struct(left AS place, 0 AS start, 0 AS width, -1L AS d))),
                transform(coalesce(ended, array()), r -> struct(left AS place, r.start AS start, r.width AS width, -1L AS d)))""")))
            .where(F.col("place").isNotNull()).select("place", "start", "width", "at", "d"))


def standing_rows(changes: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with ``n``: how many rows of a group stood at the time ``at``.

    ``asked`` has distinct ``path, group_name, at, also_at``. Where ``also_at`` is given, only
    rows count that stood at both times without a change between: those of the earlier time, the pin, without
    those that ended by the later one. An ended row is filed under the few aligned runs of pins that make up its lifetime,
    and a question adds up the runs that hold its pin, so neither meets every pin.
    """
    # Ids are written before use, so that they stay the same whenever a task is repeated. Groups and pins are few
    # however many questions there are; once they are written, their size is known and the log is not shuffled to meet them.
    asked = materialize(asked.withColumn("question", F.monotonically_increasing_id()), "asked-times")
    groups = materialize(asked.select("path", F.col("group_name").alias("model_group")).distinct()
                         .withColumn("place", F.monotonically_increasing_id()), "asked-groups")
    pins = materialize(asked.where("also_at IS NOT NULL").select("path", F.least("at", "also_at").alias("as_of")).distinct(), "asked-pins")

    numbered = SN.pin_numbers(pins).withColumn("newest", F.max("pin").over(Window.partitionBy("path")))
    looked_up = F.expr("""concat(array(struct(0 AS start, 0 AS width, as_of AS at)), if(also_at IS NULL, array(),
        transform(sequence(0, length(bin(newest)) - 1), h -> struct(
            shiftleft(shiftright(pin - 1, h), h) + 1 AS start, shiftleft(1, h) AS width, greatest(at, also_at) AS at))))""")
    questions = (asked.withColumn("as_of", F.least("at", "also_at")).join(numbered, ["path", "as_of"], "left")
                 .join(groups.withColumnRenamed("model_group", "group_name"), ["path", "group_name"])
                 .select("question", "place", F.inline(looked_up)))

    place = ["place", "start", "width"]
    points = (group_moves(changes, groups, pins).withColumn("question", F.lit(None).cast("bigint"))
              .unionByName(questions.withColumn("d", F.lit(0).cast("bigint"))))
    counted = (running_totals(points, place, "at", ["d"]).where(F.col("question").isNotNull())
               .groupBy("question").agg(F.sum("d_to").alias("n")))
    return asked.join(counted, "question").drop("question")

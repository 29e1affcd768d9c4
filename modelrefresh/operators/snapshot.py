"""Point-in-time reads of a change log and of an append-only log.

A change log holds one row per change of a keyed row: its key, a commit
time and sequence, an operation (``insert``, ``update`` or ``delete``) and
the row's values. The table as it stood at ``as_of`` keeps, per key, the
change with the greatest ``(commit_ts, commit_seq)`` among those committed
by then, and drops the key if that change is a delete. Reproducibility rests
on commit times being assigned at write and never back-dated; a business
time would not give that guarantee.

The last change per key is a partial arg-max: each map task keeps one row
per key before the shuffle, so a key holding a large share of all changes
costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrefresh.functions.assets import utc
from modelrefresh.sources.store import materialize

DELETE = "delete"
CHANGE_ORDER = ("commit_ts", "commit_seq")
VALUE_COLUMNS = ["model_group", "f_temp", "f_load", "f_speed", "f_vib", "label"]


def _order(order_cols: Sequence[str] = CHANGE_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def latest_changes(log: DataFrame, keys: Sequence[str] = ("entity_id",),
                   as_of: datetime | Column | None = None,
                   order_cols: Sequence[str] = CHANGE_ORDER) -> DataFrame:
    """Per key, the last change committed at or before ``as_of`` (all changes if None).

    ``order_cols`` orders a key's changes, commit time first. Deletes are
    kept here so callers can tell removed keys apart.
    """
    if as_of is not None:
        bound = F.lit(utc(as_of)) if isinstance(as_of, datetime) else as_of
        log = log.where(F.col(order_cols[0]) <= bound)
    others = [c for c in log.columns if c not in keys]
    last = F.max_by(F.struct(*[F.col(c) for c in others]), _order(order_cols))
    return log.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")


def snapshot(log: DataFrame, as_of: datetime | Column, keys: Sequence[str] = ("entity_id",),
             op_col: str = "op") -> DataFrame:
    """The table as it stood at ``as_of``: one row per live key with its last change."""
    return latest_changes(log, keys, as_of).where(F.col(op_col) != F.lit(DELETE))


def append_only_as_of(log: DataFrame, as_of: datetime, arrival_col: str) -> DataFrame:
    """An append-only log as it stood at ``as_of``, taking arrival as commit time.

    Rows are kept as stored, repeats included; rows that arrive later never
    change the result.
    """
    return log.where(F.col(arrival_col) <= F.lit(utc(as_of)))


def same_values(old: Column, new: Column, compare: Sequence[str]) -> Column:
    """Whether two row structs agree in every compared field; null equals null, NaN equals NaN."""
    same = F.lit(True)
    for c in compare:
        same = same & old[c].eqNullSafe(new[c])
    return same


def changes_between(log: DataFrame, old_as_of: datetime, new_as_of: datetime,
                    compare: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Keys added, removed or changed between the snapshots at two times.

    Both snapshots come from one aggregation with two arg-maxes, the first
    ignoring changes after ``old_as_of``, so the log is shuffled once and no
    join is needed. Null equals null and NaN equals NaN.
    """
    old_t, new_t = F.lit(utc(old_as_of)), F.lit(utc(new_as_of))
    vals = F.struct(F.col("op"), *[F.col(c) for c in compare])
    agg = (log.where(F.col("commit_ts") <= new_t)
           .groupBy("entity_id")
           .agg(F.max_by(vals, F.when(F.col("commit_ts") <= old_t, _order())).alias("o"),
                F.max_by(vals, _order()).alias("n")))
    in_old = F.col("o").isNotNull() & (F.col("o.op") != DELETE)
    in_new = F.col("n").isNotNull() & (F.col("n.op") != DELETE)
    same = same_values(F.col("o"), F.col("n"), compare)
    change = (F.when(in_new & ~in_old, F.lit("added"))
              .when(in_old & ~in_new, F.lit("removed"))
              .when(in_old & in_new & ~same, F.lit("changed")))
    return agg.select("entity_id", change.alias("change")).where(F.col("change").isNotNull())


def _bucket_lookup(pins: DataFrame) -> DataFrame:
    """Day-binned lookup from a change time to the first pin at or after it.

    ``pins`` has ``(path, as_of)``. Bucket ``b`` of a path covers
    ``(pin_{b-1}, pin_b]``; the lookup lists, for every day a bucket spans,
    the bucket and its bounds. Its size depends on the catalog's pins and
    days, never on the change log.
    """
    w = Window.partitionBy("path").orderBy("as_of")
    buckets = (pins.select("path", "as_of").distinct()
               .withColumn("b", F.row_number().over(w))
               .withColumn("lo", F.lag("as_of").over(w))
               .withColumn("first_day", F.min(F.to_date("as_of")).over(Window.partitionBy("path"))))
    return buckets.select(
        "path", "b", "lo", F.col("as_of").alias("hi"), "first_day",
        F.explode(F.sequence(F.coalesce(F.to_date("lo"), F.to_date("as_of")),
                             F.to_date("as_of"))).alias("day"))


def _placed(changes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every change with the bucket ``b`` of the first pin of its path that sees it, null if none does."""
    first_day = lookup.select("path", "first_day").distinct()
    keyed = (changes.join(first_day, "path", "left")
             .withColumn("day", F.greatest(F.to_date("commit_ts"), F.col("first_day"))).drop("first_day").alias("c"))
    buckets = lookup.select("path", "day", "b", "lo", "hi").alias("l")
    sees = ((F.col("c.path") == F.col("l.path")) & (F.col("c.day") == F.col("l.day"))
            & (F.col("lo").isNull() | (F.col("commit_ts") > F.col("lo"))) & (F.col("commit_ts") <= F.col("hi")))
    return keyed.join(buckets, sees, "left").select("c.*", "b").drop("day")


def pin_numbers(pins: DataFrame) -> DataFrame:
    """``path, as_of, pin``: each path's distinct pins, numbered from the oldest."""
    w = Window.partitionBy("path").orderBy("as_of")
    return pins.select("path", "as_of").distinct().withColumn("pin", F.row_number().over(w))


def row_versions(changes: DataFrame, pins: DataFrame) -> DataFrame:
    """The states of every row that some pin of its path shows, each once.

    ``first_pin`` and ``last_pin`` number the pins (see :func:`pin_numbers`)
    between which the row stands as given. Every change is read and placed
    once, and only the last one per key and pin interval is kept, however
    many pins a path has.
    """
    values = F.struct(*[F.col(c) for c in changes.columns if c not in ("path", "entity_id")])
    last = (_placed(changes, _bucket_lookup(pins)).where(F.col("b").isNotNull())
            .groupBy("path", "entity_id", "b").agg(F.max_by(values, _order()).alias("s")))
    newest = pin_numbers(pins).groupBy("path").agg(F.max("pin").alias("newest"))
    following = F.lead("b").over(Window.partitionBy("path", "entity_id").orderBy("b"))
    return (last.withColumn("next", following).where(F.col("s.op") != DELETE).join(newest, "path")
            .select("path", "entity_id", F.col("b").alias("first_pin"),
                    F.coalesce(F.col("next") - 1, F.col("newest")).alias("last_pin"), "s.*"))


def with_first_pin(changes: DataFrame, pins: DataFrame) -> DataFrame:
    """Every change with the number ``pin`` of the first pin of its path that sees it, null if none does."""
    return _placed(changes, _bucket_lookup(pins)).withColumnRenamed("b", "pin")


def changes_between_pins(changes: DataFrame, pins: DataFrame) -> DataFrame:
    """The changes that some pin of their path sees, as :func:`with_first_pin`."""
    return with_first_pin(changes, pins).where(F.col("pin").isNotNull())


def needed_changes(changes: DataFrame, pins: DataFrame) -> DataFrame:
    """The changes that reads at the pins of their path, or at any later time, depend on.

    That is each key's last change per pin interval, every change after the
    newest pin, and every change of a path without pins. Repeated rows count
    once. One aggregation, partial before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in changes.columns if c != "path"])
    own = F.when(F.col("b").isNull(), F.col("commit_seq"))
    return (_placed(changes, _bucket_lookup(pins)).groupBy("path", "entity_id", "b", own.alias("own"))
            .agg(F.max_by(row, _order()).alias("r")).select("r.*"))


def live_counts_per_pin(changes: DataFrame, pins: DataFrame) -> DataFrame:
    """Per ``(path, as_of)`` pin: live keys, keys with a label, and distinct groups.

    ``changes`` has ``path, entity_id, commit_ts, commit_seq, op, model_group,
    label``. Instead of one snapshot per pin, every change is assigned to the
    first pin that sees it (a range join binned by day against a small
    lookup), the last change per key and bucket is kept, and each key's
    state changes between consecutive buckets are summed per bucket; running
    sums over buckets give every pin's counts. Work is linear in the change
    log whatever the number of pins, and no task holds more than one key's
    buckets.
    """
    lookup = _bucket_lookup(pins)
    placed = _placed(changes, lookup).where(F.col("b").isNotNull())
    state = F.struct((F.col("op") != DELETE).alias("alive"),
                     F.col("label").isNotNull().alias("labelled"), F.col("model_group").alias("g"))
    per_bucket = (placed.groupBy("path", "entity_id", "b")
                  .agg(F.max_by(state, _order()).alias("s")))
    w = Window.partitionBy("path", "entity_id").orderBy("b")
    alive = F.col("s.alive").cast("int")
    labelled = (F.col("s.alive") & F.col("s.labelled")).cast("int")
    steps = per_bucket.select(
        "path", "entity_id", "b", F.col("s.g").alias("g"), F.col("s.alive").alias("alive"),
        (alive - F.coalesce(F.lag(alive).over(w), F.lit(0))).alias("d_rows"),
        (labelled - F.coalesce(F.lag(labelled).over(w), F.lit(0))).alias("d_labelled"),
        F.lag("s.g").over(w).alias("prev_g"),
        F.coalesce(F.lag("s.alive").over(w), F.lit(False)).alias("prev_alive"))
    # Both kinds of change leave this pass together, so the log is read once: key
    # changes (live and labelled keys), and +1 / -1 where a live key enters or leaves
    # a group. The per-bucket sums are small; writing them once keeps the two uses
    # below from recomputing the pass.
    zero = F.lit(0).cast("bigint")
    entering = F.when(F.col("alive") & F.col("g").isNotNull(), 1).otherwise(0).cast("bigint")
    leaving = F.when(F.col("prev_alive") & F.col("prev_g").isNotNull(), -1).otherwise(0).cast("bigint")
    def change(key, g, d_rows, d_labelled, d):
        return F.struct(F.lit(key).alias("key"), g.cast("string").alias("g"),
                        d_rows.cast("bigint").alias("d_rows"),
                        d_labelled.cast("bigint").alias("d_labelled"), d.alias("d"))

    changes_out = steps.select("path", "b", F.explode(F.array(
        change(True, F.lit(None), F.col("d_rows"), F.col("d_labelled"), zero),
        change(False, F.col("g"), zero, zero, entering),
        change(False, F.col("prev_g"), zero, zero, leaving))).alias("x")
    ).select("path", "b", "x.*").where(F.col("key") | (F.col("d") != 0))
    sums = materialize(changes_out.groupBy("path", "key", "g", "b")
                       .agg(F.sum("d_rows").alias("d_rows"), F.sum("d_labelled").alias("d_labelled"),
                            F.sum("d").alias("d")), "pin-deltas")
    key_deltas = sums.where("key").select("path", "b", "d_rows", "d_labelled")
    wg = Window.partitionBy("path", "g").orderBy("b")
    members = (sums.where(~F.col("key")).select("path", "g", "b", "d")
               .withColumn("n", F.sum("d").over(wg.rowsBetween(Window.unboundedPreceding, 0))))
    present = (F.col("n") > 0).cast("int")
    group_deltas = (members.withColumn("d_groups", present - F.coalesce(F.lag(present).over(wg),
                                                                        F.lit(0)))
                    .groupBy("path", "b").agg(F.sum("d_groups").alias("d_groups")))
    grid = lookup.select("path", "b", F.col("hi").alias("as_of")).distinct()
    wb = Window.partitionBy("path").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(key_deltas, ["path", "b"], "left")
            .join(group_deltas, ["path", "b"], "left")
            .na.fill(0, ["d_rows", "d_labelled", "d_groups"])
            .select("path", "as_of",
                    F.sum("d_rows").over(wb).cast("bigint").alias("n_rows"),
                    F.sum("d_groups").over(wb).cast("bigint").alias("n_groups"),
                    F.sum("d_labelled").over(wb).cast("bigint").alias("n_labelled")))

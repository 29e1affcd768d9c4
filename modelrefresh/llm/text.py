"""Column expressions on text and distributed running sums, shared by the corpus jobs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrefresh.sources.store import materialize

SPACE_CHARS = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII text takes the built-in's fast path."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def words(text: Column) -> Column:
    """The white-space separated words of a text, in order; none for an empty or null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sums(df: DataFrame, order: list[Column], values: list[str]) -> DataFrame:
    """Add ``<value>_before``: the sum of each value over all rows that sort earlier.

    Rows are range-partitioned by ``order``, so no key, however frequent,
    meets in one task unless its rows tie on every ordering column. Each
    partition is summed on its own and shifted by the total of those before
    it; only one row per partition is handled centrally.
    """
    part, given = "_part", df.columns
    placed = materialize(df.repartitionByRange(shuffle_partitions(df), *order)
                         .withColumn(part, F.spark_partition_id()), "running-sums")
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy(part).agg(*[F.sum(v).alias(v) for v in values])
              .select(part, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}_shift") for v in values]))
    within = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(shifts, part).select(*given, *[
        (F.coalesce(F.sum(v).over(within), F.lit(0)) + F.col(f"_{v}_shift")).alias(f"{v}_before")
        for v in values])

"""Running totals over sorted groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelrefresh.sources.store import materialize


def running_totals(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """``df`` with ``<value>_to``: each value's sum over its group's rows up to this one, and those level with it.

    Rows are range-partitioned by ``keys`` and ``order``, so a group may spread over many tasks: each sums its own part, and the
    totals of the parts before it, one row per group and task, are added.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(df.repartitionByRange(n, *keys, order).withColumn("part", F.spark_partition_id()), "running-totals")
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy(*keys, "part").agg(*[F.sum(v).alias(v) for v in values])
              .select(*keys, "part", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values]))
    within = Window.partitionBy(*keys, "part").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.join(before, [*keys, "part"])
            .select(*df.columns, *[(F.sum(v).over(within) + F.col(f"{v}_before")).alias(f"{v}_to") for v in values]))

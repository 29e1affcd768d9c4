"""Connected components of large graphs by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrefresh.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to: ``node, component``.

    ``links`` has the columns ``a`` and ``b``. Each round points every node's
    larger neighbours at its smallest neighbour, then every node and its
    smaller neighbours at the smallest of them; the number of links never
    grows, and after a few rounds each component is a star around its smallest
    node. No step gathers a node's neighbours in one place; every round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .filter("high != low").distinct(), "component-links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("top"))
        larger = (edges.withColumnRenamed("high", "other").withColumnRenamed("low", "high").join(smallest, "high")
                  .select(F.col("other").alias("high"), F.col("top").alias("low")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("top"))
        smaller = larger.join(lowest, "high").select(
            F.explode(F.array(F.struct("high", F.col("top").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("top").alias("low")))).alias("e"))
        edges = materialize(smaller.select("e.*").filter("high != low").distinct(), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = now

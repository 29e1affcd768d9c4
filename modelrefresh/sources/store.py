"""Write-once tables in the shared working folder.

A job that must survive a stop writes each result once, as a Parquet folder
under a folder named for its inputs and parameters. A folder only counts
once Spark has committed it (its ``_SUCCESS`` marker exists), so a write cut
short by a lost driver is ignored and redone by the next run. Reading a
written table also cuts the lineage of everything that produced it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def committed_attempts(spark: SparkSession, base: str) -> list[str]:
    """Committed attempt folders under ``base``, oldest name first."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            p = status.getPath().toString()
            if exists(spark, f"{p}/{SUCCESS}"):
                out.append(p)
    return sorted(out)


def write_once(spark: SparkSession, base: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
    """Return the committed table under ``base``, writing ``build()`` if none is.

    The second element tells whether this call wrote it. Every attempt goes
    to its own folder, so an interrupted attempt never shadows a later one
    and nothing is overwritten. With one writer the first committed attempt
    is the table; for deterministic ``build`` all committed attempts are equal.
    """
    done = committed_attempts(spark, base)
    wrote = False
    if not done:
        target = f"{base}/attempt-{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(target)
        done = committed_attempts(spark, base)
        wrote = True
    return spark.read.parquet(done[0]), wrote


def committed_children(spark: SparkSession, base: str) -> list[str]:
    """The committed table of every sub-folder of ``base`` written by :func:`write_once`."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            done = committed_attempts(spark, status.getPath().toString())
            if done:
                out.append(done[0])
    return sorted(out)


def committed_in_children(spark: SparkSession, base: str, name: str) -> list[str]:
    """The committed tables ``<child>/<name>`` of every sub-folder of ``base``."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    return sorted(done[0] for status in fs.listStatus(hpath) if status.isDirectory()
                  and (done := committed_attempts(spark, f"{status.getPath().toString()}/{name}")))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several later steps: it is
    computed exactly once (a reliable ``checkpoint()`` would compute it a
    second time to write it) and its lineage is cut, so a lost executor
    re-reads the written files instead of recomputing the whole plan.
    """
    from modelrefresh.session import scratch_dir
    spark = df.sparkSession
    path = f"{scratch_dir(spark, purpose)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


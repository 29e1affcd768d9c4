"""Readers for the workload's tables, always with a declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from modelrefresh.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have the columns and types it is declared with."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    # Nullability is not compared: Parquet writers differ in it.
    def strip(dt: T.DataType) -> str:
        return dt.simpleString()
    return [(f.name, strip(f.dataType)) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise unless ``found`` has exactly the declared columns and types."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored schema {found.simpleString()} differs from the declared "
            f"{declared.simpleString()}")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    Parquet footers are checked against the declaration first, so a file with
    other columns or types is rejected whole instead of being read with
    nulls or casts. JSON lines are parsed in FAILFAST mode.
    """
    declared = schema or TABLES[name]
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, declared, path)
        return spark.read.schema(declared).parquet(path)
    if fmt == "json":
        return spark.read.schema(declared).option("mode", "FAILFAST").json(path)
    return spark.read.schema(declared).format(fmt).load(path)


def check_part_files(spark: SparkSession, root: str, name: str) -> None:
    """Raise unless every Parquet part file of table ``name`` has the declared columns and types.

    Spark infers a folder's schema from one file and reads columns that others
    lack as nulls. Only footers are read, several files at a time.
    """
    files = spark.read.parquet(table_path(root, name)).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            check_schema(found, TABLES[name], file)


def input_identity(spark: SparkSession, root: str, *names: str, fmt: str = "parquet") -> tuple:
    """What tells one state of stored tables from another: their sizes, file counts and change times.

    Written results are kept under it, so that a replaced table is processed
    anew while a restart on unchanged tables finds the earlier output.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name, fmt))
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        found.append((name, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(found)

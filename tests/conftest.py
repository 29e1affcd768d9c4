"""Shared fixtures: one local Spark session and the test tables' folder."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

# The package is imported from the repository root by every test module.
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_dir(sf: str = "0.01") -> str:
    """The folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf{sf}"


def odd_dir() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .appName("modelrefresh-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="modelrefresh-test-"))
    # Each test session writes its jobs' output in a namespace of its own.
    session.conf.set("modelrefresh.namespace", f"test-{uuid.uuid4().hex[:12]}")
    yield session
    session.stop()

"""Scalar rules: the run naming rule, path slugs, asset names, versions and references."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from modelrefresh.functions import assets as A
from modelrefresh.functions.naming import group_part, matches_name_rule, run_name_pattern, stamp_part
from modelrefresh.functions.parsing import python_whole_seconds, whole_seconds

NAMES = [
    ("model_20231115120000_abc", True),
    ("other_20231115120000_abc", True),
    ("a,b_20231115120000_x", True),          # the comma is literal
    ("model_20231115120000_", True),         # empty suffix
    ("model_20231115120000_a_b", True),      # the suffix may contain "_"
    ("model_99999999999999_x", True),        # the stamp is not checked as a date
    ("m_20231115120000_x", False),           # one-character group
    ("modelA_20231115120000_x", False),      # upper case
    ("my_model_20231115120000_x", False),    # separator inside the group
    ("my-model_20231115120000_x", False),
    ("model_20231115120000", False),         # no second "_"
    ("model_2023111512000_x", False),        # 13 digits
    (" model_20231115120000_x", False),      # leading space
    ("modèle_20231115120000_x", False),      # accent
    (None, False),
]


def test_default_name_rule(spark):
    df = spark.createDataFrame(NAMES, "display_name string, expected boolean")
    got = df.select("expected", matches_name_rule(F.col("display_name"), run_name_pattern())
                    .alias("got")).collect()
    assert [r.got for r in got] == [r.expected for r in got]


def test_prefix_list_selects_exact_groups(spark):
    pattern = run_name_pattern("modelA,modelB")
    rows = [("modelA_20231115120000_x", True), ("modelB_20231115120000_x", True),
            ("modelA2_20231115120000_x", False), ("model_20231115120000_x", False)]
    df = spark.createDataFrame(rows, "display_name string, expected boolean")
    got = df.select("expected", matches_name_rule(F.col("display_name"), pattern).alias("got"))
    assert all(r.got == r.expected for r in got.collect())


def test_prefix_with_underscore_is_rejected():
    with pytest.raises(ValueError):
        run_name_pattern("my_model")


def test_name_parts(spark):
    df = spark.createDataFrame([("model_20231115130000_def",), ("nounderscore",)], "n string")
    rows = df.select(group_part(F.col("n")).alias("g"), stamp_part(F.col("n")).alias("s")).collect()
    assert (rows[0].g, rows[0].s) == ("model", "20231115130000")
    assert (rows[1].g, rows[1].s) == ("nounderscore", "")


def test_slug_and_asset_names(spark):
    rows = [("test-container", "data/training/path"), ("container", "/leading/middle/trailing/"),
            ("c", "/"), ("c", "a//b"), ("c", "-x-"), (None, "p"), ("c", None)]
    df = spark.createDataFrame(rows, "c string, p string")
    got = df.select(A.table_asset_name(F.col("c"), F.col("p")).alias("t"),
                    A.folder_asset_name(F.col("c"), F.col("p")).alias("u")).collect()
    assert got[0].t == "test-container-data-training-path-mltable"
    assert got[0].u == "test-container-data-training-path-uri"
    assert got[1].t == "container-leading-middle-trailing-mltable"
    assert got[2].t == "c--mltable"                       # a path of only "/" gives an empty slug
    assert got[3].t == "c-a--b-mltable"                   # inner repeats stay
    assert got[4].t == "c-x-mltable"                      # original dashes at the ends go too
    assert got[5].t is None and got[6].t is None          # a null part gives a null name


def test_version_and_pin():
    at = datetime(2023, 11, 15, 12, 0, 0, 987654, tzinfo=timezone.utc)
    assert A.version_of(at) == "20231115120000"
    assert A.pin_of(at) == datetime(2023, 11, 15, 12, 0, 0, tzinfo=timezone.utc)
    assert A.version_of(datetime(2023, 11, 15, 12, 0, 0)) == "20231115120000"


def test_references(spark):
    rows = [("azureml:train:v1",), ("azureml:a:b:3",), ("azureml://datastores/x",), ("azureml:noversion",),
            ("other:1",), (None,)]
    df = spark.createDataFrame(rows, "p string")
    got = df.select(A.is_asset_reference(F.col("p")).alias("ok"),
                    A.reference_name(F.col("p")).alias("n"),
                    A.reference_version(F.col("p")).alias("v")).collect()
    assert [bool(r.ok) for r in got] == [True, True, False, False, False, False]
    assert (got[0].n, got[0].v) == ("train", "v1")
    assert (got[1].n, got[1].v) == ("a:b", "3")            # split at the last colon
    assert A.split_reference("a:b:3") == ("a:b", "3")
    with pytest.raises(ValueError):
        A.split_reference("noversion")


def test_whole_seconds(spark):
    texts = ["2700", " 3600", "+5", "-1", "10s", "", None, "99999999999999999999", "1.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(whole_seconds(F.col("t")).alias("s")).collect()]
    assert got == [2700, 3600, 5, -1, None, None, None, None, None]
    assert [python_whole_seconds(t) for t in texts[:7]] == got[:7]

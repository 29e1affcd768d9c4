"""Write-once tables and job folders."""

from __future__ import annotations

from modelrefresh.session import job_dir
from modelrefresh.sources.store import committed_attempts, write_once


def test_interrupted_attempt_is_ignored_and_committed_one_reused(spark, tmp_path):
    base = str(tmp_path / "table")
    # Made up for the test: an attempt cut short, with a corrupt file and no commit marker.
    (tmp_path / "table" / "attempt-0000").mkdir(parents=True)
    (tmp_path / "table" / "attempt-0000" / "part-0.parquet").write_bytes(b"not parquet")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")

    first, wrote = write_once(spark, base, build)
    assert wrote and sorted(r.id for r in first.collect()) == [1, 2]
    second, wrote_again = write_once(spark, base, build)
    assert not wrote_again and len(calls) == 1
    assert sorted(r.id for r in second.collect()) == [1, 2]
    assert len(committed_attempts(spark, base)) == 1


def test_job_folders_are_stable_and_separated(spark):
    a = job_dir(spark, "plan", "/data", ("x", "y"), "v1")
    assert a == job_dir(spark, "plan", "/data", ("x", "y"), "v1")
    assert a != job_dir(spark, "plan", "/data", ("x", "y"), "v2")
    before = spark.conf.get("modelrefresh.namespace")
    spark.conf.set("modelrefresh.namespace", "other")
    try:
        assert job_dir(spark, "plan", "/data", ("x", "y"), "v1") != a
    finally:
        spark.conf.set("modelrefresh.namespace", before)

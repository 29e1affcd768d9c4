"""The command-line entry point runs jobs and reports failures with their messages."""

from __future__ import annotations

from conftest import data_dir
from modelrefresh.__main__ import main


def test_waves_and_register_write_their_rows(spark, tmp_path, capsys):
    assert main(["waves", "--root", data_dir(), "--out", str(tmp_path / "waves")]) == 0
    assert spark.read.parquet(str(tmp_path / "waves")).count() == \
        spark.read.parquet(f"{data_dir()}/wave_runs.parquet").select("wave_id").distinct().count()
    assert main(["register", "--root", data_dir(), "--at", "2026-07-06T08:00:00",
                 "--out", str(tmp_path / "catalog")]) == 0
    assert "20260706080000" in capsys.readouterr().out


def test_failure_exits_with_the_message(tmp_path, capsys):
    code = main(["plan", "--root", data_dir(), "--version", "1", "--prefix", "nosuchgroup",
                 "--out", str(tmp_path / "plan")])
    assert code == 1
    assert "No jobs in scope to retrain." in capsys.readouterr().err

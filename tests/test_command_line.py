"""Tests for the command-line interface."""

import pytest

from priceproof import __main__ as command_line
from tests.support import assert_same_rows


def test_runs_job_and_writes_result(spark, small, tmp_path, monkeypatch, capsys):
    captured_conf = {}
    monkeypatch.setattr(
        command_line, "build_session", lambda conf: captured_conf.update(conf) or spark
    )
    path_args = ["--data", small.path, "--output", str(tmp_path), "--scratch", "shared"]
    command_line.main(["status_report", *path_args, "--run-date", "2025-03-28"])
    assert captured_conf == {"spark.checkpoint.dir": "shared"}
    expected = small.rows("status_report")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "results" / "status_report")), expected
    )
    assert f"{len(expected)} rows" in capsys.readouterr().out


def test_rejects_option_not_supported_by_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(
            [
                "parse_dates",
                "--data",
                "in",
                "--output",
                "out",
                "--watchlist",
                "alerts.csv",
            ]
        )
    assert "parse_dates takes no watchlist" in capsys.readouterr().err

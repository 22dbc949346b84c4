"""The command-line entry."""

from __future__ import annotations

from pageflow.cli import available_jobs, main
from tests.conftest import data_dir


def test_every_job_is_listed(capsys):
    jobs = available_jobs()
    assert {"top_pages", "normalize_pageviews", "stream_top_pages", "order_summary"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "top_pages" in capsys.readouterr().out


def test_runs_a_job_and_writes_its_result(spark, warehouse, capsys):
    out = f"{warehouse}/out"
    assert main(["top_pages", data_dir("sf0.001"), "--output", out, "--show", "5"]) == 0
    assert spark.read.parquet(out).count() == 5
    assert "unique_users" in capsys.readouterr().out

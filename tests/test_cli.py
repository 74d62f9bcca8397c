"""Tests for the command-line interface."""

from datetime import date

import pytest

from hourbook import cli, jobs
from tests.support import collect_sorted, stored


def test_passes_options_to_job_and_saves_result(spark, medium, tmp_path):
    options = ["--as-of", "2022-12-31", "--growth-percents", "-10", "-15"]
    assert (
        cli.main(
            ["layoff_selection", medium, *options, "--save-to", f"{tmp_path}/x.parquet"]
        )
        == 0
    )
    expected_df = jobs.layoff_selection(spark, medium, date(2022, 12, 31), [-10, -15])
    assert (
        collect_sorted(stored(spark, tmp_path, "x"))
        == collect_sorted(expected_df)
        != []
    )


def test_failed_stage_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert cli.main(["full_refresh", f"{tmp_path}/nowhere"]) == 1
    assert "not_run" in capsys.readouterr().out


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())

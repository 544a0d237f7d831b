"""Tests for the CLI and the job catalogue."""

from pathlib import Path

import pytest

from tallyhouse.__main__ import day_range, main
from tallyhouse.functions.days import DayRange
from tallyhouse.plans.catalogue import discover_jobs
from tests.builders import jan, order


def test_parses_day_ranges():
    assert day_range("2025-01-05") == DayRange(jan(5), jan(5))
    assert day_range("2025-01-05..") == DayRange(first=jan(5))
    assert day_range("..2025-01-05") == DayRange(last=jan(5))


def test_runs_job_for_requested_day(sources, warehouse, capsys):
    sources.add("ride_order_log", order(1, day=9), order(2, day=10))
    dir_args = ["--source-dir", sources.dir, "--warehouse-dir", warehouse.root]
    main(["ride_revenue_daily", *dir_args, "--days", "2025-01-10"])
    assert "2025-01-10" in capsys.readouterr().out
    assert warehouse.table("report/ride_revenue").partitions() == [{"dt": "2025-01-10"}]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in discover_jobs() if name not in help_text] == []


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in job_docs] == []

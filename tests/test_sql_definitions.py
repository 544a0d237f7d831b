"""Test that each job's output matches its SQL definition."""

import inspect
from datetime import date

import pytest

from tallyhouse.functions.days import DayRange
from tallyhouse.plans.catalogue import discover_jobs
from tallyhouse.plans.definitions import load_sql_definition
from tests.comparison import assert_matches_sql, connect_duckdb

JOBS = {name: job for name, job in discover_jobs().items() if load_sql_definition(job)}
NEW_YEAR = DayRange(date(2024, 12, 31), date(2025, 1, 8))
# These jobs return their entire stored table regardless of the date range they load.
FULL_HISTORY_JOBS = {"account_balance_report", "ride_nightly_restatement"}


@pytest.mark.parametrize("name", JOBS)
def test_full_run_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    job = JOBS[name]
    assert (
        assert_matches_sql(
            job(spark, awkward_dir), load_sql_definition(job), awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_date_range_run_matches_sql_on_sample_data(spark, sample_dir, name):
    """A daily job run for a date range must match a full run filtered to that range."""
    job = JOBS[name]
    sql = load_sql_definition(JOBS[name])
    job_kwargs = {}
    with connect_duckdb(sample_dir) as connection:
        is_daily = "dt" in connection.sql(sql).columns and name not in FULL_HISTORY_JOBS
    if is_daily and "days" in inspect.signature(job).parameters:
        job_kwargs = {"days": NEW_YEAR}
        sql = f"SELECT * FROM ({sql}) WHERE dt BETWEEN '{NEW_YEAR.first}' AND '{NEW_YEAR.last}'"
    assert_matches_sql(job(spark, sample_dir, **job_kwargs), sql, sample_dir)

"""Tests that every job with a reference SQL query matches that query's result, including on edge-case rows."""

import inspect
from pathlib import Path

import pytest

from fitloom.cli import discover_jobs
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job
    for name, job in discover_jobs().items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, odd_dir, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, odd_dir), JOBS_WITH_SQL[name], odd_dir
    )


@pytest.mark.parametrize("name", ["cohort_fasta_job", "embedding_coverage"])
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, odd_dir, no_broadcast, name
):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, odd_dir), JOBS_WITH_SQL[name], odd_dir
    )

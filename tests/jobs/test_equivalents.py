"""Check that every job with an equivalent DuckDB query returns exactly the same rows as that query."""

import pytest
from tallymill.jobs.index import discover_jobs, read_equivalent_sql
from tests.support import assert_matches_sql

JOBS = [job for job in discover_jobs().values() if read_equivalent_sql(job)]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_equivalent_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), read_equivalent_sql(job), data_dir)

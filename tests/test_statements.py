"""Check that every job with an exact result matches its reference SQL query."""

from functools import partial

import pytest

from jetstrata.catalog import JOBS
from jetstrata.session import run_concurrently
from jetstrata.statements import get_job_sql
from tests.compare import assert_matches_statement


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    assert_job_matches = partial(assert_matches_statement, spark, JOBS[name])
    run_concurrently(spark, assert_job_matches, [sample_dir, awkward_dir, empty_dir])

"""Check that every built-in job with a reference SQL query returns exactly that query's result."""

import inspect

import pytest

from tests.support import assert_matches_sql
from veilframe.queries import discover_jobs


def find_jobs_with_sql():
    jobs = discover_jobs()
    for module in dict.fromkeys(map(inspect.getmodule, jobs.values())):
        for name, statement in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                job = jobs[name.removesuffix("_SQL").lower()]
                yield pytest.param(job, statement, id=job.__name__)


@pytest.mark.parametrize(("job", "statement"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, folder, job, statement):
    assert_matches_sql(job(spark, folder), folder, statement)

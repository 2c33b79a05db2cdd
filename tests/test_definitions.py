"""Tests comparing job output with the SQL definitions on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chalkline.definitions import has_sql_definition
from chalkline.jobs import JOBS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import run_sql_definition

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected test cases. Jobs this small leave most cores idle, so they run concurrently."""

    def run_job(job: str, tables: str) -> list[dict]:
        return collect_rows(JOBS[job](spark, data_dirs[tables]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(results, data_dirs, job, tables):
    expected = run_sql_definition(data_dirs[tables], job)
    assert expected or tables == "empty"
    assert_same_rows(results[job, tables].result(), expected)

"""Compare jobs with their reference SQL, and smoke-test the remaining jobs on edge-case and empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from bassin.catalogue import get_trial_jobs
from tests.plain_sql import SQL_FILES
from tests.support import assert_matches_sql

JOBS = get_trial_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in SQL_FILES]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in SQL_FILES]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for all selected test cases concurrently, since a single job leaves most cores idle."""

    def run_job(job_name: str, data_dir: str) -> pa.Table:
        return JOBS[job_name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, request, name, tables):
    assert_matches_sql(
        results[name, tables].result(), request.getfixturevalue(tables), name
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_returns_rows_only_for_non_empty_input(results, name, tables):
    has_rows = results[name, tables].result().num_rows > 0
    assert has_rows == (tables == "awkward" or name == "approx_column_profile")

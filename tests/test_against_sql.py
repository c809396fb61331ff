"""Every job with a reference SQL query matches that query, and every job handles empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokeflow.catalog import get_jobs
from spokeflow.plans.sql import list_statement_names
from tests.support import assert_same_rows, run_reference_query

JOBS_WITH_SQL = [name for name in get_jobs() if name in list_statement_names()]
EMPTY_INPUT_ROW_COUNTS = {
    "rentals_profile": 9,
    "station_totals": 1,
    "covariate_series": 30361,
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Run the selected cases concurrently, as one small job leaves most cores idle. Each test awaits its own result."""

    def run_job(name, data_dir):
        return get_jobs()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        futures = {
            (case["name"], case["inputs"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["inputs"])
            )
            for case in cases
        }
        yield lambda name, inputs: futures.pop((name, inputs)).result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_job_matches_reference_sql(request, result_of, inputs, name):
    assert_same_rows(
        result_of(name, inputs),
        run_reference_query(request.getfixturevalue(inputs), name),
    )


@pytest.mark.parametrize("name", get_jobs())
@pytest.mark.parametrize("inputs", ["empty_dir"])
def test_job_handles_empty_inputs(result_of, inputs, name):
    assert result_of(name, inputs).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

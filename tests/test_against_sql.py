"""Check that each job matches its reference SQL and has no Cartesian product in its plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourbook import jobs
from tests.support import assert_matches_sql, get_physical_plan, get_sql_path

JOBS_WITH_SQL = [
    name for name in jobs.__all__ if get_sql_path(getattr(jobs, name)).exists()
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since a job uses only one core on tables this small."""

    def run_and_compare(job, source):
        result_df = job(spark, source)
        return assert_matches_sql(result_df, job, source), get_physical_plan(result_df)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["firm"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, firm): pool.submit(
            run_and_compare, getattr(jobs, name), request.getfixturevalue(firm)
        )
        for name, firm in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("firm", ["awkward", "small"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, firm):
    row_count, plan = comparisons[name, firm].result()
    assert row_count > 0 or firm == "small"
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan

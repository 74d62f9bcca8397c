"""Task failures and retries must not change job results."""

import pytest
from pyspark import TaskContext

from hourbook import jobs
from hourbook.sources.schemas import SCHEMAS
from tests.support import collect_sorted, stored


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting one row."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, 1)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of a task")
            yield batch.slice(1)

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize(
    "job", [jobs.payroll_run, jobs.staff_sample, jobs.timesheet_validation]
)
def test_row_numbering_sampling_and_writes_are_unaffected_by_retries(
    spark, awkward, job
):
    flaky_source = {
        name: fail_first_task_attempt(stored(spark, awkward, name)) for name in SCHEMAS
    }
    assert collect_sorted(job(spark, flaky_source)) == collect_sorted(
        job(spark, awkward)
    )

"""Empty-input tests for jobs that are iterative or size their plans from the data."""

import pytest

from hourbook import jobs
from hourbook.sources.schemas import ALL_SCHEMAS
from tests.support import append_source_file

EXPECTED_ROW_COUNTS = {
    jobs.expense_audit_sample: 0,
    jobs.expense_work_context: 0,
    jobs.monthly_hours_incremental: 0,
    jobs.project_archive: 11,
    jobs.project_unit_assignment: 0,
    jobs.project_work_pace: 0,
    jobs.rolling_staffing: 0,
    jobs.shared_capacity_plan: 0,
    jobs.stream_idle_projects: 0,
    jobs.sync_timesheet_files: 1,
}


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_empty_source_produces_empty_or_zero_result(spark, tmp_path, job):
    for table_name in ALL_SCHEMAS:
        append_source_file(tmp_path, table_name, [])
    rows = job(spark, str(tmp_path)).collect()
    assert len(rows) == EXPECTED_ROW_COUNTS[job] and not any(
        any(row[1:]) for row in rows
    )

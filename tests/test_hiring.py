"""Tests that hires in the staff event feed are added to the consultant table and payroll."""

from datetime import date

from hourbook import jobs
from tests.support import day, collect_sorted, stored, tables


def make_small_firm(spark):
    hire_event = (1, "N", "Hire", "2025-10-31", 1, 12_000, "2024-12-01")
    return tables(
        spark,
        consultant=[{"consultant_id": "A", "hire_year": 2020}, {"consultant_id": "B"}],
        title_history=[(7, "A", 2, "2024-01-31", None, "Hire", 24_000)],
        staff_event=[
            *[hire_event] * 2,
            (2, "A", "Attrition", "2025-03-15", None, None, "2024-12-01"),
            (3, "X", "Promotion", "2025-01-01", 3, 1, "2024-12-01"),
        ],
        project_team=[],
    )


def test_hire_is_registered_and_paid_once_and_visible_downstream(spark, tmp_path):
    source = make_small_firm(spark)
    first_run = collect_sorted(jobs.hire_to_payroll(spark, source, tmp_path))
    assert [row[:-1] for row in first_run] == [
        ("A", False, 2020, 2, 3, day("2025-01-29"), 6000),
        ("B", False, None, None, 0, None, 0),
        ("N", True, 2025, 1, 3, day("2025-10-31"), 3000),
    ]
    assert all(abs(total - base) <= base / 20 for *_, base, total in first_run)

    assert collect_sorted(jobs.hire_to_payroll(spark, source, tmp_path)) == first_run
    assert stored(spark, tmp_path, "payroll_2025").count() == 6
    staff = collect_sorted(
        stored(spark, tmp_path, "consultant"), "consultant_id", "unit_code"
    )
    assert staff == [("A", None), ("B", None), ("N", 1)]
    year_end = date(2025, 12, 31)
    for job, count in [(jobs.payroll_run, 3), (jobs.consultant_availability, 1)]:
        assert (
            job(spark, source, tmp_path, year_end).filter("consultant_id = 'N'").count()
            == count
        )


def test_exit_record_overlaps_closed_record_when_enabled(spark):
    merged = jobs.history_merge_events(
        spark, make_small_firm(spark), overlapping_exits=True
    )
    assert collect_sorted(
        merged.filter("consultant_id = 'A'"), "start_date", "end_date"
    ) == [
        (day("2024-01-31"), day("2025-03-15")),
        (day("2025-01-01"), day("2025-03-15")),
    ]

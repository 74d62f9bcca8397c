"""Tests for timesheet, schedule and progress jobs against hand-calculated results."""

from hourbook import jobs
from tests.worked import make_assignments, make_title_history, make_rows, lines, run_job


def test_waterfall_splits_entry_that_exceeds_planned_hours(spark):
    assert run_job(
        spark,
        jobs.planned_hours_waterfall,
        deliverable=make_rows("planned_hours", (10,), (None,)),
        timesheet=lines(
            ("B", 1, "2024-01-02", 6),
            ("A", 1, "2024-01-02", 1),
            ("A", 1, "2024-01-01", 7),
            ("A", 1, "2024-01-01", -7),
            ("A", 2, "2024-01-03", 2),
        ),
    ) == [
        (1, "A", 7, 1, "2024-01-02"),
        (1, "B", 3, 3, "2024-01-02"),
        (2, "A", 0, 2, "2024-01-03"),
    ]


def test_timesheet_plan_allocates_capacity_by_date_and_consultant(spark):
    assert run_job(
        spark,
        jobs.timesheet_plan,
        project=make_rows("project_status", ("In Progress",), ("In Progress",)),
        project_team=make_assignments(
            (1, "A", "2024-01-01", None),
            (2, "A", "2024-01-01", None),
            (1, "B", "2024-12-31", None),
        ),
        title_history=make_title_history(("A", 5, "2024-01-01")),
        deliverable=make_rows(
            "project_id planned_start_date planned_hours",
            (1, "2024-12-01", 10),
            (1, "2025-01-01", 8),
            (1, "2025-01-02", 99),
        ),
        timesheet=lines(("A", 1, "2024-12-02", 6)),
    ) == [
        ("A", 1, "2025-01-01", 2.7),
        ("A", 2, "2025-01-02", 1.3),
        ("B", 1, "2025-01-01", 1.3),
        ("B", 2, "2025-01-01", 6.7),
    ]


def test_daily_hours_cap_is_inclusive_and_decreases_on_promotion(spark):
    assert run_job(
        spark,
        jobs.daily_hours_over_cap,
        title_history=make_title_history(
            ("A", 4, "2024-01-01"), ("A", 5, "2024-02-01")
        ),
        timesheet=lines(
            ("A", 1, "2024-01-31", 6),
            ("A", 1, "2024-02-01", 7),
            ("A", 2, "2024-02-01", -1),
            ("B", 1, "2024-02-01", "8.1"),
        ),
    ) == [
        ("A", "2024-02-01", 5, 5.5, 6, 2, 0.5),
        ("B", "2024-02-01", None, 8, 8.1, 1, 0.1),
    ]


def test_short_days_use_project_totals_and_title_as_of_work_date(spark):
    assert run_job(
        spark,
        jobs.short_project_days,
        deliverable=make_rows("project_id", (7,), (7,), (None,)),
        title_history=make_title_history(
            ("A", 2, "2024-01-01"), ("A", 4, "2024-01-04")
        ),
        timesheet=lines(
            *[
                ("A", 1, "2024-01-01", 2),
                ("A", 2, "2024-01-01", 2),
                ("A", 1, "2024-01-02", 3),
            ],
            *[
                ("A", 1, "2024-01-03", 0),
                ("A", 1, "2024-01-04", 3),
                ("A", 1, "2024-01-05", 1),
            ],
            *[
                ("B", 1, "2024-01-01", "1.9"),
                ("C", 1, "2024-01-01", 2),
                ("C", 3, "2024-01-02", 1),
            ],
        ),
    ) == [
        (7, "A", 4, 2, 2.5, "2024-01-02", "2024-01-05"),
        (7, "B", 1, 1, 0.1, "2024-01-01", "2024-01-01"),
    ]


def test_utilization_counts_each_employed_weekday_once(spark):
    assert run_job(
        spark,
        jobs.monthly_utilization,
        title_history=make_title_history(
            ("A", 1, "2024-05-27", "Hire", 1, "2024-06-02"),
            ("A", 1, "2024-05-30", "Attrition", 1, "2024-05-31"),
        ),
        timesheet=lines(("A", 1, "2024-05-04", 50), ("A", 1, "2024-06-03", 8)),
    ) == [("A", "2024-05-01", 23, 5, 40, 50, 1.25)]


def test_hours_between_assignments_are_unassigned(spark):
    work_dates = ["2024-01-10", "2024-01-11", "2024-01-19", "2024-01-20"]
    assert run_job(
        spark,
        jobs.unassigned_time,
        deliverable=make_rows("project_id", (7,)),
        project_team=make_assignments(
            (7, "A", "2024-01-01", "2024-01-10"),
            (7, "A", "2024-01-20", None),
            (8, "B", None, None),
        ),
        timesheet=lines(
            *(("A", 1, day, 3) for day in work_dates), ("B", 1, "2024-01-10", 1)
        ),
    ) == [
        (7, "A", 2, 6, "2024-01-11", "2024-01-19", True),
        (7, "B", 1, 1, "2024-01-10", "2024-01-10", False),
    ]


def test_burn_up_preserves_completion_date_after_reversal(spark):
    assert run_job(
        spark,
        jobs.deliverable_burn_up,
        deliverable=make_rows("planned_hours", (9,)),
        timesheet=lines(
            ("A", 1, "2024-01-03", -1),
            ("A", 1, "2024-01-01", 6),
            ("B", 1, "2024-01-02", 3),
        ),
    ) == [
        (1, "2024-01-01", 6, 6, 3, 66, True, False),
        (1, "2024-01-02", 3, 9, 0, 100, False, True),
        (1, "2024-01-03", -1, 8, 1, 88, False, False),
    ]


def test_schedule_flags_deliverable_starting_after_project_end(spark):
    assert run_job(
        spark,
        jobs.deliverable_schedule,
        project=make_rows(
            "planned_start_date planned_end_date", ("2024-01-01", "2024-01-11")
        ),
        deliverable=make_rows(
            "project_id planned_hours", (1, 50), (1, 0), (1, 49), (1, 1)
        ),
    ) == [
        (1, 1, 1, 5, "2024-01-01", "2024-01-06", False),
        (3, 1, 2, 4, "2024-01-07", "2024-01-11", False),
        (4, 1, 3, 1, "2024-01-12", "2024-01-11", True),
    ]


def test_overrun_offsets_shortfall_in_only_one_progress_measure(spark):
    assert run_job(
        spark,
        jobs.project_progress_measures,
        project=make_rows("project_id", (1,), (2,)),
        deliverable=make_rows("project_id planned_hours", (1, 10), (1, 30), (1, 0)),
        timesheet=lines(
            ("A", 1, "2024-01-05", 25),
            ("A", 2, "2024-01-02", -4),
            ("A", 3, "2024-01-01", 9),
        ),
    ) == [(1, 62, 25, False, "2024-01-05", None), (2, 0, 0, False, None, None)]


def test_project_is_active_through_actual_end_and_overdue_after_planned_end(spark):
    assert run_job(
        spark,
        jobs.active_projects_by_month,
        "unit_code = 2",
        project=make_rows(
            "unit_code planned_start_date planned_end_date actual_start_date actual_end_date",
            (2, "2024-01-05", "2024-01-31", "2024-01-31", "2024-02-29"),
            (None, "2024-03-01", None, None, None),
        ),
    ) == [
        ("2024-01-31", 2, 1, 1, 0, 1, 0),
        ("2024-02-29", 2, 0, 1, 1, 0, 1),
        ("2024-03-31", 2, 0, 0, 0, 0, 0),
    ]


def test_unit_with_largest_share_gap_gets_next_project(spark):
    assert run_job(
        spark,
        jobs.unit_share_gap,
        consultant=make_rows(
            "consultant_id unit_code hire_year",
            *[
                ("A", 1, 2020),
                ("B", 1, 2024),
                ("C", 2, 2020),
                ("D", 9, 2020),
                ("E", 3, 2025),
            ],
        ),
        project=make_rows("unit_code planned_start_date", (1, "2024-05-01")),
    ) == [
        (2024, 1, 2, True, 1, 0.5, 0.5, 0, False),
        (2024, 2, 1, True, 0, 0.25, 0, 0.25, True),
        (2024, 3, 0, False, 0, 0, 0, 0, False),
        (2024, 4, 0, False, 0, 0, 0, 0, False),
    ]

"""Test the project jobs' randomly sampled columns, output tables and idempotency."""

from collections import Counter
from datetime import date, timedelta

import pytest

from hourbook import jobs
from hourbook.policy import AS_OF
from tests.support import read_json_lines, read_records, collect_sorted, stored, tables


def test_breakdown_items_are_sequential_and_sum_to_planned_hours(spark, large):
    projects = {p.project_id: p for p in read_records(large, "project")}
    result = jobs.deliverable_breakdown(spark, large).collect()
    for row in result:
        project = projects[row.project_id]
        start = project.planned_start_date
        end = project.planned_end_date
        project_days = (end - start).days
        for number, item in enumerate(row.deliverables, start=1):
            item_days = max(
                1, int(item.item_hours * project_days // project.planned_hours)
            )
            due = min(end, start + timedelta(item_days))
            assert tuple(item) == (f"Deliverable {number}", item.item_hours, start, due)
            assert item.item_hours >= 10
            start = due + timedelta(1)
        assert (
            sum(item.item_hours for item in row.deliverables) == project.planned_hours
        )
    counts = Counter(len(row.deliverables) for row in result)
    assert counts == pytest.approx(dict.fromkeys(range(3, 8), len(result) / 5), rel=0.2)


def test_target_hours_slightly_exceed_plan_for_most_projects(spark, large):
    hours = collect_sorted(
        jobs.project_calendar_plan(spark, large), "plan_hours", "target_hours"
    )
    assert all(
        0.05 * plan - 0.5 <= abs(target - plan) <= 0.1 * plan + 0.5
        for plan, target in hours
    )
    assert sum(target < plan for plan, target in hours) / len(hours) == pytest.approx(
        0.05, abs=0.02
    )


def test_monthly_targets_sum_to_annual_target_with_remainder_in_peak_season(
    spark, medium
):
    annual_totals = Counter()
    for row in jobs.project_targets(spark, medium).collect():
        annual_totals[row.unit_code, row.plan_year, row.year_target] += row.month_target
        assert row.month_target == row.base_month_target or 4 <= row.month_no <= 11
    assert all(total == target for (*_, target), total in annual_totals.items())


def test_status_refresh_handles_boundary_values(spark, tmp_path):
    def make_project(project_id, status, start_date):
        return {
            "project_id": project_id,
            "project_status": status,
            "actual_start_date": start_date,
        }

    source = tables(
        spark,
        project=[
            make_project(1, "In Progress", "2024-09-01"),
            make_project(2, "Not Started", "2024-09-02"),
            make_project(3, "In Progress", "2024-01-01"),
            make_project(4, "In Progress", "2024-01-01"),
            make_project(5, "Not Started", "2025-01-01"),
        ],
        deliverable=[
            {"deliverable_id": n, "project_id": n, "planned_hours": 100}
            for n in range(6)
        ],
        timesheet=[
            (1, "C0001", 3, "2024-05-01", 99),
            (2, "C0001", 4, "2024-05-01", "98.9"),
        ],
    )
    for _ in range(2):
        jobs.project_status_refresh(spark, source, tmp_path)
        assert collect_sorted(
            stored(spark, tmp_path, "project"),
            "project_id",
            "project_status",
            "progress",
        ) == [
            (1, "Cancelled", 0),
            (2, "In Progress", 0),
            (3, "Completed", 100),
            (4, "In Progress", 98),
            (5, "Not Started", None),
        ]


def test_deliverable_status_refresh_is_idempotent(spark, awkward, tmp_path):
    first_run = collect_sorted(
        jobs.deliverable_status_refresh(spark, awkward, tmp_path)
    )
    jobs.deliverable_status_refresh(spark, awkward, tmp_path)
    assert collect_sorted(stored(spark, tmp_path, "deliverable_state")) == first_run


def test_kickoff_assigns_teams_and_starts_projects_idempotently(
    spark, awkward, tmp_path
):
    added_count = jobs.project_kickoff(spark, awkward, tmp_path).count()
    assert jobs.project_kickoff(spark, awkward, tmp_path).isEmpty()
    ids = collect_sorted(stored(spark, tmp_path, "project_team"), "assignment_id")
    assert (
        len(ids)
        == len(set(ids))
        == len(read_records(awkward, "project_team")) + added_count
    )
    statuses = dict(
        collect_sorted(
            stored(spark, tmp_path, "project"), "project_id", "project_status"
        )
    )
    for p in read_records(awkward, "project"):
        is_due = (
            p.project_status == "Not Started"
            and (p.actual_start_date or date.max) <= AS_OF
        )
        assert statuses[p.project_id] == ("In Progress" if is_due else p.project_status)


def test_closeout_fills_only_missing_dates_and_is_idempotent(spark, medium, tmp_path):
    assert (
        not jobs.project_closeout(spark, medium, tmp_path)
        .filter("invoice_added")
        .isEmpty()
    )
    assert jobs.project_closeout(spark, medium, tmp_path).isEmpty()
    completed = [
        p for p in read_records(medium, "project") if p.project_status == "Completed"
    ]
    end_dates = {p.project_id: p.actual_end_date for p in completed}
    updated = {
        row.deliverable_id: row
        for row in stored(spark, tmp_path, "deliverable").collect()
    }
    for old in read_records(medium, "deliverable"):
        new = updated[old.deliverable_id]
        end_date = end_dates.get(old.project_id)
        assert (new.deliverable_status, new.progress) == (
            ("Completed", 100) if end_date else (None, None)
        )
        assert new.submission_date == (old.submission_date or end_date)
        if new.invoiced_date != old.invoiced_date:
            assert (
                old.invoiced_date is None
                and 1 <= (new.invoiced_date - end_date).days <= 7
            )


def test_invalid_documents_are_quarantined_unchanged(spark, awkward, tmp_path):
    invalid_df = jobs.project_document_parse(spark, awkward, tmp_path).filter(
        "parse_status = 'invalid'"
    )
    raw_df = stored(spark, awkward, "project_document").join(
        invalid_df, "project_id", "left_semi"
    )
    assert (
        collect_sorted(stored(spark, tmp_path, "invalid_documents"))
        == collect_sorted(raw_df)
        != []
    )


def test_document_build_keys_deliverables_by_id_and_overwrites_on_rerun(
    spark, tmp_path
):
    source = tables(
        spark,
        project=[(1,)],
        project_team=[],
        deliverable=[{"deliverable_id": 7, "project_id": 1, "due_date": "2024-02-29"}],
        project_expense=[],
    )
    for _ in range(2):
        jobs.project_document_build(spark, source, tmp_path)
    deliverables = {"7": {"target_hours": None, "due_date": "2024-02-29"}}
    assert read_json_lines(tmp_path / "project_documents") == [
        {"project_id": 1, "team": [], "deliverables": deliverables, "expenses": []}
    ]

"""Tests for monthly project intake: invariants that hold for any random draw."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from hourbook import jobs, policy
from hourbook.sources.schemas import primary_key
from tests.brute_force import get_loads_and_teams, get_staff_titles
from tests.support import (
    crash_before_marking,
    read_records,
    collect_sorted,
    stored,
    tables,
)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("intake"))


@pytest.fixture(scope="module")
def opened(spark, large, output):
    return jobs.project_intake(spark, large, output).collect()


def test_new_projects_have_valid_dates_and_pricing(spark, opened, large):
    existing = read_records(large, "project")
    targets = jobs.project_targets(
        spark, large, policy.GROWTH_RATES | {2025: Decimal("0.05")}
    )
    january_targets = targets.filter("plan_year = 2025 and month_no = 1").collect()
    assert len(opened) == pytest.approx(
        sum(unit.month_target for unit in january_targets), rel=0.6
    )
    assert {p.client_id for p in opened} <= {p.client_id for p in existing} - {None}
    for p in opened:
        assert (
            date(2025, 1, 1)
            <= p.planned_start_date
            <= p.actual_start_date
            < p.planned_end_date
        )
        assert sum(item.planned_hours for item in p.deliverables) == p.planned_hours
        is_fixed_price = p.project_type == "Fixed"
        assert (p.price is not None, p.estimated_budget is None) == (
            is_fixed_price,
            is_fixed_price,
        )
        assert len(p.rates) == (0 if is_fixed_price else 6)


def test_project_is_assigned_to_unit_furthest_below_its_team_share(opened, large):
    def get_unit(row):
        return row.unit_code if row.unit_code in policy.UNITS else 1

    home_units = {
        c.consultant_id: get_unit(c) for c in read_records(large, "consultant")
    }
    dated_projects = [p for p in read_records(large, "project") if p.planned_start_date]
    project_counts = Counter(
        get_unit(p) for p in dated_projects if p.planned_start_date.year == 2025
    )
    for project in opened:
        team_counts = Counter(
            home_units[member.consultant_id] for member in project.team
        )
        share_gaps = {
            u: team_counts[u] / team_counts.total()
            - project_counts[u] / (project_counts.total() + 1)
            for u in policy.UNITS
        }
        assert project.unit_code == max(share_gaps, key=share_gaps.get)


def test_intake_needs_only_four_tables_and_respects_manager_availability(spark):
    consultant_ids = [f"C{n:04d}" for n in range(40)]
    source = tables(
        spark,
        consultant=[
            {"consultant_id": consultant_id, "hire_year": 2015}
            for consultant_id in consultant_ids
        ],
        title_history=[
            (n, consultant_id, 1 if n else 6, "2015-01-01", None, "Hire", 60_000)
            for n, consultant_id in enumerate(consultant_ids)
        ],
        project=[(1, 1)],
        project_team=[(1, 1, consultant_ids[0], None, "2024-01-01", "2025-03-31")],
    )
    new_projects = jobs.project_intake(spark, source).collect()
    assert 1 <= len(new_projects) <= 5 and all(
        project.deliverables for project in new_projects
    )
    assert all(
        date(2025, 4, 1) <= p.planned_start_date <= date(2025, 4, 15)
        for p in new_projects
    )


def test_teams_have_senior_manager_and_respect_consultant_capacity(opened, large):
    titles, (loads, _) = get_staff_titles(
        read_records(large, "title_history")
    ), get_loads_and_teams(large)
    for project in opened:
        manager, *members = project.team
        assert (manager.consultant_id, manager.team_role) == (
            project.manager_id,
            "Project Manager",
        )
        assert manager.title_level >= max(
            4, *(member.title_level for member in project.team)
        )
        assert sum(member.team_role == "Team Lead" for member in members) <= 3
        member_ids = [member.consultant_id for member in project.team]
        loads.update(member_ids)
        assert len(set(member_ids)) == len(member_ids)
        assert all(loads[member_id] <= titles[member_id] for member_id in member_ids)


def test_updated_tables_are_consistent(spark, opened, output):
    new_project_ids = [p.project_id for p in opened]
    for name in (
        "project",
        "project_team",
        "deliverable",
        "billing_rate",
        "project_document",
    ):
        keys = collect_sorted(stored(spark, output, name), primary_key(name))
        assert len(set(keys)) == len(keys)
    drift = jobs.project_document_drift(spark, output)
    assert drift.filter(drift.project_id.isin(new_project_ids)).isEmpty()
    for p in opened:
        expenses = json.loads(p.custom_data)["predefined_expenses"]
        assert {e["DeliverableID"] for e in expenses} == {
            d.deliverable_id for d in p.deliverables
        }


def test_estimate_includes_labor_when_new_year_has_no_salaries(opened):
    min_hourly_cost = policy.SALARY_BANDS[1][0] / policy.HOURS_PER_YEAR
    for p in opened:
        expenses = sum(
            e["Amount"] for e in json.loads(p.custom_data)["predefined_expenses"]
        )
        assert float(p.estimated_cost) - expenses > p.planned_hours * min_hourly_cost


def test_intake_is_idempotent(spark, opened, large, output):
    assert sorted(jobs.project_intake(spark, large, output).collect()) == sorted(opened)
    assert stored(spark, output, "project").count() == len(
        read_records(large, "project")
    ) + len(opened)


def test_intake_recovers_from_crash(spark, medium, tmp_path, monkeypatch):
    with crash_before_marking(monkeypatch, "done-0", occurrence=3):
        jobs.project_intake(spark, medium, tmp_path)
    new_projects = jobs.project_intake(spark, medium, tmp_path).collect()
    column_by_table = {
        "project_team": "team",
        "deliverable": "deliverables",
        "billing_rate": "rates",
    }
    for table, column in column_by_table.items():
        inserted_count = stored(spark, tmp_path, table).count() - len(
            read_records(medium, table)
        )
        assert (
            inserted_count == sum(len(project[column]) for project in new_projects) > 0
        )

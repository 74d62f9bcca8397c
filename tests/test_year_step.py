"""Tests for title history roll-forward invariants that hold for any random draw."""

from datetime import date
from decimal import Decimal

import pytest

from hourbook import jobs, policy
from tests.brute_force import EXIT_EVENTS, get_latest_records, get_staff_titles
from tests.support import crash_before_marking, read_records, collect_sorted, stored


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("year_step")


@pytest.fixture(scope="module")
def rolled(spark, medium, output):
    return jobs.workforce_year_step(spark, medium, output).collect()


def test_existing_rows_are_unchanged_except_for_open_end_dates(rolled, medium):
    rows_by_id = {row.history_id: row.asDict() for row in rolled}
    assert len(rows_by_id) == len(rolled)
    for original in read_records(medium, "title_history"):
        updated = rows_by_id[original.history_id]
        assert updated == vars(original) | {
            "end_date": original.end_date or updated["end_date"]
        }


def test_headcount_follows_growth_plan(rolled):
    headcounts = [
        len(get_staff_titles(rolled, date(year, 12, 31))) for year in (2024, 2025, 2026)
    ]
    assert headcounts[1] / headcounts[0] == pytest.approx(1.25, abs=0.03)
    assert headcounts[2] / headcounts[1] == pytest.approx(0.94, abs=0.03)
    layoff_years = {row.start_date.year for row in rolled if row.event_type == "Layoff"}
    assert layoff_years & {2025, 2026} == {2026}


@pytest.mark.parametrize("year", [2025, 2026])
def test_each_active_consultant_has_one_transition_per_year(rolled, year):
    prior_year_end = date(year - 1, 12, 31)
    staff = get_staff_titles(rolled, prior_year_end)
    prior_records = get_latest_records(rolled, prior_year_end)
    planned_rows = [
        row for row in rolled if row.start_date and row.start_date.year == year
    ]
    transitions = [row for row in planned_rows if row.event_type != "Hire"]
    assert sorted(row.consultant_id for row in transitions) == sorted(staff)
    for row in transitions:
        prior = prior_records[row.consultant_id]
        assert prior.end_date < row.start_date
        assert row.title_level == prior.title_level + (row.event_type == "Promotion")
        if row.event_type == "Promotion":
            assert row.salary >= int((prior.salary or 0) * Decimal("1.1"))
        elif row.event_type in EXIT_EVENTS:
            assert row.end_date.year == year
        elif prior.salary:
            assert prior.salary * 102 // 100 <= row.salary <= prior.salary * 105 // 100


def test_hires_have_unused_ids_and_salaries_within_band(spark, rolled, medium, output):
    consultant_ids = {row.consultant_id for row in read_records(medium, "consultant")}
    known_ids = consultant_ids | {
        row.consultant_id for row in read_records(medium, "title_history")
    }
    hires = [
        r for r in rolled if r.event_type == "Hire" and r.consultant_id not in known_ids
    ]
    output_ids = [
        row.consultant_id for row in stored(spark, output, "consultant").collect()
    ]
    assert hires and sorted(output_ids) == sorted(
        [*consultant_ids, *(row.consultant_id for row in hires)]
    )
    event_consultant_ids = {
        event.consultant_id for event in read_records(medium, "staff_event")
    }
    assert event_consultant_ids.isdisjoint(row.consultant_id for row in hires)
    for row in hires:
        low, high = policy.SALARY_BANDS[row.title_level]
        assert low <= row.salary <= high


def test_planned_rows_do_not_overlap_and_payroll_includes_hires(
    spark, rolled, medium, output
):
    max_source_id = max(row.history_id for row in read_records(medium, "title_history"))
    dated_rows = [row for row in rolled if row.start_date]
    for new_row in (row for row in dated_rows if row.history_id > max_source_id):
        for other_row in dated_rows:
            if (
                other_row.consultant_id == new_row.consultant_id
                and other_row is not new_row
            ):
                earliest_end = min(
                    other_row.end_date or date.max, new_row.end_date or date.max
                )
                assert earliest_end < max(other_row.start_date, new_row.start_date)
    payments_df = jobs.payroll_run(spark, medium, output, date(2026, 12, 31))
    hire_keys = {
        r[:1] for r in rolled if r.event_type == "Hire" and r.history_id > max_source_id
    }
    assert hire_keys and hire_keys <= set(collect_sorted(payments_df, "history_id"))


def test_incremental_run_continues_plan_after_crash(
    spark, small, tmp_path, monkeypatch
):
    def run_year_step(year):
        prior_year_end = date(year - 1, 12, 31)
        growth_rates = [Decimal("0.5")]
        return jobs.workforce_year_step(
            spark, small, tmp_path, prior_year_end, growth_rates
        ).collect()

    with crash_before_marking(monkeypatch, "_applied"):
        run_year_step(2025)
    first_run = run_year_step(2025)
    assert len({row.history_id for row in first_run}) == len(first_run)
    second_run = run_year_step(2026)
    assert {row[:4] for row in first_run} < {row[:4] for row in second_run}
    transitions = [
        r
        for r in second_run
        if r.event_type != "Hire" and r.history_id > max(first_run).history_id
    ]
    assert sorted(r.consultant_id for r in transitions) == sorted(
        get_staff_titles(first_run, date(2025, 12, 31))
    )

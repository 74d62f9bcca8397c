"""Tests for team and workload jobs against hand-calculated results."""

from hourbook import jobs
from tests.worked import make_assignments, make_title_history, make_rows, run_job

OPEN_ENDED_PERIOD = ("2024-01-01", None)


def make_history_from_titles(**titles: int) -> list[dict]:
    return make_title_history(
        *(
            (consultant_id, title, "2023-01-01")
            for consultant_id, title in titles.items()
        )
    )


def test_team_roles_assigns_one_manager_and_three_leads_by_title(spark):
    team = make_assignments(
        *((1, consultant_id, *OPEN_ENDED_PERIOD) for consultant_id in "ABCDEFA")
    )
    for index in (1, 2, 6):
        team[index]["team_role"] = "Project Manager"
    history = make_history_from_titles(A=3, B=2, C=6, D=3, E=3)
    assert run_job(
        spark, jobs.team_roles, project_team=team, title_history=history
    ) == [
        (1, "A", 3, "Team Lead", 3),
        (1, "B", 2, "Project Manager", 1),
        (1, "C", 6, "Team Lead", 2),
        (1, "D", 3, "Team Lead", 4),
        (1, "E", 3, "Team Member", 5),
        (1, "F", 1, "Team Member", 6),
    ]


def test_team_composition_compares_headcount_with_rounded_targets(spark):
    assert run_job(
        spark,
        jobs.team_composition,
        project_team=make_assignments(
            *((1, consultant_id, *OPEN_ENDED_PERIOD) for consultant_id in "ABCDEA")
        ),
        title_history=make_history_from_titles(A=1, B=9, C=2, D=6),
    ) == [
        (1, 1, 3, 5, 2, 0, False),
        (1, 2, 1, 5, 2, 1, True),
        (1, 3, 0, 5, 1, 1, True),
        (1, 4, 0, 5, 1, 1, True),
        (1, 5, 0, 5, 1, 1, True),
        (1, 6, 1, 5, 1, 0, False),
    ]


def test_team_is_ready_after_other_assignments_end(spark):
    assert run_job(
        spark,
        jobs.team_ready_date,
        project=make_rows(
            "project_status planned_start_date", *[("Not Started", "2024-03-01")] * 2
        ),
        project_team=make_assignments(
            (1, "A", None, "2024-12-01"),
            (8, "A", None, "2024-03-10"),
            (9, "A", *OPEN_ENDED_PERIOD),
        ),
        title_history=make_title_history(
            ("A", 2, "2024-02-01"), ("A", 3, "2025-01-01")
        ),
    ) == [
        (1, 1, "2024-03-11", "2024-02-01", "2024-03-11", 10),
        (2, 0, "2024-03-01", "2024-01-01", "2024-03-01", 0),
    ]


def test_projects_are_grouped_by_shared_active_members(spark):
    members = [(3, "A"), (2, "A"), (2, "B"), (5, "B"), (5, "B"), (4, "C")]
    team = make_assignments(
        *((*member, *OPEN_ENDED_PERIOD) for member in members),
        (4, "A", OPEN_ENDED_PERIOD[0], "2024-12-30")
    )
    assert run_job(spark, jobs.staffing_groups, project_team=team) == [
        (2, 2, 3, 2),
        (3, 2, 3, 2),
        (4, 4, 1, 1),
        (5, 2, 3, 2),
    ]


def test_concurrent_load_increments_on_start_date_and_decrements_on_end_date(spark):
    assert run_job(
        spark,
        jobs.concurrent_load,
        project_team=make_assignments(
            (1, "A", *OPEN_ENDED_PERIOD),
            (2, "A", "2024-01-01", "2024-02-01"),
            (3, "A", "2024-03-01", "2024-03-01"),
            (4, "A", "2024-05-01", "2024-04-01"),
        ),
    ) == [
        ("A", "2024-01-01", 2, 0, 2, 2, False),
        ("A", "2024-02-01", 0, 1, 1, 2, False),
        ("A", "2024-03-01", 1, 1, 1, 2, True),
    ]


def test_bench_periods_are_gaps_between_assignments(spark):
    assert run_job(
        spark,
        jobs.bench_periods,
        title_history=make_title_history(
            ("A", 1, "2024-12-02", "Hire", 1, "2024-12-25"), ("A", 1, "2024-12-26")
        ),
        project_team=make_assignments(
            (1, "A", "2024-11-01", "2024-12-06"), (2, "A", "2024-12-09", "2024-12-22")
        ),
    ) == [("A", "2024-12-07", "2024-12-08", 0), ("A", "2024-12-23", "2024-12-31", 7)]


def test_overloaded_manager_does_not_reduce_other_managers_capacity(spark):
    assert run_job(
        spark,
        jobs.manager_capacity,
        "month_start in (date'2023-12-01', date'2024-01-01')",
        title_history=make_history_from_titles(A=4, B=5, C=3),
        project_team=make_assignments(
            *[(1, "A", *OPEN_ENDED_PERIOD)] * 6, *[(1, "B", *OPEN_ENDED_PERIOD)] * 3
        ),
        project=make_rows("planned_start_date", *[("2024-01-31",)] * 3),
    ) == [("2023-12-01", 2, 0, 9, 0, 0), ("2024-01-01", 2, 9, 2, 3, 2)]


def test_manager_shortlist_ranks_by_load_then_title(spark):
    assert run_job(
        spark,
        jobs.manager_shortlist,
        consultant=make_rows(
            "consultant_id unit_code", *zip("ABCDE", (1, None, 7, 1, 1))
        ),
        title_history=make_history_from_titles(A=4, B=5, C=6, D=4, E=1),
        project_team=make_assignments(
            (1, "C", *OPEN_ENDED_PERIOD), *[(1, "D", *OPEN_ENDED_PERIOD)] * 4
        ),
    ) == [(1, 1, "B", 5, 0, 3), (1, 2, "A", 4, 0, 2), (1, 3, "C", 6, 1, 4)]

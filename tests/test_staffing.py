"""Check staffing jobs against brute-force results and business rules, using synthetic data."""

import json
import random
from collections import Counter

import pytest

from hourbook import jobs
from hourbook.policy import AS_OF, TEAM_SHARES
from tests.brute_force import (
    get_latest_records,
    get_loads_and_teams,
    get_staff_titles,
    get_target_team_sizes,
)
from tests.support import (
    append_source_file,
    read_records,
    collect_sorted,
    stored,
    tables,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Build a dataset where projects compete for a few already assigned senior consultants."""
    source_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(6)
    titles = {f"C{n:04d}": rng.choice([4, 5, 6]) for n in range(14)}
    project_ids = range(0, 200_000, 20_000)
    active_project = {
        "project_status": "In Progress",
        "planned_start_date": "2024-01-01",
        "planned_end_date": "2025-06-01",
    }
    assignments = [
        (project_id, consultant_id)
        for consultant_id in titles
        for project_id in rng.sample(project_ids[:4], 2)
    ]
    documents = [
        json.dumps({"target_team_size": rng.choice([3, 12, 400])}) for _ in project_ids
    ]
    append_source_file(
        source_dir,
        "project",
        [active_project | {"project_id": project_id} for project_id in project_ids],
    )
    append_source_file(
        source_dir, "project_document", list(zip(project_ids, documents))
    )
    append_source_file(
        source_dir,
        "project_team",
        [
            (n, *assignment, None, "2024-01-01")
            for n, assignment in enumerate(assignments)
        ],
    )
    append_source_file(
        source_dir,
        "title_history",
        [(n, *item, "2020-01-01") for n, item in enumerate(titles.items())],
    )
    return str(source_dir)


@pytest.mark.parametrize("firm", ["awkward", "medium"])
def test_project_staffing_matches_sequential_allocation(spark, request, tmp_path, firm):
    source = request.getfixturevalue(firm)
    assignments = read_records(source, "project_team")
    target_sizes = get_target_team_sizes(source)
    titles, (loads, _) = get_staff_titles(
        read_records(source, "title_history")
    ), get_loads_and_teams(source)
    available_ids = sorted(
        (c for c in titles if loads[c] < titles[c]), key=lambda c: (loads[c], c)
    )
    queues = {
        title: iter([c for c in available_ids if titles[c] == title])
        for title in TEAM_SHARES
    }
    unstarted_ids = {
        p.project_id
        for p in read_records(source, "project")
        if p.project_status == "Not Started"
    }
    staffed_ids = {
        row.project_id for row in assignments if row.team_role != "Project Manager"
    }
    expected = []
    for project_id in sorted(unstarted_ids - staffed_ids):
        seat_counts = [
            max(1, round((target_sizes[project_id] - 1) * share))
            for share in TEAM_SHARES.values()
        ]
        for _ in range(
            sum(seat_counts) - max(target_sizes[project_id] - 1, len(seat_counts))
        ):
            seat_counts[seat_counts.index(max(seat_counts))] -= 1
        for title, count in enumerate(seat_counts, start=1):
            expected += [
                (project_id, title, n + 1, next(queues[title], None))
                for n in range(count)
            ]

    assert (
        collect_sorted(jobs.project_staffing(spark, source, tmp_path)) == expected != []
    )
    open_seats = Counter(
        project_id
        for project_id, *_, consultant_id in expected
        if consultant_id is None
    )
    assert (
        Counter(dict(collect_sorted(stored(spark, tmp_path, "open_seats"))))
        == open_seats
    )
    assignment_ids = collect_sorted(
        stored(spark, tmp_path, "project_team"), "assignment_id"
    )
    assert (
        len(set(assignment_ids))
        == len(assignments) + len(expected) - open_seats.total()
    )


@pytest.mark.parametrize("firm", ["awkward", "crowded", "medium"])
def test_top_up_respects_limits_and_fills_all_feasible_slots(
    spark, request, tmp_path, firm
):
    source = request.getfixturevalue(firm)
    title_history = read_records(source, "title_history")
    target_sizes = get_target_team_sizes(source)
    titles, (loads, teams) = get_staff_titles(title_history), get_loads_and_teams(
        source
    )
    latest_titles = {
        c: row.title_level
        for c, row in get_latest_records(title_history).items()
        if row.title_level is not None
    }
    expected_demand = []
    for project in read_records(source, "project"):
        team, planned_dates = teams[project.project_id], (
            project.planned_start_date,
            project.planned_end_date,
        )
        slots = target_sizes[project.project_id] - len(team)
        is_active = project.project_status in ("Not Started", "In Progress") and all(
            planned_dates
        )
        if is_active and planned_dates[0] <= AS_OF <= planned_dates[1] and slots > 0:
            title_counts = Counter(
                latest_titles.get(consultant_id, 1) for consultant_id in team
            )
            for title, share in TEAM_SHARES.items():
                wanted = max(1, round(slots * share)) - title_counts[title]
                expected_demand.append(
                    (project.project_id, title, slots, max(wanted, 0))
                )

    result = collect_sorted(jobs.team_top_up(spark, source, tmp_path))
    assert [row[:4] for row in result] == sorted(expected_demand)
    remaining_slots = {project_id: slots for project_id, _, slots, _ in expected_demand}
    for project_id, title, _, wanted, added_ids in result:
        assert (
            list(added_ids) == sorted(set(added_ids) - teams[project_id])
            and len(added_ids) <= wanted
        )
        loads.update(added_ids)
        teams[project_id].update(added_ids)
        remaining_slots[project_id] -= len(added_ids)
        assert remaining_slots[project_id] >= 0
        assert all(
            titles[consultant_id] == title >= loads[consultant_id]
            for consultant_id in added_ids
        )
    for project_id, title, _, wanted, added_ids in result:
        available_ids = {c for c in titles if titles[c] == title > loads[c]} - teams[
            project_id
        ]
        assert (
            len(added_ids) == wanted
            or remaining_slots[project_id] == 0
            or not available_ids
        )

    assert (
        dict(collect_sorted(stored(spark, tmp_path, "remaining_slots")))
        == remaining_slots
    )
    appended_count = stored(spark, tmp_path, "project_team").count() - len(
        read_records(source, "project_team")
    )
    assert appended_count == sum(len(row[-1]) for row in result) > 0


def test_top_up_selects_least_loaded_non_member(spark):
    start_date = "2024-01-01"
    source = tables(
        spark,
        project=[(1, 1, 1, "p", "Fixed", "In Progress", start_date, "2025-06-01")],
        project_document=[(1, '{"target_team_size": 21}')],
        title_history=[
            (n, consultant_id, 4, start_date)
            for n, consultant_id in enumerate(["member", "calm", "busy"])
        ],
        project_team=[
            (n, 1 if consultant_id == "member" else 2, consultant_id, None, start_date)
            for n, consultant_id in enumerate(["member"] + ["calm"] * 2 + ["busy"] * 3)
        ],
    )
    added_df = jobs.team_top_up(spark, source).filter("size(added_ids) > 0")
    assert collect_sorted(added_df, "wanted", "added_ids") == [(1, ("calm",))]


def test_availability_upserts_one_state_record_per_consultant(spark, tmp_path):
    def run(consultant_ids, team):
        source = tables(
            spark,
            consultant=[
                {"consultant_id": consultant_id, "hire_year": 2020}
                for consultant_id in consultant_ids
            ],
            title_history=[
                (n, consultant_id, 2, "2020-01-01")
                for n, consultant_id in enumerate(consultant_ids)
            ],
            project_team=team,
        )
        jobs.consultant_availability(spark, source, tmp_path)

    run(["A", "B"], team=[])
    run(["B", "C"], team=[(1, 1, "B", None, "2024-06-01")])
    state_df = stored(spark, tmp_path, "consultant_state")
    assert collect_sorted(state_df, "consultant_id", "active_project_count") == [
        ("A", 0),
        ("B", 1),
        ("C", 0),
    ]

"""Parallel apportionment must match a sequential reference that recomputes shares at each step."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from hourbook import jobs
from hourbook.operators.apportionment import apportion_sequentially
from tests.support import make_df, read_records, collect_sorted, stored

ALLOCATION_SCHEMA = "contest int, turns bigint, weights array<bigint>, whole bigint, counts array<bigint>"


def brute_force_allocation(
    num_steps: int, weights: list[int], total_weight: int, counts: list[int]
) -> list[tuple]:
    counts, allocations = list(counts), []
    target_shares = [Fraction(weight, total_weight or 1) for weight in weights]
    for step in range(1, num_steps + 1):
        deficits = [
            share - Fraction(n, sum(counts) + 1)
            for share, n in zip(target_shares, counts)
        ]
        recipient = deficits.index(max(deficits))
        counts[recipient] += 1
        allocations.append((step, recipient + 1, counts[recipient]))
    return allocations


@pytest.mark.parametrize("block_turns", [1, 128])
def test_blockwise_apportionment_matches_sequential_allocation(spark, block_turns):
    rng = random.Random(4)
    cases = [
        (700, [60, 10, 20, 10], 100, [0, 0, 0, 0]),
        (900, [1, 5000, 3001, 1998], 10_000, [0, 400, 0, 3]),
        (300, [0, 0, 0, 0], 0, [7, 0, 90, 7]),
        (256, [10**17, 10**17 + 1, 1], 3 * 10**17, [10**16, 10**16, 0]),
        (0, [1, 1], 2, [0, 0]),
        (5, [3], 3, [1]),
    ]
    for _ in range(25):
        weights = [
            rng.choice([0, 1, rng.randrange(500)]) for _ in range(rng.randint(2, 6))
        ]
        counts = [rng.choice([0, rng.randrange(60)]) for _ in weights]
        cases.append(
            (rng.randrange(500), weights, sum(weights) + rng.choice([0, 9]), counts)
        )
    cases_df = make_df(
        spark, ALLOCATION_SCHEMA, [(key, *case) for key, case in enumerate(cases)]
    )
    assert collect_sorted(apportion_sequentially(cases_df, "contest", block_turns)) == [
        (key, *allocation)
        for key, case in enumerate(cases)
        for allocation in brute_force_allocation(*case)
    ]


@pytest.mark.parametrize("firm", ["awkward", "large"])
def test_assigns_units_only_to_pending_projects(spark, request, tmp_path, firm):
    source = request.getfixturevalue(firm)
    units = (1, 2, 3, 4)
    projects, staff = read_records(source, "project"), read_records(
        source, "consultant"
    )
    dated_projects = [project for project in projects if project.planned_start_date]
    dated_projects.sort(
        key=lambda project: (project.planned_start_date, project.project_id)
    )
    staff, expected = [person for person in staff if person.hire_year is not None], []
    for year in {project.planned_start_date.year for project in dated_projects}:
        headcounts = Counter(
            person.unit_code for person in staff if person.hire_year <= year
        )
        year_projects = [
            project
            for project in dated_projects
            if project.planned_start_date.year == year
        ]
        pending = [
            p
            for p in year_projects
            if p.project_status == "Not Started" or p.unit_code not in units
        ]
        assigned_counts = Counter(
            p.unit_code for p in year_projects if p not in pending
        )
        weights, counts = (
            [counter[unit] for unit in units]
            for counter in (headcounts, assigned_counts)
        )
        allocations = brute_force_allocation(
            len(pending), weights, headcounts.total(), counts
        )
        expected += [
            (project.project_id, year, *allocation)
            for project, allocation in zip(pending, allocations)
        ]

    assert collect_sorted(
        jobs.project_unit_assignment(spark, source, tmp_path)
    ) == sorted(expected)
    unit_by_project = {key: unit for key, _, _, unit, _ in expected}
    expected_projects = (
        vars(p) | {"unit_code": unit_by_project.get(p.project_id, p.unit_code)}
        for p in projects
    )
    assert collect_sorted(
        stored(spark, tmp_path, "project"), *vars(projects[0])
    ) == sorted(tuple(project.values()) for project in expected_projects)

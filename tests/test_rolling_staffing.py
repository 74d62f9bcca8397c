"""Test rolling staffing against a reference implementation that fills seats sequentially."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN

import pytest

from hourbook import jobs, policy
from hourbook.operators.seating import assign_least_loaded
from tests.brute_force import get_staff_titles, get_target_team_sizes
from tests.support import make_df, read_records, collect_sorted, stored


def brute_force_staffing(teams: list[tuple], get_staff) -> list[tuple]:
    """Assign each seat in turn to the least-loaded eligible member.

    `teams` holds (period, team, pool, seats, held_through) tuples. `get_staff(period)` returns
    a mapping from member to (pool, capacity).
    """
    assignments, result = [], []
    for period, team, pool, seats, held_through in sorted(
        teams, key=lambda row: row[:3]
    ):
        staff = get_staff(period)
        for seat_no in range(1, seats + 1):
            active = (
                seat
                for seat in assignments
                if seat[2] == period or (seat[3] or period) >= period
            )
            load = Counter(member for member, *_ in active)
            team_members = {
                member for member, member_team, *_ in assignments if member_team == team
            }
            candidates = [
                (load[member], member)
                for member, (member_pool, capacity) in staff.items()
                if member_pool == pool
                and load[member] < capacity
                and member not in team_members
            ]
            prior_load, member = min(candidates, default=(None, None))
            assignments.append((member, team, period, held_through))
            result.append((team, pool, seat_no, period, member, prior_load))
    return sorted(result, key=lambda seat: seat[:3])


def seats_per_title(size: int) -> list[int]:
    shares = ((size - 1) * share for share in policy.TEAM_SHARES.values())
    seats = [max(1, int(share.to_integral_value(ROUND_HALF_EVEN))) for share in shares]
    while sum(seats) > size - 1 and max(seats) > 1:
        seats[seats.index(max(seats))] -= 1
    return seats


@pytest.mark.usefixtures("many_tasks")
def test_pool_sized_teams_have_no_duplicate_members(spark):
    rng = random.Random(2)
    member_pools = {
        f"m{n:02d}": pool
        for n, pool in enumerate(rng.sample("aaabbbbbbccccccccccc", 20))
    }
    roster = [(m, pool, rng.randint(1, 5), 1, 3) for m, pool in member_pools.items()]
    roster += [
        (m, rng.choice("abc"), rng.randint(1, 5), 3, None)
        for m in list(member_pools)[3:]
    ]
    teams = [
        (period, team * 10_000, pool, rng.randint(1, 5), end)
        for team in range(-6, 18)
        for period, end in [(rng.randint(1, 3), rng.choice([-1, 1, 1, 2, 3, None]))]
        for pool in "abcd"
    ]

    def get_staff(period):
        active = (
            entry for *entry, since, until in roster if since <= period < (until or 9)
        )
        return {member: (pool, capacity) for member, pool, capacity in active}

    assignments_df = assign_least_loaded(
        make_df(
            spark,
            "period int, team bigint, pool string, seats int, held_through int",
            teams,
        ),
        make_df(
            spark,
            "member string, pool string, capacity int, since int, until int",
            roster,
        ),
    )
    columns = "team pool seat_no period member prior_load".split()
    assert collect_sorted(assignments_df, *columns) == brute_force_staffing(
        teams, get_staff
    )


@pytest.mark.parametrize("firm", ["awkward", "small"])
def test_rolling_staffing_matches_brute_force(spark, request, tmp_path, firm):
    source = request.getfixturevalue(firm)
    sizes = get_target_team_sizes(source)
    history = read_records(source, "title_history")
    projects = {
        p.project_id: p for p in read_records(source, "project") if p.planned_start_date
    }
    end_dates = {
        project_id: p.actual_end_date or p.planned_end_date
        for project_id, p in projects.items()
    }
    teams = [
        (
            project.planned_start_date.replace(day=1),
            project_id,
            title,
            seats,
            end_dates[project_id],
        )
        for project_id, project in projects.items()
        for title, seats in enumerate(seats_per_title(sizes[project_id]), start=1)
    ]
    expected = brute_force_staffing(
        teams,
        lambda month: {p: (t, t) for p, t in get_staff_titles(history, month).items()},
    )
    assert collect_sorted(jobs.rolling_staffing(spark, source, tmp_path)) == expected

    assignments_df = stored(spark, tmp_path, "rolling_assignments")
    assert collect_sorted(
        assignments_df, "project_id", "consultant_id", "start_date", "end_date"
    ) == sorted(
        (
            project_id,
            consultant_id,
            projects[project_id].planned_start_date,
            end_dates[project_id],
        )
        for project_id, *_, consultant_id, _ in expected
        if consultant_id
    )
    open_seats = defaultdict(int)
    for project_id, *_, consultant_id, _ in expected:
        open_seats[project_id] += consultant_id is None
    assert (
        dict(collect_sorted(stored(spark, tmp_path, "rolling_open_seats")))
        == open_seats
    )

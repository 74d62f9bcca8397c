"""Test allocation of a daily capacity shared across projects.

Allocations must not exceed capacity or demand, or leave hours idle while eligible demand remains.
"""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest

from hourbook import jobs, policy
from hourbook.operators.sharing import allocate_capacity
from tests.brute_force import get_latest_records, get_loads_and_teams
from tests.support import make_df, read_records, collect_sorted, stored
from tests.worked import make_assignments, make_title_history, make_rows, lines, run_job

WEEKDAYS = [
    day for day in (date(2025, 1, n) for n in range(1, 32)) if day.weekday() < 5
]


def run_share_capacity(spark, capacity, links, demand, periods):
    return collect_sorted(
        allocate_capacity(
            make_df(spark, "supplier int, amount bigint", capacity),
            make_df(spark, "supplier int, consumer int", links),
            make_df(spark, "consumer int, period int, amount bigint", demand),
            periods,
        )
    )


def test_capacity_is_used_while_demand_remains_under_skew(spark, configured):
    rng = random.Random(5)
    capacity = [(supplier, rng.randint(1, 9)) for supplier in range(90)]
    links = {(rng.randrange(90), rng.randrange(60)) for _ in range(120)}
    links = sorted(links | {(0, n) for n in range(60)} | {(n, 0) for n in range(60)})
    demand = [
        (rng.randrange(65), rng.randrange(6), rng.randint(1, 30)) for _ in range(140)
    ]
    demand += [(0, 0, 150), (0, 3, 41)]
    allocations = run_share_capacity(spark, capacity, links, demand, 5)

    used, backlog = Counter(), Counter()
    for consumer, period, amount in demand:
        backlog.update({(consumer, p): amount for p in range(period, 5)})
    for supplier, consumer, period, amount in allocations:
        assert amount > 0 and (supplier, consumer) in links
        used[supplier, period] += amount
        backlog.subtract({(consumer, p): amount for p in range(period, 5)})
    assert min(backlog.values()) == 0
    for supplier, consumer in links:
        for period in range(5):
            idle = dict(capacity)[supplier] - used[supplier, period]
            assert idle == 0 or (idle > 0 and backlog[consumer, period] == 0)

    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configured(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 3}
    )
    assert (
        run_share_capacity(spark, capacity[::-1], links[::-1], demand[::-1], 5)
        == allocations
    )


def test_unused_hours_from_finished_project_are_reallocated(spark):
    start = "2024-06-01"
    daily_plan = run_job(
        spark,
        jobs.shared_capacity_plan,
        "work_date <= date'2025-01-07'",
        project=make_rows(
            "project_status", ("In Progress",), ("In Progress",), ("Completed",)
        ),
        project_team=make_assignments(
            *((project_id, "A", start, None) for project_id in (1, 1, 2, 3))
        ),
        title_history=make_title_history(("A", 3, start)),
        deliverable=make_rows(
            "project_id planned_start_date planned_hours",
            (1, start, 5),
            (2, start, 4),
            (2, "2025-01-04", 10),
            (2, None, 99),
            (3, start, 99),
        ),
        timesheet=lines(("B", 1, start, 3)),
    )
    assert daily_plan == [
        ("A", "2025-01-01", 7, 1, ((1, 2), (2, 4))),
        ("A", "2025-01-02", 7, 7, ()),
        ("A", "2025-01-03", 7, 7, ()),
        ("A", "2025-01-06", 7, 0, ((3, 7),)),
        ("A", "2025-01-07", 7, 4, ((3, 3),)),
    ]


@pytest.mark.parametrize("firm", ["awkward", "medium"])
def test_plan_respects_caps_and_demand_without_avoidable_idle_hours(
    spark, request, tmp_path, firm
):
    source = request.getfixturevalue(firm)
    projects = read_records(source, "project")
    active_projects = {
        p.project_id for p in projects if p.project_status == "In Progress"
    }
    hours_worked = Counter()
    projects_by_consultant = defaultdict(set)
    for line in read_records(source, "timesheet"):
        hours_worked[line.deliverable_id] += line.hours_worked or 0
    for project_id, team in get_loads_and_teams(source)[1].items():
        for consultant_id in team if project_id in active_projects else ():
            projects_by_consultant[consultant_id].add(project_id)
    open_deliverables = {
        d.deliverable_id: d
        for d in read_records(source, "deliverable")
        if d.project_id in active_projects
        and d.planned_hours is not None
        and d.planned_hours > hours_worked[d.deliverable_id]
    }
    remaining_hours = {
        key: d.planned_hours - hours_worked[key] for key, d in open_deliverables.items()
    }
    history = read_records(source, "title_history")
    titles = {
        consultant_id: row.title_level
        for consultant_id, row in get_latest_records(history).items()
    }

    plan = jobs.shared_capacity_plan(spark, source, tmp_path).collect()
    assert sorted(row[:2] for row in plan) == list(
        product(sorted(projects_by_consultant), WEEKDAYS)
    )
    completion_dates = {}
    for day in WEEKDAYS:
        rows = [row for row in plan if row.work_date == day]
        for key, hours in (entry for row in rows for entry in row.allocations):
            remaining_hours[key] -= hours
            assert hours > 0 and remaining_hours[key] >= 0
            completion_dates[key] = None if remaining_hours[key] else day
        for row in rows:
            eligible_ids = {
                key
                for key, deliverable in open_deliverables.items()
                if deliverable.project_id in projects_by_consultant[row.consultant_id]
                and (deliverable.planned_start_date or date.max) <= day
            }
            allocated_ids = [key for key, _ in row.allocations]
            assert allocated_ids == sorted(eligible_ids.intersection(allocated_ids))
            assert row.daily_cap == policy.DAILY_HOUR_CAPS.get(
                titles.get(row.consultant_id), 8
            )
            assert (
                row.idle_hours
                == row.daily_cap - sum(h for _, h in row.allocations)
                >= 0
            )
            assert not (
                row.idle_hours and any(remaining_hours[key] for key in eligible_ids)
            )

    demand_df = stored(spark, tmp_path, "capacity_plan_needs")
    assert collect_sorted(demand_df, "deliverable_id", "remaining_hours", "met_on") == [
        (key, remaining_hours[key], completion_dates.get(key))
        for key in sorted(remaining_hours)
    ]
    assert collect_sorted(stored(spark, tmp_path, "capacity_plan_lines")) == sorted(
        (row.consultant_id, key, row.work_date, hours)
        for row in plan
        for key, hours in row[-1]
    )

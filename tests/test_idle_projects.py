"""Tests for streaming idle project detection: state timeouts, late data and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from hourbook import jobs
from hourbook.streaming import read_idle_projects
from hourbook.streaming.idle_state import update_project_state
from hourbook.streaming.runner import TriggerConfig
from tests.support import (
    crash_before_marking,
    day,
    append_source_file,
    collect_sorted,
    stored,
)

# Projects with this start date can become idle on 1 May at the earliest.
START, DUE = "2024-01-01", day("2024-05-01")


@pytest.fixture
def source(tmp_path):
    """Three open projects and a completed one. Projects 2-4 have a deliverable with the same ID."""
    statuses = {1: "Not Started", 2: "In Progress", 3: "In Progress", 4: "Completed"}
    projects = [
        {"project_id": project_id, "project_status": status, "actual_start_date": START}
        for project_id, status in statuses.items()
    ]
    append_source_file(tmp_path / "in", "project", projects)
    append_source_file(tmp_path / "in", "deliverable", [(2, 2), (3, 3), (4, 4)])
    return tmp_path / "in"


def append_timesheet_line(source, deliverable_id, work_date, hours, recorded_at):
    append_source_file(
        source, "timesheet", [(1, "A", deliverable_id, work_date, hours, recorded_at)]
    )


def collect_announcements(spark, output):
    announcements = stored(spark, output, "idle_announcements")
    return collect_sorted(announcements, "project_id", "announced_on", "announcement")


def test_timeout_cancels_project_when_only_other_projects_receive_data(
    spark, source, tmp_path
):
    def wait_until(expected_cancelled: list[bool]):
        deadline = time.monotonic() + 180
        while [
            row[-1] for row in collect_sorted(read_idle_projects(spark, tmp_path))
        ] != expected_cancelled:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_timesheet_line(source, 3, "2024-02-01", 8, "2024-04-30 23:59")
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(every="1 second")
        future = pool.submit(
            jobs.stream_idle_projects, spark, source, tmp_path, pace=trigger
        )
        try:
            wait_until([False, False, False])
            append_timesheet_line(source, 4, "2024-05-01", 8, "2024-05-01")
            wait_until([True, True, False])
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_announcements(spark, tmp_path) == [
        (1, DUE, "cancelled"),
        (2, DUE, "cancelled"),
    ]


def test_late_data_retracts_cancellation_exactly_once_after_crash(
    spark, source, tmp_path, monkeypatch
):
    def run(as_of):
        return collect_sorted(
            jobs.stream_idle_projects(spark, source, tmp_path, day(as_of))
        )

    append_timesheet_line(source, 3, "2024-06-15", 8, "2024-03-01")
    assert run("2024-06-01") == [
        (project_id, 0, 0, DUE, True) for project_id in (1, 2, 3)
    ]
    append_timesheet_line(source, 2, "2024-02-01", 4, "2024-02-01")
    committed_batches = len(list((tmp_path / "idle_projects.log").glob("done-*")))
    with crash_before_marking(monkeypatch, f"done-{committed_batches}"):
        run("2024-07-01")
    append_timesheet_line(source, 2, "2024-06-20", -4, "2024-02-02")
    assert run("2024-07-01") == [
        (1, 0, 0, DUE, True),
        (2, 0, 2, day("2024-06-20"), True),
        (3, 8, 1, DUE, False),
    ]
    june, july = day("2024-06-01"), day("2024-07-01")
    assert collect_announcements(spark, tmp_path) == [
        (1, june, "cancelled"),
        (2, june, "cancelled"),
        (2, june, "withdrawn"),
        (2, july, "cancelled"),
        (3, june, "cancelled"),
        (3, july, "withdrawn"),
    ]


class FakeGroupState:
    """Test double for Spark's per-key GroupState."""

    exists, today, alarm = False, 0, None

    def getCurrentWatermarkMs(self):
        return self.today * 86_400_000

    def update(self, value):
        self.exists, self.get, self.alarm = True, value, None

    def setTimeoutTimestamp(self, moment):
        assert moment >= self.getCurrentWatermarkMs()
        self.alarm = moment


def test_daily_state_matches_brute_force_on_random_histories():
    for rng in map(random.Random, range(150)):
        start, state, lines, latest_output = (
            rng.randint(1, 9),
            FakeGroupState(),
            [],
            None,
        )
        for state.today in sorted(rng.sample(range(30), 20)):
            new_rows = [(rng.randrange(35), rng.choice([-1, 0, 1]), 1)] * rng.choice(
                [0, 0, 1, 2]
            )
            lines += new_rows
            new_rows += [] if state.exists else [(start, 0, 0)]
            if new_rows or (
                state.alarm and state.alarm < state.getCurrentWatermarkMs()
            ):
                batch = pd.DataFrame(
                    new_rows, columns=["day", "tenths", "lines"]
                ).assign(start=start)
                latest_output = next(
                    update_project_state((1,), [batch], state, idle_days=5),
                    latest_output,
                )
            if state.today >= start:
                days = range(start + 6, state.today + 1)
                idle_days = [
                    d
                    for d in days
                    if sum(tenths for work_day, tenths, _ in lines if work_day <= d)
                    == 0
                ]
                tenths_to_date = [
                    tenths for work_day, tenths, _ in lines if work_day <= state.today
                ]
                first_idle_day = min(idle_days, default=None)
                expected = [
                    sum(tenths_to_date),
                    len(tenths_to_date),
                    first_idle_day,
                    state.today in idle_days,
                ]
                assert latest_output.iloc[0, 2:6].tolist() == expected

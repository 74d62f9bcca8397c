"""Tests for as-of joins and recurrences on skewed data with a hot key too large for one task."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import least, lit

from hourbook import jobs
from hourbook.operators import ordered
from hourbook.operators.recurrences import Recurrence, solve_linear_recurrences
from hourbook.operators.temporal import as_of_scan
from tests.support import assert_same, make_df, collect_sorted, stored
from tests.worked import make_rows, run_job

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_scan_matches_binary_search_and_splits_hot_key(
    spark, medium, monkeypatch, inclusive
):
    # Assign half of the events to one user, and truncate timestamps to the hour to create ties.
    events = stored(spark, medium, "events").selectExpr(
        "event_id",
        "case when event_id % 2 = 0 then -1 when event_id % 97 != 0 then user_id end as user_id",
        "if(event_id % 5 < 2, ts - make_dt_interval(0, 0, minute(ts), extract(second from ts)),"
        " if(event_id % 89 = 0, null, ts)) as ts",
        "if(event_id % 7 = 0, null, event_type) as kind",
        "event_id % 11 - 3 as points",
    )
    history = events.filter("event_id % 3 != 0")
    probes = events.filter("event_id % 3 = 0").selectExpr(
        "event_id as id", "user_id", "ts as at"
    )
    slices = []
    original_sorted_slices = ordered.sorted_slices
    monkeypatch.setattr(
        ordered,
        "sorted_slices",
        lambda *args: slices.append(original_sorted_slices(*args)) or slices[0],
    )
    order_cols = ["ts", "event_id"]
    latest_cols = ["event_id", "kind"]
    result = as_of_scan(
        probes,
        history,
        ["user_id"],
        "at",
        order_cols,
        latest_cols,
        ["points"],
        inclusive,
    )

    history_by_user, expected = defaultdict(list), []
    for entry in (
        history.dropna(subset=["user_id", "ts"]).orderBy("ts", "event_id").collect()
    ):
        history_by_user[entry.user_id].append(entry)
    for row in probes.collect():
        user_history = history_by_user[row.user_id]
        search = bisect_right if inclusive else bisect_left
        prior_events = user_history[
            : search(user_history, row.at or datetime.min, key=lambda entry: entry.ts)
        ]
        latest = (
            (prior_events[-1].event_id, prior_events[-1].kind)
            if prior_events
            else (None, None)
        )
        expected.append((*row, *latest, sum(entry.points for entry in prior_events)))
    assert collect_sorted(result) == sorted(expected)
    hot_key_counts = dict(
        slices[0].filter("user_id = -1").groupBy("_block").count().collect()
    ).values()
    assert max(hot_key_counts) < sum(hot_key_counts) / 2


@pytest.mark.parametrize("by", [[], ["series"]])
def test_recurrences_match_sequential_loop_across_tasks_and_batches(
    spark, configured, by
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    rng, clock, rows = random.Random(8), 0, []
    for step in range(20_000):
        clock += rng.choice([0, 0, 1, 7, 10**9 * (step % 9000 == 0)])
        series = rng.choice(["hot"] * 8 + [None, "a", "z"])
        rows.append(
            (step, series, clock, rng.choice([None, *range(1, 9)]), rng.uniform(0, 1.9))
        )
    recurrences = {
        "total": Recurrence("value"),
        "slow": Recurrence("value", 0.5, period=50_000),
        "varying": Recurrence("value", least("factor", lit(1))),
    }
    df = make_df(
        spark, "step int, series string, clock bigint, value int, factor double", rows
    )

    expected, state_by_series = [], {}
    for step, series, clock, value, factor in rows:
        prev_clock, total, slow, varying = state_by_series.get(
            series if by else 0, (clock, 0, 0.0, 0.0)
        )
        decayed = total, slow * 0.5 ** ((clock - prev_clock) / 50_000)
        new_values = [
            n + (value or 0)
            for n in (*decayed, varying * min(factor, 1) ** (clock - prev_clock))
        ]
        state_by_series[series if by else 0] = clock, *new_values
        expected.append((step, *new_values))
    result = solve_linear_recurrences(
        df.repartition(5), recurrences, ["step"], by, "clock"
    )
    assert dict(result.dtypes)["total"] == "bigint"
    assert_same(collect_sorted(result, "step", *recurrences), expected)


def test_recurrence_advances_one_step_per_row_without_time_column(spark):
    steps = spark.range(3000).withColumn("value", lit(2**50 + 1))
    recurrences = {"sum": Recurrence("value"), "swing": Recurrence(lit(1), -1)}
    assert collect_sorted(
        solve_linear_recurrences(steps, recurrences, ["id"]), "id", *recurrences
    ) == [(n, (n + 1) * (2**50 + 1), 1 - n % 2) for n in range(3000)]


def test_expense_context_includes_only_work_recorded_by_end_of_day(spark):
    timesheet = make_rows(
        "consultant_id deliverable_id hours_worked recorded_at",
        ("A", 7, 8, "2019-01-01"),
        ("B", 7, -3, "2024-03-01 23:59:59.999999"),
        (None, 7, 1, "2024-03-01 23:59:59.999999"),
        ("C", 7, None, "2024-03-01 23:59:59.999999"),
        ("D", 7, 5, "2024-03-02"),
        ("E", None, 5, "2019-01-01"),
    )
    expense_values = (
        (7, "2024-02-29"),
        (7, "2024-03-01"),
        (7, None),
        (None, "2024-03-01"),
    )
    expenses = make_rows("deliverable_id expense_date", *expense_values)
    source = {"timesheet": timesheet, "project_expense": expenses}
    assert run_job(spark, jobs.expense_work_context, **source) == [
        (1, 8, 1, "A", "2019-01-01 00:00:00"),
        (2, 6, 3, None, "2024-03-01 23:59:59.999999"),
        (3, 0, None, None, None),
        (4, 0, None, None, None),
    ]


def test_hours_decay_with_thirty_day_half_life(spark):
    timesheet = make_rows(
        "deliverable_id hours_worked recorded_at",
        (1, 8, "2024-01-01"),
        (2, 4, "2024-01-01"),
        (1, -5, "2024-01-02"),
        (3, 7, "2024-01-15"),
        (1, 1, "2024-03-01"),
    )
    deliverable = make_rows("project_id", (10,), (10,), (20,))
    assert run_job(
        spark, jobs.project_work_pace, timesheet=timesheet, deliverable=deliverable
    ) == [
        (1, 10, 8, 8),
        (2, 10, 12, 12),
        (4, 20, 7, 7),
        (5, 10, 4, 13),
    ]


def test_overflow_in_one_series_does_not_affect_others(spark, many_tasks):
    series = {
        0: [1.0] * 90,
        1: [2.0] * 3,
        2: [float("nan"), 1.0],
        3: [0.0] * 90 + [5.0],
    }
    rows = [
        (key, step, value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    df = make_df(spark, "key int, at int, value double", rows)
    result = solve_linear_recurrences(
        df, {"total": Recurrence("value", 1e100)}, ["at"], ["key"]
    )
    actual = [total for *_, total in collect_sorted(result, "key", "at", "total")]
    expected = []
    for _, step, value in rows:
        expected.append(value + 1e100 * expected[-1] if step else value)
    assert actual == pytest.approx(expected, nan_ok=True)

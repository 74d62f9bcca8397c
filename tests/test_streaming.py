"""Streaming results must match batch results regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourbook import jobs, streaming
from hourbook.sources.schemas import SCHEMAS
from hourbook.sources.storage import scratch_folder
from hourbook.streaming.runner import TriggerConfig
from tests.support import (
    assert_matches_sql,
    crash_before_marking,
    day,
    append_source_file,
    collect_sorted,
    stored,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
STREAMED_TABLES = ["timesheet", "payroll", "staff_event", "survey_answer"]
UPDATING_JOBS = [
    jobs.stream_burn_up,
    jobs.stream_daily_hours,
    jobs.stream_monthly_non_billable,
    jobs.stream_staff_changes,
    jobs.stream_survey_scores,
    jobs.stream_timesheet_ingest,
]
READERS = {
    jobs.stream_burn_up: streaming.read_burn_up,
    jobs.stream_daily_hours: streaming.read_daily_hours,
    jobs.stream_monthly_non_billable: streaming.read_monthly_non_billable,
    jobs.stream_staff_changes: streaming.read_current_staff,
    jobs.stream_survey_scores: streaming.read_survey_scores,
    jobs.stream_timesheet_ingest: streaming.read_ingest_receipts,
}


def append_source_third(dataset_dir: str, source: Path, split_index: int) -> None:
    """Append a shuffled third of each streamed table, plus the static tables for the first split."""
    for name in SCHEMAS:
        table = pq.read_table(f"{dataset_dir}/{name}.parquet")
        if name in STREAMED_TABLES:
            shuffled_indices = random.Random(9).sample(range(len(table)), len(table))
            append_source_file(
                source, name, table.take(shuffled_indices[split_index::3])
            )
        elif split_index == 0:
            append_source_file(source, name, table)


@pytest.mark.parametrize("job", [*UPDATING_JOBS, jobs.stream_idle_projects])
def test_stream_matches_batch_result_after_replay_and_new_files(
    spark, awkward, tmp_path, job
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    append_source_third(awkward, source, 0)
    append_source_third(awkward, source, 1)
    job(spark, source, output, pace=ONE_FILE_PER_BATCH)
    # Delete the last commit so Spark treats that micro-batch as incomplete and replays it.
    last_batch_id = max(
        int(commit.name) for commit in output.glob("checkpoints/*/commits/[0-9]*")
    )
    commits = list(output.glob(f"checkpoints/*/commits/*{last_batch_id}*"))
    assert last_batch_id > 0
    for commit in commits:
        commit.unlink()
    append_source_third(awkward, source, 2)
    assert_matches_sql(
        job(spark, source, output, pace=ONE_FILE_PER_BATCH), job, awkward
    )


@pytest.mark.parametrize("job", UPDATING_JOBS)
def test_small_batch_writes_incrementally_and_cleans_up_scratch_dirs(
    spark, small, tmp_path, job
):
    def list_data_files():
        return {
            file for file in output.rglob("part-*.parquet") if ".log" not in str(file)
        }

    source = tmp_path / "source"
    output = tmp_path / "output"
    scratch_dir = Path(scratch_folder(spark, "probe").removeprefix("file:")).parent
    initial_step_dirs = set(scratch_dir.glob("step-*"))
    append_source_third(small, source, 0)
    initial_rows = collect_sorted(job(spark, source, output))
    initial_files = list_data_files()

    key, now = 10**9, "2025-02-03"
    append_source_file(source, "timesheet", [(key, "C0001", 1, now, 1, now)])
    append_source_file(source, "payroll", [(key, "C0001", 1, now)])
    append_source_file(
        source, "staff_event", [(key, "C0001", "Promotion", now, 2, 1, now)]
    )
    append_source_file(
        source,
        "survey_answer",
        [(key + n, 1, "00000", f"Q{n}", "5", now) for n in (1, 2)],
    )
    assert collect_sorted(job(spark, source, output)) != initial_rows
    assert initial_files < list_data_files()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files() - initial_files
        )
        <= 3
    )
    assert set(scratch_dir.glob("step-*")) == initial_step_dirs


def test_settled_hours_match_batch_result_when_backlog_is_read_file_by_file(
    spark, awkward, tmp_path
):
    for split_index in range(3):
        append_source_third(awkward, tmp_path, split_index)
    daily_df = jobs.stream_settled_hours(spark, tmp_path, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(daily_df, jobs.stream_settled_hours, awkward)
    expected_line_count = stored(spark, awkward, "timesheet").count()
    assert sum(row.line_count for row in daily_df.collect()) == expected_line_count


def test_status_changes_are_emitted_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    append_source_file(
        source, "deliverable", [{"deliverable_id": 1, "planned_hours": 10}]
    )

    def append_and_run(key, work_date, hours):
        append_source_file(
            source, "timesheet", [(key, "C0001", 1, work_date, hours, "2024-06-01")]
        )
        return jobs.stream_burn_up(spark, source, output).first()

    append_and_run(1, "2024-03-05", 6)
    with crash_before_marking(monkeypatch, "done-1", occurrence=2):
        append_and_run(2, "2024-03-09", 6)
    assert append_and_run(3, "2024-03-01", 4).reached_date == day("2024-03-05")
    assert append_and_run(4, "2024-03-10", -7).actual_hours == 9
    changes_df = stored(spark, output, "status_changes")
    assert collect_sorted(
        changes_df, "batch_id", "previous_status", "deliverable_status"
    ) == [
        (0, "Not Started", "In Progress"),
        (1, "In Progress", "Completed"),
        (3, "Completed", "In Progress"),
    ]


def test_lines_are_late_only_after_thirty_days(spark, tmp_path):
    line = ("C0001", 1, "2024-03-01", 8)
    append_source_file(
        tmp_path / "in",
        "timesheet",
        [(1, *line, "2024-03-31 23:59"), (2, *line, "2024-04-01")],
    )
    assert collect_sorted(
        jobs.stream_daily_hours(spark, tmp_path / "in", tmp_path), "line_count"
    ) == [(1,)]
    assert collect_sorted(stored(spark, tmp_path, "late_lines"), "timesheet_id") == [
        (2,)
    ]


def test_invalid_rows_are_quarantined_with_reject_reason(spark, awkward, tmp_path):
    def get_reject_reasons(table):
        return {
            reason
            for (reason,) in collect_sorted(
                stored(spark, tmp_path, table), "reject_reason"
            )
        }

    jobs.stream_staff_changes(spark, awkward, tmp_path)
    jobs.stream_timesheet_ingest(spark, awkward, tmp_path)
    assert get_reject_reasons("unusable_staff_events") == {
        "missing_consultant",
        "missing_date",
        "unknown_event_type",
    }
    assert get_reject_reasons("quarantined_timesheet") == {
        "missing_value",
        "unknown_consultant",
        "unknown_deliverable",
    }


def test_day_is_settled_once_and_late_lines_are_quarantined(
    spark, tmp_path, monkeypatch
):
    def append_and_run(*lines):
        append_source_file(
            tmp_path / "in",
            "timesheet",
            [(key, "A", 1, date, 4, ts) for key, date, ts in lines],
        )
        daily_df = jobs.stream_settled_hours(spark, tmp_path / "in", tmp_path)
        return collect_sorted(daily_df, "work_date", "day_status", "line_count")

    jan_1, feb_1 = "2024-01-01", "2024-02-01"
    assert append_and_run((1, jan_1, jan_1), (2, jan_1, "2024-01-31")) == [
        (day(jan_1), "open", 2)
    ]
    with crash_before_marking(monkeypatch, "published_1"):
        append_and_run((3, feb_1, feb_1))
    rows_after_crash = collect_sorted(
        streaming.read_settled_hours(spark, tmp_path), "work_date", "day_status"
    )
    assert rows_after_crash == [(day(jan_1), "open"), (day(feb_1), "open")]
    assert append_and_run(
        (4, jan_1, jan_1), (5, feb_1, "2024-06-01"), (6, None, feb_1)
    ) == [
        (None, "set_aside", 1),
        (day(jan_1), "set_aside", 1),
        (day(jan_1), "settled", 2),
        (day(feb_1), "open", 1),
        (day(feb_1), "set_aside", 1),
    ]
    assert collect_sorted(stored(spark, tmp_path, "settled_hours"), "total_hours") == [
        (8,)
    ]
    assert collect_sorted(
        stored(spark, tmp_path, "set_aside_lines"), "timesheet_id", "reject_reason"
    ) == [
        (4, "day_settled"),
        (5, "too_late"),
        (6, "missing_value"),
    ]


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    def append_batch(batch_id):
        append_source_file(
            tmp_path / "in",
            "timesheet",
            [(batch_id, "C0001", 1, "2024-03-01", 4, "2024-03-01")],
        )

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"checkpoints/daily_hours/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    append_batch(0)
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(every="1 second")
        future = pool.submit(
            jobs.stream_daily_hours, spark, tmp_path / "in", tmp_path, pace=trigger
        )
        try:
            wait_for_commit(0)
            append_batch(1)
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted(future.result(), "total_hours", "line_count") == [(8, 2)]


@pytest.mark.parametrize("job", READERS)
def test_output_table_is_readable_while_stream_runs(spark, awkward, tmp_path, job):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, awkward, tmp_path, pace=TriggerConfig(every="1 second")
        )
        try:
            deadline = time.monotonic() + 180
            while not list(tmp_path.glob("checkpoints/*/commits/0")):
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.1)
            assert_matches_sql(READERS[job](spark, tmp_path), job, awkward)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()


def test_far_future_timestamp_does_not_advance_watermark(spark, tmp_path):
    def append_and_run(key, work_date):
        append_source_file(
            tmp_path / "in", "timesheet", [(key, "A", 1, work_date, 4, work_date)]
        )
        daily_df = jobs.stream_settled_hours(
            spark, tmp_path / "in", tmp_path, today=day("2024-03-01")
        )
        return collect_sorted(daily_df, "work_date", "day_status")

    append_and_run(1, "2042-03-01")
    day_statuses = append_and_run(2, "2024-03-02")
    assert day_statuses == [
        (day("2024-03-02"), "open"),
        (day("2042-03-01"), "set_aside"),
    ]
    assert (
        stored(spark, tmp_path, "set_aside_lines").first().reject_reason
        == "future_stamp"
    )


def test_isolated_timestamp_advances_watermark_only_when_confirmed_by_another_line(
    spark, tmp_path
):
    def append_and_run(*work_dates):
        append_source_file(
            tmp_path / "in",
            "timesheet",
            [(0, "A", 1, date, 4, date) for date in work_dates],
        )
        daily_df = jobs.stream_settled_hours(spark, tmp_path / "in", tmp_path)
        return [
            status for _, status in collect_sorted(daily_df, "work_date", "day_status")
        ]

    assert append_and_run("2022-03-01", "2023-03-01", "2024-03-01") == ["open"] * 3
    assert append_and_run("2022-03-02") == ["open"] * 4
    assert append_and_run("2023-03-31") == ["settled"] * 2 + ["open"] * 3
    result_df = streaming.read_settled_hours(spark, tmp_path)
    assert_matches_sql(result_df, jobs.stream_settled_hours, tmp_path / "in")


def test_ingest_compacts_only_small_files_from_current_run(spark, tmp_path):
    def ingest(days):
        for n in days:
            append_source_file(
                source, "timesheet", [(n, "A", 1, f"2024-03-{n:02d}", 8, "2024-04-01")]
            )
        jobs.stream_timesheet_ingest(
            spark, source, tmp_path, ONE_FILE_PER_BATCH, files_per_merge=3
        )
        return set(table_dir.glob("part-*"))

    source = tmp_path / "in"
    table_dir = tmp_path / "warehouse/CONSULTANT_DELIVERABLE"
    append_source_file(source, "consultant", [("A",)])
    append_source_file(source, "deliverable", [(1,)])
    initial_files = ingest([1])
    final_files = ingest([2, 3, 4])
    assert initial_files < final_files and len(final_files - initial_files) == 1
    assert collect_sorted(spark.read.parquet(str(table_dir)), "TIMESHEET_ID") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert jobs.compact_timesheet(spark, source, tmp_path).first().files == len(
        final_files
    )

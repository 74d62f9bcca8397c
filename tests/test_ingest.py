"""Tests that streaming ingest limits the lines per task without changing which lines are stored."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourbook import jobs
from hourbook.sources import tables
from hourbook.sources.schemas import SCHEMAS
from hourbook.streaming import ingest
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    day,
    append_source_file,
    get_physical_plan,
    collect_sorted,
)

MARCH, APRIL = "2024-03-01", "2024-04-01"


@pytest.fixture
def source(tmp_path):
    append_source_file(
        tmp_path / "in", "consultant", [(consultant,) for consultant in "AABCDEFGH"]
    )
    append_source_file(tmp_path / "in", "deliverable", [(1,)])
    return tmp_path / "in"


@pytest.fixture
def arrive(spark, source, tmp_path):
    """Append and ingest a source file, then return the cumulative receipts."""

    def run(lines):
        append_source_file(source, "timesheet", lines)
        return jobs.stream_timesheet_ingest(spark, source, tmp_path)

    return run


@pytest.fixture
def table(tmp_path):
    return tmp_path / "warehouse/CONSULTANT_DELIVERABLE"


def make_distinct_lines(keys: range) -> list[tuple]:
    return [
        (n, "ABCDEFGH"[n % 8], 1, day(MARCH) - timedelta(n // 8), 8, APRIL)
        for n in keys
    ]


def test_task_count_scales_with_batch_size_and_files_are_sorted_by_date(
    arrive, source, table, monkeypatch
):
    monkeypatch.setattr(ingest, "_LINES_PER_TASK", 100, raising=False)
    for keys in (range(400), range(200, 1400)):
        assert_matches_sql(
            arrive(make_distinct_lines(keys)), jobs.stream_timesheet_ingest, source
        )
        for file in table.glob("part-*"):
            work_dates = pq.read_table(file)["WORK_DATE"].to_pylist()
            assert len(work_dates) <= 150 and work_dates == sorted(work_dates)


def test_hot_key_is_deduplicated_before_shuffle(spark, arrive, table, monkeypatch):
    original_first_entries = ingest._first_entries
    shuffle_input_counts = []

    def spy_first_entries(lines, *args):
        shuffle_input_counts.append(lines.count())
        return original_first_entries(lines, *args)

    monkeypatch.setattr(ingest, "_LINES_PER_TASK", 100, raising=False)
    monkeypatch.setattr(ingest, "_first_entries", spy_first_entries)
    lines = make_distinct_lines(range(200))
    arrive([(key, *lines[0][1:]) for key in range(1000, 2000)] + lines)
    assert collect_sorted(spark.read.parquet(str(table)), "TIMESHEET_ID") == [
        (n,) for n in range(200)
    ]
    assert shuffle_input_counts == [200]


@pytest.mark.parametrize("lines_per_task", [3, 500_000])
def test_handles_null_ids_duplicate_ids_and_empty_files(
    spark, arrive, table, monkeypatch, lines_per_task
):
    monkeypatch.setattr(ingest, "_LINES_PER_TASK", lines_per_task, raising=False)
    lines = [
        (None, "A", 1, MARCH, 1, MARCH),
        (5, "A", 1, MARCH, 1, APRIL),
        (6, "A", 1, MARCH, 1, MARCH),
        (5, "A", 1, MARCH, 2, None),
        (None, "B", 1, MARCH, 3, APRIL),
        (7, None, 1, MARCH, 1, APRIL),
        (8, "C", 1, None, 1, APRIL),
    ]
    assert collect_sorted(arrive([])) == []
    assert collect_sorted(arrive(lines[-1:])) == [("undated", 0, 0, 1, 0)]
    assert collect_sorted(arrive(lines * 2)) == [
        ("2024-03", 3, 6, 2, 7),
        ("undated", 0, 0, 3, 0),
    ]
    assert collect_sorted(arrive(lines)) == [
        ("2024-03", 3, 6, 3, 12),
        ("undated", 0, 0, 4, 0),
    ]
    stored_df = spark.read.parquet(str(table))
    assert collect_sorted(
        stored_df.selectExpr("HOURS_WORKED", "TIMESHEET_ID", "date(RECORDED_AT)")
    ) == [
        (1, 5, day(APRIL)),
        (2, 5, None),
        (3, None, None),
    ]


def test_handles_invalid_line_dated_after_year_9999(arrive):
    # Synthetic line with a deliberately out-of-range date.
    lines = make_arrow_table(SCHEMAS["timesheet"], [(1, "nobody", 1, None, 8, APRIL)])
    out_of_range_date = pa.array([3_000_000], pa.date32())
    assert collect_sorted(
        arrive(lines.set_column(3, "work_date", out_of_range_date))
    ) == [("+10183-09", 0, 0, 1, 0)]


@pytest.mark.parametrize(("room", "is_sorted"), [(0, False), (1 << 20, True)])
def test_compaction_avoids_shuffle_and_sorts_only_within_size_limit(
    spark, tmp_path, monkeypatch, room, is_sorted
):
    original_write_table = tables.write_table
    plans = []

    def spy_write_table(df, path):
        plans.append(get_physical_plan(df))
        return original_write_table(df, path)

    monkeypatch.setattr(tables, "_SORTED_FILE_BYTES", room, raising=False)
    monkeypatch.setattr(tables, "write_table", spy_write_table)
    numbers = tables.KeyedTable(
        spark, f"{tmp_path}/numbers", "id bigint", ["id"], shared=True
    )
    for start in range(3):
        numbers.append(spark.range(start, 30, 3, numPartitions=1))
    numbers.merge_small_files(["id"], 3)
    assert len(numbers.read().inputFiles()) == 1
    assert collect_sorted(numbers.read()) == [(n,) for n in range(30)]
    assert "Exchange" not in plans[-1] and ("Sort [" in plans[-1]) == is_sorted

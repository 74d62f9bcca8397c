"""Jobs that track a folder with a file ledger read only changed files and match a full rebuild."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf
from pyspark.sql.types import StructType

from hourbook import jobs
from hourbook.plans.warehouse.file_sync import LINES, MONTHLY_HOURS
from hourbook.sources.schemas import SCHEMAS
from hourbook.sources.tables import KeyedTable, LayeredTable
from hourbook.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    crash_before_marking,
    day,
    collect_sorted,
    tables,
)

MARCH = "2024-03-05"
APRIL = "2024-04-05"
MAY = "2024-05-05"


class TimesheetSourceFolder:
    """A source folder of timesheet files, with an in-memory copy of their contents."""

    def __init__(self, folder: Path):
        self.folder, self.files = folder, {}

    def put(self, name: str, *lines: tuple) -> None:
        """Write a timesheet file from (line ID, consultant ID, work date, hours) tuples."""
        self.files[name] = [
            (key, consultant, 1, work_date, hours, MAY)
            for key, consultant, work_date, hours in lines
        ]
        self._path(name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS["timesheet"], self.files[name]), self._path(name)
        )

    def withdraw(self, name: str) -> None:
        del self.files[name]
        self._path(name).unlink()

    def make_unreadable(self, name: str) -> None:
        """Corrupt a test file so that reading it fails, preserving its size and mtime."""
        original_stat = self._path(name).stat()
        self._path(name).write_bytes(b"?" * original_stat.st_size)
        os.utime(
            self._path(name), ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )

    def lines(self) -> list[tuple]:
        return [line for lines in self.files.values() for line in lines]

    def totals(self) -> list[tuple]:
        totals = Counter()
        for _, consultant, _, work_date, hours, _ in self.lines():
            if None not in (consultant, work_date, hours):
                totals[consultant, day(work_date).replace(day=1)] += hours
        return sorted((*key, hours) for key, hours in totals.items())

    def _path(self, name: str) -> Path:
        return self.folder / "timesheet.parquet" / f"{name}.parquet"


@pytest.fixture
def inbox(tmp_path):
    return TimesheetSourceFolder(tmp_path / "in box")


@pytest.fixture
def sync(spark, inbox, tmp_path):
    """Run the sync, assert that both tables match the source folder, and return the receipt."""
    warehouse = Warehouse(spark, f"{tmp_path}/out/warehouse")

    def run(**options):
        receipt = jobs.sync_timesheet_files(
            spark, inbox.folder, tmp_path / "out", **options
        )
        expected_df = tables(spark, timesheet=inbox.lines())["timesheet"]
        assert collect_sorted(warehouse.read(LINES).drop("FILE_KEY")) == collect_sorted(
            expected_df
        )
        totals = warehouse.read(MONTHLY_HOURS).select(
            "CONSULTANT_ID", "MONTH_START", "TOTAL_HOURS"
        )
        assert collect_sorted(totals) == inbox.totals()
        return tuple(receipt.first())

    run.database = warehouse.database
    return run


@pytest.fixture
def summarize(spark, inbox, tmp_path):
    def run():
        summary = jobs.monthly_hours_incremental(spark, inbox.folder, tmp_path / "out")
        assert (
            collect_sorted(summary, "consultant_id", "month_start", "total_hours")
            == inbox.totals()
        )

    return run


def test_sync_detects_file_changes_without_reading_unchanged_files(
    spark, inbox, sync, tmp_path
):
    inbox.put("q1/a [1]", (1, "A", MARCH, 8), (1, "A", MARCH, 8), (2, None, MARCH, 1))
    inbox.put("q2/b", (3, "A", APRIL, 4), (4, "B", APRIL, 2))
    inbox.put("c", (5, "B", MAY, 3))
    inbox.put("empty")
    assert sync(files_per_step=3) == (4, 0, 6, 0)

    march_partition = tmp_path / "out/warehouse/MONTHLY_HOURS/MONTH_START=2024-03-01"
    files_before = set(march_partition.iterdir())
    inbox.make_unreadable("q1/a [1]")
    inbox.put("q2/b", (3, "A", APRIL, 4), (6, "A", APRIL, -4), (7, "C", APRIL, None))
    inbox.withdraw("c")
    assert sync() == (1, 2, 3, 3)
    spark.sql(f"DROP TABLE {sync.database}.{LINES}")
    assert sync() == (0, 0, 0, 0)
    assert set(march_partition.iterdir()) == files_before

    for name in list(inbox.files):
        inbox.withdraw(name)
    assert sync() == (0, 3, 0, 6)


@pytest.mark.parametrize("step", [("done-1", 1), ("saved-1", 1), ("done-1", 2)])
def test_sync_recovers_from_crash_when_source_changes_again(
    inbox, sync, monkeypatch, step
):
    inbox.put("a", (1, "A", MARCH, 8))
    sync()
    inbox.put("a", (1, "A", APRIL, 7), (2, "A", APRIL, 1))
    inbox.put("b", (3, "B", APRIL, 2))
    with crash_before_marking(monkeypatch, *step):
        sync()
    inbox.withdraw("b")
    sync()


def test_changed_lines_are_summed_and_counted_in_one_pass(
    spark, inbox, tmp_path, monkeypatch
):
    original_accumulate = KeyedTable.accumulate

    def corrupt_copy_and_accumulate(*args):
        # Corrupt the copied file so that any later read of its lines fails.
        (copied_file,) = (tmp_path / "out/warehouse" / LINES).glob("*/part-*")
        copied_file.write_bytes(b"?" * copied_file.stat().st_size)
        original_accumulate(*args)

    monkeypatch.setattr(KeyedTable, "accumulate", corrupt_copy_and_accumulate)
    inbox.put("a", (1, "A", MARCH, 8), (2, None, MARCH, 1))
    receipt = jobs.sync_timesheet_files(spark, inbox.folder, tmp_path / "out")
    assert collect_sorted(receipt) == [(1, 0, 2, 0)]


def test_row_counts_include_incomplete_and_duplicate_lines(spark, inbox, sync):
    inbox.put("empty")
    assert sync() == (1, 0, 0, 0)
    incomplete = [
        (2, "A", MARCH, None),
        (3, "B", MAY, None),
        (4, "A", None, 1),
        (5, None, MAY, 1),
    ]
    inbox.put("a", *incomplete, (None, None, None, None))
    assert sync() == (1, 0, 5, 0)
    inbox.put(
        "a", *incomplete, (1, "A", MARCH, 8), (1, "A", MARCH, 8), (6, "", APRIL, 0)
    )
    assert sync() == (1, 1, 7, 5)
    totals = spark.table(f"{sync.database}.{MONTHLY_HOURS}")
    assert collect_sorted(totals, "CONSULTANT_ID", "LINE_COUNT") == [("", 1), ("A", 2)]


def test_completed_step_is_not_reread(inbox, sync, monkeypatch):
    inbox.put("a", (1, "A", MARCH, 8))
    sync()
    original_read, read_calls = LayeredTable.read, []

    def spy_read(*args):
        read_calls.append(args)
        return original_read(*args)

    monkeypatch.setattr(LayeredTable, "read", spy_read)
    assert sync() == (0, 0, 0, 0)
    # Two ledger reads: one to compare with the folder, one with the attached partitions.
    assert len(read_calls) == 2


def test_target_partitions_are_computed_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hourbook.sources.warehouse._PARTITIONS_PER_STATEMENT", 2)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_database()
    warehouse.create_partitioned_table("T", StructType.fromDDL("n int, part bigint"))
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("long")
    def halve(number):
        udf_calls.add(1)
        return number // 2

    for start in (0, 4):
        target_partitions = spark.range(start, start + 6).select(
            halve("id").alias("part")
        )
        warehouse.attach_only("T", target_partitions)
    attached_partitions = spark.sql(f"SHOW PARTITIONS {warehouse.database}.T")
    assert collect_sorted(attached_partitions) == [
        ("part=2",),
        ("part=3",),
        ("part=4",),
    ]
    assert udf_calls.value == 12


def test_monthly_summary_reads_only_new_files(inbox, summarize):
    inbox.put("a", (1, "A", MARCH, 8))
    summarize()
    inbox.make_unreadable("a")
    summarize()
    inbox.put("b", (2, "A", MARCH, 2), (3, "B", APRIL, 1))
    summarize()


def test_monthly_summary_reflects_replaced_and_deleted_files(
    inbox, summarize, tmp_path
):
    inbox.put("a", (1, "A", MARCH, 8), (2, "A", APRIL, 4))
    inbox.put("b", (3, "A", MAY, 1))
    summarize()
    march_partition = tmp_path / "out/monthly_hours.parquet/month_start=2024-03-01"
    files_before = set(march_partition.iterdir())
    inbox.put("a", (1, "A", MARCH, 8), (2, "B", APRIL, 4))
    inbox.withdraw("b")
    summarize()
    assert set(march_partition.iterdir()) == files_before


def test_month_is_restated_without_reading_unchanged_files(inbox, summarize):
    inbox.put("a", (1, "A", MARCH, 8), (2, "B", APRIL, 4))
    inbox.put("b", (3, "A", MARCH, 1))
    inbox.put("c", (4, None, MAY, 1))
    path = inbox.folder / "timesheet.parquet/b.parquet"
    original_stat = path.stat()
    summarize()
    inbox.make_unreadable("a")
    for name in "cb":
        inbox.withdraw(name)
        summarize()
    inbox.put("b", (3, "A", MARCH, 1))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    inbox.put("d", (5, "A", MARCH, 2))
    summarize()
    inbox.put("d", (5, "A", MARCH, 3), (6, "B", APRIL, 1))
    summarize()


@pytest.mark.parametrize("step", [("done-1", 1), ("done-1", 2), ("merged-1", 1)])
def test_summary_counts_each_file_exactly_once_after_crash(
    inbox, summarize, monkeypatch, step
):
    inbox.put("a", (1, "A", MARCH, 8))
    summarize()
    inbox.put("b", (2, "A", MARCH, 2))
    with crash_before_marking(monkeypatch, *step):
        summarize()
    inbox.put("c", (3, "A", MARCH, 1))
    summarize()


def test_in_memory_source_is_reconciled_with_summary(spark, tmp_path):
    arrivals = [(8, MAY), (2, "2025-01-01"), (1, MAY)]
    lines = [(key, "A", 1, MARCH, *arrival) for key, arrival in enumerate(arrivals)]
    for count, total in enumerate([8, 10, 11, 11], start=1):
        source = tables(spark, timesheet=lines[:count])
        summary = jobs.monthly_hours_incremental(spark, source, tmp_path)
        assert collect_sorted(summary, "total_hours") == [(total,)]

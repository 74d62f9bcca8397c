"""Test read/write round trips and crash recovery for tables, files and documents."""

import shutil
import sqlite3
from contextlib import closing, nullcontext
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hourbook import jobs
from hourbook.sources import files, planning_documents, storage
from hourbook.sources.firm import Firm
from hourbook.sources.planning_documents import parse_documents
from hourbook.sources.sqlite import read_sqlite_source
from hourbook.sources.tables import BatchLog, KeyedTable, LayeredTable
from tests.support import (
    crash_before_marking,
    day,
    append_source_file,
    make_df,
    collect_sorted,
)

COUNTS_SCHEMA = "k int, part int, n bigint"
EDGE_CASE_STRINGS = [
    "",
    " ",
    None,
    "\\N",
    "\\\\N",
    '"',
    '""',
    "a\r\nb",
    "\r",
    "\n",
    "#x",
    "\0",
    "﻿x",
    "\\",
]


def open_counts_table(spark, folder):
    return KeyedTable(
        spark, f"{folder}/counts", COUNTS_SCHEMA, ["k"], partition_by="part"
    )


def add(spark, table, rows, batch):
    table.accumulate(
        make_df(spark, COUNTS_SCHEMA, rows), [F.sum("n").alias("n")], batch
    )


def test_batch_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    add(spark, open_counts_table(spark, tmp_path), [(1, 1, 5), (2, 2, 7)], batch=0)
    original_files = set((tmp_path / "counts/part=1").iterdir())
    for _ in range(2):
        add(spark, open_counts_table(spark, tmp_path), [(2, 2, 1), (3, 3, 1)], batch=1)
    assert collect_sorted(open_counts_table(spark, tmp_path).read()) == [
        (1, 1, 5),
        (2, 2, 8),
        (3, 3, 1),
    ]
    assert set((tmp_path / "counts/part=1").iterdir()) == original_files


@pytest.mark.parametrize("marker", ["done-0", "saved-1", "done-1"])
def test_batch_recovers_from_crash_at_any_step(spark, tmp_path, monkeypatch, marker):
    def write_batches():
        add(spark, open_counts_table(spark, tmp_path), [(1, 1, 5), (2, 1, 7)], batch=0)
        add(spark, open_counts_table(spark, tmp_path), [(1, 1, 1)], batch=1)

    with crash_before_marking(monkeypatch, marker):
        write_batches()
    write_batches()
    assert collect_sorted(open_counts_table(spark, tmp_path).read()) == [
        (1, 1, 6),
        (2, 1, 7),
    ]


def test_partition_lost_during_swap_is_restored(spark, tmp_path, monkeypatch):
    add(spark, open_counts_table(spark, tmp_path), [(1, 1, 5), (2, 1, 7)], batch=0)
    with crash_before_marking(monkeypatch, "done-1"):
        add(spark, open_counts_table(spark, tmp_path), [(1, 1, 1)], batch=1)
    shutil.rmtree(tmp_path / "counts/part=1")
    assert collect_sorted(open_counts_table(spark, tmp_path).read()) == [
        (1, 1, 6),
        (2, 1, 7),
    ]


@pytest.mark.parametrize(("marker", "count"), [("staged-1", 1), ("done-1", 5)])
def test_interrupted_append_is_atomic(spark, tmp_path, monkeypatch, marker, count):
    def open_table():
        return KeyedTable(spark, str(tmp_path / "t"), "id bigint", ["id"])

    open_table().append(spark.range(1))
    original_files = set((tmp_path / "t").glob("part-*"))
    with crash_before_marking(monkeypatch, marker):
        open_table().append(spark.range(1, 5, numPartitions=4))
    for pending_file in list(set((tmp_path / "t").glob("part-*")) - original_files)[:2]:
        pending_file.rename(tmp_path / "t.log/saved" / pending_file.name)
    assert open_table().read().count() == count


def test_table_is_compacted_only_when_fragmented(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id bigint", ["id"])
    table.append(spark.range(12, numPartitions=12))
    for max_extra_files, expected_file_count in [(20, 12), (5, 1)]:
        table.compact(["id"], max_extra_files)
        assert len(table.read().inputFiles()) == expected_file_count
    assert collect_sorted(table.read()) == [(n,) for n in range(12)]


@pytest.mark.parametrize("crash", [None, "merging-4", "removing", "merged-4", "done-4"])
def test_merge_small_files_skips_large_files_and_recovers_from_crash(
    spark, tmp_path, monkeypatch, crash
):
    def open_table():
        return KeyedTable(spark, str(tmp_path / "t"), "id bigint", ["id"], shared=True)

    def remove_and_mark(folder):
        original_remove(folder)
        folder.mark("removing")

    monkeypatch.setattr("hourbook.sources.tables._SMALL_FILE_BYTES", 10_000)
    table = open_table()
    original_remove = storage.Folder.remove_own
    table.append(spark.range(5000, numPartitions=1))
    large_files = set((tmp_path / "t").glob("part-*"))
    for _ in range(3):
        table.append(spark.range(2, numPartitions=1))
    if crash == "removing":
        monkeypatch.setattr(storage.Folder, "remove_own", remove_and_mark)
    with crash_before_marking(monkeypatch, crash) if crash else nullcontext():
        table.merge_small_files(["id"], at_least=3)
    assert collect_sorted(open_table().read()) == sorted(
        (n,) for n in [*range(5000), *[0, 1] * 3]
    )
    data_files = set((tmp_path / "t").glob("part-*"))
    assert large_files < data_files and (crash or len(data_files) == 2)


def test_layered_table_compacts_periodically_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def add_batch(batch):
        aggregations = [F.sum("n").alias("n")]
        table = LayeredTable(
            spark, str(tmp_path / "t"), "k int, n bigint", ["k"], aggregations
        )
        table.add(make_df(spark, table.schema, [(batch % 2, 1)]), batch)
        return table.read()

    for batch in range(15):
        add_batch(batch)
    with crash_before_marking(monkeypatch, "done-15"):
        add_batch(15)
    assert collect_sorted(add_batch(14)) == [(0, 8), (1, 7)]
    add_batch(15)
    current_df = add_batch(16)
    assert (
        collect_sorted(current_df) == [(0, 9), (1, 8)]
        and len(current_df.inputFiles()) == 2
    )
    with pytest.raises(ValueError, match="lacks batch 17"):
        add_batch(18)


def test_oversized_document_fails_job(spark, monkeypatch):
    # Single-quoted JSON simulates an oversized document: only the lenient parser accepts either.
    monkeypatch.setattr(planning_documents, "LARGE_DOCUMENT_BYTES", 5)
    rows = [(1, '{"team": []}'), (2, '{"team": ['), (3, "{'team': []}")]
    documents_df = make_df(spark, "project_id bigint, custom_data string", rows)
    parsed_df = parse_documents(documents_df.filter("project_id < 3"))
    assert collect_sorted(parsed_df, "parse_status") == [("invalid",), ("ok",)]
    with pytest.raises(Exception, match="project 3 is too large"):
        parse_documents(documents_df).select("team").collect()


def test_upsert_replaces_rows_and_update_sets_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k int, a int, b int", ["k"])
    table.upsert(make_df(spark, table.schema, [(1, 1, 1), (2, 2, 2)]))
    table.upsert(make_df(spark, table.schema, [(2, 20, None), (3, 3, 3)]))
    table.update(make_df(spark, "k int, a int", [(1, None), (9, 9)]))
    assert collect_sorted(table.read()) == [(1, None, 1), (2, 20, None), (3, 3, 3)]


def test_replayed_batch_overwrites_only_its_log_partition(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.read().isEmpty()
    for batch, size in [(0, 1), (1, 3), (1, 2)]:
        log.write(spark.range(size), batch)
    assert collect_sorted(log.read()) == [(0, 0), (0, 1), (1, 1)]


def test_working_copy_shadows_source_without_modifying_it(spark, tmp_path):
    source = str(tmp_path / "source")
    output = str(tmp_path / "output")
    append_source_file(tmp_path / "source", "payroll", [(1, "C0001")])
    for key in (2, 3):
        working_copy = Firm(spark, source, output).working_copy("payroll")
        working_copy.append(make_df(spark, "payroll_id bigint", [(key,)]))
    assert collect_sorted(
        Firm(spark, source, output).read("payroll"), "payroll_id"
    ) == [(1,), (2,), (3,)]
    assert Firm(spark, source).read("payroll").count() == 1
    with pytest.raises(ValueError, match="must not be the source"):
        Firm(spark, source, f"{source}/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, folder):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": folder}
        )

    assert storage.scratch_folder(
        make_fake_session("yarn", "hdfs:/shared/"), "x"
    ).startswith("hdfs:/shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(make_fake_session("yarn", None), "x")


@given(st.lists(st.text(',"\\N \n\r\ta😀'), min_size=60, max_size=90))
@example(EDGE_CASE_STRINGS + ["x" * 30_000])
def test_strings_round_trip_through_csv_and_json(spark, tmp_path_factory, texts):
    folder = tmp_path_factory.mktemp("files")
    df = make_df(
        spark, "a string, n int, b string", [(t, n, t) for n, t in enumerate(texts)]
    )
    assert collect_sorted(files.write_csv(df, f"{folder}/csv")) == collect_sorted(df)
    files.write_json(df, f"{folder}/json")
    assert collect_sorted(
        files.read_json(spark, f"{folder}/json", df.schema)
    ) == collect_sorted(df)


def test_document_must_be_exactly_one_json_object(spark):
    # The malformed documents are synthetic test data.
    statuses = {
        None: "missing",
        " {}\n": "ok",
        '{"team": [1], "team": []}': "ok",
        '{"t\\u0065am": ["\\u00e9"]}': "ok",
        "": "invalid",
        "null": "invalid",
        "[{}]": "invalid",
        "{} {}": "invalid",
        "{},{}": "invalid",
        "{}]": "invalid",
        "{},1]": "invalid",
        '{"a": NaN}': "invalid",
        '{"a": 1,}': "invalid",
    }
    documents_df = make_df(
        spark, "project_id bigint, custom_data string", list(enumerate(statuses))
    )
    assert (
        dict(
            collect_sorted(parse_documents(documents_df), "custom_data", "parse_status")
        )
        == statuses
    )


def test_sqlite_source_is_range_partitioned_and_usable_by_jobs(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "firm.db")) as conn, conn:
        conn.executescript("""
            CREATE TABLE Consultant (ConsultantID TEXT PRIMARY KEY, FirstName TEXT, Email TEXT);
            CREATE TABLE Payroll (PayRollID INTEGER PRIMARY KEY, ConsultantID, EffectiveDate);
            CREATE TABLE Consultant_Deliverable (ID INTEGER PRIMARY KEY, ConsultantID, Date, Hours);
            CREATE TABLE ProjectExpense (ProjectExpenseID INTEGER PRIMARY KEY, IsBillable);
            INSERT INTO Consultant VALUES ('C0001', 'Zoë', NULL);
            INSERT INTO Payroll VALUES (1, 'C0001', '2024-03-25');
            """)
        timesheet_rows = [
            (n**3, "C0001", "2024-03-01", [8, 0.1, None][n % 3]) for n in range(30)
        ]
        conn.executemany(
            "INSERT INTO Consultant_Deliverable VALUES (?, ?, ?, ?)", timesheet_rows
        )

    source = read_sqlite_source(spark, tmp_path / "firm.db", rows_per_task=10)
    assert set(source) == {"consultant", "payroll", "timesheet", "project_expense"}
    assert source["project_expense"].isEmpty()
    assert source["timesheet"].select(spark_partition_id()).distinct().count() == 4
    assert source["timesheet"].filter("recorded_at = work_date").count() == 30
    assert collect_sorted(jobs.non_billable_time_report(spark, source)) == [
        (1, "C0001", day("2024-03-25"), "2024-03", 81, 79, "Zoë", None)
    ]

"""Tests for warehouse setup, warehouse loads and multi-job pipelines."""

import pytest

from hourbook import jobs, policy
from hourbook.plans.warehouse.feeds import FEEDS, LoadStopped
from hourbook.sources.firm import Firm
from hourbook.sources.warehouse import Warehouse
from tests.support import (
    append_source_file,
    make_df,
    collect_sorted,
    run_sql,
    get_sql_path,
    stored,
    tables,
)

EXPENSES = [
    {"expense_id": 1, "is_billable": True},
    {"expense_id": 2, "description": ""},
]


def test_loads_append_and_setup_is_idempotent(spark, tmp_path, caplog):
    source = tables(
        spark, project_expense=EXPENSES, timesheet=[], project_document=[(1, "{}")]
    )
    columns = collect_sorted(jobs.warehouse_setup(spark, source, tmp_path))
    jobs.warehouse_load(spark, source, tmp_path)
    assert "Skipping timesheet" in caplog.text
    assert collect_sorted(jobs.warehouse_setup(spark, source, tmp_path)) == columns
    assert collect_sorted(jobs.warehouse_load(spark, source, tmp_path)) == [
        ("project_expense", "PROJECT_EXPENSE", "loaded", 4, 2, 24),
        ("timesheet", "CONSULTANT_DELIVERABLE", "skipped", 0, 0, 0),
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert collect_sorted(warehouse.read("TITLE")) == list(policy.TITLES.items())
    assert set(collect_sorted(warehouse.read("PROJECT_EXPENSE"), "IS_BILLABLE")) == {
        (1,),
        (None,),
    }


def test_setup_registers_existing_warehouse_data_in_new_catalog(spark, tmp_path):
    source = tables(spark, project_expense=EXPENSES)
    jobs.warehouse_setup(spark, source, tmp_path, database="first_session")
    jobs.warehouse_load(spark, source, tmp_path, database="first_session")
    jobs.warehouse_setup(spark, source, tmp_path, database="second_session")
    assert spark.table("second_session.project_expense").count() == 2
    assert spark.table("second_session.business_unit").count() == 4


def test_load_fails_on_missing_or_empty_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.warehouse_load(spark, f"{tmp_path}/nowhere")
    with pytest.raises(ValueError, match="no table"):
        jobs.warehouse_load(spark, str(tmp_path))


def test_load_stops_at_first_failed_table(spark, tmp_path):
    source = tables(spark, consultant=[("C0001",)], project_expense=EXPENSES)
    source["payroll"] = spark.range(1).selectExpr(
        "id as payroll_id", "1 / id as amount"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        jobs.warehouse_load(spark, source, tmp_path)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert [
        warehouse.read(name).count() for name in ("CONSULTANT", "PROJECT_EXPENSE")
    ] == [1, 0]


def test_restart_reloads_only_batches_that_are_incomplete_or_have_new_rows(
    spark, tmp_path
):
    def make_event(key, month):
        return {"event_id": key, "recorded_at": f"2024-{month:02d}-15"}

    def run_load(events, stop_month=None):
        loaded_months = []

        def on_batch(_, batch_start):
            loaded_months.append(batch_start.month)
            if batch_start.month == stop_month:
                raise LoadStopped

        source = tables(spark, staff_event=events, timesheet=[], survey_answer=[])
        return loaded_months, [
            row[2:]
            for row in collect_sorted(
                jobs.load_feeds(spark, source, tmp_path, on_batch)
            )
        ]

    events = [
        make_event(1, 2),
        make_event(2, 5),
        make_event(2, 5),
        make_event(3, 6),
        make_event(4, 8),
    ]
    with pytest.raises(LoadStopped):
        run_load(events, stop_month=4)
    expected_batches = [(1, 1, 1, 1), (3, 2, 2, 3), (1, 1, 4, 4)]
    assert run_load(events) == ([4, 7], expected_batches)
    assert run_load(events) == ([], expected_batches)
    assert run_load([*events, make_event(5, 9)]) == (
        [7],
        [*expected_batches[:2], (2, 2, 4, 5)],
    )


@pytest.mark.parametrize("spacing", [1, 10**16])
def test_restart_compares_only_interrupted_batch_regardless_of_id_order(
    spark, tmp_path, monkeypatch, spacing
):
    original_upsert = Warehouse.upsert
    compared_counts = []

    def count_and_upsert(warehouse, name, rows, within):
        compared_counts.append(warehouse.read(name).filter(within).count())
        original_upsert(warehouse, name, rows, within)

    monkeypatch.setattr(Warehouse, "upsert", count_and_upsert)
    lines = [
        {"timesheet_id": n * spacing, "recorded_at": f"2024-{n % 4 * 3 + 1:02d}-15"}
        for n in range(-100, 100)
    ]
    source = tables(spark, timesheet=lines, staff_event=[], survey_answer=[])
    result_df = jobs.warehouse_load_resume(spark, source, tmp_path, stop_after=2)
    assert collect_sorted(result_df, "rows_received", "rows_stored") == [(50, 50)] * 4
    loaded_df = Warehouse(spark, f"{tmp_path}/warehouse").read("CONSULTANT_DELIVERABLE")
    assert collect_sorted(loaded_df) == collect_sorted(source["timesheet"])
    assert sum(compared_counts) == 50


@pytest.fixture
def feeds(tmp_path):
    """Create a source directory with an empty table for each feed."""
    for feed in FEEDS:
        append_source_file(tmp_path / "source", feed, [])
    return tmp_path / "source"


def append_timestamped_lines(source, *id_timestamps):
    append_source_file(
        source,
        "timesheet",
        [{"timesheet_id": key, "recorded_at": ts} for key, ts in id_timestamps],
    )


def test_batch_skips_unrelated_files_regardless_of_id_order(spark, feeds, tmp_path):
    def corrupt_first_file(*_):
        # Simulate corruption so that any later read of the file fails.
        first_file.write_bytes(b"?" * first_file.stat().st_size)

    first_file = feeds / "timesheet.parquet/part-1.parquet"
    append_timestamped_lines(feeds, (1, "2024-01-15"), (9, "2024-01-15"))
    append_timestamped_lines(feeds, (2, "2024-04-15"), (5, "2024-03-31 23:59"))
    append_timestamped_lines(feeds, (8, "2024-04-01"), (3, "2024-07-15"))
    result_df = jobs.load_feeds(spark, feeds, tmp_path, corrupt_first_file)
    assert [row[2:] for row in collect_sorted(result_df)] == [
        (3, 3, 1, 9),
        (2, 2, 2, 8),
        (1, 1, 3, 3),
    ]


def test_restart_handles_null_and_duplicate_ids_across_files(spark, feeds, tmp_path):
    assert collect_sorted(jobs.warehouse_load_resume(spark, feeds, tmp_path)) == []
    append_timestamped_lines(feeds, (None, "2024-01-15"))
    append_timestamped_lines(
        feeds, (1, "2024-01-15"), (2, "2024-04-15"), (None, "2024-04-15")
    )
    append_timestamped_lines(
        feeds, (2, "2024-04-15"), (3, "2024-04-15"), (1, "2024-07-15")
    )
    for _ in range(2):
        append_source_file(
            feeds, "staff_event", [{"event_id": 7, "recorded_at": "2024-01-01"}]
        )
    for _ in range(2):
        result_df = jobs.warehouse_load_resume(spark, feeds, tmp_path, stop_after=2)
        assert [row[2:] for row in collect_sorted(result_df)] == [
            (2, 1, 7, 7),
            (2, None, None, None),
            (4, 3, 2, 3),
            (1, 1, 1, 1),
        ]


def test_feed_is_loaded_from_working_copy(spark, feeds, tmp_path):
    append_timestamped_lines(feeds, (1, "2024-01-15"))
    updates = tables(
        spark, timesheet=[{"timesheet_id": 2, "recorded_at": "2024-04-15"}]
    )
    Firm(spark, feeds, tmp_path).working_copy("timesheet").upsert(updates["timesheet"])
    result_df = jobs.load_feeds(spark, feeds, tmp_path)
    assert [row[2:] for row in collect_sorted(result_df)] == [
        (1, 1, 1, 1),
        (1, 1, 2, 2),
    ]


def test_feed_load_upserts_by_id_across_quarters(spark, tmp_path):
    def make_source(*id_timestamps):
        lines = [{"timesheet_id": key, "recorded_at": ts} for key, ts in id_timestamps]
        return tables(spark, timesheet=lines, staff_event=[], survey_answer=[])

    unchanged_row = (62, "2024-01-15")
    jobs.warehouse_load(
        spark, make_source(unchanged_row, (63, "2024-01-15"), (-1, None)), tmp_path
    )
    updates = [(63, "2024-04-15"), (64, "2024-04-15"), (-1, "2024-07-15")]
    jobs.load_feeds(spark, make_source(*updates), tmp_path)
    loaded_df = Warehouse(spark, f"{tmp_path}/warehouse").read("CONSULTANT_DELIVERABLE")
    assert collect_sorted(loaded_df) == collect_sorted(
        make_source(unchanged_row, *updates)["timesheet"]
    )


@pytest.mark.parametrize(
    ("before", "given", "after", "is_rewritten"),
    [
        (
            [(1, None), (2, "b")],
            [(1, None), (3, "c")],
            [(1, None), (2, "b"), (3, "c")],
            False,
        ),
        ([(1, "a"), (2, "b")], [(1, None)], [(1, None), (2, "b")], True),
        ([(1, "a")] * 2, [(1, "a")], [(1, "a")], True),
        ([(1, "a"), (1, "b")], [(1, "b"), (1, "a")], [(1, "a"), (1, "b")], False),
        ([(1, "a")], [(1, "a"), (2, "b")] * 2, [(1, "a"), (2, "b"), (2, "b")], False),
        ([(None, "a")], [(None, "b")], [(None, "a"), (None, "b")], False),
        ([(1, "a")], [], [(1, "a")], False),
    ],
)
def test_upsert_rewrites_table_only_when_existing_rows_change(
    spark, tmp_path, before, given, after, is_rewritten
):
    warehouse = Warehouse(spark, str(tmp_path))
    schema = "ID bigint, NAME string"
    warehouse.create_database()
    warehouse.seed("THING", make_df(spark, schema, before))
    initial_files = set(warehouse.read("THING").inputFiles())
    warehouse.upsert("THING", make_df(spark, schema, given))
    assert collect_sorted(warehouse.read("THING")) == after
    assert (
        initial_files.isdisjoint(warehouse.read("THING").inputFiles()) == is_rewritten
    )


def test_setup_rejects_source_schema_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("id as payroll_id", "1.5d as amount").write.parquet(
        f"{tmp_path}/payroll.parquet"
    )
    with pytest.raises(ValueError, match="consultant_id is missing.*amount is double"):
        jobs.warehouse_setup(spark, str(tmp_path))


def test_streaming_and_batch_loads_share_catalog_tables_without_duplicates(
    spark, tmp_path
):
    def get_loaded_ids(table):
        return [
            key for key, *_ in collect_sorted(spark.table(f"one_warehouse.{table}"))
        ]

    source = tmp_path / "source"
    job_kwargs = {"output": tmp_path, "database": "one_warehouse"}
    line = ("A", 1, "2024-03-01", 8, "2024-03-01")
    append_source_file(
        source, "timesheet", [(1, *line), (2, *line), (3, "unknown", *line[1:])]
    )
    append_source_file(
        source, "staff_event", [{"event_id": 7, "recorded_at": "2024-01-01"}] * 2
    )
    for table, rows in {
        "consultant": [("A",)],
        "deliverable": [(1,)],
        "survey_answer": [],
    }.items():
        append_source_file(source, table, rows)

    columns = collect_sorted(jobs.warehouse_setup(spark, source, **job_kwargs))
    assert (
        get_loaded_ids("CONSULTANT_DELIVERABLE") == get_loaded_ids("STAFF_EVENT") == []
    )
    ingest_summary_df = jobs.stream_timesheet_ingest(spark, source, **job_kwargs)
    assert collect_sorted(ingest_summary_df) == [("2024-03", 1, 8, 1, 1)]
    assert get_loaded_ids("CONSULTANT_DELIVERABLE") == [1]
    jobs.warehouse_load_resume(spark, source, stop_after=1, **job_kwargs)
    assert (
        get_loaded_ids("CONSULTANT_DELIVERABLE"),
        get_loaded_ids("STAFF_EVENT"),
    ) == ([1, 2, 3], [7])
    assert collect_sorted(jobs.warehouse_setup(spark, source, **job_kwargs)) == columns


def test_client_load_upserts_and_reports_foreign_key_violations(spark, tmp_path):
    def run_load(clients):
        source = tables(
            spark, client=clients, project=list(enumerate([1, 2, 3, 4, None]))
        )
        return collect_sorted(jobs.client_dimension_load(spark, source, tmp_path))

    other_clients = [(2, "", None), (3, "Far", 41), (9, "Idle", 1)]
    run_load([(1, "Old name", 1), *other_clients])
    for _ in range(2):
        assert run_load([(1, " Å ", 11), *other_clients]) == [
            (0, 1, " Å ", 11, "EMEA", "ok"),
            (1, 2, "", None, None, "missing_location"),
            (2, 3, "Far", 41, None, "unknown_location"),
            (3, 4, None, None, None, "unknown_client"),
            (4, None, None, None, None, "missing_client"),
        ]
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    row_counts = [
        warehouse.read(name).count() for name in ("CLIENT", "PROJECT", "LOCATION")
    ]
    assert row_counts == [4, 5, 40]
    assert collect_sorted(stored(spark, tmp_path, "orphan_clients"), "CLIENT_ID") == [
        (2,),
        (3,),
    ]
    assert collect_sorted(stored(spark, tmp_path, "orphan_projects"), "PROJECT_ID") == [
        (3,),
        (4,),
    ]


def test_full_refresh_passes_results_downstream_and_is_idempotent(
    spark, awkward, tmp_path
):
    def get_expected_rows(job):
        return run_sql(awkward, get_sql_path(job).read_text())[1]

    payment_count = len(get_expected_rows(jobs.payroll_run))
    statuses = get_expected_rows(jobs.project_status_refresh)
    non_payroll_count = sum(
        row[2]
        for row in get_expected_rows(jobs.source_inventory)
        if row[0] != "payroll"
    )
    row_counts = {
        "payroll_run": payment_count,
        "project_status_refresh": len(statuses),
        "indirect_cost_report": len(get_expected_rows(jobs.indirect_cost_report)),
        "non_billable_time_report": payment_count,
        "warehouse_setup": len(get_expected_rows(jobs.warehouse_setup)),
        "warehouse_load": non_payroll_count + payment_count,
    }
    expected_stages = [
        (n, name, "done", row_counts[name])
        for n, name in enumerate(row_counts, start=1)
    ]
    for _ in range(2):
        assert (
            collect_sorted(jobs.full_refresh(spark, awkward, tmp_path))
            == expected_stages
        )
    loaded_df = Warehouse(spark, f"{tmp_path}/warehouse").read("PROJECT")
    assert {row[:2] for row in statuses} <= set(
        collect_sorted(loaded_df, "PROJECT_ID", "PROJECT_STATUS")
    )


def test_full_refresh_stops_at_first_failed_stage(spark):
    stages_df = jobs.full_refresh(spark, tables(spark, consultant=[], title_history=[]))
    expected = [("done", 0), ("failed", None)] + [("not_run", None)] * 4
    assert [row[2:] for row in collect_sorted(stages_df)] == expected


def test_month_end_close_ends_assignments_on_completed_projects(
    spark, awkward, tmp_path
):
    assert set(
        collect_sorted(jobs.month_end_close(spark, awkward, tmp_path), "stage_status")
    ) == {("done",)}
    completed_df = stored(spark, tmp_path, "project").filter("progress = 100")
    assignments_df = stored(spark, tmp_path, "project_team").join(
        completed_df, "project_id", "left_semi"
    )
    assert (
        not assignments_df.isEmpty()
        and assignments_df.filter("end_date is null").isEmpty()
    )

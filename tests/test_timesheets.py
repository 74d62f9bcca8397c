"""Tests for the approximate aggregates and output tables of timesheet and data quality jobs."""

import pytest

from hourbook import jobs
from tests.support import (
    day,
    append_source_file,
    collect_sorted,
    run_sql,
    stored,
    tables,
)


def test_incremental_load_rewrites_only_affected_months_and_is_idempotent(
    spark, tmp_path
):
    source = tmp_path / "source"
    output = tmp_path / "output"

    def append_and_run(*lines):
        append_source_file(
            source, "timesheet", [(key, "C0001", 1, *line) for key, *line in lines]
        )
        return collect_sorted(
            jobs.monthly_hours_incremental(spark, source, output, [day("2024-03-01")])
        )

    append_and_run(
        (1, "2024-01-15", 8, "2024-01-31 23:59"), (2, "2024-02-15", 4, "2024-02-15")
    )
    february_partition = output / "monthly_hours.parquet/month_start=2024-02-01"
    initial_files = set(february_partition.iterdir())
    append_and_run((3, "2024-01-16", 2, "2024-03-01"))
    updated_rows = append_and_run((4, "2024-01-17", 1, "2024-03-01 00:00:00.000001"))
    assert updated_rows == [
        ("C0001", day("2024-01-01"), 11, 3, 3, 1),
        ("C0001", day("2024-02-01"), 4, 1, 0, 0),
    ]
    assert append_and_run() == updated_rows
    assert set(february_partition.iterdir()) == initial_files


def test_incremental_load_includes_late_lines_with_equal_or_older_timestamps(
    spark, tmp_path
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    append_source_file(
        source, "timesheet", [(1, "A", 1, "2024-11-04", 8, "2024-12-05 12:00")]
    )
    jobs.monthly_hours_incremental(spark, source, output)
    timestamps = {
        2: "2024-12-05 12:00",
        3: "2024-12-05 11:00",
        4: "2024-11-04",
        5: "2025-01-01",
    }
    new_lines = [
        (key, "AB"[key % 2], 1, "2024-11-04", key, ts) for key, ts in timestamps.items()
    ]
    append_source_file(source, "timesheet", new_lines)
    expected = [
        ("A", day("2024-11-01"), 14, 3, 10, 2),
        ("B", day("2024-11-01"), 8, 2, 8, 3),
    ]
    for _ in range(2):
        assert (
            collect_sorted(jobs.monthly_hours_incremental(spark, source, output))
            == expected
        )


def test_non_billable_report_deduplicates_payments_in_same_month(spark):
    source = tables(
        spark,
        consultant=[("A",)],
        payroll=[
            (1, "A", 9, "2024-03-25"),
            (2, "A", 9, "2024-03-05"),
            (3, "A", 9, "2024-04-25"),
        ],
        timesheet=[(1, "A", 1, "2024-03-01", 60)],
    )
    report_df = jobs.non_billable_time_report(spark, source, dedupe=True)
    assert collect_sorted(report_df, "payroll_id", "non_billable_hours") == [
        (2, 100),
        (3, 160),
    ]


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, medium):
    _, totals = run_sql(
        medium,
        """SELECT date_trunc('month', work_date)::DATE, sum(hours_worked) FROM timesheet
           WHERE consultant_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked IS NOT NULL
           GROUP BY consultant_id, work_date""",
    )
    for row in jobs.approx_daily_hours_quantiles(spark, medium).collect():
        daily_totals = [total for month, total in totals if month == row.month_start]
        for quantile, value in zip((0.5, 0.9, 0.99), row[-3:]):
            rank = daily_totals.index(value)
            assert rank / len(daily_totals) <= quantile + 0.005
            assert (rank + daily_totals.count(value)) / len(
                daily_totals
            ) >= quantile - 0.005


def test_approx_distinct_counts_are_accurate_beyond_sketch_size_and_ignore_duplicates(
    spark,
):
    lines_df = spark.range(120_000).selectExpr(
        "concat('C', id % 90000) as consultant_id",
        "1 as deliverable_id",
        "if(id < 60000, date'2024-01-05', date'2024-02-05') as work_date",
        "1 as hours_worked",
    )
    source = tables(spark, deliverable=[(1, 1)], project=[(1, 1, 3)])

    def estimate_counts(timesheet_df):
        result_df = jobs.approx_active_consultants(
            spark, source | {"timesheet": timesheet_df}
        )
        return dict(collect_sorted(result_df, "period_label", "active_consultants"))

    baseline = estimate_counts(lines_df)
    assert baseline == pytest.approx(
        {"2024": 90_000, "2024-01": 60_000, "2024-02": 60_000}, rel=0.03
    )
    assert estimate_counts(lines_df.union(lines_df).repartition(3)) == baseline


def test_validation_preserves_all_lines_and_accepted_lines_pass_revalidation(
    spark, awkward, tmp_path
):
    rejected_df = jobs.timesheet_validation(spark, awkward, tmp_path)
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/validated_timesheet.parquet/table={name}")
        for name in ("accepted", "quarantine")
    )
    source_df = stored(spark, awkward, "timesheet")
    assert collect_sorted(
        accepted_df.union(quarantine_df), *source_df.columns
    ) == collect_sorted(source_df)
    assert collect_sorted(quarantine_df, *rejected_df.columns) == collect_sorted(
        rejected_df
    )
    parent_tables = {
        name: stored(spark, awkward, name) for name in ("consultant", "deliverable")
    }
    assert jobs.timesheet_validation(
        spark, parent_tables | {"timesheet": accepted_df}
    ).isEmpty()


def test_every_orphan_row_is_quarantined(spark, awkward, tmp_path):
    audit_df = jobs.audit_foreign_keys(spark, awkward, tmp_path).filter(
        "orphan_rows > 0"
    )
    orphans_df = stored(spark, tmp_path, "orphan_rows")
    group_cols = ["child_table", "child_column"]
    assert collect_sorted(orphans_df.groupBy(*group_cols).count()) == collect_sorted(
        audit_df, *group_cols, "orphan_rows"
    )
    orphan_document = ("project_document", "7", "project_id", "7")
    assert collect_sorted(orphans_df.filter("child_table = 'project_document'")) == [
        orphan_document
    ]


def test_projects_conform_to_strict_schema_or_are_rejected_unchanged(
    spark, awkward, tmp_path
):
    validation_df = jobs.project_conform(spark, awkward, tmp_path)
    conformed_df, rejected_df = (
        stored(spark, tmp_path, f"{name}_project") for name in ("strict", "rejected")
    )
    assert collect_sorted(conformed_df, "project_id") == collect_sorted(
        validation_df.filter("reject_reason is null"), "project_id"
    )
    assert dict(conformed_df.dtypes)["price"] == "decimal(10,2)"
    unmatched_df = stored(spark, awkward, "project").join(
        conformed_df, "project_id", "left_anti"
    )
    assert collect_sorted(rejected_df.drop("reject_reason")) == collect_sorted(
        unmatched_df
    )

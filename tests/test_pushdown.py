"""Test that jobs needing only a subset of the timesheet filter it before shuffling."""

import re
from datetime import date

import pytest

from hourbook import jobs
from hourbook.operators import joins
from hourbook.plans.finance.invoices import time_billing
from hourbook.plans.projects.progress import compute_project_statuses
from hourbook.policy import AS_OF
from hourbook.sources.firm import Firm
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted,
    count_shuffled_rows,
)


@pytest.fixture(autouse=True)
def whole_plans(configured):
    configured({"spark.sql.maxMetadataStringLength": 10_000})


def get_pushed_filters(df, table: str) -> list[str]:
    return re.findall(
        rf"/{table}\.parquet.*PushedFilters: (.*), ReadSchema", get_physical_plan(df)
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_prefilter_retains_all_matching_keys_without_shuffle(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "_BROADCAST_KEYS", limit)
    keys = {-(2**63), -7, 0, *(3**n for n in range(9)), *range(9000, 9100), 2**63 - 1}
    keys_df = make_df(spark, "id bigint", [(key,) for key in [*keys, None, 0]])
    filtered_df = joins.build_key_prefilter(keys_df, "id")(
        spark.range(-10, 10_000).union(keys_df)
    )
    actual_keys = {key for (key,) in collect_sorted(filtered_df)}
    assert (
        actual_keys == keys if limit else keys < actual_keys and len(actual_keys) < 500
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert joins.build_key_prefilter(keys_df.limit(0), "id")(keys_df).isEmpty()


def test_prefilter_uses_exact_bitmap_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BROADCAST_KEYS", 500)
    keys = {-(2**63), *range(-5000, 10_000, 3), 2**63 - 1}
    keys_df = make_df(spark, "id bigint", [(key,) for key in [*keys, None, 1]])
    filtered_df = joins.build_key_prefilter(keys_df, "id")(
        spark.range(-6000, 11_000).union(keys_df)
    )
    assert {key for (key,) in collect_sorted(filtered_df)} == keys
    assert "bit_or" in get_physical_plan(
        filtered_df
    ) and "SortMergeJoin" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    "key", ["xxhash64(id)", "'Zoë ' || id", "date_from_unix_date(int(id))"]
)
def test_bloom_filter_has_few_false_positives_for_sparse_keys_of_any_type(
    spark, monkeypatch, key
):
    monkeypatch.setattr(joins, "_BROADCAST_KEYS", 500)
    df = spark.range(50_000).selectExpr("id", f"if(id % 100 = 1, null, {key}) as key")
    filtered_df = joins.build_key_prefilter(
        df.filter("id % 25 = 0 or key is null"), "key"
    )(df)
    actual_ids = {n for (n,) in collect_sorted(filtered_df, "id")}
    assert set(range(0, 50_000, 25)) <= actual_ids and len(actual_ids) < 2_000 + 500
    assert count_shuffled_rows(filtered_df) < 1_000
    assert joins.build_key_prefilter(df.limit(0), "key")(df).isEmpty()


def test_report_date_range_is_pushed_down_to_all_large_scans(spark, medium):
    result_df = jobs.unit_monthly_result(
        spark, medium, date(2024, 3, 9), date(2024, 4, 2)
    )
    date_columns = {
        "timesheet": "work_date",
        "project_expense": "expense_date",
        "payroll": "effective_date",
    }
    for table, column in date_columns.items():
        bounds = (
            f"GreaterThanOrEqual({column},2024-03-01)",
            f"LessThanOrEqual({column},2024-04-30)",
        )
        scans = get_pushed_filters(result_df, table)
        assert scans and all(bound in scan for scan in scans for bound in bounds)


@pytest.mark.parametrize(
    "step", [time_billing, lambda firm: compute_project_statuses(firm, AS_OF)]
)
def test_unrelated_timesheet_rows_are_filtered_before_first_shuffle(
    spark, medium, configured, step
):
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = step(Firm(spark, medium))
    [scan] = get_pushed_filters(result_df, "timesheet")
    assert "GreaterThanOrEqual(deliverable_id," in scan
    scan_stage = (
        get_physical_plan(result_df)
        .split("/timesheet.parquet")[0]
        .rpartition("Exchange")[2]
    )
    assert re.search(r"BroadcastHashJoin \[deliverable_id.*LeftSemi", scan_stage)

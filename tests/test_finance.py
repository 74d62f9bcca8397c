"""Tests for finance jobs: randomized columns, written output and rerun behavior."""

import json
import statistics
from collections import defaultdict
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from hourbook import jobs
from hourbook.plans.finance.overhead import CostModel
from tests.support import read_records, collect_sorted, stored, tables


def test_payments_vary_by_five_percent_and_rerun_is_idempotent(spark, medium, tmp_path):
    first_run = collect_sorted(jobs.payroll_run(spark, medium, tmp_path))
    repartitioned = {
        t: stored(spark, medium, t).repartition(5)
        for t in ("consultant", "title_history")
    }
    jobs.payroll_run(spark, repartitioned, tmp_path)
    assert collect_sorted(stored(spark, tmp_path, "generated_payroll")) == first_run
    factors = [float(amount / base) for *_, base, amount in first_run if base]
    assert 0.9499 < min(factors) < 0.951 and 1.049 < max(factors) < 1.0501
    assert abs(statistics.correlation(factors[1:], factors[:-1])) < 0.05


def test_negotiated_rates_are_within_five_percent_of_list_rate(spark, medium):
    rate_cards = collect_sorted(
        jobs.billing_rate_cards(spark, medium), "list_rate", "hourly_rate"
    )
    factors = [hourly_rate / list_rate for list_rate, hourly_rate in rate_cards]
    assert 0.9499 < min(factors) < 0.96 and 1.04 < max(factors) < 1.0501


def test_flat_rates_are_marked_up_to_multiples_of_five(spark, medium):
    rate_cards = collect_sorted(
        jobs.flat_rate_cards(spark, medium), "base_rate", "hourly_rate"
    )
    assert all(
        rate % 5 == 0 and base <= rate <= base * Decimal("1.2")
        for base, rate in rate_cards
    )


@pytest.fixture
def one_person_firm(spark):
    """One consultant with five years of experience, who costs 130 an hour, on two projects."""
    plan_fields = {"planned_start_date": "2024-03-01", "planned_hours": 101}
    expenses = (
        '{"predefined_expenses": [{"Amount": 0.5, "IsBillable": true}, {"Amount": 7}]}'
    )
    return tables(
        spark,
        consultant=[{"consultant_id": "C0001", "hire_year": 2019}],
        title_history=[(1, "C0001", 3, "2024-01-01", None, "Continuation", 208_000)],
        project=[
            plan_fields | {"project_id": 1, "project_type": "Fixed"},
            plan_fields | {"project_id": 2, "project_type": "Time and Material"},
            {"project_id": 3, "project_type": "Fixed", "price": 5},
        ],
        project_team=[(1, 1, "C0001"), (2, 2, "C0001")],
        project_document=[(2, expenses)],
        project_expense=[
            {
                "expense_id": n,
                "project_id": 1 + n % 2,
                "amount": 1000,
                "is_billable": n < 2,
            }
            for n in range(4)
        ],
    )


def test_quotes_are_stored_as_price_or_budget(spark, one_person_firm, tmp_path):
    jobs.project_estimate(spark, one_person_firm, tmp_path)
    projects = collect_sorted(
        stored(spark, tmp_path, "project"), "project_id", "price", "estimated_budget"
    )
    assert projects == [(1, 27_270, None), (2, None, 30_301), (3, 5, None)]
    rounded_quotes = jobs.project_estimate(spark, one_person_firm, price_unit=1000)
    assert collect_sorted(rounded_quotes, "quoted_amount") == [(27_000,), (30_000,)]


def test_cost_plus_passes_through_billable_expenses_only_for_fixed_price(
    spark, one_person_firm
):
    fixed_quote, hourly_quote = sorted(
        jobs.cost_plus_quote(spark, one_person_firm).collect()
    )
    assert fixed_quote.own_cost == hourly_quote.own_cost == 101 * 130 + 1000
    assert 0.15 <= fixed_quote.markup <= 0.3 and 0.1 <= hourly_quote.markup <= 0.3
    assert (
        abs(fixed_quote.quoted_amount - (14_130 * (1 + fixed_quote.markup) + 1000))
        <= 0.5
    )
    assert abs(hourly_quote.quoted_amount - 15_130 * (1 + hourly_quote.markup)) <= 0.5


def test_planned_expenses_sum_to_budget_and_fall_within_project_dates(spark, awkward):
    budgets = {
        (d, c): b for d, c, _, b, *_ in jobs.expense_budget(spark, awkward).collect()
    }
    projects = {p.project_id: p for p in read_records(awkward, "project")}
    amounts_by_key = defaultdict(list)
    for entry in jobs.expense_plan(spark, awkward).collect():
        amounts_by_key[entry.deliverable_id, entry.category].append(entry.amount)
        p = projects[entry.project_id]
        actual_end = p.actual_end_date or date.max
        assert (
            min(p.planned_start_date, actual_end)
            <= entry.expense_date
            <= min(p.planned_end_date, actual_end)
        )
    assert all(sum(amounts) == budgets[key] for key, amounts in amounts_by_key.items())
    assert set(map(len, amounts_by_key.values())) == {1, 2, 3, 4, 5}


def test_expenses_are_posted_once_and_invalid_records_are_reported(spark, tmp_path):
    entry = {"DeliverableID": 7, "Amount": 1.005, "Date": "2024-12-30"}
    plan = [
        entry,
        entry,
        entry | {"Date": "2024-12-31"},
        entry | {"Date": "2024-02-30"},
    ]
    source = tables(
        spark,
        project=[{"project_id": n, "project_status": "In Progress"} for n in (1, 2, 3)],
        project_document=[(1, json.dumps({"predefined_expenses": plan})), (2, "{}")],
        project_expense=[(50,)],
    )
    assert collect_sorted(
        jobs.expense_posting(spark, source, tmp_path, catch_up=False), "entry_no"
    ) == [(3,)]
    assert collect_sorted(
        jobs.expense_posting(spark, source, tmp_path), "entry_no"
    ) == [(1,), (2,)]
    assert jobs.expense_posting(spark, source, tmp_path).isEmpty()
    ledger = collect_sorted(
        stored(spark, tmp_path, "project_expense"), "expense_id", "amount"
    )
    assert ledger == [(50, None), *((n, Decimal("1.01")) for n in (51, 52, 53))]
    invalid_df = stored(spark, tmp_path, "invalid_expense_entries")
    assert collect_sorted(invalid_df, "entry_no", "problem") == [(4, "bad_date")]
    assert collect_sorted(stored(spark, tmp_path, "projects_without_expense_plan")) == [
        (2, "no_planned_expenses"),
        (3, "no_readable_document"),
    ]


def test_rebilling_one_month_overwrites_only_its_partition(spark, awkward, tmp_path):
    invoices = collect_sorted(jobs.time_and_material_invoices(spark, awkward, tmp_path))
    february_partition = tmp_path / "invoices.parquet/month_start=2024-02-01"
    files_before = set(february_partition.iterdir())
    jobs.time_and_material_invoices(spark, awkward, tmp_path, month=date(2024, 3, 15))
    columns = [
        "project_id",
        "month_start",
        *stored(spark, tmp_path, "invoices").columns[1:-1],
    ]
    assert collect_sorted(stored(spark, tmp_path, "invoices"), *columns) == invoices
    assert set(february_partition.iterdir()) == files_before


def test_export_writes_one_csv_with_header_per_month(spark, awkward, tmp_path):
    months = collect_sorted(
        jobs.expense_csv_round_trip(spark, awkward, tmp_path), "year_month"
    )
    for (month,) in months:
        (file,) = (tmp_path / f"expense_export/year_month={month}").glob("*.csv")
        assert file.read_text(encoding="utf-8").startswith("expense_id,project_id,")


def test_indirect_costs_vary_around_expected_value_and_are_reproducible(
    spark, medium, tmp_path
):
    report = jobs.indirect_cost_report(spark, medium, tmp_path).collect()
    assert all(row.total_cost == row.labor_cost + row.other_cost for row in report)
    residuals = [float(row.other_cost) - row.expected_other for row in report]
    assert (
        abs(statistics.mean(residuals)) < 2000
        and 2500 < statistics.stdev(residuals) < 5000
    )
    assert sorted(
        jobs.indirect_cost_report(spark, medium, tmp_path).collect()
    ) == sorted(report)
    assert sorted(jobs.indirect_cost_report(spark, medium, seed=1).collect()) != sorted(
        report
    )


def test_outliers_are_not_carried_into_the_next_month(spark, medium):
    cost_model = replace(CostModel(), labor=(125_000, 0), drift=0, outlier_chance=0.3)
    report = jobs.indirect_cost_report(spark, medium, model=cost_model).collect()
    factors = [round(float(row.labor_cost) / row.expected_labor, 6) for row in report]
    assert all(factor == 1 or 1.1 <= factor <= 1.3 for factor in factors)
    assert factors.count(1) / len(factors) == pytest.approx(0.7, abs=0.15)

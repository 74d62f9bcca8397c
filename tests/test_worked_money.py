"""Tests for pricing, cost and payroll jobs against hand-calculated results."""

from hourbook import jobs
from tests.worked import make_assignments, make_title_history, make_rows, lines, run_job

TIME_AND_MATERIAL = "Time and Material"


def test_price_split_rounds_half_even_and_adds_remainder_to_last_deliverable(spark):
    assert run_job(
        spark,
        jobs.deliverable_price_split,
        project=make_rows(
            "project_type price",
            ("Fixed", "100.01"),
            ("Fixed", 9),
            (TIME_AND_MATERIAL, 9),
        ),
        deliverable=make_rows(
            "project_id planned_hours", (1, 5), (1, 5), (1, None), (2, 0), (3, 1)
        ),
    ) == [(1, 1, 50, 50, 50), (2, 1, 50, 50, 50.01), (4, 2, None, None, None)]


def test_delivered_amount_is_unbilled_until_invoiced(spark):
    assert run_job(
        spark,
        jobs.fixed_price_invoices,
        project=make_rows("project_type price", ("Fixed", 900)),
        deliverable=make_rows(
            "project_id planned_hours submission_date invoiced_date",
            (1, 10, "2024-01-31", "2024-04-01"),
            (1, 20, None, "2024-02-10"),
        ),
    ) == [
        (1, "2024-01-01", 300, 0, 300),
        (1, "2024-02-01", 0, 600, -300),
        (1, "2024-04-01", 0, 300, -600),
    ]


def make_billing_source() -> dict:
    """Build source tables for the billing tests.

    Before March, consultant A has an hourly cost of 65 and a billing rate of 100.
    From March, the hourly cost is 130 and there is no matching billing rate.
    """
    return {
        "project": make_rows(
            "unit_code project_type price",
            (2, TIME_AND_MATERIAL, None),
            (9, "Fixed", 1000),
        ),
        "deliverable": make_rows(
            "project_id planned_hours invoiced_date", (1, 1, None), (2, 1, "2024-03-31")
        ),
        "title_history": make_title_history(
            ("A", 1, "2024-01-01", "Hire", 104_000),
            ("A", 2, "2024-03-01", "Promotion", 208_000),
        ),
        "billing_rate": make_rows(
            "project_id title_level hourly_rate", (1, 1, 7), (1, 1, 100), (1, 1, None)
        ),
        "timesheet": lines(
            ("A", 1, "2024-02-29", 10),
            ("A", 1, "2024-02-29", -2),
            ("A", 1, "2024-03-01", 1),
            ("B", 2, "2024-03-01", 5),
        ),
        "project_expense": make_rows(
            "project_id expense_date amount is_billable",
            (1, "2024-02-01", 30, True),
            (1, "2024-02-01", 5, None),
        ),
    }


def test_profitability_uses_salary_and_rate_as_of_work_date(spark):
    assert run_job(spark, jobs.project_profitability, **make_billing_source()) == [
        (1, 9, 0, 8 * 65 + 130, 35, 830, 145),
        (2, 5, 5, 0, 0, 1000, 1000),
    ]


def test_unit_monthly_result_accumulates_year_to_date(spark):
    assert run_job(
        spark,
        jobs.unit_monthly_result,
        "month_result != 0",
        **make_billing_source(),
        consultant=make_rows("consultant_id unit_code", ("A", 2)),
        payroll=make_rows(
            "consultant_id amount effective_date",
            ("A", 40, "2023-12-31"),
            ("A", 500, "2024-12-31"),
            ("A", 7, "2025-01-01"),
            ("unknown", 7, "2024-02-01"),
        ),
    ) == [
        (1, "2024-03-01", 0, 1000, 0, 0, 1000, 1000),
        (2, "2023-12-01", 0, 0, 40, 0, -40, -40),
        (2, "2024-02-01", 830, 0, 0, 35, 795, 795),
        (2, "2024-12-01", 0, 0, 500, 0, -500, 295),
    ]


def test_quote_for_future_project_uses_latest_salaries(spark):
    [(*base_fields, markup, quoted_price)] = run_job(
        spark,
        jobs.cost_plus_quote,
        project=make_rows(
            "project_type planned_start_date planned_hours",
            ("Fixed", "2025-02-01", 200),
        ),
        project_team=make_assignments((1, "A", None, None), (1, "B", None, None)),
        consultant=make_rows("consultant_id hire_year", ("A", 2024), ("B", 2024)),
        title_history=make_title_history(
            ("A", 1, "2024-01-01", "Hire", 104_000), ("B", 1, "2024-01-01")
        ),
        project_expense=make_rows(
            "project_id amount is_billable", (1, 500, False), (1, 70, True)
        ),
    )
    assert base_fields == [1, "Fixed", 2, 1, 100 * 65 + 500, 70]
    assert 0.15 <= markup <= 0.3 and quoted_price == round(7000 * (1 + markup)) + 70


def test_payroll_is_allocated_by_hours_and_remainder_is_non_billable(spark):
    assert run_job(
        spark,
        jobs.payroll_cost_allocation,
        payroll=make_rows(
            "consultant_id amount effective_date",
            ("A", 1600, "2024-01-25"),
            ("B", "100.01", "2024-01-25"),
        ),
        deliverable=make_rows("project_id", (7,), (8,)),
        timesheet=lines(
            ("A", 1, "2024-01-02", 40),
            ("A", 2, "2024-01-02", -3),
            ("A", 1, "2024-02-02", 9),
            ("B", 1, "2024-01-02", 100),
            ("B", 2, "2024-01-03", 100),
        ),
    ) == [
        ("A", "2024-01-01", "7", 40, 400),
        ("A", "2024-01-01", "non_billable", 120, 1200),
        ("B", "2024-01-01", "7", 100, 50),
        ("B", "2024-01-01", "8", 100, 50),
        ("B", "2024-01-01", "non_billable", 0, 0.01),
    ]


def test_payroll_reconciliation_tolerance_is_inclusive(spark):
    pay_by_month = {"01": 950, "02": "949.99", "03": "1050.01", "05": 1000}
    assert run_job(
        spark,
        jobs.payroll_reconciliation,
        title_history=make_title_history(
            ("A", 1, "2024-01-31", "Hire", 12_000, "2024-04-01")
        ),
        payroll=make_rows(
            "consultant_id amount effective_date",
            *(
                ("A", amount, f"2024-{month}-25")
                for month, amount in pay_by_month.items()
            ),
        ),
    ) == [
        ("A", "2024-02-01", "underpaid", 1, 949.99, 950, 1050),
        ("A", "2024-03-01", "overpaid", 1, 1050.01, 950, 1050),
        ("A", "2024-04-01", "unpaid", 0, 0, 950, 1050),
        ("A", "2024-05-01", "not_employed", 1, 1000, None, None),
    ]


def test_hourly_cost_uses_mean_salary_plus_overhead(spark):
    assert run_job(
        spark,
        jobs.hourly_cost,
        title_history=make_title_history(
            ("A", 1, "2023-01-01", "Hire", 90_000),
            ("A", 2, "2023-12-31", "Promotion", 102_000),
        ),
        payroll=make_rows(
            "consultant_id amount effective_date", ("A", 4000, "2024-01-25")
        ),
    ) == [("A", 2023, 96_000, 60, 5, 0), ("A", 2024, None, None, None, 30)]


def test_instalments_are_calculated_from_remaining_balance(spark):
    expenses = make_rows("amount", (100,), ("0.03",), (-5,))
    assert run_job(spark, jobs.expense_instalments, project_expense=expenses) == [
        *[
            (1, 1, 50, 50),
            (1, 2, 20, 30),
            (1, 3, 9, 21),
            (1, 4, 2.1, 18.9),
            (1, 5, 18.9, 0),
        ],
        *[(2, 1, 0.02, 0.01), (2, 5, 0.01, 0)],
    ]


def test_ledger_splits_by_billable_flag_and_fills_missing_categories(spark):
    assert run_job(
        spark,
        jobs.expense_ledger_summary,
        project_expense=make_rows(
            "project_id expense_date amount category is_billable",
            (1, "2024-12-31", 10, "Travel", True),
            (1, "2024-01-01", -3, "Travel", None),
            (1, "2025-01-01", 99, "Travel", True),
            (1, "2024-01-01", 1, "", False),
            (1, "2024-01-01", 2, None, True),
        ),
    ) == [(1, "Travel", 2, 7, 10, -3, 10, 12), (1, "Uncategorized", 2, 3, 2, 1, 10, 12)]


def test_expense_trend_carries_forward_through_months_without_expenses(spark):
    assert run_job(
        spark,
        jobs.expense_trend_outliers,
        project=make_rows("unit_code", (3,)),
        project_expense=make_rows(
            "project_id expense_date amount",
            (1, "2024-01-09", 10),
            (1, "2024-03-09", 20),
        ),
    ) == [
        (3, "2024-01-01", 10, 10, 20, 0, False),
        (3, "2024-02-01", 0, 10, 10, -1, False),
        (3, "2024-03-01", 20, 30, 25, 1, False),
    ]


def test_expense_window_bounds_are_inclusive(spark):
    expense_dates = ["2024-02-01", "2024-03-01", "2024-01-31", "2024-03-02"]
    assert run_job(
        spark,
        jobs.expense_window_check,
        project=make_rows(
            "planned_start_date planned_end_date", ("2024-02-01", "2024-06-01")
        ),
        deliverable=make_rows(
            "project_id due_date", (1, "2024-03-01"), (5, None), (1, "2024-02-01")
        ),
        project_expense=make_rows(
            "project_id deliverable_id expense_date",
            *((1, 1, day) for day in expense_dates),
            *((1, deliverable_id, "2024-02-01") for deliverable_id in (2, 3)),
        ),
    ) == [
        (3, "2024-01-31", "2024-02-01", "2024-03-01", "too_early"),
        (4, "2024-03-02", "2024-02-01", "2024-03-01", "too_late"),
        (5, "2024-02-01", "2024-02-01", "2024-06-01", "wrong_project"),
        (6, "2024-02-01", "2024-02-01", "2024-02-01", "empty_period"),
    ]


def test_scorecard_uses_latest_answers_and_gives_ties_equal_rank(spark):
    assert run_job(
        spark,
        jobs.client_scorecard,
        project=make_rows(
            "client_id project_status planned_end_date actual_end_date price estimated_budget",
            (1, "Completed", "2024-01-05", "2024-01-05", 60, 999),
            (1, "Completed", "2024-01-05", "2024-01-06", None, 40),
            (2, None, None, None, 100, None),
            (3, None, None, None, None, None),
        ),
        deliverable=make_rows("project_id", (1,)),
        timesheet=lines(("A", 1, None, 6)),
        survey_answer=make_rows(
            "project_id response_id question_id response_value recorded_at",
            (2, "r", "Q1", "4", "2024-02-02"),
            (2, "r", "Q1", "1", "2024-02-01"),
            (2, "r", "Q2", "5", "2024-02-01"),
            (3, "r", "Q1", "5", "2024-02-01"),
        ),
    ) == [
        (1, 2, 2, 1, 100, 6, 1, 4.5, 1),
        (2, 1, 0, 0, 100, 0, 0, None, 1),
        (3, 1, 0, 0, 0, 0, 0, None, 3),
    ]

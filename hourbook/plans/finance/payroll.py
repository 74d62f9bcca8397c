"""Payroll generation, reconciliation and cost allocation."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnull,
    months_between,
    try_divide,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import (
    at_least,
    clamp_upper,
    first_matching_rule,
    all_not_null,
)
from hourbook.functions.dates import (
    trunc_to_month,
    month_sequence,
    add_months_iteratively,
    integer_sequence,
)
from hourbook.functions.draws import Draws
from hourbook.functions.exact import (
    divide_half_even,
    divide_half_up,
    to_hours,
    to_money,
    sum_hours,
)
from hourbook.operators.intervals import clip_intervals
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.ordered import number_rows
from hourbook.plans.timesheets.reports import filter_complete_lines
from hourbook.policy import AS_OF, HOURS_PER_MONTH, REPORTING_START, SEED
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

# Maximum relative deviation of monthly pay from annual salary / 12.
PAY_VARIATION = Decimal("0.05")

_CONSULTANT_MONTH_KEYS = ["consultant_id", "month_start"]


def payroll_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Expand the salary history into monthly payments, numbered in date order.

    Overlapping history rows each generate payments; run ``history_overlaps`` first to detect them.
    Overwrites the ``generated_payroll`` table.
    """
    firm = Firm(spark, source, output)
    return firm.write("generated_payroll", compute_payments_due(firm, as_of, seed))


def compute_payments_due(
    firm: Firm, end_date: date, seed: int, since: date | None = None
) -> DataFrame:
    """Return numbered payments due through ``end_date``, optionally from the month of ``since``."""
    salary_history = join_lookup(
        firm.read("title_history").filter(all_not_null("start_date", "salary")),
        firm.read("consultant").select("consultant_id"),
        "consultant_id",
    ).withColumn("final_day", clamp_upper("end_date", end_date))

    def months_until(day: date | str) -> Column:
        return months_between(trunc_to_month(day), trunc_to_month("start_date")).cast(
            "int"
        )

    month_offsets = integer_sequence(
        at_least(months_until(since)) if since else 0, months_until("final_day")
    )
    sort_columns = ["effective_date", "consultant_id", "start_date", "history_id"]
    payments_due = (
        salary_history.withColumn("step", explode(month_offsets))
        .withColumn("effective_date", add_months_iteratively("start_date", "step"))
        .filter("effective_date <= final_day")
        .select(*sort_columns, "salary")
    )
    pay_factor = Draws(seed, "history_id", "effective_date").uniform(
        "pay", float(1 - PAY_VARIATION), float(1 + PAY_VARIATION)
    )
    return number_rows(payments_due, "payroll_id", sort_columns).select(
        "payroll_id",
        "history_id",
        "consultant_id",
        "effective_date",
        divide_half_up("salary", 12).alias("base_amount"),
        to_money(col("salary") / 12 * pay_factor).alias("amount"),
    )


def payroll_reconciliation(
    spark: SparkSession,
    source: Source,
    since: date = REPORTING_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return consultant-months with missing pay, pay without a salary record, or out-of-range pay."""
    firm = Firm(spark, source)
    salaries = clip_intervals(
        firm.read("title_history").filter(all_not_null("salary")), since, as_of
    ).select(
        "consultant_id",
        explode(month_sequence("start_date", "end_date")).alias("month_start"),
        "salary",
    )
    payments = _select_payments(
        firm.read("payroll").filter(col("effective_date").between(since, as_of))
    )
    finding = first_matching_rule(
        {
            "unpaid": col("payment_count") == 0,
            "not_employed": isnull("lowest_allowed"),
            "underpaid": F.expr("paid_amount < lowest_allowed"),
            "overpaid": F.expr("paid_amount > highest_allowed"),
        }
    )
    aggregations = {
        "payment_count": count("amount"),
        "paid_amount": to_money(F.sum("amount")),
        "lowest_allowed": divide_half_up(F.min("salary") * (1 - PAY_VARIATION), 12),
        "highest_allowed": divide_half_up(F.max("salary") * (1 + PAY_VARIATION), 12),
    }
    return (
        union_by_name([salaries, payments])
        .filter(all_not_null("consultant_id"))
        .groupBy(*_CONSULTANT_MONTH_KEYS)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(*_CONSULTANT_MONTH_KEYS, finding.alias("finding"), *aggregations)
        .filter(all_not_null("finding"))
    )


def payroll_cost_allocation(
    spark: SparkSession, source: Source, hours_per_month: int = HOURS_PER_MONTH
) -> DataFrame:
    """Allocate each consultant's monthly pay to projects in proportion to hours worked.

    The ``non_billable`` row holds the remaining hours and pay, including rounding differences, so
    the allocations always sum to the monthly pay.
    """
    firm = Firm(spark, source)
    deliverable_hours = (
        filter_complete_lines(firm.read("timesheet"))
        .groupBy(
            "deliverable_id",
            "consultant_id",
            trunc_to_month("work_date").alias("month_start"),
        )
        .agg(sum_hours("hours_worked").alias("worked"))
    )
    project_hours = materialize(
        join_lookup(
            deliverable_hours,
            firm.read("deliverable").filter(all_not_null("project_id")),
            "deliverable_id",
        )
        .groupBy(*_CONSULTANT_MONTH_KEYS, "project_id")
        .agg(to_hours(F.sum("worked")).alias("worked"))
        .filter("worked > 0")
    )
    basis_hours = at_least(F.sum("worked"), hours_per_month)
    monthly_totals = (
        union_by_name([_select_payments(firm.read("payroll")), project_hours])
        .filter(all_not_null(*_CONSULTANT_MONTH_KEYS))
        .groupBy(*_CONSULTANT_MONTH_KEYS)
        .agg(F.sum("amount").alias("pay"), basis_hours.alias("basis"))
        .filter(all_not_null("pay"))
    )
    # Double entry: book the full month as non-billable, then offset each project charge against it.
    charge = divide_half_even(col("pay") * col("worked"), "basis")
    transfers_sql = (
        "stack(2, string(project_id), worked, charge, 'non_billable', -worked, -charge)"
    )
    ledger_entries = [
        monthly_totals.selectExpr(
            *_CONSULTANT_MONTH_KEYS,
            "'non_billable' as cost_center",
            "basis as time",
            "pay as cost",
        ),
        join_lookup(project_hours, monthly_totals, _CONSULTANT_MONTH_KEYS)
        .withColumn("charge", charge)
        .selectExpr(
            *_CONSULTANT_MONTH_KEYS, f"{transfers_sql} as (cost_center, time, cost)"
        ),
    ]
    return (
        union_by_name(ledger_entries)
        .groupBy(*_CONSULTANT_MONTH_KEYS, "cost_center")
        .agg(
            sum_hours("time").alias("charged_hours"),
            to_money(F.sum("cost")).alias("charged_amount"),
        )
    )


def hourly_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute salary- and payroll-based hourly costs per consultant and year, including overhead.

    ``monthly_basis_cost`` divides monthly salary by annual hours. It is one twelfth of the true
    cost and is included for comparison with figures that were booked that way.
    """
    firm = Firm(spark, source)
    salaries = firm.read("title_history").selectExpr(
        "consultant_id", "year(start_date) as cost_year", "salary"
    )
    payments = firm.read("payroll").selectExpr(
        "consultant_id", "year(effective_date) as cost_year", "amount"
    )
    avg_salary = avg("salary")
    avg_payment = zeroifnull(
        try_divide(F.sum("amount").cast("double"), count("amount"))
    )
    return (
        union_by_name(
            [
                salaries.filter(all_not_null("salary")),
                payments.filter(all_not_null("amount")),
            ]
        )
        .filter(all_not_null("consultant_id", "cost_year"))
        .groupBy("consultant_id", "cost_year")
        .agg(
            avg_salary.alias("average_salary"),
            cost_per_hour(avg_salary).alias("salary_hourly_cost"),
            cost_per_hour(avg_salary / 12).alias("monthly_basis_cost"),
            cost_per_hour(avg_payment * 12).alias("payroll_hourly_cost"),
        )
    )


def cost_per_hour(annual_pay: Column) -> Column:
    """Convert annual pay to an hourly cost, including overhead."""
    return annual_pay / policy.HOURS_PER_YEAR * float(1 + policy.OVERHEAD)


def _select_payments(payroll: DataFrame) -> DataFrame:
    return payroll.filter(all_not_null("amount")).select(
        "consultant_id", trunc_to_month("effective_date").alias("month_start"), "amount"
    )

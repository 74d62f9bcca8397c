"""Client invoicing: fixed-price projects by deliverable, time-and-material projects by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from hourbook import policy
from hourbook.functions.columns import all_not_null
from hourbook.functions.dates import in_month_range, trunc_to_month
from hourbook.functions.exact import (
    MONEY_TYPE,
    divide_half_up,
    to_hours,
    to_money,
    sum_hours,
)
from hourbook.operators.allocation import reconcile_shares, prorate
from hourbook.operators.joins import join_lookup, build_key_prefilter, union_by_name
from hourbook.plans.workforce.staff import with_title_as_of
from hourbook.sources.firm import Firm, Source


def deliverable_price_split(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate each project's fixed price across its deliverables by planned hours.

    ``balanced_price`` assigns the rounding difference to the last deliverable, so the deliverable
    prices sum to the project price.
    """
    firm = Firm(spark, source)
    prices = compute_deliverable_prices(firm.read("project"), firm.read("deliverable"))
    reconciled = reconcile_shares(
        prices,
        "balanced_price",
        "price",
        "deliverable_price",
        ["project_id"],
        "deliverable_id",
    )
    rounded_price = divide_half_up(
        col("price") * col("planned_hours"), "total_weight", 0
    )
    return reconciled.select(
        "deliverable_id",
        "project_id",
        "deliverable_price",
        rounded_price.cast(MONEY_TYPE).alias("whole_price"),
        "balanced_price",
    )


def fixed_price_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Report delivered, invoiced and running unbilled amounts per fixed-price project and month."""
    cumulative_window = Window.partitionBy("project_id").orderBy("month_start")
    unbilled = F.sum(expr("delivered_amount - invoiced_amount")).over(cumulative_window)
    return compute_fixed_price_billing(Firm(spark, source)).withColumn(
        "unbilled_amount", to_money(unbilled)
    )


def time_and_material_invoices(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Invoice each time-and-material project monthly for its hours and billable expenses.

    Hours are billed at the project's rate for the consultant's title as of the work date. Hours
    with no matching rate are reported as ``unrated_hours``. Overwrites the ``invoices`` table or,
    if ``month`` is given, only that month's partition.
    """
    firm = Firm(spark, source, output)
    invoices = time_billing(firm, (month, month) if month else None)
    if month:
        return firm.write_partition(
            "invoices", invoices, "month_start", month.replace(day=1)
        )
    return firm.write("invoices", invoices, partition_by="month_start")


def compute_deliverable_prices(
    projects: DataFrame, deliverables: DataFrame
) -> DataFrame:
    """Return the deliverables of fixed-price projects with their prorated ``deliverable_price``."""
    fixed_price_projects = projects.filter(
        (col("project_type") == policy.FIXED) & all_not_null("price")
    )
    return prorate(
        deliverables.filter(all_not_null("planned_hours")),
        "deliverable_price",
        pots=fixed_price_projects.select("project_id", "price"),
        amount="price",
        weight="planned_hours",
        by=["project_id"],
    )


def compute_fixed_price_billing(firm: Firm) -> DataFrame:
    """Compute ``delivered_amount`` and ``invoiced_amount`` per fixed-price project and month."""
    return (
        compute_deliverable_prices(firm.read("project"), firm.read("deliverable"))
        .filter("total_weight != 0")
        .selectExpr(
            "project_id",
            "deliverable_price as worth",
            "stack(2, submission_date, false, invoiced_date, true) as (day, is_invoice)",
        )
        .filter(all_not_null("day"))
        .groupBy("project_id", trunc_to_month("day").alias("month_start"))
        .agg(
            to_money(expr("sum(if(is_invoice, null, worth))")).alias(
                "delivered_amount"
            ),
            to_money(expr("sum(if(is_invoice, worth, null))")).alias("invoiced_amount"),
        )
    )


def time_billing(firm: Firm, months: tuple[date, date] | None = None) -> DataFrame:
    """Compute monthly invoices per time-and-material project, optionally for a range of months."""
    tm_projects = firm.read("project").filter(
        col("project_type") == policy.TIME_AND_MATERIAL
    )
    tm_deliverables = join_lookup(
        firm.read("deliverable"), tm_projects, "project_id", "left_semi"
    )
    lines = firm.read("timesheet").transform(
        build_key_prefilter(tm_deliverables, "deliverable_id")
    )
    expenses = firm.read("project_expense")
    if months:
        lines = lines.filter(in_month_range("work_date", *months))
        expenses = expenses.filter(in_month_range("expense_date", *months))
    billable_expenses = expenses.filter(
        col("is_billable") & all_not_null("expense_date", "amount")
    ).select(
        "project_id", trunc_to_month("expense_date").alias("month_start"), "amount"
    )
    return (
        union_by_name([aggregate_hours_with_rates(firm, lines), billable_expenses])
        .groupBy("project_id", "month_start")
        .agg(
            to_hours(expr("sum(if(hourly_rate is null, null, worked))")).alias(
                "billed_hours"
            ),
            to_hours(expr("sum(if(hourly_rate is null, worked, null))")).alias(
                "unrated_hours"
            ),
            to_money(expr("sum(worked * hourly_rate)")).alias("labor_amount"),
            to_money(F.sum("amount")).alias("expense_amount"),
        )
        .join(tm_projects.select("project_id"), "project_id")
        .withColumn("invoice_total", to_money(expr("labor_amount + expense_amount")))
    )


def aggregate_hours_with_rates(firm: Firm, timesheet: DataFrame) -> DataFrame:
    """Sum hours per deliverable, title and month, and join the project and any ``hourly_rate``.

    ``salary_hours`` sums hours times annual salary, and ``uncosted`` sums hours with no salary.
    Only the title lookup runs on individual lines. Projects and rates are joined after aggregation.
    """
    lines = timesheet.filter(
        all_not_null("deliverable_id", "work_date", "hours_worked")
    )
    monthly_hours = (
        with_title_as_of(
            lines, firm.read("title_history"), "work_date", "title_level", "salary"
        )
        .groupBy(
            "deliverable_id",
            "title_level",
            trunc_to_month("work_date").alias("month_start"),
        )
        .agg(
            sum_hours("hours_worked").alias("worked"),
            expr("sum(hours_worked * salary) as salary_hours"),
            expr("sum(if(salary is null, hours_worked, null)) as uncosted"),
        )
    )
    rates = (
        firm.read("billing_rate")
        .filter(all_not_null("hourly_rate"))
        .groupBy("project_id", "title_level")
        .agg(max_by("hourly_rate", "billing_rate_id").alias("hourly_rate"))
    )
    project_lookup = firm.read("deliverable").select("deliverable_id", "project_id")
    hours_with_project = join_lookup(monthly_hours, project_lookup, "deliverable_id")
    return join_lookup(hours_with_project, rates, ["project_id", "title_level"], "left")

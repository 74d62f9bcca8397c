"""Profit and loss reports by project and business unit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when, year, zeroifnull

from hourbook import policy
from hourbook.functions.columns import explode_literals
from hourbook.functions.dates import in_month_range, trunc_to_month, month_sequence
from hourbook.functions.exact import MONEY_TYPE, divide_half_up, to_hours, to_money
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.plans.finance.invoices import (
    compute_fixed_price_billing,
    aggregate_hours_with_rates,
    time_billing,
)
from hourbook.plans.finance.quotes import is_fixed_price
from hourbook.plans.workforce.staff import unit_or_default
from hourbook.policy import AS_OF, REPORTING_START
from hourbook.sources.firm import Firm, Source


def project_profitability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each project's profit as actual revenue minus labor cost and expenses.

    Labor cost uses the consultant's salary as of the work date, plus overhead. Sums are exact and
    rounded only once.
    """
    firm = Firm(spark, source)
    expenses = firm.read("project_expense").select(
        "project_id", "amount", "is_billable"
    )
    totals = (
        union_by_name(
            [aggregate_hours_with_rates(firm, firm.read("timesheet")), expenses]
        )
        .groupBy("project_id")
        .agg(
            F.sum("worked").alias("worked"),
            F.sum("uncosted").alias("uncosted"),
            F.sum("salary_hours").alias("salary_hours"),
            F.sum("amount").alias("spent"),
            expr("sum(worked * hourly_rate) as fees"),
            expr("sum(if(is_billable, amount, null)) as recharged"),
        )
    )
    labor_cost = divide_half_up(
        col("salary_hours") * (1 + policy.OVERHEAD), policy.HOURS_PER_YEAR
    )
    billed_amount = to_money(zeroifnull("fees") + zeroifnull("recharged"))
    return (
        firm.read("project")
        .filter(col("project_type").isin(policy.FIXED, policy.TIME_AND_MATERIAL))
        .join(totals, "project_id", "left")
        .select(
            "project_id",
            to_hours("worked").alias("total_hours"),
            to_hours("uncosted").alias("uncosted_hours"),
            to_money(labor_cost).alias("labor_cost"),
            to_money("spent").alias("expense_cost"),
            when(is_fixed_price(), col("price"))
            .otherwise(billed_amount)
            .alias("revenue"),
        )
        .withColumn(
            "profit", expr("revenue - labor_cost - expense_cost").cast(MONEY_TYPE)
        )
    )


def unit_monthly_result(
    spark: SparkSession,
    source: Source,
    since: date = REPORTING_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute each unit's monthly and year-to-date profit from invoices, payroll and expenses."""
    firm = Firm(spark, source)
    expenses = firm.read("project_expense").filter(
        in_month_range("expense_date", since, as_of)
    )
    payroll = firm.read("payroll").filter(
        in_month_range("effective_date", since, as_of)
    )
    project_entries = [
        time_billing(firm, (since, as_of)).withColumnRenamed(
            "invoice_total", "time_revenue"
        ),
        compute_fixed_price_billing(firm).withColumnRenamed(
            "invoiced_amount", "fixed_revenue"
        ),
        _sum_by_month(expenses, "project_id", "expense_date", "expense_cost"),
    ]
    monthly_payroll = _sum_by_month(
        payroll, "consultant_id", "effective_date", "payroll_cost"
    )
    month_spine = (
        spark.range(1)
        .select(explode(month_sequence(since, as_of)).alias("month_start"))
        .withColumn("unit_code", explode_literals(policy.UNITS))
    )
    ledger_entries = [
        join_lookup(union_by_name(project_entries), firm.read("project"), "project_id"),
        join_lookup(monthly_payroll, firm.read("consultant"), "consultant_id"),
    ]
    amount_columns = ["time_revenue", "fixed_revenue", "payroll_cost", "expense_cost"]
    profit = expr("time_revenue + fixed_revenue - payroll_cost - expense_cost")
    ytd_window = Window.partitionBy("unit_code", year("month_start")).orderBy(
        "month_start"
    )
    return (
        union_by_name([month_spine, *ledger_entries])
        .filter(col("month_start").between(trunc_to_month(since), as_of))
        .groupBy(unit_or_default(), "month_start")
        .agg(*(to_money(F.sum(column)).alias(column) for column in amount_columns))
        .withColumn("month_result", to_money(profit))
        .withColumn("year_to_date", to_money(F.sum("month_result").over(ytd_window)))
    )


def _sum_by_month(
    df: DataFrame, group_key: str, date_column: str, output_column: str
) -> DataFrame:
    return df.groupBy(group_key, trunc_to_month(date_column).alias("month_start")).agg(
        F.sum("amount").alias(output_column)
    )

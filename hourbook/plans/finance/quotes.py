"""Project cost estimates, revenue estimates and price quotes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    struct,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import clamp_upper, holds, all_not_null
from hourbook.functions.draws import Draws
from hourbook.functions.exact import divide_half_up, to_money
from hourbook.operators.joins import join_lookup
from hourbook.operators.temporal import as_of_join
from hourbook.plans.finance.payroll import cost_per_hour
from hourbook.plans.finance.rates import base_rate
from hourbook.plans.workforce.staff import (
    BUSY_YEARS,
    has_known_title,
    build_title_timeline,
)
from hourbook.policy import SEED, YEARS_TO_TOP_RATE
from hourbook.sources.firm import Firm, Source
from hourbook.sources.planning_documents import (
    parse_documents,
    extract_planned_expenses,
)
from hourbook.sources.storage import materialize

# Sum planned amounts without first rounding them to cents.
_UNROUNDED_TYPE = "decimal(26,10)"


def project_estimate(
    spark: SparkSession, source: Source, output: str | None = None, price_unit: int = 1
) -> DataFrame:
    """Compute each project's estimated cost, revenue and quote from its team and planned expenses.

    The quote is the revenue rounded to a multiple of ``price_unit``. It is written to the working
    copy of ``project`` as the price for fixed-price projects and as the budget for all others.
    """
    firm = Firm(spark, source, output)
    projects = firm.read("project")
    labor = estimate_labor(firm, projects, firm.read("project_team"))
    expenses = extract_planned_expenses(
        parse_documents(firm.read("project_document")), _UNROUNDED_TYPE
    )
    estimates = materialize(compute_quotes(labor, expenses, price_unit))
    quote_updates = projects.join(estimates, "project_id").select(
        "project_id", *booked_quote_columns()
    )
    firm.working_copy("project").update(quote_updates)
    return estimates


def cost_plus_quote(
    spark: SparkSession, source: Source, price_unit: int = 1, seed: int = SEED
) -> DataFrame:
    """Compute a cost-plus quote for each project from its labor cost and posted expenses.

    Fixed prices add a random margin to internal costs and pass billable expenses through at cost.
    Budgets add a random buffer to the total. Members with no salary in the start year (e.g. a future
    year) fall back to their latest salary; ``uncosted_members`` counts those with neither.
    """
    firm = Firm(spark, source)
    draws = Draws(seed, "project_id")
    markup = when(
        is_fixed_price(), draws.uniform("markup", *policy.PROFIT_MARGINS)
    ).otherwise(draws.uniform("markup", *policy.BUDGET_BUFFERS))
    unrounded_quote = when(
        is_fixed_price(), expr("own_cost * (1 + markup) + billable_expenses")
    ).otherwise(expr("(own_cost + billable_expenses) * (1 + markup)"))
    projects = firm.read("project")
    team = firm.read("project_team")
    return (
        estimate_labor(firm, projects, team, use_latest_salary=True)
        .join(_aggregate_expenses(firm.read("project_expense")), "project_id", "left")
        .select(
            "project_id",
            "project_type",
            "member_count",
            "uncosted_members",
            to_money(
                to_money("labor_cost") + to_money("expenses") - to_money("billable")
            ).alias("own_cost"),
            to_money("billable").alias("billable_expenses"),
            markup.cast("decimal(4,3)").alias("markup"),
        )
        .withColumn("quoted_amount", _round_to_price_unit(unrounded_quote, price_unit))
    )


def estimate_labor(
    firm: Firm, projects: DataFrame, team: DataFrame, use_latest_salary: bool = False
) -> DataFrame:
    """Estimate ``labor_cost`` and ``summed_rates`` per project, with equal hours per member.

    Each title's rate is based on the experience of the first member assigned with that title.
    Member costs use the mean salary for the project's start year. If it is missing, the cost is
    zero unless ``use_latest_salary`` enables the latest-salary fallback needed for future years.
    """
    planned_projects = projects.filter(
        all_not_null("planned_hours", "planned_start_date")
    ).select("project_id", "project_type", "planned_hours", "planned_start_date")
    first_assignments = team.groupBy("project_id", "consultant_id").agg(
        F.min("assignment_id").alias("joined")
    )
    members = join_lookup(first_assignments, planned_projects, "project_id").withColumn(
        "year", year("planned_start_date")
    )
    members = as_of_join(
        members,
        _build_career_timeline(firm),
        "consultant_id",
        "planned_start_date",
        "start_date",
        BUSY_YEARS,
    ).filter(has_known_title())

    mean_salary = try_element_at("mean_salaries", col("year"))
    salary = coalesce(mean_salary, "salary") if use_latest_salary else mean_salary
    experience_years = clamp_upper(
        expr("min_by(bigint(year) - hire_year, joined)"), YEARS_TO_TOP_RATE
    )
    seniority_factor = 1 + experience_years * (1 / Decimal(YEARS_TO_TOP_RATE))
    discount = when(is_fixed_price(), policy.FIXED_PRICE_DISCOUNT).otherwise(Decimal(0))
    member_count = F.sum("people")
    labor_cost = cost_per_hour(F.sum("salaries")) * col("planned_hours") / member_count
    return (
        members.groupBy(*planned_projects.columns, "title_level")
        .agg(
            count("*").alias("people"),
            count(salary).alias("costed"),
            zeroifnull(F.sum(salary)).alias("salaries"),
            to_money(base_rate() * seniority_factor * (1 - discount)).alias("rate"),
        )
        .groupBy(*planned_projects.columns)
        .agg(
            member_count.alias("member_count"),
            (member_count - F.sum("costed")).alias("uncosted_members"),
            labor_cost.alias("labor_cost"),
            to_money(F.sum(col("rate") * col("people"))).alias("summed_rates"),
        )
    )


def compute_quotes(
    labor: DataFrame, expenses: DataFrame, price_unit: int = 1
) -> DataFrame:
    """Build quotes from ``estimate_labor``, adding all expenses to cost and billable ones to revenue."""
    summed_fees = (col("summed_rates") * col("planned_hours")).cast("decimal(26,2)")
    # Use 12 decimal places to avoid double-rounding errors for quotients close to a rounding tie.
    labor_revenue = (summed_fees / col("member_count").cast("decimal(11,0)")).cast(
        "decimal(30,12)"
    )
    revenue = labor_revenue + zeroifnull("billable").cast(_UNROUNDED_TYPE)
    return labor.join(_aggregate_expenses(expenses), "project_id", "left").select(
        "project_id",
        "member_count",
        "uncosted_members",
        (col("labor_cost") + zeroifnull("expenses")).alias("estimated_cost"),
        revenue.cast("double").alias("estimated_revenue"),
        _round_to_price_unit(revenue, price_unit).alias("quoted_amount"),
    )


def booked_quote_columns() -> list[Column]:
    """Return the ``price`` and ``estimated_budget`` columns with ``quoted_amount`` applied."""
    quoted_amount = col("quoted_amount")
    return [
        when(is_fixed_price(), quoted_amount).otherwise(col("price")).alias("price"),
        when(is_fixed_price(), col("estimated_budget"))
        .otherwise(quoted_amount)
        .alias("estimated_budget"),
    ]


def is_fixed_price() -> Column:
    """Return whether the project is fixed-price. Unknown and null types evaluate to false."""
    return holds(col("project_type") == policy.FIXED)


def _build_career_timeline(firm: Firm) -> DataFrame:
    """Enrich the title timeline with each consultant's ``hire_year`` and ``mean_salaries`` by year.

    Rows per consultant are bounded by the date range, and the timeline is already partitioned by
    consultant. Joining here avoids two shuffles of the team member rows.
    """
    history = firm.read("title_history").filter(all_not_null("start_date"))
    hire_years = (
        firm.read("consultant")
        .filter(all_not_null("hire_year"))
        .select("consultant_id", "hire_year")
    )
    salaries = (
        history.groupBy("consultant_id", year("start_date").alias("year"))
        .agg(avg("salary").alias("mean"))
        .groupBy("consultant_id")
        .agg(
            map_from_entries(collect_list(struct("year", "mean"))).alias(
                "mean_salaries"
            )
        )
    )
    titles = build_title_timeline(history).select(
        "consultant_id", "start_date", "superseded_on", "title_level", "salary"
    )
    return titles.join(hire_years, "consultant_id").join(salaries, "consultant_id")


def _round_to_price_unit(amount: Column, price_unit: int) -> Column:
    return to_money(divide_half_up(amount, price_unit, 0) * price_unit)


def _aggregate_expenses(expenses: DataFrame) -> DataFrame:
    return expenses.groupBy("project_id").agg(
        F.sum("amount").alias("expenses"),
        expr("sum(if(is_billable, amount, null)) as billable"),
    )

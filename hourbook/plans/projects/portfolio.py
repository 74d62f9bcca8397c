"""Project portfolio metrics per business unit: active project counts and growth targets."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import at_least, explode_literals, literal, all_not_null
from hourbook.functions.dates import trunc_to_month, month_sequence
from hourbook.functions.draws import Draws
from hourbook.functions.exact import divide_down, divide_up, truncate
from hourbook.operators.joins import union_by_name
from hourbook.plans.workforce.staff import has_known_unit, unit_or_default
from hourbook.policy import GROWTH_RATES, SEED
from hourbook.sources.firm import Firm, Source

# The growth plan assumes one new project per year for every two consultants.
STAFF_PER_NEW_PROJECT = 2
# The conservative plan assumes one per four consultants, plus 10% growth, with a minimum of five.
_CONSERVATIVE_STAFF_PER_PROJECT = 4
_CONSERVATIVE_GROWTH_FACTOR = Decimal("1.1")
_MIN_PROJECTS = 5


def active_projects_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count each unit's planned, running, overdue, started and ended projects at every month end.

    Each project emits a +1 delta in the month it enters a measure and a -1 when it leaves.
    A running sum of the monthly deltas avoids a range join between projects and months.
    """
    projects = Firm(spark, source).read("project")
    measure_ranges = _measure_month_ranges()
    range_structs = [
        struct(lit(name).alias("measure"), start.alias("since"), end.alias("until"))
        for name, (start, end) in measure_ranges.items()
    ]
    deltas = (
        projects.filter(has_known_unit())
        .select("unit_code", inline(array(*range_structs)))
        .filter("since is not null and (until is null or since < until)")
        .selectExpr(
            "unit_code", "measure", "stack(2, since, 1, until, -1) as (month, step)"
        )
        .filter(all_not_null("month"))
    )
    calendar = (
        get_planned_months(projects)
        .select(explode("months").alias("month"))
        .select(
            "month",
            explode_literals(policy.UNITS).alias("unit_code"),
            lit(True).alias("is_reported"),
        )
    )
    running_window = Window.partitionBy("unit_code").orderBy("month")
    return (
        union_by_name([calendar, deltas])
        .groupBy("unit_code", "month")
        .agg(
            bool_or("is_reported").alias("is_reported"),
            *(
                expr(f"sum(if(measure = '{name}', step, 0)) as {name}")
                for name in measure_ranges
            ),
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in measure_ranges}
        )
        .filter("is_reported")
        .select(last_day("month").alias("month_end"), "unit_code", *measure_ranges)
    )


def project_targets(
    spark: SparkSession,
    source: Source,
    growth_rates: Mapping[int, Decimal] = GROWTH_RATES,
    seed: int = SEED,
) -> DataFrame:
    """Forecast yearly staff targets and monthly project targets from each unit's initial headcount.

    Yearly targets are split evenly by month; each remaining project goes to a random busy month.
    """
    return compute_monthly_targets(
        Firm(spark, source).read("consultant"), growth_rates, seed
    )


def month_target(consultants: DataFrame, month: date, seed: int) -> int:
    """Return the target number of new projects for a month, summed across all units.

    Years after the last configured growth rate use ``policy.LATER_PROJECT_GROWTH``.
    """
    years = range(policy.FOUNDING_YEAR, max(month.year, policy.FOUNDING_YEAR) + 1)
    rates = {
        year: GROWTH_RATES.get(year, policy.LATER_PROJECT_GROWTH) for year in years
    }
    targets = compute_monthly_targets(consultants, rates, seed)
    month_targets = targets.filter(
        (col("plan_year") == month.year) & (col("month_no") == month.month)
    )
    return month_targets.agg(zeroifnull(F.sum("month_target"))).first()[0]


def compute_monthly_targets(
    consultants: DataFrame, growth_rates: Mapping[int, Decimal], seed: int
) -> DataFrame:
    """Compute the ``project_targets`` output for the given consultants."""
    initial_staff = consultants.filter(col("hire_year") <= min(growth_rates))
    units = consultants.sparkSession.range(1).select(
        explode_literals(policy.UNITS).alias("unit_code")
    )
    draws = Draws(seed, "unit_code", "plan_year")
    extra_projects = F.filter(
        F.slice(literal(range(12)), 1, (col("year_target") % 12).cast("int")),
        lambda index: draws.at(index).integer("month", *policy.BUSY_MONTHS)
        == col("month_no"),
    )
    conservative_target = truncate(
        divide_down("staff_target", _CONSERVATIVE_STAFF_PER_PROJECT)
        * _CONSERVATIVE_GROWTH_FACTOR
    )
    return (
        union_by_name([units, initial_staff.select("consultant_id", unit_or_default())])
        .groupBy("unit_code")
        .agg(count("consultant_id").alias("base"))
        .select("unit_code", inline(_yearly_targets(col("base"), growth_rates)))
        .withColumn("month_no", explode_literals(range(1, 13)))
        .select(
            "unit_code",
            "plan_year",
            "month_no",
            "staff_target",
            "year_target",
            at_least(conservative_target, _MIN_PROJECTS).alias("staff_based_target"),
            divide_down("year_target", 12).alias("base_month_target"),
            (divide_down("year_target", 12) + size(extra_projects)).alias(
                "month_target"
            ),
        )
    )


def unit_share_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Flag, for each year, the unit whose project share is furthest below its staff share."""
    firm = Firm(spark, source)
    year_window = Window.partitionBy("plan_year")
    # Multiply the gap by both denominators (the same for all units) so that ties compare exactly.
    exact_gap = expr(
        "cast(staff_count as decimal(18,0)) * next_total"
        " - cast(project_count as decimal(18,0)) * greatest(all_staff, 1)"
    )
    return (
        _aggregate_unit_years(firm.read("consultant"), firm.read("project"))
        .withColumn("next_total", F.sum("project_count").over(year_window) + 1)
        .withColumns(
            {
                "target_share": zeroifnull(try_divide("staff_count", "all_staff")),
                "current_share": col("project_count") / col("next_total"),
                "lag_rank": row_number().over(
                    year_window.orderBy(exact_gap.desc(), "unit_code")
                ),
            }
        )
        .selectExpr(
            "plan_year",
            "unit_code",
            "staff_count",
            "staff_count > 0 as is_active",
            "project_count",
            "target_share",
            "current_share",
            "target_share - current_share as share_gap",
            "lag_rank = 1 as gets_next_project",
        )
    )


def get_planned_months(projects: DataFrame) -> DataFrame:
    """Return one row with a ``months`` array spanning the earliest to the latest planned start."""
    months = month_sequence(F.min("planned_start_date"), F.max("planned_start_date"))
    return projects.agg(months.alias("months"))


def _measure_month_ranges() -> dict[str, tuple[Column, Column]]:
    """Map each measure to the half-open month range ``[start, end)`` in which a project counts."""
    planned_start = when(
        all_not_null("planned_end_date"), trunc_to_month("planned_start_date")
    )
    start_month = trunc_to_month("actual_start_date")
    end_month = trunc_to_month("actual_end_date")
    past_due = trunc_to_month(date_add("planned_end_date", 1))
    past_end = trunc_to_month(date_add("actual_end_date", 1))
    overdue_start = when(
        all_not_null("actual_start_date", "planned_end_date"),
        greatest(start_month, past_due),
    )
    return {
        "planned_active": (planned_start, past_due),
        "running": (start_month, past_end),
        "overdue": (overdue_start, past_end),
        "started": (start_month, add_months(start_month, 1)),
        "ended": (end_month, add_months(end_month, 1)),
    }


def _yearly_targets(
    base_headcount: Column, growth_rates: Mapping[int, Decimal]
) -> Column:
    """Build yearly targets. Staff is truncated each year; projects compound exactly, then round up."""
    targets = []
    headcount = base_headcount
    factor = Fraction(1, STAFF_PER_NEW_PROJECT)
    for year, rate in sorted(growth_rates.items()):
        headcount = truncate(headcount * (1 + rate))
        factor = factor * Fraction(1 + rate)
        project_count = divide_up(
            base_headcount * Decimal(factor.numerator), Decimal(factor.denominator)
        )
        targets.append(
            struct(
                lit(year).alias("plan_year"),
                headcount.alias("staff_target"),
                project_count.alias("year_target"),
            )
        )
    return array(*targets)


def _aggregate_unit_years(consultants: DataFrame, projects: DataFrame) -> DataFrame:
    """Count projects and cumulative unit and firm-wide hires per unit, for each year with projects."""
    hires = consultants.selectExpr(
        "hire_year as plan_year", "unit_code as unit", "true as is_hire"
    )
    project_starts = projects.selectExpr(
        "year(planned_start_date) as plan_year", "unit_code as unit", "false as is_hire"
    )
    running_window = Window.partitionBy("unit_code").orderBy("plan_year")
    return (
        union_by_name([hires, project_starts])
        .filter(all_not_null("plan_year"))
        .groupBy("plan_year", "unit", "is_hire")
        .count()
        .withColumn("unit_code", explode_literals(policy.UNITS))
        .groupBy("plan_year", "unit_code")
        .agg(
            expr("sum(if(is_hire and unit = unit_code, count, 0)) as staff_count"),
            expr("sum(if(is_hire, count, 0)) as all_staff"),
            expr(
                "sum(if(not is_hire and unit = unit_code, count, 0)) as project_count"
            ),
            expr("bool_or(not is_hire) as has_projects"),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("staff_count", "all_staff")
            }
        )
        .filter("has_projects")
    )

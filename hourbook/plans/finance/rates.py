"""Hourly rates for time-and-material projects."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    col,
    count_distinct,
    expr,
    isnull,
    least,
    when,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import explode_literals, map_lookup, all_not_null
from hourbook.functions.draws import Draws
from hourbook.functions.exact import divide_half_even, to_money
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.plans.workforce.staff import (
    has_known_title,
    build_title_timeline,
    with_title_as_of,
)
from hourbook.policy import SEED
from hourbook.sources.firm import Firm, Source

_DEFAULT_EXPERIENCE_YEARS = 5
_NEGOTIATION_FACTOR_RANGE = (0.95, 1.05)
_FLAT_MARKUP_RANGE = (1.0, 1.2)


def billing_rate_cards(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a rate for every title on each time-and-material project to ``rate_cards``.

    The list rate is based on the average experience of all title holders as of the project's
    planned start date. ``hourly_rate`` applies a random adjustment of a few percent.
    """
    firm = Firm(spark, source, output)
    return firm.write("rate_cards", build_rate_cards(firm, firm.read("project"), seed))


def flat_rate_cards(
    spark: SparkSession, source: Source, step: int = 5, seed: int = SEED
) -> DataFrame:
    """Build rate cards for only the titles on each team, rounded to multiples of ``step``.

    Applies a random markup of up to 20% to the base rate, regardless of experience.
    """
    firm = Firm(spark, source)
    members = join_lookup(
        firm.read("project_team"),
        _filter_time_and_material(firm.read("project")),
        "project_id",
    )
    markup = Draws(seed, "project_id", "title_level").uniform(
        "markup", *_FLAT_MARKUP_RANGE
    )
    return (
        with_title_as_of(
            members, firm.read("title_history"), "planned_start_date", "title_level"
        )
        .filter(has_known_title())
        .groupBy("project_id", "title_level")
        .agg(count_distinct("consultant_id").alias("member_count"))
        .withColumn("base_rate", to_money(base_rate()))
        .withColumn("hourly_rate", to_money(bround(base_rate() * markup / step) * step))
    )


def build_rate_cards(firm: Firm, projects: DataFrame, seed: int) -> DataFrame:
    """Return one row of rates per title for each time-and-material project in ``projects``."""
    hourly_projects = _filter_time_and_material(projects)
    start_dates = hourly_projects.select("planned_start_date").distinct()
    # Represent mean experience as the exact fraction total_years / holder_count.
    holder_count = expr("greatest(holder_count, 1)")
    total_years = when(col("holder_count") == 0, _DEFAULT_EXPERIENCE_YEARS).otherwise(
        expr("holder_count * year(planned_start_date) - hire_years")
    )
    total_years_cap = holder_count * policy.YEARS_TO_TOP_RATE
    scaled_rate = base_rate() * (total_years_cap + least(total_years, total_years_cap))
    list_rates = _aggregate_title_holders(
        start_dates, firm.read("consultant"), firm.read("title_history")
    ).withColumns(
        {
            "average_experience": total_years / holder_count,
            "list_rate": divide_half_even(scaled_rate, total_years_cap),
            "unrounded": scaled_rate / total_years_cap,
        }
    )
    negotiation_factor = Draws(seed, "project_id", "title_level").uniform(
        "negotiation", *_NEGOTIATION_FACTOR_RANGE
    )
    return join_lookup(hourly_projects, list_rates, "planned_start_date").select(
        "project_id",
        "title_level",
        "holder_count",
        "average_experience",
        "list_rate",
        to_money(bround(col("unrounded") * negotiation_factor, 2)).alias("hourly_rate"),
    )


def base_rate() -> Column:
    """Return the hourly rate for ``title_level`` before any experience adjustment."""
    return map_lookup("title_level", policy.BASE_RATES)


def _filter_time_and_material(projects: DataFrame) -> DataFrame:
    hourly_projects = projects.filter(col("project_type") == policy.TIME_AND_MATERIAL)
    return hourly_projects.filter(all_not_null("planned_start_date")).select(
        "project_id", "planned_start_date"
    )


def _aggregate_title_holders(
    start_dates: DataFrame, consultants: DataFrame, history: DataFrame
) -> DataFrame:
    """Per ``planned_start_date`` and title, the number of holders and the sum of their hire years.

    People enter and leave a title on certain days. A running sum of those changes answers every
    day at once, where a join of days and people would be their product.
    """
    deltas = (
        build_title_timeline(history)
        .filter(has_known_title())
        .join(consultants.filter(all_not_null("hire_year")), "consultant_id")
        .selectExpr(
            "title_level",
            "hire_year",
            "stack(2, start_date, 1L, superseded_on, -1L) as (planned_start_date, change)",
        )
        .filter(all_not_null("planned_start_date"))
    )
    date_title_pairs = start_dates.select(
        "*", explode_literals(policy.TITLES).alias("title_level")
    )
    cumulative_window = Window.partitionBy("title_level").orderBy("planned_start_date")
    sum_columns = {"holder_count": "change", "hire_years": expr("change * hire_year")}
    return (
        union_by_name([deltas, date_title_pairs])
        .groupBy("title_level", "planned_start_date")
        .agg(
            bool_or(isnull("change")).alias("is_asked"),
            *(
                zeroifnull(F.sum(column)).alias(name)
                for name, column in sum_columns.items()
            ),
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in sum_columns}
        )
        .filter("is_asked")
    )

"""Client scorecard and directory jobs, each with one row per client."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    initcap,
    lit,
    min_by,
    regexp_extract_all,
    when,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import map_lookup, all_not_null
from hourbook.functions.draws import Draws
from hourbook.functions.exact import divide_half_up, to_hours, to_money, truncate
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.ordered import number_rows, hash_block, with_prefix_sum
from hourbook.plans.clients.feedback import survey_score, pivot_surveys
from hourbook.plans.timesheets.reports import with_hours_worked
from hourbook.policy import SEED
from hourbook.sources.firm import Firm, Source

# Locations served by each business unit, as (state or country, city).
LOCATIONS = {
    1: (
        ("California", "Los Angeles"),
        ("New York", "New York City"),
        ("Illinois", "Chicago"),
        ("Texas", "Houston"),
        ("Pennsylvania", "Philadelphia"),
        ("Arizona", "Phoenix"),
        ("Texas", "San Antonio"),
        ("California", "San Diego"),
        ("Texas", "Dallas"),
        ("California", "San Jose"),
    ),
    2: (
        ("Brazil", "São Paulo"),
        ("Mexico", "Mexico City"),
        ("Argentina", "Buenos Aires"),
        ("Colombia", "Bogotá"),
        ("Peru", "Lima"),
        ("Venezuela", "Caracas"),
        ("Chile", "Santiago"),
        ("Ecuador", "Quito"),
        ("Guatemala", "Guatemala City"),
        ("Cuba", "Havana"),
    ),
    3: (
        ("England", "London"),
        ("France", "Paris"),
        ("Germany", "Berlin"),
        ("Spain", "Madrid"),
        ("Italy", "Rome"),
        ("Netherlands", "Amsterdam"),
        ("Russia", "Moscow"),
        ("Sweden", "Stockholm"),
        ("Poland", "Warsaw"),
        ("Austria", "Vienna"),
    ),
    4: (
        ("China", "Shanghai"),
        ("Japan", "Tokyo"),
        ("India", "Mumbai"),
        ("South Korea", "Seoul"),
        ("Australia", "Sydney"),
        ("Indonesia", "Jakarta"),
        ("Philippines", "Manila"),
        ("Thailand", "Bangkok"),
        ("Malaysia", "Kuala Lumpur"),
        ("Vietnam", "Ho Chi Minh City"),
    ),
}
# The source assigns location ids from 1, region by region in this order.
LOCATIONS_BY_ID = dict(
    enumerate(
        ((unit, *location) for unit in (1, 3, 2, 4) for location in LOCATIONS[unit]),
        start=1,
    )
)
_LEGAL_FORMS = ("Inc", "LLC", "Ltd", "PLC", "Group")


def client_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each client: projects, on-time delivery, contract value, hours and satisfaction."""
    firm = Firm(spark, source)
    projects = firm.read("project").filter(all_not_null("client_id"))
    hours_worked = with_hours_worked(firm.read("deliverable"), firm.read("timesheet"))
    scores = pivot_surveys(firm.read("survey_answer"), "Q1", "Q2").select(
        "project_id", survey_score().alias("score")
    )
    project_metrics = (
        union_by_name([hours_worked, scores])
        .groupBy("project_id")
        .agg(
            F.sum("worked").alias("worked"),
            F.sum("score").alias("score"),
            count("score").alias("scored"),
        )
    )
    is_completed = col("project_status") == policy.COMPLETED
    is_on_time = is_completed & expr("actual_end_date <= planned_end_date")
    contract_value = to_money(F.sum(coalesce("price", "estimated_budget"))).alias(
        "contract_value"
    )
    satisfaction = divide_half_up(F.sum("score"), F.sum("scored"), 1).cast(
        "decimal(2,1)"
    )
    scorecards = (
        projects.join(project_metrics, "project_id", "left")
        .groupBy("client_id")
        .agg(
            count("*").alias("project_count"),
            count_if(is_completed).alias("completed_count"),
            count_if(is_on_time).alias("on_time_count"),
            contract_value,
            to_hours(F.sum("worked")).alias("total_hours"),
            zeroifnull(F.sum("scored")).alias("survey_count"),
            satisfaction.alias("satisfaction"),
        )
    )
    # Rank the distinct contract values so that any number of tied clients share one rank.
    value_counts = (
        projects.groupBy("client_id")
        .agg(contract_value)
        .groupBy("contract_value")
        .count()
    )
    ranks = with_prefix_sum(value_counts, "larger", "count", [desc("contract_value")])
    return join_lookup(
        scorecards,
        ranks.selectExpr("contract_value", "larger + 1 as value_rank"),
        "contract_value",
    )


def client_directory(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Generate a synthetic client table for sharing project data without real client names.

    Each client id gets a name derived from its first project and a random location. Each region
    gets its share of the clients, rounded down, and the remainder goes to the home region.
    """
    projects = Firm(spark, source).read("project").filter(all_not_null("client_id"))
    draws = Draws(seed, "client_id")
    clients = (
        projects.groupBy("client_id")
        .agg(min_by("project_name", "project_id").alias("first_project"))
        .withColumn("ticket", draws.ticket("region"))
    )
    client_count = projects.agg(count_distinct("client_id")).scalar()
    cutoffs = accumulate(
        truncate(col("total") * share) for share in policy.UNIT_SHARES.values()
    )
    strata = (
        when(col("place") <= end, unit)
        for unit, end in zip(policy.UNIT_SHARES, cutoffs)
    )
    first_word = get(regexp_extract_all("first_project", lit(r"(\p{L}+)")), 0)
    client_name = concat_ws(
        " ",
        initcap(coalesce(first_word, lit("client"))),
        draws.one_of("form", _LEGAL_FORMS),
    )
    location = draws.one_of("location", map_lookup("unit_code", LOCATIONS))
    location_codes = {city: code for code, (*_, city) in LOCATIONS_BY_ID.items()}
    return (
        number_rows(
            clients, "place", ["ticket", "client_id"], block=hash_block("ticket")
        )
        .withColumn("total", client_count)
        .withColumn("unit_code", coalesce(*strata, lit(policy.HOME_UNIT)))
        .select(
            "client_id",
            client_name.alias("client_name"),
            map_lookup(location[1], location_codes).alias("location_code"),
            "unit_code",
            map_lookup("unit_code", policy.UNITS).alias("region"),
            location[0].alias("state"),
            location[1].alias("city"),
        )
    )

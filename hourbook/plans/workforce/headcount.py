"""Headcount history, projections and distribution across business units."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from hourbook import policy
from hourbook.functions.columns import explode_literals, holds, map_lookup
from hourbook.functions.draws import Draws
from hourbook.functions.exact import truncate
from hourbook.operators.joins import union_by_name
from hourbook.operators.ordered import number_rows, hash_block
from hourbook.plans.workforce.staff import (
    get_year_end_snapshots,
    has_known_title,
    is_exit,
    unit_or_default,
    build_title_timeline,
)
from hourbook.policy import AS_OF, FOUNDING_YEAR, SEED
from hourbook.sources.firm import Firm, Source

_EXITED_LEVEL = 0


def workforce_summary(
    spark: SparkSession,
    source: Source,
    first_year: int = FOUNDING_YEAR,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count the year-end staff, hires by season, promotions and exits per year, unit and title.

    Every metric counts distinct consultants, so duplicate rows are not double-counted.
    """
    firm = Firm(spark, source)
    history = firm.read("title_history").fillna({"title_level": 0})
    event = col("event_type")
    month = F.month("start_date")
    event_conditions = {
        "hires": event == policy.HIRE,
        "spring_hires": (event == policy.HIRE) & month.isin(*policy.SPRING),
        "fall_hires": (event == policy.HIRE) & month.isin(*policy.FALL),
        "promotions": event == policy.PROMOTION,
        "attritions": event == policy.ATTRITION,
        "layoffs": event == policy.LAYOFF,
    }
    event_flags = (
        history.filter(event.isin(policy.HIRE, policy.PROMOTION) | is_exit())
        .filter(F.year("start_date").between(first_year, as_of.year))
        .groupBy("consultant_id", F.year("start_date").alias("year"), "title_level")
        .agg(
            *(
                bool_or(holds(condition)).alias(name)
                for name, condition in event_conditions.items()
            )
        )
    )
    employed = (
        get_year_end_snapshots(build_title_timeline(history), first_year, as_of.year)
        .filter(~is_exit())
        .selectExpr("consultant_id", "year", "title_level", "true as headcount")
    )
    return (
        union_by_name([employed, event_flags])
        .join(
            firm.read("consultant").select("consultant_id", unit_or_default()),
            "consultant_id",
        )
        .groupBy(col("year").alias("report_year"), "unit_code", "title_level")
        .agg(*(count_if(name).alias(name) for name in ["headcount", *event_conditions]))
    )


def workforce_projection(
    spark: SparkSession,
    source: Source,
    first_year: int = FOUNDING_YEAR,
    as_of: date = AS_OF,
    years_ahead: int = 5,
) -> DataFrame:
    """Project current headcount by title, using historical promotion and exit rates.

    This is a Markov chain without hires, in which title 0 is the exit state. The history is
    aggregated to one count per pair of titles, and the chain runs on that fixed-size table.
    """
    history = Firm(spark, source).read("title_history").filter(has_known_title())
    consultant_window = Window.partitionBy("consultant_id").orderBy("year")
    states = lit([_EXITED_LEVEL, *policy.TITLES])
    # Rows from the final year have a null destination and represent the current staff.
    transitions = (
        get_year_end_snapshots(build_title_timeline(history), first_year, as_of.year)
        .withColumn(
            "origin", when(is_exit(), _EXITED_LEVEL).otherwise(col("title_level"))
        )
        .withColumn("destination", lead("origin").over(consultant_window))
        .filter(col("origin") != _EXITED_LEVEL)
        .groupBy("origin", "destination")
        .count()
        .agg(collect_list(struct("origin", "destination", "count")).alias("moves"))
    )

    def count_transitions(
        origin: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        matches = F.filter(
            "moves", lambda t: (t["origin"] == origin) & predicate(t["destination"])
        )
        return aggregate(matches, lit(0.0), lambda acc, t: acc + t["count"])

    def transition_rate(origin: Column, destination: Column) -> Column:
        observed_rate = try_divide(
            count_transitions(origin, lambda d: d == destination),
            count_transitions(origin, isnotnull),
        )
        return coalesce(observed_rate, (origin == destination).cast("double"))

    def project_next_year(headcounts: Column, _: Column) -> Column:
        return transform(
            "inflow_rates",
            lambda rates: aggregate(
                zip_with(headcounts, rates, lambda count, rate: count * rate),
                lit(0.0),
                lambda acc, x: acc + x,
            ),
        )

    markov_chain = transitions.select(
        transform(states, lambda state: count_transitions(state, isnull)).alias(
            "today"
        ),
        transform(
            states, lambda dst: transform(states, lambda src: transition_rate(src, dst))
        ).alias("inflow_rates"),
    ).withColumn("steps", explode_literals(range(1, years_ahead + 1)))
    projected = aggregate(sequence(lit(1), "steps"), "today", project_next_year)
    return markov_chain.select(
        (col("steps") + as_of.year).alias("plan_year"),
        posexplode(projected).alias("title_level", "expected_people"),
    )


def unit_expansion(
    spark: SparkSession,
    source: Source,
    first_year: int = FOUNDING_YEAR,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Open units at their cumulative hire thresholds and randomly assign each hire to an open unit.

    At most one unit opens per year.
    """
    consultants = Firm(spark, source).read("consultant")
    calendar = _build_unit_opening_calendar(
        consultants, range(first_year, as_of.year + 1)
    )
    weights = {
        unit: when(array_contains("units", unit), float(share)).otherwise(0.0)
        for unit, share in policy.UNIT_SHARES.items()
    }
    # Safe to broadcast: the calendar has one row per year.
    return consultants.join(broadcast(calendar), "hire_year").select(
        "consultant_id",
        "hire_year",
        "hired_so_far",
        "opened_unit",
        concat_ws(",", sort_array("units").cast("array<string>")).alias("open_units"),
        Draws(seed, "consultant_id").weighted("unit", weights).alias("assigned_unit"),
    )


def staff_sample(
    spark: SparkSession,
    source: Source,
    fraction: Decimal = Decimal("0.2"),
    seed: int = SEED,
) -> DataFrame:
    """Sample consultants deterministically without replacement, stratified by fixed unit shares."""
    consultants = Firm(spark, source).read("consultant")
    random_key = Draws(seed, "consultant_id").ticket("sample")
    candidates = consultants.select(
        "consultant_id", unit_or_default(), random_key.alias("ticket")
    )
    sample_size = truncate(consultants.agg(F.count("*")).scalar() * fraction)
    strata = (
        candidates.groupBy("unit_code")
        .agg(F.count("*").alias("population"))
        .withColumn(
            "quota", truncate(sample_size * map_lookup("unit_code", policy.UNIT_SHARES))
        )
    )
    ranked = number_rows(
        candidates,
        "draw_no",
        ["ticket", "consultant_id"],
        ["unit_code"],
        hash_block("ticket"),
    )
    # Safe to broadcast: there is one stratum per business unit.
    return (
        ranked.join(broadcast(strata), "unit_code")
        .filter("draw_no <= quota")
        .select("unit_code", "draw_no", "quota", "population", "consultant_id")
    )


def _build_unit_opening_calendar(consultants: DataFrame, years: range) -> DataFrame:
    """Return cumulative hires, the newly opened unit and all open ``units`` per ``hire_year``."""
    cumulative_hires = array(
        *(
            expr(
                f"struct({year} as hire_year, count_if(hire_year <= {year}) as hired_so_far)"
            )
            for year in years
        )
    )

    def get_next_unit(open_units: Column, hire_count: Column) -> Column:
        eligible_units = F.filter(
            array_except(lit(list(policy.UNIT_OPENING_HIRES)), open_units),
            lambda unit: hire_count >= map_lookup(unit, policy.UNIT_OPENING_HIRES),
        )
        return F.slice(eligible_units, 1, 1)

    prior_open_units = aggregate(
        F.filter("tallies", lambda entry: entry["hire_year"] < col("hire_year")),
        lit([policy.HOME_UNIT]),
        lambda open_units, entry: concat(
            open_units, get_next_unit(open_units, entry["hired_so_far"])
        ),
    )
    return (
        consultants.agg(cumulative_hires.alias("tallies"))
        .select("tallies", inline("tallies"))
        .withColumn("before", prior_open_units)
        .withColumn("opened", get_next_unit(col("before"), col("hired_so_far")))
        .selectExpr(
            "hire_year",
            "hired_so_far",
            "get(opened, 0) as opened_unit",
            "concat(before, opened) as units",
        )
    )

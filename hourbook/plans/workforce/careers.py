"""Annual career decisions: promotions, layoffs, vacancies and salaries."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    desc,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    transform,
    try_subtract,
    when,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import (
    at_least,
    clamp_upper,
    explode_literals,
    holds,
    map_lookup,
)
from hourbook.functions.dates import first_of_year, integer_sequence
from hourbook.functions.draws import Draws
from hourbook.functions.exact import truncate
from hourbook.operators.ordered import number_rows, repeat_rows
from hourbook.plans.workforce.staff import (
    is_exit,
    get_staff_as_of,
    get_staff_with_role_start,
    get_titles_as_of,
)
from hourbook.policy import AS_OF, PLANNED_GROWTH, SEED
from hourbook.sources.firm import Firm, Source

# A title's minimum slots and its extra slots for promotions, as fractions of the level below.
_MIN_PYRAMID_RATIO = Decimal("0.3")
_PROMOTION_HEADROOM = Decimal("0.1")


def promotion_scores(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute each consultant's promotion score for the period that starts after ``as_of``."""
    firm = Firm(spark, source)
    staff = get_staff_with_role_start(firm.read("title_history"), as_of).join(
        firm.read("consultant"), "consultant_id", "left"
    )
    return with_promotion_score(staff, as_of + timedelta(days=1)).select(
        "consultant_id",
        "title_level",
        "role_start",
        "years_in_role",
        "tenure_years",
        "promotion_score",
    )


def promotion_round(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    growth: Decimal = PLANNED_GROWTH,
) -> DataFrame:
    """Promote consultants with enough time in role into the open slots of the next title.

    If candidates outnumber slots, the lowest ids take priority. ``minimum_salary`` is the
    consultant's salary floor after promotion.
    """
    history = Firm(spark, source).read("title_history")
    slot_plan = plan_slots_for_growth(get_staff_as_of(history, as_of), growth)
    candidates = get_staff_with_role_start(history, as_of).filter(
        _years_in_role(as_of + timedelta(days=1)) >= _min_years_before_promotion()
    )
    promoted = fill_openings(candidates, slot_plan, ["consultant_id"])
    band_floor = map_lookup("new_title_level", policy.SALARY_BANDS)[0]
    return promoted.select(
        "consultant_id",
        "role_start",
        "new_title_level",
        salary_after_promotion(band_floor).alias("minimum_salary"),
    )


def layoff_selection(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    growth_percents: Sequence[int] = (-6, -30),
) -> DataFrame:
    """Select layoffs for each scenario, up to a quota per title, by most recent role start."""
    history = Firm(spark, source).read("title_history")
    ranked = number_rows(
        get_staff_with_role_start(history, as_of).select(
            "consultant_id", "title_level", "role_start"
        ),
        "pick_no",
        order=[desc("role_start"), "consultant_id"],
        by=["title_level"],
    )
    staff_count = get_staff_as_of(history, as_of).agg(count("*")).scalar()
    growth = col("growth_percent") * Decimal("0.01")
    return (
        ranked.withColumn("growth_percent", explode_literals(growth_percents))
        .withColumn("quota", layoff_quota(staff_count, growth))
        .filter("pick_no <= quota")
        .select(
            "growth_percent",
            "consultant_id",
            "title_level",
            "role_start",
            "quota",
            "pick_no",
        )
    )


def title_vacancies(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    growth: Decimal = PLANNED_GROWTH,
) -> DataFrame:
    """Plan next year's slots per title and return one row per vacancy."""
    slot_plan = plan_slots_for_growth(
        get_staff_as_of(Firm(spark, source).read("title_history"), as_of), growth
    )
    vacancies = repeat_rows(slot_plan, "vacancy_no", col("slots") - col("headcount"))
    return vacancies.select("title_level", "vacancy_no", "slots", "headcount")


def salary_continuation(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    years_ahead: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Project every open history row into each future year, with compounding raises.

    ``salary`` uses a randomly sampled raise; ``salary_low`` and ``salary_high`` use the minimum and
    maximum rates. Each year's salary is truncated before the next raise.
    """
    last_year = as_of.year + years_ahead
    min_rate, max_rate = policy.YEARLY_RAISE_RANGE
    draws = Draws(seed, "consultant_id")
    first_year = F.year("start_date") + 1

    def apply_raises(salaries: Column, year: Column) -> Column:
        rates = (lit(min_rate), lit(max_rate), sample_yearly_raise(draws.at(year)))
        return array(
            *(salary_after_raise(salaries[i], rate) for i, rate in enumerate(rates))
        )

    base_salaries = array_repeat(col("salary").cast("bigint"), 3)
    return (
        get_titles_as_of(Firm(spark, source).read("title_history"), as_of)
        .filter(expr("end_date is null and salary > 0") & ~is_exit())
        .withColumn("year", explode(integer_sequence(first_year, last_year)))
        .withColumn(
            "salaries",
            aggregate(sequence(first_year, "year"), base_salaries, apply_raises),
        )
        .select(
            "consultant_id",
            first_of_year("year").alias("start_date"),
            expr(f"if(year < {last_year}, make_date(year, 12, 31), null) as end_date"),
            "title_level",
            get("salaries", 0).alias("salary_low"),
            get("salaries", 1).alias("salary_high"),
            get("salaries", 2).alias("salary"),
        )
    )


def with_promotion_score(staff: DataFrame, as_of: date) -> DataFrame:
    """Add years in role, tenure and a score that increases with title, years eligible and tenure."""
    years_eligible = col("years_in_role") - _min_years_before_promotion()
    score = (
        0.5
        + 0.05 * (col("title_level") - 1)
        + clamp_upper(0.1 * years_eligible, 0.4)
        + clamp_upper(0.02 * col("tenure_years"), 0.2)
    )
    tenure = zeroifnull(try_subtract(lit(as_of.year), "hire_year"))
    staff_with_tenure = staff.withColumns(
        {"years_in_role": _years_in_role(as_of), "tenure_years": tenure}
    )
    return staff_with_tenure.withColumn(
        "promotion_score", when(holds(years_eligible >= 0), score).otherwise(0.0)
    )


def plan_slots_for_growth(staff: DataFrame, growth: Decimal) -> DataFrame:
    """Build the slot plan for the given headcount growth rate."""
    return build_slot_plan(staff, truncate(count("*") * (1 + growth)))


def build_slot_plan(staff: DataFrame, target_size: Column) -> DataFrame:
    """Return one row per title with its ``headcount`` and its ``slots`` at ``target_size``.

    Slots start as the title's share of the target size. Two bottom-up passes then enforce a
    minimum ratio to the level below and add headroom for promotions.
    """

    def adjust_bottom_up(adjust: Callable[[Column, Column], Column]) -> Column:
        return aggregate(
            F.slice("slots", 2, len(policy.TITLES)),
            F.slice("slots", 1, 1),
            lambda acc, slots: array_append(acc, adjust(slots, element_at(acc, -1))),
        )

    counts = array(*(count_if(col("title_level") == title) for title in policy.TITLES))
    shares = lit(list(policy.TITLE_SHARES.values()))
    base_slots = transform(
        shares, lambda share: at_least(truncate(col("size") * share), 1)
    )
    with_min_ratio = adjust_bottom_up(
        lambda slots, below: at_least(slots, truncate(below * _MIN_PYRAMID_RATIO))
    )
    with_headroom = adjust_bottom_up(
        lambda slots, below: slots + truncate(below * _PROMOTION_HEADROOM)
    )
    return (
        staff.agg(counts.alias("headcount"), target_size.alias("size"))
        .withColumns({"title_level": lit(list(policy.TITLES)), "slots": base_slots})
        .withColumn("slots", with_min_ratio)
        .withColumn("slots", with_headroom)
        .select(inline(arrays_zip("title_level", "slots", "headcount")))
    )


def fill_openings(
    candidates: DataFrame,
    slot_plan: DataFrame,
    order: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Select each title's top-ranked candidates, up to the next title's openings in ``slot_plan``."""
    with_next_title = candidates.withColumn("new_title_level", col("title_level") + 1)
    ranked = number_rows(with_next_title, "place", order, ["new_title_level"], block)
    openings = slot_plan.selectExpr(
        "title_level as new_title_level", "slots - headcount as openings"
    )
    # Safe to broadcast: the plan has one row per title.
    selected = ranked.join(broadcast(openings), "new_title_level").filter(
        "place <= openings"
    )
    return selected.drop("place", "openings")


def layoff_quota(staff_count: Column, growth: Column) -> Column:
    """Return the number of layoffs for the row's title, or zero unless growth is negative."""
    layoff_rate = clamp_upper(at_least(-growth), policy.LAYOFF_LIMIT)
    return truncate(
        truncate(staff_count * layoff_rate)
        * map_lookup("title_level", policy.LAYOFF_SHARES)
    )


def salary_after_promotion(offer: Column) -> Column:
    """Return the greater of the offer and the current salary with the promotion raise applied."""
    return at_least(
        salary_after_raise(col("salary"), lit(policy.PROMOTION_RAISE)), offer
    )


def sample_yearly_raise(draws: Draws) -> Column:
    """Sample a raise as an exact decimal fraction of the salary."""
    return draws.uniform("raise", *map(float, policy.YEARLY_RAISE_RANGE)).cast(
        "decimal(9,8)"
    )


def salary_after_raise(salary: Column, rate: Column) -> Column:
    """Return the truncated salary after a raise, or null if long-term compounding overflows bigint."""
    return (salary * (rate + 1)).try_cast("bigint")


def _years_in_role(as_of: date) -> Column:
    return datediff(lit(as_of), "role_start") / 365.25


def _min_years_before_promotion() -> Column:
    """Return the years in role required for promotion, or null for the top title."""
    return map_lookup("title_level", policy.YEARS_BEFORE_PROMOTION)

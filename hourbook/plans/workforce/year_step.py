"""Generate the workforce plan for future years as title history rows."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    make_date,
    regexp_extract,
    when,
)

from hourbook import policy
from hourbook.functions.columns import map_lookup
from hourbook.functions.dates import first_of_year
from hourbook.functions.draws import Draws
from hourbook.operators.frames import create_literal_df
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.ordered import (
    number_rows,
    repeat_rows,
    hash_block,
    with_new_ids,
)
from hourbook.plans.workforce import careers
from hourbook.plans.workforce.staff import is_exit, get_staff_with_role_start
from hourbook.policy import AS_OF, PLANNED_GROWTH, SEED
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import Folder, materialize, materialize_with_count
from hourbook.sources.tables import write_table

GROWTH_PLAN = (PLANNED_GROWTH, Decimal("-0.06"))

_STAFF_COLUMNS = [
    "consultant_id",
    "unit_code",
    "hire_year",
    "title_level",
    "salary",
    "role_start",
]


def workforce_year_step(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    growth_rates: Sequence[Decimal] = GROWTH_PLAN,
    seed: int = SEED,
) -> DataFrame:
    """Roll the title history forward by one year per growth rate.

    Each year applies resignations, then layoffs if growth is negative, and fills open slots by
    promotion and then by hiring. Everyone else continues with a raise. The resulting staff is
    the input to the next year.

    Updates the working copies read by payroll, staffing and later runs: adds hires to
    ``consultant`` and planned rows to ``title_history``, closing any rows they supersede. Returns
    the updated history. Each year is planned once and saved under ``staff_plans``; reruns keep
    existing plans and resume an interrupted run.
    """
    if not growth_rates:
        raise ValueError("Give a growth rate for at least one year.")
    firm = Firm(spark, source, output, optional=["staff_event"])
    planned_through = max(_apply_plans(firm), default=as_of.year)
    yearly_rates = enumerate(growth_rates, start=as_of.year + 1)
    if pending := {year: rate for year, rate in yearly_rates if year > planned_through}:
        path = firm.path(f"staff_plans/{max(pending)}")
        write_table(_plan_years(firm, pending, seed), path)
        Folder(spark, path).mark("_planned")
        _apply_plans(firm)
    return firm.read("title_history")


def _apply_plans(firm: Firm) -> list[int]:
    """Sync the working copies with all completed plans and return each plan's final year."""
    final_years = []
    for name in sorted(Folder(firm.spark, firm.path("staff_plans")).names()):
        path = firm.path(f"staff_plans/{name}")
        plan_folder = Folder(firm.spark, path)
        if not plan_folder.has("_planned"):
            continue
        final_years.append(int(name))
        if not plan_folder.has("_applied"):
            planned = firm.spark.read.parquet(path)
            consultant_table = firm.working_copy("consultant")
            history_table = firm.working_copy("title_history")
            hires = planned.filter(col("event_type") == policy.HIRE)
            consultant_table.append(
                hires.join(consultant_table.read(), "consultant_id", "left_anti")
            )
            existing = history_table.read().join(planned, "history_id", "left_anti")
            history_table.rewrite(_extend_history(existing, planned))
            plan_folder.mark("_applied")
    return final_years


def _plan_years(firm: Firm, growth_by_year: dict[int, Decimal], seed: int) -> DataFrame:
    """Generate history rows for consecutive years and assign them unused IDs."""
    history = firm.read("title_history")
    consultants = firm.read("consultant")
    staff, size = materialize_with_count(
        get_staff_with_role_start(history, date(min(growth_by_year) - 1, 12, 31))
        .join(consultants, "consultant_id", "left")
        .select(*_STAFF_COLUMNS)
    )
    # Include the staff feed, since its pending hires already have staff numbers.
    max_staff_number = _get_max_staff_number(
        consultants, history, firm.read("staff_event")
    )

    planned_dfs = []
    for year, growth_rate in growth_by_year.items():
        draws = Draws(seed, "consultant_id", lit(year))
        target_size = int(size * (1 + growth_rate))
        staff_with_exits = materialize(_decide_exits(staff, size, growth_rate, draws))
        transitions = materialize(
            _build_staff_transitions(staff_with_exits, target_size, year, draws)
        )
        retained = transitions.filter(~is_exit())
        # Safe to collect: the slot plan has only one row per title.
        slot_plan = careers.build_slot_plan(retained, lit(target_size)).collect()
        vacancies = _count_vacancies(slot_plan, target_size)
        hires = _generate_hires(firm.spark, vacancies, max_staff_number, year, draws)
        max_staff_number += sum(vacancies.values())
        size = sum(row.headcount for row in slot_plan) + sum(vacancies.values())
        staff = union_by_name([retained, hires]).select(*_STAFF_COLUMNS)
        planned_dfs += [transitions, hires]

    return with_new_ids(
        union_by_name(planned_dfs),
        "history_id",
        history,
        ["consultant_id"],
        ["start_date"],
    )


def _decide_exits(
    staff: DataFrame, size: int, growth_rate: Decimal, draws: Draws
) -> DataFrame:
    """Add ``exit_type`` for resignations and layoffs, laying off the newest in each role first."""
    resigns = draws.chance(
        "resignation", map_lookup("title_level", policy.RESIGNATION_RATES)
    )
    staff_with_exits = staff.withColumns(
        {"exit_type": when(resigns, policy.ATTRITION), "ticket": draws.ticket("queue")}
    )
    if growth_rate >= 0:
        return staff_with_exits
    ranked = number_rows(
        staff_with_exits,
        "pick_no",
        order=[desc("role_start"), "ticket", "consultant_id"],
        by=["title_level", "exit_type"],
    )
    is_within_quota = col("pick_no") <= careers.layoff_quota(
        lit(size), lit(growth_rate)
    )
    exit_type = coalesce("exit_type", when(is_within_quota, policy.LAYOFF))
    return ranked.withColumn("exit_type", exit_type).drop("pick_no")


def _build_staff_transitions(
    staff_with_exits: DataFrame, target_size: int, year: int, draws: Draws
) -> DataFrame:
    """Build one history row per consultant for the year: an exit, promotion or continuation."""
    retained = staff_with_exits.filter("exit_type is null")
    candidates = careers.with_promotion_score(retained, date(year, 1, 1)).filter(
        draws.chance("nomination", "promotion_score")
    )
    promotions = careers.fill_openings(
        candidates.select("consultant_id", "title_level", "ticket"),
        careers.build_slot_plan(retained, lit(target_size)),
        ["ticket", "consultant_id"],
        hash_block("ticket"),
    ).select("consultant_id", "new_title_level")

    is_exiting = isnotnull("exit_type")
    is_promoted = isnotnull("new_title_level")
    event_date = _sample_day_in_month(year, draws.integer("month", 1, 12), draws)
    salary = (
        when(is_exiting, col("salary"))
        .when(
            is_promoted,
            careers.salary_after_promotion(
                _sample_salary_offer("new_title_level", draws)
            ),
        )
        .otherwise(
            careers.salary_after_raise(
                col("salary"), careers.sample_yearly_raise(draws)
            )
        )
    )
    event_type = when(is_promoted, policy.PROMOTION).otherwise(policy.CONTINUATION)
    transitions = staff_with_exits.join(
        promotions, "consultant_id", "left"
    ).withColumns(
        {
            "event_type": coalesce("exit_type", event_type),
            "start_date": when(is_promoted, event_date).otherwise(first_of_year(year)),
            "end_date": when(is_exiting, event_date),
            "title_level": coalesce("new_title_level", "title_level"),
            "role_start": when(is_promoted, event_date).otherwise(col("role_start")),
            "salary": salary.try_cast("int"),
        }
    )
    return transitions.select(*_STAFF_COLUMNS, "event_type", "start_date", "end_date")


def _count_vacancies(slot_plan: Sequence[Row], target_size: int) -> dict[int, int]:
    """Return the hire count per title: its open slots, scaled down to fit ``target_size``."""
    open_slots = {
        row.title_level: max(row.slots - row.headcount, 0) for row in slot_plan
    }
    max_hires = max(target_size - sum(row.headcount for row in slot_plan), 0)
    denominator = max(sum(open_slots.values()), max_hires, 1)
    return {
        title: count * max_hires // denominator for title, count in open_slots.items()
    }


def _generate_hires(
    spark: SparkSession,
    vacancies: dict[int, int],
    max_staff_number: int,
    year: int,
    draws: Draws,
) -> DataFrame:
    """Generate one Hire row per vacancy, with staff numbers starting after ``max_staff_number``."""
    offsets = accumulate(vacancies.values(), initial=max_staff_number)
    vacancies_by_title = create_literal_df(
        spark,
        zip(vacancies, vacancies.values(), offsets),
        "title_level int, vacancies bigint, offset bigint",
    )
    hires = repeat_rows(vacancies_by_title, "vacancy_no", "vacancies").selectExpr(
        "format_string('C%04d', offset + vacancy_no) as consultant_id", "title_level"
    )
    season = draws.weighted("season", policy.SEASON_SHARES)
    hire_date = _sample_day_in_month(year, draws.one_of("month", season), draws)
    return hires.withColumns(
        {
            "unit_code": draws.weighted("unit", policy.UNIT_SHARES),
            "hire_year": lit(year),
            "salary": _sample_salary_offer("title_level", draws),
            "event_type": lit(policy.HIRE),
            "start_date": hire_date,
            "role_start": hire_date,
        }
    )


def _extend_history(existing: DataFrame, planned: DataFrame) -> DataFrame:
    """Append planned rows, truncating end dates so that no planned row overlaps another row.

    An existing row ends before the consultant's next planned row, and a planned row before their
    next row of either kind. Window partitions are bounded because they hold one row per start date.
    """
    new_rows = planned.select(*existing.columns, lit(True).alias("is_planned"))
    combined = union_by_name([existing, new_rows])
    desc_window = Window.partitionBy("consultant_id").orderBy(desc("start_date"))
    next_starts = (
        combined.groupBy("consultant_id", "start_date")
        .agg(F.min(when(col("is_planned"), col("start_date"))).alias("planned_start"))
        .select(
            "consultant_id",
            "start_date",
            F.min("planned_start").over(desc_window).alias("next_planned"),
            lag("start_date").over(desc_window).alias("next_start"),
        )
    )
    max_end_date = date_sub(expr("if(is_planned, next_start, next_planned)"), 1)
    return (
        join_lookup(combined, next_starts, ["consultant_id", "start_date"], "left")
        .withColumn("end_date", least("end_date", max_end_date))
        .select(*existing.columns)
    )


def _get_max_staff_number(*dfs: DataFrame) -> int:
    staff_number = regexp_extract("consultant_id", r"\AC([0-9]{1,18})\z", 1).try_cast(
        "bigint"
    )
    staff_numbers = union_by_name(df.select(staff_number.alias("number")) for df in dfs)
    return staff_numbers.agg(F.max("number")).first()[0] or 0


def _sample_day_in_month(year: int, month: Column, draws: Draws) -> Column:
    return make_date(lit(year), month, draws.integer("day", 1, 28))


def _sample_salary_offer(title_col: str, draws: Draws) -> Column:
    band = map_lookup(title_col, policy.SALARY_BANDS)
    return draws.integer("offer", band[0], band[1])

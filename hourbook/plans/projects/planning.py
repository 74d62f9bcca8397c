"""Project planning: duration, team size, hours and deliverable schedules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bround,
    ceil,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    format_string,
    get,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from hourbook import policy
from hourbook.functions.columns import at_least, clamp_upper, clamp, all_not_null
from hourbook.functions.dates import add_weekdays
from hourbook.functions.draws import Draws
from hourbook.functions.exact import divide_down, divide_up, tenths_to_hours, to_hours
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordered import id_block, with_prefix_sums
from hourbook.policy import SEED
from hourbook.sources.firm import Firm, Source

# 5% of projects need fewer hours than planned; the rest overrun.
_UNDERRUN_PROBABILITY = 0.05
_UNDERRUN_FACTOR_RANGE = (0.9, 0.95)
_OVERRUN_FACTOR_RANGE = (1.05, 1.1)

_ITEMS_TYPE = "array<struct<item_name:string,item_hours:decimal(18,1),start_date:date,due_date:date>>"


def project_calendar_plan(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Compute each project's end date (using working days), team size, and planned and expected hours."""
    firm = Firm(spark, source)
    teams = firm.read("project_team").groupBy("project_id")
    size_band = team_size_band("duration_months")
    return (
        firm.read("project")
        .filter(all_not_null("planned_start_date", "planned_end_date"))
        .join(
            teams.agg(count_distinct("consultant_id").alias("people")),
            "project_id",
            "left",
        )
        .withColumn(
            "duration_months", clamp(ceil(planned_days() / 30), 1, 12).cast("int")
        )
        .withColumn("plan_end_date", planned_end_after("duration_months"))
        .withColumn(
            "team_size", clamp("people", size_band[0], size_band[1]).cast("int")
        )
        .withColumn("plan_hours", team_hours("plan_end_date", "team_size"))
        .select(
            "project_id",
            "duration_months",
            "plan_end_date",
            "team_size",
            "plan_hours",
            sample_expected_hours("plan_hours", Draws(seed, "project_id")).alias(
                "target_hours"
            ),
        )
    )


def deliverable_breakdown(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Split each project's hours into three to seven sequential deliverables.

    Projects with too few hours for seven deliverables of ten hours each are excluded.
    """
    min_hours = policy.DELIVERABLES_PER_PROJECT[1] * policy.MIN_DELIVERABLE_HOURS
    total = aggregate(
        "deliverables.item_hours", to_hours(lit(0)), lambda acc, x: to_hours(acc + x)
    )
    return (
        Firm(spark, source)
        .read("project")
        .filter(
            f"planned_hours >= {min_hours} and planned_end_date > planned_start_date"
        )
        .withColumn("deliverables", sample_deliverables(Draws(seed, "project_id")))
        .select(
            "project_id",
            total.alias("total_hours"),
            get("deliverables.start_date", 0).alias("first_start"),
            "deliverables",
        )
    )


def deliverable_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Reschedule each project's deliverables sequentially, with durations proportional to hours.

    Each starts the day after the previous one is due, so date offsets are a prefix sum of
    durations, capped at the project's end. Those that no longer fit are flagged ``squeezed_out``.
    """
    firm = Firm(spark, source)
    deliverables = firm.read("deliverable").filter("planned_hours > 0")
    projects = (
        firm.read("project")
        .filter("planned_end_date >= planned_start_date")
        .select("project_id", "planned_start_date", planned_days().alias("days"))
        .join(
            deliverables.groupBy("project_id").agg(
                F.sum("planned_hours").alias("total")
            ),
            "project_id",
        )
    )
    duration = at_least(divide_down(col("planned_hours") * col("days"), "total"), 1)
    with_durations = join_lookup(
        deliverables.select("deliverable_id", "project_id", "planned_hours"),
        projects,
        "project_id",
    ).withColumn("duration_days", duration.cast("int"))
    with_offsets = with_prefix_sums(
        with_durations,
        {"earlier_items": lit(1), "earlier_days": col("duration_days") + 1},
        order=["deliverable_id"],
        by=["project_id"],
        block=id_block("deliverable_id"),
    )
    return with_offsets.selectExpr(
        "deliverable_id",
        "project_id",
        "int(earlier_items + 1) as sequence_no",
        "duration_days",
        "planned_start_date + int(least(earlier_days, days + 1)) as scheduled_start",
        "planned_start_date + int(least(earlier_days + duration_days, days)) as scheduled_due",
        "earlier_days > days as squeezed_out",
    )


def planned_days() -> Column:
    """Return the number of calendar days between a project's planned start and end dates."""
    return datediff("planned_end_date", "planned_start_date")


def planned_end_after(months_col: str) -> Column:
    """Return the planned end date for a duration given in working months."""
    return add_weekdays(
        "planned_start_date", col(months_col) * policy.WORKING_DAYS_PER_MONTH
    )


def team_size_band(months_col: str) -> Column:
    """Return the ``[min, max]`` team size array for a project duration."""
    bands = policy.TEAM_SIZE_BANDS.items()
    return coalesce(
        *(
            when(col(months_col) <= max_months, lit(list(band)))
            for max_months, band in bands
        )
    )


def team_hours(end_date_col: str, team_size_col: str) -> Column:
    """Return the team's capacity in hours between the planned start and ``end_date_col``."""
    working_days = divide_up(datediff(end_date_col, "planned_start_date") * 5, 7)
    return (working_days * col(team_size_col) * policy.PLANNED_HOURS_PER_DAY).cast(
        "int"
    )


def sample_expected_hours(planned_hours_col: str, draws: Draws) -> Column:
    """Scale planned hours by a random overrun factor or, rarely, an underrun factor."""
    factor = when(
        draws.chance("saves", _UNDERRUN_PROBABILITY),
        draws.uniform("effort", *_UNDERRUN_FACTOR_RANGE),
    ).otherwise(draws.uniform("effort", *_OVERRUN_FACTOR_RANGE))
    return bround(col(planned_hours_col) * factor).cast("int")


def sample_deliverables(draws: Draws) -> Column:
    """Randomly split a project's ``planned_hours`` and date range into an array of deliverables.

    Each item's hours are sampled from the remaining total, reserving the minimum for later items.
    """
    item_count = draws.integer("items", *policy.DELIVERABLES_PER_PROJECT)
    min_tenths = policy.MIN_DELIVERABLE_HOURS * 10
    total_tenths = col("planned_hours").cast("bigint") * 10

    def make_state(
        remaining_tenths: Column, next_start: Column, items: Column
    ) -> Column:
        return struct(
            remaining_tenths.alias("left"),
            next_start.alias("day"),
            items.alias("items"),
        )

    def add_item(acc: Column, item_no: Column) -> Column:
        slack = acc["left"] - min_tenths * (item_count - item_no + 1)
        sampled_tenths = min_tenths + pmod(draws.at(item_no).ticket("hours"), slack + 1)
        tenths = when(item_no == item_count, acc["left"]).otherwise(sampled_tenths)
        days = at_least(divide_down(tenths * planned_days(), total_tenths), 1).cast(
            "int"
        )
        due_date = clamp_upper(date_add(acc["day"], days), "planned_end_date")
        item = struct(
            format_string("Deliverable %d", item_no).alias("item_name"),
            tenths_to_hours(tenths).alias("item_hours"),
            acc["day"].alias("start_date"),
            due_date.alias("due_date"),
        )
        return make_state(
            acc["left"] - tenths,
            date_add(due_date, 1),
            array_append(acc["items"], item),
        )

    initial_state = make_state(
        total_tenths, col("planned_start_date"), array().cast(_ITEMS_TYPE)
    )
    return aggregate(
        sequence(lit(1), item_count), initial_state, add_item, lambda acc: acc["items"]
    )

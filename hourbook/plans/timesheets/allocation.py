"""Allocate logged hours and next month's capacity against planned hours."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode, when

from hourbook import policy
from hourbook.functions.columns import at_least, clamp, all_not_null
from hourbook.functions.dates import first_of_next_month, weekdays_of_month
from hourbook.functions.exact import (
    divide_down,
    tenths_to_hours,
    to_hours,
    sum_hours,
    hours_to_tenths,
)
from hourbook.operators.allocation import allocate_fifo
from hourbook.operators.joins import join_lookup, union_by_name, with_group_totals
from hourbook.operators.ordered import id_block, with_prefix_sum
from hourbook.plans.staffing.workload import get_members_as_of
from hourbook.plans.timesheets.reports import (
    filter_complete_lines,
    daily_cap,
    with_hours_worked,
)
from hourbook.plans.workforce.staff import get_titles_as_of
from hourbook.policy import AS_OF
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

# Bin size for the supply/demand range join, in tenths of an hour: 32 hours, 4x the largest daily cap.
CELL_SIZE = 320


def planned_hours_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Split hours per deliverable and consultant into within-plan and overrun, in FIFO order.

    Daily totals identify the first overrun date. Earlier timesheet lines are within the plan and
    later lines are overruns, so only the lines on that date need to be sorted.
    """
    firm = Firm(spark, source)
    lines = filter_complete_lines(firm.read("timesheet")).filter("hours_worked > 0")
    overrun_days = materialize(_find_first_overrun_day(lines, firm.read("deliverable")))
    is_boundary_day = col("work_date") == col("overrun_on")
    subtotals = materialize(
        join_lookup(lines, overrun_days, "deliverable_id")
        .groupBy(
            "deliverable_id",
            "consultant_id",
            when(is_boundary_day, col("timesheet_id")).alias("timesheet_id"),
            expr("coalesce(work_date > overrun_on, false) as is_after"),
        )
        .agg(
            sum_hours("hours_worked").alias("worked"),
            F.min("work_date").alias("first_day"),
            F.max("left_that_day").alias("left_that_day"),
        )
    )
    non_boundary_totals = subtotals.filter("timesheet_id is null").withColumn(
        "within", expr("if(is_after, 0, worked)")
    )
    boundary_lines = with_prefix_sum(
        subtotals.filter(all_not_null("timesheet_id")),
        "earlier",
        "worked",
        order=["timesheet_id"],
        by=["deliverable_id"],
        block=id_block("timesheet_id"),
    ).withColumn("within", clamp(expr("left_that_day - earlier"), 0, "worked"))
    return (
        union_by_name([non_boundary_totals, boundary_lines])
        .groupBy("deliverable_id", "consultant_id")
        .agg(
            to_hours(F.sum("within")).alias("within_plan_hours"),
            to_hours(expr("sum(worked - within)")).alias("overrun_hours"),
            expr("min(if(within < worked, first_day, null)) as first_overrun_date"),
        )
    )


def timesheet_plan(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Allocate the remaining hours of in-progress projects to members over next month's weekdays.

    Each member's daily cap is split evenly across their projects, so projects are independent and
    can be planned in parallel. Capacity, ordered by day and consultant, is allocated FIFO to
    deliverables in ID order. The result is written to ``planned_timesheet``.
    """
    firm = Firm(spark, source, output)
    month_start = first_of_next_month(as_of)
    weekdays = weekdays_of_month(month_start)
    active_projects = firm.read("project").filter(
        col("project_status") == policy.IN_PROGRESS
    )
    members = join_lookup(
        get_members_as_of(firm.read("project_team"), as_of),
        active_projects.select("project_id"),
        "project_id",
    )
    shares = materialize(
        _compute_daily_shares(
            members, get_titles_as_of(firm.read("title_history"), as_of)
        )
    )
    supply = shares.groupBy("project_id").agg(F.sum("share").alias("daily_total"))
    started_deliverables = firm.read("deliverable").filter(
        col("planned_start_date") <= month_start
    )
    offers = _build_daily_offers(shares, supply, weekdays)
    demand = _compute_demand(
        with_hours_worked(started_deliverables, firm.read("timesheet")),
        supply,
        len(weekdays),
    )
    plan = allocate_fifo(offers, demand, ["project_id"], CELL_SIZE).select(
        "consultant_id",
        "deliverable_id",
        "work_date",
        tenths_to_hours("amount").alias("allocated_hours"),
    )
    return firm.write("planned_timesheet", plan)


def _find_first_overrun_day(lines: DataFrame, deliverables: DataFrame) -> DataFrame:
    """Return each deliverable's first overrun date and the planned hours left at the start of that day."""
    cumulative_hours = F.sum("day_hours").over(
        Window.partitionBy("deliverable_id").orderBy("work_date")
    )
    daily_balances = (
        lines.groupBy("deliverable_id", "work_date")
        .agg(sum_hours("hours_worked").alias("day_hours"))
        .withColumn("so_far", cumulative_hours)
        .join(deliverables, "deliverable_id")
        .withColumn(
            "morning", at_least("planned_hours") - col("so_far") + col("day_hours")
        )
        .withColumn("runs_out", expr("morning >= 0 and morning < day_hours"))
    )
    return daily_balances.groupBy("deliverable_id").agg(
        expr("max(if(runs_out, work_date, null)) as overrun_on"),
        to_hours(expr("max(if(runs_out, morning, null))")).alias("left_that_day"),
    )


def _compute_daily_shares(members: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each member's daily capacity per project (``share``), in tenths of an hour."""
    members_with_counts = with_group_totals(
        members, ["consultant_id"], projects=count("*")
    )
    share = divide_down(hours_to_tenths(daily_cap()), "projects")
    return join_lookup(members_with_counts, titles, "consultant_id", "left").select(
        "project_id", "consultant_id", share.alias("share")
    )


def _build_daily_offers(
    shares: DataFrame, supply: DataFrame, weekdays: list[date]
) -> DataFrame:
    """Build cumulative supply ranges per project, member and day.

    Member order is the same every day, so the prefix sum is computed only once.
    """
    share_offsets = with_prefix_sum(
        shares, "earlier", "share", ["consultant_id"], ["project_id"]
    )
    return (
        join_lookup(share_offsets, supply, "project_id")
        .select("*", posexplode(lit(weekdays)).alias("day_no", "work_date"))
        .withColumn("offer_from", expr("day_no * daily_total + earlier"))
        .withColumn("offer_to", expr("offer_from + share"))
        .select("project_id", "consultant_id", "work_date", "offer_from", "offer_to")
    )


def _compute_demand(
    deliverables: DataFrame, supply: DataFrame, day_count: int
) -> DataFrame:
    """Build cumulative demand ranges per deliverable, in tenths of an hour, capped at monthly supply."""
    remaining_tenths = hours_to_tenths(col("planned_hours") - col("worked")).alias(
        "need"
    )
    unfinished = deliverables.select(
        "project_id", "deliverable_id", remaining_tenths
    ).filter("need > 0")
    demand_offsets = with_prefix_sum(
        materialize(join_lookup(unfinished, supply, "project_id")),
        "need_from",
        "need",
        order=["deliverable_id"],
        by=["project_id"],
        block=id_block("deliverable_id"),
    )
    range_end = expr(f"least(need_from + need, daily_total * {day_count})")
    return demand_offsets.select(
        "project_id", "deliverable_id", "need_from", range_end.alias("need_to")
    )

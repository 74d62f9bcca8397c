"""Deliverable and project progress, derived from timesheet hours."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import at_least, clamp_upper, holds, all_not_null
from hourbook.functions.exact import (
    divide_down,
    divide_half_even,
    divide_half_up,
    to_hours,
    sum_hours,
)
from hourbook.operators.joins import join_lookup, build_key_prefilter
from hourbook.plans.timesheets.reports import with_hours_worked
from hourbook.policy import AS_OF, CANCELLED, COMPLETED, IN_PROGRESS, NOT_STARTED
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

# A project is considered complete at this weighted progress, even if a deliverable is still open.
_COMPLETION_THRESHOLD_PCT = 99


def deliverable_burn_up(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each deliverable's daily and cumulative hours against its target."""
    firm = Firm(spark, source)
    running_window = Window.partitionBy("deliverable_id").orderBy("work_date")
    daily_hours = with_running_hours(sum_hours_by_day(firm.read("timesheet")))
    return daily_hours.join(firm.read("deliverable"), "deliverable_id").select(
        "deliverable_id",
        "work_date",
        "day_hours",
        "running_hours",
        to_hours(at_least(target() - col("running_hours"))).alias("remaining_hours"),
        progress_percent("running_hours").alias("progress"),
        (row_number().over(running_window) == 1).alias("is_first_day"),
        holds(col("work_date") == target_reached_date().over(running_window)).alias(
            "is_completion_day"
        ),
    )


def deliverable_status_refresh(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Refresh every deliverable's hours, status, progress and dates.

    Existing submission dates are preserved. Missing ones are set to the date on which the hours
    reached the target. The results are upserted into ``deliverable_state``.
    """
    firm = Firm(spark, source, output)
    daily_hours = sum_hours_by_day(
        firm.read("timesheet").filter(col("work_date") <= as_of)
    )
    is_complete = col("deliverable_status") == COMPLETED
    completion_date = when(is_complete, coalesce("reached_date", lit(as_of)))
    states = materialize(
        compute_deliverable_states(
            firm.read("deliverable"), daily_hours, "left"
        ).select(
            "deliverable_id",
            "actual_hours",
            "deliverable_status",
            progress_percent("actual_hours").alias("progress"),
            "actual_start_date",
            coalesce("submission_date", completion_date).alias("submission_date"),
        )
    )
    firm.keyed_table("deliverable_state", states.schema, ["deliverable_id"]).upsert(
        states
    )
    return states


def project_status_refresh(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Mark each open project as in progress, completed, or cancelled for having no hours logged.

    The updates are merged into the working copy of ``project``; other projects are unchanged.
    """
    firm = Firm(spark, source, output)
    statuses = materialize(compute_project_statuses(firm, as_of))
    firm.working_copy("project").update(
        statuses.withColumnRenamed("new_status", "project_status")
    )
    return statuses


def project_progress_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute two progress metrics for each project and derive its actual dates.

    In ``hours_progress`` an overrun on one deliverable offsets a shortfall on another; in
    ``weighted_progress`` it does not.
    """
    firm = Firm(spark, source)
    deliverable_hours = (
        firm.read("timesheet")
        .groupBy("deliverable_id")
        .agg(
            sum_hours("hours_worked").alias("worked"),
            expr("min(if(hours_worked > 0, work_date, null)) as first_work_date"),
        )
    )
    total_planned = F.sum("planned_hours")
    weighted_sum = F.sum(progress_percent("worked") * col("planned_hours"))
    measures = (
        firm.read("deliverable")
        .filter("planned_hours > 0")
        .join(deliverable_hours, "deliverable_id", "left")
        .withColumn("worked", to_hours(at_least("worked")))
        .groupBy("project_id")
        .agg(
            divide_half_even(
                least(F.sum("worked"), total_planned) * 100, total_planned, 0
            ).alias("by_hours"),
            divide_half_up(weighted_sum, total_planned, 0).alias("by_weight"),
            expr("bool_and(worked >= planned_hours) as all_complete"),
            F.min("first_work_date").alias("first_work_date"),
            F.max("submission_date").alias("submitted"),
        )
    )
    return (
        firm.read("project")
        .join(measures, "project_id", "left")
        .selectExpr(
            "project_id",
            "int(coalesce(by_hours, 0)) as hours_progress",
            "int(coalesce(by_weight, 0)) as weighted_progress",
            "coalesce(all_complete, false) as all_complete",
            "first_work_date",
            "if(all_complete, submitted, null) as finish_date",
        )
    )


def compute_project_statuses(firm: Firm, as_of: date) -> DataFrame:
    """Compute the new status, hours, progress and end date of projects in progress or due to start."""
    is_open = (col("project_status") == IN_PROGRESS) | is_due_to_start(as_of)
    projects = firm.read("project").filter(is_open)
    planned_hours = firm.read("deliverable").select(
        "deliverable_id", "project_id", "planned_hours"
    )
    deliverables = materialize(
        join_lookup(planned_hours, projects, "project_id", "left_semi")
    )
    lines = firm.read("timesheet").transform(
        build_key_prefilter(deliverables, "deliverable_id")
    )
    project_totals = (
        with_hours_worked(deliverables, lines.filter(col("work_date") <= as_of))
        .groupBy("project_id")
        .agg(
            F.sum("worked").alias("total"),
            divide_down(
                F.sum(progress_percent("worked") * target()), F.sum(target())
            ).alias("weighted"),
            bool_or(col("worked") < target()).alias("has_work_left"),
        )
    )
    idle_cutoff = as_of - timedelta(policy.IDLE_DAYS_BEFORE_CANCELLING)
    weighted_pct = clamp_upper(zeroifnull("weighted"), _COMPLETION_THRESHOLD_PCT).cast(
        "int"
    )
    new_status = (
        when(
            (to_hours("total") == 0) & (col("actual_start_date") < idle_cutoff),
            CANCELLED,
        )
        .when(
            ~holds(col("has_work_left")) | (weighted_pct == _COMPLETION_THRESHOLD_PCT),
            COMPLETED,
        )
        .otherwise(IN_PROGRESS)
    )
    return (
        projects.join(project_totals, "project_id", "left")
        .withColumn("new_status", new_status)
        .select(
            "project_id",
            "new_status",
            to_hours("total").alias("actual_hours"),
            when(col("new_status") == COMPLETED, 100)
            .otherwise(weighted_pct)
            .alias("progress"),
            when(col("new_status") != IN_PROGRESS, as_of).alias("actual_end_date"),
        )
    )


def sum_hours_by_day(timesheet: DataFrame) -> DataFrame:
    """Compute ``day_hours`` per deliverable and date, limiting window partitions to one row per day."""
    return (
        timesheet.filter(all_not_null("deliverable_id", "work_date", "hours_worked"))
        .groupBy("deliverable_id", "work_date")
        .agg(sum_hours("hours_worked").alias("day_hours"))
    )


def with_running_hours(daily_hours: DataFrame) -> DataFrame:
    """Add cumulative ``running_hours`` per deliverable to the output of ``sum_hours_by_day``."""
    running_window = Window.partitionBy("deliverable_id").orderBy("work_date")
    return daily_hours.withColumn(
        "running_hours", to_hours(F.sum("day_hours").over(running_window))
    )


def compute_deliverable_states(
    deliverables: DataFrame, daily_hours: DataFrame, how: str
) -> DataFrame:
    """Aggregate ``sum_hours_by_day`` output per deliverable. A left join keeps those with no hours."""
    return (
        deliverables.join(with_running_hours(daily_hours), "deliverable_id", how)
        .groupBy("deliverable_id", "planned_hours", "submission_date")
        .agg(
            sum_hours("day_hours").alias("actual_hours"),
            F.min("work_date").alias("actual_start_date"),
            target_reached_date().alias("reached_date"),
        )
        .withColumn("deliverable_status", deliverable_status("actual_hours"))
    )


def is_due_to_start(as_of: date) -> Column:
    """Return whether a project is not started and its start date is on or before ``as_of``."""
    return (col("project_status") == NOT_STARTED) & (col("actual_start_date") <= as_of)


def target() -> Column:
    """Return a deliverable's planned hours, treating null or negative values as 0."""
    return at_least("planned_hours")


def target_reached_date() -> Column:
    """Return an aggregate expression for the first date on which running hours reach the target."""
    return F.min(when(col("running_hours") >= target(), col("work_date")))


def deliverable_status(hours_col: str) -> Column:
    """Derive a deliverable's status from the hours worked in ``hours_col``."""
    return (
        when(col(hours_col) >= target(), COMPLETED)
        .when(col(hours_col) > 0, IN_PROGRESS)
        .otherwise(NOT_STARTED)
    )


def progress_percent(hours_col: str) -> Column:
    """Return the integer percentage of the target reached, truncated so 100 always means complete."""
    return (
        when(col(hours_col) >= target(), 100)
        .when(
            col(hours_col) > 0,
            divide_down(col(hours_col) * 100, "planned_hours").cast("int"),
        )
        .otherwise(0)
    )

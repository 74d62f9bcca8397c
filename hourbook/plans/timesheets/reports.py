"""Reports comparing logged hours with payroll, employment periods, hour limits and assignments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, last_day, least, lit

from hourbook import policy
from hourbook.functions.columns import ColumnLike, at_least, map_lookup, all_not_null
from hourbook.functions.dates import (
    trunc_to_month,
    month_sequence,
    count_weekdays_between,
    year_month,
)
from hourbook.functions.exact import to_hours, sum_hours
from hourbook.operators.intervals import clip_intervals, merge_intervals
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.temporal import first_per_key, period_join
from hourbook.plans.workforce.staff import BUSY_YEARS, with_title_as_of
from hourbook.policy import AS_OF, HOURS_PER_MONTH, REPORTING_START
from hourbook.sources.files import write_csv
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

_CONSULTANT_MONTH_KEYS = ["consultant_id", "month_start"]


def non_billable_time_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    hours_per_month: int = HOURS_PER_MONTH,
    dedupe: bool = False,
) -> DataFrame:
    """Report the month's project hours and non-billable hours for each payroll record.

    The report is written as CSV to ``non_billable_time``, overwriting previous output. ``dedupe``
    keeps only the first payment per consultant and month, so hours are not double counted.
    """
    firm = Firm(spark, source, output)
    payments = firm.read("payroll").withColumn(
        "month_start", trunc_to_month("effective_date")
    )
    if dedupe:
        payments = first_per_key(
            payments, _CONSULTANT_MONTH_KEYS, ["effective_date", "payroll_id"]
        )
    enriched = join_lookup(payments, firm.read("consultant"), "consultant_id")
    report = join_lookup(
        enriched,
        aggregate_monthly_hours(firm.read("timesheet")),
        _CONSULTANT_MONTH_KEYS,
        "left",
    ).select(
        "payroll_id",
        "consultant_id",
        "effective_date",
        year_month("effective_date").alias("year_month"),
        to_hours("hours").alias("project_hours"),
        non_billable_hours("hours", hours_per_month).alias("non_billable_hours"),
        "first_name",
        "last_name",
    )
    return write_csv(report, firm.path("non_billable_time"))


def monthly_utilization(
    spark: SparkSession,
    source: Source,
    since: date = REPORTING_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute monthly utilization per consultant: logged hours divided by capacity while employed."""
    firm = Firm(spark, source)
    month_end = last_day("month_start")
    employed_weekdays = count_weekdays_between(
        greatest("start_date", "month_start"), least("end_date", month_end)
    )
    employed_months = (
        merge_intervals(
            clip_intervals(firm.read("title_history"), since, as_of), ["consultant_id"]
        )
        .withColumn("month_start", explode(month_sequence("start_date", "end_date")))
        .groupBy(*_CONSULTANT_MONTH_KEYS)
        .agg(F.sum(employed_weekdays).cast("int").alias("employed_days"))
        .filter("employed_days > 0")
    )
    logged_hours = aggregate_monthly_hours(
        firm.read("timesheet").filter(col("work_date").between(since, as_of))
    )
    capacity = col("employed_days") * policy.HOURS_PER_DAY
    return employed_months.join(logged_hours, _CONSULTANT_MONTH_KEYS, "left").select(
        *_CONSULTANT_MONTH_KEYS,
        count_weekdays_between("month_start", month_end).alias("working_days"),
        "employed_days",
        to_hours(capacity).alias("capacity_hours"),
        to_hours("hours").alias("logged_hours"),
        (to_hours("hours").cast("double") / capacity).alias("utilization"),
    )


def daily_hours_over_cap(spark: SparkSession, source: Source) -> DataFrame:
    """Find the days on which a consultant exceeded the daily hour cap for their title on that date."""
    firm = Firm(spark, source)
    # Filter before the title lookup: days within the lowest cap cannot exceed any cap.
    candidate_days = aggregate_daily_hours(firm.read("timesheet")).filter(
        col("total_hours") > min(policy.DAILY_HOUR_CAPS.values())
    )
    return (
        with_title_as_of(
            candidate_days, firm.read("title_history"), "work_date", "title_level"
        )
        .withColumn("daily_cap", daily_cap())
        .filter("total_hours > daily_cap")
        .select(
            "consultant_id",
            "work_date",
            "title_level",
            "daily_cap",
            "total_hours",
            "line_count",
            to_hours(col("total_hours") - col("daily_cap")).alias("excess_hours"),
        )
    )


def short_project_days(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize days worked below the title's minimum hours, per project and consultant.

    Daily hours are summed across the project's deliverables, and a day counts as worked if the
    total is positive. Unknown titles default to the lowest minimum.
    """
    firm = Firm(spark, source)
    assignment_keys = ["project_id", "consultant_id"]
    min_hours_by_title = policy.MIN_PROJECT_HOURS
    project_lookup = firm.read("deliverable").select("deliverable_id", "project_id")
    daily_hours = (
        join_lookup(
            filter_complete_lines(firm.read("timesheet")),
            project_lookup.dropna(),
            "deliverable_id",
        )
        .groupBy(*assignment_keys, "work_date")
        .agg(sum_hours("hours_worked").alias("worked"))
        .filter("worked > 0")
    )
    # Filter before the title lookup: days that meet the highest minimum cannot be short.
    candidate_days = daily_hours.filter(
        col("worked") < max(min_hours_by_title.values())
    )
    min_hours = map_lookup(
        "title_level", min_hours_by_title, min(min_hours_by_title.values())
    )
    short_days = (
        with_title_as_of(
            candidate_days, firm.read("title_history"), "work_date", "title_level"
        )
        .select(
            *assignment_keys,
            "work_date",
            to_hours(min_hours - col("worked")).alias("missing"),
        )
        .filter("missing > 0")
    )
    return (
        union_by_name([daily_hours.select(*assignment_keys, "worked"), short_days])
        .groupBy(*assignment_keys)
        .agg(
            count("worked").alias("worked_days"),
            count("missing").alias("short_days"),
            sum_hours("missing").alias("missing_hours"),
            F.min("work_date").alias("first_short_date"),
            F.max("work_date").alias("last_short_date"),
        )
        .filter("short_days > 0")
    )


def unassigned_time(spark: SparkSession, source: Source) -> DataFrame:
    """Find hours logged to projects that the consultant was not assigned to on the work date.

    A consultant's work on a deliverable usually falls within a single assignment, which can be
    verified from the first and last work dates alone. Only the remaining cases are checked per line.
    """
    firm = Firm(spark, source)
    assignment_keys = ["project_id", "consultant_id"]
    work_keys = ["deliverable_id", "consultant_id"]
    team = firm.read("project_team")
    lines = filter_complete_lines(firm.read("timesheet"))
    # Merge duplicate and overlapping assignments so each date matches at most one interval.
    assignment_intervals = merge_intervals(team, assignment_keys)

    def with_assignment_as_of(df: DataFrame, date_col: str) -> DataFrame:
        return period_join(
            df,
            assignment_intervals,
            assignment_keys,
            date_col,
            "start_date",
            "end_date",
            BUSY_YEARS,
        )

    work_ranges = lines.groupBy(*work_keys).agg(
        F.min("work_date").alias("first_day"), F.max("work_date").alias("last_day")
    )
    ranges_with_project = join_lookup(
        work_ranges,
        firm.read("deliverable").filter(all_not_null("project_id")),
        "deliverable_id",
    )
    candidates = materialize(
        with_assignment_as_of(ranges_with_project, "first_day")
        .filter("start_date is null or end_date < last_day")
        .select(*work_keys, "project_id")
    )
    candidate_lines = with_assignment_as_of(
        join_lookup(lines, candidates, work_keys), "work_date"
    )
    ever_assigned = (
        team.select(*assignment_keys).distinct().withColumn("ever_assigned", lit(True))
    )
    return (
        candidate_lines.filter("start_date is null")
        .groupBy(*assignment_keys)
        .agg(
            count("*").alias("line_count"),
            sum_hours("hours_worked").alias("unassigned_hours"),
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
        )
        .join(ever_assigned, assignment_keys, "left")
        .fillna({"ever_assigned": False})
    )


def filter_complete_lines(timesheet: DataFrame) -> DataFrame:
    """Keep lines with non-null ``consultant_id``, ``work_date`` and ``hours_worked``."""
    return timesheet.filter(all_not_null("consultant_id", "work_date", "hours_worked"))


def aggregate_monthly_hours(timesheet: DataFrame) -> DataFrame:
    """Return total ``hours`` per consultant and ``month_start``."""
    return (
        filter_complete_lines(timesheet)
        .groupBy("consultant_id", trunc_to_month("work_date").alias("month_start"))
        .agg(sum_hours("hours_worked").alias("hours"))
    )


def aggregate_daily_hours(timesheet: DataFrame) -> DataFrame:
    """Return ``total_hours`` and ``line_count`` per consultant and day."""
    return (
        filter_complete_lines(timesheet)
        .groupBy("consultant_id", "work_date")
        .agg(
            sum_hours("hours_worked").alias("total_hours"),
            count("*").alias("line_count"),
        )
    )


def with_hours_worked(deliverables: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Add a ``worked`` column with each deliverable's total logged hours, defaulting to 0."""
    totals = timesheet.groupBy("deliverable_id").agg(
        sum_hours("hours_worked").alias("worked")
    )
    return deliverables.join(totals, "deliverable_id", "left").withColumn(
        "worked", to_hours("worked")
    )


def non_billable_hours(project_hours: ColumnLike, hours_per_month: int) -> Column:
    """Return ``hours_per_month`` minus ``project_hours``, floored at zero."""
    return to_hours(at_least(hours_per_month - to_hours(project_hours)))


def daily_cap() -> Column:
    """Return the daily hour cap for ``title_level``; unknown titles default to ``HOURS_PER_DAY``."""
    return to_hours(
        map_lookup("title_level", policy.DAILY_HOUR_CAPS, policy.HOURS_PER_DAY)
    )

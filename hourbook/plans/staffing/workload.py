"""Consultant workload: current availability, concurrent assignments and bench periods."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lead,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import map_lookup, all_not_null
from hourbook.functions.dates import (
    interval_contains,
    count_weekdays_between,
    integer_sequence,
)
from hourbook.operators.intervals import (
    clip_intervals,
    merge_intervals,
    filter_valid_intervals,
)
from hourbook.operators.ordered import number_rows
from hourbook.plans.workforce.staff import (
    is_exit,
    get_staff_as_of,
    filter_started_by,
    get_titles_as_of,
)
from hourbook.policy import AS_OF, REPORTING_START
from hourbook.sources.firm import Firm, Source


def consultant_availability(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    lookback_days: int = 60,
) -> DataFrame:
    """Rank all consultants by availability: fewest active projects first, then longest idle.

    Assignments that ended more than ``lookback_days`` ago are ignored. Former employees are included
    and flagged with ``has_left``. Per-consultant metrics are upserted into ``consultant_state``.
    """
    firm = Firm(spark, source, output)
    recent_activity = (
        filter_started_by(firm.read("project_team"), as_of)
        .filter(
            isnull("end_date") | (col("end_date") >= as_of - timedelta(lookback_days))
        )
        .groupBy("consultant_id")
        .agg(
            count_if(interval_contains(as_of)).alias("active"),
            F.max("end_date").alias("last_end"),
        )
    )
    hired = firm.read("consultant").filter(col("hire_year") <= as_of.year)
    consultants = (
        get_titles_as_of(firm.read("title_history"), as_of)
        .join(hired, "consultant_id", "left_semi")
        .join(recent_activity, "consultant_id", "left")
        .select(
            "consultant_id",
            "title_level",
            is_exit().alias("has_left"),
            zeroifnull("active").alias("active_project_count"),
            coalesce("last_end", "start_date").alias("last_project_date"),
        )
    )
    ranked = number_rows(
        consultants,
        "queue_position",
        ["active_project_count", "last_project_date", "consultant_id"],
    )
    state = ranked.drop("has_left", "queue_position")
    firm.keyed_table("consultant_state", state.schema, ["consultant_id"]).upsert(state)
    return ranked


def concurrent_load(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each consultant's running count of open assignments at every start or end date."""
    team = filter_valid_intervals(Firm(spark, source).read("project_team")).filter(
        all_not_null("consultant_id")
    )
    consultant_window = Window.partitionBy("consultant_id").orderBy("change_date")
    return (
        team.selectExpr(
            "consultant_id",
            "stack(2, start_date, true, end_date, false) as (change_date, is_start)",
        )
        .filter(all_not_null("change_date"))
        .groupBy("consultant_id", "change_date")
        .agg(
            count_if("is_start").alias("started"),
            count_if(~col("is_start")).alias("ended"),
        )
        .withColumn(
            "open_assignments",
            F.sum(col("started") - col("ended")).over(consultant_window),
        )
        .withColumn("peak_so_far", F.max("open_assignments").over(consultant_window))
        .withColumn("is_latest", isnull(lead("change_date").over(consultant_window)))
    )


def bench_periods(
    spark: SparkSession,
    source: Source,
    since: date = REPORTING_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Find the intervals in which an employed consultant had no project assignment."""
    firm = Firm(spark, source)
    employed = clip_intervals(firm.read("title_history"), since, as_of)
    assigned = clip_intervals(firm.read("project_team"), since, as_of)
    return merge_intervals(employed, ["consultant_id"], without=assigned).select(
        "consultant_id",
        col("start_date").alias("bench_from"),
        col("end_date").alias("bench_to"),
        count_weekdays_between("start_date", "end_date").alias("working_days"),
    )


def get_assignments_as_of(team: DataFrame, as_of: date) -> DataFrame:
    """Return the assignments active on ``as_of`` that have a non-null ``consultant_id``."""
    return team.filter(all_not_null("consultant_id") & interval_contains(as_of))


def get_members_as_of(team: DataFrame, as_of: date) -> DataFrame:
    """Return the distinct (project_id, consultant_id) pairs active on ``as_of``."""
    pairs = get_assignments_as_of(team, as_of).select("project_id", "consultant_id")
    return pairs.filter(all_not_null("project_id")).distinct()


def compute_staff_load(history: DataFrame, team: DataFrame, as_of: date) -> DataFrame:
    """Return each employee's title, active assignment count (``load``) and ``spare`` capacity."""
    assignment_counts = (
        get_assignments_as_of(team, as_of).groupBy("consultant_id").count()
    )
    return (
        get_staff_as_of(history, as_of)
        .join(assignment_counts, "consultant_id", "left")
        .select("consultant_id", "title_level", zeroifnull("count").alias("load"))
        .withColumn("spare", spare_capacity())
    )


def explode_free_slots(staff: DataFrame) -> DataFrame:
    """Explode spare capacity into one row per slot; ``at_load`` is the load before it is filled."""
    return staff.withColumn(
        "at_load", explode(integer_sequence("load", expr("load + spare - 1")))
    )


def spare_capacity() -> Column:
    """Return the title's project cap minus the current load; negative if over capacity."""
    return map_lookup("title_level", policy.PROJECT_CAPS) - col("load")

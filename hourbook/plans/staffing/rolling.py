"""Rolling staffing of the whole portfolio, releasing consultants as their projects end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from hourbook import policy
from hourbook.functions.columns import map_lookup, all_not_null
from hourbook.functions.dates import trunc_to_month
from hourbook.operators.frames import conform_to_schema
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordered import number_rows_by_hash
from hourbook.operators.seating import assign_least_loaded
from hourbook.plans.staffing.seats import allocate_seats_by_title
from hourbook.plans.workforce.staff import (
    has_known_title,
    is_exit,
    build_title_timeline,
)
from hourbook.sources.firm import Firm, Source
from hourbook.sources.planning_documents import with_target_team_size
from hourbook.sources.schemas import SCHEMAS
from hourbook.sources.storage import materialize


def rolling_staffing(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Staff every project from scratch, month by month, releasing consultants as projects end.

    A project is staffed on the first day of its planned start month. Each seat is assigned to the
    least loaded consultant who holds its title on that date, is below the title's project cap and
    is not already on the project. If nobody qualifies, the seat stays open permanently. An
    assignment counts as load through the month of the project's actual end date, falling back to
    the planned end date, or indefinitely if both are null.

    The stored teams are neither read nor changed. Filled seats are written to
    ``rolling_assignments`` with the ``project_team`` schema, and open seat counts to
    ``rolling_open_seats``.
    """
    firm = Firm(spark, source, output)
    project_dates = (
        firm.read("project")
        .filter(all_not_null("planned_start_date"))
        .selectExpr(
            "project_id",
            "planned_start_date as start_date",
            "coalesce(actual_end_date, planned_end_date) as end_date",
        )
    )
    projects = materialize(
        with_target_team_size(project_dates, firm.read("project_document"))
    )
    demand = allocate_seats_by_title(projects).select(
        col("project_id").alias("team"),
        col("title_level").alias("pool"),
        "seats",
        trunc_to_month("start_date").alias("period"),
        col("end_date").alias("held_through"),
    )
    seat_assignments = assign_least_loaded(
        demand, _build_roster(firm.read("title_history"))
    ).selectExpr(
        "team as project_id",
        "pool as title_level",
        "int(seat_no) as seat_no",
        "period as staffing_month",
        "member as consultant_id",
        "prior_load",
    )
    seats = firm.write("rolling_seats", seat_assignments)
    is_open = isnull("consultant_id")
    open_seat_counts = seats.groupBy("project_id").agg(
        count_if(is_open).alias("open_seats")
    )
    firm.write("rolling_open_seats", open_seat_counts)
    firm.write(
        "rolling_assignments", _build_assignments(seats.filter(~is_open), projects)
    )
    return seats


def _build_roster(title_history: DataFrame) -> DataFrame:
    """Return the date intervals in which each consultant is employed and holds a known title."""
    return (
        build_title_timeline(title_history)
        .filter(has_known_title() & ~is_exit())
        .withColumn("capacity", map_lookup("title_level", policy.PROJECT_CAPS))
        .selectExpr(
            "consultant_id as member",
            "title_level as pool",
            "capacity",
            "start_date as since",
            "superseded_on as until",
        )
    )


def _build_assignments(filled_seats: DataFrame, projects: DataFrame) -> DataFrame:
    with_dates = join_lookup(
        filled_seats.select("project_id", "consultant_id"), projects, "project_id"
    )
    with_ids = number_rows_by_hash(
        with_dates, "assignment_id", ["project_id", "consultant_id"]
    )
    assignments = with_ids.withColumn("team_role", lit(policy.TEAM_MEMBER))
    return conform_to_schema(assignments, SCHEMAS["project_team"])

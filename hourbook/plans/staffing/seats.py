"""Seat allocation and staffing for new projects."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
    transform,
    when,
)

from hourbook import policy
from hourbook.functions.columns import holds
from hourbook.operators.ordered import (
    id_block,
    number_rows,
    repeat_rows,
    with_prefix_sum,
    with_new_ids,
)
from hourbook.plans.staffing.teams import target_seats_for_title
from hourbook.plans.staffing.workload import compute_staff_load
from hourbook.policy import AS_OF
from hourbook.sources.firm import Firm, Source
from hourbook.sources.planning_documents import with_target_team_size
from hourbook.sources.storage import materialize


def project_staffing(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Assign the least loaded staff to unstarted projects with no members other than a manager.

    Each consultant gets at most one seat, and unfilled seats have a null ``consultant_id``.
    Filled seats are appended to the working copy of ``project_team``; open seat counts are
    written to ``open_seats``.
    """
    firm = Firm(spark, source, output)
    assignments = firm.read("project_team")
    non_managers = assignments.filter(
        ~holds(col("team_role") == policy.PROJECT_MANAGER)
    )
    projects = (
        firm.read("project")
        .filter(col("project_status") == policy.NOT_STARTED)
        .join(non_managers.select("project_id").distinct(), "project_id", "left_anti")
        .select("project_id")
    )
    team_sizes = materialize(
        with_target_team_size(projects, firm.read("project_document"))
    )
    candidates = compute_staff_load(
        firm.read("title_history"), assignments, as_of
    ).filter("spare > 0")
    seats = firm.write(
        "seats",
        fill_seats(
            allocate_seats_by_title(team_sizes), candidates, ["load", "consultant_id"]
        ),
    )
    is_open = isnull("consultant_id")
    open_seat_counts = seats.groupBy("project_id").agg(
        count_if(is_open).alias("open_seats")
    )
    firm.write("open_seats", open_seat_counts)
    add_assignments(firm, to_member_assignments(seats.filter(~is_open), as_of))
    return seats


def allocate_seats_by_title(projects: DataFrame) -> DataFrame:
    """Split each ``target_team_size``, excluding the manager, into ``seats`` per title.

    Rounding and the one-seat minimum add less than one seat per title. Each iteration trims one
    excess seat from the largest count, so one iteration per title is enough to bring the total as
    close to the target as possible.
    """
    target_seats = col("target_team_size").cast("bigint") - 1

    def trim_largest(seats: Column, _: Column) -> Column:
        total = aggregate(seats, lit(0).cast("bigint"), lambda acc, count: acc + count)
        max_position = array_position(seats, array_max(seats))
        trimmed = transform(
            seats, lambda count, i: count - (i + 1 == max_position).cast("int")
        )
        return when((total > target_seats) & (array_max(seats) > 1), trimmed).otherwise(
            seats
        )

    titles = lit(list(policy.TITLES))
    seats = aggregate(
        titles,
        transform(titles, lambda t: target_seats_for_title(target_seats, t)),
        trim_largest,
    )
    return projects.select(
        "*", explode(map_from_arrays(titles, seats)).alias("title_level", "seats")
    )


def fill_seats(
    demand: DataFrame,
    candidates: DataFrame,
    order: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Within each title, assign the n-th seat in project ID order to the n-th ranked candidate."""
    demand_with_offsets = with_prefix_sum(
        demand.select("project_id", "title_level", "seats"),
        "earlier_seats",
        "seats",
        order=["project_id"],
        by=["title_level"],
        block=id_block("project_id"),
    )
    ranked_candidates = number_rows(candidates, "place", order, ["title_level"], block)
    return (
        repeat_rows(demand_with_offsets, "seat_no", "seats")
        .withColumn("place", col("earlier_seats") + col("seat_no"))
        .join(ranked_candidates, ["title_level", "place"], "left")
        .select(
            "project_id", "title_level", col("seat_no").cast("int"), "consultant_id"
        )
    )


def to_member_assignments(pairs: DataFrame, start_date: date) -> DataFrame:
    """Convert (project_id, consultant_id) pairs to open-ended assignments with the member role."""
    return pairs.select(
        "project_id",
        "consultant_id",
        lit(policy.TEAM_MEMBER).alias("team_role"),
        lit(start_date).alias("start_date"),
    )


def add_assignments(firm: Firm, assignments: DataFrame) -> None:
    """Append assignments with new IDs to the working copy of ``project_team``.

    The input must be unique on (project_id, consultant_id).
    """
    team_table = firm.working_copy("project_team")
    team_table.append(
        with_new_ids(
            assignments,
            "assignment_id",
            team_table.read(),
            ["project_id", "consultant_id"],
        )
    )

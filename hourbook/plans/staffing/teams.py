"""Analysis of existing teams: roles, title mix, ready dates and shared staff."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import (
    ColumnLike,
    as_column,
    at_least,
    holds,
    map_lookup,
    all_not_null,
)
from hourbook.operators.components import connected_components
from hourbook.operators.joins import join_lookup, with_group_totals
from hourbook.operators.ordered import id_block, number_rows
from hourbook.operators.temporal import first_per_key
from hourbook.plans.staffing.workload import get_members_as_of
from hourbook.plans.workforce.staff import (
    has_known_title,
    get_titles_as_of,
    with_title_as_of,
)
from hourbook.policy import AS_OF
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

_ASSIGNMENT_KEYS = ["project_id", "consultant_id"]


def team_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each team one manager and up to three leads by title; the rest are members.

    Stored roles are entered manually and are only used to select the manager. Titles are looked
    up as of the assignment's start date.
    """
    firm = Firm(spark, source)
    assignments = firm.read("project_team").filter(all_not_null(*_ASSIGNMENT_KEYS))
    deduplicated = first_per_key(assignments, _ASSIGNMENT_KEYS, ["assignment_id"])
    manager_priority = struct(
        ~holds(col("team_role") == policy.PROJECT_MANAGER), "assignment_id"
    )
    with_manager = with_group_totals(
        deduplicated, ["project_id"], manager=F.min(manager_priority)["assignment_id"]
    )
    with_titles = (
        with_title_as_of(
            with_manager, firm.read("title_history"), "start_date", "title_level"
        )
        .fillna({"title_level": policy.ENTRY_TITLE})
        .withColumn(
            "tier", expr("struct(assignment_id != manager, -bigint(title_level))")
        )
    )
    ranked = number_rows(
        with_titles,
        "seat_no",
        order=["tier", "assignment_id"],
        by=["project_id"],
        block=struct("tier", id_block("assignment_id")),
    )
    return ranked.select(
        *_ASSIGNMENT_KEYS,
        "title_level",
        role_for_seat().alias("assigned_role"),
        "seat_no"
    )


def team_composition(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compare each current team's title mix with the target shares and minimum counts."""
    firm = Firm(spark, source)
    titles = get_titles_as_of(firm.read("title_history"), as_of).filter(
        has_known_title()
    )
    title_mix = compute_title_mix(
        get_members_as_of(firm.read("project_team"), as_of), titles
    )
    min_count = map_lookup("title_level", policy.TEAM_MINIMUMS)
    return (
        title_mix.select(
            "project_id",
            explode("mix").alias("title_level", "member_count"),
            "team_size",
        )
        .withColumn("target_count", target_seats_for_title("team_size", "title_level"))
        .withColumn("shortfall", at_least(col("target_count") - col("member_count")))
        .withColumn("below_minimum", col("member_count") < min_count)
    )


def team_ready_date(spark: SparkSession, source: Source) -> DataFrame:
    """Compute when each unstarted project's whole team is available with title changes in effect."""
    firm = Firm(spark, source)
    projects = (
        firm.read("project")
        .filter(
            (col("project_status") == policy.NOT_STARTED)
            & all_not_null("planned_start_date")
        )
        .select(
            "project_id", "planned_start_date", year("planned_start_date").alias("year")
        )
    )
    assignments = (
        firm.read("project_team")
        .filter(all_not_null(*_ASSIGNMENT_KEYS))
        .groupBy(*_ASSIGNMENT_KEYS)
        .agg(F.max("end_date").alias("end_date"))
    )
    # Two rows per consultant suffice: the latest end date on any other project is in the top two.
    latest_assignments = first_per_key(
        assignments, ["consultant_id"], [desc("end_date"), "project_id"], count=2
    ).toDF("other_project", "consultant_id", "busy_until")
    title_changes = (
        firm.read("title_history")
        .groupBy("consultant_id", year("start_date").alias("year"))
        .agg(F.max("start_date").alias("titled_on"))
    )
    members = join_lookup(assignments, projects, "project_id")
    members = join_lookup(
        members,
        latest_assignments,
        "consultant_id",
        "left",
        expr("other_project != project_id"),
    )
    teams = (
        join_lookup(members, title_changes, ["consultant_id", "year"], "left")
        .groupBy("project_id")
        .agg(
            count_distinct("consultant_id").alias("member_count"),
            F.max("busy_until").alias("busy_until"),
            F.max("titled_on").alias("titled_on"),
        )
    )
    return (
        projects.join(teams, "project_id", "left")
        .withColumns(
            {
                "member_count": zeroifnull("member_count"),
                "free_date": greatest("planned_start_date", date_add("busy_until", 1)),
                "titles_date": coalesce(
                    "titled_on", trunc("planned_start_date", "year")
                ),
            }
        )
        .withColumn("ready_date", greatest("free_date", "titles_date"))
        .withColumn("delay_days", datediff("ready_date", "planned_start_date"))
        .drop("planned_start_date", "year", "busy_until", "titled_on")
    )


def staffing_groups(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Group projects into connected components by shared staff, for independent planning.

    Each of a consultant's projects is linked only to their lowest project ID (the anchor). This
    gives the same components as linking every pair, with just one edge per assignment.
    """
    members = get_members_as_of(Firm(spark, source).read("project_team"), as_of)
    min_project_id = F.min("project_id")
    edges = materialize(
        with_group_totals(members, ["consultant_id"], anchor=min_project_id)
    )
    components = connected_components(edges, "project_id", "anchor").toDF(
        "project_id", "root"
    )
    # Each consultant has exactly one anchor, so counting only anchor rows avoids double counting.
    projects = (
        edges.groupBy("project_id")
        .agg(expr("count_if(project_id = anchor) as people"))
        .join(components, "project_id", "left")
        .select(
            "project_id", coalesce("root", "project_id").alias("group_id"), "people"
        )
    )
    return with_group_totals(
        projects,
        ["group_id"],
        group_projects=count("*"),
        group_consultants=F.sum("people"),
    ).drop("people")


def role_for_seat() -> Column:
    """Return the team role, assuming seats are ordered manager first, then by descending title."""
    is_lead = (col("seat_no") <= 1 + policy.LEADS_PER_TEAM) & (
        col("title_level") >= policy.MIN_LEAD_TITLE
    )
    return (
        when(col("seat_no") == 1, policy.PROJECT_MANAGER)
        .when(is_lead, policy.TEAM_LEAD)
        .otherwise(policy.TEAM_MEMBER)
    )


def compute_title_mix(members: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each project's ``team_size`` and a ``mix`` map of title level to member count.

    Members without a title default to the entry-level title.
    """
    title = coalesce("title_level", lit(policy.ENTRY_TITLE))
    counts = array(*(count_if(title == level) for level in policy.TITLES))
    return (
        join_lookup(members, titles, "consultant_id", "left")
        .groupBy("project_id")
        .agg(
            count("*").alias("team_size"),
            map_from_arrays(lit(list(policy.TITLES)), counts).alias("mix"),
        )
    )


def target_seats_for_title(size: ColumnLike, title: ColumnLike) -> Column:
    """Return a title's target seat count: its rounded share of the team size, at least one."""
    return at_least(
        bround(as_column(size) * map_lookup(title, policy.TEAM_SHARES)).cast("bigint"),
        1,
    )

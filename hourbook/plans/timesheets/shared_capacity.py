"""Plan next month's hours under one daily cap per consultant, shared across their projects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    expr,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import explode_literals
from hourbook.functions.dates import (
    first_of_next_month,
    count_weekdays_between,
    weekdays_of_month,
)
from hourbook.functions.exact import (
    tenths_to_hours,
    to_hours,
    sum_hours,
    hours_to_tenths,
)
from hourbook.operators.allocation import allocate_fifo
from hourbook.operators.joins import join_lookup, build_key_prefilter, union_by_name
from hourbook.operators.ordered import id_block, hash_block, with_prefix_sum
from hourbook.operators.sharing import allocate_capacity
from hourbook.plans.staffing.workload import get_members_as_of
from hourbook.plans.timesheets.allocation import CELL_SIZE
from hourbook.plans.timesheets.reports import daily_cap, with_hours_worked
from hourbook.plans.workforce.staff import get_titles_as_of
from hourbook.policy import AS_OF, SEED
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize


def shared_capacity_plan(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Plan next month's weekdays so that nobody is idle while one of their projects needs hours.

    Unlike in ``timesheet_plan``, hours that one project cannot use go to the consultant's other
    projects. Each deliverable of an active project has a demand of planned minus logged hours,
    which opens on its planned start date. Consultants work on one project per day where possible,
    favoring projects with a large backlog per member. Projects serve deliverables in FIFO order.

    Returns one row per member and weekday, including idle days. Writes the allocations to
    ``capacity_plan_lines``, and each deliverable's demand, remaining hours and completion date to
    ``capacity_plan_needs``.
    """
    firm = Firm(spark, source, output)
    days = weekdays_of_month(first_of_next_month(as_of))
    active_projects = firm.read("project").filter(
        col("project_status") == policy.IN_PROGRESS
    )
    active_projects = active_projects.select("project_id")
    team = get_members_as_of(firm.read("project_team"), as_of)
    members = materialize(join_lookup(team, active_projects, "project_id"))
    caps = materialize(
        members.select("consultant_id")
        .distinct()
        .join(
            get_titles_as_of(firm.read("title_history"), as_of), "consultant_id", "left"
        )
        .select("consultant_id", daily_cap().alias("daily_cap"))
    )
    demand = materialize(_compute_demand(firm, active_projects, days))
    open_demand = demand.filter("period is not null")
    allocations = allocate_capacity(
        caps.select(
            col("consultant_id").alias("supplier"),
            hours_to_tenths("daily_cap").alias("amount"),
        ),
        members.selectExpr("consultant_id as supplier", "project_id as consumer"),
        open_demand.selectExpr("project_id as consumer", "period", "need as amount"),
        len(days),
        seed,
    ).withColumnsRenamed({"supplier": "consultant_id", "consumer": "project_id"})
    lines = firm.write(
        "capacity_plan_lines",
        _allocate_to_deliverables(materialize(allocations), open_demand, days),
    )
    firm.write("capacity_plan_needs", _compute_remaining_demand(demand, lines))
    return _summarize_consultant_days(caps, lines, days)


def _compute_demand(
    firm: Firm, active_projects: DataFrame, days: list[date]
) -> DataFrame:
    """Compute each deliverable's demand in tenths of an hour and the ``period`` it opens in."""
    deliverables = materialize(
        join_lookup(firm.read("deliverable"), active_projects, "project_id").select(
            "project_id", "deliverable_id", "planned_start_date", "planned_hours"
        )
    )
    lines = build_key_prefilter(deliverables, "deliverable_id")(firm.read("timesheet"))
    weekdays_before_start = count_weekdays_between(
        days[0], date_sub("planned_start_date", 1)
    )
    return (
        with_hours_worked(deliverables, lines)
        .select(
            "project_id",
            "deliverable_id",
            when(col("planned_start_date") <= days[-1], weekdays_before_start).alias(
                "period"
            ),
            hours_to_tenths(col("planned_hours") - col("worked")).alias("need"),
        )
        .filter("need > 0")
    )


def _allocate_to_deliverables(
    allocations: DataFrame, demand: DataFrame, days: list[date]
) -> DataFrame:
    """Allocate each project's hours to its deliverables in FIFO order of their opening period.

    A project never receives more than its open demand, so no deliverable gets hours before it starts.
    """
    consultant_hash = xxhash64("consultant_id")
    supply_ranges = with_prefix_sum(
        allocations,
        "offer_from",
        "amount",
        order=["period", consultant_hash, "consultant_id"],
        by=["project_id"],
        # One task combines a project's subtotals, so limit it to about 3,000 blocks over all days.
        block=struct("period", hash_block(consultant_hash, bits=7)),
    ).select(
        "project_id",
        "consultant_id",
        lit(days)[col("period")].alias("work_date"),
        "offer_from",
        expr("offer_from + amount as offer_to"),
    )
    supply = allocations.groupBy("project_id").agg(F.sum("amount").alias("supply"))
    demand_ranges = with_prefix_sum(
        join_lookup(demand, supply, "project_id"),
        "need_from",
        least("need", "supply"),
        order=["period", "deliverable_id"],
        by=["project_id"],
        block=struct("period", id_block("deliverable_id")),
    ).selectExpr(
        "project_id",
        "deliverable_id",
        "need_from",
        "least(need_from + need, supply) as need_to",
    )
    return allocate_fifo(
        supply_ranges, demand_ranges, ["project_id"], CELL_SIZE
    ).select(
        "consultant_id",
        "deliverable_id",
        "work_date",
        tenths_to_hours("amount").alias("allocated_hours"),
    )


def _compute_remaining_demand(demand: DataFrame, lines: DataFrame) -> DataFrame:
    planned = lines.groupBy("deliverable_id").agg(
        F.sum(hours_to_tenths("allocated_hours")).alias("planned"),
        F.max("work_date").alias("last_day"),
    )
    remaining = col("need") - zeroifnull("planned")
    return demand.join(planned, "deliverable_id", "left").select(
        "deliverable_id",
        "project_id",
        tenths_to_hours("need").alias("needed_hours"),
        tenths_to_hours(remaining).alias("remaining_hours"),
        when(remaining == 0, col("last_day")).alias("met_on"),
    )


def _summarize_consultant_days(
    caps: DataFrame, lines: DataFrame, days: list[date]
) -> DataFrame:
    """Summarize the cap, idle hours and allocations per consultant and day.

    The collected list stays small because each entry uses at least a tenth of an hour of the cap.
    """
    entry = struct("deliverable_id", "allocated_hours")
    calendar = caps.withColumn("work_date", explode_literals(days))
    return (
        union_by_name([calendar, lines.withColumn("entry", entry)])
        .groupBy("consultant_id", "work_date")
        .agg(
            F.max("daily_cap").alias("daily_cap"),
            to_hours(F.max("daily_cap") - sum_hours("allocated_hours")).alias(
                "idle_hours"
            ),
            sort_array(collect_list("entry")).alias("allocations"),
        )
    )

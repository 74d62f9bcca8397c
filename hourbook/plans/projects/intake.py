"""Monthly project intake, planned as a single batch."""

import random
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    desc,
    expr,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    to_date,
    when,
    year,
)

from hourbook import policy
from hourbook.functions.columns import at_least, all_not_null
from hourbook.functions.dates import first_of_next_month, trunc_to_month
from hourbook.functions.draws import Draws
from hourbook.functions.exact import to_money
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.ordered import (
    number_rows,
    number_rows_by_hash,
    hash_block,
    with_new_ids,
)
from hourbook.plans.finance.budgets import compute_category_budgets, plan_entries
from hourbook.plans.finance.invoices import compute_deliverable_prices
from hourbook.plans.finance.quotes import (
    booked_quote_columns,
    estimate_labor,
    compute_quotes,
)
from hourbook.plans.finance.rates import build_rate_cards
from hourbook.plans.projects import planning
from hourbook.plans.projects.portfolio import month_target
from hourbook.plans.staffing.managers import can_manage
from hourbook.plans.staffing.seats import fill_seats, allocate_seats_by_title
from hourbook.plans.staffing.teams import role_for_seat
from hourbook.plans.staffing.workload import explode_free_slots, compute_staff_load
from hourbook.plans.workforce.staff import unit_or_default
from hourbook.policy import AS_OF, SEED
from hourbook.sources.firm import Firm, Source
from hourbook.sources.schemas import SCHEMAS, primary_key
from hourbook.sources.storage import Folder, materialize
from hourbook.sources.tables import write_table

# Standard deviation of demand, as a fraction of the monthly target.
_DEMAND_STDDEV = 0.2

# Maps each target table to the part of the monthly plan that supplies its new rows.
_PLAN_PARTS = {
    "project": "projects",
    "project_team": "team",
    "deliverable": "deliverables",
    "billing_rate": "rates",
    "project_document": "projects",
}


def project_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Create projects for the month after ``as_of``, based on its target and manager capacity.

    Demand is sampled around the monthly target from ``project_targets``, less any projects already
    created that month. Each new project gets a client, a manager, a start date after that manager's
    latest assignment end date, a team, a matching business unit, deliverables, planned expenses, a
    quote, billing rates (if billed by time) and a planning document. Returns one row per new
    project. The deliverable, billing rate and document source tables are optional.

    The monthly plan is staged once under ``intake`` and then appended to the working copies of the
    firm's tables. Reruns are idempotent: they only append rows that an interrupted run missed.
    """
    firm = Firm(
        spark,
        source,
        output,
        optional=["deliverable", "billing_rate", "project_document"],
    )
    month = first_of_next_month(as_of)
    path = firm.path(f"intake/{month}")
    if not Folder(spark, path).has("planned"):
        for part, df in _plan_month(firm, month, as_of, seed).items():
            write_table(df, f"{path}/{part}")
        Folder(spark, path).mark("planned")
    for table, part in _PLAN_PARTS.items():
        working_copy = firm.working_copy(table)
        staged = spark.read.parquet(f"{path}/{part}")
        working_copy.append(
            staged.join(working_copy.read(), primary_key(table), "left_anti")
        )
    return spark.read.parquet(f"{path}/projects")


def _plan_month(
    firm: Firm, month: date, as_of: date, seed: int
) -> dict[str, DataFrame]:
    """Build the monthly plan, materializing each step because several later steps reuse it."""
    staff = materialize(
        compute_staff_load(firm.read("title_history"), firm.read("project_team"), as_of)
        .join(
            firm.read("consultant").filter(col("hire_year") <= month.year),
            "consultant_id",
        )
        .select("consultant_id", "title_level", "load", "spare", unit_or_default())
        .withColumn("ticket", Draws(seed, "consultant_id", lit(month)).ticket("queue"))
    )
    unit_stats = _collect_unit_stats(staff, firm.read("project"), month)
    projects = materialize(_create_projects(firm, staff, unit_stats, month, seed))
    team = materialize(_build_teams(firm, projects, staff))
    deliverables = materialize(_build_deliverables(firm, projects, seed))
    labor = materialize(estimate_labor(firm, projects, team, use_latest_salary=True))
    costs = labor.select("project_id", to_money("labor_cost").alias("base"))
    budgets = compute_category_budgets(deliverables, projects.join(costs, "project_id"))
    expenses = materialize(plan_entries(budgets, seed))
    rates = materialize(build_rate_cards(firm, projects, seed))

    quoted = _assign_units(projects, team, staff, unit_stats).join(
        compute_quotes(labor, expenses), "project_id"
    )
    quoted = quoted.select(
        *quoted.drop("price", "estimated_budget").columns, *booked_quote_columns()
    )
    prices = compute_deliverable_prices(quoted, deliverables).select(
        "deliverable_id", "deliverable_price"
    )
    rate_key = ["project_id", "title_level"]
    return {
        "projects": _build_nested_projects(quoted, team, deliverables, expenses, rates),
        "team": team,
        "deliverables": deliverables.join(prices, "deliverable_id", "left"),
        "rates": with_new_ids(
            rates, "billing_rate_id", firm.read("billing_rate"), rate_key
        ),
    }


def _create_projects(
    firm: Firm, staff: DataFrame, unit_stats: Sequence[Row], month: date, seed: int
) -> DataFrame:
    """Create projects in free manager slots, ordered by lowest load and then highest seniority."""
    existing = firm.read("project")
    target = month_target(firm.read("consultant"), month, seed)
    project_count = _count_projects_to_open(
        unit_stats, target, random.Random(f"{seed}:{month}")
    )
    assignments_by_consultant = firm.read("project_team").groupBy("consultant_id")
    availability = assignments_by_consultant.agg(
        date_add(F.max("end_date"), 1).alias("free_from")
    )
    managers = staff.filter(can_manage()).join(availability, "consultant_id", "left")
    slots = explode_free_slots(managers).selectExpr(
        "free_from",
        "consultant_id as manager_id",
        "title_level as manager_title",
        "struct(at_load, -title_level) as merit",
        "ticket",
    )
    block = struct("merit", hash_block("ticket"))
    ranked_slots = number_rows(
        slots, "number", ["merit", "ticket", "manager_id"], block=block
    )

    draws = Draws(seed, "project_id")
    duration_range = draws.weighted("length", policy.DURATION_SHARES)
    size_band = planning.team_size_band("months")
    earliest_start = greatest("free_from", lit(month))
    max_id = max(
        (unit.last_id for unit in unit_stats if unit.last_id is not None), default=0
    )
    new_projects = (
        ranked_slots.filter(col("number") <= project_count)
        .withColumn("project_id", col("number") + max_id)
        .withColumns(
            {
                "project_name": format_string(
                    f"Project {month.year}-%04d", "project_id"
                ),
                "project_type": draws.weighted("type", policy.PROJECT_TYPE_SHARES),
                "project_status": lit(policy.NOT_STARTED),
                "created_at": lit(month).cast("timestamp_ntz"),
                "planned_start_date": date_add(
                    earliest_start, draws.integer("lead time", 0, 14)
                ),
                "months": draws.integer("months", duration_range[0], duration_range[1]),
            }
        )
        .withColumns(
            {
                "actual_start_date": date_add(
                    "planned_start_date", draws.integer("slip", 0, 7)
                ),
                "planned_end_date": planning.planned_end_after("months"),
                "target_team_size": draws.integer(
                    "team size", size_band[0], size_band[1]
                ),
            }
        )
        .withColumn(
            "planned_hours", planning.team_hours("planned_end_date", "target_team_size")
        )
        .withColumn(
            "target_hours", planning.sample_expected_hours("planned_hours", draws)
        )
        .drop("ticket", "merit", "number", "months", "free_from")
    )
    return union_by_name(
        [existing.limit(0), _assign_clients(new_projects, existing, draws)]
    )


def _collect_unit_stats(
    staff: DataFrame, projects: DataFrame, month: date
) -> list[Row]:
    """Collect staff and project aggregates to the driver, one row per business unit."""
    return sorted(
        union_by_name([staff, projects.withColumn("unit_code", unit_or_default())])
        .groupBy("unit_code")
        .agg(
            F.count("consultant_id").alias("staff"),
            F.sum(when(can_manage(), at_least("spare")).otherwise(0)).alias("room"),
            count_if(year("planned_start_date") == month.year).alias("this_year"),
            count_if(trunc_to_month(to_date("created_at")) == month).alias(
                "this_month"
            ),
            F.max("project_id").alias("last_id"),
        )
        .collect()
    )


def _count_projects_to_open(
    unit_stats: Sequence[Row], target: int, rng: random.Random
) -> int:
    capacity = sum(unit.room for unit in unit_stats)
    demand = round(min(target, capacity) * rng.gauss(1, _DEMAND_STDDEV))
    return max(0, min(demand - sum(unit.this_month for unit in unit_stats), capacity))


def _assign_units(
    projects: DataFrame, team: DataFrame, staff: DataFrame, unit_stats: Sequence[Row]
) -> DataFrame:
    """Assign each project to the unit whose share of the team most exceeds its share of projects.

    Project shares use this year's projects before this intake. Ties go to the lowest unit code.
    """
    counts = dict.fromkeys(policy.UNITS, 0) | {
        unit.unit_code: unit.this_year for unit in unit_stats
    }
    share_gaps = (
        struct(
            lit(count / (sum(counts.values()) + 1))
            - avg((col("home") == unit).cast("int")),
            lit(unit).alias("unit"),
        )
        for unit, count in counts.items()
    )
    consultant_units = staff.selectExpr("consultant_id", "unit_code as home")
    project_units = (
        join_lookup(
            team.select("project_id", "consultant_id"),
            consultant_units,
            "consultant_id",
        )
        .groupBy("project_id")
        .agg(least(*share_gaps)["unit"].alias("unit_code"))
    )
    return projects.drop("unit_code").join(project_units, "project_id")


def _assign_clients(
    projects: DataFrame, existing: DataFrame, draws: Draws
) -> DataFrame:
    """Assign each project a client sampled uniformly from the firm's existing clients."""
    clients = existing.select("client_id").filter(all_not_null("client_id")).distinct()
    client_count = clients.agg(expr("greatest(count(*), 1)")).scalar()
    keyed_projects = projects.withColumn(
        "pick", pmod(draws.ticket("client"), client_count) + 1
    )
    numbered_clients = number_rows_by_hash(clients, "pick", ["client_id"])
    return join_lookup(keyed_projects, numbered_clients, "pick", "left").drop("pick")


def _build_teams(firm: Firm, projects: DataFrame, staff: DataFrame) -> DataFrame:
    """Build team assignments. Members never outrank their manager or manage a project in this intake."""
    managers = projects.selectExpr(
        "project_id",
        "manager_id as consultant_id",
        "manager_title as title_level",
        "0 as seat_no",
    )
    members = fill_seats(
        allocate_seats_by_title(projects).filter("title_level <= manager_title"),
        staff.filter("spare > 0").join(managers, "consultant_id", "left_anti"),
        order=["load", "ticket", "consultant_id"],
        block=struct("load", hash_block("ticket")),
    ).filter(all_not_null("consultant_id"))
    # Window partitions stay small: a new team never exceeds the largest size band.
    seat_window = Window.partitionBy("project_id").orderBy(
        desc("title_level"), "seat_no"
    )
    team = (
        union_by_name([managers, members])
        .withColumn("seat_no", row_number().over(seat_window))
        .withColumn("team_role", role_for_seat())
        .join(
            projects.selectExpr("project_id", "actual_start_date as start_date"),
            "project_id",
        )
    )
    return with_new_ids(
        materialize(team),
        "assignment_id",
        firm.read("project_team"),
        ["project_id"],
        ["seat_no"],
    )


def _build_deliverables(firm: Firm, projects: DataFrame, seed: int) -> DataFrame:
    exploded = posexplode(planning.sample_deliverables(Draws(seed, "project_id")))
    deliverables = projects.select(
        "project_id", exploded.alias("at", "item")
    ).selectExpr(
        "project_id",
        "at",
        "item.item_name as deliverable_name",
        "item.start_date as planned_start_date",
        "item.due_date",
        "item.item_hours as planned_hours",
    )
    return with_new_ids(
        deliverables, "deliverable_id", firm.read("deliverable"), ["project_id"], ["at"]
    )


def _build_nested_projects(
    projects: DataFrame,
    team: DataFrame,
    deliverables: DataFrame,
    expenses: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Nest each project's child rows as arrays (bounded by policy) and add its JSON document."""
    child_tables = {
        "team": (team, "seat_no, consultant_id, title_level, team_role"),
        "deliverables": (
            deliverables,
            "deliverable_id, deliverable_name, planned_start_date, due_date, planned_hours",
        ),
        "rates": (rates, "title_level, hourly_rate"),
        "predefined_expenses": (
            expenses,
            "deliverable_id as DeliverableID, amount as Amount, description as Description,"
            " category as Category, is_billable as IsBillable, expense_date as Date",
        ),
    }
    for name, (df, fields) in child_tables.items():
        array_col = expr(f"sort_array(collect_list(struct({fields})))").alias(name)
        projects = projects.join(
            df.groupBy("project_id").agg(array_col), "project_id", "left"
        )
    document_expr = """to_json(struct(
        team.consultant_id as team,
        map_from_arrays(
            deliverables.deliverable_id,
            transform(deliverables, item -> struct(
                item.planned_hours as target_hours, array() as consultant_deliverables))
        ) as deliverables,
        target_hours,
        target_team_size,
        open_seats as remaining_slots,
        predefined_expenses))"""
    return (
        projects.withColumn(
            "open_seats", expr("greatest(target_team_size - size(team), 0)")
        )
        .withColumns(
            {
                "rates": coalesce("rates", array()),
                "estimated_cost": to_money("estimated_cost"),
                "custom_data": expr(document_expr),
            }
        )
        .select(
            *SCHEMAS["project"].names,
            "manager_id",
            "target_team_size",
            "open_seats",
            "estimated_cost",
            "team",
            "deliverables",
            "rates",
            "custom_data",
        )
    )

"""Assign additional consultants to understaffed active projects.

Projects compete for the same consultants, and a project cannot add one of its current members. The
job finds a maximal matching without cross joining projects and candidates:

1. Each project requests consultants per title, up to its demand and the eligible candidate count.
2. Each title's spare capacity is expanded into a ring of slots, ordered by ascending load.
3. Requests are mapped to consecutive slot ranges and propose to the consultants in those ranges.
4. Consultants accept their earliest proposals, up to their spare capacity.

The first iteration fills most requests. Later iterations widen each range by the slot count of the
project's current members, which guarantees it includes a non-member, until no requests remain.
"""

from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import at_least, explode_literals
from hourbook.functions.draws import Draws
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.ordered import (
    id_block,
    number_rows,
    repeat_rows,
    hash_block,
    with_prefix_sums,
)
from hourbook.plans.staffing.seats import add_assignments, to_member_assignments
from hourbook.plans.staffing.teams import target_seats_for_title, compute_title_mix
from hourbook.plans.staffing.workload import (
    explode_free_slots,
    get_members_as_of,
    compute_staff_load,
)
from hourbook.plans.workforce.staff import get_titles_as_of
from hourbook.policy import AS_OF, SEED
from hourbook.sources.firm import Firm, Source
from hourbook.sources.planning_documents import with_target_team_size
from hourbook.sources.storage import materialize, materialize_with_count

_DEMAND_KEYS = ["project_id", "title_level"]
_ASSIGNMENT_KEYS = ["project_id", "consultant_id"]
_SEAT_KEYS = [*_DEMAND_KEYS, "consultant_id"]


def team_top_up(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Fill the open slots of active projects by title, without exceeding consultant capacity.

    New assignments are appended to the working copy of ``project_team``, and unfilled slot counts
    are written to ``remaining_slots``. The result is maximal: no further assignment is possible.
    """
    firm = Firm(spark, source, output)
    history = firm.read("title_history")
    team = firm.read("project_team")
    active_projects = firm.read("project").filter(
        col("project_status").isin(policy.NOT_STARTED, policy.IN_PROGRESS)
        & lit(as_of).between(col("planned_start_date"), col("planned_end_date"))
    )
    targets = with_target_team_size(
        active_projects.select("project_id"), firm.read("project_document")
    )
    members = get_members_as_of(team, as_of)
    demand = materialize(
        _compute_demand(
            targets, compute_title_mix(members, get_titles_as_of(history, as_of))
        )
    )
    candidates = materialize(
        compute_staff_load(history, team, as_of).filter("spare > 0")
    )
    matches = _match_candidates(demand, candidates, members, seed)

    # collect_list is bounded by ``wanted``, which is derived from the project's planning document.
    id_lists = matches.groupBy(*_DEMAND_KEYS).agg(
        sort_array(collect_list("consultant_id")).alias("ids")
    )
    result = firm.write(
        "team_additions",
        demand.join(id_lists, _DEMAND_KEYS, "left").select(
            *demand.columns, coalesce("ids", array()).alias("added_ids")
        ),
    )
    remaining_slots = expr("max(open_slots) - sum(size(added_ids)) as remaining_slots")
    firm.write("remaining_slots", result.groupBy("project_id").agg(remaining_slots))
    add_assignments(firm, to_member_assignments(matches, as_of))
    return result


def _match_candidates(
    demand: DataFrame, candidates: DataFrame, members: DataFrame, seed: int
) -> DataFrame:
    """Return a maximal matching of (project_id, title_level, consultant_id); see the module docstring."""
    # Only members who are also candidates need to be excluded from proposals.
    member_candidates = materialize(
        join_lookup(members, candidates, "consultant_id").select(*_SEAT_KEYS)
    )
    demand = demand.filter("wanted > 0")
    matches = member_candidates.limit(0)
    for iteration in count():
        available = _get_available_candidates(candidates, matches)
        assigned = member_candidates.unionByName(matches).select(*_ASSIGNMENT_KEYS)
        requests, request_count = materialize_with_count(
            _build_requests(demand, available, assigned, matches, seed)
        )
        if not request_count:
            break
        proposals = _propose_candidates(
            requests, _build_slot_ring(available, seed), assigned, widen=iteration > 0
        )
        matches = matches.unionByName(materialize(_accept_proposals(proposals)))
    return matches


def _compute_demand(projects: DataFrame, title_mix: DataFrame) -> DataFrame:
    open_slots = col("target_team_size") - zeroifnull("team_size")
    current_headcount = zeroifnull(try_element_at("mix", "title_level"))
    shortfall = at_least(
        target_seats_for_title("open_slots", "title_level") - current_headcount
    )
    return (
        projects.join(title_mix, "project_id", "left")
        .withColumn("open_slots", open_slots)
        .filter("open_slots > 0")
        .withColumn("title_level", explode_literals(policy.TITLES))
        .select(
            *_DEMAND_KEYS,
            col("open_slots").cast("int"),
            shortfall.cast("int").alias("wanted"),
        )
    )


def _get_available_candidates(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    match_count = zeroifnull("count")
    return (
        candidates.join(
            matches.groupBy("consultant_id").count(), "consultant_id", "left"
        )
        .withColumns(
            {"load": col("load") + match_count, "spare": col("spare") - match_count}
        )
        .filter("spare > 0")
        .drop("count")
    )


def _build_requests(
    demand: DataFrame,
    available: DataFrame,
    assigned: DataFrame,
    matches: DataFrame,
    seed: int,
) -> DataFrame:
    """Compute fillable demand per project and title. Titles claim open slots in seeded random order."""
    pools = available.groupBy("title_level").agg(
        F.count("*").alias("pool"), F.sum("spare").alias("ring_size")
    )
    member_capacity = join_lookup(assigned, available, "consultant_id").select(
        *_DEMAND_KEYS, "spare"
    )
    demand_counts = (
        union_by_name([demand, member_capacity, matches])
        .groupBy(*_DEMAND_KEYS)
        .agg(
            F.max("open_slots").alias("open_slots"),
            F.max("wanted").alias("wanted"),
            F.count("consultant_id").alias("got"),
            F.count("spare").alias("own_people"),
            zeroifnull(F.sum("spare")).alias("own_slots"),
        )
        .filter("wanted > 0")
    )
    project_window = Window.partitionBy("project_id")
    prior_titles_window = project_window.orderBy(
        Draws(seed, *_DEMAND_KEYS).ticket("turn"), "title_level"
    ).rowsBetween(Window.unboundedPreceding, -1)
    remaining_slots = (
        col("open_slots")
        - F.sum("got").over(project_window)
        - zeroifnull(F.sum("possible").over(prior_titles_window))
    )
    # Safe to broadcast: one row per title.
    return (
        demand_counts.join(broadcast(pools), "title_level", "left")
        .withColumn(
            "possible", expr("least(wanted - got, coalesce(pool, 0) - own_people)")
        )
        .select(
            *_DEMAND_KEYS,
            "own_slots",
            "ring_size",
            least("possible", remaining_slots).alias("request"),
        )
        .filter("request > 0")
    )


def _build_slot_ring(available: DataFrame, seed: int) -> DataFrame:
    """Return one ``slot`` per unit of spare capacity, numbered within each title by ascending load."""
    slots = explode_free_slots(available).withColumn(
        "ticket", Draws(seed, "consultant_id").ticket("queue")
    )
    order = ["at_load", "ticket", "consultant_id"]
    block = struct("at_load", hash_block("ticket"))
    return number_rows(slots, "slot", order, ["title_level"], block)


def _propose_candidates(
    requests: DataFrame, ring: DataFrame, assigned: DataFrame, widen: bool
) -> DataFrame:
    """Select up to ``request`` distinct non-members from each request's slot range.

    Once cumulative requests reach twice the free slots, the rest are deferred to the next
    iteration. This keeps the proposal count proportional to headcount, regardless of demand.
    """
    range_length = (
        expr("least(request + own_slots, ring_size)") if widen else col("request")
    )
    slot_ranges = with_prefix_sums(
        requests,
        {"offset": range_length, "requested": "request"},
        order=["project_id"],
        by=["title_level"],
        block=id_block("project_id"),
    ).filter("requested < 2 * ring_size")
    # Force a sort-merge join: Spark's size estimate ignores the repeated rows and could trigger a broadcast.
    proposals = (
        repeat_rows(slot_ranges, "step", range_length)
        .withColumn("turn", expr("offset + step - 1"))
        .withColumn("slot", expr("turn % ring_size + 1"))
        .join(ring.hint("merge"), ["title_level", "slot"])
        .join(assigned, _ASSIGNMENT_KEYS, "left_anti")
        .groupBy(*_SEAT_KEYS, "request", "spare")
        .agg(F.min("turn").alias("turn"))
    )
    if not widen:
        return proposals
    ranked = number_rows(
        materialize(proposals), "choice", ["turn"], _DEMAND_KEYS, id_block("turn")
    )
    return ranked.filter("choice <= request")


def _accept_proposals(proposals: DataFrame) -> DataFrame:
    """Keep each consultant's earliest proposals, up to their spare capacity.

    The literal rank limit lets Spark prune proposals for hot keys before the shuffle.
    """
    proposal_rank = row_number().over(
        Window.partitionBy("consultant_id").orderBy("turn")
    )
    return (
        proposals.withColumn("arrival", proposal_rank)
        .filter(f"arrival <= {max(policy.PROJECT_CAPS.values())} and arrival <= spare")
        .select(*_SEAT_KEYS)
    )

"""Greedy assignment of team seats to the least loaded members, computed in bulk.

A member with spare capacity has one slot for each load at which they could take a seat. Sorting the
slots by load and member gives the order in which a sequential loop would assign seats, so the n-th
seat of a period is matched to the n-th slot.

A conflict arises only when a team would get two slots of the same member, which requires the team
to exhaust the lowest load. Assignments before that team are kept. The team is then assigned alone,
with one slot per member, followed by the remaining teams. Each conflict raises the lowest load, so
a period takes at most two extra passes per unit of capacity, and nearly always a single pass,
regardless of data size.
"""

from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from hourbook.functions.columns import holds, map_lookup
from hourbook.operators.joins import union_by_name
from hourbook.operators.ordered import (
    id_block,
    repeat_rows,
    sorted_slices,
    with_prefix_sum,
)
from hourbook.sources.storage import materialize, materialize_with_metrics

_SEAT_KEYS = ["team", "pool", "seat_no"]


class _FillRange(NamedTuple):
    """The seat positions that a pass fills in one pool, and whether they belong to one team."""

    after: int
    through: int
    is_one_team: bool = False


def assign_least_loaded(teams: DataFrame, roster: DataFrame) -> DataFrame:
    """Assign each seat a member of its pool, in order of period, team and seat number.

    ``teams`` has the number of ``seats`` each ``team`` (an integer) needs from each ``pool``, its
    single ``period``, and ``held_through``, the last period its seats are occupied (null: no end).
    ``roster`` has each ``member``'s ``pool`` and ``capacity`` from period ``since`` (inclusive) to
    ``until`` (exclusive; null: no end). A member must not be in two pools at once, and the number
    of pools must be small.

    A seat goes to the member with the fewest seats, then the lowest id, who is below capacity and
    not yet in the team. Returns ``team``, ``pool``, ``seat_no``, ``period``, and the ``member``
    with their ``prior_load``; the last two are null if no member is eligible.
    """
    team_offsets = with_prefix_sum(
        teams, "earlier", "seats", ["team"], ["period", "pool"], id_block("team")
    )
    # Sort by period before materializing so that each pass reads only its own seats.
    seats = materialize(
        repeat_rows(team_offsets, "seat_no", "seats")
        .withColumn("place", expr("earlier + seat_no"))
        .sortWithinPartitions("period")
    )
    seat_counts = defaultdict(dict)
    for period, pool, count in seats.groupBy("period", "pool").count().collect():
        seat_counts[period][pool] = count
    roster = sorted_slices(roster, ["member"])

    occupied = (
        union_by_name([seats, roster])
        .select(*_SEAT_KEYS, "member", "_block", "held_through")
        .limit(0)
    )
    assignments = [occupied.select(*_SEAT_KEYS, "member", lit(0).alias("prior_load"))]
    for period in sorted(seat_counts):
        current_period = lit(period)
        members = roster.filter(
            (col("since") <= current_period) & ~holds(col("until") <= current_period)
        )
        period_seats = seats.filter(col("period") == current_period)
        occupied = occupied.filter(~holds(col("held_through") < current_period))
        fill_ranges = {
            pool: _FillRange(0, count) for pool, count in seat_counts[period].items()
        }
        while fill_ranges:
            occupied, conflicts = _run_assignment_pass(
                period_seats, members, occupied, fill_ranges
            )
            assignments.append(
                occupied.filter("team is not null").select(
                    *_SEAT_KEYS, "member", "prior_load"
                )
            )
            remaining_ranges = {
                pool: _FillRange(fill_range.through, seat_counts[period][pool])
                for pool, fill_range in fill_ranges.items()
                if fill_range.through < seat_counts[period][pool]
            }
            fill_ranges = remaining_ranges | conflicts
    return seats.select(*_SEAT_KEYS, "period").join(
        reduce(DataFrame.union, assignments), _SEAT_KEYS, "left"
    )


def _run_assignment_pass(
    seats: DataFrame,
    members: DataFrame,
    occupied: DataFrame,
    fill_ranges: dict[object, _FillRange],
) -> tuple[DataFrame, dict[object, _FillRange]]:
    """Run one pass and return all occupied seats and each pool's first conflicting team range.

    A team conflicts if it would get the same member twice. Only seats assigned in this pass have a
    non-null ``team``.
    """
    after, through, is_one_team = (
        map_lookup("pool", dict(zip(fill_ranges, values)))
        for values in zip(*fill_ranges.values())
    )
    occupied = occupied.select("member", "_block", "held_through")
    slots = _build_member_slots(members, occupied, is_one_team).withColumns(
        {name: col(name) + after for name in ("place", "previous_place")}
    )
    assigned = seats.filter(col("place") <= through).join(slots, ["pool", "place"])
    team_range = struct("earlier", expr("earlier + seats"))
    conflict_range = when(col("previous_place") > col("earlier"), team_range)
    assignments, first_conflicts = materialize_with_metrics(
        union_by_name([assigned, occupied]),
        *(F.min(when(col("pool") == pool, conflict_range)) for pool in fill_ranges)
    )
    conflicts = {
        pool: _FillRange(*bounds, True)
        for pool, bounds in zip(fill_ranges, first_conflicts)
        if bounds
    }
    if conflicts:
        valid_through = map_lookup(
            "pool", {pool: team.after for pool, team in conflicts.items()}
        )
        assignments = assignments.filter(
            isnull(valid_through) | (col("place") <= valid_through)
        )
    return assignments, conflicts


def _build_member_slots(
    members: DataFrame, occupied: DataFrame, one_per_member: Column
) -> DataFrame:
    """Build the free slots, each with its ``place`` in the pool and its member's ``previous_place``.

    Blocks are ranges of members, one per shuffle partition. The load aggregation and both windows
    share one shuffle by block. The broadcast has one row per pool, load and block, regardless of
    data size.
    """
    inputs = [
        members.select("_block", "member", "pool", "capacity"),
        occupied.drop("held_through"),
    ]
    max_prior_load = when(one_per_member, col("load")).otherwise(col("capacity") - 1)
    slots = (
        union_by_name(inputs)
        .repartition("_block")
        .groupBy("_block", "member")
        .agg(
            F.max("pool").alias("pool"),
            F.max("capacity").alias("capacity"),
            expr("int(count_if(pool is null)) as load"),
        )
        .filter("load < capacity")
        .withColumn("prior_load", explode(sequence("load", max_prior_load)))
        .drop("load", "capacity")
    )
    group_keys = ["_block", "pool", "prior_load"]
    running_count = F.sum("count").over(
        Window.partitionBy("pool").orderBy("prior_load", "_block")
    )
    offsets = (
        slots.groupBy(*group_keys)
        .count()
        .withColumn("offset", running_count - col("count"))
    )
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy("member"))
    member_window = Window.partitionBy("_block", "member").orderBy("prior_load")
    return (
        slots.join(broadcast(offsets), group_keys)
        .select(*slots.columns, (col("offset") + row_number).alias("place"))
        .withColumn("previous_place", lag("place").over(member_window))
    )

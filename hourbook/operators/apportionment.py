"""Sequential apportionment among a few parties: each turn goes to the one furthest below its share.

Each turn depends on the previous one, but runs that start from similar counts converge quickly.
Turns are therefore split into segments and simulated in parallel. Each segment warms up over the
preceding one, starting from a closed-form estimate of the counts. If every segment's final counts
match the next segment's initial counts, all are exact by induction from the first. Otherwise the
simulation is retried with longer segments. The estimate affects only performance, never the result.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    col,
    element_at,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
    zip_with,
)

from hourbook.functions.columns import at_least
from hourbook.operators.ordered import repeat_rows
from hourbook.sources.storage import materialize

_GROWTH_FACTOR = 8


def apportion_sequentially(
    groups: DataFrame, key: str, block_turns: int = 128
) -> DataFrame:
    """Return one row per group and ``turn_no``, with the assigned ``party`` and its new ``count``.

    Each group has a ``key``, a number of ``turns``, and arrays of integer ``weights`` and initial
    ``counts`` with one element per party. A party's share is its weight divided by the group's
    ``whole``, which is at least the sum of the weights; if ``whole`` is 0, all shares are 0. Each
    turn goes to the party whose share most exceeds count / (sum of counts + 1), using exact
    arithmetic, with ties going to the first party. Parties and turns are 1-based.
    """
    groups = groups.select(
        key,
        "turns",
        col("weights").cast("array<decimal(18,0)>"),
        greatest("whole", lit(1)).cast("decimal(18,0)").alias("whole"),
        col("counts").cast("array<bigint>"),
    )
    for attempt in count():
        blocks = materialize(
            _compute_block_start_counts(groups, _GROWTH_FACTOR**attempt, block_turns)
        )
        boundaries = blocks.groupBy(key, "played").agg(
            (F.min("start") != F.max("start")).alias("torn")
        )
        if boundaries.filter("torn").isEmpty():
            break

    states = _accumulate_states(col("start"), block_turns, _apply_turn)
    transitions = arrays_zip(
        F.slice("states", 1, block_turns).alias("old"),
        F.slice("states", 2, block_turns).alias("new"),
    )
    return (
        blocks.filter("is_own and played < turns")
        .select(key, "turns", "played", states.alias("states"))
        .select(key, "turns", "played", posexplode(transitions).alias("step", "move"))
        .filter("played + step < turns")
        .selectExpr(
            key,
            "played + step + 1 as turn_no",
            "int(array_position(zip_with(move.old, move.new, (a, b) -> a < b), true)) as party",
            "element_at(move.new, party) as count",
        )
    )


def _compute_block_start_counts(
    groups: DataFrame, segment_blocks: int, block_turns: int
) -> DataFrame:
    """Compute the ``start`` counts for each block in a segment and for the block that follows it."""
    segment_turns = segment_blocks * block_turns

    def simulate_block(counts: Column) -> Column:
        return _simulate_turns(counts, lit(block_turns))

    segments = repeat_rows(
        groups, "stretch", expr(f"(turns + {segment_turns - 1}) div {segment_turns}")
    )
    offset = (col("stretch") - 1) * segment_turns
    warmup_turns = least(offset, lit(segment_turns))
    start_counts = _accumulate_states(
        _simulate_turns(_estimate_counts(offset - warmup_turns), warmup_turns),
        segment_blocks,
        simulate_block,
    )
    return segments.select(
        "*", posexplode(start_counts).alias("block", "start")
    ).withColumns(
        {
            "played": offset + col("block").cast("bigint") * block_turns,
            "is_own": col("block") < segment_blocks,
        }
    )


def _apply_turn(counts: Column) -> Column:
    """Increment the count of the party with the largest deficit.

    Deficits are scaled to integers by both denominators, which are the same for all parties.
    """
    next_total = (_array_sum(counts, "bigint") + 1).cast("decimal(18,0)")
    deficits = zip_with(
        "weights", counts, lambda weight, n: weight * next_total - col("whole") * n
    )
    return _evaluate_once(
        _argmax(deficits), lambda party: _increment_count(counts, party, lit(1))
    )


def _estimate_counts(n_turns: Column) -> Column:
    """Estimate the counts after ``n_turns`` by water-filling, treating turns as divisible.

    The largest deficits are reduced to a common level. The rounding remainder goes to the party
    that gains the most, since an error would persist longer in a party that rarely gets a turn.
    """
    total = _array_sum(col("counts"), "bigint") + n_turns
    deficits = zip_with(
        "weights",
        "counts",
        lambda weight, n: weight.cast("double") / col("whole") * total - n,
    )
    sorted_deficits = sort_array(deficits, asc=False)
    levels = transform(
        sorted_deficits,
        lambda _, i: (
            _array_sum(F.slice(sorted_deficits, 1, i + 1), "double") - n_turns
        )
        / (i + 1),
    )
    gains = transform(
        deficits, lambda deficit: floor(at_least(deficit - array_max(levels)))
    )

    def apply_gains(party_gains: Column) -> Column:
        floored_counts = zip_with("counts", party_gains, lambda n, gain: n + gain)
        return _increment_count(
            floored_counts,
            _argmax(party_gains),
            n_turns - _array_sum(party_gains, "bigint"),
        )

    return when(n_turns == 0, col("counts")).otherwise(
        _evaluate_once(gains, apply_gains)
    )


def _simulate_turns(counts: Column, n_turns: Column) -> Column:
    steps = array_repeat(lit(0), n_turns.cast("int"))
    return aggregate(steps, counts, lambda acc, _: _apply_turn(acc))


def _accumulate_states(
    initial_state: Column, n_steps: int, step_func: Callable[[Column], Column]
) -> Column:
    """Return an array of the initial state and the state after each of ``n_steps`` steps."""
    return aggregate(
        array_repeat(lit(0), n_steps),
        array(initial_state),
        lambda acc, _: array_append(
            acc, _evaluate_once(element_at(acc, -1), step_func)
        ),
    )


def _increment_count(counts: Column, party: Column, amount: Column) -> Column:
    return transform(counts, lambda n, i: when(i + 1 == party, n + amount).otherwise(n))


def _argmax(values: Column) -> Column:
    return _evaluate_once(values, lambda arr: array_position(arr, array_max(arr)))


def _array_sum(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda total, value: total + value)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Inside a lambda, Spark would otherwise re-evaluate the expression at every reference.
    """
    return transform(array(value), lambda x: func(x))[0]

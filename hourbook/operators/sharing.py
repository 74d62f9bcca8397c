"""Allocation of each supplier's capacity to linked consumers over multiple periods.

This is deferred acceptance for divisible amounts (Baiou and Balinski, "The Stable Allocation
Problem", 2002). In each round:

1. Every supplier offers its remaining capacity in each period to one consumer that still has a
   backlog at the end of that period.
2. Every consumer accepts offers up to its released demand, earliest periods first, and rejects the
   rest. A new offer for Monday can therefore displace one already accepted for Friday.

A period with no backlog never regains one, so rejected amounts only move to other consumers and
shrink quickly. The number of rounds depends on the consumers per supplier and the number of
periods, not on the size of a connected component. Each round consists of aggregations, joins and
one blockwise prefix sum: no task holds a whole component, or even all links of one supplier or
consumer.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lit,
    log1p,
    nvl,
    sequence,
    struct,
    zeroifnull,
)

from hourbook.functions.columns import at_least, clamp
from hourbook.functions.draws import Draws
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.ordered import hash_block, with_prefix_sum
from hourbook.sources.storage import materialize, materialize_with_metrics

_OFFER_KEYS = ["supplier", "consumer", "period", "round"]


def allocate_capacity(
    capacity: DataFrame,
    links: DataFrame,
    releases: DataFrame,
    periods: int,
    seed: int = 0,
) -> DataFrame:
    """Return the positive ``amount`` allocated per ``supplier``, ``consumer`` and ``period``.

    ``capacity`` has one ``amount`` per supplier, available in full in each period from 0 to
    ``periods - 1``. ``links`` are distinct supplier-consumer pairs. Each row of ``releases`` is an
    ``amount`` of consumer demand that can be served from its ``period`` on. Amounts are integers.

    Allocations never exceed a supplier's capacity or a consumer's demand released to date. Capacity
    stays unused only if all the supplier's consumers end the period without a backlog. The result
    depends only on the input rows and the ``seed``.
    """
    all_periods = explode(sequence(lit(0), lit(periods - 1))).alias("period")
    supplier_counts = links.groupBy("consumer").agg(F.count("*").alias("suppliers"))
    demand = materialize(
        union_by_name(
            [
                supplier_counts.select("*", all_periods),
                releases.select(*_OFFER_KEYS[1:3], "amount"),
            ]
        )
        .groupBy("consumer", "period")
        .agg(F.max("suppliers").alias("suppliers"), F.sum("amount").alias("released"))
        .filter("suppliers is not null")
    )
    period_capacity = capacity.select("supplier", all_periods, "amount")
    offers = materialize(
        _make_offers(period_capacity, links, _compute_balances(demand), 0, seed)
    )
    for round_no in count(1):
        balances, (excess,) = materialize_with_metrics(
            _compute_balances(demand, offers), F.sum("excess")
        )
        if not excess:
            return offers.groupBy(*_OFFER_KEYS[:3]).agg(F.sum("amount").alias("amount"))
        responses = materialize(_accept_offers(offers, balances, seed))
        rejected = (
            responses.filter("kept < amount")
            .groupBy("supplier", "period")
            .agg(expr("sum(amount - kept) as amount"))
        )
        accepted = responses.filter("kept > 0").select(
            *_OFFER_KEYS, col("kept").alias("amount")
        )
        offers = materialize(
            accepted.unionByName(
                _make_offers(rejected, links, balances, round_no, seed)
            )
        )


def _compute_balances(demand: DataFrame, offers: DataFrame | None = None) -> DataFrame:
    """Compute the ``offered`` amount, ``excess`` and closing ``backlog`` per consumer and period.

    The cumulative rejected amount is the running maximum of cumulative offers minus cumulative
    released demand, floored at 0.
    """
    entries = (
        demand.withColumn("amount", lit(0))
        if offers is None
        else union_by_name([demand, offers])
    )
    running_window = Window.partitionBy("consumer").orderBy("period")
    return (
        entries.groupBy("consumer", "period")
        .agg(
            F.max("suppliers").alias("suppliers"),
            zeroifnull(F.sum("released")).alias("released"),
            zeroifnull(F.sum("amount")).alias("offered"),
        )
        .withColumn(
            "ahead", F.sum(col("offered") - col("released")).over(running_window)
        )
        .withColumn("refused", at_least(F.max("ahead").over(running_window)))
        .select(
            "consumer",
            "period",
            "suppliers",
            "offered",
            (col("refused") - lag("refused", default=0).over(running_window)).alias(
                "excess"
            ),
            (col("refused") - col("ahead")).alias("backlog"),
        )
    )


def _make_offers(
    spare_capacity: DataFrame,
    links: DataFrame,
    balances: DataFrame,
    round_no: int,
    seed: int,
) -> DataFrame:
    """Offer each spare amount in full to one random consumer, weighted by backlog per supplier."""
    unmet_demand = balances.filter("backlog > 0").selectExpr(
        *_OFFER_KEYS[1:3], "backlog / suppliers as urgency"
    )
    candidates = join_lookup(
        join_lookup(links, spare_capacity, "supplier"),
        unmet_demand,
        ["consumer", "period"],
    )
    uniform_draw = Draws(seed, *_OFFER_KEYS[:3]).uniform("offer")
    exponential_draw = -log1p(-uniform_draw) / col("urgency")
    return (
        candidates.groupBy("supplier", "period", "amount")
        .agg(F.min(struct(exponential_draw, "consumer"))["consumer"].alias("consumer"))
        .withColumn("round", lit(round_no))
    )


def _accept_offers(offers: DataFrame, balances: DataFrame, seed: int) -> DataFrame:
    """Add each offer's accepted amount as ``kept``, oldest offers first with random tie-breaking.

    Only periods whose offers are partially rejected need to be sorted.
    """
    overbooked = balances.filter("excess > 0").selectExpr(
        *_OFFER_KEYS[1:3], "offered - excess as room"
    )
    with_limits = join_lookup(offers, overbooked, ["consumer", "period"], "left")
    uncontested = with_limits.filter("room is null or room = 0").withColumn(
        "kept", nvl("room", "amount")
    )
    tie_breaker = Draws(seed, "supplier", "period").ticket("precedence")
    contested = with_prefix_sum(
        with_limits.filter("room > 0"),
        "earlier",
        "amount",
        order=["round", tie_breaker, "supplier"],
        by=["consumer", "period"],
        block=struct("round", hash_block(tie_breaker)),
    ).withColumn("kept", clamp(expr("room - earlier"), 0, "amount"))
    return union_by_name([uncontested, contested]).select(
        *_OFFER_KEYS, "amount", "kept"
    )

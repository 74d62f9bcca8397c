"""Allocate amounts pro rata, FIFO from supply to demand, or in instalments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    lit,
    sequence,
    size,
    struct,
    zip_with,
)

from hourbook.functions.columns import ColumnLike, as_column
from hourbook.functions.exact import MONEY_TYPE, divide_half_even
from hourbook.operators.joins import join_lookup, with_group_totals
from hourbook.operators.ordered import repeat_rows


def prorate(
    df: DataFrame,
    output_col: str,
    pots: DataFrame,
    amount: str,
    weight: str,
    by: Sequence[str],
) -> DataFrame:
    """Allocate each group's ``amount`` from ``pots`` across its rows in proportion to ``weight``.

    Also adds the columns of ``pots`` and ``total_weight``. Shares are rounded half-even to cents
    and are null when ``total_weight`` is zero.
    """
    total_weights = df.groupBy(*by).agg(F.sum(weight).alias("total_weight"))
    joined = join_lookup(df, pots.join(total_weights, list(by)), by)
    return joined.withColumn(
        output_col, divide_half_even(col(amount) * col(weight), "total_weight")
    )


def reconcile_shares(
    df: DataFrame,
    output_col: str,
    amount: str,
    share: str,
    by: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Add a column of shares adjusted to sum to ``amount`` within each group.

    The difference is applied to the row with the highest ``order_col``.
    """
    with_totals = with_group_totals(
        df, by, _shared=F.sum(share), _last=F.max(order_col)
    )
    adjusted_share = expr(f"{share} + if({order_col} = _last, {amount} - _shared, 0)")
    return with_totals.select(
        *df.columns, adjusted_share.cast(MONEY_TYPE).alias(output_col)
    )


def split_into_instalments(amount: ColumnLike, fractions: Column) -> Column:
    """Split an amount into an array of (instalment, remaining_after) with no rounding loss.

    Each fraction is applied to the remaining balance and rounded half-up to cents. A final
    instalment covers the remainder.
    """

    def append_balance(balances: Column, fraction: Column) -> Column:
        balance = element_at(balances, -1)
        return array_append(
            balances, (balance - F.round(balance * fraction, 2)).cast(MONEY_TYPE)
        )

    def build_instalments(balances: Column) -> Column:
        return zip_with(
            balances,
            F.slice(balances, 2, size(balances)),
            lambda before, after: struct(
                (before - coalesce(after, lit(0))).cast(MONEY_TYPE).alias("instalment"),
                coalesce(after, lit(0)).cast(MONEY_TYPE).alias("remaining_after"),
            ),
        )

    initial_balances = array(as_column(amount)).cast(f"array<{MONEY_TYPE}>")
    return aggregate(fractions, initial_balances, append_balance, build_instalments)


def allocate_fifo(
    supply: DataFrame, demand: DataFrame, by: Sequence[str], cell_size: int
) -> DataFrame:
    """Match supply to demand in FIFO order within each group, returning each match's ``amount``.

    Both inputs hold cumulative integer ranges, ``offer_from`` to ``offer_to`` and ``need_from`` to
    ``need_to``, and rows match where they overlap. The range join is keyed on group and bin, which
    spreads a large group across tasks and compares only nearby ranges. ``cell_size`` is the bin
    width and should be a few times the largest supply range.
    """

    def to_bin(position: str) -> Column:
        return expr(f"({position}) div {cell_size}")

    binned_supply = supply.filter("offer_from < offer_to").withColumn(
        "_cell", explode(sequence(to_bin("offer_from"), to_bin("offer_to - 1")))
    )
    binned_demand = repeat_rows(
        demand.filter("need_from < need_to"),
        "_cell",
        to_bin("need_to - 1") - to_bin("need_from") + 1,
    ).withColumn("_cell", to_bin("need_from") + col("_cell") - 1)
    overlap_from = "greatest(offer_from, need_from)"
    # Force a sort-merge join: Spark's size estimate ignores row expansion and may pick a broadcast.
    return (
        binned_supply.join(binned_demand.hint("merge"), [*by, "_cell"])
        .withColumn("amount", expr(f"least(offer_to, need_to) - {overlap_from}"))
        .filter((col("amount") > 0) & (col("_cell") == to_bin(overlap_from)))
        .drop("_cell", "offer_from", "offer_to", "need_from", "need_to")
    )

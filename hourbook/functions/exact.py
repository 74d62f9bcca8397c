"""Decimal arithmetic that rounds once, with an explicit rounding mode.

Spark's ``/`` rounds a decimal quotient to as few as six places. Rounding that result to cents
causes double rounding, which is occasionally off by a cent. The division functions here use integer
quotients and remainders instead. They accept integers or decimals and return null for a zero
divisor.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    lit,
    nullifzero,
    try_mod,
    when,
)

from hourbook.functions.columns import ColumnLike, as_column

MONEY_TYPE = "decimal(18,2)"
HOURS_TYPE = "decimal(18,1)"


def to_money(value: ColumnLike) -> Column:
    """Round an amount half-up to cents, treating null as 0."""
    return coalesce(value, lit(0)).cast(MONEY_TYPE)


def to_hours(value: ColumnLike) -> Column:
    """Round hours half-up to one decimal place, treating null as 0."""
    return coalesce(value, lit(0)).cast(HOURS_TYPE)


def hours_to_tenths(hours: ColumnLike) -> Column:
    """Convert hours to integer tenths of an hour."""
    return truncate(as_column(hours) * 10)


def tenths_to_hours(tenths: ColumnLike) -> Column:
    """Convert integer tenths of an hour to hours, treating null as 0."""
    return to_hours(as_column(tenths) * Decimal("0.1"))


def sum_hours(hours: ColumnLike) -> Column:
    """Aggregate hours into an exact sum, returning 0 if there are no values.

    Summing wide decimals allocates for every row. Summing integer tenths is about twice as fast.
    """
    return tenths_to_hours(F.sum(hours_to_tenths(hours)))


def truncate(value: Column) -> Column:
    """Truncate towards zero to an integer."""
    return value.cast("bigint")


def divide_down(dividend: object, divisor: object) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", as_column(dividend), nullifzero(as_column(divisor)))


def divide_up(dividend: Column, divisor: object) -> Column:
    """Divide two non-negative integers, rounding up (ceiling division)."""
    return divide_down(dividend + as_column(divisor) - 1, divisor)


def divide_half_up(dividend: object, divisor: object, scale: int = 2) -> Column:
    """Divide and round to ``scale`` decimal places, with ties away from zero."""
    return _divide_to_half_unit(dividend, divisor, scale).cast(f"decimal(18,{scale})")


def divide_half_even(dividend: object, divisor: object, scale: int = 2) -> Column:
    """Divide and round to ``scale`` decimal places, with ties to even (banker's rounding)."""
    quotient = _divide_to_half_unit(dividend, divisor, scale)
    is_exact = try_mod(as_column(dividend) * (2 * 10**scale), as_column(divisor)) == 0
    rounded = when(is_exact, bround(quotient, scale)).otherwise(quotient)
    return rounded.cast(f"decimal(18,{scale})")


def _divide_to_half_unit(dividend: object, divisor: object, scale: int) -> Column:
    """Divide and truncate to half a unit in the last place, enough precision for rounding."""
    scale_factor = 2 * 10**scale
    scaled_dividend = as_column(dividend) * Decimal(scale_factor)
    return divide_down(scaled_dividend, divisor) * (1 / Decimal(scale_factor))

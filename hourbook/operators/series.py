"""Recurrences over calendar time series with one row per key and period.

These series are short enough for window functions. See ``recurrences`` for longer series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    stddev,
    try_divide,
    when,
)

_CHUNK_ROWS = 512


def apply_carryover(
    df: DataFrame, columns: Sequence[str], factor: float, key: str, period_col: str
) -> DataFrame:
    """Replace each column with its value plus ``factor`` times the previous period's result.

    All earlier periods contribute. An outlier date can make a series very long, so each row folds
    only its own chunk of periods, starting from a fold of one subtotal per earlier chunk.
    """

    def fold(values: Column, initial: Column, weight: Column | float) -> Column:
        return aggregate(values, initial, lambda acc, x: x + weight * acc)

    series_window = Window.partitionBy(key).orderBy(period_col)
    preceding_rows = series_window.rowsBetween(Window.unboundedPreceding, -1)
    chunk_window = Window.partitionBy(
        key, expr(f"(_place - 1) div {_CHUNK_ROWS}")
    ).orderBy(period_col)
    is_chunk_end = col("_place") % _CHUNK_ROWS == 0
    chunk_factor = F.pow(lit(factor), _CHUNK_ROWS)
    zero = lit(0.0)

    def build_carryover_column(name: str) -> Column:
        subtotal = when(is_chunk_end, fold(col(name), zero, factor))
        carry = fold(collect_list(subtotal).over(preceding_rows), zero, chunk_factor)
        return fold(col(name), carry, factor)

    return (
        df.withColumn("_place", row_number().over(series_window))
        .withColumns({name: collect_list(name).over(chunk_window) for name in columns})
        .withColumns({name: build_carryover_column(name) for name in columns})
        .drop("_place")
    )


def z_score(value: Column, window: WindowSpec) -> Column:
    """Return the z-score using the sample standard deviation, or null for a constant series."""
    as_double = value.cast("double")
    score = try_divide(
        as_double - avg(as_double).over(window), stddev(as_double).over(window)
    )
    return when(F.min(value).over(window) < F.max(value).over(window), score)

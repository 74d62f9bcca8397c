"""Set operations on date intervals, without exploding them into one row per day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lag, lead, zeroifnull

from hourbook.functions.columns import at_least, clamp_upper, all_not_null
from hourbook.operators.joins import union_by_name


def filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    """Keep intervals that cover at least one day. A null ``end_date`` means open-ended."""
    with_start_date = intervals.filter(all_not_null("start_date"))
    return with_start_date.filter("end_date is null or end_date >= start_date")


def clip_intervals(intervals: DataFrame, min_date: date, max_date: date) -> DataFrame:
    """Clip intervals to ``min_date`` through ``max_date``, dropping those entirely outside."""
    return (
        intervals.filter(all_not_null("start_date"))
        .withColumns(
            {
                "start_date": at_least("start_date", min_date),
                "end_date": clamp_upper("end_date", max_date),
            }
        )
        .filter("start_date <= end_date")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], without: DataFrame | None = None
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, excluding days covered by ``without``.

    Interval boundaries become +1/-1 deltas that are summed per day before the shuffle, so the
    windows process at most one row per key and day. Open-ended results have a null ``end_date``.
    """
    exclusions = intervals.limit(0) if without is None else without
    deltas = [
        _to_boundary_deltas(intervals, keys, "_covering"),
        _to_boundary_deltas(exclusions, keys, "_blocking"),
    ]
    window = Window.partitionBy(*keys).orderBy("_day")
    active_counts = {
        name: F.sum(name).over(window) for name in ("_covering", "_blocking")
    }
    return (
        union_by_name(deltas)
        .groupBy(*keys, "_day")
        .agg(*(F.sum(zeroifnull(name)).alias(name) for name in active_counts))
        .withColumn(
            "_inside",
            (active_counts["_covering"] > 0) & (active_counts["_blocking"] == 0),
        )
        .withColumn("_was_inside", lag("_inside", default=False).over(window))
        .filter("_inside != _was_inside")
        .withColumn("end_date", date_sub(lead("_day").over(window), 1))
        .filter("_inside")
        .select(*keys, col("_day").alias("start_date"), "end_date")
    )


def _to_boundary_deltas(
    intervals: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    valid_intervals = filter_valid_intervals(intervals).filter(all_not_null(*keys))
    deltas = valid_intervals.selectExpr(
        *keys, f"stack(2, start_date, 1, end_date + 1, -1) as (_day, {output_col})"
    )
    return deltas.filter(all_not_null("_day"))

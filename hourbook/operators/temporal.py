"""Deduplication to the latest row per key, and point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    lit,
    sequence,
    struct,
    xxhash64,
    year,
)

from hourbook.functions.columns import ColumnLike, clamp, all_not_null
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.ordered import with_prefix_aggregates


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows for each key.

    Spark applies a small literal limit on a row number both before and after the shuffle, so each
    task shuffles at most ``count`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {count}").drop("_place")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key."""
    return first_per_key(df, keys, [desc(name) for name in order])


def build_timeline(
    history: DataFrame, key: str, start_col: str, tie_breaker: str
) -> DataFrame:
    """Return one row per key and start date, with the next start date as ``superseded_on``.

    Deduplicating to one row per day first limits the window size to the number of days, however
    many rows a key has.
    """
    daily = latest_per_key(
        history.filter(all_not_null(key, start_col)), [key, start_col], [tie_breaker]
    )
    next_start = lead(start_col).over(Window.partitionBy(key).orderBy(start_col))
    return daily.withColumn("superseded_on", next_start)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    year_range: tuple[int, int],
) -> DataFrame:
    """Join each row to the version from ``build_timeline`` in effect on its ``date_col``."""
    periods = versions.withColumn("_until", date_sub("superseded_on", 1)).drop(
        "superseded_on"
    )
    return period_join(
        df, periods, [key], date_col, start_col, "_until", year_range
    ).drop("_until")


def as_of_scan(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    moment: str,
    order: Sequence[str],
    latest_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Run an as-of join against a history of any size, on timestamps or any other ordered type.

    ``order`` lists the history's time column, followed by its tie-breakers. Each row gets the
    ``latest_cols``, including nulls, from the last entry for its key up to its ``moment``, and the
    sum of each of ``sum_cols`` over all entries up to then. Entries exactly at ``moment`` count
    only if ``inclusive``. If no entries match, as for a null key or moment, the latest values are
    null and the sums are 0.

    Instead of pairing rows, both sides are unioned and sorted into balanced ranges, and values are
    carried forward within and across them, so a hot key on either side is split across tasks.
    """
    time_col = order[0]
    entries = history.filter(all_not_null(*keys, time_col)).select(
        *keys,
        col(time_col).alias("_at"),
        lit(not inclusive).alias("_goes_last"),
        xxhash64(*order).alias("_spread"),
        struct(*dict.fromkeys([*order, *latest_cols])).alias("_entry"),
        *(col(name).alias(f"_own_{name}") for name in sum_cols),
    )
    # Salt with a row hash so that even rows with the same key and time are split across tasks.
    hashable_cols = [
        field.name for field in df.schema if "map<" not in field.dataType.simpleString()
    ]
    probe_rows = df.select(
        *keys,
        col(moment).alias("_at"),
        lit(inclusive).alias("_goes_last"),
        xxhash64(*hashable_cols).alias("_spread"),
        struct("*").alias("_row"),
    )
    scanned = with_prefix_aggregates(
        union_by_name([entries, probe_rows]),
        sums={name: f"_own_{name}" for name in sum_cols},
        maxima={"_latest": "_entry"},
        order=["_at", "_goes_last", "_spread"],
        by=keys,
    )
    latest_fields = (f"_latest.{name}" for name in latest_cols)
    return scanned.filter("_row is not null").select(
        "_row.*", *latest_fields, *sum_cols
    )


def period_join(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
    year_range: tuple[int, int],
) -> DataFrame:
    """Left join each row to its key's period containing ``date_col``. A null end is open-ended.

    The periods of a key must not overlap. They are exploded by year and joined on key and year, so
    each row is compared with one year's periods rather than all periods for its key. Years outside
    ``year_range`` are clamped to it; the range affects only performance.
    """

    def to_year_bucket(value: ColumnLike) -> Column:
        return clamp(coalesce(year(value), lit(year_range[1])), *year_range)

    periods_by_year = periods.withColumn(
        "_year", explode(sequence(to_year_bucket(start_col), to_year_bucket(end_col)))
    )
    in_period = expr(
        f"`{start_col}` <= `{date_col}` and (`{end_col}` is null or `{date_col}` <= `{end_col}`)"
    )
    with_year = df.withColumn("_year", to_year_bucket(date_col))
    return join_lookup(
        with_year, periods_by_year, [*keys, "_year"], "left", in_period
    ).drop("_year")

"""Point-in-time title lookups. Jobs always derive these from the history and never store them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, when, year

from hourbook import policy
from hourbook.functions.columns import (
    ColumnLike,
    as_column,
    at_least,
    clamp_upper,
    holds,
    all_not_null,
)
from hourbook.functions.dates import integer_sequence
from hourbook.operators.temporal import as_of_join, latest_per_key, build_timeline

# Year range covering most work dates. Lookups outside it are still correct, but less selective.
BUSY_YEARS = (policy.FOUNDING_YEAR, policy.AS_OF.year + 1)


def is_exit(event_type: ColumnLike = "event_type") -> Column:
    """Return whether the event ends employment. False for unknown and null event types."""
    return holds(as_column(event_type).isin(policy.ATTRITION, policy.LAYOFF))


def has_known_title() -> Column:
    """Return whether ``title_level`` is within the range of defined titles."""
    return col("title_level").between(min(policy.TITLES), max(policy.TITLES))


def has_known_unit() -> Column:
    """Return whether ``unit_code`` matches a defined business unit."""
    return col("unit_code").isin(*policy.UNITS)


def unit_or_default() -> Column:
    """Return ``unit_code``, defaulting to the home unit if it is unknown or null."""
    unit = when(has_known_unit(), col("unit_code")).otherwise(policy.HOME_UNIT)
    return unit.alias("unit_code")


def filter_started_by(history: DataFrame, as_of: date) -> DataFrame:
    """Keep rows with a non-null ``consultant_id`` that start on or before ``as_of``."""
    return history.filter(all_not_null("consultant_id")).filter(
        col("start_date") <= as_of
    )


def get_titles_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return each consultant's latest row as of a date, breaking ties by highest ``history_id``."""
    return latest_per_key(
        filter_started_by(history, as_of),
        ["consultant_id"],
        ["start_date", "history_id"],
    )


def get_staff_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the latest row for each active consultant with a known title as of a date."""
    return get_titles_as_of(history, as_of).filter(has_known_title() & ~is_exit())


def get_staff_with_role_start(history: DataFrame, as_of: date) -> DataFrame:
    """Return active staff with ``role_start``, the date of hire or promotion into their title.

    Falls back to their earliest start date in that title if no such event is recorded.
    """
    event_date = when(
        col("event_type").isin(policy.HIRE, policy.PROMOTION), col("start_date")
    )
    role_starts = (
        filter_started_by(history, as_of)
        .groupBy("consultant_id", "title_level")
        .agg(coalesce(F.max(event_date), F.min("start_date")).alias("role_start"))
    )
    return get_staff_as_of(history, as_of).join(
        role_starts, ["consultant_id", "title_level"]
    )


def build_title_timeline(history: DataFrame) -> DataFrame:
    """Return one row per consultant and start date, with the next start as ``superseded_on``."""
    return build_timeline(history, "consultant_id", "start_date", "history_id")


def get_year_end_snapshots(
    timeline: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return each consultant's year-end row per ``year`` from ``build_title_timeline`` output."""
    years = integer_sequence(
        at_least(year("start_date"), first_year),
        clamp_upper(year("superseded_on") - 1, last_year),
    )
    return timeline.withColumn("year", explode(years))


def with_title_as_of(
    df: DataFrame, history: DataFrame, date_col: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from the consultant's latest history row as of each row's ``date_col``."""
    timeline = build_title_timeline(history).select(
        "consultant_id", col("start_date").alias("_since"), "superseded_on", *columns
    )
    return as_of_join(
        df, timeline, "consultant_id", date_col, "_since", BUSY_YEARS
    ).drop("_since")

"""Closed-form date arithmetic. Working days are Monday to Friday; holidays are not considered."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_format,
    date_sub,
    datediff,
    expr,
    floor,
    isnull,
    last_day,
    least,
    lit,
    make_date,
    month,
    pmod,
    sequence,
    trunc,
    weekday,
    when,
)

from hourbook.functions.columns import ColumnLike, as_column, at_least, clamp_upper

DateLike = ColumnLike | date

_REFERENCE_MONDAY = date(2001, 1, 1)


def first_of_next_month(day: date) -> date:
    """Return the first day of the month following a Python date."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def weekdays_of_month(month_start: date) -> list[date]:
    """Return all weekdays (Monday to Friday) in the month of a Python date."""
    days = calendar.Calendar().itermonthdates(month_start.year, month_start.month)
    return [day for day in days if day.month == month_start.month and day.weekday() < 5]


def trunc_to_month(day: DateLike) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(as_column(day), "month")


def first_of_year(year: object) -> Column:
    """Return 1 January of the given year."""
    return make_date(as_column(year), lit(1), lit(1))


def in_month_range(date_col: str, start: date, end: date) -> Column:
    """Return whether a date is in the inclusive month range. Allows predicate pushdown."""
    return col(date_col).between(trunc_to_month(start), last_day(lit(end)))


def year_month(day: ColumnLike, default: str | None = None) -> Column:
    """Format a date as yyyy-MM, returning ``default`` for null."""
    return coalesce(date_format(day, "yyyy-MM"), lit(default))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for malformed or invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def month_sequence(start: DateLike, end: DateLike) -> Column:
    """Return the first day of each month overlapping the range, or null for an empty range."""
    months = sequence(
        trunc_to_month(start), trunc_to_month(end), expr("interval 1 month")
    )
    return when(as_column(start) <= as_column(end), months)


def integer_sequence(start: object, end: object) -> Column:
    """Return ascending integers from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    start, end = as_column(start), as_column(end)
    return when(start <= end, sequence(start, end))


def interval_contains(
    day: DateLike, start_col: str = "start_date", end_col: str = "end_date"
) -> Column:
    """Return whether an inclusive interval contains the date. A null end is unbounded."""
    day = as_column(day)
    return (col(start_col) <= day) & (isnull(end_col) | (col(end_col) >= day))


def is_weekday(day: ColumnLike) -> Column:
    """Return whether the date falls on Monday through Friday."""
    return weekday(day) < 5


def count_weekdays_between(start: DateLike, end: DateLike) -> Column:
    """Count the working days from ``start`` to ``end`` inclusive."""
    prior_ordinal = _weekday_ordinal(date_sub(as_column(start), 1))
    return at_least(_weekday_ordinal(as_column(end)) - prior_ordinal).cast("int")


def add_weekdays(day: ColumnLike, n_days: object) -> Column:
    """Add ``n_days`` working days to ``day``. Adding 0 returns the date unchanged."""
    day, n_days = as_column(day), as_column(n_days)
    weekday_index = _weekday_ordinal(day) + n_days - 1
    offset = floor(weekday_index / 5) * 7 + pmod(weekday_index, lit(5))
    return when(n_days == 0, day).otherwise(
        date_add(lit(_REFERENCE_MONDAY), offset.cast("int"))
    )


def add_months_iteratively(start: ColumnLike, n_months: ColumnLike) -> Column:
    """Add ``n_months`` as if one month at a time, carrying end-of-month clamping forward.

    For example, 31 January becomes 28 February and then 28 March. Only four offsets need to be
    checked for clamping: the next two months, one of which is short, and the next two Februaries,
    one of which has 28 days.
    """
    months_to_february = pmod(1 - month(start), lit(12)) + 1
    min_day_of_month = least(
        *(
            F.day(add_months(start, clamp_upper(n_months, offset)))
            for offset in (1, 2, months_to_february, months_to_february + 12)
        )
    )
    shifted_date = add_months(start, n_months)
    return when(F.day(start) <= 28, shifted_date).otherwise(
        date_add(trunc_to_month(shifted_date), min_day_of_month - 1)
    )


def _weekday_ordinal(day: Column) -> Column:
    """Return the signed count of working days from the reference Monday through ``day``."""
    days = datediff(day, lit(_REFERENCE_MONDAY))
    return floor(days / 7) * 5 + clamp_upper(pmod(days, lit(7)) + 1, 5)

"""Helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    isnull,
    least,
    lit,
    try_element_at,
    when,
)

ColumnLike = Column | str


def as_column(value: object) -> Column:
    """Convert to a Column, treating strings as column names and other scalars as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def literal(value: object) -> Column:
    """Build a literal column, converting tuples and ranges to arrays."""
    return (
        array(*map(literal, value)) if isinstance(value, tuple | range) else lit(value)
    )


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def any_null(col_names: Iterable[str]) -> Column:
    """Return whether any of the named columns is null."""
    return reduce(or_, map(isnull, col_names))


def all_not_null(*col_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return expr(" and ".join(f"`{name}` is not null" for name in col_names))


def at_least(value: ColumnLike, lower_bound: object = 0) -> Column:
    """Clamp a value to a lower bound; null becomes the bound."""
    return greatest(value, as_column(lower_bound))


def clamp_upper(value: ColumnLike, upper_bound: object) -> Column:
    """Clamp a value to an upper bound; null becomes the bound."""
    return least(value, as_column(upper_bound))


def clamp(value: ColumnLike, lower_bound: object, upper_bound: object) -> Column:
    """Clamp a value to a range; null becomes the lower bound."""
    return clamp_upper(at_least(value, lower_bound), upper_bound)


def map_lookup(key: ColumnLike, mapping: Mapping, default: object = None) -> Column:
    """Look up a key in a small dictionary, returning ``default`` for missing or null keys."""
    map_args = [literal(item) for pair in mapping.items() for item in pair]
    mapped_value = try_element_at(create_map(*map_args), key)
    return mapped_value if default is None else coalesce(mapped_value, lit(default))


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def explode_literals(values: Iterable) -> Column:
    """Explode a small list of literals into one row per value, avoiding a cross join."""
    return explode(lit(list(values)))


def explode_records(records: Iterable[tuple], schema_ddl: str) -> Column:
    """Explode a small list of literal records into one row per record and one column per field.

    ``schema_ddl`` is a DDL schema of simple types, such as ``"code int, label string"``.
    """
    field_names = [field.split()[0] for field in schema_ddl.split(",")]
    records_json = json.dumps(
        [dict(zip(field_names, record, strict=True)) for record in records]
    )
    return inline(from_json(lit(records_json), f"array<struct<{schema_ddl}>>"))

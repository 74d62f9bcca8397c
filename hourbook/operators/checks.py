"""Generic data integrity checks. Each aggregates first, so a hot key reduces to a single row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    trim,
    xxhash64,
)
from pyspark.sql.types import StringType

from hourbook.functions.columns import any_null

_NULL_PLACEHOLDER = "<null>"


class IntegrityError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return key values that are duplicated or contain a null, as ``|``-delimited strings."""
    key_strings = (
        coalesce(col(name).cast("string"), lit(_NULL_PLACEHOLDER)) for name in key_cols
    )
    # Only strings can collide with the null placeholder; other types stay compact for the shuffle.
    return (
        df.select(*key_cols, any_null(key_cols).alias("has_null"))
        .fillna(_NULL_PLACEHOLDER)
        .groupBy(*key_cols)
        .agg(count("*").alias("row_count"), bool_or("has_null").alias("has_null"))
        .filter("row_count > 1 or has_null")
        .select(
            concat_ws("|", *key_strings).alias("key_value"), "row_count", "has_null"
        )
    )


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows, nulls and blank (empty or space-only) strings in each column."""

    def build_column_stats(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_rows"),
            count_if(trim(name) == "" if is_string else lit(False)).alias("blank_rows"),
        )

    return df.agg(array(*map(build_column_stats, columns)).alias("tallies")).select(
        inline("tallies")
    )


def require_same_rows(left: DataFrame, right: DataFrame, message: str) -> None:
    """Raise IntegrityError unless both DataFrames contain the same rows, counting duplicates.

    Compares the sums of 64-bit row hashes, which takes one scan of each side and avoids shuffling
    the rows. Rows are serialized to JSON first, because hashing columns directly skips nulls.
    """
    row_hash = (
        xxhash64(to_json(struct(*left.columns))).cast("decimal(20,0)").alias("hash")
    )
    signed_hashes = left.select(row_hash, lit(1).alias("sign")).union(
        right.select(row_hash, lit(-1))
    )
    if any(signed_hashes.selectExpr("sum(sign)", "sum(sign * hash)").first()):
        raise IntegrityError(message)

"""Join helpers that tolerate skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    floor,
    lit,
    log2,
    shiftright,
    signum,
)
from pyspark.sql.types import IntegralType

from hourbook.functions.columns import all_not_null
from hourbook.operators.bloom import BloomFilter

_BROADCAST_KEYS = 2_000_000
_BYTES_PER_KEY = 32
_MAX_PUSHDOWN_RANGES = 8


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, letting Spark split hot keys across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and nothing downstream relies on its partitioning. A plain join to an aggregate, or one followed
    by a groupBy on the join key, breaks these conditions and leaves the hot key in a single task.
    One key is therefore compared with an equivalent expression that hashes differently from the
    bare column, which forces dedicated shuffles for the join. As usual, null keys never match.

    No broadcast hint is set: Spark broadcasts ``lookup`` automatically if it is small enough.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_table_{key}" for key in keys}
    aliased_lookup = lookup.filter(all_not_null(*keys)).withColumnsRenamed(key_aliases)
    predicates = {key: f"{key} = {alias}" for key, alias in key_aliases.items()}
    # Bitwise NOT keeps keys integral, for which Spark has a much faster hash table.
    integer_keys = [
        key for key in keys if isinstance(lookup.schema[key].dataType, IntegralType)
    ]
    key, template = (
        (integer_keys[0], "~{} = ~{}") if integer_keys else (keys[0], "{} <=> {}")
    )
    predicates[key] = template.format(key, key_aliases[key])
    keys_match = F.expr(" and ".join(predicates.values()))
    condition = keys_match if where is None else keys_match & where
    return df.join(aliased_lookup, condition, how).drop(*key_aliases.values())


def build_key_prefilter(
    target: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps all rows whose key is in ``target``, without shuffling them.

    The filter allows false positives, so apply it before an expensive step whose result is joined
    to ``target`` anyway. For integer keys, a few range predicates are always pushed down to the
    scan for file skipping; IDs are assigned in arrival order, so recent ones are clustered. If the
    key count is small, the keys are also broadcast for an exact semi join. Up to 64 times as many
    are broadcast as an exact bitmap, provided their ranges guarantee that it is small. Sparse
    integers and keys of any other type are broadcast as a size-bounded Bloom filter.
    """
    keys = target.select(key).filter(all_not_null(key))
    if not isinstance(keys.schema[0].dataType, IntegralType):
        return _build_bloom_filter(keys, keys.count())
    # Four buckets per power of two limit the collected result to about 500 rows.
    bucket = floor(4 * log2(F.abs(col(key).cast("double")) + 1)) * signum(key)
    bucket_stats = (
        keys.groupBy(bucket).agg(F.min(key), F.max(key), F.count("*")).collect()
    )
    spans = sorted(row[1:] for row in bucket_stats)
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: _MAX_PUSHDOWN_RANGES - 1], len(spans)})
    ranges = (
        col(key).between(spans[a][0], spans[b - 1][1])
        for a, b in pairwise(split_points)
    )
    in_range = reduce(or_, ranges, lit(False))
    n_keys = sum(count for *_, count in spans)
    if n_keys <= _BROADCAST_KEYS:
        return lambda df: df.filter(in_range).join(broadcast(keys), key, "left_semi")
    max_bitmap_words = sum(
        min(count, high // 64 - low // 64 + 1) for low, high, count in spans
    )
    if max_bitmap_words <= _BROADCAST_KEYS:
        return lambda df: _filter_by_bitmap(df.filter(in_range), keys, key)
    apply_bloom_filter = _build_bloom_filter(keys, n_keys)
    return lambda df: apply_bloom_filter(df.filter(in_range))


def _build_bloom_filter(
    keys: DataFrame, count: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom prefilter within the broadcast size limit. With too many keys, all rows pass."""
    if bloom_filter := BloomFilter.of(keys, count, _BROADCAST_KEYS * _BYTES_PER_KEY):
        return bloom_filter.admitted
    return lambda df: df if count else df.limit(0)


def _filter_by_bitmap(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in ``keys``, using a broadcast bitmap of 64-bit words."""
    word = shiftright(key, 6)
    bit = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = keys.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    is_set = (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row. A window would put each entire group in one task."""
    totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_lookup(df, totals, keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a groupBy can replace a chain of outer joins with a single shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

"""Row numbers and running aggregates over groups too large for one task.

A window sorts each group in a single task. These operators split the sort order into consecutive
blocks, process the blocks in parallel, and carry forward only one subtotal per block.

The caller may supply ``block``: an expression that is non-decreasing in the sort order and has few
rows per value, such as ``id_block`` of a unique id. Otherwise, the rows are range partitioned and
materialized once, which balances any order and keeps the sampled boundaries stable on task retries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from hourbook.functions.columns import ColumnLike, as_column, clamp_upper
from hourbook.functions.dates import integer_sequence
from hourbook.sources.storage import materialize

Aggregate = Callable[[ColumnLike], Column]

_ROWS_PER_CHUNK = 10_000


def id_block(unique_id: ColumnLike) -> Column:
    """Return a block id for ordering by a unique integer, with at most 16,384 rows per block.

    Results are correct for any ids, but only sequentially assigned ids share blocks.
    """
    return shiftright(unique_id, 14)


def hash_block(ticket: ColumnLike, bits: int = 12) -> Column:
    """Map a 64-bit hash to one of ``2 ** bits`` ordered, equal-width blocks (4,096 by default)."""
    return shiftright(ticket, 64 - bits)


def number_rows(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, without gaps. The order must have no ties."""
    if block is not None:
        counted = with_prefix_sum(rows, name, lit(1), order, by, block)
        return counted.withColumn(name, col(name) + 1)
    # The sorted partitions already include each row's position, which avoids a second shuffle.
    sorted_df = sorted_slices(rows, order, by)
    running_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        sorted_df.groupBy(*by, "_block")
        .agg(F.count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(
            *by,
            "_block",
            (F.sum("_rows").over(running_window) - col("_last")).alias("_carried"),
        )
    )
    # Without groups there is only one offset per shuffle partition, so it is safe to broadcast.
    with_offsets = _join_blocks(sorted_df, offsets if by else broadcast(offsets), by)
    return with_offsets.select(*rows.columns, expr("_position + _carried").alias(name))


def with_prefix_sum(
    rows: DataFrame,
    name: str,
    value: ColumnLike,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of the group (0 for the first row)."""
    return with_prefix_sums(rows, {name: value}, order, by, block)


def with_prefix_sums(
    rows: DataFrame,
    values: Mapping[str, ColumnLike],
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add one prefix sum column per entry in ``values``. See ``with_prefix_sum``."""
    return with_prefix_aggregates(rows, values, {}, order, by, block)


def with_prefix_max(
    rows: DataFrame,
    name: str,
    value: ColumnLike,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of the group (null for the first row)."""
    return with_prefix_aggregates(rows, {}, {name: value}, order, by, block)


def with_prefix_aggregates(
    rows: DataFrame,
    sums: Mapping[str, ColumnLike],
    maxima: Mapping[str, ColumnLike],
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add any number of ``with_prefix_sum`` and ``with_prefix_max`` columns in a single scan."""
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}
    exprs = [
        f"coalesce(_carried.{n}, 0) + coalesce(_within.{n}, 0) as {n}" for n in sums
    ]
    exprs += [f"greatest(_carried.{n}, _within.{n}) as {n}" for n in maxima]
    return _prefix_scan(rows, measures, order, by, block).select(
        *rows.columns, *map(expr, exprs)
    )


def number_rows_by_hash(
    rows: DataFrame, name: str, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Number the rows from 1, ordered by a hash of ``keys`` to balance blocks without sampling.

    Rows with equal keys get consecutive numbers, ordered by the ``within`` columns.
    """
    key_hash = xxhash64(*keys)
    return number_rows(
        rows, name, [key_hash, *keys, *within], block=hash_block(key_hash)
    )


def with_new_ids(
    rows: DataFrame,
    name: str,
    existing: DataFrame,
    keys: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign deterministic ids, starting after the maximum ``name`` in ``existing``."""
    max_id = existing.agg(zeroifnull(F.max(name))).scalar()
    return number_rows_by_hash(rows, name, keys, within).withColumn(
        name, col(name) + max_id
    )


def repeat_rows(rows: DataFrame, name: str, count: ColumnLike) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 1.

    Rows are split into chunks and repartitioned before the final explode, so a single row can
    expand to billions without one task or array holding them all.
    """
    chunks = rows.withColumn("_count", as_column(count).cast("bigint")).withColumn(
        "_chunk", explode(integer_sequence(1, ceil(col("_count") / _ROWS_PER_CHUNK)))
    )
    chunk_end = col("_chunk") * _ROWS_PER_CHUNK
    numbers = sequence(
        chunk_end - (_ROWS_PER_CHUNK - 1), clamp_upper(chunk_end, "_count")
    )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(num_partitions).select(
        *rows.columns, explode(numbers).alias(name)
    )


def sorted_slices(
    rows: DataFrame, order: Sequence[ColumnLike], by: Sequence[str] = ()
) -> DataFrame:
    """Range partition, sort and materialize the rows, adding ``_block`` and ``_position``."""
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return materialize(
        sorted_df.withColumns(
            {"_block": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )


def _prefix_scan(
    rows: DataFrame,
    measures: Mapping[str, tuple[Aggregate, ColumnLike]],
    order: Sequence[ColumnLike],
    by: Sequence[str],
    block: Column | None,
) -> DataFrame:
    """Add aggregates over prior blocks (``_carried``) and prior rows in the block (``_within``)."""
    with_blocks = (
        sorted_slices(rows, order, by)
        if block is None
        else rows.withColumn("_block", block)
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_blocks = preceding.partitionBy(*by).orderBy("_block")
    preceding_rows = preceding.partitionBy("_cell").orderBy(*order)
    row_aggs = {name: aggregate(value) for name, (aggregate, value) in measures.items()}
    block_aggs = {name: aggregate(name) for name, (aggregate, _) in measures.items()}
    carry = struct(
        *(block_aggs[name].over(preceding_blocks).alias(name) for name in measures)
    )
    within_block = struct(
        *(row_aggs[name].over(preceding_rows).alias(name) for name in measures)
    )
    # Most groups fit in a single block and need no carry row.
    carries = (
        with_blocks.groupBy(*by, "_block")
        .agg(*(row_aggs[name].alias(name) for name in measures))
        .withColumns(
            {"_carried": carry, "_earlier": F.count("*").over(preceding_blocks)}
        )
        .filter("_earlier > 0")
    )
    return _join_blocks(with_blocks, carries, by).withColumn("_within", within_block)


def _join_blocks(rows: DataFrame, carries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each block's carry to its rows, using a struct key to make the join null-safe."""
    join_key = struct(*by, "_block").alias("_cell")
    return rows.select("*", join_key).join(
        carries.select(join_key, "_carried"), "_cell", "left"
    )

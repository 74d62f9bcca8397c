"""Linear recurrences over series of any length, with long series split across tasks.

A step ``y -> factor * y + value`` is an affine map, and composing such maps is associative. The
rows are range partitioned, each task composes the maps from the start of its block, and one value
per block is then carried across the blocks. This takes one shuffle and never truncates a series.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, max_by, min_by, struct, zeroifnull
from pyspark.sql.types import IntegralType, StructType

from hourbook.functions.columns import ColumnLike, as_column
from hourbook.operators.frames import create_literal_df
from hourbook.sources.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Recurrence(NamedTuple):
    """The recurrence ``result = value + previous_result * factor ** (elapsed / period)``.

    The factor may be a number or a column. With integer values and a factor of 1, the results are
    exact integers; otherwise they are doubles.
    """

    value: ColumnLike
    factor: object = 1
    period: float = 1


def solve_linear_recurrences(
    df: DataFrame,
    recurrences: Mapping[str, Recurrence],
    order: Sequence[str],
    by: Sequence[str] = (),
    clock: ColumnLike | None = None,
) -> DataFrame:
    """Add one result column per named recurrence. The order must have no ties.

    Elapsed time between two rows is the difference in their integer ``clock``, or 1 if no clock is
    given. The first result in a group is the row's own value. Null values count as 0, and null keys
    form their own group. Factors and clocks must not be null. An overflow or NaN propagates only
    within its group, and only up to the next factor of 0.
    """
    step_columns, dtypes = {}, {}
    for name, (value, factor, _) in recurrences.items():
        is_integral = isinstance(df.select(value).schema[0].dataType, IntegralType)
        dtypes[name] = (
            "bigint"
            if is_integral and isinstance(factor, int) and factor == 1
            else "double"
        )
        step_columns[name] = zeroifnull(value).cast(dtypes[name])
        step_columns[f"_scale_{name}"] = as_column(factor).cast(dtypes[name])
    periods = {name: recurrence.period for name, recurrence in recurrences.items()}
    if clock is not None:
        step_columns["_clock"] = as_column(clock).cast("bigint")
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    prepared = sorted_df.withColumns(step_columns)
    schema = (
        StructType(list(prepared.schema))
        .add("_block", "integer")
        .add("_edge", "integer")
    )
    scanned = materialize(
        prepared.mapInArrow(partial(_scan_block, by=by, periods=periods), schema)
    )

    # The broadcast has only one row per shuffle partition.
    with_carries = scanned.join(
        broadcast(_compute_block_carries(scanned, by, periods, dtypes)), "_block"
    )
    result_sql = "{0} + if(_scale_{0} = 0 or _carried_{0} = 0, 0, _scale_{0} * _carried_{0}) as {0}"
    return with_carries.select(
        *df.columns, *(expr(result_sql.format(name)) for name in periods)
    )


def _scan_block(
    batches: Iterable[pa.RecordBatch], by: Sequence[str], periods: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's step with the composition of all steps since the block's first row.

    The step into the first row depends on the previous block, so ``_compute_block_carries`` handles
    it using an extra copy of that row, emitted with ``_edge`` 0. The last row of each batch has the
    batch number as its ``_edge``.
    """
    block_id = TaskContext.get().partitionId()
    last_row = None
    for batch_no, batch in enumerate(filter(len, batches), start=1):
        if last_row is None:
            yield _append_block_columns(batch[:1], ~block_id, 0)
        rows = batch if last_row is None else pa.concat_batches([last_row, batch])
        same_group = reduce(
            np.logical_and, (_equals_previous(rows[key]) for key in by), True
        )
        has_clock = "_clock" in rows.column_names
        elapsed = np.diff(rows["_clock"].to_numpy()) * same_group if has_clock else 1
        columns = dict(zip(rows.column_names, rows.columns))
        for name, period in periods.items():
            scales = rows[f"_scale_{name}"].to_numpy().copy()
            scales[1:] = scales[1:] ** (elapsed / period) * same_group
            if last_row is None:
                scales[0] = 1
            offsets = rows[name].to_numpy().copy()
            columns[f"_scale_{name}"], columns[name] = _compose_affine_prefixes(
                scales, offsets
            )
        scanned = pa.record_batch(columns, schema=batch.schema)[-len(batch) :]
        last_row = scanned[-1:]
        yield _append_block_columns(scanned, block_id, batch_no)


def _compose_affine_prefixes(
    scales: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose every prefix of a sequence of affine maps in place, using recursive doubling."""
    stride = 1
    while stride < len(scales):
        offsets[stride:] += _multiply_zero_safe(scales[stride:], offsets[:-stride])
        scales[stride:] = _multiply_zero_safe(scales[stride:], scales[:-stride])
        stride *= 2
    return scales, offsets


def _multiply_zero_safe(
    left: np.ndarray | float, right: np.ndarray | float
) -> np.ndarray:
    """Multiply, returning 0 where either operand is 0, even if the other is infinite or NaN."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.where((left == 0) | (right == 0), 0, left * right)


def _equals_previous(keys: pa.Array) -> np.ndarray:
    both_null = pc.and_(keys[1:].is_null(), keys[:-1].is_null())
    return pc.coalesce(pc.equal(keys[1:], keys[:-1]), both_null).to_numpy(
        zero_copy_only=False
    )


def _append_block_columns(
    batch: pa.RecordBatch, block_id: int, edge: int
) -> pa.RecordBatch:
    edges = pa.array(
        np.full(len(batch), edge, np.int32), mask=np.arange(len(batch)) < len(batch) - 1
    )
    block_ids = pa.array(np.full(len(batch), block_id, np.int32))
    return batch.append_column("_block", block_ids).append_column("_edge", edges)


def _compute_block_carries(
    scanned: DataFrame,
    by: Sequence[str],
    periods: Mapping[str, float],
    dtypes: Mapping[str, str],
) -> DataFrame:
    """Compute the carry into each block's first row. Collects two rows per block to the driver."""
    has_clock = "_clock" in scanned.columns
    state = struct(
        *by, *periods, *(name for name in scanned.columns if name.startswith("_"))
    )
    boundaries = (
        scanned.filter("_edge is not null")
        .groupBy(expr("if(_edge = 0, ~_block, _block)"))
        .agg(min_by(state, "_edge"), max_by(state, "_edge"))
    )
    carries, previous, results = [], None, {}
    for block_id, first, last in sorted(boundaries.collect(), key=lambda row: row[0]):
        carry = dict.fromkeys(periods, 0)
        if previous and all(previous[key] == first[key] for key in by):
            elapsed = first["_clock"] - previous["_clock"] if has_clock else 1
            for name, period in periods.items():
                factor = first[f"_scale_{name}"]
                scale = 1 if factor == 1 else factor ** (elapsed / period)
                carry[name] = _multiply_zero_safe(scale, results[name]).item()
        results = {
            n: last[n] + _multiply_zero_safe(last[f"_scale_{n}"], carry[n]).item()
            for n in periods
        }
        carries.append((block_id, *carry.values()))
        previous = last
    fields = [
        "_block int",
        *(f"_carried_{name} {dtype}" for name, dtype in dtypes.items()),
    ]
    return create_literal_df(scanned.sparkSession, carries, ", ".join(fields))

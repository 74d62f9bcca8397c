"""Deterministic weighted sampling from a table of choices of any size."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.columns import ColumnLike, as_column
from hourbook.functions.draws import Draws
from hourbook.operators.ordered import with_prefix_sum
from hourbook.operators.temporal import as_of_scan
from hourbook.sources.storage import materialize_with_metrics


def sample_by_weight(
    df: DataFrame,
    draws: Draws,
    choices: DataFrame,
    weight: ColumnLike,
    order: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add to each row the columns of one of the ``choices``, sampled by weight with replacement.

    Weights are integers. Only choices with a positive weight are sampled; if there are none, the
    columns are null. ``order`` uniquely identifies a choice. See ``with_prefix_sum`` for ``block``.

    Cumulative weights in that order give each choice an interval, and each row gets the choice
    whose interval contains its random point. The lookup is one range-partitioned scan, so a heavily
    weighted choice is neither replicated nor a hot key. Results depend only on the contents of the
    tables, not on their physical layout.
    """
    weighted = choices.withColumn("_weight", as_column(weight).cast("decimal(20,0)"))
    intervals, (total_weight,) = materialize_with_metrics(
        with_prefix_sum(
            weighted.filter("_weight > 0"), "_from", "_weight", order, block=block
        ),
        F.sum("_weight"),
    )
    dtype = intervals.schema["_from"].dataType
    points = df.withColumn(
        "_point", draws.below("choice", total_weight or Decimal(1)).cast(dtype)
    )
    return as_of_scan(points, intervals, [], "_point", ["_from"], choices.columns).drop(
        "_point"
    )

"""Build training batches using length buckets that minimize padding."""

from collections import deque
from collections.abc import Mapping
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, xxhash64

from hourbook.operators.ordered import number_rows, repeat_rows, hash_block
from hourbook.sources.storage import materialize


def pack_batches(
    lengths: DataFrame,
    *,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens to padded batches, given rows of ``doc_id`` and ``n_tokens``.

    Documents are split into sequences of at most ``max_length`` tokens. Up to ``buckets`` optimal
    padded lengths are derived from the sequence length histogram. Each bucket is then shuffled by
    hash and split into batches of at most ``token_budget`` tokens, including padding; only its last
    batch may be partial. Sequences are numbered in hash blocks, so a bucket never has to fit into
    one task, and only the histogram (at most ``max_length`` rows) is collected to the driver.

    Returns one row per sequence: ``doc_id``, ``copy``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``; the last two are zero-based and contiguous.

    A null, zero or negative length produces one zero-token row with no bucket or batch. Duplicate
    rows are all packed, as ``copy`` 1, 2, ..., and are shuffled independently. A null id is treated
    like any other id. Equal lengths always share a bucket.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "There must be a bucket, and max_length must be from 1 to token_budget."
        )
    sequences = materialize(_split_into_sequences(lengths, max_length))
    non_empty = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    layout = _bucket_layout(
        histogram, find_optimal_boundaries(histogram, buckets) or [1], token_budget
    )

    shuffle_key = xxhash64(lit(seed), "doc_id", "copy", "token_start")
    ranked = number_rows(
        non_empty.withColumn("bucket", layout["bucket"]),
        "rank",
        [shuffle_key, *sequences.columns],
        by=["bucket"],
        block=hash_block(shuffle_key),
    )
    batched = ranked.withColumn("layout", layout).selectExpr(
        *sequences.columns,
        "bucket",
        "layout.padded_length",
        "layout.first_batch + (rank - 1) div layout.batch_rows as batch_id",
        "int((rank - 1) % layout.batch_rows) as slot",
    )
    return batched.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def summarize_batches(sequences: DataFrame) -> DataFrame:
    """Count the sequences, real tokens and padding tokens in each batch from ``pack_batches``."""
    return (
        sequences.filter("batch_id is not null")
        .groupBy("batch_id", "bucket", "padded_length")
        .agg(
            F.count("*").alias("n_sequences"),
            F.sum("n_tokens").alias("real_tokens"),
            F.sum(col("padded_length") - col("n_tokens")).alias("padding"),
        )
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths, in ascending order, that minimize total padding.

    Uses dynamic programming. With ``cum_counts[j]`` sequences among the ``j`` shortest lengths,
    their minimum padded size in ``k`` buckets is
    ``cost[k][j] = min(cost[k-1][i] + (cum_counts[j] - cum_counts[i]) * length[j] for i < j)``.
    Ties are broken in favour of the widest last bucket.
    """
    lengths = [0, *sorted(histogram)]
    cum_counts = [0, *accumulate(histogram[length] for length in lengths[1:])]
    costs = [count * length for count, length in zip(cum_counts, lengths)]
    splits = [[0] * len(lengths)]
    for _ in range(min(buckets, len(histogram)) - 1):
        costs, best_splits = _compute_next_bucket_costs(costs, cum_counts, lengths)
        splits.append(best_splits)

    boundaries, end = [], len(histogram)
    while end:
        boundaries.append(lengths[end])
        end = splits.pop()[end]
    return boundaries[::-1]


def _compute_next_bucket_costs(
    costs: list[int], cum_counts: list[int], lengths: list[int]
) -> tuple[list[int], list[int]]:
    """Compute one step of the recurrence in linear time using the convex hull trick.

    The optimal split lies on the lower convex hull of the points ``(cum_counts[i], costs[i])``, and
    its index never decreases as the length grows.
    """

    def compute_cost(split: int, end: int) -> int:
        return costs[split] + (cum_counts[end] - cum_counts[split]) * lengths[end]

    def is_convex(left: int, middle: int, right: int) -> bool:
        scaled_left_slope = (costs[middle] - costs[left]) * (
            cum_counts[right] - cum_counts[middle]
        )
        return scaled_left_slope < (costs[right] - costs[middle]) * (
            cum_counts[middle] - cum_counts[left]
        )

    hull, best_splits = deque(), [0]
    for end in range(1, len(lengths)):
        while len(hull) > 1 and not is_convex(hull[-2], hull[-1], end - 1):
            hull.pop()
        hull.append(end - 1)
        while len(hull) > 1 and compute_cost(hull[1], end) < compute_cost(hull[0], end):
            hull.popleft()
        best_splits.append(hull[0])
    return [
        compute_cost(split, end) for end, split in enumerate(best_splits)
    ], best_splits


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    total_tokens = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("total")
    copies = repeat_rows(
        lengths.groupBy("doc_id", total_tokens).count(), "copy", "count"
    )
    start_offsets = expr(f"sequence(0L, greatest(total - 1, 0), {max_length}L)")
    return copies.withColumn("token_start", explode(start_offsets)).selectExpr(
        "doc_id",
        "copy",
        "token_start",
        f"least(total - token_start, {max_length}) as n_tokens",
    )


def _bucket_layout(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> Column:
    """Build an expression mapping ``n_tokens`` to its bucket, batch shape and first batch id."""
    when_clauses, first_batch = [], 0
    for bucket, (lower_bound, padded_length) in enumerate(pairwise([0, *boundaries])):
        batch_size = token_budget // padded_length
        when_clauses.append(
            f"when n_tokens <= {padded_length} then struct({bucket} as bucket, {padded_length}L as padded_length,"
            f" {batch_size}L as batch_rows, {first_batch}L as first_batch)"
        )
        n_sequences = sum(
            count
            for length, count in histogram.items()
            if lower_bound < length <= padded_length
        )
        first_batch += -(-n_sequences // batch_size)
    return expr(f"case {' '.join(when_clauses)} end")

"""Tests for length bucketing and token-budget batching."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.packing import (
    summarize_batches,
    find_optimal_boundaries,
    pack_batches,
)
from tests.llm.corpus import with_colliding_columns
from tests.support import make_df, collect_sorted

SETTINGS = {"max_length": 50, "buckets": 3, "token_budget": 120}
HISTOGRAMS = st.dictionaries(
    st.integers(1, 30), st.integers(1, 9), min_size=1, max_size=9
)
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, 0),
    (-3, -7),
    (-4, 1234),
    (-5, 50),
    (None, 9),
    (None, 9),
    (7, 20),
    (7, 20),
]


def make_lengths_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "doc_id bigint, n_tokens bigint", rows)
    )


def padding(histogram, boundaries):
    return sum(
        count
        * (min(boundary for boundary in boundaries if boundary >= length) - length)
        for length, count in histogram.items()
    )


@settings(max_examples=300)
@given(HISTOGRAMS, st.integers(1, 5))
def test_boundaries_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(n_buckets, len(histogram)) - 1)
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padding(histogram, boundaries) == min(
        padding(histogram, [*c, longest]) for c in candidates
    )


def test_each_token_is_batched_once_and_only_last_batch_per_bucket_is_partial(
    spark, many_tasks
):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (100 + n, 11 if n % 3 == 0 else rng.randint(1, 70)) for n in range(400)
    ]
    packed = pack_batches(make_lengths_df(spark, rows), **SETTINGS)
    sequences = packed.collect()
    non_empty = [row for row in sequences if row.n_tokens]

    assert Counter(
        (row.doc_id, row.token_start, row.n_tokens) for row in non_empty
    ) == Counter(
        (doc_id, start, min(50, total - start))
        for doc_id, total in rows
        for start in range(0, total or 0, 50)
    )
    empty = {
        (row.doc_id, row.bucket, row.batch_id) for row in sequences if not row.n_tokens
    }
    assert empty == {(-1, None, None), (-2, None, None), (-3, None, None)}
    assert sorted(row.copy for row in non_empty if row.doc_id == 7) == [1, 2]

    boundaries = find_optimal_boundaries(Counter(row.n_tokens for row in non_empty), 3)
    batches = defaultdict(list)
    for row in non_empty:
        assert row.padded_length == min(
            boundary for boundary in boundaries if boundary >= row.n_tokens
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 120
        )
        assert (
            len(slots) == 120 // padded_length
            or (batch_id + 1, padded_length) not in batches
        )

    total_padding = sum(row.padded_length - row.n_tokens for row in non_empty)
    assert (
        sum(batch.padding for batch in summarize_batches(packed).collect())
        == total_padding
    )
    repacked = pack_batches(
        make_lengths_df(spark, rows[::-1]).repartition(3), **SETTINGS
    )
    assert Counter(repacked.collect()) == Counter(sequences)


def test_empty_input_returns_no_batches_and_max_length_over_budget_raises(spark):
    assert collect_sorted(pack_batches(make_lengths_df(spark, []))) == []
    with pytest.raises(ValueError, match="max_length"):
        pack_batches(make_lengths_df(spark, []), max_length=10, token_budget=9)

"""Tests for exact top-k search by inner product."""

import math
import random
import re

import pytest

from hourbook.llm.search import to_sparse_rows, top_k
from tests.llm.corpus import with_colliding_columns
from tests.support import make_df, get_physical_plan, collect_sorted


def make_sparse_vectors_df(spark, rows, weight_type="bigint"):
    schema = f"id bigint, terms array<bigint>, weights array<{weight_type}>"
    return with_colliding_columns(make_df(spark, schema, rows))


def brute_force_top_k(queries, corpus, k, skip_own_id):
    def inner_product(left, right):
        return sum(x * y for s, x in zip(*left) for t, y in zip(*right) if s == t)

    for query_id, *query in sorted(queries):
        candidates = [row for row in corpus if not (skip_own_id and row[0] == query_id)]
        ranked = sorted(
            (-inner_product(query, vector), row_id) for row_id, *vector in candidates
        )
        for rank, (negated_score, row_id) in enumerate(ranked[:k], start=1):
            yield query_id, rank, row_id, -negated_score


@pytest.mark.parametrize(
    ("number", "unit", "k", "block_postings", "skip_own_id"),
    [("bigint", 1, 5, 150, True), ("double", 0.25, 400, 10**6, False)],
)
def test_top_k_matches_brute_force(spark, number, unit, k, block_postings, skip_own_id):
    rng = random.Random(6)

    def generate_vector(row_id):
        terms = [
            rng.choice([0, rng.randint(-40, 40) << 40])
            for _ in range(rng.randint(0, 6))
        ]
        return row_id, terms, [rng.randint(-3, 3) * unit for _ in terms]

    corpus = [
        generate_vector(n) if n % 3 else (n, [0], [unit]) for n in range(-20, 280)
    ]
    queries = corpus[::5] + [(999, [12345], [unit])]
    result = top_k(
        make_sparse_vectors_df(spark, queries, number),
        make_sparse_vectors_df(spark, corpus, number),
        k,
        skip_own_id=skip_own_id,
        block_postings=block_postings,
    )
    assert collect_sorted(result) == list(
        brute_force_top_k(queries, corpus, k, skip_own_id)
    )
    assert not re.search(
        r"Broadcast|Cartesian|hashpartitioning\(task", get_physical_plan(result)
    )


def test_ignores_invalid_rows_and_removes_duplicates(spark):
    rows = [
        (1, [1], [2]),
        (1, [1], [2]),
        (2, [], []),
        (None, [1], [9]),
        (3, None, None),
    ]
    rows = make_sparse_vectors_df(
        spark, [*rows, (4, [1, None], [9, 9]), (5, [1], [None]), (6, [1, 2], [9])]
    )
    assert collect_sorted(top_k(rows, rows, 9)) == [
        (1, 1, 1, 4),
        (1, 2, 2, 0),
        (2, 1, 1, 0),
        (2, 2, 2, 0),
    ]
    assert top_k(rows, make_sparse_vectors_df(spark, []), 1).isEmpty()
    assert top_k(make_sparse_vectors_df(spark, []), rows, 1).isEmpty()


def test_dense_vectors_are_rounded_down_and_must_be_finite(spark):
    vectors = [[0.5, 0.001, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    dense_df = with_colliding_columns(
        make_df(spark, "n bigint, v array<float>", list(enumerate(vectors)))
    )
    assert collect_sorted(to_sparse_rows(dense_df, "n", "v", scale=256)) == [
        (0, (0, 2), (128, -1)),
        (1, (), ()),
    ]


def test_large_scores_are_exact_or_raise_on_overflow(spark):
    large_df = make_sparse_vectors_df(spark, [(1, [0], [3_000_000_001])])
    assert top_k(large_df, large_df, 1).first().score == 3_000_000_001**2
    overflow_df = make_sparse_vectors_df(spark, [(1, [0], [2**32])])
    with pytest.raises(Exception, match="too large for 64-bit"):
        top_k(overflow_df, overflow_df, 1).collect()


def test_large_magnitude_query_succeeds_when_scores_fit_int64(spark):
    vectors = [(0, [2e7, 0.0]), (1, [0.5, 0.5]), (2, [0.25, 1.0])]
    sparse_df = to_sparse_rows(
        make_df(spark, "n bigint, v array<float>", vectors), "n", "v", scale=256
    )
    result = top_k(sparse_df.filter("id = 0"), sparse_df, 5, skip_own_id=True)
    assert collect_sorted(result) == [
        (0, 1, 1, 5_120_000_000 * 128),
        (0, 2, 2, 5_120_000_000 * 64),
    ]


def test_overflow_raises_only_for_returned_scores(spark):
    large_weight = 2**62
    queries = [
        (0, [1, 2, 3], [large_weight, large_weight, 1]),
        (1, [1, 1, 1, 2, 2, 2], [large_weight] * 6),
    ]
    corpus = [(n, [1, 2, 3], [large_weight, -large_weight, n]) for n in range(20, 40)]
    corpus += [(n, [1], [-large_weight + n]) for n in range(20)]
    input_dfs = make_sparse_vectors_df(spark, queries), make_sparse_vectors_df(
        spark, corpus
    )
    assert collect_sorted(top_k(*input_dfs, 20)) == list(
        brute_force_top_k(queries, corpus, 20, False)
    )
    with pytest.raises(Exception, match="too large for 64-bit"):
        top_k(*input_dfs, 21).collect()

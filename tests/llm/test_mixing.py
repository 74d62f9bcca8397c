"""Tests for mixing sources according to their target weights."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from hourbook.llm.mixing import (
    apply_mix,
    assign_weights_round_robin,
    compute_mix_decisions,
    plan_mix,
)
from tests.llm.corpus import assert_extra_columns_preserved, with_colliding_columns
from tests.support import make_df, get_physical_plan, collect_sorted


def make_sizes_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "doc_id bigint, source string, size bigint", rows)
    )


def test_thresholds_match_hash_order_cutoffs_and_mixes_are_nested(spark, many_tasks):
    rng = random.Random(2)
    sources = ["hot"] * 8 + ["b", None]
    sizes = make_sizes_df(
        spark, [(n, rng.choice(sources), rng.randint(0, 90)) for n in range(30_000)]
    )
    budgets = [40_000, 500_000, 2_000_000]
    plan = plan_mix(sizes, {"hot": 6, "b": 1, None: 3}, budgets, max_epochs=2)
    sampling_hash = shiftrightunsigned(xxhash64(lit(0).cast("bigint"), "doc_id"), 4)
    mixes = defaultdict(list)
    copies = defaultdict(list)
    for row in (
        compute_mix_decisions(sizes, plan).orderBy("budget", sampling_hash).collect()
    ):
        mixes[row.budget, row.source].append(row)
        copies[row.doc_id].append(row.copies)

    assert all(
        len(counts) == 3 and counts == sorted(counts) for counts in copies.values()
    )
    for rows in mixes.values():
        target, total = rows[0].target, sum(row.size for row in rows)
        assert rows[0].source_size == total and target <= 2 * total
        cumulative_sizes = [target // total * total]
        for row in rows:
            cumulative_sizes.append(cumulative_sizes[-1] + row.size)
        abs_error = abs(sum(row.taken for row in rows) - target)
        assert abs_error == min(abs(size - target) for size in cumulative_sizes)
        counts = [row.copies for row in rows]
        assert counts == sorted(counts, reverse=True) and counts[0] <= 2

    targets = {key: rows[0].target for key, rows in mixes.items()}
    assert [targets[40_000, source] for source in ("hot", "b", None)] == [
        24_000,
        4000,
        12_000,
    ]
    assert targets[2_000_000, None] == 2 * mixes[2_000_000, None][0].source_size
    assert targets[2_000_000, "hot"] == pytest.approx(6 * targets[2_000_000, "b"])
    assert sum(targets.values()) == pytest.approx(sum(budgets))


def test_handles_edge_case_rows_and_redistributes_excess_budget_twice(spark):
    rows = [(1, "a", 10), (2, "b", 15), (2, "b", 15), (None, "c", 500), (3, "c", None)]
    rows += [(4, "c", -5), (5, "empty", 0), (6, "unweighted", 70)]
    docs = make_sizes_df(spark, rows)
    weights = {"a": 80, "b": 5, "c": 15, "empty": 9, "absent": 1}
    plan = plan_mix(docs, weights, [580], max_epochs=2)
    assert dict(collect_sorted(plan, "source", "target")) == pytest.approx(
        {"a": 20, "b": 60, "c": 500, "empty": 0, "unweighted": 0}
    )
    mixed = apply_mix(docs, plan, 580)
    sampled_rows = mixed.collect()
    assert Counter(row.doc_id for row in sampled_rows) == {
        1: 2,
        2: 4,
        None: 1,
        3: 1,
        4: 1,
    }
    assert_extra_columns_preserved(mixed, docs, sampled_rows)
    assert "Sort" not in get_physical_plan(
        mixed
    ) and "hashpartitioning" not in get_physical_plan(mixed)


def test_weights_are_assigned_in_code_point_order_with_null_last(spark):
    sources = [None, "😀", "￿", "a", "Z", "a", "src10", "src2"]
    weights = assign_weights_round_robin(
        make_sizes_df(spark, list(enumerate(sources))), [5, 2, 1]
    )
    sorted_sources = ["Z", "a", "src10", "src2", "￿", "😀", None]
    assert dict(collect_sorted(weights)) == dict(zip(sorted_sources, [5, 2, 1] * 3))


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_sizes_df(spark, [])
    assert compute_mix_decisions(
        empty_df, plan_mix(empty_df, assign_weights_round_robin(empty_df, [1]), [9])
    ).isEmpty()

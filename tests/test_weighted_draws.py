"""Weighted sampling must be proportional to the weights and independent of data layout."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from hourbook import jobs
from hourbook.functions.draws import Draws
from hourbook.operators.sampling import sample_by_weight
from tests.support import make_df, read_records, collect_sorted, stored, tables

pytestmark = pytest.mark.usefixtures("many_tasks")


def assert_proportional_to_weights(sample_counts: Counter, weights: Counter) -> None:
    assert set(sample_counts) <= set(+weights)
    for choice, weight in (+weights).items():
        probability = float(weight / (+weights).total())
        mean = sample_counts.total() * probability
        assert abs(sample_counts[choice] - mean) <= 2 + 4 * math.sqrt(
            mean * (1 - probability)
        )


@pytest.mark.parametrize("unit", [1, 10**18])
def test_sample_frequencies_are_proportional_to_weights(spark, unit):
    weights = {"a": unit, "b": 0, "c": 9 * unit, "d": -unit, "e": 7 * unit, "f": unit}
    choices_df = make_df(
        spark, "choice string, weight bigint", [*weights.items(), ("g", None)]
    )
    sample_df = sample_by_weight(
        spark.range(40_000), Draws(1, "id"), choices_df, "weight", ["choice"]
    )
    sample_counts = Counter(dict(sample_df.groupBy("choice").count().collect()))
    assert sample_counts.total() == 40_000
    assert_proportional_to_weights(sample_counts, Counter(weights))


def test_audit_sample_is_proportional_to_amount_across_strata(spark, large):
    expenses = {
        e.expense_id: e
        for e in read_records(large, "project_expense")
        if (e.amount or 0) > 0
    }
    sample = collect_sorted(jobs.expense_audit_sample(spark, large))
    total_amount = sum(expense.amount for expense in expenses.values())
    assert [row[:2] for row in sample] == [
        (n + 1, total_amount) for n in range(-(-len(expenses) // 10))
    ]
    assert all(expenses[key].amount == amount for *_, key, amount in sample)

    ids_by_amount = sorted(expenses, key=lambda key: expenses[key].amount)
    for stratum_by_id in (
        {key: expense.category for key, expense in expenses.items()},
        {key: str(expense.expense_date)[:7] for key, expense in expenses.items()},
        {key: 10 * rank // len(expenses) for rank, key in enumerate(sorted(expenses))},
        {key: 10 * rank // len(expenses) for rank, key in enumerate(ids_by_amount)},
    ):
        stratum_totals = Counter()
        for key, expense in expenses.items():
            stratum_totals[stratum_by_id[key]] += expense.amount
        assert_proportional_to_weights(
            Counter(stratum_by_id[key] for *_, key, _ in sample), stratum_totals
        )


def test_sample_depends_on_seed_but_not_data_layout(spark, medium):
    shuffled_source = {
        "project_expense": stored(spark, medium, "project_expense").orderBy(rand(1))
    }
    sample = collect_sorted(jobs.expense_audit_sample(spark, medium))
    assert collect_sorted(jobs.expense_audit_sample(spark, shuffled_source)) == sample
    assert collect_sorted(jobs.expense_audit_sample(spark, medium, seed=7)) != sample


def test_audit_sample_is_empty_without_positive_amounts(spark):
    source = tables(
        spark, project_expense=[{"expense_id": 1, "amount": -5}, {"expense_id": 2}]
    )
    assert jobs.expense_audit_sample(spark, source).collect() == []

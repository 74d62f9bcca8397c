"""Test the operators against brute-force reference implementations and under data skew."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from hourbook.operators import (
    allocation,
    checks,
    components,
    intervals,
    ordered,
    series,
    temporal,
)
from hourbook.operators.joins import join_lookup, with_group_totals
from tests.support import make_df, get_physical_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("many_tasks")

BASE_DATE = date(2022, 12, 1)


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(3)
    groups = ["hot"] * 10 + [None, *"abcdefgh"]
    ids = rng.sample(range(-200_000, 200_000), 1500)
    return [(rng.choice(groups), n, rng.choice([None, *range(-5, 90)])) for n in ids]


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("has_block", [False, True])
def test_prefix_scans_match_sequential_scan(spark, skewed_rows, by, has_block):
    scan_args = (["id"], by, ordered.id_block("id") if has_block else None)
    df = make_df(spark, "team string, id bigint, value int", skewed_rows)
    row_numbers = dict(
        collect_sorted(ordered.number_rows(df, "x", *scan_args), "id", "x")
    )
    sums = dict(
        collect_sorted(ordered.with_prefix_sum(df, "x", "value", *scan_args), "id", "x")
    )
    maxima = dict(
        collect_sorted(ordered.with_prefix_max(df, "x", "value", *scan_args), "id", "x")
    )

    assert len(row_numbers) == len(sums) == len(maxima) == len(skewed_rows)
    values_by_group = defaultdict(list)
    for team, n, value in sorted(skewed_rows, key=lambda row: row[1]):
        preceding = values_by_group[team if by else None]
        non_null = [v for v in preceding if v is not None]
        assert (row_numbers[n], sums[n], maxima[n]) == (
            len(preceding) + 1,
            sum(non_null),
            max(non_null, default=None),
        )
        preceding.append(value)


def test_number_rows_supports_descending_order(spark):
    numbered_df = ordered.number_rows(spark.range(100), "place", [desc("id")])
    assert collect_sorted(numbered_df) == [(n, 100 - n) for n in range(100)]


def test_new_ids_continue_from_max_id_without_gaps(spark):
    existing_df = make_df(spark, "row_id bigint", [(3,), (41,)])
    numbered_df = ordered.with_new_ids(spark.range(500), "row_id", existing_df, ["id"])
    assert collect_sorted(numbered_df, "row_id") == [(n,) for n in range(42, 542)]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = make_df(
        spark,
        "name string, n int",
        [("big", 95_001), ("none", 0), ("bad", -2), ("x", None)],
    )
    repeated_df = ordered.repeat_rows(df, "copy", "n")
    summary_df = repeated_df.withColumn("task", spark_partition_id()).selectExpr(
        "count(*)",
        "count(distinct copy)",
        "min(copy)",
        "max(copy)",
        "count(distinct task)",
    )
    *stats, num_partitions = summary_df.first()
    assert stats == [95_001, 95_001, 1, 95_001]
    assert num_partitions == min(10, spark.sparkContext.defaultParallelism)


def test_join_lookup_does_not_match_null_keys(spark):
    df = make_df(spark, "k string, n int", [("a", 1), (None, None), ("z", 2)])
    lookup_df = make_df(
        spark, "k string, n int, v int", [("a", 1, 10), (None, None, 20)]
    )
    for join_key, other_col in ("kn", "nk"):
        assert collect_sorted(
            join_lookup(df, lookup_df.drop(other_col), join_key, "left"), "v"
        ) == [
            (None,),
            (None,),
            (10,),
        ]


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, configured, key_type):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        f"cast(if(id % 3 = 0, 0, id) as {key_type}) as k", "xxhash64(id) as v"
    )
    result_df = (
        with_group_totals(df, ["k"], top=F.max("v"))
        .groupBy("k")
        .agg(expr("count_if(v = top) n"))
    )
    assert {row.n for row in result_df.collect()} == {1}
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df)


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("k", col("id") % 2)
    latest_df = temporal.latest_per_key(df, ["k"], ["id"])
    assert collect_sorted(latest_df) == [(98, 0), (99, 1)]
    assert "1, Partial" in get_physical_plan(latest_df)


@pytest.mark.parametrize("busy_years", [(2000, 2030), (2024, 2024), (1990, 1991)])
def test_as_of_join_matches_brute_force_for_any_year_range(spark, busy_years):
    rng = random.Random(5)
    days = [None, *(BASE_DATE + timedelta(31 * n) for n in range(45))]
    keys = ["a", "a", "b", "c", None]
    history = [(n, rng.choice(keys), rng.choice(days)) for n in range(60)]
    probes = [(n, rng.choice([*keys, "z"]), rng.choice(days)) for n in range(300)]
    timeline_df = temporal.build_timeline(
        make_df(spark, "v int, k string, since date", history), "k", "since", "v"
    )
    joined_df = temporal.as_of_join(
        make_df(spark, "n int, k string, d date", probes),
        timeline_df,
        "k",
        "d",
        "since",
        busy_years,
    )

    def get_version(key, as_of):
        key_versions = [
            (since, v) for v, k, since in history if key and since and k == key
        ]
        candidates = [
            (since, v) for since, v in key_versions if as_of and since <= as_of
        ]
        return max(candidates, default=(None, None))[1]

    assert collect_sorted(joined_df, "n", "v") == [
        (n, get_version(key, as_of)) for n, key, as_of in probes
    ]


def test_merge_intervals_returns_maximal_intervals_after_exclusions(spark):
    rng = random.Random(8)

    def generate_intervals(count, max_length):
        starts = [(rng.randrange(6), rng.randrange(120)) for _ in range(count)]
        return [
            (key, start, start + rng.randrange(-2, max_length)) for key, start in starts
        ]

    def to_df(rows):
        date_rows = [
            (key, BASE_DATE + timedelta(a), BASE_DATE + timedelta(b))
            for key, a, b in rows
        ]
        return make_df(spark, "k int, start_date date, end_date date", date_rows)

    def expand_to_days(rows):
        return [(key, n) for key, start, end in rows for n in range(start, end + 1)]

    included = generate_intervals(50, 25)
    excluded = generate_intervals(40, 6)
    merged_df = intervals.merge_intervals(
        to_df(included), ["k"], without=to_df(excluded)
    )
    actual = [
        (key, (a - BASE_DATE).days, (b - BASE_DATE).days)
        for key, a, b in collect_sorted(merged_df)
    ]
    expected = set(expand_to_days(included)) - set(expand_to_days(excluded))
    assert expand_to_days(actual) == sorted(expected)
    assert not any((key, end + 1) in expected for key, _, end in actual)


def test_adjacent_intervals_merge_into_open_ended_interval(spark):
    rows = [
        (1, "2024-01-01", "2024-01-31"),
        (1, "2024-02-01", None),
        (1, None, "2020-01-01"),
    ]
    merged_df = intervals.merge_intervals(
        make_df(spark, "k int, start_date date, end_date date", rows), ["k"]
    )
    assert collect_sorted(merged_df) == [(1, date(2024, 1, 1), None)]


def test_connected_components_handles_long_chains_stars_and_rings(spark):
    nodes = random.Random(2).sample(range(-500, 5000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:699]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result_df = components.connected_components(
        make_df(spark, "a long, b long", edges * 2), "a", "b"
    )
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert collect_sorted(result_df) == sorted(expected)


def test_allocate_fifo_matches_unit_by_unit_allocation(spark):
    rng = random.Random(4)
    supply = [rng.randrange(9) for _ in range(200)]
    demand = [rng.choice([1, 2, 7, 150]) for _ in range(15)]

    def make_ranges_df(sizes, name):
        rows = [
            (1, n, end - size, end)
            for n, (size, end) in enumerate(zip(sizes, accumulate(sizes)))
        ]
        return make_df(
            spark, f"g int, {name} int, {name}_from long, {name}_to long", rows
        )

    def expand_to_units(sizes):
        return [n for n, size in enumerate(sizes) for _ in range(size)]

    allocations_df = allocation.allocate_fifo(
        make_ranges_df(supply, "offer"),
        make_ranges_df(demand, "need"),
        ["g"],
        cell_size=16,
    )
    expected = Counter(zip(expand_to_units(supply), expand_to_units(demand)))
    assert collect_sorted(allocations_df, "offer", "need", "amount") == [
        (*pair, n) for pair, n in expected.items()
    ]


def test_reconciled_shares_sum_exactly_to_total(spark):
    weights_df = make_df(
        spark, "g int, n int, w int", [(1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 4, 0)]
    )
    totals_df = make_df(spark, "g int, pot decimal(18,2)", [(1, "100"), (2, "5")])
    shares_df = allocation.prorate(weights_df, "share", totals_df, "pot", "w", ["g"])
    reconciled_df = allocation.reconcile_shares(
        shares_df, "final", "pot", "share", ["g"], "n"
    )
    third = Decimal("33.33")
    assert collect_sorted(reconciled_df, "n", "final") == [
        (1, third),
        (2, third),
        (3, Decimal("33.34")),
        (4, None),
    ]


@pytest.mark.parametrize("factor", [0.5, 0.999, 1.0])
def test_carryover_matches_recurrence_on_long_series(spark, factor):
    values = [float(n % 17) for n in range(1500)]
    df = make_df(
        spark, "g int, n int, v double", [(1, n, v) for n, v in enumerate(values)]
    )
    result_df = series.apply_carryover(df, ["v"], factor, "g", "n").select("n", "v")
    expected = list(accumulate(values, lambda acc, x: x + factor * acc))
    assert [value for _, value in collect_sorted(result_df)] == pytest.approx(
        expected, rel=1e-14
    )


@pytest.mark.parametrize("changed", [[("x", None)], [(None, "x")] * 2, [("x", "")] * 2])
def test_row_comparison_detects_missing_duplicates_and_null_mismatches(spark, changed):
    df = make_df(spark, "a string, b string", [("x", None)] * 2)
    checks.require_same_rows(df, df.repartition(2), "equal")
    with pytest.raises(checks.IntegrityError):
        checks.require_same_rows(df, make_df(spark, df.schema, changed), "different")

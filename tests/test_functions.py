"""Tests that compare column expressions with plain Python reference results."""

import calendar
import math
import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, lit, transform

from hourbook.functions import columns, dates, exact, nested, text
from hourbook.functions.draws import Draws
from tests.support import day, make_df, collect_sorted

amounts = st.decimals(-(10**9), 10**9, places=3)
divisors = st.decimals(-1000, 1000, places=1)
ROUNDING_TIE_CASES = [
    (Decimal(n) / 1000, Decimal(d))
    for n in range(-75, 76, 5)
    for d in (-2, -1, 0, 1, 3)
]


@given(st.lists(st.tuples(amounts, divisors), min_size=50, max_size=80))
@example(ROUNDING_TIE_CASES)
@example(
    [
        (Decimal("9999999999999999.99"), Decimal(1)),
        (Decimal("25000000.001"), Decimal(10**9)),
    ]
)
def test_division_rounds_the_exact_quotient_once(spark, pairs):
    result = make_df(spark, "n decimal(19,3), d decimal(18,1)", pairs).select(
        "n", "d", exact.divide_half_up("n", "d"), exact.divide_half_even("n", "d")
    )
    for n, d, half_up, half_even in result.collect():
        if d == 0:
            assert half_up is None and half_even is None
            continue
        cents = Fraction(n) / Fraction(d) * 100
        assert half_even * 100 == round(cents)
        assert half_up * 100 == math.floor(abs(cents) + Fraction(1, 2)) * (
            1 if cents > 0 else -1
        )


def test_integer_division(spark):
    result = spark.range(1).select(
        exact.divide_down(-7, 2), exact.divide_down(7, 0), exact.divide_up(lit(15), 7)
    )
    assert collect_sorted(result) == [(-3, None, 3)]


def test_sum_hours_is_exact_up_to_decimal_precision(spark):
    values = [("99999999999999999.8",), ("0.1",), (None,)]
    hours = make_df(spark, "worked decimal(18,1)", values)
    assert hours.agg(exact.sum_hours("worked")).first()[0] == Decimal(
        "99999999999999999.9"
    )
    assert hours.filter("false").agg(exact.sum_hours("worked")).first()[0] == 0


def test_weekday_arithmetic_matches_brute_force(spark):
    start_dates = [
        base + timedelta(n)
        for base in (date(1969, 12, 25), date(2024, 2, 22))
        for n in range(9)
    ]
    cases = make_df(
        spark,
        "start date, n int",
        [(start, n) for start in start_dates for n in range(45)],
    )
    result = cases.select(
        "*",
        dates.add_weekdays("start", "n"),
        dates.count_weekdays_between("start", date_add("start", col("n") - 2)),
    )
    for start, n, shifted_date, weekday_count in result.collect():
        later_dates = [start + timedelta(k) for k in range(1, 80)]
        assert shifted_date == [start, *(d for d in later_dates if d.weekday() < 5)][n]
        assert weekday_count == sum(
            (start + timedelta(k)).weekday() < 5 for k in range(n - 1)
        )


def test_day_of_month_stays_clamped_after_short_month(spark):
    all_dates = (date(2022, 12, 1) + timedelta(n) for n in range(500))
    cases = make_df(spark, "start date", [(d,) for d in all_dates if d.day >= 28])
    shifted_col = transform(
        lit(list(range(40))), lambda n: dates.add_months_iteratively("start", n)
    )
    for expected, shifted_dates in cases.select("start", shifted_col).collect():
        for actual in shifted_dates:
            assert actual == expected
            next_month = dates.first_of_next_month(expected)
            days_in_month = calendar.monthrange(next_month.year, next_month.month)[1]
            expected = next_month.replace(day=min(expected.day, days_in_month))


def test_only_valid_iso_dates_are_parsed(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\n",
        "2024-02-29T01",
        "0000-01-01",
    ]
    cases = make_df(spark, "text string", [(s,) for s in date_strings])
    parsed = [
        row[0] for row in cases.select(dates.parse_iso_date(col("text"))).collect()
    ]
    assert parsed == [day("2024-02-29"), None, None, None, None, None]


def test_sequences_are_null_when_start_exceeds_end(spark):
    reversed_range = dates.month_sequence(day("2024-03-20"), day("2024-03-10"))
    assert collect_sorted(
        spark.range(1).select(dates.integer_sequence(3, 2), reversed_range)
    ) == [(None, None)]


def test_map_lookup_and_clamp(spark):
    keys = make_df(spark, "k int", [(1,), (9,), (None,)])
    result = keys.select(
        "k", columns.map_lookup("k", {1: "one"}, "other"), columns.clamp("k", 2, 5)
    )
    assert collect_sorted(result) == [
        (None, "other", 2),
        (1, "one", 2),
        (9, "other", 5),
    ]


def test_random_draws_match_their_distributions_and_are_uncorrelated(spark):
    draws = Draws(7, "id")
    sample = spark.range(20_000).select(
        draws.uniform("a", 2, 4),
        draws.uniform("b"),
        draws.normal("c", 3.0),
        draws.integer("d", 3, 7),
        draws.weighted("e", {"x": 0.6, "never": 0.0, "y": 0.2}),
    )
    uniform, other_uniform, normal, integers, choices = zip(*sample.collect())
    assert 2 <= min(uniform) < 2.01 and 3.99 < max(uniform) < 4
    assert abs(statistics.correlation(uniform, other_uniform)) < 0.03
    assert statistics.mean(normal) == pytest.approx(0, abs=0.1)
    assert statistics.stdev(normal) == pytest.approx(3, rel=0.03)
    assert Counter(integers) == pytest.approx(
        dict.fromkeys(range(3, 8), 4000), rel=0.06
    )
    assert Counter(choices) == pytest.approx({"x": 15_000, "y": 5000}, rel=0.05)


def test_random_draws_depend_on_seed_but_not_partitioning(spark):
    def collect_draws(seed, num_partitions):
        return collect_sorted(
            spark.range(200)
            .repartition(num_partitions)
            .select("id", Draws(seed, "id").uniform("u"))
        )

    assert collect_draws(1, 1) == collect_draws(1, 7) != collect_draws(2, 7)


def test_clean_answer_removes_backslashes_before_stripping_outer_quotes(spark):
    answers = make_df(spark, "a string", [('\\""so \\"good" ',), ('""',), (None,)])
    cleaned = [row[0] for row in answers.select(text.clean_answer("a")).collect()]
    assert cleaned == ['so "good" ', "", None]


def test_nested_dates_are_formatted_as_strings(spark):
    df = spark.sql(
        "select 1 as n, map('k', array(named_struct('on', date'2024-02-29', 'n', 2))) m"
    )
    converted = nested.format_dates_as_strings(df)
    assert converted.columns == ["n", "m"]
    assert tuple(converted.first().m["k"][0]) == ("2024-02-29", 2)


def test_json_extractors_return_null_on_type_mismatch(spark):
    values = spark.sql(
        """select explode(cast(parse_json('[3, 3.5, "3", true]') as array<variant>)) v"""
    )
    result = values.select(
        nested.json_integer("v"),
        nested.json_number("v", "double"),
        nested.json_text("v"),
        nested.json_boolean("v"),
    )
    assert [tuple(row) for row in result.collect()] == [
        (3, 3.0, None, None),
        (None, 3.5, None, None),
        (None, None, "3", None),
        (None, None, None, True),
    ]

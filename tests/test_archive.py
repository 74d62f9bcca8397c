"""Tests for Bloom-filtered key sets and their use in splitting live and archive tiers."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from hourbook import jobs
from hourbook.operators.membership import KeySet
from hourbook.plans.projects.archive import read_tier_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    count_shuffled_rows,
    stored,
)

BROADCAST, FILTERED, SHUFFLED = 1 << 20, 20_000, 0


@pytest.fixture
def people(spark, configured):
    """Return rows with nullable string keys, and a subset with 4,000 keys (1 in 25) plus nulls."""
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(100_000).withColumn(
        "key", expr("if(id % 10 = 9, null, 'Zoë ' || id)")
    )
    return df, df.filter("id % 25 = 0 or key is null")


@pytest.mark.parametrize("room", [BROADCAST, FILTERED, 2_000, SHUFFLED])
def test_string_key_membership_is_exact_for_any_broadcast_budget(people, room):
    df, keys_df = people
    key_set = KeySet(keys_df.union(keys_df), "key", room)
    counts_df = key_set.mark(df, "found").groupBy("found", expr("id % 25 = 0")).count()
    assert collect_sorted(counts_df) == [(False, False, 96_000), (True, True, 4_000)]
    assert collect_sorted(key_set.matching(df), "id") == [
        (n,) for n in range(0, 100_000, 25)
    ]
    assert collect_sorted(key_set.others(df).groupBy(expr("id % 25 = 0")).count()) == [
        (False, 96_000)
    ]


def test_bloom_filter_excludes_most_unmatched_rows_from_shuffle(people):
    df, keys_df = people

    def measure_shuffle(broadcast_bytes):
        return count_shuffled_rows(
            KeySet(keys_df, "key", broadcast_bytes).mark(df, "found")
        )

    assert measure_shuffle(BROADCAST) == 0
    assert 2 * 4_000 <= measure_shuffle(FILTERED) < 2 * 4_000 + 1_000
    assert measure_shuffle(SHUFFLED) == 100_000 + 4_000


def test_bloom_filter_matches_keys_across_integer_types(spark):
    key_set = KeySet(spark.range(0, 3000, 3), "id", FILTERED)
    assert key_set.matching(spark.range(3000).selectExpr("int(id)")).count() == 1000


def test_tiers_preserve_all_rows_and_work_as_job_sources(spark, awkward, tmp_path):
    jobs.project_archive(spark, awkward, tmp_path, as_of=date(2023, 6, 1))
    counts_df = jobs.project_archive(spark, awkward, tmp_path, broadcast_bytes=200)
    assert_matches_sql(counts_df, jobs.project_archive, awkward)
    live, archive = (
        read_tier_tables(spark, tmp_path, tier) for tier in ("live", "archive")
    )
    for table, live_df in live.items():
        is_replicated = table in ("client", "consultant", "title_history")
        combined_df = live_df if is_replicated else live_df.union(archive[table])
        assert collect_sorted(combined_df) == collect_sorted(
            stored(spark, awkward, table)
        )
    assert live["timesheet"].join(archive["deliverable"], "deliverable_id").isEmpty()
    assert (
        archive["timesheet"]
        .join(archive["deliverable"], "deliverable_id", "anti")
        .isEmpty()
    )
    live_summary, archive_summary = (
        jobs.expense_ledger_summary(spark, source) for source in (live, archive)
    )
    assert collect_sorted(live_summary.union(archive_summary)) == collect_sorted(
        jobs.expense_ledger_summary(spark, awkward)
    )

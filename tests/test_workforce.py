"""Tests for workforce job behavior the reference SQL cannot express. All personal data is synthetic."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from hourbook import jobs, policy
from tests.support import (
    assert_matches_sql,
    day,
    read_records,
    collect_sorted,
    stored,
    tables,
)


def test_onboarding_matches_python_reference(spark, awkward, tmp_path):
    def strip_accents(name):
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", name)
            if unicodedata.category(c) != "Mn"
        )
        return unicodedata.normalize("NFC", "".join(base_chars))

    def is_latin(name):
        return bool(re.fullmatch(r"[A-Za-z\s]+", strip_accents(name or ""), re.ASCII))

    def build_email(consultant):
        first_name, last_name = (
            n if is_latin(n) else strip_accents(n or "")
            for n in (consultant.first_name, consultant.last_name)
        )
        initials = "".join(word[0] for word in re.findall(r"\S+", first_name, re.ASCII))
        prefix = initials + last_name.replace(" ", "")
        return f"{prefix.lower()}{consultant.consultant_id[-4:]}@firm.example"

    consultants = read_records(awkward, "consultant")
    email_counts = Counter(map(build_email, consultants))
    expected = [
        (
            row.consultant_id,
            row.first_name and strip_accents(row.first_name),
            row.last_name and strip_accents(row.last_name),
            is_latin(row.first_name) and is_latin(row.last_name),
            build_email(row),
            email_counts[build_email(row)],
            row.unit_code if row.unit_code in policy.UNITS else 1,
            row.unit_code not in policy.UNITS,
        )
        for row in consultants
    ]
    assert collect_sorted(
        jobs.consultant_onboarding(spark, awkward, tmp_path)
    ) == sorted(expected)
    report_df = stored(spark, tmp_path, "unit_report")
    assert collect_sorted(report_df.filter("unit_repaired"), "stored_unit_code") == [
        (None,),
        (0,),
        (9,),
    ]
    assert sum(row.headcount for row in report_df.collect()) == len(consultants)


def test_ids_with_same_suffix_produce_duplicate_emails(spark):
    source = tables(
        spark,
        consultant=[
            ("C0042", 1, "Mary Jo", "de la Cruz"),
            ("C10042", 1, "M J", "Delacruz"),
        ],
    )
    result_df = jobs.consultant_onboarding(spark, source)
    assert (
        collect_sorted(result_df, "email", "email_count")
        == [("mjdelacruz0042@firm.example", 2)] * 2
    )


def test_late_arriving_event_corrects_forward_filled_values(spark, tmp_path):
    history = [
        (1, "C0001", 1, "2024-01-01", None, "Hire", 100),
        (2, None, 1, "2024-01-01"),
    ]
    promotion = (1, "C0001", "Promotion", "2025-06-01", 2, None, "2025-06-01")
    late_raise = (2, "C0001", "Continuation", "2025-01-01", None, 120, "2025-07-01")
    invalid_event = (3, "C0001", "Transfer", "2025-02-01", 5, 5, "2025-07-01")

    def merge_events(*events):
        source = tables(spark, title_history=history, staff_event=events)
        return collect_sorted(
            jobs.history_merge_events(spark, source, tmp_path).drop("consultant_id")
        )

    assert merge_events(promotion)[-1] == (
        day("2025-06-01"),
        None,
        "Promotion",
        2,
        100,
        "event",
    )
    corrected_rows = merge_events(late_raise)
    assert corrected_rows == [
        (day("2024-01-01"), day("2024-12-31"), "Hire", 1, 100, "history"),
        (day("2025-01-01"), day("2025-05-31"), "Continuation", 1, 120, "event"),
        (day("2025-06-01"), None, "Promotion", 2, 120, "event"),
    ]
    assert merge_events(promotion, late_raise, invalid_event) == corrected_rows
    for table, reason in [
        ("rejected_history", "missing_consultant"),
        ("rejected_staff_events", "unknown_event_type"),
    ]:
        assert collect_sorted(stored(spark, tmp_path, table), "reject_reason") == [
            (reason,)
        ]


def test_random_annual_raises_stay_within_bounds(spark, medium):
    salary_rows = collect_sorted(
        jobs.salary_continuation(spark, medium).drop("end_date", "title_level")
    )
    assert all(low <= salary <= high for *_, low, high, salary in salary_rows)
    salary_pairs = [
        (prev[-1], curr[-1])
        for prev, curr in pairwise(salary_rows)
        if prev[0] == curr[0]
    ]
    assert all(old * 102 // 100 <= new <= old * 105 // 100 for old, new in salary_pairs)
    assert sum(new / old for old, new in salary_pairs) / len(
        salary_pairs
    ) == pytest.approx(1.035, abs=0.002)


def test_hires_are_distributed_across_open_units_by_weight(spark, large):
    result_df = jobs.unit_expansion(spark, large)
    assert_matches_sql(result_df, jobs.unit_expansion, large)
    hire_counts_by_year = defaultdict(Counter)
    for row in result_df.collect():
        hire_counts_by_year[row.hire_year, row.open_units][row.assigned_unit] += 1
    assert max(hire_counts_by_year)[1] == "1,2,3,4"
    for (_, open_units), counts in hire_counts_by_year.items():
        weights = {
            unit: policy.UNIT_SHARES[unit] for unit in map(int, open_units.split(","))
        }
        assert set(counts) <= set(weights)
        for unit, weight in weights.items():
            n = counts.total()
            p = float(weight / sum(weights.values()))
            assert abs(counts[unit] - n * p) <= 2 + 5 * math.sqrt(n * p * (1 - p))


def test_staff_sample_is_unbiased_deterministic_and_without_replacement(spark, large):
    sample = collect_sorted(
        jobs.staff_sample(spark, large), "consultant_id", "unit_code"
    )
    unit_by_id = {
        row.consultant_id: row.unit_code for row in read_records(large, "consultant")
    }
    assert len(dict(sample)) == len(sample)
    assert all(
        unit == (unit_by_id[cid] if unit_by_id[cid] in policy.UNITS else 1)
        for cid, unit in sample
    )
    assert sum(int(cid[1:]) for cid, _ in sample) / len(sample) == pytest.approx(
        len(unit_by_id) / 2, rel=0.1
    )
    repartitioned_source = {
        "consultant": stored(spark, large, "consultant").repartition(5)
    }
    assert (
        collect_sorted(
            jobs.staff_sample(spark, repartitioned_source), "consultant_id", "unit_code"
        )
        == sample
    )

"""Tests for title, promotion and headcount jobs against hand-calculated results."""

from hourbook import jobs
from tests.worked import make_title_history, make_rows, lines, run_job


def test_latest_title_rows_returns_all_ties_and_flags_highest_id(spark):
    start_dates = ["2023-01-01", "2024-12-31", "2024-12-31", "2025-01-01"]
    history = make_title_history(
        *(("A", title, day) for title, day in enumerate(start_dates, start=1))
    )
    assert run_job(spark, jobs.latest_title_rows, title_history=history) == [
        (2, "A", "2024-12-31", 2, None, None, 2, False),
        (3, "A", "2024-12-31", 3, None, None, 2, True),
    ]


def test_title_at_work_date_uses_latest_record_even_if_expired(spark):
    dates = ["2023-12-31", "2024-01-31", "2024-02-01", "2024-03-01"]
    assert run_job(
        spark,
        jobs.title_at_work_date,
        title_history=make_title_history(
            ("A", 1, "2024-01-01", "Hire", 50, dates[1]), ("A", None, dates[3])
        ),
        timesheet=lines(*(("A", 1, day, 8) for day in dates)),
    ) == [
        (1, None, None, None, False),
        (2, 1, 1, 50, True),
        (3, 1, 1, 50, False),
        (4, 2, None, None, True),
    ]


def test_returning_to_previous_title_starts_new_spell(spark):
    assert run_job(
        spark,
        jobs.title_spells,
        title_history=make_title_history(
            ("A", 1, "2020-05-01", "Hire", 10),
            ("A", 1, "2021-01-01", "Continuation", 11),
            ("A", 2, "2022-03-01", "Promotion", 20),
            ("A", 1, "2023-01-01", "Layoff", None, "2023-06-30"),
        ),
    ) == [
        ("A", 1, 1, "2020-05-01", "2022-02-28", None, 10, 11, 2),
        ("A", 2, 2, "2022-03-01", "2022-12-31", None, 20, 20, 1),
        ("A", 3, 1, "2023-01-01", "2023-06-30", "Layoff", None, None, 1),
    ]


def test_history_overlaps_checks_all_earlier_records(spark):
    periods = [
        ("01-01", "06-30"),
        ("02-01", "02-10"),
        ("06-30", "07-31"),
        ("08-01", "08-31"),
    ]
    history = make_title_history(
        *(
            ("A", 1, f"2024-{start}", "Layoff", 1, f"2024-{end}")
            for start, end in periods
        )
    )
    assert run_job(spark, jobs.history_overlaps, title_history=history) == [
        (2, "A", 1, "2024-02-01", "2024-02-10", True),
        (3, "A", 1, "2024-06-30", "2024-06-30", True),
    ]


def test_promotion_score_depends_on_title_time_in_role_and_tenure(spark):
    assert run_job(
        spark,
        jobs.promotion_scores,
        consultant=make_rows("consultant_id hire_year", ("A", 2020)),
        title_history=make_title_history(
            ("A", 2, "2021-01-01", "Promotion"),
            ("A", 2, "2024-01-01", "Continuation"),
            ("B", 6, "2021-01-01"),
        ),
    ) == [("A", 2, "2021-01-01", 4, 5, 0.85), ("B", 6, "2021-01-01", 4, 0, 0)]


def make_eight_juniors() -> list[dict]:
    """Build eight level-1 hires. A planned headcount of ten gives 2, 3, 2, 1, 1 and 1 slots per level."""
    return make_title_history(
        ("A", 1, "2024-07-03", "Hire", 50_000),
        ("B", 1, "2024-07-02", "Hire", 70_001),
        *(
            (consultant_id, 1, "2023-01-01", "Hire", 50_000)
            for consultant_id in "CDEFGH"
        ),
    )


def test_promotion_round_selects_first_candidates_with_six_months_in_role(spark):
    assert run_job(spark, jobs.promotion_round, title_history=make_eight_juniors()) == [
        ("B", "2024-07-02", 2, 77_001),
        ("C", "2023-01-01", 2, 70_000),
        ("D", "2023-01-01", 2, 70_000),
    ]


def test_only_understaffed_titles_have_vacancies(spark):
    assert run_job(spark, jobs.title_vacancies, title_history=make_eight_juniors()) == [
        (title, vacancy_number, slots, 0)
        for title, slots in {2: 3, 3: 2, 4: 1, 5: 1, 6: 1}.items()
        for vacancy_number in range(1, slots + 1)
    ]


def test_projection_applies_historical_promotion_and_exit_rates_annually(spark):
    assert run_job(
        spark,
        jobs.workforce_projection,
        "plan_year <= 2026 and expected_people > 0",
        title_history=make_title_history(
            *((consultant_id, 1, "2023-05-01") for consultant_id in "ABCD"),
            ("A", 2, "2024-05-01"),
            ("B", 1, "2024-01-01", "Attrition"),
        ),
    ) == [
        *[(2025, 0, 0.5), (2025, 1, 1), (2025, 2, 1.5)],
        *[(2026, 0, 0.75), (2026, 1, 0.5), (2026, 2, 1.75)],
    ]


def test_summary_groups_events_by_event_title_and_headcount_by_latest_title(spark):
    assert run_job(
        spark,
        jobs.workforce_summary,
        consultant=make_rows("consultant_id unit_code", ("A", 1), ("B", 9)),
        title_history=make_title_history(
            *[("A", 1, "2023-05-31", "Hire")] * 2,
            ("B", 1, "2023-09-01", "Hire"),
            ("A", 2, "2024-04-01", "Promotion"),
            ("B", 1, "2024-01-01", "Layoff"),
            ("unknown", 1, "2024-01-01", "Hire"),
        ),
    ) == [
        (2023, 1, 1, 2, 2, 1, 1, 0, 0, 0),
        (2024, 1, 1, 0, 0, 0, 0, 0, 0, 1),
        (2024, 1, 2, 1, 0, 0, 0, 1, 0, 0),
    ]

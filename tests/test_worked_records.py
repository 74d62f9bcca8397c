"""Tests for audit and load jobs against hand-calculated results. Survey answers are synthetic."""

from hourbook import jobs
from hourbook.sources.schemas import SCHEMAS
from tests.worked import make_rows, run_job

EMPTY_TABLES = dict.fromkeys(SCHEMAS, [])


def test_audit_reports_duplicate_and_null_keys(spark):
    rates = make_rows("project_id title_level", (1, 2), (1, 2), (1, 3), (None, 3))
    source = EMPTY_TABLES | {
        "billing_rate": rates,
        "staff_event": make_rows("event_id", (5,), (5,), (6,)),
    }
    assert run_job(spark, jobs.audit_duplicate_keys, **source) == [
        ("billing_rate", "natural", "1|2", 2, False),
        ("billing_rate", "natural", "<null>|3", 1, True),
        ("staff_event", "primary", "5", 2, False),
    ]


def test_audit_counts_blanks_and_nulls_separately(spark):
    consultants = make_rows(
        "consultant_id first_name", *zip("ABCD", (None, "", "  ", "\t"))
    )
    audit_rows = run_job(
        spark, jobs.audit_required_columns, **EMPTY_TABLES | {"consultant": consultants}
    )
    audit_rows.remove(("consultant", "first_name", 4, 1, 2, False))
    assert [row[2:] for row in audit_rows] == [(0, 0, 0, True)] * 20


def test_feedback_flatten_preserves_answer_order_and_raw_text(spark):
    assert run_job(
        spark,
        jobs.feedback_flatten,
        survey_answer=make_rows(
            "answer_id project_id response_id question_id response_value recorded_at",
            *[(1, 7, "r", "Q1", "4", "2024-01-02")] * 2,
            (2, 7, "r", "Q1", " 4", "2024-01-01"),
            (3, 7, "r", "q3", '"a\\\n', "2024-01-02"),
        ),
    ) == [
        (7, "r", 1, "Q1", "scale", " 4", None),
        (7, "r", 2, "Q1", "scale", "4", 4),
        (7, "r", 3, "q3", "unknown", '"a\\\n', None),
    ]


def test_resumed_load_writes_each_quarter_exactly_once(spark):
    timestamps = [
        "2024-03-31 23:59:59",
        "2024-04-01",
        "2024-07-01",
        "2024-10-01",
        "2024-01-01",
    ]
    assert run_job(
        spark,
        jobs.warehouse_load_resume,
        timesheet=make_rows("recorded_at", *zip(timestamps)),
        staff_event=make_rows("event_id recorded_at", *[(9, "2024-02-02")] * 2),
        survey_answer=[],
    ) == [
        ("staff_event", "2024-01-01", 2, 1, 9, 9),
        ("timesheet", "2024-01-01", 2, 2, 1, 5),
        ("timesheet", "2024-04-01", 1, 1, 2, 2),
        ("timesheet", "2024-07-01", 1, 1, 3, 3),
        ("timesheet", "2024-10-01", 1, 1, 4, 4),
    ]

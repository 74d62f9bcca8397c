"""Test that the models outperform their baselines on holdout data without leakage."""

import math
from datetime import date
from statistics import mean

import pytest
from pyspark.sql import functions as F

from hourbook import jobs
from hourbook.sources.schemas import SCHEMAS
from tests.support import read_records, collect_sorted, stored, tables


def with_altered_columns(spark, source, table, **columns):
    dfs = {name: stored(spark, source, name) for name in SCHEMAS}
    overrides = {name: F.expr(expr) for name, expr in columns.items()}
    return dfs | {table: dfs[table].withColumns(overrides).repartition(3)}


def test_attrition_model_ranks_leavers_higher_without_leakage(spark, large, tmp_path):
    scored = collect_sorted(jobs.attrition_risk_model(spark, large, tmp_path))
    leaver_risks, stayer_risks = (
        [risk for _, has_left, risk in scored if has_left == label]
        for label in (True, False)
    )
    auc = mean((a > b) + (a == b) / 2 for a in leaver_risks for b in stayer_risks)
    assert auc > 0.65
    assert 0.5 < sum(leaver_risks + stayer_risks) / len(leaver_risks) < 2
    metrics = stored(spark, tmp_path, "attrition_model_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)

    masked_source = with_altered_columns(
        spark,
        large,
        "title_history",
        end_date="null",
        event_type="if(start_date >= date'2024-01-01', 'Promotion', event_type)",
        salary="if(start_date >= date'2024-01-01', 1, salary)",
    )
    rescored = collect_sorted(
        jobs.attrition_risk_model(spark, masked_source), "consultant_id", "risk"
    )
    assert rescored == [(consultant_id, risk) for consultant_id, _, risk in scored]


def test_effort_model_beats_planned_hours_baseline_without_leakage(
    spark, large, tmp_path
):
    predictions = collect_sorted(jobs.project_effort_model(spark, large, tmp_path))
    model_mape = mean(
        abs(predicted / float(actual) - 1) for _, _, actual, predicted in predictions
    )
    baseline_mape = mean(
        abs(planned / float(actual) - 1) for _, planned, actual, _ in predictions
    )
    assert model_mape < 0.8 * baseline_mape
    metrics = stored(spark, tmp_path, "effort_model_quality").first()
    assert tuple(metrics) == pytest.approx(
        (len(predictions), model_mape, baseline_mape)
    )

    holdout_projects = {row[0] for row in predictions}
    holdout_deliverables = tuple(
        d.deliverable_id
        for d in read_records(large, "deliverable")
        if d.project_id in holdout_projects
    )
    doubled_hours = f"if(deliverable_id in {holdout_deliverables}, 2, 1) * hours_worked"
    rescored_df = jobs.project_effort_model(
        spark,
        with_altered_columns(spark, large, "timesheet", hours_worked=doubled_hours),
    )
    assert collect_sorted(rescored_df, "project_id", "predicted_hours") == [
        (row[0], row[3]) for row in predictions
    ]


def test_feedback_model_beats_mean_baseline_without_leakage(spark, large, tmp_path):
    predictions = collect_sorted(jobs.feedback_score_model(spark, large, tmp_path))
    rmse = math.sqrt(
        mean((score - predicted) ** 2 for *_, score, predicted in predictions)
    )
    metrics = stored(spark, tmp_path, "score_model_quality").first()
    assert (
        metrics.model_error == pytest.approx(rmse) and rmse < 0.8 * metrics.mean_error
    )
    assert all(1 <= predicted <= 5 for *_, predicted in predictions)

    mask_expr = """if(question_id = 'Q1' and recorded_at >= timestamp_ntz'2024-07-01'
                      and response_value in ('2', '3', '4', '5'), '1', response_value)"""
    masked_source = with_altered_columns(
        spark, large, "survey_answer", response_value=mask_expr
    )
    rescored = collect_sorted(jobs.feedback_score_model(spark, masked_source))
    assert [row[3] for row in rescored] == [row[3] for row in predictions]


def test_models_fit_small_training_sets(spark, small):
    efforts = jobs.project_effort_model(spark, small).collect()
    assert (
        len({round(row.predicted_hours / row.planned_hours, 3) for row in efforts}) > 1
    )
    hires = [(n, f"C{n}", 1 + n % 2, "2022-05-01", None, "Hire", 9) for n in range(8)]
    history = [*hires, (8, "C0", 1, "2023-01-01", None, "Attrition", 9)]
    source = tables(spark, title_history=history, consultant=[])
    risks = dict(
        collect_sorted(
            jobs.attrition_risk_model(spark, source), "consultant_id", "risk"
        )
    )
    assert risks["C2"] > risks["C1"]


def test_feedback_model_uses_terms_seen_only_once(spark):
    # Synthetic survey responses.
    responses = [
        ("5", "splendid", "01"),
        ("1", "dreadful", "01"),
        ("3", "splendid", "08"),
    ]
    answers = [
        (2 * project_id + n, project_id, "1", question, value, f"2024-{month}-01")
        for project_id, (score, text, month) in enumerate(responses)
        for n, (question, value) in enumerate({"Q1": score, "Q3": text}.items())
    ]
    predictions_df = jobs.feedback_score_model(
        spark, tables(spark, survey_answer=answers)
    )
    assert predictions_df.first().predicted_score > 3.5


def test_models_fall_back_to_defaults_without_training_data(spark, small):
    early_cutoff = date(2000, 1, 1)
    efforts = jobs.project_effort_model(
        spark, small, held_out_from=early_cutoff
    ).collect()
    assert efforts and all(row.predicted_hours == row.planned_hours for row in efforts)
    scores = jobs.feedback_score_model(
        spark, small, held_out_from=early_cutoff
    ).collect()
    assert {row.predicted_score for row in scores} == {3}
    assert {
        row.risk
        for row in jobs.attrition_risk_model(spark, small, first_year=2024).collect()
    } == {0.5}

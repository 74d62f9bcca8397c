"""Tests for queries on the provided tables against reference SQL or held-out labels."""

from collections import Counter

import pytest

from hourbook.llm import queries
from hourbook.llm.__main__ import main
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    read_records,
    collect_sorted,
    stored,
)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.near_duplicate_report,
        queries.nearest_vectors,
        queries.phrase_collocations,
        queries.quality_rule_report,
        queries.repeated_line_report,
        queries.source_mix,
    ],
)
def test_query_matches_reference_sql(spark, medium, query):
    result = query(spark, medium)
    assert assert_matches_sql(result, query, medium) > 0
    assert "CartesianProduct" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "name", ["length_bucket_batches", "section_token_counts", "text_fingerprints"]
)
def test_cli_saves_a_result_for_every_document(spark, small, tmp_path, name):
    main([name, small, "--save-to", f"{tmp_path}/result.parquet"])
    saved_doc_ids = collect_sorted(
        stored(spark, tmp_path, "result").select("doc_id").distinct()
    )
    assert saved_doc_ids == collect_sorted(stored(spark, small, "documents"), "doc_id")


def holdout_confusion_matrix(result, source, prediction_col, label_fn) -> Counter:
    labels = {label.doc_id: label for label in read_records(source, "labels")}
    rows = [row for row in result.collect() if row.held_out and row.doc_id in labels]
    return Counter(
        (bool(row[prediction_col]), bool(label_fn(labels[row.doc_id]))) for row in rows
    )


def test_toxicity_scores_have_high_recall_and_few_false_positives_on_holdout(
    spark, large
):
    result = queries.toxicity_scores(spark, large)
    confusion = holdout_confusion_matrix(
        result, large, "predicted", lambda label: label.toxic
    )
    assert confusion[True, True] > 0.9 * (
        confusion[True, True] + confusion[False, True]
    )
    assert confusion[True, False] < 0.01 * (
        confusion[True, False] + confusion[False, False]
    )


def test_quality_grades_separate_low_and_high_quality_on_holdout(spark, large):
    graded = queries.quality_grades(spark, large)
    result = graded.selectExpr("*", "sound_probability >= 0.5 as sound")
    confusion = holdout_confusion_matrix(
        result, large, "sound", lambda label: label.quality
    )
    assert confusion[False, False] > 0.9 * (
        confusion[False, False] + confusion[True, False]
    )
    assert confusion[True, True] > 0.97 * (
        confusion[True, True] + confusion[False, True]
    )

    confusion = holdout_confusion_matrix(
        result, large, "kept", lambda label: label.quality and not label.toxic
    )
    assert confusion[False, False] > 0.85 * (
        confusion[False, False] + confusion[True, False]
    )
    assert confusion[True, True] > 0.99 * (
        confusion[True, True] + confusion[False, True]
    )


def test_quality_rules_separate_low_and_high_quality_on_holdout(spark, large):
    report = queries.quality_rule_report(spark, large).filter("not base_failed")
    result = report.withColumn("held_out", queries.is_held_out())
    confusion = holdout_confusion_matrix(
        result, large, "kept", lambda label: label.quality
    )
    assert confusion[False, False] > 0.9 * (
        confusion[False, False] + confusion[True, False]
    )
    assert confusion[True, True] > 0.99 * (
        confusion[True, True] + confusion[False, True]
    )

"""Tests for every query on empty tables and tables with nulls, duplicates and colliding columns."""

import math

import pytest

from hourbook.llm import queries
from tests.llm.corpus import generate_words, with_colliding_columns
from tests.support import make_df

LONG_TEXT = " ".join(generate_words("long", 30_000))
HTML_PAGE = "<p>" + "x" * 2000

TABLES = {
    "documents": (
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        [
            (1, None, None, None, None),
            (2, "", "en", "", 0),
            (3, " \n\t", "en", "web", 3),
            (4, "two words", "en", "web", 9),
            (4, "two words", "en", "web", 9),
            (5, LONG_TEXT, "en", "books", -1),
            (None, "no id", "en", "web", 5),
        ],
    ),
    "labels": (
        "doc_id bigint, quality int, toxic int",
        [(1, 0, 0), (2, None, None), (4, 1, 0), (4, 1, 1), (None, 1, 1), (99, 1, None)],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [
            (1, None, None),
            (2, "", ""),
            (3, "a b", HTML_PAGE),
            (3, "a b", HTML_PAGE),
            (None, "c", HTML_PAGE),
        ],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>",
        [
            (0, [0.5, 0.5]),
            (0, [0.5, 0.5]),
            (1, [0.25, 0.5]),
            (2, [0.5, 0.25]),
            (3, []),
            (4, [None, 0.5]),
            (50, None),
            (100, [math.nan, 0.5]),
            (None, [0.5, 0.5]),
        ],
    ),
}

EXPECTED_ROW_COUNTS = {
    queries.archived_pages: 5,
    queries.length_bucket_batches: 6 + math.ceil(30_000 / 4096),
    queries.near_duplicate_report: 5,
    queries.nearest_vectors: 3,
    queries.phrase_collocations: 0,
    queries.quality_grades: 7,
    queries.quality_rule_report: 7,
    queries.repeated_line_report: 7,
    queries.section_token_counts: 7 * 3,
    queries.source_mix: 7,
    queries.spelling_variant_report: 0,
    queries.text_fingerprints: 7,
    queries.toxicity_scores: 7,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in TABLES.items():
        table = with_colliding_columns(make_df(spark, schema, rows))
        table.write.parquet(f"{corpus_dir}/odd/{name}.parquet")
        table.limit(0).write.parquet(f"{corpus_dir}/empty/{name}.parquet")
    return corpus_dir


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_query_handles_edge_case_rows_and_empty_tables(spark, folder, query):
    edge_case_df = query(spark, f"{folder}/odd")
    empty_df = query(spark, f"{folder}/empty")
    assert len(edge_case_df.collect()) == EXPECTED_ROW_COUNTS[query]
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes

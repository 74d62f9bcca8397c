"""Tests for deduplicating lines that are repeated across many documents."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.joins import BROADCAST_THRESHOLD_KEY
from hourbook.llm.line_dedup import (
    apply_keep_bitmaps,
    decode_bitmap,
    encode_bitmap,
    compute_keep_bitmaps,
)
from tests.llm.corpus import (
    ascii_lower,
    assert_extra_columns_preserved,
    make_documents_df,
)
from tests.support import get_physical_plan, collect_sorted


def brute_force_line_dedup(rows, min_chars, min_documents, select_canonical):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for key in map(normalize_line, (text or "").split("\n")):
            if doc_id is not None and len(key) >= min_chars:
                doc_ids_by_line[key].add(doc_id)
    canonical_ids = {
        key: select_canonical(ids)
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None
            or canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


@settings(max_examples=100)
@given(st.sets(st.integers(0, 20) | st.integers(0, 40_000)))
def test_bitmap_round_trips_dropped_line_indices(dropped_indices):
    mask = decode_bitmap(encode_bitmap(sorted(dropped_indices)))
    assert {i for i, is_kept in enumerate(mask) if not is_kept} == dropped_indices


def test_run_length_encoding_is_compact():
    assert encode_bitmap([]) == b"" and len(encode_bitmap(range(100_000, 900_000))) == 6


@pytest.mark.parametrize(
    ("keep", "pick", "broadcast"), [("largest", max, 10**8), ("smallest", min, 0)]
)
def test_line_dedup_matches_brute_force_across_batch_boundaries(
    spark, configured, many_tasks, keep, pick, broadcast
):
    configured(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
            BROADCAST_THRESHOLD_KEY: broadcast,
        }
    )
    rng = random.Random(3)
    line_pool = [f"line {n}" for n in range(150)] + [
        "hot line",
        " HOT Line\r",
        "",
        "tiny",
    ] * 20
    line_pool += ["😀😀😀😀", "😀😀😀😀😀", "Éclair", "éclair", "\xa0éclair"] * 3
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12)))) for n in range(160)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "\n\n"),
        (None, "hot line"),
        rows[5],
        (6, "hot line\nx"),
    ]
    rows += [
        (-4, "hot line\nstays\n" * 3000),
        (-5, "only here\n" * 9),
        (-6, "x" * 3_000_000),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = list(brute_force_line_dedup(rows, 5, 4, pick))

    bitmaps_df = compute_keep_bitmaps(docs_df, min_chars=5, min_documents=4, keep=keep)
    counts = collect_sorted(bitmaps_df, "doc_id", "n_lines", "n_dropped")
    assert Counter(counts) == Counter(row[:3] for row in expected)
    deduped_df = apply_keep_bitmaps(docs_df, bitmaps_df)
    actual = deduped_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (row[0], row[3]) for row in expected
    )
    assert_extra_columns_preserved(deduped_df, docs_df, actual)


def test_heavily_duplicated_row_triggers_skew_join(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        }
    )
    docs_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "if(id < 9, id, 0) as doc_id", "repeat('x', 40) as text"
    )
    bitmaps_df = compute_keep_bitmaps(docs_df)
    assert Counter(row.n_dropped for row in bitmaps_df.collect()) == {0: 1, 1: 79_999}
    assert "skew=true" in get_physical_plan(bitmaps_df)


def test_apply_bitmaps_skips_modified_text_and_handles_empty_input(spark):
    bitmaps_df = compute_keep_bitmaps(
        make_documents_df(spark, [(n, "x" * 40) for n in range(5)])
    )
    updated_df = make_documents_df(
        spark, [(0, "x" * 40), (1, "rewritten"), (4, "x" * 40)]
    )
    actual = collect_sorted(
        apply_keep_bitmaps(updated_df, bitmaps_df), "doc_id", "text"
    )
    assert actual == [(0, ""), (1, "rewritten"), (4, "x" * 40)]
    empty_df = make_documents_df(spark, [])
    assert apply_keep_bitmaps(empty_df, compute_keep_bitmaps(empty_df)).isEmpty()

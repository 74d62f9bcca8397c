"""Tests for word splitting, shingling and shared operator helpers."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from hourbook.llm.arrays import slice_by_text_size, rebatch_by_key
from hourbook.llm.joins import (
    BROADCAST_THRESHOLD_KEY,
    broadcast_if_small,
    sample_labelled_documents,
)
from hourbook.llm.optimize import minimize
from hourbook.llm.words import shingle_sets, word_count
from tests.llm.corpus import make_documents_df, get_shingles, split_words
from tests.support import make_df, get_physical_plan, collect_sorted

TEXTS = st.lists(st.none() | st.text("aAbÉé \n\x0b\x1c\xa0", max_size=14), max_size=6)


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    hashes, row_indices = shingle_sets(
        pa.array(["skipped", *texts], pa.string())[1:], width
    )
    hashed = [set(hashes[row_indices == row]) for row in range(len(texts))]
    expected = [get_shingles(text, width) for text in texts]
    assert np.bincount(row_indices, minlength=len(texts)).tolist() == list(
        map(len, expected)
    )
    for i, j in combinations(range(len(texts)), 2):
        assert len(hashed[i] & hashed[j]) == len(expected[i] & expected[j])


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = [None, "", " \t", "a\xa0b\x1cc", " a\x0bb\x0cc\r\nd "]
    counts_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", word_count("text")
    )
    assert collect_sorted(counts_df) == [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)
    ]


def test_slices_cover_batch_within_size_limits():
    texts = pa.array(["x" * 500_000] * 20 + ["y" * 5_000_000] + [None] * 5000)
    slices = list(slice_by_text_size(texts))
    assert [row for s in slices for row in range(len(texts))[s]] == list(
        range(len(texts))
    )
    assert max(s.stop - s.start for s in slices) <= 2048 and slices[0].stop <= 5


def test_rebatch_by_key_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"k": pa.array(k, pa.int64())})
        for k in ([1, 2], [], [2], [2, 3])
    ]
    assert [group["k"].to_pylist() for group in rebatch_by_key(batches, "k")] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_broadcasts_only_below_size_threshold(spark, configured):
    configured(
        {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_THRESHOLD_KEY: 10_000}
    )
    for size, is_broadcast in [(10, True), (1000, False)]:
        joined_df = spark.range(5).join(broadcast_if_small(spark.range(size)), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_sample_respects_limit_and_deduplicates_ids(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = make_df(
        spark, "doc_id bigint, y int", [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)]
    )
    assert collect_sorted(sample_labelled_documents(docs, labels, "y", 9)) == [
        (1, 1, "b"),
        (2, 0, None),
    ]
    assert sample_labelled_documents(docs, labels, "y", 1).count() == 1


def test_sample_of_large_label_set_selects_smallest_hashes(spark):
    df = spark.range(20_000).selectExpr("id as doc_id", "'' as text", "1 as y")
    expected_df = df.orderBy(xxhash64("doc_id")).limit(50)
    assert collect_sorted(
        sample_labelled_documents(df, df, "y", 50), "doc_id"
    ) == collect_sorted(expected_df, "doc_id")


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)])
        return (x - 1) ** 2 + 10 * (y - x * x) ** 2, gradient

    assert np.allclose(
        minimize(rosenbrock, np.array([-1.0, 2.0]), tolerance=1e-14), 1, atol=1e-4
    )

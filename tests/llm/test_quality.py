"""Tests for ordinal regression on hashed text features."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash

from hourbook.llm.quality import (
    fit_quality,
    ordinal_loss,
    score_quality,
    select_by_grade,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    split_words,
)
from tests.support import make_df, collect_sorted

RATINGS_SCHEMA = "doc_id bigint, grade int"


def generate_graded_text(rng, grade):
    """Generate text whose proportion of "good" words increases with the grade (0 to 3)."""
    prefixes = rng.choices(["good", "poor"], [grade, 3 - grade], k=80)
    return " ".join(prefix + rng.choice("abcdefghij") for prefix in prefixes)


def reference_features(text: str | None, size: int) -> list[tuple[int, float]]:
    """Compute the hash bucket and value of each feature without vectorization."""

    def hash_to_bucket(key: str | int, family: int) -> int:
        hashed = xxhash.xxh3_64_intdigest(key.encode()) if isinstance(key, str) else key
        hashed = (hashed + (family + 1) * 0x9E3779B97F4A7C15) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            hashed = (hashed ^ hashed >> shift) * factor % 2**64
        return (hashed >> 32) * size >> 32

    def get_word_shape(word: str) -> str:
        partial_shape = regex.sub(r"[\p{Ll}\p{Lo}\p{M}]+", "a", word)
        return regex.sub(r"\p{N}+", "0", regex.sub(r"\p{Lu}+", "A", partial_shape))

    words = split_words(text)
    normalized = [word.strip(".,;:!?\"'()").lower() for word in words]
    families = normalized, map(get_word_shape, words), (word[:6] for word in normalized)
    counts = [
        Counter(hash_to_bucket(key, family) for key in keys)
        for family, keys in enumerate(families)
    ]
    features = [
        (bucket, math.sqrt(n / len(words)))
        for family_counts in counts
        for bucket, n in family_counts.items()
    ]
    length_bin = (len(words) + 1).bit_length() - 1
    diversity_bin = 10 * len(counts[0]) // max(len(words), 1)
    return [
        *features,
        (hash_to_bucket(length_bin, 3), 1.0),
        (hash_to_bucket(11 * length_bin + diversity_bin, 4), 1.0),
    ]


def reference_tail_probabilities(text: str | None, weights, thresholds) -> list[float]:
    latent = sum(
        weights[bucket] * value
        for bucket, value in reference_features(text, len(weights))
    )
    return [1.0, *(1 / (1 + math.exp(threshold - latent)) for threshold in thresholds)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    docs = make_documents_df(
        spark,
        [(n, generate_graded_text(rng, n % 4)) for n in range(400)] + [(400, None)],
    )
    edge_case_ratings = [
        (400, 0),
        (0, None),
        (None, 3),
        (1, 9),
        (2, -1),
        (3, 3),
        (999, 1),
    ]
    ratings = make_df(
        spark, RATINGS_SCHEMA, [(n, n % 4) for n in range(400)] + edge_case_ratings
    )
    return fit_quality(docs, ratings, 4, hash_bits=12)


def test_loss_is_negative_log_likelihood_and_gradients_match_finite_differences():
    latent = np.array([-30, 0.3, 2.0, -1.0, 40])
    grades = np.array([0, 1, 2, 3, 3])
    thresholds = np.array([-1.0, 0.5, 0.7])
    loss, latent_grad, threshold_grad = ordinal_loss(latent, grades, thresholds)
    cdf = 1 / (1 + np.exp(latent[:, None] - [-np.inf, *thresholds, np.inf]))
    assert loss == pytest.approx(-np.log(np.diff(cdf)[range(5), grades]).sum())
    for i, step in enumerate(np.eye(8) * 1e-6):
        perturbed_loss = ordinal_loss(latent + step[:5], grades, thresholds + step[5:])[
            0
        ]
        assert (perturbed_loss - loss) / 1e-6 == pytest.approx(
            [*latent_grad, *threshold_grad][i], abs=1e-4
        )


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(3)
    texts = [None, "", " ", "(Gooda), POORB! 12.5% naïve 日本語 x9y", "..."]
    texts += [generate_graded_text(rng, n % 4)[: 7 * n] for n in range(60)]
    scored = collect_sorted(
        score_quality(make_documents_df(spark, list(enumerate(texts))), model)
    )
    for text, (_, expected_grade, at_least) in zip(texts, scored, strict=True):
        tail_probs = reference_tail_probabilities(text, model.weights, model.thresholds)
        assert (*at_least, expected_grade) == pytest.approx(
            (*tail_probs, sum(tail_probs) - 1)
        )


def test_fit_minimizes_reference_loss(spark):
    rng, size = random.Random(4), 32
    examples = [
        (generate_graded_text(rng, rng.choice([n % 3, 3]))[:90], n % 3)
        for n in range(30)
    ]
    docs = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    ratings = make_df(
        spark, RATINGS_SCHEMA, [(n, grade) for n, (_, grade) in enumerate(examples)]
    )
    fitted = fit_quality(docs, ratings, 3, hash_bits=5, penalty=0.1)

    occurrences = [
        (bucket, grade)
        for text, grade in examples
        for bucket, _ in reference_features(text, size)
    ]

    def abs_log_count_ratio(bucket: int, cutoff: int) -> float:
        prior = (sum(grade <= cutoff for _, grade in occurrences) + 1) / (
            len(occurrences) + 2
        )
        class_counts = Counter(
            grade <= cutoff
            for feature_bucket, grade in occurrences
            if feature_bucket == bucket
        )
        return abs(
            math.log(
                (class_counts[True] / prior + 10)
                / (class_counts[False] / (1 - prior) + 10)
            )
        )

    scales = np.array(
        [
            max(abs_log_count_ratio(bucket, 0), abs_log_count_ratio(bucket, 1))
            for bucket in range(size)
        ]
        + [1, 1]
    )

    def reference_loss(parameters: np.ndarray) -> float:
        weights, thresholds = np.split(parameters * scales, [size])
        predictions = [
            (reference_tail_probabilities(text, weights, thresholds), grade)
            for text, grade in examples
        ]
        predictions += [
            (reference_tail_probabilities("", [0] * size, thresholds), grade)
            for grade in range(3)
        ]
        likelihoods = [
            tail_probs[grade] - [*tail_probs, 0][grade + 1]
            for tail_probs, grade in predictions
        ]
        return 0.1 * sum(parameters[:size] ** 2) / 2 - sum(map(math.log, likelihoods))

    optimum = np.array([*fitted.weights, *fitted.thresholds]) / np.where(
        scales > 0, scales, 1
    )
    steps = np.vstack([np.eye(size + 2), -np.eye(size + 2)]) * 0.2
    assert reference_loss(optimum) < min(
        reference_loss(optimum + step) for step in steps
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    rng = random.Random(9)
    docs = make_documents_df(
        spark, [(n, generate_graded_text(rng, n % 4)) for n in range(200)]
    )
    scored = collect_sorted(score_quality(docs, model))
    assert sum(round(expected_grade) == n % 4 for n, expected_grade, _ in scored) >= 190
    assert list(model.thresholds) == sorted(set(model.thresholds))
    for _, expected_grade, tail_probs in scored:
        assert (
            list(tail_probs) == sorted(tail_probs, reverse=True) and tail_probs[0] == 1
        )
        assert expected_grade == pytest.approx(sum(tail_probs[1:]))

    selected_df = select_by_grade(docs, model, 2, 0.9)
    selected_rows = selected_df.collect()
    assert sorted(row.doc_id for row in selected_rows) == [
        n for n, _, tail_probs in scored if tail_probs[2] >= 0.9
    ]
    assert_extra_columns_preserved(selected_df, docs, selected_rows)


def test_a_few_unseen_variants_of_a_predictive_stem_lower_the_grade(spark):
    rng = random.Random(11)

    def generate_text(doc_id):
        neutral_words = [f"w{rng.randrange(3000)}" for _ in range(400)]
        return " ".join(
            neutral_words + [f"spoilt{doc_id}x{n}" for n in range(3) if doc_id % 8 == 0]
        )

    docs = make_documents_df(spark, [(n, generate_text(n)) for n in range(600)])
    ratings = make_df(spark, RATINGS_SCHEMA, [(n, int(n % 8 > 0)) for n in range(400)])
    selected_df = select_by_grade(
        docs.filter("doc_id >= 400"), fit_quality(docs, ratings, 2), 1
    )
    assert sorted(row.doc_id for row in selected_df.collect()) == [
        n for n in range(400, 600) if n % 8
    ]


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rng = random.Random(10)
    long_text = (
        generate_graded_text(rng, 0)
        + " "
        + " ".join(generate_graded_text(rng, 3) for _ in range(6000))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 x"),
        (3, "😀 x"),
        (None, "😀 x"),
        (4, long_text),
    ]
    grades = [
        row[1]
        for row in collect_sorted(score_quality(make_documents_df(spark, rows), model))
    ]
    assert (
        grades[1] == grades[2] and grades[0] == grades[3] == grades[4] and grades[5] > 2
    )


def test_grade_distribution_is_uniform_without_training_examples(spark):
    docs = make_documents_df(spark, [(1, "some text")])
    for untrained_model in (
        fit_quality(
            make_documents_df(spark, []),
            make_df(spark, RATINGS_SCHEMA, []),
            4,
            hash_bits=4,
        ),
        fit_quality(
            docs,
            make_df(spark, RATINGS_SCHEMA, [(1, 3)]),
            4,
            hash_bits=4,
            max_entries=1,
        ),
    ):
        tail_probs = score_quality(docs, untrained_model).first().at_least
        assert tail_probs == pytest.approx([1, 0.75, 0.5, 0.25], abs=0.01)
    assert score_quality(make_documents_df(spark, []), untrained_model).isEmpty()

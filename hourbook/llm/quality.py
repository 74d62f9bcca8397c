"""Text quality scoring by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each document a latent quality score ``s``.
Ordered thresholds map it to grades: ``P(grade >= g) = sigmoid(s - thresholds[g - 1])``. All
grades share the weights, so these tail probabilities never cross, and their sum is the expected
grade.

More discriminative features are regularized less (Wang and Manning, 2012), so that a few
informative words can outweigh many uninformative ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, arrow_udf, col, exp, lit, xxhash64

from hourbook.llm.arrays import (
    hash_to_bin,
    flatten_lists,
    hash_strings,
    split_batches,
    build_list_array,
    run_start_mask,
    splitmix64,
    slice_by_text_size,
)
from hourbook.llm.joins import pack_row_struct, sample_labelled_documents
from hourbook.llm.optimize import dot, minimize, sigmoid
from hourbook.llm.words import sanitize_text, split_words
from hourbook.sources.storage import materialize

_PUNCTUATION = ".,;:!?\"'()"
_STEM_LENGTH = 6

# Additive smoothing on both sides of a threshold, to limit the influence of rare features.
_PRIOR_PSEUDOCOUNT = 10

# A word shape collapses each run of uppercase letters, other letters or digits to one character.
_WORD_SHAPE_PATTERNS = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A weight per hash bucket, and the ascending thresholds between the grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: tuple[float, ...]


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    *,
    hash_bits: int = 18,
    penalty: float = 0.02,
    max_examples: int = 20_000,
    max_entries: int = 10_000_000,
) -> QualityModel:
    """Fit a model on ``docs`` and ``ratings`` (``doc_id``, ``grade`` from 0 to ``n_grades - 1``).

    Spark samples documents and extracts features from their full, untruncated texts. The sample is
    then collected to the driver to maximize the log-likelihood with L2 regularization: ``penalty``
    times half the squared weights, each in units of its feature's log-count ratio. The sample is
    capped at ``max_examples`` documents, then truncated in hash order to at most ``max_entries``
    non-zero features in total.

    Null or out-of-range ratings are ignored; see ``sample_labelled_documents`` for duplicate
    handling. One featureless example per grade keeps the thresholds finite and distinct if a grade
    never occurs, so without any ratings all grades are equally likely.
    """
    if n_grades < 2:
        raise ValueError("Ratings need at least two grades.")
    valid_ratings = ratings.filter(col("grade").between(0, n_grades - 1))
    sample = sample_labelled_documents(
        docs, valid_ratings, "grade", max_examples
    ).select(
        xxhash64("doc_id").alias("ticket"), "label", sanitize_text("text").alias("text")
    )
    schema = "ticket bigint, label int, buckets array<int>, values array<float>"
    examples = materialize(
        sample.mapInArrow(partial(_featurize, size=1 << hash_bits), schema)
    )

    feature_counts = sorted(examples.select("ticket", F.size("buckets")).collect())
    cutoff = np.searchsorted(
        np.cumsum([count for _, count in feature_counts]), max_entries, "right"
    )
    if cutoff < len(feature_counts):
        examples = examples.filter(col("ticket") < feature_counts[cutoff].ticket)
    return _fit_ordinal_model(
        examples.toArrow().sort_by("ticket"), n_grades, 1 << hash_bits, penalty
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_grade`` and ``at_least`` for every row, without a shuffle.

    ``at_least[g]`` is the probability of grade ``g`` or higher, so ``at_least[0]`` is 1. Texts are
    never truncated, and a null text is treated as empty. Duplicate rows and rows with a null id are
    scored like any other, and identical texts get identical scores.
    """
    scored = _with_tail_probabilities(docs.select("doc_id", "text"), model)
    expected_grade = aggregate("at_least", lit(-1.0), lambda acc, prob: acc + prob)
    return scored.select("doc_id", expected_grade.alias("expected_grade"), "at_least")


def select_by_grade(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows where ``P(grade >= min_grade)`` is at least ``min_probability``.

    Each row is scored on its own full text, so duplicate rows are kept or dropped together and no
    id is required. A null text is treated as empty. Retained rows are unchanged.
    """
    if not 0 <= min_grade <= len(model.thresholds):
        raise ValueError(f"The model has no grade {min_grade}.")
    scored = _with_tail_probabilities(pack_row_struct(docs, "text"), model)
    return scored.filter(col("at_least")[min_grade] >= min_probability).select("row.*")


def extract_hashed_features(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and value of every feature of the texts.

    Words, word shapes and stems each form a unit vector of square-rooted counts. Two additional
    features encode the text's binned length and its type-token ratio.
    """
    words, rows = split_words(texts)
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    shapes = vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.dictionary_encode(shapes)
        shapes = pc.replace_substring_regex(
            shapes.dictionary, pattern, replacement
        ).take(shapes.indices)
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION))
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH)
    n_words = np.bincount(rows, minlength=len(texts))

    feature_groups = []
    for group_id, strings in enumerate((normalized, shapes, stems)):
        flat_indices = np.sort(
            rows * size
            + hash_to_bin(splitmix64(hash_strings(strings), group_id), size)[word_ids]
        )
        run_starts = np.flatnonzero(run_start_mask(flat_indices))
        feature_rows, buckets = np.divmod(flat_indices[run_starts], size)
        counts = np.diff(run_starts, append=len(flat_indices))
        feature_groups.append(
            (feature_rows, buckets, np.sqrt(counts / n_words[feature_rows]))
        )
    length_bin = np.log2(n_words + 1).astype(np.int64)
    diversity_bin = (
        10
        * np.bincount(feature_groups[0][0], minlength=len(texts))
        // np.maximum(n_words, 1)
    )
    for group_id, codes in enumerate(
        (length_bin, length_bin * 11 + diversity_bin), start=len(feature_groups)
    ):
        buckets = hash_to_bin(splitmix64(codes, group_id), size)
        feature_groups.append((np.arange(len(texts)), buckets, np.ones(len(texts))))
    return tuple(map(np.concatenate, zip(*feature_groups)))


def ordinal_loss(
    latent: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. latent scores and thresholds."""
    edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower = edges[grades] - latent
    upper = edges[grades + 1] - latent
    # Express sigmoid(upper) - sigmoid(lower) as a product for numerical stability in the tails.
    gap_factor = -np.expm1(-np.diff(edges))[grades]
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))
    grad_lower = sigmoid(lower) + 1 / gap_factor - 1
    grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
    grad_edges = np.bincount(
        np.append(grades, grades + 1), np.append(grad_lower, grad_upper), len(edges)
    )
    return loss, -(grad_lower + grad_upper), grad_edges[1:-1]


def _with_tail_probabilities(df: DataFrame, model: QualityModel) -> DataFrame:
    weights = model.weights

    def compute_latent_scores(texts: pa.Array) -> pa.Array:
        latent = np.zeros(len(texts))
        for chunk in slice_by_text_size(texts):
            rows, buckets, values = extract_hashed_features(texts[chunk], len(weights))
            latent[chunk] = np.bincount(rows, weights[buckets] * values)
        return pa.array(latent)

    latent = arrow_udf(compute_latent_scores, "double")(sanitize_text("text"))
    tail_probs = (
        1 / (1 + exp(threshold - col("latent"))) for threshold in model.thresholds
    )
    return df.withColumn("latent", latent).withColumn(
        "at_least", array(lit(1.0), *tail_probs)
    )


def _featurize(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows, buckets, values = extract_hashed_features(batch["text"], size)
        order = np.argsort(rows, kind="stable")
        counts = np.bincount(rows)
        yield pa.record_batch(
            {
                "ticket": batch["ticket"],
                "label": batch["label"],
                "buckets": build_list_array(buckets[order].astype(np.int32), counts),
                "values": build_list_array(values[order].astype(np.float32), counts),
            }
        )


def _compute_log_count_ratios(
    batches: Iterable[pa.RecordBatch], n_grades: int, size: int
) -> np.ndarray:
    """Return each bucket's maximum absolute log-count ratio across all grade thresholds."""
    counts = np.zeros(n_grades * size)
    for batch in batches:
        buckets, rows = flatten_lists(batch["buckets"])
        labels = batch["label"].to_numpy().astype(np.int64)
        counts += np.bincount(labels[rows] * size + buckets, minlength=len(counts))
    cum_counts = counts.reshape(n_grades, size).cumsum(axis=0)
    below, total = cum_counts[:-1], cum_counts[-1]
    fraction_below = (below.sum(axis=1, keepdims=True) + 1) / (total.sum() + 2)
    ratios = (below / fraction_below + _PRIOR_PSEUDOCOUNT) / (
        (total - below) / (1 - fraction_below) + _PRIOR_PSEUDOCOUNT
    )
    return np.abs(np.log(ratios)).max(axis=0)


def _fit_ordinal_model(
    examples: pa.Table, n_grades: int, size: int, penalty: float
) -> QualityModel:
    """Fit the weights (in log-count ratio units), the first threshold and the threshold gaps."""
    batches = examples.to_batches(max_chunksize=1024)
    log_count_ratios = _compute_log_count_ratios(batches, n_grades, size)

    def compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [threshold_params[0], *np.logaddexp(0, threshold_params[1:]) + 1e-9]
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights = params[:size]
        threshold_params = params[size:]
        weights = raw_weights * log_count_ratios
        thresholds = compute_thresholds(threshold_params)
        loss, _, grad_thresholds = ordinal_loss(
            np.zeros(n_grades), np.arange(n_grades), thresholds
        )
        loss = loss + penalty * dot(raw_weights, raw_weights) / 2
        grad_weights = np.zeros(size)
        for batch in batches:
            (buckets, rows), values = (
                flatten_lists(batch["buckets"]),
                batch["values"].flatten(),
            )
            latent = np.bincount(rows, weights[buckets] * values.to_numpy(), len(batch))
            batch_loss, grad_latent, batch_grad_thresholds = ordinal_loss(
                latent, batch["label"].to_numpy(), thresholds
            )
            loss = loss + batch_loss
            grad_thresholds = grad_thresholds + batch_grad_thresholds
            grad_weights += np.bincount(
                buckets, grad_latent[rows] * values.to_numpy(), size
            )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, sigmoid(threshold_params[1:])
        )
        return loss, np.append(
            grad_weights * log_count_ratios + penalty * raw_weights,
            grad_threshold_params,
        )

    fitted = minimize(
        compute_loss_and_gradient, np.zeros(size + n_grades - 1), tolerance=1e-6
    )
    return QualityModel(
        fitted[:size] * log_count_ratios,
        tuple(compute_thresholds(fitted[size:]).tolist()),
    )

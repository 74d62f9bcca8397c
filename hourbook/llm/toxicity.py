"""Score documents for toxicity based on the clauses matched by a weighted grammar.

Labelled examples are used to learn additional insults in any language, fit the term and
construction weights, and calibrate a document's total clause weight to a probability. A score
depends only on the document's text.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    exp,
    expr,
    length,
    lit,
    log1p,
    zeroifnull,
)

from hourbook.llm.joins import pack_row_struct, sample_labelled_documents
from hourbook.llm.optimize import dot, minimize, sigmoid
from hourbook.llm.toxicity_grammar import CONSTRUCTION_WEIGHTS, ClauseMatcher
from hourbook.llm.toxicity_lexicon import find_insults, with_sample_weights
from hourbook.llm.words import sanitize_text
from hourbook.sources.storage import materialize

_CLAUSES_SCHEMA = "array<struct<start int, end int, kind string, weight double>>"
_CLAUSE_ARROW_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("kind", pa.string()),
        ("weight", pa.float64()),
    ]
)
_TERM_COUNTS_SCHEMA = (
    "array<struct<term string, constructions array<string>, count int>>"
)
_TERM_COUNT_ARROW_TYPE = pa.struct(
    [
        ("term", pa.string()),
        ("constructions", pa.list_(pa.string())),
        ("count", pa.int32()),
    ]
)

# Characters added to the text length to smooth the density, which very short texts would inflate.
_PADDING = 200

# Precisions of the Gaussian priors on the coefficients and on the log weights.
_COEFFICIENT_PRIOR = 0.1
_WEIGHT_PRIOR = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """``ClauseMatcher`` weights and logistic calibration coefficients.

    The coefficients are the intercept and the slopes of two log1p-transformed features: total
    clause weight, and that weight per thousand characters. The default model covers English and
    requires no labels.
    """

    terms: Mapping[str, float] = field(default_factory=dict)
    constructions: Mapping[str, float] = field(
        default_factory=CONSTRUCTION_WEIGHTS.copy
    )
    coefficients: tuple[float, float, float] = (-3.0, 2.0, 0.6)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the matching document texts.

    Uses the full text of at most ``max_examples`` labelled documents; see
    ``sample_labelled_documents`` for null and duplicate handling. Near-duplicates count as one
    example. Insults are mined and matches counted in Spark, and only the per-example counts are
    collected to fit the weights. Parameters not observed in any example keep their defaults, so
    empty labels yield the default model.
    """
    examples = with_sample_weights(
        materialize(sample_labelled_documents(docs, labels, "toxic", max_examples))
    )
    prior = ToxicityModel(find_insults(examples))
    posterior = _Posterior(
        _count_terms(examples, prior).toArrow().sort_by("doc_id"), prior
    )
    return posterior.model(
        minimize(posterior.loss, posterior.start, 1000, tolerance=1e-10)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and matched ``clauses`` per row, without a shuffle.

    Each clause has zero-based ``start`` and ``end`` code point offsets, a ``kind`` and a
    ``weight``. Texts are never truncated. Texts with no match, including null and empty ones, get
    the same baseline score. Duplicate rows and rows with a null id are scored like any other.
    """
    return _with_toxicity_score(docs.select("doc_id", "text"), model).select(
        "doc_id", "score", "clauses"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score strictly below ``threshold``, keeping all columns.

    Each row is scored independently on its full text, so duplicate rows are kept or dropped
    together and no id is required. Null and empty texts get the baseline score.
    """
    scored = _with_toxicity_score(pack_row_struct(docs, "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _with_toxicity_score(df: DataFrame, model: ToxicityModel) -> DataFrame:
    matcher = ClauseMatcher(model.terms, model.constructions)

    def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [list(matcher.clauses(t.as_py())) for t in texts],
                pa.list_(_CLAUSE_ARROW_TYPE),
            )

    # Marked nondeterministic so the optimizer does not re-evaluate the UDF for each reference.
    clauses = arrow_udf(match_clauses, _CLAUSES_SCHEMA).asNondeterministic()(
        sanitize_text("text")
    )
    weight = aggregate(
        "clauses", lit(0.0), lambda total, clause: total + clause["weight"]
    )
    density = 1000 * weight / (zeroifnull(length("text")) + _PADDING)
    intercept, weight_coef, density_coef = model.coefficients
    logit = intercept + weight_coef * log1p(weight) + density_coef * log1p(density)
    return df.withColumn("clauses", clauses).withColumn("score", 1 / (1 + exp(-logit)))


def _count_terms(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Count each example's matches by term and combination of constructions."""
    matcher = ClauseMatcher(model.terms)

    def count_matches(text: str) -> list[tuple]:
        counts = Counter(
            match for *_, matches in matcher.matches(text) for match in matches
        )
        return [
            (match.term, match.constructions, count) for match, count in counts.items()
        ]

    def count_batch_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [count_matches(text.as_py()) for text in texts],
            pa.list_(_TERM_COUNT_ARROW_TYPE),
        )

    return examples.select(
        "doc_id",
        expr("double(label > 0) as is_toxic"),
        col("share").cast("double"),
        zeroifnull(length("text")).alias("n_chars"),
        arrow_udf(count_batch_matches, _TERM_COUNTS_SCHEMA)(
            sanitize_text("text")
        ).alias("tallies"),
    )


class _Posterior:
    """The maximum a posteriori (MAP) objective, given labelled examples and a prior model.

    The parameter vector holds the coefficients, the log construction weights and the log term
    weights, in that order. The prior model's terms were all mined the same way, so a shared shift
    in their weights is only lightly penalized: rare terms follow the shift of the frequent ones.
    """

    def __init__(self, examples: pa.Table, prior: ToxicityModel):
        self._is_toxic, self._shares = (
            examples[name].to_numpy() for name in ("is_toxic", "share")
        )
        self._per_thousand = 1000 / (examples["n_chars"].to_numpy() + _PADDING)
        term_counts = examples["tallies"].combine_chunks()
        terms, constructions, counts = term_counts.flatten().flatten()
        self._terms = sorted({*prior.terms, *terms.unique().to_pylist()})
        self._counts = counts.to_numpy()
        self._example_of = _parent_indices(term_counts)
        self._term_of = _lookup_indices(terms, self._terms)
        # A term count can have any number of constructions, so flatten them with parent indices.
        self._uses = _lookup_indices(constructions.flatten(), CONSTRUCTION_WEIGHTS)
        self._user_of = _parent_indices(constructions)

        weights = [prior.constructions[name] for name in CONSTRUCTION_WEIGHTS]
        weights += [prior.terms.get(term, 1.0) for term in self._terms]
        sizes = [len(prior.coefficients), len(CONSTRUCTION_WEIGHTS), len(self._terms)]
        self.start = np.concatenate([prior.coefficients, np.log(weights)])
        self._precisions = np.repeat(
            [_COEFFICIENT_PRIOR, _WEIGHT_PRIOR, _WEIGHT_PRIOR], sizes
        )
        self._cuts = np.cumsum(sizes[:-1])
        self._found = self._cuts[-1] + np.flatnonzero(
            [term in prior.terms for term in self._terms]
        )

    def model(self, parameters: np.ndarray) -> ToxicityModel:
        coefficients, constructions, terms = np.split(parameters, self._cuts)
        return ToxicityModel(
            dict(zip(self._terms, np.exp(terms).round(6).tolist())),
            dict(zip(CONSTRUCTION_WEIGHTS, np.exp(constructions).round(6).tolist())),
            tuple(coefficients.round(4).tolist()),
        )

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log posterior and its gradient."""
        (intercept, weight_coef, density_coef), constructions, terms = np.split(
            parameters, self._cuts
        )
        log_factors = np.bincount(
            self._user_of, constructions[self._uses], len(self._counts)
        )
        weighted_counts = self._counts * np.exp(terms[self._term_of] + log_factors)
        weights = np.bincount(self._example_of, weighted_counts, len(self._shares))
        densities = weights * self._per_thousand
        logits = (
            intercept
            + weight_coef * np.log1p(weights)
            + density_coef * np.log1p(densities)
        )
        log_loss = dot(self._shares, np.logaddexp(0, logits) - self._is_toxic * logits)

        errors = self._shares * (sigmoid(logits) - self._is_toxic)
        slopes = weight_coef / (1 + weights) + density_coef * self._per_thousand / (
            1 + densities
        )
        log_weight_grads = (errors * slopes)[self._example_of] * weighted_counts
        gradient = [
            [
                errors.sum(),
                dot(errors, np.log1p(weights)),
                dot(errors, np.log1p(densities)),
            ],
            np.bincount(
                self._uses, log_weight_grads[self._user_of], len(constructions)
            ),
            np.bincount(self._term_of, log_weight_grads, len(terms)),
        ]
        shift = parameters - self.start
        penalty_grad = self._precisions * shift
        penalty_grad[self._found] -= penalty_grad[self._found].sum() / (
            len(self._found) + 1
        )
        return (
            log_loss + dot(penalty_grad, shift) / 2,
            np.concatenate(gradient) + penalty_grad,
        )


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return pc.list_parent_indices(lists).to_numpy()


def _lookup_indices(strings: pa.Array, names: Iterable[str]) -> np.ndarray:
    return pc.index_in(strings, pa.array(list(names), strings.type)).to_numpy()

"""Mine insults in any language by finding words and stems associated with toxic examples."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    endswith,
    exp,
    explode,
    expr,
    lit,
    log,
    lower,
    median,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from hourbook.llm.arrays import build_list_array, slice_by_text_size
from hourbook.llm.sketches import compute_similarity_sketches
from hourbook.llm.toxicity_grammar import (
    STEM_WILDCARD,
    TOKEN_PATTERN,
    build_symbol_lookup,
)
from hourbook.llm.words import sanitize_text, shingle_hashes
from hourbook.operators.joins import join_lookup
from hourbook.sources.storage import materialize, materialize_with_metrics

_STEM_LENGTHS = range(4, 9)
_MIN_PRECISION = 0.6
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
_SCORE_BONUS_PER_LETTER = 0.02

_SKETCH_BINS = 9
_SHINGLE_WORDS = 4


def with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a sample weight, ``share``, that sums to about one over each group of near-duplicates.

    Without it, every harmless word in a heavily duplicated toxic text would look toxic. Group size
    is estimated as the median, across the bins of a small sketch, of the number of examples with
    the same bin value. The examples should be materialized, and must be a bounded sample because
    the weights are broadcast.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bins = np.zeros((len(texts), _SKETCH_BINS), np.uint64)
        for chunk in slice_by_text_size(texts):
            shingles, row_indices = shingle_hashes(texts[chunk], _SHINGLE_WORDS)
            bins[chunk] = compute_similarity_sketches(
                shingles, row_indices, len(texts[chunk]), _SKETCH_BINS
            )
        return build_list_array(
            bins.view(np.int64).ravel(), np.full(len(texts), _SKETCH_BINS)
        )

    sketch_col = arrow_udf(compute_sketches, "array<bigint>").asNondeterministic()(
        sanitize_text("text")
    )
    bins = materialize(
        examples.select("doc_id", posexplode(sketch_col).alias("bin", "value"))
    )
    sample_weights = (
        join_lookup(bins, bins.groupBy("bin", "value").count(), ["value", "bin"])
        .groupBy("doc_id")
        .agg((1 / median("count")).cast("decimal(12,9)").alias("share"))
    )
    return examples.join(broadcast(materialize(sample_weights)), "doc_id")


def find_insults(examples: DataFrame) -> dict[str, float]:
    """Return the terms overrepresented in toxic examples, mapped to their weights.

    ``examples`` has ``text``, ``label`` and ``share`` columns, and every word is considered. A term
    must be the best candidate for two or more toxic occurrences, and that support must exceed half
    its clean count. Its weight is its precision, discounted for the chance of a false discovery
    given the vocabulary size.
    """
    tokens = regexp_extract_all(lower("text"), lit(TOKEN_PATTERN), 0)
    occurrences = examples.select(
        "label", "share", explode(array_distinct(tokens)).alias("word")
    )
    counts = occurrences.groupBy("word").agg(
        expr("sum(if(label > 0, share, 0)) as toxic"),
        expr("sum(if(label > 0, 0, share)) as clean"),
    )
    base_rate = expr("double(sum(toxic) + 1) / double(sum(toxic + clean) + 2)")
    vocabulary, (n_words, base_rate) = materialize_with_metrics(
        counts, count("*"), base_rate
    )
    if not n_words:
        return {}
    confidence = 1 / (1 + exp(math.log(n_words) - col("evidence")))
    supported_terms = (
        _select_best_terms(vocabulary, base_rate)
        .groupBy("term", "clean", (col("precision") * confidence).alias("weight"))
        .agg(F.sum("uses").alias("support"))
        .filter("support > 1.5 and 2 * support > clean")
        .filter(~col("term").isin(*build_symbol_lookup()))
    )
    return dict(sorted(supported_terms.select("term", "weight").collect()))


def _select_best_terms(vocabulary: DataFrame, base_rate: float) -> DataFrame:
    """Select the best significant term (the word or a stem) for each word with toxic ``uses``.

    Shorter stems also match more harmless words, so they need a clearly higher log-likelihood
    ratio to be selected.
    """
    stems = (
        expr(
            f"if(length(word) >= {length}, left(word, {length}) || '{STEM_WILDCARD}', null)"
        )
        for length in _STEM_LENGTHS
    )
    word_terms = vocabulary.withColumn("term", explode(array("word", *stems))).dropna()
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = sum(
        when(
            observed > 0, observed * log(observed / ((toxic + clean) * rate))
        ).otherwise(0.0)
        for observed, rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    candidates = (
        word_terms.groupBy("term")
        .agg(*(F.sum(name).cast("double").alias(name) for name in ("toxic", "clean")))
        .withColumns(
            {"precision": toxic / (toxic + clean + 1), "evidence": log_likelihood_ratio}
        )
        .filter(col("precision") >= max(_MIN_PRECISION, base_rate))
        .filter(col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    effective_length = (
        F.length("term") - endswith("term", lit(STEM_WILDCARD)).cast("int") * 1.5
    )
    score = col("evidence") * (1 + _SCORE_BONUS_PER_LETTER * effective_length)
    toxic_word_terms = word_terms.filter("toxic > 0").selectExpr(
        "word", "toxic as uses", "term"
    )
    return (
        join_lookup(toxic_word_terms, candidates, "term")
        .groupBy("word", "uses")
        .agg(
            F.max(struct(score, "evidence", "term", "precision", "clean")).alias("best")
        )
        .select("uses", "best.*")
    )

"""Keeping the documents that pass two plain rules and are mostly content.

A conditional random field labels the lines of a document as content or boilerplate together, so a
heading between paragraphs stays content, and a sentence inside a menu does not. It sees the shape
of each line and never its vocabulary, so one model serves all languages that put spaces between
words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, try_divide, xxhash64, zeroifnull

from hourbook.llm.arrays import (
    flatten_lists,
    split_batches,
    build_list_array,
    slice_by_text_size,
)
from hourbook.llm.chain_crf import ChainCrf, fit_chain_crf
from hourbook.llm.joins import pack_row_struct, sample_labelled_documents
from hourbook.llm.line_features import FEATURES, compute_text_metrics
from hourbook.llm.words import sanitize_text

# What speaks for a line being content before any label is seen, and how sticky both labels are.
_PRIOR_WEIGHTS = {
    "constant": 0.0,
    "log_words": 0.8,
    "log_word_length": 0.0,
    "is_short": -1.0,
    "ends_sentence": 1.5,
    "is_duplicate": -3.0,
    "with_symbols": -8.0,
    "in_capitals": -5.0,
    "capitalized": -1.5,
    "not_alphabetic": -3.0,
    "piled_punctuation": -5.0,
    "in_repeated_window": -3.0,
    "same_as_previous": -6.0,
}
UNTRAINED_MODEL = ChainCrf(
    tuple(map(_PRIOR_WEIGHTS.get, FEATURES)), ((0.0, -1.5), (-1.5, 0.0))
)

_RUN_LINES = 4
_CHAIN_LINES = 32
_LABELLED_LINES_SCHEMA = (
    "doc_id bigint, line_no bigint, label int, features array<double>"
)
_METRICS_SCHEMA = """
    struct<n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
           n_repeat_words bigint, content_chars bigint, boilerplate_lines array<bigint>>
"""


@dataclass(frozen=True)
class QualityRules:
    """When a document is kept.

    It fails with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of them
    in repeated windows. Otherwise it needs ``min_content_share`` of content.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 5_000,
    max_lines: int = 60_000,
) -> ChainCrf:
    """Learn to label lines from ``labels`` (``doc_id``, ``quality`` 0 or 1) of whole documents.

    Each line takes its document's label. Short runs of lines from good and bad documents are then
    shuffled together into chains, which mix content and boilerplate as a web page does.

    At most ``max_lines`` lines of at most ``max_examples`` documents are used, chosen by hash; see
    ``labelled_sample`` for nulls and repeats. Unless both labels occur, the result is
    ``UNTRAINED``.
    """
    examples = sample_labelled_documents(docs, labels, "quality", max_examples).select(
        col("doc_id").cast("bigint"), "label", sanitize_text("text").alias("text")
    )
    run = xxhash64("doc_id", expr(f"line_no div {_RUN_LINES}"))
    lines = examples.mapInArrow(_featurize_labelled_lines, _LABELLED_LINES_SCHEMA)
    spliced = lines.orderBy(run, "doc_id", "line_no").limit(max_lines).toArrow()
    is_content = (spliced["label"].to_numpy() > 0).astype(np.int64)
    if len(set(is_content)) < 2:
        return UNTRAINED_MODEL
    features = flatten_lists(spliced["features"])[0].reshape(-1, len(FEATURES))
    return fit_chain_crf(
        features, is_content, np.arange(len(spliced)) % _CHAIN_LINES, UNTRAINED_MODEL
    )


def evaluate_documents(
    docs: DataFrame,
    model: ChainCrf = UNTRAINED_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The measures and the verdict of every row, from its whole text and without a shuffle.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that equal an earlier one; ``n_repeat_words``, the words
    in five-word windows that occur more than once; ``base_failed``; ``kept``; ``content_share``,
    the part of ``word_chars`` that is in content lines; and ``boilerplate_lines``, numbered from 0.

    Lines without a word get no label. A null or empty text has no words and no content, and fails.
    A tie between labellings goes to content, and a share right at the limit is kept. Repeated rows
    and rows without an id are judged like any other.
    """
    judged = _apply_quality_rules(docs.select("doc_id", "text"), model, rules)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdict = ["base_failed", "kept", "content_share", "boilerplate_lines"]
    return judged.select("doc_id", *measures, *verdict)


def drop_low_quality(
    docs: DataFrame,
    model: ChainCrf = UNTRAINED_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``judge_documents`` keeps; see there for odd rows."""
    return (
        _apply_quality_rules(pack_row_struct(docs, "text"), model, rules)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    rows: DataFrame, model: ChainCrf, rules: QualityRules
) -> DataFrame:
    repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    has_content = col("content_share") >= rules.min_content_share
    return (
        rows.withColumn("found", _compute_document_metrics(model))
        .select("*", "found.*")
        .withColumn("base_failed", (col("n_words") < rules.min_words) | repeats)
        .withColumn(
            "content_share", zeroifnull(try_divide("content_chars", "word_chars"))
        )
        .withColumn("kept", ~col("base_failed") & has_content)
    )


def _compute_document_metrics(model: ChainCrf) -> Column:
    def label_slice(texts: pa.Array) -> pa.StructArray:
        lines = compute_text_metrics(texts)
        is_content = model.decode(lines.features, lines.rows)
        content = np.bincount(lines.rows, lines.chars * is_content, len(texts)).astype(
            np.int64
        )
        others = np.bincount(lines.rows[~is_content], minlength=len(texts))
        boilerplate = build_list_array(lines.line_numbers[~is_content], others)
        found = {
            **lines.totals,
            "content_chars": content,
            "boilerplate_lines": boilerplate,
        }
        return pa.record_batch(found).to_struct_array()

    def label(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [label_slice(texts[rows]) for rows in slice_by_text_size(texts)]
        )

    # Marked so that the optimizer reads each text once, however often the findings are used.
    return arrow_udf(label, _METRICS_SCHEMA).asNondeterministic()(sanitize_text("text"))


def _featurize_labelled_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = compute_text_metrics(batch["text"])
        widths = np.full(len(lines.rows), len(FEATURES))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(lines.rows),
                "line_no": lines.line_numbers,
                "label": batch["label"].take(lines.rows),
                "features": build_list_array(lines.features.ravel(), widths),
            }
        )

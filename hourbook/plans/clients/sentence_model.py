"""A small language model stored in a DataFrame and sampled using joins.

Each client sentence is split at its midpoint. A new sentence combines a sampled prefix with a
suffix sampled from those that follow the same two words, as in a trigram model. Both are weighted
by their frequency among clients who gave the same score for the same aspect. The model uses every
sentence without truncation, and none are collected to the driver or broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    rtrim,
    split,
    xxhash64,
)

from hourbook.functions.columns import all_not_null
from hourbook.functions.text import clean_answer
from hourbook.operators.frames import create_literal_df
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.ordered import number_rows, hash_block
from hourbook.plans.clients.feedback import SURVEY_KEYS, parse_score, pivot_surveys
from hourbook.sources.storage import materialize

CONTEXT_COLUMNS = ["question_id", "aspect", "score"]

# Fallback phrases by score, used for contexts with no client sentences.
_SCORE_PHRASES = {
    1: ("poor", "it needs a fresh start"),
    2: ("weak", "it needs much more care"),
    3: ("fair", "there is room to do better"),
    4: ("good", "only details need work"),
    5: ("excellent", "please keep it that way"),
}
_FALLBACK_TEMPLATES = {"Q3": "We found the {} {}.", "Q4": "The {} was {}, so {}."}


def fit_sentence_model(answers: DataFrame, aspects: Mapping[str, str]) -> DataFrame:
    """Extract the ``beginning``, ``joint`` and ``ending`` of every sentence in each of its contexts.

    ``joint`` holds up to two trailing words of ``beginning`` and is used to look up endings.
    ``aspects`` maps each scale question to the aspect it rates.
    """
    texts = array(
        *(
            clean_answer(f"{question}.response_value")
            for question in _FALLBACK_TEMPLATES
        )
    )
    scores = array(*(parse_score(f"{question}.response_value") for question in aspects))
    texts = map_from_arrays(lit(list(_FALLBACK_TEMPLATES)), texts)
    scores = map_from_arrays(lit(list(aspects.values())), scores)
    corpus = (
        pivot_surveys(answers, *aspects, *_FALLBACK_TEMPLATES)
        .select("*", explode(texts).alias("question_id", "text"))
        .select("*", explode(scores).alias("aspect", "score"))
        .select(
            *SURVEY_KEYS,
            *CONTEXT_COLUMNS,
            explode(split("text", r"(?<=[.!?])\s+")).alias("sentence"),
        )
        .filter(all_not_null("score") & col("sentence").rlike(r"\p{L}"))
    )
    seen_contexts = corpus.select(*CONTEXT_COLUMNS).distinct()
    fallbacks = _build_fallback_sentences(answers.sparkSession, aspects).join(
        seen_contexts, CONTEXT_COLUMNS, "left_anti"
    )
    words = regexp_extract_all("sentence", lit(r"\S+"), 0)
    return materialize(
        union_by_name([corpus, fallbacks])
        .withColumn("words", words)
        .withColumn("cut", expr("int((size(words) + 1) div 2)"))
        .selectExpr(
            *CONTEXT_COLUMNS,
            f"xxhash64({', '.join(SURVEY_KEYS)}, sentence) as ticket",
            "array_join(slice(words, 1, cut), ' ') as beginning",
            "array_join(slice(words, greatest(cut - 1, 1), least(cut, 2)), ' ') as joint",
            "array_join(slice(words, cut + 1, size(words)), ' ') as ending",
        )
    )


def sample_sentences(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add a sampled ``sentence`` to rows that have ``CONTEXT_COLUMNS`` and a ``sampling_seed``."""
    with_prefix = _sample_parts(
        requests, model, CONTEXT_COLUMNS, ["beginning", "joint"]
    )
    with_suffix = _sample_parts(
        with_prefix, model, [*CONTEXT_COLUMNS, "joint"], ["ending"]
    )
    sentence = rtrim(concat_ws(" ", "beginning", "ending"))
    return with_suffix.select(*requests.columns, sentence.alias("sentence"))


def _sample_parts(
    requests: DataFrame,
    model: DataFrame,
    context_cols: Sequence[str],
    part_cols: Sequence[str],
) -> DataFrame:
    """Number the candidates in each context and join each request to one by a sampled index."""
    candidates = model.select(*context_cols, "ticket", *part_cols)
    numbered = number_rows(
        candidates, "pick", ["ticket", *part_cols], context_cols, hash_block("ticket")
    )
    sample_index = pmod(xxhash64("sampling_seed", *context_cols), col("count")) + 1
    with_index = join_lookup(
        requests, candidates.groupBy(*context_cols).count(), context_cols
    ).withColumn("pick", sample_index)
    return join_lookup(with_index, numbered, ["pick", *context_cols]).select(
        *requests.columns, *part_cols
    )


def _build_fallback_sentences(
    spark: SparkSession, aspects: Mapping[str, str]
) -> DataFrame:
    sentences = [
        (question, aspect, score, template.format(aspect, *phrases))
        for question, template in _FALLBACK_TEMPLATES.items()
        for aspect in aspects.values()
        for score, phrases in _SCORE_PHRASES.items()
    ]
    schema = "question_id string, aspect string, score int, sentence string"
    return create_literal_df(spark, sentences, schema)

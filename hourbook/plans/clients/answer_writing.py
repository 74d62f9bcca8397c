"""Generate synthetic free-text survey answers with batch language model inference on the executors.

Supports any model that returns one text per prompt in a batch. If no model is provided, the job
falls back to a sentence model fitted in Spark on real client answers.
"""

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    when,
)

from hourbook import policy
from hourbook.functions.columns import explode_literals, map_lookup
from hourbook.functions.draws import Draws
from hourbook.functions.text import clean_answer
from hourbook.plans.clients.feedback import QUESTIONS, parse_score, pivot_surveys
from hourbook.plans.clients.sentence_model import sample_sentences, fit_sentence_model
from hourbook.policy import SEED
from hourbook.sources.firm import Firm, Source

# A generator answers a batch of ``build_feedback_prompts`` rows. A loader creates one per task.
TextGenerator = Callable[[pd.DataFrame], Iterable[str]]
ModelLoader = Callable[[], TextGenerator]

# Answer tones, each mapped to its opening phrase.
TONES = {
    "Casual": "Hey there.",
    "Enthusiastic": "What a ride!",
    "Sympathetic": "We know it was not easy.",
    "Inquisitive": "May we ask how this compares?",
    "Humorous": "Well, we all survived.",
    "Skeptical": "We had our doubts.",
    "Optimistic": "Better things lie ahead.",
    "Pessimistic": "We do not expect miracles.",
    "Authoritative": "Let us be clear.",
    "Reflective": "We have given this some thought.",
    "Urgent": "Please read this today.",
    "Encouraging": "Keep going.",
}
# Sampling probability of each score, used for projects with no client score.
SCORE_SHARES = {1: 0.05, 2: 0.05, 3: 0.2, 4: 0.4, 5: 0.3}

_ANSWER_COLUMNS = {"Q3": "liked_best", "Q4": "to_improve"}
_SCORE_COLUMNS = {"Q1": "outcome_score", "Q2": "communication_score"}
_PROMPT_TEMPLATE = (
    "You speak for a company whose consulting project has just ended. It gave the outcome %d of 5"
    " and the communication %d of 5. Tone: %s. In one or two plain sentences, answer: %s"
)


def feedback_text_generation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = SEED,
    load_model: ModelLoader | None = None,
) -> DataFrame:
    """Generate both free-text answers for each completed project, based on its scores and a tone.

    The answers are synthetic and intended for demos and load tests. They are written to
    ``synthetic_feedback`` and never mixed with real answers.
    """
    firm = Firm(spark, source, output)
    answers = firm.read("survey_answer")
    prompts = build_feedback_prompts(firm.read("project"), answers, seed)
    generated = (
        _run_inference(prompts, load_model)
        if load_model
        else _compose_answers(prompts, answers)
    )

    def pivot_answer(question: str) -> Column:
        return F.max(when(col("question_id") == question, clean_answer("answer")))

    feedback = generated.groupBy("project_id", *_SCORE_COLUMNS.values(), "tone").agg(
        *(
            pivot_answer(question).alias(name)
            for question, name in _ANSWER_COLUMNS.items()
        )
    )
    return firm.write("synthetic_feedback", feedback)


def build_feedback_prompts(
    projects: DataFrame, answers: DataFrame, seed: int
) -> DataFrame:
    """Build a ``prompt`` and a ``sampling_seed`` per completed project and free-text question.

    Each score is the rounded mean of the client's scores, or is sampled if there are none.
    """
    draws = Draws(seed, "project_id")
    mean_scores = (
        pivot_surveys(answers, *_SCORE_COLUMNS)
        .groupBy("project_id")
        .agg(
            *(
                avg(parse_score(f"{q}.response_value")).alias(name)
                for q, name in _SCORE_COLUMNS.items()
            )
        )
    )
    scores = [
        coalesce(F.round(name).cast("int"), draws.weighted(name, SCORE_SHARES)).alias(
            name
        )
        for name in _SCORE_COLUMNS.values()
    ]
    question_text = map_lookup(
        "question_id",
        {question: QUESTIONS[question][1] for question in _ANSWER_COLUMNS},
    )
    return (
        projects.where(col("project_status") == policy.COMPLETED)
        .join(mean_scores, "project_id", "left")
        .select("project_id", *scores, draws.one_of("tone", TONES).alias("tone"))
        .withColumn("question_id", explode_literals(_ANSWER_COLUMNS))
        .withColumn(
            "prompt",
            format_string(
                _PROMPT_TEMPLATE, *_SCORE_COLUMNS.values(), "tone", question_text
            ),
        )
        .withColumn("sampling_seed", draws.at("question_id").ticket("words"))
    )


def _run_inference(prompts: DataFrame, load_model: ModelLoader) -> DataFrame:
    """Add an ``answer`` column using batch inference, loading the model once per task."""

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = load_model()
        for batch in batches:
            yield batch.assign(answer=list(generate(batch)))

    # Prompts are small but inference is slow, so repartition evenly regardless of data size.
    repartitioned = prompts.repartition(
        prompts.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInPandas(
        predict_batches, prompts.withColumn("answer", expr("string(null)")).schema
    )


def _compose_answers(prompts: DataFrame, answers: DataFrame) -> DataFrame:
    """Add an ``answer``: the tone's opening phrase plus one sentence per score, deduplicated."""
    aspects = {
        question: name.removesuffix("_score")
        for question, name in _SCORE_COLUMNS.items()
    }
    scores = map_from_arrays(
        lit(list(aspects.values())), array(*_SCORE_COLUMNS.values())
    )
    prompt_metadata = prompts.drop("prompt")
    requests = prompt_metadata.select(
        "*", posexplode(scores).alias("place", "aspect", "score")
    )
    sentences = sort_array(collect_list(struct("place", "sentence")))["sentence"]
    return (
        sample_sentences(requests, fit_sentence_model(answers, aspects))
        .groupBy(*prompt_metadata.columns)
        .agg(
            concat_ws(" ", map_lookup("tone", TONES), array_distinct(sentences)).alias(
                "answer"
            )
        )
    )

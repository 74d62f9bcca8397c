"""Convert survey answers between flat rows and nested documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from hourbook import policy
from hourbook.functions.columns import ColumnLike, as_column, map_lookup, all_not_null
from hourbook.functions.text import clean_answer
from hourbook.operators.joins import join_lookup
from hourbook.sources.files import read_json, write_json
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

SURVEY_KEYS = ["project_id", "response_id"]

# Maps each question ID to its response type and question text.
QUESTIONS = {
    "Q1": ("scale", "How would you rate what the project achieved?"),
    "Q2": ("scale", "How well did we keep you informed?"),
    "Q3": ("text", "Which part of our work did you value most?"),
    "Q4": ("text", "What should we do differently next time?"),
}

ANSWER_LOG_SCHEMA = """
    project_id bigint, response_id string,
    responses array<struct<question_id: string, response_value: string>>
"""


def feedback_documents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the surveys of completed projects, with validated scores and cleaned text.

    Each survey is also written to ``feedback_documents`` as a JSON document with its answers in
    question order, overwriting any existing documents.
    """
    firm = Firm(spark, source, output)
    completed = firm.read("project").filter(col("project_status") == policy.COMPLETED)
    feedback = materialize(
        join_lookup(
            pivot_surveys(firm.read("survey_answer"), *QUESTIONS),
            completed,
            "project_id",
        ).select(
            *SURVEY_KEYS,
            "client_id",
            col("actual_end_date").cast("string").alias("survey_date"),
            parse_score("Q1.response_value").alias("outcome_score"),
            parse_score("Q2.response_value").alias("communication_score"),
            survey_score().alias("overall_satisfaction"),
            clean_answer("Q3.response_value").alias("liked_best"),
            clean_answer("Q4.response_value").alias("to_improve"),
        )
    )
    answer_cols = ["outcome_score", "communication_score", "liked_best", "to_improve"]
    responses = (
        struct(
            lit(question).alias("question_id"),
            lit(question_text).alias("question_text"),
            lit(response_type).alias("response_type"),
            col(answer_col).cast("string").alias("response_value"),
        )
        for answer_col, (question, (response_type, question_text)) in zip(
            answer_cols, QUESTIONS.items(), strict=True
        )
    )
    documents = feedback.withColumn("responses", array(*responses)).drop(*answer_cols)
    write_json(documents, firm.path("feedback_documents"))
    return feedback


def feedback_flatten(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Archive all surveys and their revisions to ``answer_log``, then read and flatten the log."""
    firm = Firm(spark, source, output)
    write_json(nest_answers(firm.read("survey_answer")), firm.path("answer_log"))
    return flatten_answers(read_json(spark, firm.path("answer_log"), ANSWER_LOG_SCHEMA))


def nest_answers(answers: DataFrame) -> DataFrame:
    """Return one row per survey, with a ``responses`` array in arrival order.

    Redelivered rows are deduplicated first, so no group is larger than its output document.
    """
    answer_cols = ["recorded_at", "answer_id", "question_id", "response_value"]
    sorted_answers = sort_array(collect_list(struct(*answer_cols)))
    responses = transform(
        sorted_answers, lambda item: item.dropFields("recorded_at", "answer_id")
    )
    deduplicated = answers.filter(all_not_null(*SURVEY_KEYS)).distinct()
    return deduplicated.groupBy(*SURVEY_KEYS).agg(responses.alias("responses"))


def flatten_answers(documents: DataFrame) -> DataFrame:
    """Explode ``responses`` into rows numbered from 1, with the response type and any valid score."""
    response_types = {
        question: response_type for question, (response_type, _) in QUESTIONS.items()
    }
    response_type = map_lookup("answer.question_id", response_types, "unknown")
    return documents.select(
        *SURVEY_KEYS, posexplode("responses").alias("at", "answer")
    ).select(
        *SURVEY_KEYS,
        (col("at") + 1).alias("answer_no"),
        "answer.question_id",
        response_type.alias("response_type"),
        "answer.response_value",
        when(response_type == "scale", parse_score("answer.response_value")).alias(
            "score"
        ),
    )


def pivot_surveys(answers: DataFrame, *questions: str) -> DataFrame:
    """Pivot answers to one row per survey, with a column named after each question.

    Keeps the latest answer, even if invalid. This is a plain aggregation, so it supports streaming.
    """
    answer = struct("recorded_at", "answer_id", "response_value")
    question = col("question_id")
    return (
        answers.filter(all_not_null(*SURVEY_KEYS) & question.isin(*questions))
        .groupBy(*SURVEY_KEYS)
        .agg(*(F.max(when(question == name, answer)).alias(name) for name in questions))
    )


def parse_score(value: ColumnLike) -> Column:
    """Parse an answer as an integer, returning null unless it is exactly one digit from 1 to 5."""
    value = as_column(value)
    return when(value.isin(*"12345"), value.try_cast("int"))


def survey_score() -> Column:
    """Return the mean of a survey's two scale answers, or null unless both are valid."""
    total = parse_score("Q1.response_value") + parse_score("Q2.response_value")
    return (total / 2).cast("decimal(2,1)")

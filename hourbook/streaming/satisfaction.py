"""Streaming aggregation of survey answers into client satisfaction scores per project."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from hourbook.operators.joins import build_key_prefilter
from hourbook.plans.clients.feedback import SURVEY_KEYS, survey_score, pivot_surveys
from hourbook.sources.firm import Firm
from hourbook.sources.tables import LayeredTable
from hourbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_termination,
    latest_batch_aggregates,
    read_stream,
    start,
)

_RATING_QUESTIONS = ("Q1", "Q2")
_PROJECT_SCORES_SCHEMA = """
    project_id bigint, survey_count bigint, mean_score double, lowest_score decimal(2,1),
    batch_id bigint
"""


def stream_survey_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``project_scores`` from each survey's two rating answers.

    ``scale_answers`` stores each survey's latest answer to both questions. A revised answer can
    lower or remove a score, so affected projects are re-aggregated from that table.
    """
    firm = Firm(spark, source, output)
    stream = read_stream(spark, source, "survey_answer", pace)
    latest_answer_aggregates = [
        F.max(question).alias(question) for question in _RATING_QUESTIONS
    ]
    survey_schema = pivot_surveys(stream, *_RATING_QUESTIONS).schema
    answers_table = firm.layered_table(
        "scale_answers", survey_schema, SURVEY_KEYS, latest_answer_aggregates
    )
    metrics = {
        "survey_count": count("score"),
        "mean_score": avg(col("score").cast("double")),
        "lowest_score": F.min("score"),
    }
    keys = ["project_id"]
    scores_table = _open_project_scores_table(firm)

    def process_batch(answers: DataFrame, batch_id: int) -> None:
        answers_table.add(pivot_surveys(answers, *_RATING_QUESTIONS), batch_id)
        affected_keys = (
            answers.filter(col("question_id").isin(*_RATING_QUESTIONS))
            .select(*keys)
            .distinct()
        )
        project_scores = (
            answers_table.read(build_key_prefilter(affected_keys, *keys))
            .withColumn("score", survey_score())
            .groupBy(*keys)
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .join(affected_keys, keys, "left_semi")
        )
        scores_table.add(project_scores.withColumn("batch_id", lit(batch_id)), batch_id)

    await_termination(
        start(stream, process_batch, firm.path("checkpoints/survey_scores"), pace)
    )
    return read_survey_scores(spark, firm.output)


def read_survey_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest ``stream_survey_scores`` results for projects with a scored survey."""
    scores = _open_project_scores_table(Firm.of_output(spark, output)).read()
    return scores.filter("survey_count > 0").drop("batch_id")


def _open_project_scores_table(firm: Firm) -> LayeredTable:
    aggregates = latest_batch_aggregates("survey_count", "mean_score", "lowest_score")
    return firm.layered_table(
        "project_scores", _PROJECT_SCORES_SCHEMA, ["project_id"], aggregates
    )

"""Client satisfaction prediction from free-text survey responses."""

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, concat_ws, count, lit, to_date

from hourbook.functions.columns import clamp, all_not_null
from hourbook.functions.text import words
from hourbook.plans.clients.feedback import SURVEY_KEYS, parse_score, pivot_surveys
from hourbook.policy import AS_OF
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

HOLDOUT_START = date(AS_OF.year, 7, 1)

_NEUTRAL_SCORE = 3.0


def feedback_score_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    held_out_from: date = HOLDOUT_START,
    hash_buckets: int = 1 << 16,
) -> DataFrame:
    """Predict outcome scores from text alone for surveys recorded on or after ``held_out_from``.

    Trains a ridge regression on hashed bag-of-words features from earlier surveys. The RMSE of the
    model and of a training-mean baseline are written to ``score_model_quality``.
    """
    firm = Firm(spark, source, output)
    dataset = materialize(
        pivot_surveys(firm.read("survey_answer"), "Q1", "Q3", "Q4")
        .filter("Q3.response_value != '' or Q4.response_value != ''")
        .select(
            *SURVEY_KEYS,
            parse_score("Q1.response_value").alias("outcome_score"),
            (to_date("Q1.recorded_at") >= held_out_from).alias("is_held_out"),
            words(concat_ws(" ", "Q3.response_value", "Q4.response_value")).alias(
                "words"
            ),
        )
        .filter(all_not_null("outcome_score"))
    )
    train_df = dataset.filter("not is_held_out")
    holdout_df = dataset.filter("is_held_out")
    mean_score_expr = coalesce(avg("outcome_score"), lit(_NEUTRAL_SCORE))
    train_count, mean_score = train_df.agg(count("*"), mean_score_expr).first()
    if train_count:
        regression = LinearRegression(
            labelCol="outcome_score",
            solver="l-bfgs",
            regParam=1 / train_count,
            standardization=False,
        )
        model = regression.fit(_vectorize_text(train_df, hash_buckets))
        predictions = model.transform(_vectorize_text(holdout_df, hash_buckets))
    else:
        predictions = holdout_df.withColumn("prediction", lit(mean_score))
    predicted_score = F.round(clamp("prediction", 1.0, 5.0), 4)
    result = predictions.select(
        *SURVEY_KEYS, "outcome_score", predicted_score.alias("predicted_score")
    )
    metrics = result.selectExpr(
        "count(*) as surveys",
        "sqrt(avg(pow(predicted_score - outcome_score, 2))) as model_error",
        f"sqrt(avg(pow({mean_score}D - outcome_score, 2))) as mean_error",
    )
    firm.write("score_model_quality", metrics)
    return result


def _vectorize_text(df: DataFrame, hash_buckets: int) -> DataFrame:
    """Add binary bag-of-words features, L2-normalized so long answers do not outweigh short ones."""
    hashing_tf = HashingTF(
        numFeatures=hash_buckets, binary=True, inputCol="words", outputCol="occurs"
    )
    return Normalizer(inputCol="occurs", outputCol="features").transform(
        hashing_tf.transform(df)
    )

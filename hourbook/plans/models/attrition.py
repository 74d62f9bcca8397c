"""Employee attrition risk prediction."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    try_divide,
    when,
)

from hourbook import policy
from hourbook.functions.columns import clamp, holds
from hourbook.plans.workforce.staff import (
    get_year_end_snapshots,
    is_exit,
    build_title_timeline,
)
from hourbook.policy import AS_OF, FOUNDING_YEAR
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

# Selected by backward elimination, validating on each of the last three training years.
_FEATURES = ["title", "years_in_role", "was_promoted", "had_raise", "raise_over_usual"]


def attrition_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_year: int = FOUNDING_YEAR + 1,
    held_out_year: int = AS_OF.year,
) -> DataFrame:
    """Predict each employee's probability of resigning in the holdout year.

    Trains a logistic regression on earlier years, using features as of each prior year-end.
    End dates are excluded to prevent target leakage. Holdout metrics are written to
    ``attrition_model_quality``.
    """
    firm = Firm(spark, source, output)
    dataset = materialize(_build_staff_year_features(firm, first_year, held_out_year))
    is_holdout = col("year") == held_out_year
    predictions = _predict_attrition_risk(
        dataset.filter(~is_holdout), dataset.filter(is_holdout)
    ).select("consultant_id", "resigned", F.round("risk", 8).alias("risk"))
    labeled_predictions = predictions.withColumn(
        "label", col("resigned").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        labeled_predictions
    )
    metrics = labeled_predictions.agg(
        count("*").alias("staff"),
        avg("label").alias("resigned_share"),
        avg("risk").alias("mean_risk"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
    firm.write("attrition_model_quality", metrics)
    return predictions


def _build_staff_year_features(
    firm: Firm, first_year: int, last_year: int
) -> DataFrame:
    """Build one row of features and label per consultant employed at the start of each year."""
    history = firm.read("title_history").drop("end_date")
    career_window = Window.partitionBy("consultant_id").orderBy("start_date")
    role_start = when(
        col("event_type").isin(policy.HIRE, policy.PROMOTION), col("start_date")
    )
    enriched_timeline = build_title_timeline(history).withColumns(
        {
            "role_start": coalesce(
                F.max(role_start).over(career_window),
                F.min("start_date").over(career_window),
            ),
            "raise": try_divide("salary", lag("salary").over(career_window)) - 1,
        }
    )
    resignations = (
        history.filter(col("event_type") == policy.ATTRITION)
        .selectExpr("consultant_id", "year(start_date) as year", "true as resigned")
        .distinct()
    )
    min_raise, max_raise = map(float, policy.YEARLY_RAISE_RANGE)
    had_raise = holds(col("raise").between(min_raise / 2, max_raise + min_raise / 2))
    centered_raise_pct = (
        clamp("raise", min_raise, max_raise) - (min_raise + max_raise) / 2
    ) * 100
    return (
        get_year_end_snapshots(enriched_timeline, first_year - 1, last_year - 1)
        .filter(~is_exit())
        .withColumn("year", col("year") + 1)
        .join(resignations, ["consultant_id", "year"], "left")
        .select(
            "consultant_id",
            "year",
            holds(col("resigned")).alias("resigned"),
            clamp("title_level", min(policy.TITLES), max(policy.TITLES)).alias("title"),
            clamp(expr("year - year(role_start)"), 0, 6).alias("years_in_role"),
            holds(col("event_type") == policy.PROMOTION).alias("was_promoted"),
            had_raise.alias("had_raise"),
            when(had_raise, F.round(centered_raise_pct, 1))
            .otherwise(0)
            .alias("raise_over_usual"),
        )
    )


def _predict_attrition_risk(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Fit the attrition model and score the holdout set.

    The features have low cardinality, so training uses one weighted row per feature combination
    instead of individual employee rows.
    """
    grouped_counts = materialize(
        train_df.groupBy(*_FEATURES).agg(
            count("*").alias("people"), count_if("resigned").alias("leavers")
        )
    )
    train_count, resigned_count = (
        total or 0
        for total in grouped_counts.groupBy().sum("people", "leavers").first()
    )
    if resigned_count in (0, train_count):
        return holdout_df.withColumn(
            "risk", lit((resigned_count + 0.5) / (train_count + 1))
        )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="people", regParam=0.01, predictionCol="risk"
    )
    model = regression.fit(
        assembler.transform(
            grouped_counts.withColumn("label", expr("leavers / people"))
        )
    )
    return model.transform(assembler.transform(holdout_df))

"""Project effort prediction, in hours."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, log

from hourbook import policy
from hourbook.functions.columns import clamp, holds, all_not_null
from hourbook.functions.exact import to_hours
from hourbook.plans.projects.planning import planned_days
from hourbook.plans.timesheets.reports import with_hours_worked
from hourbook.policy import AS_OF
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

HOLDOUT_START = date(AS_OF.year, 1, 1)

# Divided by the training row count, so coefficients shrink more when there are few projects.
_REGULARIZATION_STRENGTH = 2.0


def project_effort_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    held_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Predict actual hours for projects completed on or after ``held_out_from``.

    Trains a ridge regression on earlier projects to predict log(actual / planned hours), using
    only features available before a project starts. The errors of the model and the planned-hours
    baseline are written to ``effort_model_quality``.
    """
    firm = Firm(spark, source, output)
    # Clip the label to limit the influence of outliers such as abandoned or misbooked projects.
    log_overrun = clamp(log(col("actual_hours") / col("planned_hours")), -0.5, 0.7)
    dataset = materialize(_load_completed_projects(firm)).withColumn(
        "features", _build_features()
    )
    is_holdout = col("actual_end_date") >= held_out_from
    train_df = dataset.filter(~is_holdout)
    holdout_df = dataset.filter(is_holdout)

    if train_count := train_df.count():
        regression = LinearRegression(
            solver="normal", regParam=_REGULARIZATION_STRENGTH / train_count
        )
        predictions = regression.fit(
            train_df.withColumn("label", log_overrun)
        ).transform(holdout_df)
    else:
        predictions = holdout_df.withColumn("prediction", lit(0.0))
    predicted_hours = col("planned_hours") * exp(clamp("prediction", -1, 1))
    result = predictions.select(
        "project_id",
        "planned_hours",
        "actual_hours",
        F.round(predicted_hours, 3).alias("predicted_hours"),
    )
    metrics = result.selectExpr(
        "count(*) as projects",
        "avg(abs(predicted_hours / actual_hours - 1)) as model_error",
        "avg(abs(double(planned_hours) / actual_hours - 1)) as plan_error",
    )
    firm.write("effort_model_quality", metrics)
    return result


def _load_completed_projects(firm: Firm) -> DataFrame:
    project_hours = (
        with_hours_worked(firm.read("deliverable"), firm.read("timesheet"))
        .groupBy("project_id")
        .agg(to_hours(F.sum("worked")).alias("actual_hours"))
    )
    return (
        firm.read("project")
        .filter(
            (col("project_status") == policy.COMPLETED)
            & all_not_null("actual_end_date")
        )
        .join(project_hours, "project_id")
        .filter("planned_hours > 0 and actual_hours > 0")
    )


def _build_features() -> Column:
    """Build the feature vector.

    Features were selected by backward elimination, validating on each of the last three training
    months.
    """
    features = [
        *(
            holds(col("project_type") == project_type)
            for project_type in policy.PROJECT_TYPE_SHARES
        ),
        *(holds(col("unit_code") == unit) for unit in policy.UNITS),
        clamp(planned_days(), 0, 400),
        log("planned_hours"),
    ]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))

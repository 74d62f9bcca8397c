"""Approximate statistics using mergeable sketches, whose size does not grow with the row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from hourbook.functions.columns import all_not_null
from hourbook.functions.dates import trunc_to_month, year_month
from hourbook.operators.joins import join_lookup
from hourbook.plans.timesheets.reports import (
    filter_complete_lines,
    aggregate_daily_hours,
)
from hourbook.sources.firm import Firm, Source

# Exact up to 2**14 distinct consultants, with a standard error of 0.8% above that.
_SKETCH_SIZE_LOG2 = 14
# Quantiles have a relative rank error of at most 1 / 2000.
_QUANTILE_ACCURACY = 2000


def approx_active_consultants(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of active consultants per unit, by month and by year.

    Yearly sketches are unions of the monthly sketches, so the timesheet is scanned only once.
    """
    firm = Firm(spark, source)
    line_counts = (
        filter_complete_lines(firm.read("timesheet"))
        .filter("hours_worked > 0")
        .groupBy(
            "deliverable_id",
            "consultant_id",
            trunc_to_month("work_date").alias("month"),
        )
        .count()
    )
    unit_lookup = join_lookup(
        firm.read("deliverable").select("deliverable_id", "project_id"),
        firm.read("project")
        .select("project_id", "unit_code")
        .filter(all_not_null("unit_code")),
        "project_id",
    )
    # Hash the IDs first because theta sketches ignore empty strings.
    consultant_sketch = theta_sketch_agg(xxhash64("consultant_id"), _SKETCH_SIZE_LOG2)
    periods = array(year_month("month"), date_format("month", "yyyy"))
    distinct_estimate = theta_sketch_estimate(
        theta_union_agg("people", _SKETCH_SIZE_LOG2)
    )
    return (
        join_lookup(line_counts, unit_lookup, "deliverable_id")
        .groupBy("unit_code", "month")
        .agg(F.sum("count").alias("lines"), consultant_sketch.alias("people"))
        .withColumn("period_label", explode(periods))
        .groupBy("unit_code", "period_label")
        .agg(
            F.sum("lines").alias("line_count"),
            distinct_estimate.alias("active_consultants"),
        )
    )


def approx_daily_hours_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 of consultants' daily hours for each month."""
    probabilities = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    quantiles = percentile_approx(
        "total_hours", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        aggregate_daily_hours(Firm(spark, source).read("timesheet"))
        .groupBy(trunc_to_month("work_date").alias("month_start"))
        .agg(
            count("*").alias("person_days"),
            F.max("total_hours").alias("max_hours"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )

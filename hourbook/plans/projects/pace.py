"""Project work pace, measured at each timesheet line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hourbook.functions.columns import all_not_null
from hourbook.functions.exact import tenths_to_hours, hours_to_tenths
from hourbook.operators.joins import join_lookup
from hourbook.operators.recurrences import Recurrence, solve_linear_recurrences
from hourbook.sources.firm import Firm, Source

_MICROSECONDS_PER_DAY = 86_400 * 10**6


def project_work_pace(
    spark: SparkSession, source: Source, half_life_days: float = 30
) -> DataFrame:
    """Compute each project's exponentially decayed sum of hours after every timesheet line.

    ``carried_hours`` accumulates the project's lines with positive hours in recording order,
    halving their weight every ``half_life_days``. ``running_hours`` is the unweighted running total.
    """
    if half_life_days <= 0:
        raise ValueError("The half-life must be positive.")
    firm = Firm(spark, source)
    deliverables = firm.read("deliverable").filter(all_not_null("project_id"))
    lines = join_lookup(
        firm.read("timesheet").filter("hours_worked > 0"),
        deliverables,
        "deliverable_id",
    )
    half_life_micros = half_life_days * _MICROSECONDS_PER_DAY
    running_totals = solve_linear_recurrences(
        lines.select("timesheet_id", "project_id", "recorded_at", "hours_worked"),
        {
            "carried_hours": Recurrence("hours_worked", 0.5, half_life_micros),
            "running_tenths": Recurrence(hours_to_tenths("hours_worked")),
        },
        order=["recorded_at", "timesheet_id"],
        by=["project_id"],
        clock=expr(
            "timestampdiff(microsecond, timestamp_ntz'1970-01-01', recorded_at)"
        ),
    )
    running_hours = tenths_to_hours("running_tenths").alias("running_hours")
    return running_totals.select(
        "timesheet_id", "project_id", "carried_hours", running_hours
    )

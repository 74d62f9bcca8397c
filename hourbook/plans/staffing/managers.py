"""Manager capacity and shortlists for new projects."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    last_day,
    least,
    row_number,
    zeroifnull,
)

from hourbook import policy
from hourbook.functions.columns import at_least, clamp_upper, all_not_null
from hourbook.functions.dates import trunc_to_month, month_sequence
from hourbook.operators.joins import union_by_name
from hourbook.plans.staffing.workload import spare_capacity, compute_staff_load
from hourbook.plans.workforce.staff import (
    is_exit,
    unit_or_default,
    build_title_timeline,
)
from hourbook.policy import AS_OF, REPORTING_START
from hourbook.sources.firm import Firm, Source


def manager_capacity(
    spark: SparkSession,
    source: Source,
    since: date = REPORTING_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare each month's planned project starts with spare manager capacity at month start."""
    firm = Firm(spark, source)
    first_month = since.replace(day=1)

    def explode_month_starts(start_col: str, end_col: str) -> Column:
        earliest_month = date_add(last_day(date_sub(start_col, 1)), 1)
        month_starts = month_sequence(
            at_least(earliest_month, first_month), clamp_upper(end_col, as_of)
        )
        return explode(month_starts).alias("month_start")

    monthly_loads = (
        firm.read("project_team")
        .filter(all_not_null("start_date"))
        .select("consultant_id", explode_month_starts("start_date", "end_date"))
        .groupBy("consultant_id", "month_start")
        .agg(count("*").alias("load"))
    )
    managers = (
        build_title_timeline(firm.read("title_history"))
        .filter(can_manage() & ~is_exit())
        .withColumn("last_day", date_sub("superseded_on", 1))
        .select(
            "consultant_id",
            "title_level",
            explode_month_starts("start_date", "last_day"),
        )
        .join(monthly_loads, ["consultant_id", "month_start"], "left")
        .fillna({"load": 0})
    )
    project_starts = firm.read("project").select(
        "project_id", trunc_to_month("planned_start_date").alias("month_start")
    )
    months = spark.range(1).select(
        explode(month_sequence(since, as_of)).alias("month_start")
    )
    return (
        union_by_name(
            [
                months,
                managers,
                project_starts.filter(col("month_start").between(first_month, as_of)),
            ]
        )
        .groupBy("month_start")
        .agg(
            count("consultant_id").alias("manager_count"),
            F.sum(zeroifnull("load")).alias("total_load"),
            F.sum(at_least(spare_capacity())).alias("spare_capacity"),
            count("project_id").alias("planned_starts"),
        )
        .withColumn("adjusted_target", least("planned_starts", "spare_capacity"))
    )


def manager_shortlist(
    spark: SparkSession, source: Source, as_of: date = AS_OF, length: int = 5
) -> DataFrame:
    """Shortlist each unit's least loaded eligible managers, with the headcount each may lead."""
    firm = Firm(spark, source)
    staff = compute_staff_load(
        firm.read("title_history"), firm.read("project_team"), as_of
    ).join(
        firm.read("consultant").select("consultant_id", unit_or_default()),
        "consultant_id",
    )
    unit_window = Window.partitionBy("unit_code")
    # A running total counts the staff at or below each title level without a self-join.
    title_window = unit_window.orderBy("title_level")
    eligible_counts = staff.groupBy("unit_code", "title_level").agg(
        (F.sum(count("*")).over(title_window) - 1).alias("eligible_staff")
    )
    rank_window = unit_window.orderBy("load", desc("title_level"), "consultant_id")
    return (
        staff.filter(can_manage() & (col("spare") > 0))
        .withColumn("shortlist_no", row_number().over(rank_window))
        .filter(col("shortlist_no") <= length)
        .join(eligible_counts, ["unit_code", "title_level"])
        .selectExpr(
            "unit_code",
            "shortlist_no",
            "consultant_id",
            "title_level",
            "load as active_projects",
            "eligible_staff",
        )
    )


def can_manage() -> Column:
    """Return whether ``title_level`` is high enough to manage a project."""
    return col("title_level").between(policy.MIN_MANAGER_TITLE, max(policy.TITLES))

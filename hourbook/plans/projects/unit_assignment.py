"""Assignment of pending projects to business units in proportion to headcount."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, element_at, lit, struct, year

from hourbook import policy
from hourbook.functions.columns import holds, all_not_null
from hourbook.operators.apportionment import apportion_sequentially
from hourbook.operators.joins import union_by_name
from hourbook.operators.ordered import id_block, number_rows
from hourbook.plans.workforce.staff import has_known_unit
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize

_UNIT_CODES = sorted(policy.UNITS)


def project_unit_assignment(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign each pending project to the unit furthest below its headcount share.

    A project is pending if it has not started or has no known unit. Each planned start year is
    processed independently, in order of start date and ID, and the units' project shares are
    recomputed after every assignment. Results are written to ``unit_assignments`` and applied to
    the working copy of ``project``; other projects stay unchanged.
    """
    firm = Firm(spark, source, output)
    is_unstarted = holds(col("project_status") == policy.NOT_STARTED)
    projects = (
        firm.read("project")
        .filter(all_not_null("planned_start_date"))
        .select(
            "project_id",
            "planned_start_date",
            "unit_code",
            year("planned_start_date").alias("plan_year"),
            (is_unstarted | ~holds(has_known_unit())).alias("is_pending"),
        )
    )
    pending_projects = number_rows(
        projects.filter("is_pending"),
        "turn_no",
        order=["planned_start_date", "project_id"],
        by=["plan_year"],
        block=struct("planned_start_date", id_block("project_id")),
    )
    yearly_stats = materialize(
        _compute_yearly_unit_stats(projects, firm.read("consultant"))
    )
    # Prevent a broadcast join: Spark's size estimate misses that each year expands to many rows.
    allocations = apportion_sequentially(yearly_stats, "plan_year").hint("merge")
    allocated_projects = pending_projects.join(allocations, ["plan_year", "turn_no"])
    assignments = firm.write(
        "unit_assignments",
        allocated_projects.select(
            "project_id",
            "plan_year",
            "turn_no",
            element_at(lit(_UNIT_CODES), col("party")).alias("assigned_unit"),
            col("count").alias("unit_projects"),
        ),
    )
    updates = assignments.selectExpr("project_id", "assigned_unit as unit_code")
    firm.working_copy("project").update(updates)
    return assignments


def _compute_yearly_unit_stats(
    projects: DataFrame, consultants: DataFrame
) -> DataFrame:
    """Count each unit's cumulative hires and non-pending projects per year with pending projects."""
    hires = consultants.filter(all_not_null("hire_year")).selectExpr(
        "hire_year as plan_year", "unit_code", "true as is_hire"
    )

    def cumulative_hires(condition: Column) -> Column:
        return F.sum(count_if(col("is_hire") & condition)).over(
            Window.orderBy("plan_year")
        )

    unit_filters = [col("unit_code") == unit for unit in _UNIT_CODES]
    return (
        union_by_name([projects, hires])
        .groupBy("plan_year")
        .agg(
            count_if("is_pending").alias("turns"),
            array(*map(cumulative_hires, unit_filters)).alias("weights"),
            cumulative_hires(lit(True)).alias("whole"),
            array(
                *(count_if(in_unit & ~col("is_pending")) for in_unit in unit_filters)
            ).alias("counts"),
        )
        .filter("turns > 0")
    )

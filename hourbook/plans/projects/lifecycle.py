"""Table updates for project kickoff and closeout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, isnull, lit, when

from hourbook import policy
from hourbook.functions.columns import holds, all_not_null
from hourbook.functions.draws import Draws
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.plans.projects.progress import is_due_to_start
from hourbook.plans.staffing.seats import add_assignments, to_member_assignments
from hourbook.policy import AS_OF, SEED
from hourbook.sources.firm import Firm, Source
from hourbook.sources.planning_documents import parse_documents, extract_planned_members
from hourbook.sources.storage import materialize


def project_kickoff(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Start the projects that are due and add any missing assignments for their planned members.

    Updates the working copies of ``project`` and ``project_team`` and returns the new
    assignments. The status is updated last so that a rerun completes an interrupted run.
    """
    firm = Firm(spark, source, output)
    join_keys = ["project_id", "consultant_id"]
    due_projects = (
        firm.read("project").filter(is_due_to_start(as_of)).select("project_id")
    )
    documents = parse_documents(
        firm.read("project_document").join(due_projects, "project_id")
    )
    assigned_members = firm.read("project_team").select(*join_keys).distinct()
    missing_members = extract_planned_members(documents).join(
        assigned_members, join_keys, "left_anti"
    )
    assignments = materialize(to_member_assignments(missing_members, as_of))
    add_assignments(firm, assignments)
    firm.working_copy("project").update(
        due_projects.withColumn("project_status", lit(policy.IN_PROGRESS))
    )
    return assignments


def project_closeout(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Close open assignments on completed projects and backfill missing deliverable dates.

    Fixed-price deliverables are invoiced within a week of project completion. Existing dates are
    never overwritten. Updates the working copies of ``project_team`` and ``deliverable`` and
    returns the records whose dates changed.
    """
    firm = Firm(spark, source, output)
    completed_projects = (
        firm.read("project")
        .filter(
            (col("project_status") == policy.COMPLETED)
            & all_not_null("actual_end_date")
        )
        .select("project_id", "project_type", "actual_end_date")
    )
    open_assignments = firm.read("project_team").filter("end_date is null")
    assignments = materialize(
        join_lookup(open_assignments, completed_projects, "project_id").selectExpr(
            "assignment_id", "project_id", "actual_end_date as end_date"
        )
    )
    needs_invoice = holds(col("project_type") == policy.FIXED) & isnull("invoiced_date")
    delay_days = Draws(seed, "deliverable_id").integer(
        "invoice delay", *policy.INVOICE_DELAY_DAYS
    )
    new_invoice_date = when(needs_invoice, date_add("actual_end_date", delay_days))
    deliverables = materialize(
        join_lookup(firm.read("deliverable"), completed_projects, "project_id").select(
            "deliverable_id",
            "project_id",
            coalesce("submission_date", "actual_end_date").alias("submission_date"),
            coalesce("invoiced_date", new_invoice_date).alias("invoiced_date"),
            lit(policy.COMPLETED).alias("deliverable_status"),
            lit(100).alias("progress"),
            isnull("submission_date").alias("submission_added"),
            needs_invoice.alias("invoice_added"),
        )
    )
    firm.working_copy("project_team").update(assignments)
    firm.working_copy("deliverable").update(
        deliverables.drop("submission_added", "invoice_added")
    )

    closed_assignments = assignments.selectExpr(
        "'assignment' as record_type",
        "assignment_id as record_id",
        "project_id",
        "end_date as closed_date",
        "false as invoice_added",
    )
    closed_deliverables = deliverables.filter(
        "submission_added or invoice_added"
    ).selectExpr(
        "'deliverable' as record_type",
        "deliverable_id as record_id",
        "project_id",
        "submission_date as closed_date",
        "invoice_added",
        "invoiced_date",
    )
    return union_by_name([closed_assignments, closed_deliverables])

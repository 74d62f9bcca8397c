"""Pipelines that run jobs sequentially and stop at the first failure."""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators.frames import (
    conform_to_schema,
    create_literal_df,
    apply_updates,
)
from hourbook.plans.finance.ledger import expense_posting
from hourbook.plans.finance.overhead import indirect_cost_report
from hourbook.plans.finance.payroll import payroll_run
from hourbook.plans.projects.lifecycle import project_closeout, project_kickoff
from hourbook.plans.projects.progress import (
    project_status_refresh,
    compute_project_statuses,
)
from hourbook.plans.staffing.top_up import team_top_up
from hourbook.plans.timesheets.reports import non_billable_time_report
from hourbook.plans.warehouse.load import warehouse_load, warehouse_setup
from hourbook.policy import AS_OF, SEED
from hourbook.sources.firm import Firm, Source, resolve_output_folder
from hourbook.sources.schemas import working_schema
from hourbook.sources.storage import materialize_with_count

logger = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild payroll, project statuses, both reports and the warehouse from the source.

    Downstream stages read the refreshed payroll and statuses. Every run starts from the source
    and overwrites the previous output. Returns each stage's status and row count.
    """
    output = resolve_output_folder(spark, output)
    source_firm = Firm(spark, source)
    output_firm = Firm(spark, source, output)
    refreshed: dict[str, DataFrame] = {}

    def get_tables() -> Source:
        return {
            name: source_firm.read(name) for name in source_firm.table_names()
        } | refreshed

    def run_payroll() -> int:
        refreshed["payroll"] = payroll_run(spark, source, output, as_of, seed)
        return refreshed["payroll"].count()

    def update_statuses() -> int:
        status_updates, row_count = materialize_with_count(
            compute_project_statuses(source_firm, as_of)
        )
        projects = apply_updates(
            conform_to_schema(source_firm.read("project"), working_schema("project")),
            status_updates.withColumnRenamed("new_status", "project_status"),
            ["project_id"],
        )
        refreshed["project"] = output_firm.write("refreshed_project", projects)
        return row_count

    def load_warehouse() -> int:
        audit = warehouse_load(spark, get_tables(), output, replace=True)
        return audit.agg(F.sum("rows_loaded")).first()[0]

    stages = {
        "payroll_run": run_payroll,
        "project_status_refresh": update_statuses,
        "indirect_cost_report": lambda: indirect_cost_report(
            spark, get_tables(), output, seed
        ).count(),
        "non_billable_time_report": (
            lambda: non_billable_time_report(spark, get_tables(), output).count()
        ),
        "warehouse_setup": lambda: warehouse_setup(spark, get_tables(), output).count(),
        "warehouse_load": load_warehouse,
    }
    return _run_stages(spark, stages)


def month_end_close(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Close a month: start due projects, post expenses, close finished projects, top up teams.

    The stages share the working copies in the output folder, so changes are visible to later
    stages and to next month's run. Teams are topped up last, once consultants have been released
    from finished projects. Returns each stage's status and row count.
    """
    job_args = (spark, source, resolve_output_folder(spark, output))
    stages = {
        "project_kickoff": lambda: project_kickoff(*job_args, as_of).count(),
        "expense_posting": lambda: expense_posting(*job_args, as_of).count(),
        "project_status_refresh": lambda: project_status_refresh(
            *job_args, as_of
        ).count(),
        "project_closeout": lambda: project_closeout(*job_args, seed).count(),
        "team_top_up": lambda: team_top_up(*job_args, as_of, seed).count(),
    }
    return _run_stages(spark, stages)


def _run_stages(
    spark: SparkSession, stages: Mapping[str, Callable[[], int]]
) -> DataFrame:
    results = dict.fromkeys(stages, ("not_run", None))
    for name, stage in stages.items():
        try:
            results[name] = ("done", stage())
        except Exception:
            logger.exception("Stage %s failed; the stages after it are not run.", name)
            results[name] = ("failed", None)
            break
    return create_literal_df(
        spark,
        [
            (stage_no, name, *results[name])
            for stage_no, name in enumerate(stages, start=1)
        ],
        "stage_no int, stage_name string, stage_status string, row_count bigint",
    )

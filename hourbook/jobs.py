"""Registry of all jobs. Each is called as ``job(spark, source, ...)``."""

from hourbook.plans.clients.accounts import client_directory, client_scorecard
from hourbook.plans.clients.answer_writing import feedback_text_generation
from hourbook.plans.clients.feedback import feedback_documents, feedback_flatten
from hourbook.plans.finance.budgets import (
    expense_budget,
    expense_instalments,
    expense_plan,
)
from hourbook.plans.finance.expense_review import (
    expense_audit_sample,
    expense_work_context,
)
from hourbook.plans.finance.invoices import (
    deliverable_price_split,
    fixed_price_invoices,
    time_and_material_invoices,
)
from hourbook.plans.finance.ledger import (
    expense_csv_round_trip,
    expense_ledger_summary,
    expense_posting,
    expense_trend_outliers,
    expense_window_check,
)
from hourbook.plans.finance.overhead import indirect_cost_report
from hourbook.plans.finance.payroll import (
    hourly_cost,
    payroll_cost_allocation,
    payroll_reconciliation,
    payroll_run,
)
from hourbook.plans.finance.quotes import cost_plus_quote, project_estimate
from hourbook.plans.finance.rates import billing_rate_cards, flat_rate_cards
from hourbook.plans.finance.results import project_profitability, unit_monthly_result
from hourbook.plans.models.attrition import attrition_risk_model
from hourbook.plans.models.effort import project_effort_model
from hourbook.plans.models.sentiment import feedback_score_model
from hourbook.plans.projects.archive import project_archive
from hourbook.plans.projects.documents import (
    project_document_build,
    project_document_drift,
    project_document_parse,
)
from hourbook.plans.projects.intake import project_intake
from hourbook.plans.projects.lifecycle import project_closeout, project_kickoff
from hourbook.plans.projects.pace import project_work_pace
from hourbook.plans.projects.planning import (
    deliverable_breakdown,
    deliverable_schedule,
    project_calendar_plan,
)
from hourbook.plans.projects.portfolio import (
    active_projects_by_month,
    project_targets,
    unit_share_gap,
)
from hourbook.plans.projects.progress import (
    deliverable_burn_up,
    deliverable_status_refresh,
    project_progress_measures,
    project_status_refresh,
)
from hourbook.plans.projects.unit_assignment import project_unit_assignment
from hourbook.plans.quality.audits import (
    audit_duplicate_keys,
    audit_foreign_keys,
    audit_required_columns,
)
from hourbook.plans.quality.validation import project_conform, timesheet_validation
from hourbook.plans.routines import full_refresh, month_end_close
from hourbook.plans.staffing.managers import manager_capacity, manager_shortlist
from hourbook.plans.staffing.rolling import rolling_staffing
from hourbook.plans.staffing.seats import project_staffing
from hourbook.plans.staffing.teams import (
    staffing_groups,
    team_composition,
    team_ready_date,
    team_roles,
)
from hourbook.plans.staffing.top_up import team_top_up
from hourbook.plans.staffing.workload import (
    bench_periods,
    concurrent_load,
    consultant_availability,
)
from hourbook.plans.timesheets.allocation import planned_hours_waterfall, timesheet_plan
from hourbook.plans.timesheets.estimates import (
    approx_active_consultants,
    approx_daily_hours_quantiles,
)
from hourbook.plans.timesheets.incremental import monthly_hours_incremental
from hourbook.plans.timesheets.reports import (
    daily_hours_over_cap,
    monthly_utilization,
    non_billable_time_report,
    short_project_days,
    unassigned_time,
)
from hourbook.plans.timesheets.shared_capacity import shared_capacity_plan
from hourbook.plans.warehouse.clients import client_dimension_load
from hourbook.plans.warehouse.feeds import load_feeds, warehouse_load_resume
from hourbook.plans.warehouse.file_sync import sync_timesheet_files
from hourbook.plans.warehouse.load import (
    source_inventory,
    warehouse_load,
    warehouse_setup,
)
from hourbook.plans.workforce.careers import (
    layoff_selection,
    promotion_round,
    promotion_scores,
    salary_continuation,
    title_vacancies,
)
from hourbook.plans.workforce.headcount import (
    staff_sample,
    unit_expansion,
    workforce_projection,
    workforce_summary,
)
from hourbook.plans.workforce.hiring import hire_to_payroll
from hourbook.plans.workforce.history import (
    history_overlaps,
    latest_title_rows,
    title_at_work_date,
    title_spells,
)
from hourbook.plans.workforce.history_merge import history_merge_events
from hourbook.plans.workforce.onboarding import consultant_onboarding
from hourbook.plans.workforce.year_step import workforce_year_step
from hourbook.streaming.hours import (
    stream_burn_up,
    stream_daily_hours,
    stream_monthly_non_billable,
)
from hourbook.streaming.idle import stream_idle_projects
from hourbook.streaming.ingest import compact_timesheet, stream_timesheet_ingest
from hourbook.streaming.satisfaction import stream_survey_scores
from hourbook.streaming.settled import stream_settled_hours
from hourbook.streaming.staff import stream_staff_changes

__all__ = [
    "active_projects_by_month",
    "approx_active_consultants",
    "approx_daily_hours_quantiles",
    "attrition_risk_model",
    "audit_duplicate_keys",
    "audit_foreign_keys",
    "audit_required_columns",
    "bench_periods",
    "billing_rate_cards",
    "client_dimension_load",
    "client_directory",
    "client_scorecard",
    "compact_timesheet",
    "concurrent_load",
    "consultant_availability",
    "consultant_onboarding",
    "cost_plus_quote",
    "daily_hours_over_cap",
    "deliverable_breakdown",
    "deliverable_burn_up",
    "deliverable_price_split",
    "deliverable_schedule",
    "deliverable_status_refresh",
    "expense_audit_sample",
    "expense_budget",
    "expense_csv_round_trip",
    "expense_instalments",
    "expense_ledger_summary",
    "expense_plan",
    "expense_posting",
    "expense_trend_outliers",
    "expense_window_check",
    "expense_work_context",
    "feedback_documents",
    "feedback_flatten",
    "feedback_score_model",
    "feedback_text_generation",
    "fixed_price_invoices",
    "flat_rate_cards",
    "full_refresh",
    "hire_to_payroll",
    "history_merge_events",
    "history_overlaps",
    "hourly_cost",
    "indirect_cost_report",
    "latest_title_rows",
    "layoff_selection",
    "load_feeds",
    "manager_capacity",
    "manager_shortlist",
    "month_end_close",
    "monthly_hours_incremental",
    "monthly_utilization",
    "non_billable_time_report",
    "payroll_cost_allocation",
    "payroll_reconciliation",
    "payroll_run",
    "planned_hours_waterfall",
    "project_archive",
    "project_calendar_plan",
    "project_closeout",
    "project_conform",
    "project_document_build",
    "project_document_drift",
    "project_document_parse",
    "project_effort_model",
    "project_estimate",
    "project_intake",
    "project_kickoff",
    "project_profitability",
    "project_progress_measures",
    "project_staffing",
    "project_status_refresh",
    "project_targets",
    "project_unit_assignment",
    "project_work_pace",
    "promotion_round",
    "promotion_scores",
    "rolling_staffing",
    "salary_continuation",
    "shared_capacity_plan",
    "short_project_days",
    "source_inventory",
    "staff_sample",
    "staffing_groups",
    "stream_burn_up",
    "stream_daily_hours",
    "stream_idle_projects",
    "stream_monthly_non_billable",
    "stream_settled_hours",
    "stream_staff_changes",
    "stream_survey_scores",
    "stream_timesheet_ingest",
    "sync_timesheet_files",
    "team_composition",
    "team_ready_date",
    "team_roles",
    "team_top_up",
    "time_and_material_invoices",
    "timesheet_plan",
    "timesheet_validation",
    "title_at_work_date",
    "title_spells",
    "title_vacancies",
    "unassigned_time",
    "unit_expansion",
    "unit_monthly_result",
    "unit_share_gap",
    "warehouse_load",
    "warehouse_load_resume",
    "warehouse_setup",
    "workforce_projection",
    "workforce_summary",
    "workforce_year_step",
]

"""Streaming aggregations of timesheet hours by day, month and deliverable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, to_date, zeroifnull

from hourbook import policy
from hourbook.functions.columns import all_not_null
from hourbook.functions.dates import trunc_to_month
from hourbook.functions.exact import sum_hours
from hourbook.operators.joins import build_key_prefilter, union_by_name
from hourbook.plans.projects.progress import (
    compute_deliverable_states,
    sum_hours_by_day,
)
from hourbook.plans.timesheets.reports import filter_complete_lines, non_billable_hours
from hourbook.policy import HOURS_PER_MONTH
from hourbook.sources.firm import Firm
from hourbook.sources.schemas import SCHEMAS
from hourbook.sources.storage import held
from hourbook.sources.tables import LayeredTable
from hourbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_termination,
    latest_batch_aggregates,
    read_stream,
    start,
)

_MONTHLY_KEYS = ["consultant_id", "month_start"]
_DAILY_HOURS_SCHEMA = """
    consultant_id string, work_date date, total_hours decimal(18,1), line_count bigint,
    last_recorded_at timestamp_ntz
"""
_MONTHLY_REPORT_SCHEMA = """
    consultant_id string, month_start date, payment_count bigint, project_hours decimal(18,1)
"""
_DELIVERABLE_DAYS_SCHEMA = (
    "deliverable_id bigint, work_date date, day_hours decimal(18,1)"
)
_DELIVERABLE_STATE_SCHEMA = """
    deliverable_id bigint, actual_hours decimal(18,1), deliverable_status string,
    actual_start_date date, reached_date date, batch_id bigint
"""
_STATUS_CHANGES_SCHEMA = """
    deliverable_id bigint, previous_status string, deliverable_status string,
    actual_hours decimal(18,1)
"""


def stream_daily_hours(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grace_days: int = 30,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate hours per consultant and day into ``daily_hours``.

    A line recorded more than ``grace_days`` after its work date goes to ``late_lines`` instead.
    """
    firm = Firm(spark, source, output)
    totals_table = open_daily_totals_table(firm, "daily_hours")
    late_lines_log = firm.batch_log("late_lines", SCHEMAS["timesheet"])

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        late_lines_log.write(lines.filter(is_too_late(grace_days)), batch_id)
        totals_table.add(
            to_daily_totals(lines.filter(~is_too_late(grace_days))), batch_id
        )

    stream = filter_complete_lines(read_stream(spark, source, "timesheet", pace))
    await_termination(
        start(stream, process_batch, firm.path("checkpoints/daily_hours"), pace)
    )
    return totals_table.read()


def stream_monthly_non_billable(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    hours_per_month: int = HOURS_PER_MONTH,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``monthly_non_billable`` from the payroll and timesheet streams.

    The streams are unioned and aggregated into the same monthly row, so neither waits for the
    other as in a stream-stream join. A row is reported once its month has a payment.
    """
    firm = Firm(spark, source, output)
    report_table = _open_monthly_report_table(firm)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_totals = batch_df.groupBy(*_MONTHLY_KEYS).agg(*_monthly_aggregates())
        matched_totals = monthly_totals.join(
            firm.read("consultant").select("consultant_id"), "consultant_id"
        )
        report_table.add(matched_totals, batch_id)

    payments = read_stream(spark, source, "payroll", pace).selectExpr(
        "consultant_id", "effective_date as day", "1 as payment_count"
    )
    lines = read_stream(spark, source, "timesheet", pace).selectExpr(
        "consultant_id", "work_date as day", "hours_worked as project_hours"
    )
    events = union_by_name([payments, lines]).filter(all_not_null("day"))
    stream = events.withColumn("month_start", trunc_to_month("day"))
    await_termination(
        start(
            stream, process_batch, firm.path("checkpoints/monthly_non_billable"), pace
        )
    )
    return read_monthly_non_billable(spark, firm.output, hours_per_month)


def stream_burn_up(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each deliverable's hours and status in ``burn_up``.

    Status transitions are logged to ``status_changes``. A late-arriving line can change the date
    on which the target was reached, so daily hours are stored in ``deliverable_days`` and each
    deliverable in a batch is recomputed from its full history.
    """
    firm = Firm(spark, source, output)
    keys = ["deliverable_id"]
    aggregates = [sum_hours("day_hours").alias("day_hours")]
    daily_table = firm.layered_table(
        "deliverable_days", _DELIVERABLE_DAYS_SCHEMA, [*keys, "work_date"], aggregates
    )
    state_table = _open_burn_up_table(firm)
    change_log = firm.batch_log("status_changes", _STATUS_CHANGES_SCHEMA)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        # State is written last, so a replay sees the same previous state and logs the same changes.
        if state_table.has_applied(batch_id):
            return
        daily_table.add(sum_hours_by_day(lines), batch_id)
        affected_keys = lines.select(*keys).distinct()
        prefilter = build_key_prefilter(affected_keys, *keys)
        deliverables = prefilter(firm.read("deliverable")).join(
            affected_keys, keys, "left_semi"
        )
        previous_states = state_table.read(prefilter).selectExpr(
            *keys, "deliverable_status as previous_status"
        )
        new_states = compute_deliverable_states(
            deliverables, daily_table.read(prefilter), "inner"
        )
        joined = new_states.join(previous_states, keys, "left").fillna(
            {"previous_status": policy.NOT_STARTED}
        )
        with held(joined.withColumn("batch_id", lit(batch_id))) as updates:
            change_log.write(
                updates.filter("previous_status != deliverable_status"), batch_id
            )
            state_table.add(updates, batch_id)

    stream = read_stream(spark, source, "timesheet", pace).select(
        *keys, "work_date", "hours_worked"
    )
    await_termination(
        start(stream, process_batch, firm.path("checkpoints/burn_up"), pace)
    )
    return read_burn_up(spark, firm.output)


def read_daily_hours(spark: SparkSession, output: str) -> DataFrame:
    """Read the current daily totals written by ``stream_daily_hours``."""
    return open_daily_totals_table(Firm.of_output(spark, output), "daily_hours").read()


def read_monthly_non_billable(
    spark: SparkSession, output: str, hours_per_month: int = HOURS_PER_MONTH
) -> DataFrame:
    """Read the paid months from ``stream_monthly_non_billable`` and add non-billable hours."""
    paid_months = (
        _open_monthly_report_table(Firm.of_output(spark, output))
        .read()
        .filter("payment_count > 0")
    )
    non_billable = non_billable_hours("project_hours", hours_per_month)
    return paid_months.withColumn("non_billable_hours", non_billable)


def read_burn_up(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest state of each deliverable written by ``stream_burn_up``."""
    return _open_burn_up_table(Firm.of_output(spark, output)).read().drop("batch_id")


def open_daily_totals_table(firm: Firm, name: str) -> LayeredTable:
    """Open a table that aggregates ``to_daily_totals`` rows by consultant and day."""
    aggregates = [
        sum_hours("total_hours").alias("total_hours"),
        F.sum("line_count").alias("line_count"),
        F.max("last_recorded_at").alias("last_recorded_at"),
    ]
    return firm.layered_table(
        name, _DAILY_HOURS_SCHEMA, ["work_date", "consultant_id"], aggregates
    )


def to_daily_totals(lines: DataFrame) -> DataFrame:
    """Convert each timesheet line to a partial daily total with a line count of 1."""
    column_mapping = {"hours_worked": "total_hours", "recorded_at": "last_recorded_at"}
    return lines.withColumnsRenamed(column_mapping).withColumn("line_count", lit(1))


def is_too_late(grace_days: int) -> Column:
    """Return whether a line was recorded more than ``grace_days`` after its work date."""
    return datediff(to_date("recorded_at"), "work_date") > grace_days


def _open_monthly_report_table(firm: Firm) -> LayeredTable:
    return firm.layered_table(
        "monthly_non_billable",
        _MONTHLY_REPORT_SCHEMA,
        _MONTHLY_KEYS,
        _monthly_aggregates(),
    )


def _monthly_aggregates() -> list[Column]:
    payment_count = zeroifnull(F.sum("payment_count")).alias("payment_count")
    return [payment_count, sum_hours("project_hours").alias("project_hours")]


def _open_burn_up_table(firm: Firm) -> LayeredTable:
    aggregates = latest_batch_aggregates(
        "actual_hours", "deliverable_status", "actual_start_date", "reached_date"
    )
    return firm.layered_table(
        "burn_up", _DELIVERABLE_STATE_SCHEMA, ["deliverable_id"], aggregates
    )

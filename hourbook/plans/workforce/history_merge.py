"""Maintain an effective-dated history (a slowly changing dimension) from staff events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    isnull,
    last,
    lead,
    least,
    lit,
    trunc,
    when,
)

from hourbook import policy
from hourbook.functions.columns import first_matching_rule, holds
from hourbook.operators.joins import union_by_name
from hourbook.operators.temporal import latest_per_key
from hourbook.plans.workforce.staff import is_exit
from hourbook.sources.firm import Firm, Source
from hourbook.sources.tables import KeyedTable

# The table stores each entry's raw values alongside the resolved ones, so a backdated event
# can correct values that were forward-filled into later rows.
HISTORY_SCHEMA = """
    consultant_id string, start_date date, end_date date, event_type string, title_level int,
    salary int, origin string,
    stated_end date, stated_title int, stated_salary int, recorded_at timestamp_ntz, entry_id bigint
"""
_METADATA_COLUMNS = [
    "stated_end",
    "stated_title",
    "stated_salary",
    "recorded_at",
    "entry_id",
]


def history_merge_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    overlapping_exits: bool = False,
) -> DataFrame:
    """Merge hires, promotions, raises and exits into a history with non-overlapping intervals.

    The first run initializes ``merged_history`` from the title history. Every run then upserts
    the staff events; replaying an event is a no-op. Invalid rows are written to
    ``rejected_history`` and ``rejected_staff_events`` with a reject reason.

    With ``overlapping_exits``, exit events in the result follow the source's convention: the exit
    row starts on 1 January, and the row it closes runs through the exit date.
    """
    firm = Firm(spark, source, output)
    history, events = load_valid_entries(firm)
    table = firm.keyed_table(
        "merged_history", HISTORY_SCHEMA, ["consultant_id", "start_date"]
    )
    if table.last_batch is None:
        table.rewrite(_resolve_entries(_history_to_entries(history)))
    upsert_events(table, events)
    merged = (
        _with_overlapping_exits(table.read()) if overlapping_exits else table.read()
    )
    return merged.drop(*_METADATA_COLUMNS)


def load_valid_entries(firm: Firm) -> tuple[DataFrame, DataFrame]:
    """Return the history rows and staff events that pass validation.

    Writes invalid source rows to ``rejected_history`` and ``rejected_staff_events`` with a reason.
    """
    valid_dfs = []
    for table, reject_table, reject_reason in (
        ("title_history", "rejected_history", _history_reject_reason()),
        ("staff_event", "rejected_staff_events", event_reject_reason()),
    ):
        validated = firm.original(table).withColumn("reject_reason", reject_reason)
        firm.write(reject_table, validated.filter("reject_reason is not null"))
        valid_dfs.append(firm.read(table).filter(reject_reason.isNull()))
    return tuple(valid_dfs)


def merge_entries(history: DataFrame, events: DataFrame) -> DataFrame:
    """Merge valid history rows and events into one history with non-overlapping intervals."""
    return _resolve_entries(
        union_by_name([_history_to_entries(history), _events_to_entries(events)])
    ).drop(*_METADATA_COLUMNS)


def upsert_events(table: KeyedTable, events: DataFrame) -> None:
    """Upsert events into the table, recomputing history only for the affected consultants."""
    entries = _events_to_entries(events)
    affected_ids = entries.select("consultant_id").distinct()
    affected = table.read().join(affected_ids, "consultant_id", "left_semi")
    unaffected = table.read().join(affected_ids, "consultant_id", "left_anti")
    table.rewrite(
        unaffected.unionByName(_resolve_entries(union_by_name([affected, entries])))
    )


def event_reject_reason() -> Column:
    """Return the reject reason for a staff event, or null if the event is valid."""
    return first_matching_rule(
        {
            "missing_consultant": isnull("consultant_id"),
            "missing_date": isnull("effective_date"),
            "unknown_event_type": ~holds(col("event_type").isin(policy.EVENT_TYPES)),
        }
    )


def _history_reject_reason() -> Column:
    return first_matching_rule(
        {
            "missing_consultant": isnull("consultant_id"),
            "missing_date": isnull("start_date"),
        }
    )


def _events_to_entries(events: DataFrame) -> DataFrame:
    return events.select(
        "consultant_id",
        col("effective_date").alias("start_date"),
        "event_type",
        lit("event").alias("origin"),
        when(is_exit(), col("effective_date")).alias("stated_end"),
        col("title_level").alias("stated_title"),
        col("salary").alias("stated_salary"),
        "recorded_at",
        col("event_id").alias("entry_id"),
    )


def _with_overlapping_exits(merged: DataFrame) -> DataFrame:
    exit_date = when(is_exit() & (col("origin") == "event"), col("start_date"))
    next_exit = lead(exit_date).over(
        Window.partitionBy("consultant_id").orderBy("start_date")
    )
    adjusted_end = when(next_exit.isNotNull(), least("stated_end", next_exit))
    return merged.withColumns(
        {
            "start_date": coalesce(trunc(exit_date, "year"), "start_date"),
            "end_date": coalesce(adjusted_end, "end_date"),
        }
    )


def _history_to_entries(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        "consultant_id",
        "start_date",
        "event_type",
        "'history' as origin",
        "end_date as stated_end",
        "title_level as stated_title",
        "salary as stated_salary",
        "cast(null as timestamp_ntz) as recorded_at",
        "history_id as entry_id",
    )


def _resolve_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by consultant and start date, forward-fill title and salary, and set end dates.

    Keeps the latest entry by ``recorded_at``. It is null for history rows, so events take priority.
    """
    latest = latest_per_key(
        entries, ["consultant_id", "start_date"], ["recorded_at", "entry_id"]
    )
    window = Window.partitionBy("consultant_id").orderBy("start_date")
    return latest.withColumns(
        {
            "end_date": least(
                "stated_end", date_sub(lead("start_date").over(window), 1)
            ),
            "title_level": last("stated_title", ignorenulls=True).over(window),
            "salary": last("stated_salary", ignorenulls=True).over(window),
        }
    )

"""Stateful streaming job that cancels idle projects on the day their idle period expires.

An idle project produces no events, so each project has keyed state with an event-time timeout.
Timeouts depend on Spark's watermark, which would also drop late rows. To avoid that, only separate
tick rows have an event time. They advance the watermark and are then filtered out, while timesheet
lines have no event time and so are never dropped as late.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    timestamp_seconds,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from hourbook import policy
from hourbook.functions.columns import clamp_upper, all_not_null
from hourbook.functions.exact import tenths_to_hours, hours_to_tenths
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.policy import AS_OF, IDLE_DAYS_BEFORE_CANCELLING
from hourbook.sources.firm import Firm
from hourbook.sources.storage import Folder, held
from hourbook.sources.tables import LayeredTable
from hourbook.streaming.idle_state import (
    STATE_SCHEMA,
    IDLE_STATUS_SCHEMA,
    update_project_state,
    sum_within_task,
)
from hourbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_termination,
    latest_batch_aggregates,
    read_stream,
    start,
)

_PROJECT_STATE_SCHEMA = """
    project_id bigint, actual_hours decimal(18,1), line_count bigint, first_idle_date date,
    is_cancelled boolean, batch_id bigint
"""
_ANNOUNCEMENT_SCHEMA = (
    "project_id bigint, announcement string, announced_on date, first_idle_date date"
)


def stream_idle_projects(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    idle_days: int = IDLE_DAYS_BEFORE_CANCELLING,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Cancel open projects that still have no hours more than ``idle_days`` after their start.

    The watermark tracks the latest ``recorded_at`` date, capped at ``as_of``, and advances to
    ``as_of`` when the stream has caught up and ends. It never moves back, but a later run may
    advance it. A line counts once the watermark reaches its work date, however late it arrives.

    Cancellations are logged to ``idle_announcements``, as are reversals caused by later lines.
    The state of each started project is stored in ``idle_projects``.
    """
    if idle_days < 0:
        raise ValueError("The idle time must not be negative.")
    firm = Firm(spark, source, output)
    state_table = _open_project_state_table(firm)
    announcement_log = firm.batch_log("idle_announcements", _ANNOUNCEMENT_SCHEMA)
    final_ticks_path = firm.path("idle_clock.parquet")
    Folder(spark, final_ticks_path).create()

    def process_batch(statuses: DataFrame, batch_id: int) -> None:
        # Materialize the batch exactly once, even on replay, because that commits the state store.
        with held(statuses.withColumn("batch_id", lit(batch_id))) as updates:
            if not state_table.has_applied(batch_id):
                announcement_log.write(
                    updates.where(all_not_null("announcement")), batch_id
                )
                state_table.add(updates, batch_id)

    def run_query(project_lookup: DataFrame) -> StreamingQuery:
        lines = read_stream(spark, source, "timesheet", pace)
        final_ticks = spark.readStream.schema("recorded_at timestamp_ntz").parquet(
            final_ticks_path
        )
        timestamps = final_ticks.union(lines.select("recorded_at")).where(
            all_not_null("recorded_at")
        )
        ticks = timestamps.select(_utc_day_start(as_of).alias("tick"))
        # Emit one zero-hour event per project so that projects without lines also get a timeout.
        seed_events = _select_monitored_projects(
            read_stream(spark, source, "project", pace)
        ).selectExpr("*", "start as day", "0L as tenths", "0L as lines")
        events = union_by_name(
            [ticks, seed_events, _preaggregate_daily_hours(lines, project_lookup)]
        )
        watermarked = events.withWatermark("tick", "0 days").where("tick is null")
        statuses = _evaluate_idle_status(watermarked, idle_days)
        query = start(
            statuses, process_batch, firm.path("checkpoints/idle_projects"), pace
        )
        await_termination(query)
        return query

    deliverables = firm.read("deliverable").select("deliverable_id", "project_id")
    with held(
        join_lookup(
            deliverables,
            _select_monitored_projects(firm.original("project")),
            "project_id",
        )
    ) as project_lookup:
        if (
            not _has_run_batch_as_of(run_query(project_lookup), as_of)
            and not pace.every
        ):
            final_tick = lit(as_of).cast("timestamp_ntz").alias("recorded_at")
            spark.range(1, numPartitions=1).select(final_tick).write.parquet(
                final_ticks_path, "append"
            )
            run_query(project_lookup)
    return read_idle_projects(spark, firm.output)


def read_idle_projects(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest state of each project written by ``stream_idle_projects``."""
    return (
        _open_project_state_table(Firm.of_output(spark, output)).read().drop("batch_id")
    )


def _open_project_state_table(firm: Firm) -> LayeredTable:
    aggregates = latest_batch_aggregates(
        "actual_hours", "line_count", "first_idle_date", "is_cancelled"
    )
    return firm.layered_table(
        "idle_projects", _PROJECT_STATE_SCHEMA, ["project_id"], aggregates
    )


def _select_monitored_projects(projects: DataFrame) -> DataFrame:
    is_open = col("project_status").isin(policy.NOT_STARTED, policy.IN_PROGRESS)
    monitored = projects.where(is_open & all_not_null("actual_start_date"))
    return monitored.select("project_id", unix_date("actual_start_date").alias("start"))


def _utc_day_start(as_of: date) -> Column:
    """Return midnight UTC of the ``recorded_at`` date, capped at ``as_of``.

    The result is independent of the session time zone.
    """
    epoch_day = unix_date(clamp_upper(to_date("recorded_at"), as_of))
    return timestamp_seconds(epoch_day.cast("bigint") * 86_400)


def _preaggregate_daily_hours(lines: DataFrame, project_lookup: DataFrame) -> DataFrame:
    """Compute partial sums per project and day.

    Spark allows no aggregation before ``applyInPandasWithState``, so rows are combined map-side
    before each shuffle. This reduces a skewed deliverable or project to a few rows per task and day.
    """

    def sum_within_partitions(df: DataFrame, *keys: str) -> DataFrame:
        selected = df.select(*keys, "tenths", "lines")
        schema_ddl = ", ".join(map(" ".join, selected.dtypes))
        return selected.mapInArrow(
            partial(sum_within_task, keys=list(keys)), schema_ddl
        )

    measures = lines.where(
        all_not_null("deliverable_id", "work_date", "hours_worked")
    ).select(
        "deliverable_id",
        unix_date("work_date").alias("day"),
        hours_to_tenths("hours_worked").alias("tenths"),
        lit(1).cast("bigint").alias("lines"),
    )
    with_project = sum_within_partitions(measures, "deliverable_id", "day").join(
        project_lookup, "deliverable_id"
    )
    return sum_within_partitions(with_project, "project_id", "start", "day")


def _evaluate_idle_status(events: DataFrame, idle_days: int) -> DataFrame:
    def update_state(key, pdf_iter, state):
        return update_project_state(key, pdf_iter, state, idle_days)

    statuses = events.groupBy("project_id").applyInPandasWithState(
        update_state,
        IDLE_STATUS_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return statuses.withColumns(
        {
            "actual_hours": tenths_to_hours("tenths"),
            "first_idle_date": date_from_unix_date("first_idle"),
            "announced_on": date_from_unix_date("today"),
        }
    )


def _has_run_batch_as_of(query: StreamingQuery, day: date) -> bool:
    """Return whether the query recently ran a batch with its watermark at or after ``day``."""
    batches = (
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    )
    return any(
        batch.eventTime.get("watermark", "") >= day.isoformat() for batch in batches
    )

"""Maintain each consultant's current title, salary and employment status from staff events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from hourbook.functions.columns import all_not_null
from hourbook.operators.joins import build_key_prefilter
from hourbook.operators.temporal import latest_per_key
from hourbook.plans.workforce.history_merge import event_reject_reason
from hourbook.plans.workforce.staff import is_exit
from hourbook.sources.firm import Firm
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

_APPLIED_EVENTS_SCHEMA = "event_id bigint, batch_id bigint"
_EVENT_ORDER_SCHEMA = "effective_date date, recorded_at timestamp_ntz, event_id bigint"
_CURRENT_STAFF_SCHEMA = f"""
    consultant_id string, event struct<{_EVENT_ORDER_SCHEMA}, value string>, title struct<{_EVENT_ORDER_SCHEMA}, value int>,
    pay struct<{_EVENT_ORDER_SCHEMA}, value int>, event_count bigint
"""


def stream_staff_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Initialize ``current_staff`` from the title history, then upsert staff events into it.

    Events are ordered by effective date rather than arrival time, so each value is stored with its
    sort key and is only overwritten by a later event. Redelivered events are deduplicated against
    ``applied_staff_events``. Invalid events go to ``unusable_staff_events``.
    """
    firm = Firm(spark, source, output)
    history_df = firm.read("title_history").filter(
        all_not_null("consultant_id", "start_date")
    )
    latest_history_df = latest_per_key(
        history_df, ["consultant_id"], ["start_date", "history_id"]
    )
    # A null recorded_at sorts each initial row before any events with the same effective date.
    initial_state_df = _get_latest_values(
        latest_history_df.selectExpr(
            "*",
            "start_date as effective_date",
            "cast(null as timestamp_ntz) as recorded_at",
            "cast(null as bigint) as event_id",
        )
    )
    staff_table = _open_current_staff_table(firm)
    staff_table.add(initial_state_df, batch=0)
    applied_table = firm.layered_table(
        "applied_staff_events",
        _APPLIED_EVENTS_SCHEMA,
        ["event_id"],
        latest_batch_aggregates(),
    )
    stream_df = read_stream(spark, source, "staff_event", pace)
    stream_df = stream_df.withColumn("reject_reason", event_reject_reason())
    rejected_log = firm.batch_log("unusable_staff_events", stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_log.write(batch_df.filter(all_not_null("reject_reason")), batch_id)
        valid_df = batch_df.filter("reject_reason is null")
        applied_df = applied_table.read(build_key_prefilter(valid_df, "event_id"))
        # Record the event ids last, so a replay after a failure treats the same events as new.
        with held(
            valid_df.distinct().join(applied_df, "event_id", "left_anti")
        ) as new_events_df:
            staff_table.add(_get_latest_values(new_events_df), batch_id + 1)
            applied_table.add(
                new_events_df.withColumn("batch_id", lit(batch_id)), batch_id
            )

    await_termination(
        start(stream_df, process_batch, firm.path("checkpoints/staff_changes"), pace)
    )
    return read_current_staff(spark, firm.output)


def read_current_staff(spark: SparkSession, output: str) -> DataFrame:
    """Return each consultant's state after the events applied by ``stream_staff_changes`` so far."""
    staff_df = _open_current_staff_table(Firm.of_output(spark, output)).read()
    return staff_df.select(
        "consultant_id",
        col("event.value").alias("last_event_type"),
        col("event.effective_date").alias("last_date"),
        col("title.value").alias("title_level"),
        col("pay.value").alias("salary"),
        (~is_exit("event.value")).alias("is_employed"),
        "event_count",
    )


def _open_current_staff_table(firm: Firm) -> LayeredTable:
    aggs = [F.max(name).alias(name) for name in ("event", "title", "pay")]
    aggs.append(F.sum("event_count").alias("event_count"))
    return firm.layered_table(
        "current_staff", _CURRENT_STAFF_SCHEMA, ["consultant_id"], aggs
    )


def _get_latest_values(events_df: DataFrame) -> DataFrame:
    """Return each consultant's latest ``event`` and latest non-null ``title`` and ``pay``."""

    def with_sort_key(col_name: str) -> Column:
        return struct(
            "effective_date", "recorded_at", "event_id", col(col_name).alias("value")
        )

    return events_df.groupBy("consultant_id").agg(
        F.max(with_sort_key("event_type")).alias("event"),
        F.max(when(all_not_null("title_level"), with_sort_key("title_level"))).alias(
            "title"
        ),
        F.max(when(all_not_null("salary"), with_sort_key("salary"))).alias("pay"),
        count("event_id").alias("event_count"),
    )

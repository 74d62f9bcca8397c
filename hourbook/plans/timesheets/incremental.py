"""Maintain the monthly hours summary incrementally, without a full refresh."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    last_day,
    lit,
    row_number,
    to_date,
    when,
)

from hourbook.functions.columns import ColumnLike, as_column
from hourbook.functions.dates import trunc_to_month
from hourbook.functions.exact import sum_hours
from hourbook.operators.frames import conform_to_schema
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.plans.timesheets.reports import filter_complete_lines
from hourbook.sources.file_ledger import FileLedger, FileChangeSet, has_file_key
from hourbook.sources.firm import Firm, Source
from hourbook.sources.schemas import SCHEMAS
from hourbook.sources.storage import Folder, held
from hourbook.sources.tables import KeyedTable

BATCH_STARTS = (date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1))

_SUMMARY_KEYS = ["consultant_id", "month_start"]
# Includes batch_id because a removed and re-added file is aggregated twice, in different batches.
_VERSION_COLUMNS = ["file_key", "batch_id"]
_SUMMARY_SCHEMA = """
    consultant_id string, month_start date, total_hours decimal(18,1), line_count bigint,
    late_hours decimal(18,1), last_batch int
"""
# ID of the merge that overwrites whole month partitions. It sorts before the incremental merges.
_RESTATEMENT_ID = -1


def monthly_hours_incremental(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
) -> DataFrame:
    """Build ``monthly_hours`` from the initial batch, then merge each later batch incrementally.

    Batch 0 contains lines recorded before the first date in ``batch_starts``, and each date starts
    a new batch. Late-arriving lines restate their month; other partitions are not rewritten.

    The ``summarized_files`` ledger tracks processed files, so a run reads only new files,
    regardless of their record timestamps. Per-file aggregates are stored in ``hours_by_file`` and
    used to restate the months affected by a replaced or removed file. Only non-file sources are
    fully aggregated and reconciled with the table. An interrupted run is resumed by the next run.
    """
    firm = Firm(spark, source, output)
    path = firm.path("monthly_hours.parquet")
    is_tombstone = col("line_count") == 0
    table = KeyedTable(
        spark, path, _SUMMARY_SCHEMA, _SUMMARY_KEYS, "month_start", is_void=is_tombstone
    )
    merges = _PendingMerges(firm, table)
    folder = firm.folder_of("timesheet")
    if folder is None:
        merges.plan_repair(_summarize(firm.read("timesheet"), batch_starts))
        merges.apply()
        return table.read()

    ledger = FileLedger(spark, folder, firm.path("summarized_files"))
    commit_log = Folder(spark, firm.path("summarized_files.log"))
    file_summaries = firm.batch_log(
        "hours_by_file", f"file_key bigint, {_SUMMARY_SCHEMA}"
    )

    def stage_changes(changes: FileChangeSet) -> None:
        lines = ledger.read(SCHEMAS["timesheet"], changes.added)
        summaries = _summarize(lines, batch_starts, "file_key").sortWithinPartitions(
            "month_start"
        )
        added = file_summaries.write(summaries, changes.number)
        if changes.removed:
            previous = file_summaries.read().filter(col("batch_id") < changes.number)
            changed = union_by_name(
                [added, previous.filter(has_file_key(changes.removed))]
            )
            affected_months = changed.agg(collect_set("month_start")).first()[0]
            active_files = ledger.files().filter(~has_file_key(changes.removed))
            unchanged = join_lookup(
                previous,
                active_files.selectExpr("file_key", "step as batch_id"),
                _VERSION_COLUMNS,
            )
            merges.plan_repair(union_by_name([added, unchanged]), affected_months)
        elif changes.number == 0 and table.last_batch is not None:
            # The table predates the ledger, so it may already include any of these files.
            merges.plan_repair(added)
        else:
            merges.plan(added)

    def commit_changes(changes: FileChangeSet | None) -> None:
        if changes and not commit_log.has(f"merged-{changes.number}"):
            merges.apply()
            commit_log.mark(f"merged-{changes.number}")

    commit_changes(ledger.last_step())
    for changes in ledger.advance(stage_changes):
        commit_changes(changes)
    return table.read()


class _PendingMerges:
    """Summaries staged for merging, persisted with their target table batch IDs."""

    def __init__(self, firm: Firm, table: KeyedTable):
        self._firm = firm
        self._table = table

    def plan(self, summaries: DataFrame, merge_id: ColumnLike = "last_batch") -> None:
        """Stage the summaries as consecutive table batches, one per ``merge_id`` value."""
        with held(summaries.withColumn("merge", as_column(merge_id))) as pending:
            merge_rank = row_number().over(Window.orderBy("merge"))
            batch_ids = pending.select("merge").distinct()
            batch_ids = batch_ids.withColumn(
                "table_batch", merge_rank + self._table.next_batch - 1
            )
            # Safe to broadcast: one row per batch.
            self._firm.write(
                "pending_hours", pending.join(broadcast(batch_ids), "merge")
            )

    def plan_repair(
        self, summaries: DataFrame, only_months: Sequence[date] | None = None
    ) -> None:
        """Stage the merges that reconcile the table, or ``only_months``, with the full summaries.

        Months that are only missing later batches are updated incrementally. Other mismatched months
        are recomputed; a tombstone row forces the overwrite even if a month has no lines left.
        """
        in_scope = (
            lit(True) if only_months is None else col("month_start").isin(only_months)
        )
        stored = self._table.read().filter(in_scope)
        summaries = summaries.filter(in_scope)
        # Both broadcasts below are small: one row per month.
        by_month = stored.groupBy("month_start")
        high_water_marks = broadcast(by_month.agg(F.max("last_batch").alias("through")))
        with held(
            conform_to_schema(summaries, stored.schema).join(
                high_water_marks, "month_start", "left"
            )
        ) as all_summaries:
            is_merged = expr("coalesce(last_batch <= through, false)")
            expected = conform_to_schema(
                all_summaries.filter(is_merged).groupBy(*_SUMMARY_KEYS).agg(*_totals()),
                stored.schema,
            )
            mismatches = (
                expected.union(stored)
                .groupBy(*stored.columns)
                .count()
                .filter("count = 1")
            )
            with held(
                mismatches.selectExpr("month_start", "true as is_stale").distinct()
            ) as stale_months:
                flagged = all_summaries.join(
                    broadcast(stale_months), "month_start", "left"
                )
                tombstones = stale_months.withColumn("line_count", lit(0))
                merge_id = when(col("is_stale"), _RESTATEMENT_ID).otherwise(
                    col("last_batch")
                )
                self.plan(
                    union_by_name(
                        [flagged.filter(col("is_stale") | ~is_merged), tombstones]
                    ),
                    merge_id,
                )

    def apply(self) -> None:
        """Apply the staged merges in order, skipping any that were already applied."""
        pending = self._firm.spark.read.parquet(
            self._firm.path("pending_hours.parquet")
        )
        for batch_id, merge_id in sorted(
            pending.select("table_batch", "merge").distinct().collect()
        ):
            summaries = pending.filter(col("merge") == merge_id)
            if merge_id != _RESTATEMENT_ID:
                self._table.accumulate(summaries, _totals(), batch_id)
            elif not self._table.has_applied(batch_id):
                self._table.rewrite(summaries.groupBy(*_SUMMARY_KEYS).agg(*_totals()))


def _totals() -> list[Column]:
    sums = [
        F.sum(name).alias(name) for name in ("total_hours", "line_count", "late_hours")
    ]
    return [*sums, F.max("last_batch").alias("last_batch")]


def _summarize(
    timesheet: DataFrame, batch_starts: Sequence[date], *extra_keys: str
) -> DataFrame:
    """Aggregate lines by consultant, month, batch and ``extra_keys``.

    A line is late if it was recorded after the end of its work month.
    """
    recorded_date = to_date("recorded_at")
    batch_id = sum(
        ((recorded_date >= start).cast("int") for start in batch_starts), lit(0)
    )
    late_hours = when(recorded_date > last_day("work_date"), col("hours_worked"))
    return (
        filter_complete_lines(timesheet)
        .withColumns(
            {"month_start": trunc_to_month("work_date"), "last_batch": batch_id}
        )
        .groupBy(*_SUMMARY_KEYS, "last_batch", *extra_keys)
        .agg(
            sum_hours("hours_worked").alias("total_hours"),
            count("*").alias("line_count"),
            sum_hours(late_hours).alias("late_hours"),
        )
    )

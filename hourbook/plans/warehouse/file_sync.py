"""Incrementally sync the warehouse with added, modified and removed timesheet files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from hourbook.functions.columns import all_not_null
from hourbook.functions.dates import trunc_to_month
from hourbook.functions.exact import sum_hours
from hourbook.operators.frames import create_literal_df
from hourbook.plans.timesheets.reports import filter_complete_lines
from hourbook.sources.file_ledger import (
    FILES_PER_STEP,
    FileLedger,
    FileChangeSet,
    has_file_key,
)
from hourbook.sources.firm import Firm
from hourbook.sources.schemas import SCHEMAS
from hourbook.sources.storage import Folder, held
from hourbook.sources.tables import KeyedTable, read_table
from hourbook.sources.warehouse import Warehouse, warehouse_schema

LINES = "DELIVERED_TIMESHEET"
MONTHLY_HOURS = "MONTHLY_HOURS"

_TOTALS_KEYS = ["CONSULTANT_ID", "MONTH_START"]
_TOTALS_SCHEMA = "CONSULTANT_ID string, TOTAL_HOURS decimal(18,1), LINE_COUNT bigint, MONTH_START date"
_SYNC_METRICS_SCHEMA = (
    "files_added bigint, files_removed bigint, rows_read bigint, rows_removed bigint"
)


def sync_timesheet_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
    files_per_step: int = FILES_PER_STEP,
) -> DataFrame:
    """Sync the warehouse's timesheet lines and monthly hours with the source files.

    Files at any depth may have been added, replaced or removed since the last run. The ledger in
    ``synced_files`` identifies the changes, and only new versions are read. ``DELIVERED_TIMESHEET``
    has one partition per file, which is attached or detached; nothing is deleted from storage. The
    lines in those partitions are added to or subtracted from ``MONTHLY_HOURS``, leaving other
    months untouched.

    A run interrupted at any point is completed by the next. Returns one row with the counts of
    files and rows that this run added and removed; a replaced file counts as both.
    """
    firm = Firm(spark, source, output)
    warehouse = Warehouse.of(firm, database, [])
    ledger = FileLedger(spark, f"{source}/timesheet.parquet", firm.path("synced_files"))
    line_schema = warehouse_schema("timesheet").add("FILE_KEY", "long")
    totals = KeyedTable(
        spark,
        warehouse.path(MONTHLY_HOURS),
        _TOTALS_SCHEMA,
        _TOTALS_KEYS,
        partition_by="MONTH_START",
        is_void=col("LINE_COUNT") == 0,
    )
    for name, schema in {
        LINES: line_schema,
        MONTHLY_HOURS: StructType.fromDDL(_TOTALS_SCHEMA),
    }.items():
        Folder(spark, warehouse.path(name)).create()
        warehouse.create_partitioned_table(name, schema)

    def stage_added_files(changes: FileChangeSet) -> None:
        """Copy the added files' lines, which are not visible until their partitions are attached."""
        added_lines = ledger.read(
            SCHEMAS["timesheet"], changes.added, recursiveFileLookup=True
        )
        writer = added_lines.toDF(*line_schema.names).write.partitionBy("FILE_KEY")
        writer.save(
            warehouse.path(LINES),
            "parquet",
            "overwrite",
            partitionOverwriteMode="dynamic",
        )

    def update_totals(changes: FileChangeSet) -> tuple[int, int, int, int]:
        stored_lines = read_table(spark, warehouse.path(LINES), line_schema)
        sign = when(has_file_key(changes.added), 1).otherwise(-1)
        changed_lines = stored_lines.filter(
            has_file_key(changes.added + changes.removed)
        ).withColumn("sign", sign)
        agg_exprs = [sum_hours("TOTAL_HOURS").alias("TOTAL_HOURS")]
        agg_exprs.append(F.sum("LINE_COUNT").alias("LINE_COUNT"))
        # Observe after the shuffle so that task retries are not double-counted.
        observation = Observation()
        metric_exprs = F.sum("LINE_COUNT").alias("net"), F.sum("removed").alias(
            "removed"
        )
        with held(
            _aggregate_net_changes(changed_lines).observe(observation, *metric_exprs)
        ) as net_lines:
            column_mapping = {"work_date": "MONTH_START", "hours_worked": "TOTAL_HOURS"}
            deltas = filter_complete_lines(net_lines).withColumnsRenamed(column_mapping)
            totals.accumulate(deltas, agg_exprs, changes.number)
        net_count, removed_count = (
            observation.get.get(name) or 0 for name in ("net", "removed")
        )
        return (
            len(changes.added),
            len(changes.removed),
            net_count + removed_count,
            removed_count,
        )

    step_metrics = [(0, 0, 0, 0)]
    if last_changes := ledger.last_step(at_least=totals.next_batch):
        step_metrics.append(update_totals(last_changes))
    step_metrics += map(
        update_totals, ledger.advance(stage_added_files, files_per_step)
    )
    warehouse.attach_only(
        LINES, ledger.files().select(col("file_key").alias("FILE_KEY"))
    )
    warehouse.attach_all(MONTHLY_HOURS)
    return create_literal_df(
        spark, [tuple(map(sum, zip(*step_metrics)))], _SYNC_METRICS_SCHEMA
    )


def _aggregate_net_changes(lines: DataFrame) -> DataFrame:
    """Aggregate net hours, net line count and ``removed`` line count per consultant and month."""
    return (
        _to_signed_lines(lines)
        .groupBy("CONSULTANT_ID", "work_date")
        .agg(
            sum_hours("hours_worked").alias("hours_worked"),
            F.sum("sign").alias("LINE_COUNT"),
            count_if(col("sign") < 0).alias("removed"),
        )
    )


def _to_signed_lines(lines: DataFrame) -> DataFrame:
    """Apply each line's sign to its hours and truncate its date to the month.

    Lines with null hours get a null date, so they still count as incomplete after aggregation.
    """
    return lines.select(
        "CONSULTANT_ID",
        when(all_not_null("hours_worked"), trunc_to_month("work_date")).alias(
            "work_date"
        ),
        (col("hours_worked") * col("sign")).alias("hours_worked"),
        "sign",
    )

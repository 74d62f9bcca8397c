"""Exactly-once ingestion of timesheet files into the warehouse."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    expr,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from hourbook.functions.columns import all_not_null
from hourbook.functions.dates import year_month
from hourbook.functions.exact import sum_hours
from hourbook.operators.frames import create_literal_df
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.plans.quality.validation import (
    LINE_CONTENT_COLUMNS,
    find_invalid_references,
    with_reject_reasons,
)
from hourbook.session import changed_setting
from hourbook.sources.firm import Firm
from hourbook.sources.schemas import SCHEMAS
from hourbook.sources.storage import held
from hourbook.sources.tables import LayeredTable
from hourbook.sources.warehouse import Warehouse, to_warehouse_format, warehouse_name
from hourbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_termination,
    read_stream,
    start,
)

_RECEIPTS_SCHEMA = """
    work_month string, received_lines bigint, stored_lines bigint, stored_hours decimal(18,1),
    quarantined_lines bigint
"""
_LINES_PER_TASK = 500_000
_PAIR_KEYS = ["consultant_id", "deliverable_id"]
# With the date first, the deduplication sort also enables data skipping by date in later batches.
_DEDUP_COLUMNS_DATE_FIRST = [
    "work_date",
    *(name for name in LINE_CONTENT_COLUMNS if name != "work_date"),
]


def stream_timesheet_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    database: str | None = None,
    files_per_merge: int = 64,
) -> DataFrame:
    """Append valid, deduplicated lines to the warehouse timesheet and quarantine invalid ones.

    Valid lines are deduplicated against the table's full history, whichever load wrote it. Invalid
    lines go to ``quarantined_timesheet`` with a reject reason. Returns ingestion metrics per work
    month, with stored lines counted from the staged files that were appended to the table.

    Each time this run has appended ``files_per_merge`` small files, it compacts only those files.
    """
    firm = Firm(spark, source, output)
    schema = SCHEMAS["timesheet"]
    table_name = warehouse_name("timesheet")
    warehouse = Warehouse.of(firm, database, ["timesheet"])
    table = warehouse.keyed_table(table_name)
    quarantine = firm.batch_log(
        "quarantined_timesheet", f"{schema.toDDL()}, reject_reason string"
    )
    receipts_table = _open_receipts_table(firm)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        daily_counts = _count_lines_per_day(lines)
        n_lines = sum(daily_counts.values())
        with (
            _scale_shuffle_partitions(lines.sparkSession, n_lines),
            held(lines.groupBy(*_PAIR_KEYS).count()) as pair_counts,
            held(find_invalid_references(firm, pair_counts)) as invalid_references,
        ):
            validated = with_reject_reasons(lines, invalid_references)
            rejected = quarantine.write(
                validated.filter(all_not_null("reject_reason")), batch_id
            )
            valid_lines = _deduplicate_skewed_pairs(
                validated.filter("reject_reason is null").select(*schema.names),
                pair_counts,
            )
            existing = (
                table.read()
                .toDF(*schema.names)
                .filter(col("work_date").isin(*daily_counts))
            )
            candidates, tasks = _get_dedup_candidates(existing, lines, n_lines)
            new_lines = _exclude_stored_lines(
                _first_entries(valid_lines, tasks), candidates
            )
            staged = table.stage(to_warehouse_format(new_lines, "timesheet")).toDF(
                *schema.names
            )
        received = create_literal_df(
            spark, daily_counts.items(), "day string, received_lines bigint"
        )
        metric_dfs = [
            received.selectExpr("date(day) as work_date", "received_lines"),
            staged.selectExpr(
                "work_date", "1 as stored_lines", "hours_worked as stored_hours"
            ),
            rejected.selectExpr("work_date", "1 as quarantined_lines"),
        ]
        # Commit the receipt before the data. A replay keeps it and appends any lines still missing.
        month = year_month("work_date", "undated")
        receipts_table.add(
            union_by_name(metric_dfs).withColumn("work_month", month), batch_id
        )
        table.append_staged()
        table.merge_small_files(["WORK_DATE"], files_per_merge)
        warehouse.refresh(table_name)

    stream = read_stream(spark, source, "timesheet", pace)
    await_termination(
        start(stream, process_batch, firm.path("checkpoints/timesheet_ingest"), pace)
    )
    return read_ingest_receipts(spark, firm.output)


def read_ingest_receipts(spark: SparkSession, output: str) -> DataFrame:
    """Read the ingestion metrics per work month written by ``stream_timesheet_ingest``."""
    receipts = _open_receipts_table(Firm.of_output(spark, output)).read()
    dropped_count = expr("received_lines - stored_lines - quarantined_lines")
    return receipts.withColumn("dropped_lines", dropped_count).drop("received_lines")


def compact_timesheet(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
    spare_files: int = 1000,
) -> DataFrame:
    """Compact the warehouse timesheet by work date if short ingest runs left too many small files.

    Run only while nothing else is using the table. Returns the resulting file count.
    """
    warehouse = Warehouse.of(Firm(spark, source, output), database, ["timesheet"])
    table_name = warehouse_name("timesheet")
    warehouse.keyed_table(table_name).compact(["WORK_DATE"], spare_files)
    return warehouse.read(table_name).agg(
        count_distinct("_metadata.file_path").alias("files")
    )


def _open_receipts_table(firm: Firm) -> LayeredTable:
    count_columns = ("received_lines", "stored_lines", "quarantined_lines")
    aggregates = [zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    aggregates.append(sum_hours("stored_hours").alias("stored_hours"))
    return firm.layered_table(
        "ingest_receipts", _RECEIPTS_SCHEMA, ["work_month"], aggregates
    )


def _count_lines_per_day(lines: DataFrame) -> dict[str | None, int]:
    """Count lines per work date.

    Dates are returned as strings because an invalid line may have one outside Python's date range.
    """
    counts = lines.groupBy("work_date").count()
    return dict(counts.select(col("work_date").cast("string"), "count").collect())


def _estimate_task_count(n_lines: int) -> int:
    return n_lines // _LINES_PER_TASK + 1


def _scale_shuffle_partitions(
    spark: SparkSession, n_lines: int
) -> AbstractContextManager:
    """Temporarily scale shuffle partitions up with the batch size.

    Pass the batch's session, because a streaming query runs in its own session.
    """
    config_key = "spark.sql.shuffle.partitions"
    n_partitions = max(int(spark.conf.get(config_key)), _estimate_task_count(n_lines))
    return changed_setting(spark, config_key, str(n_partitions))


def _deduplicate_skewed_pairs(lines: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Deduplicate the lines of (consultant, deliverable) pairs that exceed ``_LINES_PER_TASK``.

    All duplicates of a line are sorted in one task, and only a skewed pair can have enough to
    overload it. There are fewer skewed pairs than tasks, and usually none.
    """
    skewed_pairs = broadcast(
        pair_counts.filter(col("count") > _LINES_PER_TASK).select(*_PAIR_KEYS)
    )
    if skewed_pairs.isEmpty():
        return lines
    grouped = lines.join(skewed_pairs, _PAIR_KEYS, "left_semi").groupBy(
        *LINE_CONTENT_COLUMNS
    )
    deduplicated = grouped.agg(
        F.min("timesheet_id").alias("timesheet_id"),
        min_by("recorded_at", "timesheet_id").alias("recorded_at"),
    )
    return union_by_name(
        [lines.join(skewed_pairs, _PAIR_KEYS, "left_anti"), deduplicated]
    )


def _get_dedup_candidates(
    existing: DataFrame, lines: DataFrame, n_lines: int
) -> tuple[DataFrame, int]:
    """Return the existing lines a batch may duplicate, and the task count needed to sort both.

    A small batch prefilters them with a semi join. Spark broadcasts the batch, so the existing
    lines are not shuffled.
    """
    existing = existing.select(*LINE_CONTENT_COLUMNS)
    incoming = lines.select(*LINE_CONTENT_COLUMNS)
    if n_lines < _LINES_PER_TASK:
        return join_lookup(existing, incoming, LINE_CONTENT_COLUMNS, "left_semi"), 1
    return existing, _estimate_task_count(n_lines + existing.count())


def _first_entries(lines: DataFrame, tasks: int) -> DataFrame:
    """Deduplicate lines, keeping the lowest ID. If no copy has an ID, set ``recorded_at`` to null.

    Uses a window because duplicates are rare, so an aggregation would buffer nearly every line
    both before and after its shuffle.
    """
    dedup_window = Window.partitionBy(*_DEDUP_COLUMNS_DATE_FIRST).orderBy(
        asc_nulls_last("timesheet_id")
    )
    return (
        lines.repartition(tasks, *_DEDUP_COLUMNS_DATE_FIRST)
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .drop("place")
        .withColumn(
            "recorded_at", when(all_not_null("timesheet_id"), col("recorded_at"))
        )
    )


def _exclude_stored_lines(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return lines not yet in the table, sorted by date to enable data skipping in later batches.

    Both the join and the sort reuse the partitioning and ordering from ``_first_entries``.
    """
    return incoming.join(
        existing, _DEDUP_COLUMNS_DATE_FIRST, "left_anti"
    ).sortWithinPartitions("work_date")

"""Load feeds in checkpointed quarterly batches so that an interrupted load can resume."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    shiftright,
    to_date,
    trunc,
)

from hourbook.operators.frames import create_literal_df
from hourbook.operators.joins import union_by_name
from hourbook.sources.firm import Firm, Source, resolve_output_folder
from hourbook.sources.schemas import REDELIVERED_TABLES
from hourbook.sources.storage import Folder, held
from hourbook.sources.warehouse import Warehouse, to_warehouse_format, warehouse_name

FEEDS = ("timesheet", "staff_event", "survey_answer")

BatchHook = Callable[[str, date], None]

# Hash files into a fixed number of buckets to bound the list tracked for each batch.
# A collision only causes an unnecessary file read. Spark evaluates the bucket for every row,
# so hashing the path would be expensive.
_FILE_BUCKET_EXPR = (
    "pmod(hash(_metadata.file_size, _metadata.file_modification_time), 32768)"
)


class LoadStopped(Exception):
    """Raised by a hook to stop a load."""


def warehouse_load_resume(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    stop_after: int = 3,
    database: str | None = None,
) -> DataFrame:
    """Simulate failure recovery by interrupting a feed load and resuming it in a second run.

    The failure occurs after timesheet batch number ``stop_after`` is written but before it is
    checkpointed. The result must match an uninterrupted ``load_feeds`` run.
    """
    output = resolve_output_folder(spark, output)
    written_batches = []

    def inject_failure(feed: str, batch_start: date) -> None:
        if feed == "timesheet":
            written_batches.append(batch_start)
            if len(written_batches) == stop_after:
                raise LoadStopped(f"Stopped in the batch of {batch_start}.")

    with suppress(LoadStopped):
        load_feeds(spark, source, output, inject_failure, database)
    return load_feeds(spark, source, output, database=database)


def load_feeds(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    after_write: BatchHook | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert each feed into its warehouse table, batched by arrival quarter.

    Each completed batch is checkpointed with its row count. Batches that have no checkpoint or have
    grown since are loaded oldest first; upserting by id makes retries idempotent. Feeds load
    concurrently. ``after_write`` is called between writing a batch and checkpointing it.
    """
    firm = Firm(spark, source, resolve_output_folder(spark, output))
    warehouse = Warehouse.of(firm, database, FEEDS)

    @inheritable_thread_target(spark)
    def load(feed: str) -> DataFrame:
        return _load_feed(firm, warehouse, feed, after_write)

    with ThreadPoolExecutor(len(FEEDS)) as pool:
        return union_by_name(pool.map(load, FEEDS))


def _load_feed(
    firm: Firm, warehouse: Warehouse, feed: str, after_write: BatchHook | None
) -> DataFrame:
    source_df = to_warehouse_format(firm.read(feed), feed)
    target = warehouse_name(feed)
    key = source_df.columns[0]
    checkpoints = Folder(firm.spark, firm.path(f"finished_batches/{feed}"))
    bucket_expr = _FILE_BUCKET_EXPR if firm.folder_of(feed) else "0"

    def read_batch_files(selected_batches: list[Row]) -> DataFrame:
        """Prune files by bucket, since Spark cannot skip data using a ``timestamp_ntz`` filter."""
        buckets = ", ".join(
            map(str, {bucket for batch in selected_batches for bucket in batch.slots})
        )
        return source_df.filter(f"{bucket_expr} in ({buckets})")

    batches = _collect_batches(source_df.withColumn("slot", expr(bucket_expr)), key)
    completed = set(checkpoints.names())
    pending = [
        batch for batch in batches if f"{batch.start}.{batch.size}" not in completed
    ]
    table = warehouse.keyed_table(target)
    target_filters = (
        _build_existing_id_filters(read_batch_files(pending), pending, table.read())
        if pending
        else {}
    )
    for batch in pending:
        start, count, min_id, max_id, _ = batch
        # If ids follow arrival order, the range filter also skips other batches' data in these files.
        in_range = col(key).between(min_id, max_id)
        batch_df = read_batch_files([batch]).filter(in_range & _is_in_batch(start))
        batch_df = batch_df.distinct() if feed in REDELIVERED_TABLES else batch_df
        warehouse.upsert(
            target, batch_df, in_range & target_filters.get(start, lit(False))
        )
        if after_write:
            after_write(feed, start)
        checkpoints.mark(f"{start}.{count}")

    source_counts = create_literal_df(
        firm.spark,
        [(feed, str(start), count) for start, count, *_ in batches],
        "source_table string, batch_start date, rows_received bigint",
    )
    stat_cols = ["rows_stored", "min_id", "max_id"]
    target_stats = _compute_batch_stats(warehouse.read(target), key).toDF(
        "batch_start", *stat_cols
    )
    return source_counts.join(target_stats, "batch_start", "left").select(
        *source_counts.columns, *stat_cols
    )


def _build_existing_id_filters(
    source_df: DataFrame, pending: list[Row], target_df: DataFrame
) -> dict[date, Column]:
    """Map each pending batch that will match existing ids to a filter on the quarters holding them.

    A single pass over the ids covers all batches. Id ranges alone are not enough: if ids do not
    follow arrival order, each batch's range spans the table and would require a full table scan.
    """
    key = source_df.columns[0]
    # A feed's batches have disjoint ids, so a batch above the target's pre-run max id is insert-only.
    min_pending_id = min(
        (batch.lowest for batch in pending if batch.lowest is not None), default=None
    )
    max_target_id = (
        target_df.filter(col(key) >= min_pending_id).agg(F.max(key)).first()[0]
    )
    overlap_candidates = [
        batch
        for batch in pending
        if max_target_id is not None and batch.lowest <= max_target_id
    ]
    if not overlap_candidates:
        return {}

    starts, _, min_ids, max_ids, _ = zip(*overlap_candidates)
    in_range = col(key).between(min(min_ids), max(max_ids))
    incoming_df = source_df.filter(
        _batch_start().isin([batch.start for batch in pending])
    )
    bitmaps = (
        _build_id_bitmap(df.filter(in_range), key).withColumn(
            "is_stored", lit(df is target_df)
        )
        for df in (target_df, incoming_df)
    )
    with held(union_by_name(bitmaps)) as bitmap:
        candidate_bitmap = bitmap.filter(
            ~col("is_stored") & col("start").isin(*starts)
        ).alias("own")
        join_condition = expr(
            "own.word = other.word and (own.bits & other.bits) != 0"
            " and (other.is_stored or other.start < own.start)"
        )
        overlaps = candidate_bitmap.join(bitmap.alias("other"), join_condition).select(
            "own.start", "other.start"
        )
        # Safe to collect: at most one row per pair of quarters.
        quarter_pairs = overlaps.distinct().collect()

    target_filters = {}
    for start, quarter in quarter_pairs:
        target_filters[start] = target_filters.get(
            start, lit(False)
        ) | _batch_start().eqNullSafe(quarter)
    return target_filters


def _build_id_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Pack each quarter's ids into 64-bit words so that adjacent ids are shuffled as one row."""
    word_index = shiftright(key, 6)
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    grouped = df.groupBy(_batch_start().alias("start"), word_index.alias("word"))
    return grouped.agg(bit_or(bit_mask).alias("bits"))


def _batch_start() -> Column:
    return trunc(to_date("RECORDED_AT"), "quarter")


def _is_in_batch(start: date) -> Column:
    """Check whether ``_batch_start`` equals ``start``, without per-row date arithmetic."""
    lower_bound, upper_bound = (
        add_months(lit(start), months).cast("timestamp_ntz") for months in (0, 3)
    )
    return (col("RECORDED_AT") >= lower_bound) & (col("RECORDED_AT") < upper_bound)


def _collect_batches(df: DataFrame, key: str) -> list[Row]:
    """Collect each quarter's statistics and file buckets (``slots``), oldest first."""
    # At most one row per quarter and bucket, so coalesce to avoid another shuffle.
    bucket_stats = _compute_batch_stats(df, key, "slot").coalesce(1)
    agg_exprs = F.sum("size"), F.min("lowest"), F.max("highest"), collect_list("slot")
    quarter_stats = bucket_stats.groupBy("start").agg(*agg_exprs)
    return sorted(
        quarter_stats.toDF("start", "size", "lowest", "highest", "slots").collect()
    )


def _compute_batch_stats(df: DataFrame, key: str, *group_cols: str) -> DataFrame:
    stats = df.groupBy(_batch_start(), *group_cols).agg(
        F.count("*"), F.min(key), F.max(key)
    )
    return stats.toDF("start", *group_cols, "size", "lowest", "highest")

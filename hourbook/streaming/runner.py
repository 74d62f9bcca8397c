"""Helpers for reading source tables as file streams and running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from hourbook.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    If ``every`` is set, the query runs indefinitely at that interval; otherwise it stops once it
    has caught up. If ``files_per_batch`` is None, each batch reads all available files.
    """

    files_per_batch: int | None = 2000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, source: str, table: str, pace: TriggerConfig
) -> DataFrame:
    """Read a source table as a Parquet file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The braces make the path a glob, which matches a single file as well as a folder.
    return reader.parquet(f"{source}/{{{table}.parquet}}")


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent to handle replays."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to end, and stop it if the wait is interrupted."""
    try:
        while not query.awaitTermination(1):
            pass
    finally:
        query.stop()


def latest_batch_aggregates(*columns: str) -> list[Column]:
    """Return layered table aggregates that keep the row with the highest ``batch_id`` per key."""
    return [max_by(name, "batch_id").alias(name) for name in (*columns, "batch_id")]

"""A persistent ledger of ingested files, used to detect changes in a folder between runs."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, expr, lit, max_by, xxhash64
from pyspark.sql.types import StructType

from hourbook.operators.joins import union_by_name
from hourbook.sources.storage import held
from hourbook.sources.tables import LayeredTable

FILES_PER_STEP = 20_000

_FILE_COLUMNS = ["file_key", "path", "size", "modified_at"]
_LEDGER_SCHEMA = "file_key bigint, path string, size bigint, modified_at timestamp, is_live boolean, step bigint"


class FileChangeSet(NamedTuple):
    """The keys of the files added and removed in one numbered step."""

    number: int
    added: list[int]
    removed: list[int]


class FileLedger:
    """Track the files in a Parquet ``folder`` as of the last ingestion.

    Files are identified by path, size and modification time, so a replaced file counts as one
    removal and one addition. Changes are detected from the directory listing without opening files.
    They are batched into steps of bounded size, and only file keys are collected to the driver.
    """

    def __init__(self, spark: SparkSession, folder: str, path: str):
        self._spark = spark
        self._folder = folder
        latest_aggs = [
            max_by(name, "step").alias(name)
            for name in (*_FILE_COLUMNS[1:], "is_live", "step")
        ]
        self._entries = LayeredTable(
            spark, path, _LEDGER_SCHEMA, ["file_key"], latest_aggs
        )

    def files(self) -> DataFrame:
        """Return the ingested files that have not since been replaced or removed."""
        return self._entries.read().filter("is_live").drop("is_live")

    def last_step(self, at_least: int = 0) -> FileChangeSet | None:
        """Return the latest committed step, which an interrupted job may still need to finish.

        Returns None without reading the ledger if the step number is below ``at_least``.
        """
        step_number = self._entries.batches - 1
        if step_number < at_least:
            return None
        return _build_file_step(
            step_number,
            self._entries.read(lambda df: df.filter(col("step") == step_number)),
        )

    def advance(
        self,
        prepare: Callable[[FileChangeSet], None],
        files_per_step: int = FILES_PER_STEP,
    ) -> Iterator[FileChangeSet]:
        """Commit and yield steps until the ledger is in sync with the folder.

        ``prepare`` runs before each commit. It must persist everything the job needs from the added
        files, so that a committed step can be completed even if the folder changes afterwards.
        """
        while True:
            step_number = self._entries.batches
            with held(
                self._differences().orderBy("path").limit(files_per_step)
            ) as changes:
                step = _build_file_step(step_number, changes)
                if not (step.added or step.removed):
                    return
                prepare(step)
                self._entries.add(
                    changes.withColumn("step", lit(step_number)), step_number
                )
            yield step
            if len(step.added) + len(step.removed) < files_per_step:
                return

    def read(
        self, schema: StructType, keys: Iterable[int] | None = None, **options
    ) -> DataFrame:
        """Read rows with their ``file_key``, opening only the files in ``keys`` (all if None)."""
        df = self._spark.read.schema(schema).options(**options).parquet(self._folder)
        keyed_df = df.withColumn("file_key", _file_key_column())
        return keyed_df if keys is None else keyed_df.filter(has_file_key(keys))

    def _differences(self) -> DataFrame:
        listing = self._spark.read.load(
            self._folder, "binaryFile", recursiveFileLookup=True
        )
        current_files = listing.select(
            _file_key_column().alias("file_key"),
            "path",
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_modification_time").alias("modified_at"),
            lit(True).alias("is_live"),
        )
        return (
            union_by_name(
                [current_files, self.files().withColumn("is_live", lit(False))]
            )
            .groupBy(*_FILE_COLUMNS)
            .agg(bool_or("is_live").alias("is_live"), count("*").alias("sides"))
            .filter("sides = 1")
        )


def has_file_key(keys: Iterable[int]) -> Column:
    """Build a ``file_key`` predicate that Spark can use for file or partition pruning."""
    keys_sql = ", ".join(map(str, keys))
    return expr(f"file_key in ({keys_sql})") if keys_sql else lit(False)


def _file_key_column() -> Column:
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    return xxhash64(*(f"_metadata.{field}" for field in metadata_fields))


def _build_file_step(step_number: int, entries: DataFrame) -> FileChangeSet:
    changes = entries.select("file_key", "is_live").collect()
    added, removed = (
        [key for key, is_live in changes if is_live == flag] for flag in (True, False)
    )
    return FileChangeSet(step_number, added, removed)

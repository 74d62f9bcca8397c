"""Shared storage helpers: scratch folders, materialization and file operations Spark lacks."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourbook.session import changed_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    Unlike a cache, the files survive executor loss. They also give the optimizer accurate size
    statistics, so it broadcasts the result only if it really is small. Each call writes to a new
    folder, which is deleted when the application exits.
    """
    return _write_checkpoint(rows)[0]


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files immediately.

    Otherwise they remain until the driver's next garbage collection, so a series of heavy passes
    needs executor disk space for all of them instead of only the largest.
    """
    with changed_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows)


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing after each one, and return the final result.

    Each checkpoint is deleted as soon as the next is written, so at most two exist at a time.
    """
    previous_folder = None
    for step in steps:
        rows, folder = _write_checkpoint(step(rows))
        if previous_folder:
            previous_folder.remove_own()
        previous_folder = folder
    return rows


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, (count,) = materialize_with_metrics(rows, F.count("*"))
    return materialized_df, count or 0


def materialize_with_metrics(
    rows: DataFrame, *agg_exprs: Column
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass.

    Any metric may be None if the DataFrame is empty.
    """
    observation = Observation()
    metrics = {f"total_{i}": expr for i, expr in enumerate(agg_exprs)}
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, list(map(observation.get.get, metrics))


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a ``with`` block only, so streams do not accumulate files."""
    path = scratch_folder(rows.sparkSession, "step")
    try:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        Folder(rows.sparkSession, path).remove_own()


def _write_checkpoint(rows: DataFrame) -> tuple[DataFrame, "Folder"]:
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    folder = Folder(rows.sparkSession, path)
    folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path), folder


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def part_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each part file, keyed by file name."""
        sizes = {
            e.getPath().getName(): e.getLen()
            for e in self._files.listStatus(self._path)
        }
        return {name: size for name, size in sizes.items() if name.startswith("part-")}

    def qualified(self) -> str:
        """Return the path qualified with the file system and working directory Spark would use."""
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._path, name))

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so a crash cannot leave it partially written."""
        self._files.createNewFile(self._path_of(self._path, name))

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def take_parts_from(self, staging: "Folder") -> None:
        """Move part files from a staging folder into this one. A retry moves any that remain."""
        for name in staging.names():
            src_and_dst = self._path_of(staging._path, name), self._path_of(
                self._path, name
            )
            if name.startswith("part-") and not self._files.rename(*src_and_dst):
                raise OSError(f"Could not move {name} into {self._path.toString()}.")

    def remove_own(self) -> None:
        """Delete the path recursively. Use only on a path that the caller created and owns."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder on exit. Use only on one that this application created and owns."""
        self._files.deleteOnExit(self._path)

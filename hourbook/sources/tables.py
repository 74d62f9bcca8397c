"""Parquet tables that support overwrites and exactly-once batch updates by key."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, collect_set
from pyspark.sql.types import LongType, StructField, StructType

from hourbook.operators.frames import conform_to_schema, create_empty_df, apply_updates
from hourbook.sources.storage import Folder

_LAYERS_PER_MERGE = 16
_TARGET_FILE_BYTES = 128 << 20
_SMALL_FILE_BYTES = 32 << 20
# During a sort, rows take five to ten times their on-disk size.
_SORTED_FILE_BYTES = 8 << 20


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a table and read it back."""
    _overwrite(rows, path, partition_by, keep_others=False)
    return read_table(rows.sparkSession, path, rows.schema)


def write_split(rows: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite several tables in one pass with no shuffle, a folder per ``partition_by`` value."""
    writer = rows.write.partitionBy(partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")
    return read_table(rows.sparkSession, path, rows.schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with all columns, including any partition column, in schema order."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def _overwrite(
    rows: DataFrame, path: str, partition_by: str | None, keep_others: bool
) -> None:
    """Overwrite a table, using dynamic partition overwrite if ``keep_others`` is set.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    if partition_by:
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = rows.write
    overwrite_mode = "dynamic" if keep_others else "static"
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, mode="overwrite"
    )


class BatchLog:
    """An append-only Parquet table partitioned by batch ID.

    A replayed batch overwrites its own partition, so writes are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._path = path

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write a batch and read it back."""
        return write_table(
            conform_to_schema(rows, self.schema), f"{self._path}/batch_id={batch}"
        )

    def read(self) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        if Folder(self._spark, self._path).exists():
            return read_table(self._spark, self._path, schema)
        return create_empty_df(self._spark, schema)


class LayeredTable:
    """A merge-on-read table with one row per key, whose streaming writes scale with batch size.

    Each batch is written as a layer, and reads merge the layers using the aggregates in
    ``totals``. Every 16th layer of a level is compacted with the previous 15, so few layers are
    active at once, and a row is rewritten only each time the batch count grows sixteenfold.

    The base-16 digits of the batch count determine the active folders. A batch only overwrites an
    inactive folder and then commits with a single marker, so a crash never exposes a partial batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        totals: Sequence[Column],
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._totals = totals
        self._log = Folder(spark, f"{path}.log")
        self.batches = sum(name.startswith("done-") for name in self._log.names())

    def has_applied(self, batch: int) -> bool:
        return batch < self.batches

    def add(self, updates_df: DataFrame, batch: int) -> None:
        """Add a batch unless it is already committed. Batch IDs are consecutive from 0."""
        if self.has_applied(batch):
            return
        if batch > self.batches:
            raise ValueError(
                f"{self._path} lacks batch {self.batches}; its checkpoint is ahead."
            )
        active_layers = _active_layer_folders(batch + 1)
        to_compact_df = self._rows(
            [
                layer
                for layer in _active_layer_folders(batch)
                if layer not in active_layers
            ]
        )
        merged_df = self._combine(
            conform_to_schema(updates_df, self.schema).unionByName(to_compact_df)
        )
        # Sort by key to enable data skipping on reads.
        write_table(
            merged_df.sortWithinPartitions(*self._keys),
            f"{self._path}/{active_layers[-1]}",
        )
        self._log.mark(f"done-{batch}")
        self.batches += 1

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows, applying the optional ``key_filter`` before merging layers."""
        layers = _active_layer_folders(self.batches)
        rows = key_filter(self._rows(layers)) if key_filter else self._rows(layers)
        return self._combine(rows) if len(layers) > 1 else rows

    def _rows(self, layers: list[str]) -> DataFrame:
        if not layers:
            return create_empty_df(self._spark, self.schema)
        reader = self._spark.read.schema(self.schema)
        return reader.parquet(*(f"{self._path}/{layer}" for layer in layers))

    def _combine(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            rows.groupBy(*self._keys).agg(*self._totals), self.schema
        )


def _active_layer_folders(num_batches: int) -> list[str]:
    """Return the layer folders that hold the first ``num_batches`` batches, oldest first."""
    layers, level = [], 0
    while num_batches:
        num_batches, digit = divmod(num_batches, _LAYERS_PER_MERGE)
        layers, level = [
            f"layer-{level}-{slot}" for slot in range(digit)
        ] + layers, level + 1
    return layers


class KeyedTable:
    """A plain Parquet table with one row per key, updated in numbered batches by a single writer.

    A batch rewrites only the affected partitions. Its result is staged next to the table before
    the table is overwritten, and a marker records the commit. A replayed batch is therefore
    skipped, and an interrupted batch is recovered from the staged result.

    Before the first batch, reads return ``initial`` or an empty DataFrame. If the table is
    ``shared`` with loads that append directly to its folder, reads always return the folder's
    contents. A partitioned table drops rows matching the delete condition ``is_void``, so a batch
    can empty a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: str | None = None,
        initial: DataFrame | None = None,
        shared: bool = False,
        is_void: Column | None = None,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._partition_by = partition_by
        self._initial = initial
        self._log = Folder(spark, f"{path}.log")
        self._saved = f"{path}.log/saved"
        self._merged = f"{path}.log/merged"
        self._is_void = is_void
        self._own_small_files: dict[str, int] = {}
        markers = [name.split("-") for name in self._log.names() if "-" in name]
        self.last_batch = max(
            (int(n) for state, n in markers if state == "done"), default=None
        )
        if shared and self.last_batch is None:
            Folder(spark, path).create()
            self.last_batch = -1
        # Recover any interrupted batch, which may have left the table partially updated.
        pending_batch = self.next_batch
        if ["saved", str(pending_batch)] in markers:
            self._publish(read_table(spark, self._saved, self.schema), pending_batch)
        elif ["staged", str(pending_batch)] in markers:
            self.append_staged()
        elif ["merged", str(pending_batch)] in markers:
            self._move_in(self._merged, "merged")
        elif ["merging", str(pending_batch)] in markers:
            self._restore_merged()

    @property
    def next_batch(self) -> int:
        return 0 if self.last_batch is None else self.last_batch + 1

    def has_applied(self, batch: int) -> bool:
        """Return whether the batch is committed. Batch IDs are consecutive from 0."""
        return self.last_batch is not None and batch <= self.last_batch

    def read(self) -> DataFrame:
        if self.last_batch is not None:
            return read_table(self._spark, self._path, self.schema)
        return (
            create_empty_df(self._spark, self.schema)
            if self._initial is None
            else self._initial
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, pruning all others."""
        if not self._partition_by or self.last_batch is None:
            return self.read()
        partition_values = rows.agg(collect_set(self._partition_by)).first()[0]
        return self.read().filter(col(self._partition_by).isin(partition_values))

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``: replace rows with matching keys and insert the rest."""
        unchanged_df = self.read_near(updates_df).join(
            updates_df, self._keys, "left_anti"
        )
        self.rewrite(
            unchanged_df.unionByName(conform_to_schema(updates_df, self.schema))
        )

    def update(self, updates_df: DataFrame) -> None:
        """Update rows with matching keys, setting only the columns present in ``updates_df``."""
        self.rewrite(apply_updates(self.read_near(updates_df), updates_df, self._keys))

    def accumulate(
        self, updates_df: DataFrame, totals: Sequence[Column], batch: int | None = None
    ) -> None:
        """Merge ``updates_df`` into the existing rows by key using the aggregates in ``totals``."""
        if batch is None or not self.has_applied(batch):
            combined_df = self.read_near(updates_df).unionByName(
                conform_to_schema(updates_df, self.schema)
            )
            keys = dict.fromkeys(filter(None, [*self._keys, self._partition_by]))
            self.rewrite(combined_df.groupBy(*keys).agg(*totals))

    def append(self, rows: DataFrame) -> None:
        """Append rows with new keys, all or none.

        An existing unpartitioned table is not rewritten.
        """
        if self.last_batch is None or self._partition_by:
            self.rewrite(
                self.read_near(rows).unionByName(conform_to_schema(rows, self.schema))
            )
        else:
            self.stage(rows)
            self.append_staged()

    def stage(self, rows: DataFrame) -> DataFrame:
        """Prepare an append by writing the rows to the staging folder, and read them back."""
        return write_table(conform_to_schema(rows, self.schema), self._saved)

    def append_staged(self) -> None:
        """Commit the staged files to the table. If interrupted, this resumes on the next open."""
        self._move_in(self._saved, "staged")

    def merge_small_files(self, order: Sequence[str], at_least: int) -> None:
        """Compact the small files appended by this writer once their count reaches ``at_least``.

        The table is not listed and no other file is read or modified, so the cost is independent
        of table size. Files from earlier runs are left to ``compact``.

        Small inputs are sorted by ``order``. Sorting a large file's rows would exceed task memory,
        so larger inputs are concatenated, and page skipping relies on each input file's order.
        """
        if len(self._own_small_files) < at_least:
            return
        small_files, self._own_small_files = self._own_small_files, {}
        total_bytes = sum(small_files.values())
        rows = self._read_files(small_files).coalesce(
            total_bytes // _TARGET_FILE_BYTES + 1
        )
        if total_bytes <= _SORTED_FILE_BYTES:
            rows = rows.sortWithinPartitions(*order)
        write_table(rows, self._merged)
        merged_folder = Folder(self._spark, self._merged)
        for name in small_files:
            merged_folder.mark(f"_{name}")
        self._log.mark(f"merging-{self.next_batch}")
        for name in small_files:
            Folder(self._spark, f"{self._path}/{name}").remove_own()
        self._move_in(self._merged, "merged")

    def compact(self, order: Sequence[str], max_extra_files: int = 1000) -> None:
        """Compact a table fragmented by appends into large files sorted by ``order``.

        Runs only when the file count exceeds four times the target count plus ``max_extra_files``,
        so the cost is amortized over a number of appends proportional to the table size.
        """
        num_files, total_bytes = Folder(self._spark, self._path).usage()
        target_num_files = total_bytes // _TARGET_FILE_BYTES + 1
        if num_files > 4 * target_num_files + max_extra_files:
            repartitioned_df = self.read().repartitionByRange(
                target_num_files, *order, *self._keys
            )
            self.rewrite(repartitioned_df.sortWithinPartitions(*order))

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions that ``rows`` belong to. The rows may derive from this table."""
        rows = conform_to_schema(rows, self.schema)
        batch = self.next_batch
        if Folder(self._spark, self._path).exists():
            rows = write_table(rows, self._saved)
            self._log.mark(f"saved-{batch}")
        self._publish(rows, batch)

    def _move_in(self, path: str, marker: str) -> None:
        staging = Folder(self._spark, path)
        batch = self.next_batch
        is_first_attempt = not self._log.has(f"{marker}-{batch}")
        sizes = staging.part_sizes() if is_first_attempt else {}
        self._log.mark(f"{marker}-{batch}")
        Folder(self._spark, self._path).take_parts_from(staging)
        self._finish(batch)
        self._own_small_files |= {
            n: size for n, size in sizes.items() if size < _SMALL_FILE_BYTES
        }

    def _restore_merged(self) -> None:
        """Recover from an interrupted compaction by appending the rows of the files it deleted."""
        table_folder = Folder(self._spark, self._path)
        input_files = (
            n[1:]
            for n in Folder(self._spark, self._merged).names()
            if n.startswith("_part-")
        )
        merged_df = read_table(self._spark, self._merged, self.schema)
        self.append(
            merged_df.exceptAll(self._read_files(filter(table_folder.has, input_files)))
        )

    def _read_files(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{name}" for name in names]
        reader = self._spark.read.schema(self.schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self._spark, self.schema)
        )

    def _publish(self, rows: DataFrame, batch: int) -> None:
        if self._is_void is not None and self.last_batch is not None:
            partition_status_df = rows.groupBy(self._partition_by).agg(
                bool_and(self._is_void).alias("void")
            )
            empty_df = create_empty_df(self._spark, self.schema).drop(
                self._partition_by
            )
            for partition_value, _ in partition_status_df.filter("void").collect():
                write_table(
                    empty_df, f"{self._path}/{self._partition_by}={partition_value}"
                )
            rows = rows.filter(~self._is_void)
        _overwrite(
            rows,
            self._path,
            self._partition_by,
            keep_others=self.last_batch is not None,
        )
        self._finish(batch)

    def _finish(self, batch: int) -> None:
        self._log.mark(f"done-{batch}")
        self.last_batch = batch

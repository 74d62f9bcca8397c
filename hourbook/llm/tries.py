"""Assign node ids in a trie that is too large for a single machine.

In sorted order, a word shares its common-prefix nodes with the previous word, and the rest are new.
Words are therefore range partitioned, and each task scans its partition keeping only the current
path. This assigns duplicate ids only to nodes shared with earlier partitions. Those nodes all lie
on the path of the partition's first word, and are remapped using only the first and last word of
each partition.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, max_by

from hourbook.functions.columns import ColumnLike, as_column
from hourbook.sources.storage import materialize

# Each partition's node ids are offset by its partition id times this value. The root is node 0.
_NODES_PER_RANGE = 1 << 36
_PATH_ARROW_TYPE = pa.list_(pa.int64())


def with_trie_paths(df: DataFrame, output_col: str, word_col: ColumnLike) -> DataFrame:
    """Add a column of node ids along each word's trie path: the root, then one per code point.

    Two nodes have the same id if and only if they represent the same prefix. Prefixes are not
    enumerated as strings, so the cost is linear in word length. Words must not be null.
    """
    keyed = df.withColumn("_word", as_column(word_col))
    schema = f"{df.schema.toDDL()}, _range int, _path array<bigint>, _edge string"
    local_paths = materialize(
        keyed.repartitionByRange("_word")
        .sortWithinPartitions("_word")
        .mapInArrow(partial(_assign_node_ids, columns=df.columns), schema)
    )
    # The broadcast table has only one row per shuffle partition.
    joined = local_paths.join(
        broadcast(_find_shared_prefix_nodes(local_paths)), "_range"
    )
    is_inherited = (
        f"node = _range * {_NODES_PER_RANGE} + depth and depth < size(_inherited)"
    )
    path = expr(
        f"transform(_path, (node, depth) -> if({is_inherited}, _inherited[depth], node))"
    )
    return joined.select(*df.columns, path.alias(output_col))


def _assign_node_ids(
    batches: Iterable[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Assign node ids in one partition, keeping each batch's first and last word in ``_edge``."""
    partition_id = TaskContext.get().partitionId()
    prev_word = ""
    path = [0]
    next_id = partition_id * _NODES_PER_RANGE + 1
    for batch in filter(len, batches):
        words, paths = batch["_word"].to_pylist(), []
        for word in words:
            prefix_len = len(commonprefix([prev_word, word]))
            path = [
                *path[: prefix_len + 1],
                *range(next_id, next_id + len(word) - prefix_len),
            ]
            prev_word = word
            next_id = next_id + len(word) - prefix_len
            paths.append(path)
        boundary_words = [None] * len(words)
        boundary_words[0], boundary_words[-1] = words[0], words[-1]
        yield (
            batch.select(columns)
            .append_column(
                "_range", pa.repeat(pa.scalar(partition_id, pa.int32()), len(words))
            )
            .append_column("_path", pa.array(paths, _PATH_ARROW_TYPE))
            .append_column("_edge", pa.array(boundary_words, pa.string()))
        )


def _find_shared_prefix_nodes(local_paths: DataFrame) -> DataFrame:
    """Find the nodes each partition's first word shares with the previous partition's last word."""
    partition_bounds = (
        local_paths.filter("_edge is not null")
        .groupBy("_range")
        .agg(F.min("_edge"), F.max("_edge"), max_by("_path", "_edge"))
    )
    inherited, prev_word, path = {}, "", [0]
    for partition_id, first_word, last_word, local_path in sorted(
        partition_bounds.collect()
    ):
        inherited[partition_id] = path[: len(commonprefix([prev_word, first_word])) + 1]
        n_shared = len(commonprefix([prev_word, last_word])) + 1
        prev_word = last_word
        path = path[:n_shared] + local_path[n_shared:]
    columns = [
        pa.array(inherited.keys(), pa.int32()),
        pa.array(inherited.values(), _PATH_ARROW_TYPE),
    ]
    return local_paths.sparkSession.createDataFrame(
        pa.table(columns, ["_range", "_inherited"])
    )

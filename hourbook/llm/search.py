"""Exact top-k inner product search with term-at-a-time scoring.

Rows are sparse vectors: an integer ``id``, an array of integer ``terms`` and an array of their
``weights``. The corpus is partitioned into shards and the queries into blocks. Each (shard, block)
pair, or tile, is processed in a task, so neither side is broadcast or has to fit in memory. The
task builds an inverted index of its shard, accumulates postings into a dense score array, and keeps
the top k results per query.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hourbook.functions.columns import ColumnLike, as_column
from hourbook.llm.arrays import flatten_lists, run_slices, run_start_mask
from hourbook.sources.storage import materialize

# Sized so that the score array fits in the CPU cache.
_SCORE_CELLS = 1 << 16
_MAX_TASKS = 50_000

_INT64 = np.iinfo(np.int64)
# Half the int64 maximum, leaving ample headroom for rounding error in the norms.
_MAX_SAFE_SCORE = 2.0**62
_OVERFLOW_MESSAGE = "A result is too large for 64-bit scores; scale the weights down."


def to_sparse_rows(
    df: DataFrame,
    id_col: ColumnLike,
    vector_col: ColumnLike,
    scale: float | None = None,
) -> DataFrame:
    """Convert dense vectors to sparse rows whose terms are the indices of non-zero components.

    If ``scale`` is set, each component x is quantized to the integer floor(scale * x), which makes
    scores exact. Vectors that are null or contain a null or non-finite component are dropped.
    """
    dense_vectors = df.select(
        as_column(id_col).alias("id"),
        as_column(vector_col).cast("array<double>").alias("vector"),
    ).filter(_all_finite("vector"))
    if scale is not None:
        dense_vectors = dense_vectors.withColumn(
            "vector", transform("vector", lambda x: floor(x * scale))
        )
    return dense_vectors.selectExpr(
        "id",
        "array_compact(transform(vector, (x, at) -> if(x != 0, at, null))) as terms",
        "filter(vector, x -> x != 0) as weights",
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_postings: int = 1 << 20,
) -> DataFrame:
    """Find the ``k`` corpus rows with the highest inner product for each query.

    Returns ``query_id``, ``rank`` (1-based), ``id`` and ``score``. Every row is a candidate and
    scores 0 if it shares no term with the query; ties go to the smaller id. If all weights are
    integers, scores are exact integers regardless of weight magnitude; the job fails only if a
    score in the result overflows 64 bits. ``block_postings`` limits the postings a task loads from
    each side and does not affect the result.

    Rows with a null id, a null array, a null or non-finite entry, or mismatched array lengths are
    dropped. Empty vectors are kept. Weights of duplicate terms within a row are summed. Rows that
    share an id are deduplicated deterministically.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    weight_types = [
        df.schema["weights"].dataType.elementType for df in (queries, corpus)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in weight_types)
        else "double"
    )
    queries, query_postings = _materialize_and_count_postings(queries, score_type)
    corpus, corpus_postings = _materialize_and_count_postings(corpus, score_type)
    n_blocks = max(1, math.ceil(query_postings / block_postings))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(parallelism / n_blocks), math.ceil(corpus_postings / block_postings)
    )
    grid = {"block": n_blocks, "shard": n_shards}

    def search_tile(query_block: pa.Table, corpus_shard: pa.Table) -> pa.Table:
        return _search_shard(
            _sort_and_deduplicate_by_id(query_block),
            _sort_and_deduplicate_by_id(corpus_shard),
            k,
            skip_own_id,
        )

    hits = (
        _group_by_tile(queries, grid, "block", "shard")
        .cogroup(_group_by_tile(corpus, grid, "shard", "block"))
        .applyInArrow(search_tile, f"query_id bigint, id bigint, score {score_type}")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_hits = hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
    return top_hits.withColumn(
        "score", coalesce("score", raise_error(_OVERFLOW_MESSAGE))
    )


def _all_finite(array_col: str) -> Column:
    return forall(
        array_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _materialize_and_count_postings(
    df: DataFrame, weight_type: str
) -> tuple[DataFrame, int]:
    """Materialize the valid rows and return them with their posting count, plus one per row."""
    valid_rows = df.selectExpr(
        "bigint(id) as id",
        "cast(terms as array<bigint>) as terms",
        f"cast(weights as array<{weight_type}>) as weights",
    ).filter(
        expr("id is not null and size(terms) = size(weights)")
        & _all_finite("terms")
        & _all_finite("weights")
    )
    observation = Observation()
    materialized = materialize(
        valid_rows.observe(observation, F.sum(size("terms") + 1).alias("postings"))
    )
    return materialized, observation.get.get("postings") or 0


def _group_by_tile(
    df: DataFrame, grid: dict[str, int], partition_axis: str, replication_axis: str
) -> GroupedData:
    """Group rows by tile, hash-partitioning on one grid axis and replicating along the other.

    Tiles are compute-heavy for their size, so they are assigned to tasks round-robin, not by hash.
    """
    tiled = df.withColumns(
        {
            "content": xxhash64("terms", "weights"),
            partition_axis: pmod(xxhash64("id"), lit(grid[partition_axis])).cast("int"),
            replication_axis: explode(
                sequence(lit(0), lit(grid[replication_axis] - 1))
            ),
        }
    )
    n_tasks = min(grid["shard"] * grid["block"], _MAX_TASKS)
    task_id = expr(f"int((bigint(shard) * {grid['block']} + block) % {n_tasks})")
    partitioned = tiled.withColumn("task", task_id).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "shard", "block")


def _sort_and_deduplicate_by_id(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    order = np.lexsort((table["content"].to_numpy(), ids))
    return table.take(order[run_start_mask(ids[order])])


class _InvertedIndex:
    """Inverted index mapping each term to the rows that contain it and their weights."""

    def __init__(self, vectors: pa.Table):
        terms, rows = flatten_lists(vectors["terms"])
        weights, _ = flatten_lists(vectors["weights"])
        order = np.argsort(terms, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(terms[order], rows[order]))
        self.terms = terms[order][run_starts]
        self.rows = rows[order][run_starts]
        self.weights = np.add.reduceat(weights[order], run_starts)
        magnitudes = np.add.reduceat(np.abs(weights[order].astype(float)), run_starts)
        self.norm_bounds = np.sqrt(np.bincount(self.rows, magnitudes**2, len(vectors)))
        self._n_rows, self._spread = len(vectors), {}

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for term_slice in run_slices(self.terms):
            yield self.terms[term_slice.start], self.rows[term_slice], self.weights[
                term_slice
            ]

    def scatter(
        self,
        term: int,
        query_rows: np.ndarray,
        query_weights: np.ndarray,
        scores: np.ndarray,
    ):
        """Add the term's postings, scaled by each query's weight, to that query's score row."""
        term_slice = slice(
            self.terms.searchsorted(term), self.terms.searchsorted(term, "right")
        )
        rows = self.rows[term_slice]
        weights = self.weights[term_slice]
        if 4 * len(rows) < self._n_rows:
            scores[query_rows[:, None], rows] += query_weights[:, None] * weights
            return
        # Cache long posting lists as dense vectors; a dense add is much faster than a scatter.
        if term not in self._spread:
            self._spread[term] = np.zeros(self._n_rows, weights.dtype)
            self._spread[term][rows] = weights
        scores[query_rows] += query_weights[:, None] * self._spread[term]


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return a shard's top-k hits per query. Scores below int64 range are null and rank last."""
    corpus_index = _InvertedIndex(shard)
    corpus_ids = shard["id"].to_numpy()
    score_dtype = corpus_index.weights.dtype
    batch_size = max(1, _SCORE_CELLS // max(1, len(corpus_ids)))
    hit_tables = [
        _build_hits_table(corpus_ids[:0], corpus_ids[:0], corpus_index.weights[:0])
    ]
    for start in range(0, len(queries) if len(corpus_ids) else 0, batch_size):
        query_batch = queries.slice(start, batch_size)
        query_index = _InvertedIndex(query_batch)
        query_ids = query_batch["id"].to_numpy()
        scores = np.zeros((len(query_batch), len(corpus_ids)), score_dtype)
        for term, query_rows, query_weights in query_index:
            corpus_index.scatter(term, query_rows, query_weights, scores)
        is_skipped = (query_ids[:, None] == corpus_ids) & skip_own_id
        if score_dtype.kind == "i":
            may_overflow = (
                np.outer(query_index.norm_bounds, corpus_index.norm_bounds)
                >= _MAX_SAFE_SCORE
            )
            scores = _recompute_exact_scores(
                scores, may_overflow & ~is_skipped, query_batch, shard
            )
        scores[is_skipped] = _INT64.min if scores.dtype.kind == "i" else -np.inf
        rows, columns = np.nonzero(_top_k_mask(scores, k) & ~is_skipped)
        hit_tables.append(
            _build_hits_table(
                query_ids[rows], corpus_ids[columns], scores[rows, columns]
            )
        )
    return pa.concat_tables(hit_tables).combine_chunks()


def _recompute_exact_scores(
    scores: np.ndarray, may_overflow: np.ndarray, queries: pa.Table, shard: pa.Table
) -> np.ndarray:
    """Recompute scores that may have overflowed, using arbitrary-precision integers."""

    def iter_term_weights(table: pa.Table, index: int) -> Iterator[tuple[int, int]]:
        return zip(table["terms"][index].as_py(), table["weights"][index].as_py())

    exact_scores = scores.astype(object) if may_overflow.any() else scores
    for query_row in np.flatnonzero(may_overflow.any(axis=1)):
        query_weights = Counter()
        for term, weight in iter_term_weights(queries, query_row):
            query_weights[term] += weight
        for shard_row in np.flatnonzero(may_overflow[query_row]):
            exact_scores[query_row, shard_row] = sum(
                query_weights[term] * weight
                for term, weight in iter_term_weights(shard, shard_row)
            )
    return exact_scores


def _build_hits_table(
    query_ids: np.ndarray, corpus_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    if scores.dtype == object:
        # Fail early: another shard could only displace an overflowing score with a larger one.
        if (scores > _INT64.max).any():
            raise OverflowError(_OVERFLOW_MESSAGE)
        scores = pa.array(
            [score if score >= _INT64.min else None for score in scores], pa.int64()
        )
    return pa.table({"query_id": query_ids, "id": corpus_ids, "score": scores})


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties go to the lower index."""
    cutoff_index = max(0, scores.shape[1] - k)
    cutoffs = np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
    is_above = scores > cutoffs
    is_tied = scores == cutoffs
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return is_above | is_tied & (np.cumsum(is_tied, axis=1) <= remaining_slots)

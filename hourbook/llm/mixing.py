"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document gets a deterministic sampling hash of its id (the ``ticket`` column). A source is
repeated for as many full epochs as fit its target, and documents that hash below a threshold get
one extra copy. The threshold is found by building a histogram of tokens per hash bucket and
refining only the bucket that contains it.

Hashes do not depend on the budget, so mixes are nested: the mix for a smaller budget is a subset of
the mix for a larger one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hourbook.llm.joins import pack_row_struct, broadcast_if_small
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.operators.ordered import number_rows
from hourbook.sources.storage import materialize

_SAMPLING_HASH_BITS = 56
_BUCKET_BITS = 8


def plan_mix(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    budgets: Sequence[float],
    *,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each source to sample for each token budget.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` and is scanned several times, so it should be
    materialized. ``weights`` maps sources to weights, or has the columns ``source`` and ``weight``.
    Each budget is allocated by weight. Targets are capped at ``max_epochs`` times the source size,
    and the excess is redistributed until no target exceeds its cap.

    Returns one row per ``budget`` and ``source``, with ``source_size``, ``target``, ``passes``
    (full epochs), hash ``threshold`` and ``seed``. Documents are never split, so a source can miss
    its target by up to half the size of the document at the threshold.

    Null is a valid source. Null or negative sizes are treated as 0. A source with no positive
    weight or no tokens is allocated nothing; if a source has several weights, the largest is used.
    Rows with duplicate or null ids are all counted and share a hash, so they are sampled together.
    """
    if not budgets or min(budgets) < 0 or max_epochs <= 0:
        raise ValueError(
            "A mix needs budgets that are not negative and a positive max_epochs."
        )
    hashed_docs = sizes.select(
        _source_key(),
        _sampling_hash(lit(seed)).alias("ticket"),
        greatest(col("size").cast("bigint"), lit(0)).alias("size"),
    )
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = sizes.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    sources = materialize(
        union_by_name([hashed_docs, weights.select(_source_key(), "weight")])
        .groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            expr("greatest(max(weight), 0d) as weight"),
        )
        .filter("source_size is not null")
    )
    targets = union_by_name(
        _compute_source_targets(sources, budget, max_epochs)
        for budget in sorted(set(budgets))
    )
    targets = targets.selectExpr(
        "*",
        "coalesce(floor(try_divide(target, source_size)), 0) as passes",
        "target - passes * source_size as missing",
    )
    thresholds = _find_sampling_thresholds(hashed_docs, targets.filter("missing > 0"))
    return targets.join(thresholds, ["budget", "key"], "left").select(
        "budget",
        "key.source",
        "source_size",
        "target",
        "passes",
        zeroifnull("threshold").alias("threshold"),
        lit(seed).alias("seed"),
    )


def compute_mix_decisions(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute ``copies`` and sampled tokens (``taken``) for each row of ``sizes`` and each budget.

    Null or negative sizes are treated as 0, and null is a valid source. Duplicate rows are
    preserved and get the same copy count, as do a source's rows with a null id.
    """
    size = greatest(col("size").cast("bigint"), lit(0)).alias("size")
    with_copies = _with_copy_counts(sizes.select("doc_id", size, _source_key()), plan)
    sampled_tokens = (col("size") * col("copies")).alias("taken")
    return with_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_tokens,
        "source",
        "copies",
        "budget",
    )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Emit each row of ``docs``, unchanged, as many times as the plan specifies for ``budget``.

    Sampling depends only on id and source, so null, empty and long texts get no special handling.
    Within a source, rows with the same id or a null id get the same copy count. Null is a valid
    source.
    """
    packed = pack_row_struct(docs, "doc_id", _source_key())
    sampled = _with_copy_counts(packed, plan.filter(col("budget") == budget)).filter(
        "copies > 0"
    )
    return sampled.select("row", expr("explode(sequence(1, copies))")).select("row.*")


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    sources = sizes.select("source").distinct()
    ranked = number_rows(sources, "rank", [col("source").asc_nulls_last()])
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, weights))), weight_index).alias("weight")
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _sampling_hash(seed: Column) -> Column:
    id_hash = xxhash64(seed.cast("bigint"), col("doc_id").cast("bigint"))
    return shiftrightunsigned(id_hash, 64 - _SAMPLING_HASH_BITS)


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    keyed_plan = broadcast_if_small(
        plan.select("*", _source_key()), 3 * octet_length("source")
    )
    is_below_threshold = _sampling_hash(col("seed")) < col("threshold")
    return join_lookup(df, keyed_plan, "key").withColumn(
        "copies", col("passes") + is_below_threshold.cast("int")
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no more sources hit their cap."""
    cap = col("source_size") * float(max_epochs)
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        n_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        allocation = col("weight") * (budget - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped
    target = least(allocation, cap).alias("target")
    return sources.select(
        lit(float(budget)).alias("budget"), "key", "source_size", target
    )


def _find_sampling_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold for each target whose sampled token count is closest to ``missing``.

    Each pass splits the bucket containing the threshold into 256 sub-buckets, until a single hash
    value remains. The window function runs over these buckets, never over documents.
    """
    cumulative_window = Window.partitionBy("budget", "key").orderBy("bucket")
    pending = targets.selectExpr("budget", "key", "missing", "0L as within")
    resolved = []
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed = hashed_docs.withColumns(
            {
                "within": shiftright("ticket", shift + _BUCKET_BITS),
                "bucket": shiftright("ticket", shift),
            }
        )
        histogram = (
            join_lookup(bucketed, pending, ["key", "within"])
            .groupBy("budget", "key", "missing", "bucket")
            .agg(
                F.sum("size").alias("tokens"),
                F.min("ticket").alias("low"),
                F.max("ticket").alias("high"),
            )
        )
        preceding_tokens = F.sum("tokens").over(cumulative_window) - col("tokens")
        boundary = materialize(
            histogram.withColumn("missing", col("missing") - preceding_tokens).filter(
                "missing > 0 and missing <= tokens"
            )
        )
        threshold_expr = "low + int(2 * missing >= tokens) as threshold"
        resolved.append(
            boundary.filter("low = high").selectExpr("budget", "key", threshold_expr)
        )
        pending = boundary.filter("low < high").selectExpr(
            "budget", "key", "missing", "bucket as within"
        )
        if pending.isEmpty():
            break
    return union_by_name(resolved)

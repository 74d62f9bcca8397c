"""Split oversized buckets without losing any near-duplicate pairs.

Pages built from the same template share buckets even though few are near-duplicates, and comparing
all pairs is quadratic. Rare shingles distinguish them, so oversized buckets are split recursively
on those, as in prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008).

Shingles that occur in exactly the same documents form a group (the ``trait`` column), and groups
are sorted by ascending document frequency. Each bucket represents a ``path``: a prefix of the
groups that a matching pair shares, in that order. Any group a document skips along the path is
missing from the other document. At similarity threshold t, a document can skip at most 1 - t of its
shingles, which bounds its number of sub-buckets. Documents that skip more than (1 - t) / (1 + t)
are flagged ``is_distinctive``, and two such documents cannot match.

A bucket is split only if that at least halves the number of texts shuffled.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    xxhash64,
    zeroifnull,
)

from hourbook.llm.tiles import with_cores, with_layout
from hourbook.operators.joins import join_lookup
from hourbook.sources.storage import materialize, materialize_with_metrics

# With fewer blocks outside the core, comparing all pairs is cheaper than splitting the bucket.
_IS_OVERSIZED = "layout.n_outside > 2"
_PATH_DOC_KEY = ["path", "doc_id"]


def split_oversized_buckets(
    members: DataFrame,
    get_shingles: Callable[[DataFrame], DataFrame],
    threshold: tuple[int, int],
) -> DataFrame:
    """Split oversized buckets so that every matching pair still shares a bucket.

    ``members`` comes from ``tiles.merge_buckets_by_core``, and ``threshold`` is the similarity
    threshold as (numerator, denominator). Given document ids, ``get_shingles`` returns each
    ``shingle`` with its ``doc_id`` and set ``size``. The result has the layout expected by
    ``tiles.stray_tiles``.
    """
    level, n_oversized = _materialize_and_count_oversized(with_layout(members))
    if not n_oversized:
        return level
    oversized = level.filter(_IS_OVERSIZED)
    shingle_groups = materialize(
        _shared_shingle_groups(get_shingles(oversized.select("doc_id").distinct()))
    )
    unshared_counts = shingle_groups.groupBy("doc_id", "size").agg(
        F.min("before").alias("spared")
    )
    linkable = _filter_linkable_members(
        join_lookup(oversized, unshared_counts, "doc_id"), threshold
    ).select(*members.columns)
    level = level.filter(f"not {_IS_OVERSIZED}").unionByName(with_layout(linkable))
    initial_state = dict.fromkeys(["path", "passed", "shared"], lit(0).cast("bigint"))
    level, n_oversized = _materialize_and_count_oversized(
        level.withColumns({**initial_state, "can_split": lit(True)})
    )

    finalized = []
    while n_oversized:
        sub_buckets = materialize(
            _build_sub_buckets(level.filter(_IS_OVERSIZED), shingle_groups, threshold)
        )
        split_members = materialize(
            _select_buckets_to_split(level.filter(_IS_OVERSIZED), sub_buckets)
        )
        # A document's sub-buckets do not depend on its parent bucket, so they also replace any
        # other bucket, oversized or not, whose members are all reassigned.
        retained_buckets = (
            level.join(split_members, _PATH_DOC_KEY, "left_anti")
            .select("bucket")
            .distinct()
        )
        finalized.append(join_lookup(level, retained_buckets, "bucket"))
        reassigned = sub_buckets.join(split_members, _PATH_DOC_KEY, "left_semi")
        level, n_oversized = _materialize_and_count_oversized(
            reassigned.withColumn("path", col("bucket"))
        )
    levels = (
        df.select("bucket", "doc_id", "component", "layout")
        for df in [*finalized, level]
    )
    return reduce(DataFrame.union, levels)


def _materialize_and_count_oversized(
    members: DataFrame,
) -> tuple[DataFrame, int | None]:
    materialized, (n_oversized,) = materialize_with_metrics(
        members, count_if(expr(_IS_OVERSIZED))
    )
    return materialized, n_oversized


def _shared_shingle_groups(shingles: DataFrame) -> DataFrame:
    """Return one row per document and shared shingle group (``trait``).

    ``width`` is the number of shingles in the group, and ``before`` is the number preceding it.
    Shingles unique to a document sort before all of its groups.
    """
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias("trait"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "trait")
    n_preceding = col("size") - F.sum("width").over(frequency_window)
    return (
        join_lookup(shingles, shared_shingles, "shingle")
        .groupBy("doc_id", "size", "holders", "trait")
        .agg(count("*").alias("width"))
        .select("doc_id", "size", "trait", "width", n_preceding.alias("before"))
    )


def _filter_linkable_members(
    members: DataFrame, threshold: tuple[int, int]
) -> DataFrame:
    """Keep members that can still reach the threshold without their skipped (``spared``) shingles."""
    threshold_num, threshold_den = threshold

    def skipped_fraction_exceeds(numerator: int, denominator: int) -> Column:
        return col("spared") * denominator > col("size") * numerator

    flagged = members.withColumn(
        "is_distinctive",
        skipped_fraction_exceeds(
            threshold_den - threshold_num, threshold_den + threshold_num
        ),
    )
    return flagged.filter(
        ~skipped_fraction_exceeds(threshold_den - threshold_num, threshold_den)
    )


def _build_sub_buckets(
    oversized: DataFrame, shingle_groups: DataFrame, threshold: tuple[int, int]
) -> DataFrame:
    """Build sub-buckets by extending each ``path`` with one more shingle group.

    ``passed`` counts a member's shingles consumed so far, and ``shared`` counts those on the path.
    Once the shared shingles alone could reach the threshold, further splitting is unsafe: a
    matching pair may have no other group in common.
    """
    threshold_num, threshold_den = threshold
    path_states = oversized.select(
        *_PATH_DOC_KEY, "component", "weight", "passed", "shared"
    ).distinct()
    extensions = path_states.join(shingle_groups, "doc_id").filter("before >= passed")
    linkable = _filter_linkable_members(
        extensions.withColumn("spared", expr("before - shared")), threshold
    )
    members = linkable.selectExpr(
        *_PATH_DOC_KEY,
        "component",
        "weight",
        "is_distinctive",
        "xxhash64(path, trait) as bucket",
        "before + width as passed",
        f"(shared + width) * {threshold_den} < size * {threshold_num} as can_split",
        "shared + width as shared",
    )
    return with_layout(with_cores(materialize(members)))


def _select_buckets_to_split(oversized: DataFrame, sub_buckets: DataFrame) -> DataFrame:
    """Return the members of buckets where splitting is safe and at least halves the shuffle cost.

    A document in several parent buckets is sent to its sub-buckets only once, so that cost is
    divided among the parents.
    """
    split_costs = sub_buckets.groupBy(*_PATH_DOC_KEY).agg(
        F.sum("layout.n_tiles").alias("later")
    )
    amortized_cost = zeroifnull("later") / count("*").over(
        Window.partitionBy(*_PATH_DOC_KEY)
    )
    buckets_to_split = (
        oversized.join(split_costs, _PATH_DOC_KEY, "left")
        .withColumn("share", amortized_cost)
        .groupBy("bucket")
        .agg(expr("every(can_split) and 2 * sum(share) <= sum(layout.n_tiles) as pays"))
        .filter("pays")
    )
    return (
        join_lookup(oversized, buckets_to_split, "bucket")
        .select(*_PATH_DOC_KEY)
        .distinct()
    )

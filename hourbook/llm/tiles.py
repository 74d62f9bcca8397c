"""Partition members of shared buckets into bounded-size tiles without enumerating pairs.

Each member has a ``bucket``, a ``doc_id``, an ``anchor`` (the bucket's smallest id) and a
``weight`` (its size in thousandths of a block). A tile consists of one or two blocks. Its rows
contain ``tile``, ``doc_id`` and the document's currently known connected ``component``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    every,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    mode,
    struct,
    transform,
    when,
    xxhash64,
)

from hourbook.functions.dates import integer_sequence
from hourbook.operators.joins import join_lookup

BLOCK_WEIGHT = 1000

# The blocks of a bucket are numbered in this order.
_KINDS = ("stray", "distinctive", "core")


def build_leader_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to one tile with its leader, the most frequent anchor of its buckets.

    This connects a near-duplicate group of any size in linear time.
    """
    followers = (
        members.filter("doc_id != anchor")
        .groupBy("doc_id", "weight")
        .agg(mode("anchor", deterministic=True).alias("leader"))
    )
    leaders = followers.groupBy("leader").agg(_count_blocks("true").alias("blocks"))
    follower_blocks = join_lookup(followers, leaders, "leader").selectExpr(
        "doc_id", "leader", "pmod(xxhash64(doc_id), blocks) as block"
    )
    leader_blocks = leaders.selectExpr(
        "leader", "leader", "explode(sequence(0L, blocks - 1))"
    )
    return follower_blocks.union(leader_blocks).selectExpr(
        "xxhash64(leader, block) as tile", "doc_id", "doc_id as component"
    )


def with_cores(members: DataFrame) -> DataFrame:
    """Add each bucket's largest ``component`` as ``core``. Non-core members are called strays.

    Two members that are both marked ``is_distinctive`` need no comparison. A bucket is dropped if
    all its members are distinctive or all belong to the same component.
    """
    cores = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("count"), every("is_distinctive").alias("apart"))
        .groupBy("bucket")
        .agg(
            expr("min_by(component, (-count, component)) as core"),
            expr("count(*) > 1 and not every(apart) as is_open"),
        )
    )
    return join_lookup(members, cores.filter("is_open").drop("is_open"), "bucket")


def merge_buckets_by_core(members: DataFrame) -> DataFrame:
    """Merge buckets that share a core, so documents are compared once instead of once per band."""
    members_with_core = with_cores(members.withColumn("is_distinctive", lit(False)))
    columns = ["core", "doc_id", "component", "weight", "is_distinctive"]
    return (
        members_with_core.select(*columns).distinct().withColumn("bucket", col("core"))
    )


def with_layout(members: DataFrame) -> DataFrame:
    """Split buckets that have a core into blocks by member kind, and add a ``layout`` struct.

    In the struct, ``n_tiles`` is the number of times the member's text would be shuffled, and
    ``n_outside`` is the number of non-core blocks in the bucket.
    """
    kind = expr(
        "if(component = core, 'core', if(is_distinctive, 'distinctive', 'stray'))"
    )
    classified = members.withColumn("kind", kind)
    block_counts = (
        _count_blocks(f"kind = '{name}'").alias(f"n_{name}") for name in _KINDS
    )
    bucket_sizes = classified.groupBy("bucket").agg(
        *block_counts, (_count_blocks("true") <= 2).alias("is_one_tile")
    )
    block_assignments = join_lookup(classified, bucket_sizes, "bucket").selectExpr(
        "*",
        "kind = 'stray' as is_stray",
        "n_stray + n_distinctive as n_outside",
        "n_outside + n_core as n_blocks",
        "decode(kind, 'stray', 0, 'distinctive', n_stray, n_outside) as first_of_kind",
        "decode(kind, 'stray', n_stray, 'distinctive', n_distinctive, n_core) as n_of_kind",
        "first_of_kind + pmod(xxhash64(doc_id), n_of_kind) as block",
        "if(is_stray, block, first_of_kind) as first_spared",
        "if(is_stray, 1, n_of_kind) as n_spared",
        "if(is_one_tile, 1, n_blocks - n_spared) as n_tiles",
    )
    layout_fields = (
        "is_one_tile block first_spared n_spared n_blocks n_outside n_tiles".split()
    )
    return block_assignments.select(
        *members.columns, struct(*layout_fields).alias("layout")
    )


def stray_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover all cross-component candidate pairs within each bucket.

    Based on ``layout``, a small bucket becomes a single tile. A larger one gets a tile for each
    pair of blocks, except pairs of two core blocks or two distinctive blocks.
    """
    blocks_before = integer_sequence(0, expr("first_spared - 1"))
    blocks_after = integer_sequence(
        expr("first_spared + n_spared"), expr("n_blocks - 1")
    )
    block_pair_tiles = transform(
        flatten(array_compact(array(blocks_before, blocks_after))),
        lambda other_block: xxhash64(
            "bucket", least("block", other_block), greatest("block", other_block)
        ),
    )
    tiles = when(col("is_one_tile"), array(xxhash64("bucket"))).otherwise(
        block_pair_tiles
    )
    member_layouts = members.select("bucket", "doc_id", "component", "layout.*")
    return member_layouts.select(explode(tiles).alias("tile"), "doc_id", "component")


def _count_blocks(condition: str) -> Column:
    """Return an aggregate expression counting the blocks needed for rows matching ``condition``."""
    return expr(f"ceil(sum(if({condition}, weight, 0)) / {BLOCK_WEIGHT})")

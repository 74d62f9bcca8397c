"""Near-duplicate detection using locality-sensitive hashing (LSH) and exact verification.

Documents with identical shingle sets are deduplicated first. The remaining documents are candidate
pairs if their sketches match in a band, i.e. they share an LSH bucket. A bucket may hold a large
part of the corpus, so its pairs are never enumerated. Instead, documents are partitioned into tiles
of bounded size; a task compares the full sets in a tile and emits at most one edge per document.

1. Compare each document with the leader it shares the most buckets with. This connects a group of
   near duplicates of any size in linear time.
2. If a bucket still spans several components, compare the documents outside its largest component
   with the rest of the bucket, block by block. If there are many (e.g. pages from one template),
   ``crowds`` first splits the bucket by its rare shingles, which prunes most comparisons.

Every candidate pair is therefore connected, compared, or proven dissimilar. Only an oversized
bucket that no shingles can split has quadratic cost: the number of documents outside its largest
component times the bucket size, divided by the block size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from hourbook.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    run_slices,
    run_start_mask,
    rebatch_by_key,
)
from hourbook.llm.crowds import split_oversized_buckets
from hourbook.llm.joins import pack_row_struct, broadcast_if_small, text_key_columns
from hourbook.llm.sketches import compute_similarity_sketches
from hourbook.llm.tiles import (
    BLOCK_WEIGHT,
    merge_buckets_by_core,
    build_leader_tiles,
    stray_tiles,
)
from hourbook.llm.words import shingle_sets
from hourbook.operators.components import connected_components
from hourbook.operators.joins import join_lookup
from hourbook.sources.storage import materialize

# A block holds about half a million shingles, and about 512 documents at most.
BLOCK_SHINGLES = 1 << 19
_MIN_WEIGHT = 1 << 10

_MATRIX_CELLS = 1 << 22
_SKETCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, sketch binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts match if the Jaccard similarity of their sets of ``shingle_words`` consecutive words is at
    least ``threshold``. With the default bands, the false negative rate is about five in a million
    at similarity 0.8, and below one in 10^13 at 0.9; see ``sketches.false_negative_probability``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document the minimum id in its connected component as ``component_id``.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` (whether it is
    the minimum id), and the ``n_rows`` and ``text_hash`` of the id. Shingles are computed over full
    texts as in ``words.shingle_hashes`` and compared by their 64-bit hashes.
    ``block_shingles`` bounds the work per task and does not affect recall.

    Null texts and texts without words have no shingles and never match. Rows that share an id are
    treated as one document, represented by the text with the most shingles. Rows with a null id are
    excluded. The similarity threshold is inclusive.
    """
    texts = docs.select(*text_key_columns(), "text").filter("doc_id is not null")
    largest_version = F.max(
        struct("n_shingles", "text_hash", "digest", "sketch")
    ).alias("chosen")
    sketched_docs = materialize(
        texts.mapInArrow(partial(_compute_sketches, likeness=likeness), _SKETCH_SCHEMA)
        .groupBy("doc_id")
        .agg(largest_version, count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "chosen.*")
    )
    unique_docs = materialize(
        sketched_docs.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(struct("doc_id", "text_hash", "n_shingles", "sketch")).alias("first")
        )
        .select("digest", "first.*")
    )
    components = _find_components(texts, unique_docs, likeness, block_shingles)
    groups = unique_docs.join(components, "doc_id", "left").select(
        "digest", coalesce("component", "doc_id").alias("component")
    )
    return join_lookup(sketched_docs, groups, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) as component_id",
        "doc_id = component_id as kept",
        "n_rows",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Filter ``docs`` to the row with the minimum id in each near-duplicate group.

    Rows that share an id are deduplicated to one. Rows with a null id are all kept, as are
    documents without words, since they never match. Retained rows are unchanged.
    """
    groups = find_near_duplicate_groups(docs, likeness).filter("not kept or n_rows > 1")
    dedup_lookup = broadcast_if_small(
        groups.selectExpr("doc_id", "kept", "text_hash as chosen")
    )
    flagged = join_lookup(
        pack_row_struct(docs, *text_key_columns()), dedup_lookup, "doc_id", "left"
    )
    retained = flagged.filter("kept is null")
    if not dedup_lookup.filter("kept").isEmpty():
        duplicate_id_rows = flagged.filter("kept and text_hash = chosen")
        retained = retained.union(duplicate_id_rows.dropDuplicates(["doc_id"]))
    return retained.select("row.*")


def _find_components(
    texts: DataFrame,
    unique_docs: DataFrame,
    likeness: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the ``component`` of each unique document that is connected to a smaller id."""
    members = materialize(
        _find_candidate_buckets(unique_docs, likeness, block_shingles)
    )
    candidate_keys = unique_docs.join(members.select("doc_id").distinct(), "doc_id")
    candidate_keys = broadcast_if_small(candidate_keys.select("doc_id", "text_hash"))
    candidates = materialize(
        join_lookup(texts, candidate_keys, ["doc_id", "text_hash"])
        .drop("text_hash")
        .dropDuplicates(["doc_id"])
    )

    def compute_components(tiles: DataFrame) -> DataFrame:
        partitioned = (
            join_lookup(tiles, candidates, "doc_id")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        edges = partitioned.mapInArrow(
            partial(_link_tile_components, likeness=likeness),
            "node bigint, root bigint",
        )
        return connected_components(edges, "node", "root")

    leader_components = compute_components(build_leader_tiles(members)).selectExpr(
        "node as doc_id", "root as component"
    )
    labelled = members.join(leader_components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
    get_shingles = partial(_explode_shingles, texts=candidates, likeness=likeness)
    merged = compute_components(
        stray_tiles(
            split_oversized_buckets(
                merge_buckets_by_core(labelled), get_shingles, likeness.ratio
            )
        )
    )
    with_roots = join_lookup(
        leader_components,
        merged.withColumnRenamed("node", "component"),
        "component",
        "left",
    )
    return with_roots.selectExpr(
        "doc_id", "coalesce(root, component) as component"
    ).union(merged)


def _find_candidate_buckets(
    unique_docs: DataFrame, likeness: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, in the schema ``tiles`` expects."""
    band_size = likeness.band_size
    clamped_count = least(greatest("n_shingles", lit(_MIN_WEIGHT)), lit(block_shingles))
    members = unique_docs.withColumn(
        "band", explode(lit(list(range(likeness.bands))))
    ).select(
        expr(
            f"xxhash64(band, substring(sketch, band * {band_size} + 1, {band_size})) as bucket"
        ),
        "doc_id",
        ceil(clamped_count * BLOCK_WEIGHT / block_shingles).alias("weight"),
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("anchor"), count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return join_lookup(members, shared_buckets.drop("n_members"), "bucket")


def _explode_shingles(
    ids: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each ``shingle`` of the given documents, with its ``doc_id`` and the set's ``size``."""

    def generate_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, rows = shingle_sets(batch["text"], likeness.shingle_words)
            doc_columns = {
                "doc_id": batch["doc_id"].take(rows),
                "size": np.bincount(rows)[rows],
            }
            yield pa.record_batch({"shingle": shingles.view(np.int64), **doc_columns})

    selected_texts = texts.join(ids, "doc_id", "left_semi")
    return selected_texts.mapInArrow(
        generate_shingles, "shingle bigint, doc_id bigint, size bigint"
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the size, 128-bit digest and sketch (one byte per bin) of each shingle set."""
    sketch_size = likeness.bands * likeness.band_size
    for batch in split_batches(batches):
        shingles, rows = shingle_sets(batch["text"], likeness.shingle_words)
        counts = np.bincount(rows, minlength=len(batch))
        shingles_by_doc = np.split(shingles, lengths_to_offsets(counts)[1:-1])
        sketches = compute_similarity_sketches(
            shingles, rows, len(batch), sketch_size, likeness.seed
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": counts,
                "digest": [
                    xxhash.xxh3_128_digest(doc_shingles)
                    for doc_shingles in shingles_by_doc
                ],
                "sketch": [sketch.tobytes() for sketch in sketches.astype(np.uint8)],
            }
        )


def _link_tile_components(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each component to the minimum component id connected to it in its tile."""
    (numerator, denominator), edges = likeness.ratio, set()
    for tile in rebatch_by_key(batches, "tile"):
        shingles, rows = shingle_sets(tile["text"], likeness.shingle_words)
        sizes = np.bincount(rows, minlength=len(tile))
        intersections = _intersection_sizes(shingles, rows, len(tile))
        is_similar = (
            intersections * denominator
            >= (sizes[:, None] + sizes - intersections) * numerator
        )
        components = tile["component"].to_numpy()
        roots = _min_component_labels(
            is_similar | (components[:, None] == components), components
        )
        is_relabelled = roots != components
        edges.update(
            zip(components[is_relabelled].tolist(), roots[is_relabelled].tolist())
        )
        if len(edges) >= 10_000:
            yield _links_to_record_batch(edges)
            edges = set()
    if edges:
        yield _links_to_record_batch(edges)


def _links_to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(endpoints, pa.int64()) for endpoints in zip(*edges)], ["node", "root"]
    )


def _intersection_sizes(
    shingles: np.ndarray, rows: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes of shingle sets. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    columns = np.cumsum(run_start_mask(shingles[order])) - 1
    is_shared = np.bincount(columns)[columns] > 1
    rows = rows[order][is_shared]
    columns = np.cumsum(run_start_mask(columns[is_shared])) - 1
    intersections = np.zeros((n_sets, n_sets), np.int64)
    chunk_width = _MATRIX_CELLS // n_sets
    for chunk in run_slices(columns // chunk_width):
        chunk_columns = columns[chunk] % chunk_width
        incidence = np.zeros((n_sets, chunk_columns[-1] + 1), np.float32)
        incidence[rows[chunk], chunk_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _min_component_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's connected component, given an adjacency matrix."""
    min_labels = labels.copy()
    visited = adjacency.sum(axis=1) <= 1
    for start in np.argsort(labels):
        frontier = [] if visited[start] else [start]
        while len(frontier):
            min_labels[frontier], visited[frontier] = labels[start], True
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
    return min_labels

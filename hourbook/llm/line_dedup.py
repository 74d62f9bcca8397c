"""Deduplicate lines that occur in many documents, sorting line hashes instead of text.

The result is a keep bitmap per document, with one bit per line. Bitmaps are run-length encoded as
unsigned LEB128 integers, alternating kept and dropped runs and starting with a kept run. Lines
after the last run are kept, so an unchanged document has an empty bitmap.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from hourbook.llm.arrays import (
    to_utf8_bytes,
    split_batches,
    build_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from hourbook.llm.joins import pack_row_struct, broadcast_if_small, text_key_columns
from hourbook.llm.words import WORD_PATTERN
from hourbook.operators.joins import join_lookup
from hourbook.sources.storage import materialize

_LINE_KEY_COLUMNS = ["key_high", "key_low"]
_HASHED_LINES_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_lines bigint,"
    " lines array<struct<key_high bigint, key_low bigint, position int>>"
)


def compute_keep_bitmaps(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: str = "largest"
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    Texts are split on line feeds. Each line is trimmed of ASCII whitespace, ASCII-lowercased and
    compared by 128-bit hash. A normalized line of at least ``min_chars`` code points that occurs in
    at least ``min_documents`` documents is kept only in the one with the ``"largest"`` or
    ``"smallest"`` id, which retains every occurrence.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and
    ``keep_bitmap``. The hash identifies the text that the bitmap was computed from.

    Null or empty text counts as one empty line, and long texts are not truncated. Rows that share
    an id count as one document, but each gets a bitmap for its own text. Rows with a null id are
    not counted and keep all their lines.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'.")
    texts = docs.select(*text_key_columns(), "text")
    hashed = materialize(
        texts.mapInArrow(
            partial(_hash_lines, min_chars=min_chars), _HASHED_LINES_SCHEMA
        )
    )
    lines = hashed.filter("doc_id is not null").select(
        "doc_id", "text_hash", inline("lines")
    )
    encode_udf = arrow_udf(_encode_bitmaps, "binary")
    bitmaps = (
        _find_duplicate_lines(lines, min_documents, keep == "largest")
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_set("position")).alias("dropped"))
        .withColumns(
            {"n_dropped": size("dropped"), "keep_bitmap": encode_udf("dropped")}
        )
    )
    return join_lookup(hashed, bitmaps, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        "text_hash",
        "n_lines",
        zeroifnull("n_dropped").cast("bigint").alias("n_dropped"),
        coalesce("keep_bitmap", lit(b"")).alias("keep_bitmap"),
    )


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, *, drop_emptied: bool = False
) -> DataFrame:
    """Remove the lines dropped by ``bitmaps`` from ``text``, leaving other columns unchanged.

    Text is left as is if it is null, has no bitmap, or has changed since its bitmap was computed.
    Text that loses all its lines becomes empty. With ``drop_emptied``, rows that lose lines and
    have no words left are filtered out.
    """
    decode_udf = arrow_udf(_decode_bitmaps, "array<boolean>")
    masks = (
        bitmaps.filter("n_dropped > 0")
        .dropDuplicates(["doc_id", "text_hash"])
        .select("doc_id", "text_hash", decode_udf("keep_bitmap").alias("mask"))
    )
    masks = broadcast_if_small(masks, size("mask"))
    joined = join_lookup(
        pack_row_struct(docs, *text_key_columns()),
        masks,
        ["doc_id", "text_hash"],
        "left",
    )
    kept_lines = expr(
        r"filter(split(row.text, '\n'), (line, at) -> get(mask, at) is not false)"
    )
    text = when(isnull("mask"), col("row.text")).otherwise(array_join(kept_lines, "\n"))
    cleaned = joined.withColumn("row", col("row").withField("text", text))
    if drop_emptied:
        cleaned = cleaned.filter(isnull("mask") | col("row.text").rlike(WORD_PATTERN))
    return cleaned.select("row.*")


def encode_bitmap(dropped: Iterable[int]) -> bytes:
    """Encode the ascending, zero-based positions of dropped lines as a keep bitmap."""
    run_lengths, next_position = [], 0
    for position in dropped:
        if run_lengths and position == next_position:
            run_lengths[-1] += 1
        else:
            run_lengths += [position - next_position, 1]
        next_position = position + 1
    encoded = bytearray()
    for run_length in run_lengths:
        while run_length >= 0x80:
            encoded.append(run_length & 0x7F | 0x80)
            run_length >>= 7
        encoded.append(run_length)
    return bytes(encoded)


def decode_bitmap(bitmap: bytes) -> list[bool]:
    """Decode a bitmap into a per-line keep mask that ends at the last dropped line."""
    mask, is_kept, run_length, shift = [], True, 0, 0
    for byte in bitmap:
        run_length = run_length | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            mask += [is_kept] * run_length
            is_kept, run_length, shift = not is_kept, 0, 0
    return mask


def _find_duplicate_lines(
    lines: DataFrame, min_documents: int, keep_largest: bool
) -> DataFrame:
    """Return the duplicate lines to drop.

    Range partitioning by key and document spreads very frequent lines across tasks to avoid skew.
    The few keys that may span a batch boundary are resolved afterwards with a count and a join.
    """
    doc_order = desc("doc_id") if keep_largest else asc("doc_id")
    sorted_lines = lines.repartitionByRange(
        *_LINE_KEY_COLUMNS, doc_order
    ).sortWithinPartitions(*_LINE_KEY_COLUMNS, doc_order, "position")
    schema = lines.withColumn("is_cut", lit(None).cast("boolean")).schema
    scanned = materialize(
        sorted_lines.mapInArrow(
            partial(_scan_sorted_lines, min_documents=min_documents), schema
        )
    )

    boundary_lines = scanned.filter("is_cut")
    canonical_docs = (
        boundary_lines.select(*_LINE_KEY_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(
            (F.max if keep_largest else F.min)("doc_id").alias("keeper"),
            count("*").alias("holders"),
        )
        .filter(col("holders") >= min_documents)
    )
    boundary_duplicates = join_lookup(
        boundary_lines, canonical_docs, _LINE_KEY_COLUMNS
    ).filter("doc_id != keeper")
    return (
        scanned.filter("not is_cut")
        .select(*lines.columns)
        .union(boundary_duplicates.select(*lines.columns))
    )


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
        n_lines = pc.list_value_length(lines).to_numpy().astype(np.int64)
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        row_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
        digests = b"".join(
            map(xxhash.xxh3_128_digest, to_utf8_bytes(keys.take(eligible_indices)))
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        positions = (
            eligible_indices - lengths_to_offsets(n_lines)[row_indices]
        ).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [high, low, positions], [*_LINE_KEY_COLUMNS, "position"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_lines": n_lines,
                "lines": build_list_array(
                    entries, np.bincount(row_indices, minlength=len(batch))
                ),
            }
        )


def _scan_sorted_lines(
    batches: Iterable[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines and emit each frequent key's occurrences outside its first document.

    A batch's first and last keys may continue in other batches, so all their lines are emitted
    with ``is_cut`` set.
    """
    for batch in filter(len, batches):
        high, low, doc_ids = (
            batch[name].to_numpy() for name in (*_LINE_KEY_COLUMNS, "doc_id")
        )
        is_run_start = run_start_mask(high, low)
        run_ids = np.cumsum(is_run_start) - 1
        doc_counts = np.bincount(run_ids[run_start_mask(run_ids, doc_ids)])
        is_duplicate = (doc_counts[run_ids] >= min_documents) & (
            doc_ids != doc_ids[is_run_start][run_ids]
        )
        is_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
        yield batch.append_column("is_cut", pa.array(is_boundary)).filter(
            is_duplicate | is_boundary
        )


def _encode_bitmaps(dropped: pa.Array) -> pa.Array:
    return pa.array(map(encode_bitmap, dropped.to_pylist()), pa.binary())


def _decode_bitmaps(bitmaps: pa.Array) -> pa.Array:
    return pa.array(map(decode_bitmap, bitmaps.to_pylist()), pa.list_(pa.bool_()))

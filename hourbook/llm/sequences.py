"""Build self-contained packed training batches that include the sequence content."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from hourbook.llm.joins import text_key_columns
from hourbook.llm.packing import pack_batches
from hourbook.llm.tokenizer_files import TokenizerFile
from hourbook.llm.words import WORD_PATTERN, sanitize_text, word_count
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordered import repeat_rows
from hourbook.sources.storage import materialize


def pack_texts(
    docs: DataFrame,
    tokenizer: TokenizerFile | None = None,
    *,
    max_length: int = 4096,
    **packing_options,
) -> DataFrame:
    """Run ``packing.pack_batches`` with ``packing_options`` and add each sequence's ``content``.

    With a ``tokenizer``, the content is the sequence's token ids. Otherwise, words count as tokens
    and the content is the sequence's text, with whitespace attached to the preceding word. In both
    cases, concatenating a copy's contents in ``token_start`` order gives the untruncated document.

    Duplicate rows are chunked only once, and heavily duplicated texts are spread across tasks. Rows
    with a shared or null id each keep their own text, and ``copy`` is numbered per text. A null or
    empty text produces one row with zero tokens and no batch.
    """
    texts = docs.groupBy(struct(*text_key_columns()).alias("identity")).agg(
        count("*").alias("copies"), first("text").alias("text")
    )
    chunked = (
        _chunk_by_tokens(texts, tokenizer, max_length)
        if tokenizer
        else _chunk_by_words(texts, max_length)
    )
    chunked = materialize(chunked.select("identity", "copies", "n_tokens", "pieces"))
    lengths = chunked.selectExpr("identity as doc_id", "n_tokens", "copies")
    packed = pack_batches(
        repeat_rows(lengths, "copy", "copies"), max_length=max_length, **packing_options
    )
    chunks = chunked.select("identity", posexplode("pieces")).selectExpr(
        "identity as doc_id", f"pos * {max_length}L as token_start", "col as content"
    )
    sequences = join_lookup(packed, chunks, ["doc_id", "token_start"])
    return sequences.withColumn("doc_id", col("doc_id.doc_id"))


def assemble_batches(sequences: DataFrame) -> DataFrame:
    """Aggregate ``pack_texts`` output into one row per batch, with ``contents`` in slot order.

    Batch size is bounded by the token budget. Sequences with zero tokens are excluded.
    """
    slots = array_sort(collect_list(struct("slot", "content")))
    batches = sequences.filter("batch_id is not null").groupBy(
        "batch_id", "padded_length"
    )
    return batches.agg(slots["content"].alias("contents"))


def _chunk_by_words(texts: DataFrame, max_length: int) -> DataFrame:
    # Possessive quantifiers let Java's regex engine iterate instead of recursing once per word.
    chunk_pattern = lit(rf"\s*+(?:{WORD_PATTERN}+\s*+){{1,{max_length}}}+")
    exceeds_max_length = col("n_tokens") > max_length
    chunks = when(
        exceeds_max_length, regexp_extract_all("text", chunk_pattern, 0)
    ).otherwise(array("text"))
    return texts.withColumn("n_tokens", word_count("text")).withColumn("pieces", chunks)


def _chunk_by_tokens(
    texts: DataFrame, tokenizer: TokenizerFile, max_length: int
) -> DataFrame:
    starts = expr(f"sequence(1, greatest(size(ids), 1), {max_length})")
    chunks = transform(starts, lambda start: F.slice("ids", start, max_length))
    encoded = texts.withColumn("ids", _token_ids(tokenizer))
    return encoded.withColumns({"n_tokens": size("ids"), "pieces": chunks})


def _token_ids(tokenizer: TokenizerFile) -> Column:
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.id_encoder()
        for texts in batches:
            ids = [np.asarray(encode(text.as_py()), np.int32) for text in texts]
            yield pa.array(ids, pa.list_(pa.int32()))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return arrow_udf(encode_batches, "array<int>").asNondeterministic()(
        sanitize_text("text")
    )

"""Helpers for joining small tables to documents, broadcasting where safe to avoid shuffling text."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from hourbook.sources.storage import materialize

BROADCAST_THRESHOLD_KEY = "spark.hourbook.llm.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 96


def broadcast_if_small(
    df: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its estimated size is small enough.

    ``variable_bytes`` is the size of a row's strings and arrays. Above the session's
    ``spark.hourbook.llm.broadcastBytes`` (default 32 MB), a join shuffles both sides as usual.
    """
    row_bytes = lit(_BYTES_PER_ROW)
    if variable_bytes is not None:
        row_bytes += zeroifnull(variable_bytes)
    observation = Observation()
    materialized = materialize(df.observe(observation, F.sum(row_bytes).alias("bytes")))
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        broadcast(materialized)
        if (observation.get.get("bytes") or 0) <= threshold
        else materialized
    )


def pack_row_struct(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``keys`` to avoid column name collisions."""
    return df.select(struct("*").alias("row"), *keys)


def text_key_columns() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``) that distinguishes rows sharing an id."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents, returning ``doc_id``, ``text`` and integer ``label``.

    Selects the ids with the smallest hashes, so the sample is deterministic, and ``limit`` bounds
    the broadcast size. Labels with a null id or value are ignored. Rows are deduplicated by id,
    keeping the maximum label and the maximum text.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).cast("int").alias("label")
    ).dropna()
    id_hash = xxhash64("doc_id")
    # Prefilter to about twice the sample size so the final sort stays small for any input.
    n_ids = valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
    sampled_labels = (
        valid_labels.filter(
            id_hash / 2.0**64 + 0.5 <= (2 * limit + 100) / max(n_ids, 1)
        )
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. See the operator docstrings for how nulls,
empty or long texts and duplicate rows are handled. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from hourbook.llm.line_dedup import apply_keep_bitmaps, compute_keep_bitmaps
from hourbook.llm.mixing import apply_mix
from hourbook.llm.near_dedup import drop_near_duplicates
from hourbook.llm.queries import read_table, plan_standard_mix, read_training_labels
from hourbook.llm.sequences import pack_texts
from hourbook.llm.tokenizer_files import TokenizerFile
from hourbook.llm.toxicity import drop_toxic, fit_toxicity
from hourbook.sources.storage import materialize, materialize_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the training labels and drop documents classified as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents and update ``n_chars``."""
    deduped_df = apply_keep_bitmaps(
        docs, materialize(compute_keep_bitmaps(docs)), drop_emptied=True
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at >= 80% five-word shingle similarity, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source matches its target weight."""
    _, plan, budget = plan_standard_mix(docs)
    return apply_mix(docs, plan, budget)


def pack_into_batches(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack every document copy into padded batches, one row per sequence with its content.

    If a ``tokenizer`` file path is given, the content is token ids. Otherwise it is text, and each
    word counts as one token.
    """
    return pack_texts(docs, TokenizerFile.read(tokenizer) if tokenizer else None)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is materialized to shared storage and retained until the next stage's output
    is written. The final output contains the cleaned content; use ``sequences.assemble_batches`` to
    group it by batch.
    """
    *preprocessing_steps, packing_step = (
        partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES
    )
    steps = [*preprocessing_steps, partial(packing_step, tokenizer=tokenizer)]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)

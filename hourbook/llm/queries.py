"""LLM data queries with production settings, run on a directory of ``<table>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, inline, struct

from hourbook.llm.collocations import find_frequent_phrases, rank_collocations
from hourbook.llm.fingerprints import compute_fingerprints
from hourbook.llm.joins import text_key_columns
from hourbook.llm.line_dedup import apply_keep_bitmaps, compute_keep_bitmaps
from hourbook.llm.mixing import (
    assign_weights_round_robin,
    compute_mix_decisions,
    plan_mix,
)
from hourbook.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from hourbook.llm.packing import pack_batches
from hourbook.llm.quality import fit_quality, score_quality
from hourbook.llm.quality_rules import fit_line_labeller, evaluate_documents
from hourbook.llm.search import to_sparse_rows, top_k
from hourbook.llm.spelling import count_words, extract_words, find_spelling_variants
from hourbook.llm.token_counts import attribute_tokens, outline_sections
from hourbook.llm.tokenizer_files import TokenizerFile
from hourbook.llm.toxicity import fit_toxicity, score_toxicity
from hourbook.llm.web_archives import reader
from hourbook.llm.web_archives.writer import write_archives
from hourbook.llm.words import word_count
from hourbook.operators.joins import join_lookup
from hourbook.sources.storage import Folder, materialize, scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
COLLOCATIONS_PER_LANGUAGE = 2000
MIN_WORD_LENGTH = 7

# Quality grades for labelled documents, from worst to best.
GRADES = ("junk", "sound but abusive", "fit for training")


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "labels").filter(~is_held_out())


def plan_standard_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Return per-document word counts, the production mix plan and its word budget."""
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    budget = MIX_SHARE * (sizes.agg(F.sum("size")).first()[0] or 0)
    weights = assign_weights_round_robin(sizes, SOURCE_WEIGHTS)
    return sizes, plan_mix(sizes, weights, [budget], max_epochs=MAX_EPOCHS), budget


def find_standard_variants(words: DataFrame) -> DataFrame:
    """Find spelling variants among words that meet the minimum length and occur at least twice."""
    return find_spelling_variants(count_words(words, MIN_WORD_LENGTH, min_count=2))


def length_bucket_batches(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document's sequences to a bucket, batch and slot, counting words as tokens."""
    docs = read_table(spark, source, "documents")
    return pack_batches(docs.select("doc_id", word_count("text").alias("n_tokens")))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix.

    Sources get weights 5, 2 and 1 round-robin and share a budget of 150% of the total word count.
    Each source is capped at two epochs.
    """
    sizes, plan, _ = plan_standard_mix(read_table(spark, source, "documents"))
    return compute_mix_decisions(sizes, plan).drop("budget")


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and report each page's size and SHA-1.

    If ``output`` is not set, archives are written to a new folder under ``spark.checkpoint.dir``
    that is removed on application exit. Archives from earlier runs are neither deleted nor read.
    """
    output_dir = output or scratch_folder(spark, "archives")
    archives = write_archives(read_table(spark, source, "pages"), output_dir)
    if not output:
        Folder(spark, output_dir).remove_at_exit()
    index = reader.read_archive_index(reader.list_archive_members(archives))
    records = reader.read_records(index).selectExpr(
        "path",
        "page_id",
        "bigint(length(payload)) as payload_bytes",
        "sha1(payload) as payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
    )
    records = materialize(records)
    reader.validate_record_counts(records, archives)
    resolved = reader.resolve_revisits(
        records.drop("path"), "payload_bytes", "payload_digest"
    )
    return resolved.drop("record_id", "refers_to_record")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and the clauses that contribute to it."""
    docs = read_table(spark, source, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, source))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "clauses"
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find every 50th id's top five neighbours by inner product, quantizing vectors to 1/256."""
    vectors = to_sparse_rows(
        read_table(spark, source, "embeddings"), "vec_id", "embedding", scale=256
    )
    neighbours = top_k(vectors.filter("id % 50 = 0"), vectors, 5, skip_own_id=True)
    return neighbours.withColumnRenamed("id", "vec_id")


def repeated_line_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's dropped boilerplate line count and the SHA-256 of its cleaned text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    bitmaps = materialize(compute_keep_bitmaps(docs))
    cleaned_docs = apply_keep_bitmaps(
        docs.withColumn("identity", struct(*text_key_columns())), bitmaps
    )
    digests = cleaned_docs.selectExpr(
        "identity", "sha2(coalesce(text, ''), 256) as kept_sha256"
    )
    line_counts = bitmaps.withColumn("identity", struct("doc_id", "text_hash"))
    report = join_lookup(line_counts, digests.dropDuplicates(["identity"]), "identity")
    return report.select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group and keep flag, using four-word shingles."""
    docs = read_table(spark, source, "documents")
    groups = find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's expected grade and flag those likely to have the top grade.

    Training grades combine the ``quality`` and ``toxic`` labels, in the order of ``GRADES``.
    """
    docs = read_table(spark, source, "documents")
    top_grade = len(GRADES) - 1
    grade = expr("case quality when 0 then 0 when 1 then 2 - toxic end").alias("grade")
    model = fit_quality(
        docs, read_training_labels(spark, source).select("doc_id", grade), len(GRADES)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        col("at_least")[1].alias("sound_probability"),
        col("at_least")[top_grade].alias("tail_probability"),
        (col("at_least")[top_grade] >= 0.5).alias("kept"),
    )


def text_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 128-byte similarity fingerprint for each document."""
    return compute_fingerprints(read_table(spark, source, "documents"))


def section_token_counts(
    spark: SparkSession, source: str, tokenizer: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Count the tokens in each document's opening sentence, lead and body."""
    docs = read_table(spark, source, "documents")
    token_counts = attribute_tokens(
        docs, outline_sections("text"), TokenizerFile.read(tokenizer)
    )
    sections = token_counts.select(
        "doc_id", col("n_tokens").alias("document_tokens"), inline("sections")
    )
    column_mapping = {"name": "section", "start": "char_start", "end": "char_end"}
    return sections.withColumnsRenamed(column_mapping)


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its
    weakest split, and ``n`` is the total word count.
    """
    ranked = rank_collocations(
        find_frequent_phrases(read_table(spark, source, "documents"))
    )
    column_mapping = {"count": "a", "left_count": "l", "right_count": "r", "total": "n"}
    return ranked.filter(col("rank") <= COLLOCATIONS_PER_LANGUAGE).withColumnsRenamed(
        column_mapping
    )


def spelling_variant_report(spark: SparkSession, source: str) -> DataFrame:
    """Map long words to a spelling at edit distance 1 that is at least ten times as frequent."""
    return find_standard_variants(
        extract_words(read_table(spark, source, "documents"), MIN_WORD_LENGTH)
    )


def quality_rule_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's length, repetition, content line ratio and keep flag."""
    docs = read_table(spark, source, "documents")
    return evaluate_documents(
        docs, fit_line_labeller(docs, read_training_labels(spark, source))
    )

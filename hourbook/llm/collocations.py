"""Frequent phrase mining with Toivonen's sampling algorithm (VLDB 1996), and collocation ranking.

1. Mine a sample of the documents at a lowered support threshold to generate candidate phrases.
2. Count the candidates and their negative border in one full pass. Every other phrase contains a
   border phrase, so if no border phrase is frequent, all frequent phrases have been found.
3. Frequent border phrases are misses. Expansion passes count the longer phrases that contain them,
   until a pass finds no frequent phrase on the new border.

The sample only affects how many phrases are counted. The result is exact for any sample.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
)

from hourbook.functions.draws import Draws
from hourbook.llm.arrays import split_batches
from hourbook.llm.hash_filter import HashFilter
from hourbook.llm.phrase_scans import (
    COUNTS_SCHEMA,
    SIZE_SHIFT,
    TokenizedBatch,
    scan_around,
    scan_sample,
    scan_with_border,
)
from hourbook.llm.words import sanitize_text
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordered import number_rows
from hourbook.session import changed_setting
from hourbook.sources.storage import materialize, materialize_with_shuffle_cleanup

logger = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"

# Scans process small chunks, so larger Arrow batches would only waste executor memory.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "3m")


@dataclass(frozen=True)
class SamplingConfig:
    """Tuning options for candidate generation and border expansion. None affects the result.

    ``share`` is the fraction of documents sampled. The sample's support threshold is ``margin``
    standard deviations below the expected sample count of a phrase at minimum support. Candidates
    are sent to tasks as a Bloom filter of at most ``filter_bytes``; false positives just become
    extra candidates. Each expansion pass covers ``sizes_per_pass`` phrase lengths.
    """

    share: float = 0.1
    margin: float = 1.5
    filter_bytes: int = 32 << 20
    sizes_per_pass: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.sizes_per_pass < 1 or not 0 <= self.share <= 1:
            raise ValueError(
                "A pass must cover a length, and the share be from 0 to 1."
            )

    def threshold(self, min_count: int) -> int:
        expected = self.share * min_count
        return max(
            1, int(expected - self.margin * math.sqrt(expected * (1 - self.share)))
        )


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Find phrases of up to ``max_words`` words with at least ``min_count`` occurrences per language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. The empty phrase holds the total word
    count. Text is ASCII-lowercased and split on spaces and tabs, and phrases never span
    ``phrase_scans.PHRASE_DELIMITERS``. Overlapping occurrences, duplicate rows and rows with a null
    id are all counted. Long texts are not truncated. Null text is treated as empty, and a null
    language as ``UNKNOWN_LANGUAGE``.
    """
    if min_count < 1 or not 1 <= max_words < 2 ** (64 - SIZE_SHIFT):
        raise ValueError(
            "The count must be positive, and phrases from 1 to 15 words long."
        )
    lang = sanitize_text(coalesce("lang", lit(UNKNOWN_LANGUAGE))).alias("lang")
    is_sampled = Draws(sampling.seed, "doc_id").chance("sample", sampling.share)

    def count_frequent(
        df: DataFrame, scan: Callable, min_support: int = min_count
    ) -> DataFrame:
        texts = df.select(lang, sanitize_text("text").alias("text"))
        counts = texts.mapInArrow(partial(_scan_batches, scan=scan), COUNTS_SCHEMA)
        totals = counts.groupBy("key", "lang", "phrase").agg(
            F.sum("count").alias("count")
        )
        n_words = shiftrightunsigned("key", SIZE_SHIFT).cast("int")
        frequent_counts = totals.filter(col("count") >= min_support)
        with changed_setting(df.sparkSession, *_ARROW_BATCH_SIZE_CONF):
            return materialize_with_shuffle_cleanup(
                frequent_counts.withColumn("n_words", n_words)
            )

    def build_filter(phrases: DataFrame) -> HashFilter:
        return HashFilter.of(phrases, sampling.filter_bytes)

    sample = docs.filter(is_sampled)
    sample_threshold = sampling.threshold(min_count)
    candidate_filter = build_filter(
        count_frequent(
            sample, partial(scan_sample, max_words=max_words), sample_threshold
        )
    )
    phrase_counts = count_frequent(
        docs, partial(scan_with_border, max_words=max_words, proposed=candidate_filter)
    )
    frequent = phrase_counts.filter("phrase is not null")
    misses = phrase_counts.filter("phrase is null")
    max_covered_size = 0
    while min_miss_size := misses.agg(F.min("n_words")).first()[0]:
        start_size = max(min_miss_size, max_covered_size + 1)
        max_covered_size = min(start_size + sampling.sizes_per_pass - 1, max_words)
        logger.info(
            "Expanding the border to phrases of %d to %d words.",
            start_size,
            max_covered_size,
        )
        sizes = range(start_size, max_covered_size + 1)
        miss_filter = build_filter(misses)
        known_filter = build_filter(frequent.union(misses))
        expanded = count_frequent(
            docs,
            partial(scan_around, sizes=sizes, failed=miss_filter, known=known_filter),
        )
        frequent = frequent.union(expanded)
        if max_covered_size == max_words:
            break
        border_misses = expanded.filter(col("n_words") == max_covered_size)
        misses = misses.filter(col("n_words") > max_covered_size).union(border_misses)
    # A Bloom filter false positive can cause two passes to emit the same phrase and count.
    return materialize(frequent.select("lang", "phrase", "n_words", "count").distinct())


def rank_collocations(phrases: DataFrame, nested_percent: int = 100) -> DataFrame:
    """Rank multi-word phrases from ``find_frequent_phrases`` by association strength per language.

    Each two-way split of a phrase scores floor(1000 * count * total / (left * right)), computed
    exactly from the counts of both parts and the total word count. The lowest-scoring split is
    used, with ties going to the first. A phrase is excluded if a longer phrase containing it
    accounts for at least ``nested_percent`` of its occurrences. Ranking ties are broken by count,
    then by the phrase's UTF-8 bytes.

    Returns ``lang``, ``rank`` (1-based), ``phrase``, ``count``, ``left_count``, ``right_count``,
    ``total`` and ``score``.
    """
    candidates = phrases.filter("n_words >= 2")
    # Checking one-word extensions is enough: extending a phrase further cannot increase its count.
    subphrases = array(
        *(expr(f"substring_index(phrase, ' ', {sign}(n_words - 1))") for sign in "+-")
    )
    extension_counts = (
        candidates.filter("n_words > 2")
        .select("lang", explode(subphrases).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    splits = (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .filter(
            isnull("longer") | (100 * col("longer") < nested_percent * col("count"))
        )
        .withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
        .selectExpr(
            "lang",
            "phrase",
            "count",
            "cut",
            "substring_index(phrase, ' ', cut) as left_part",
            "substring_index(phrase, ' ', cut - n_words) as right_part",
        )
    )
    for side in ("left", "right"):
        part_counts = phrases.selectExpr(
            "lang", f"phrase as {side}_part", f"count as {side}_count"
        )
        splits = join_lookup(splits, part_counts, ["lang", f"{side}_part"])
    totals = phrases.filter("n_words = 0").selectExpr("lang", "count as total")
    score = expr(
        "(cast(count as decimal(38,0)) * total * 1000)"
        " div (cast(left_count as decimal(38,0)) * right_count) as score"
    )
    weakest_splits = (
        join_lookup(splits, totals, "lang")
        .groupBy("lang", "phrase", "count", "total")
        .agg(F.min(struct(score, "cut", "left_count", "right_count")).alias("cut"))
        .select("lang", "phrase", "count", "total", "cut.*")
    )
    ranked = number_rows(
        weakest_splits, "rank", [desc("score"), desc("count"), "phrase"], ["lang"]
    )
    count_columns = ["count", "left_count", "right_count", "total"]
    return ranked.select("lang", "rank", "phrase", *count_columns, "score")


def _scan_batches(
    batches: Iterable[pa.RecordBatch], scan: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield from scan(TokenizedBatch(batch))

"""Group spelling variants using exact neighbour search at edit distance 1.

Every prefix is a node in a trie of the words, and every suffix is a node in a trie of the reversed
words. An edit position is therefore keyed by a pair of integers: its prefix and suffix node ids.
The position is either a skipped letter or a gap where a letter could be inserted. Two words differ
by one substitution if both skip a letter at the same key, and by one insertion if one skips a
letter where the other has a gap (Amir et al., "Text Indexing and Dictionary Matching with
One Error", 2000).

Words that share a key differ only in the skipped letter, so their number is at most the alphabet
size plus one. Neighbours are counted per key without enumerating word pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    length,
    lit,
    regexp_extract_all,
    reverse,
    when,
)

from hourbook.llm.tries import with_trie_paths
from hourbook.llm.words import ascii_lower
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordered import number_rows
from hourbook.sources.storage import materialize, materialize_with_metrics

# ASCII letters and the upper block of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z is lowercased, and texts are never truncated. Null or empty texts produce no words.
    Duplicate rows and rows with a null id are processed normally.
    """
    matches = regexp_extract_all("text", lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower("word"))


def count_words(words: DataFrame, min_length: int = 1, min_count: int = 1) -> DataFrame:
    """Return the count ``n`` of each ``word`` that meets ``min_length`` and ``min_count``."""
    long_words = words.filter(length("word") >= min_length)
    counts = long_words.groupBy("word").agg(count("*").alias("n"))
    return counts.filter(col("n") >= min_count)


def find_spelling_variants(
    vocabulary: DataFrame, min_frequency_ratio: int = 10
) -> DataFrame:
    """Map each likely misspelled ``word`` to a much more frequent spelling.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    ``form`` is its neighbour with the highest count ``n``, with ties broken by code point order,
    provided that count is at least ``min_frequency_ratio`` times its own. Its ``root`` is the last
    word in the chain of forms. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``. If a word has no form, ``form`` and ``form_n`` are null and it is its own root.

    Counts of duplicate words are summed. Null words and null or non-positive counts are ignored.
    Empty strings and very long words are processed normally.
    """
    if min_frequency_ratio < 2:
        raise ValueError(
            "A form must be at least twice as frequent, or forms could run in a loop."
        )
    valid_words = vocabulary.filter("word is not null and n > 0")
    word_counts = valid_words.groupBy("word").agg(F.sum("n").alias("n"))
    # Rank the words once, so the best candidate in any group is the one with the minimum rank.
    ranked_words = number_rows(word_counts, "rank", [desc("n"), "word"])
    forms = ranked_words.selectExpr("rank as best", "word as form", "n as form_n")
    with_neighbours = ranked_words.join(
        _find_neighbours(ranked_words), "rank", "left"
    ).fillna({"n_near": 0})
    # Words without neighbours join on their own rank to avoid skew on the null join key.
    candidates = with_neighbours.withColumn("best", coalesce("best", "rank"))
    meets_frequency_ratio = (
        col("form_n") >= col("n").cast("decimal(20,0)") * min_frequency_ratio
    )
    variants = materialize(
        join_lookup(candidates, forms, "best", "left", meets_frequency_ratio)
    )
    with_roots = variants.join(_resolve_roots(variants), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "nvl(root, word) as root", "n", "n_near", "form_n"
    )


def _find_neighbours(ranked_words: DataFrame) -> DataFrame:
    """Return the neighbour count for each ``rank`` that has neighbours.

    ``best`` is the minimum rank among the word and its neighbours.
    """
    with_prefixes = with_trie_paths(
        ranked_words.select("rank", "word"), "prefixes", "word"
    )
    trie_paths = with_trie_paths(with_prefixes, "suffixes", reverse("word"))
    # Deleting any letter in a run of identical letters gives the same word; count only the first.
    edit_positions = trie_paths.selectExpr(
        "rank",
        "prefixes",
        "reverse(suffixes) as suffixes",
        "split(word, '') as letters",
    ).selectExpr(
        "rank",
        """inline(transform(prefixes, (prefix, at) -> struct(
               prefix,
               suffixes[at] as after_gap,
               get(suffixes, at + 1) as after_letter,
               not get(letters, at) <=> get(letters, at - 1) as starts_run)))""",
    )
    edit_keys = edit_positions.selectExpr(
        "rank",
        "prefix",
        "stack(2, after_gap, null, after_letter, starts_run) as (suffix, starts_run)",
    ).filter("suffix is not null")

    key_window = Window.partitionBy("prefix", "suffix")
    is_gap = isnull("starts_run")
    n_insertions = count_if("starts_run").over(key_window)
    n_deletions = count_if(is_gap).over(key_window) * col("starts_run").cast("int")
    n_substitutions = count("starts_run").over(key_window) - 1
    return (
        edit_keys.select(
            "rank",
            when(is_gap, n_insertions)
            .otherwise(n_deletions + n_substitutions)
            .alias("n_near"),
            F.min("rank").over(key_window).alias("best"),
        )
        .filter("n_near > 0")
        .groupBy("rank")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve each chain of forms to its root by pointer jumping.

    Counts at least double at each link, so a chain has fewer than 64 links.
    """
    links = variants.filter("form is not null").selectExpr("word", "form as root")
    while True:
        jumps = join_lookup(
            links, links.selectExpr("word as root", "root as onward"), "root", "left"
        )
        jumps, (n_updated,) = materialize_with_metrics(jumps, count("onward"))
        links = jumps.selectExpr("word", "coalesce(onward, root) as root")
        if not n_updated:
            return links

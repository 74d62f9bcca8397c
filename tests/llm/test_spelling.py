"""Tests for trie node IDs and spelling variants against pairwise comparison of synthetic words."""

import random
from collections import Counter

import pytest

from hourbook.llm.spelling import count_words, extract_words, find_spelling_variants
from hourbook.llm.tries import with_trie_paths
from tests.llm.corpus import make_documents_df
from tests.support import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("many_tasks")


def random_words(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices("aaabé😀", k=rng.randint(0, 6))) for _ in range(count)]


def are_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    first_mismatch = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return longer[:first_mismatch] + longer[first_mismatch + 1 :] == shorter


def brute_force_corrections(counts: Counter, min_frequency_ratio: int) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if are_within_one_edit(word, other)]
        for word in counts
    }
    top_candidates = {
        word: min(neighbors[word] or [word], key=lambda w: (-counts[w], w))
        for word in counts
    }
    corrections = {
        word: candidate
        for word, candidate in top_candidates.items()
        if counts[candidate] >= min_frequency_ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def test_node_ids_map_one_to_one_to_prefixes_across_partitions(spark, configured):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    words = random_words(200) + [
        f"a long shared start {word}" for word in random_words(500)
    ]
    words_df = make_df(spark, "word string", [(word,) for word in words])
    paths = collect_sorted(with_trie_paths(words_df, "path", "word"))
    assert [(word, len(path) - 1) for word, path in paths] == sorted(
        (w, len(w)) for w in words
    )
    nodes = {
        (word[:depth], node) for word, path in paths for depth, node in enumerate(path)
    }
    assert len(nodes) == len(dict(nodes)) == len({node for _, node in nodes})


@pytest.mark.parametrize("dominance", [2, 10])
def test_variants_match_brute_force(spark, dominance):
    rng, long_word = random.Random(6), "xy" * 10_000
    rows = [
        (word, rng.choice([1, 1, 2, 10, 20, 100, 1000])) for word in random_words(600)
    ]
    rows += [("chain" + "z" * step, 10**step) for step in range(18)]
    rows += [
        (long_word, 50),
        (long_word[1:], 5),
        (long_word[:7777] + "q" + long_word[7778:], 6),
        ("lonely", 3),
    ]
    counts = Counter()
    for word, n in rows:
        counts[word] += n
    vocabulary = make_df(
        spark, "word string, n bigint", [*rows, (None, 9), ("q", None), ("r", 0)]
    )
    variants = find_spelling_variants(
        vocabulary.selectExpr("*", "1 as rank", "2 as form"), dominance
    )
    assert collect_sorted(variants) == brute_force_corrections(counts, dominance)


def test_counts_whole_alphabetic_tokens_in_edge_case_rows(spark):
    texts = [
        None,
        "",
        "Émile's ÉCOLE_école",
        "Émile's ÉCOLE_école",
        "ab3abŁ" * 50_000 + " Finis",
    ]
    docs = make_documents_df(spark, [(None, "TAIL"), *enumerate(texts)])
    assert collect_sorted(count_words(extract_words(docs, 2))) == sorted(
        {
            "tail": 1,
            "Émile": 2,
            "École": 2,
            "école": 2,
            "ab": 100_000,
            "finis": 1,
        }.items()
    )
    assert (
        len(collect_sorted(count_words(extract_words(docs), min_length=5, min_count=2)))
        == 3
    )

"""Tests that phrase mining matches brute-force counts regardless of the sampled candidates."""

import logging
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hourbook.llm.collocations import (
    SamplingConfig,
    find_frequent_phrases,
    rank_collocations,
)
from hourbook.llm.hash_filter import HashFilter
from hourbook.llm.phrase_scans import TokenizedBatch, scan_around, scan_sample
from tests.llm.corpus import ascii_lower, with_colliding_columns
from tests.support import make_df, collect_sorted

DOCUMENTS_SCHEMA = "doc_id bigint, lang string, text string"
PHRASES_SCHEMA = "lang string, phrase string, n_words int, count bigint"
MIN_COUNT = 6


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocab = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "😀",
        "x y",
        "new york",
        "a\tb",
        ".",
        "\r",
        "c,d",
    ]
    vocab += [f"w{n}" for n in range(25)]
    weights = [9] * 13 + [1] * 25
    random_rows = [
        (
            n,
            rng.choice(["en", "de", "und", None]),
            " ".join(rng.choices(vocab, weights, k=n)),
        )
        for n in range(130)
    ]
    duplicate_row = (200, "fr", "only here do these six words. " * 3)
    edge_cases = [
        (None, "", "z " * 9),
        (201, "en", None),
        (202, None, ""),
        (203, "it", " ;\n"),
    ]
    return [
        *random_rows,
        duplicate_row,
        duplicate_row,
        *edge_cases,
        (204, "long", "la " * 400_000 + "the end. " * 6),
    ]


def brute_force_phrase_counts(rows: list[tuple]) -> dict[tuple, int]:
    counts = Counter()
    for _, lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(6):
                starts = range(len(words) - max(size, 1) + 1)
                lang_key = "und" if lang is None else lang
                counts.update((lang_key, tuple(words[i : i + size])) for i in starts)
    return {phrase: count for phrase, count in counts.items() if count >= MIN_COUNT}


def counts_to_rows(counts: dict[tuple, int]) -> list[tuple]:
    return sorted(
        (lang, " ".join(words), len(words), n) for (lang, words), n in counts.items()
    )


def brute_force_phrase_ranks(counts: dict[tuple, int], percent: int) -> list[tuple]:
    scored, rank_by_lang = [], Counter()
    for (lang, words), count in counts.items():
        is_nested = any(
            words in (other_words[i : i + len(words)] for i in range(5))
            for (other_lang, other_words), other_count in counts.items()
            if other_lang == lang
            and len(other_words) > len(words)
            and 100 * other_count >= percent * count
        )
        if len(words) > 1 and not is_nested:
            total_words = counts[lang, ()]
            splits = [(words[:k], words[k:]) for k in range(1, len(words))]
            split_counts = [
                (counts[lang, left], counts[lang, right]) for left, right in splits
            ]
            scores = [
                1000 * count * total_words // (left * right)
                for left, right in split_counts
            ]
            min_score_counts = split_counts[scores.index(min(scores))]
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    *min_score_counts,
                    total_words,
                    min(scores),
                )
            )
    ranked = []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        ranked.append((lang, rank_by_lang[lang], *rest))
    return sorted(ranked)


@pytest.mark.parametrize(
    ("sampling", "expansions"),
    [
        (SamplingConfig(share=1), {0}),
        (SamplingConfig(share=0, sizes_per_pass=1), {5}),
        (SamplingConfig(share=0.4, margin=-1, sizes_per_pass=2), {1, 2, 3}),
        (SamplingConfig(share=0.02, filter_bytes=128), {1, 2}),
    ],
)
def test_counts_are_exact_for_any_sampling_config(
    spark, rows, caplog, sampling, expansions
):
    docs_df = with_colliding_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    ).repartition(3)
    with caplog.at_level(logging.INFO, "hourbook.llm.collocations"):
        phrases_df = find_frequent_phrases(docs_df, MIN_COUNT, sampling=sampling)
    assert collect_sorted(phrases_df) == counts_to_rows(brute_force_phrase_counts(rows))
    assert caplog.text.count("Expanding the border") in expansions


@pytest.mark.parametrize("percent", [100, 40])
def test_ranks_match_brute_force(spark, rows, percent):
    counts = brute_force_phrase_counts(rows)
    # Products of these counts overflow 64 bits, and both trigram splits floor to the same score.
    large_counts = {
        "": 4 * 10**15 + 1,
        "p": 10**15 + 7,
        "q": 10**15,
        "r": 10**15 + 9,
        "p q r": 10**13,
    }
    large_counts |= {"p q": 3 * 10**14, "q r": 3 * 10**14}
    counts |= {
        ("huge", tuple(phrase.split())): count for phrase, count in large_counts.items()
    }
    ranked_df = rank_collocations(
        make_df(spark, PHRASES_SCHEMA, counts_to_rows(counts)), percent
    )
    assert collect_sorted(ranked_df) == brute_force_phrase_ranks(counts, percent)


def make_tokens(text: str) -> TokenizedBatch:
    return TokenizedBatch(pa.record_batch({"lang": ["en"], "text": [text]}))


def test_expansion_prunes_phrases_with_known_infrequent_subphrase(spark):
    def build_filter(*phrases: str) -> HashFilter:
        scans = (
            list(scan_sample(make_tokens(text), len(text.split()))) for text in phrases
        )
        keys = [(scan[-1]["key"][0].as_py(),) for scan in scans]
        return HashFilter.of(make_df(spark, "key bigint", keys), max_bytes=1 << 20)

    failed_filter = build_filter("b c")
    known_filter = build_filter("a", "b", "c", "d", "a b", "b c")
    batches = scan_around(
        make_tokens("a b c d. rare b c. a b"), range(2, 5), failed_filter, known_filter
    )
    actual = {
        row["phrase"]: row["count"] for batch in batches for row in batch.to_pylist()
    }
    assert actual == {"b c": 2, "a b c": 1}


@pytest.mark.parametrize("size", [1, 2, 15])
def test_phrases_with_colliding_hashes_are_counted_separately(size):
    rng = random.Random(8)
    words = [f"w{rng.randrange(256)}" for _ in range(3_000)]
    words += [word for first in "aab" for word in (first, *words[:14])]
    starts = np.arange(len(words) - size + 1)
    colliding_keys = np.zeros(len(starts), np.uint64)
    actual = (
        make_tokens(" ".join(words))
        .spelled_counts(starts, colliding_keys, size)
        .to_pydict()
    )
    expected = Counter(" ".join(words[i : i + size]) for i in starts)
    assert sorted(zip(actual["phrase"], actual["count"])) == sorted(expected.items())


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 60_000)
    keys_df = make_df(spark, "key bigint", [(key,) for key in keys[:10_000].tolist()])
    matches = HashFilter.of(keys_df, max_bytes=1 << 20).holds(keys.view(np.uint64))
    assert matches[:10_000].all() and matches[10_000:].sum() < 25
    assert HashFilter.of(keys_df, max_bytes=1000).words.nbytes <= 1000

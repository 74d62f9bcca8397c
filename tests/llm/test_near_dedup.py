"""Tests for similarity sketches and near-duplicate grouping."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from hourbook.llm import near_dedup
from hourbook.llm.crowds import split_oversized_buckets
from hourbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hourbook.llm.sketches import (
    EMPTY_BIN,
    false_negative_probability,
    compute_similarity_sketches,
)
from hourbook.llm.tiles import stray_tiles
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_templated_page,
    generate_words,
    get_shingles,
)
from tests.support import make_df, collect_sorted


def brute_force_near_dedup(texts: dict, shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        common = len(shingle_sets[left] & shingle_sets[right])
        if common and 100 * common >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - common
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n])) for n in texts
    )


def simulate_sketch_matches(union: int, common: int, n_pairs: int) -> np.ndarray:
    """Return a boolean mask of matching sketch bins for random pairs of sets."""
    elements = (
        np.random.default_rng(4).integers(0, 2**63, (n_pairs, union)).astype(np.uint64)
    )
    sketches = [
        compute_similarity_sketches(
            subset.ravel(), np.repeat(range(n_pairs), subset.shape[1]), n_pairs, 240
        )
        for subset in (elements, elements[:, :common])
    ]
    assert not (np.array(sketches) == EMPTY_BIN).any()
    return sketches[0] == sketches[1]


@pytest.mark.parametrize(("union", "common"), [(2, 1), (5, 4), (60, 18), (2000, 1600)])
def test_sketches_are_dense_and_as_accurate_as_independent_samples(union, common):
    estimates = simulate_sketch_matches(union, common, 400).mean(axis=1)
    similarity = common / union
    independent_std = math.sqrt(similarity * (1 - similarity) / 240)
    assert abs(estimates.mean() - similarity) < 4 * independent_std / math.sqrt(400)
    assert estimates.std() < 1.1 * independent_std


@pytest.mark.parametrize("union", [5, 100, 1000])
def test_pairs_at_threshold_share_an_lsh_band(union):
    band_matches = (
        simulate_sketch_matches(union, union * 4 // 5, 2000)
        .reshape(-1, 40, 6)
        .all(axis=2)
    )
    assert (
        band_matches.any(axis=1).all() and false_negative_probability(0.8, 40, 6) < 1e-5
    )
    assert band_matches.mean() == pytest.approx(0.8**6, abs=0.015)


@pytest.mark.parametrize("block_shingles", [1 << 19, 1 << 13])
def test_groups_match_brute_force_for_any_block_size(spark, many_tasks, block_shingles):
    base = generate_words("base", 120)
    chain = generate_words("chain", 400)
    shared = generate_words("shared", 60)
    word_lists = [replace_random_words(base, n, n % 6) for n in range(150)]
    word_lists += [chain[start : start + 103] for start in range(0, 290, 10)]
    word_lists += [shared + generate_words(n, 9) for n in range(40)]
    word_lists += [
        generate_words("form", 60) + generate_words(-n, 5 + n % 13)
        for n in range(1, 120)
    ]
    word_lists += [
        generate_words("edge", 103),
        generate_words("edge", 83),
        generate_words("under", 103),
        generate_words("under", 82),
    ]
    word_lists += [
        generate_words("long", 30_000),
        replace_random_words(generate_words("long", 30_000), 1, 9),
        generate_words("long", 15_000),
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [None, None, "", " \n", "one", "ONE\n", "one two", "two one", "É x", "é x"]
    texts += ["a a a a a a", "a a a a", "a a a"]
    ids = random.Random(5).sample(range(-50, 10**6), len(texts))

    docs = make_documents_df(spark, list(zip(ids, texts)))
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(4), block_shingles=block_shingles
    )
    expected = brute_force_near_dedup(dict(zip(ids, texts)), 4)
    assert (
        collect_sorted(groups, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record how many texts `stray_tiles` shuffles for comparison in each search."""

    def stray_tiles_spy(*args):
        tiles = stray_tiles(*args)
        counts.append(tiles.count())
        return tiles

    counts = []
    monkeypatch.setattr(near_dedup, "stray_tiles", stray_tiles_spy)
    return counts


def test_templated_pages_avoid_all_pairs_comparison(spark, meetings):
    word_lists = [
        generate_words("template", 60) + generate_words(n, 9 + n % 3 * 4)
        for n in range(1200)
    ]
    word_lists += [word_lists[700][:-2], word_lists[701] + ["more"]]
    texts = {n: " ".join(words) for n, words in enumerate(word_lists)}
    docs = make_documents_df(spark, list(texts.items()))
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(4), block_shingles=1 << 14
    )
    assert collect_sorted(groups.drop("n_rows", "text_hash")) == brute_force_near_dedup(
        texts, 4
    )
    assert len(texts) // 3 < meetings[0] < 20 * len(texts)


def test_shuffle_size_scales_linearly_with_repeated_field_values(spark, meetings):
    sizes = (600, 2400)
    for size in sizes:
        pages = [generate_templated_page(n) for n in range(size)]
        # A page with half the fields of each of two pages is just similar enough to link them.
        pages += [pages[n][:150] + pages[n + 1][150:] for n in range(0, 200, 2)]
        texts = {n: " ".join(words) for n, words in enumerate(pages)}
        docs = make_documents_df(spark, list(texts.items()))
        groups = find_near_duplicate_groups(
            docs, SimilarityConfig(4), block_shingles=1 << 15
        )
        actual = collect_sorted(groups.drop("n_rows", "text_hash"))
        assert sum(kept for *_, kept in actual) == size - 100
        assert size > min(sizes) or actual == brute_force_near_dedup(texts, 4)
    assert all(count < 20 * size for count, size in zip(meetings, sizes))


def test_oversized_bucket_is_split_repeatedly_and_similar_pairs_share_a_tile(spark):
    rng = random.Random(3)
    n_fields = rng.choices([0, 3, 4], [1, 1, 30], k=900)
    field_values = [
        [100 * field + 2 * rng.randrange(12) for field in range(n)] for n in n_fields
    ]
    shingle_sets = [
        {*range(-15, 0), *values, *(value + 1 for value in values)}
        for values in field_values
    ]
    shingle_rows = [
        (shingle, n, len(doc_shingles))
        for n, doc_shingles in enumerate(shingle_sets)
        for shingle in doc_shingles
    ]
    shingles_df = make_df(
        spark, "shingle bigint, doc_id bigint, size bigint", shingle_rows
    )
    bucket_df = spark.range(len(shingle_sets)).selectExpr(
        "0L bucket",
        "0L core",
        "id doc_id",
        "id component",
        "250L weight",
        "false is_distinctive",
    )
    tiles = defaultdict(set)
    for tile, doc_id, _ in stray_tiles(
        split_oversized_buckets(bucket_df, lambda _: shingles_df, (4, 5))
    ).collect():
        tiles[doc_id].add(tile)
    pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 500 and all(
        tiles[a] & tiles[b] for a, b in similar_pairs
    )
    # Each document would need 225 tiles in the unsplit bucket, and about 25 after a single split.
    assert sum(map(len, tiles.values())) < 8 * len(shingle_sets)


def test_keeps_one_unmodified_row_per_group(spark):
    words = generate_words("text", 200)
    text, near_duplicate, unrelated = (
        " ".join(w)
        for w in (words, replace_random_words(words, 1, 1), generate_words("other", 9))
    )
    rows = [
        (1, text),
        (1, text),
        (1, "shorter"),
        (2, near_duplicate),
        (2, near_duplicate),
        (3, unrelated),
        (4, None),
    ]
    docs = make_documents_df(spark, [*rows, (5, None), (None, text), (None, text)])
    deduplicated_df = drop_near_duplicates(docs)
    deduplicated_rows = deduplicated_df.collect()
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        [(1, text), (3, unrelated), (4, None), (5, None), (None, text), (None, text)]
    )
    assert_extra_columns_preserved(deduplicated_df, docs, deduplicated_rows)


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)

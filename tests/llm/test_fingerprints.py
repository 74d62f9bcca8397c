"""Tests for one-permutation MinHash fingerprints and their similarity estimates."""

from itertools import count
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from hourbook.llm.arrays import splitmix64
from hourbook.llm.fingerprints import (
    Fingerprinter,
    compute_fingerprints,
    fingerprint_to_hex,
)
from hourbook.llm.words import shingle_hashes
from tests.llm.corpus import make_documents_df, jaccard, generate_words, get_shingles
from tests.support import make_df, get_physical_plan, collect_sorted


def estimate_similarities(spark, fingerprinter, pairs):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    fingerprints_df = make_df(spark, "at int, a string, b string", rows).withColumns(
        {name: fingerprinter.fingerprint(name) for name in "ab"}
    )
    return [
        value
        for _, value in collect_sorted(
            fingerprints_df.select("at", fingerprinter.similarity("a", "b"))
        )
    ]


def reference_fingerprint_fields(text: str, bins: int, bits: int) -> list[int]:
    """Compute the low bits of each bin without vectorization, one shingle and probe at a time."""

    def hash64(value: int, seed: int = 0) -> int:
        return int(splitmix64(np.array([value], np.uint64), seed)[0])

    def get_bin(value: int) -> int:
        return (value >> 32) * bins >> 32

    shingles = shingle_hashes(pa.array([text]), 5)[0].tolist() or [0]
    min_hashes, fields = {}, []
    for value in sorted(map(hash64, shingles)):
        min_hashes.setdefault(get_bin(value), value >> 1)
    for bin_id in range(bins):
        probes = (get_bin(hash64(attempt * bins + bin_id, 1)) for attempt in count())
        source_bin = (
            bin_id
            if bin_id in min_hashes
            else next(probe for probe in probes if probe in min_hashes)
        )
        fields.append(hash64(min_hashes[source_bin] ^ hash64(bin_id)) % 2**bits)
    return fields


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_fingerprints_and_similarities_match_reference(spark, bits):
    fingerprinter = Fingerprinter(bins=64, bits=bits)
    texts = [
        " ".join(generate_words("growing", n_words))
        for n_words in (0, 1, 6, 9, 40, 70, 2000)
    ]
    expected = [reference_fingerprint_fields(text, 64, bits) for text in texts]
    fingerprints_df = compute_fingerprints(
        make_documents_df(spark, list(enumerate(texts))), fingerprinter
    )
    unpacked = [
        [(word >> shift) % 2**bits for word in words for shift in range(0, 64, bits)]
        for _, words in collect_sorted(fingerprints_df)
    ]
    assert unpacked == expected

    match_rates = [
        mean(a == b for a, b in zip(*pair)) for pair in zip(expected, expected[1:])
    ]
    bias_corrected = [
        max(0, (rate - 2**-bits) / (1 - 2**-bits)) for rate in match_rates
    ]
    assert estimate_similarities(
        spark, fingerprinter, zip(texts, texts[1:])
    ) == pytest.approx(bias_corrected)


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits):
    def make_overlapping_pair(seed, n_words):
        words = generate_words(seed, n_words + n_words // 3)
        return " ".join(words[:n_words]), " ".join(words[-n_words:])

    pairs = [
        make_overlapping_pair(seed, n_words)
        for n_words in (15, 90, 3000)
        for seed in range(150)
    ]
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
    errors = [
        estimate - jaccard(get_shingles(a, 5), get_shingles(b, 5))
        for estimate, (a, b) in zip(estimates, pairs)
    ]
    for start in (0, 150, 300):
        assert abs(mean(errors[start : start + 150])) < 0.015
    assert max(map(abs, errors)) < (0.25 if bits == 1 else 0.16)


def test_similarity_of_identical_disjoint_and_overlapping_shingle_sets(spark):
    long_text = " ".join(generate_words("long", 300_000))
    identical_pairs = [(None, ""), ("", " \n"), ("A  b", "a b"), (long_text, long_text)]
    disjoint_pairs = [
        ("", "word"),
        ("É", "é"),
        *((f"a{n}", f"b{n}") for n in range(200)),
    ]
    overlapping_pair = (
        long_text,
        " ".join(generate_words("long", 200_000) + generate_words("end", 100_000)),
    )
    *estimates, overlap_estimate = estimate_similarities(
        spark, Fingerprinter(), [*identical_pairs, *disjoint_pairs, overlapping_pair]
    )
    assert (
        estimates[:4] == [1] * 4 and 0 <= min(estimates[4:]) <= max(estimates[4:]) < 0.1
    )
    assert overlap_estimate == pytest.approx(0.5, abs=0.12)


def test_fingerprints_every_row_without_shuffle(spark):
    rows = [(1, "some text"), (1, "some text"), (None, "some text"), (2, None)]
    fingerprints_df = compute_fingerprints(make_documents_df(spark, rows))
    actual = collect_sorted(
        fingerprints_df.select("doc_id", fingerprint_to_hex("fingerprint"))
    )
    assert [doc_id for doc_id, _ in actual] == [None, 1, 1, 2]
    assert (
        actual[0][1] == actual[1][1] == actual[2][1] != actual[3][1]
        and len(actual[3][1]) == 256
    )
    assert "Exchange" not in get_physical_plan(fingerprints_df)
    assert compute_fingerprints(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="multiple of 64"):
        Fingerprinter(bins=10)

"""Tests for token spans and token attribution to sections."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.token_counts import (
    ATTRIBUTION_RULES,
    allocate_tokens_to_sections,
    attribute_tokens,
    concat_fields_with_sections,
    outline_sections,
)
from hourbook.llm.tokenizer_files import TokenizerFile
from tests.llm.corpus import make_documents_df, with_colliding_columns
from tests.support import make_df, get_physical_plan, collect_sorted

SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, parts array<struct<name string, start int, end int>>"
)
TEXTS = ["", "Hello world", " naïve 😀 𠀀\n\n  日本語 it's", "<|endoftext|> a\x00b\r\n"]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read("byte_bpe_50k.tiktoken")


def test_spans_from_byte_lengths_match_reference_library(tokenizer):
    byte_encoder = tokenizer.encoder()
    reference_encoder = TokenizerFile.read("byte_bpe_50k.json").encoder()
    for text in TEXTS:
        assert np.array_equal(byte_encoder(text), reference_encoder(text))
    assert len(byte_encoder(" " * 1_200_000 + "x")[0]) == 1_200_000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_spans_are_sorted_non_empty_and_in_bounds(name):
    encode = TokenizerFile.read(name).encoder()
    for text in TEXTS:
        starts, ends = encode(text)
        assert bool(len(starts)) == bool(text) and list(starts) == sorted(starts)
        assert all(0 <= start < end <= len(text) for start, end in zip(starts, ends))


@settings(max_examples=300)
@given(
    st.sets(st.integers(0, 25)),
    st.sets(st.integers(0, 25)),
    st.sampled_from(ATTRIBUTION_RULES),
)
def test_allocation_matches_brute_force_character_overlap(
    token_bounds, section_bounds, rule
):
    token_bounds, section_bounds = (
        np.array(sorted(b), np.int64) for b in (token_bounds, section_bounds)
    )
    is_section = section_bounds[:-1] % 4 > 0
    sections = section_bounds[:-1][is_section], section_bounds[1:][is_section]
    counts = np.zeros(len(sections[0]))
    crossing = np.zeros(len(sections[0]))
    outside = []
    for token in map(set, map(range, token_bounds[:-1], token_bounds[1:])):
        overlaps = np.array(
            [len(token.intersection(section)) for section in map(range, *sections)]
        )
        section_indices = np.flatnonzero(overlaps)
        outside.append(not len(section_indices))
        crossing[section_indices] += len(section_indices) > 1
        if len(section_indices) and rule == "proportional":
            counts += overlaps / overlaps.sum()
        elif len(section_indices):
            index_by_rule = {
                "first": section_indices[0],
                "last": section_indices[-1],
                "largest": overlaps.argmax(),
            }
            counts[index_by_rule[rule]] += 1
    actual = allocate_tokens_to_sections(
        (token_bounds[:-1], token_bounds[1:]), sections, rule
    )
    assert all(map(np.allclose, actual, (counts, crossing, outside)))


@pytest.mark.parametrize(
    ("rule", "shares"),
    [
        ("first", [2, 0]),
        ("last", [1, 1]),
        ("largest", [1, 1]),
        ("proportional", [4 / 3, 2 / 3]),
    ],
)
def test_boundary_crossing_token_follows_attribution_rule(
    spark, tokenizer, rule, shares
):
    docs = make_df(
        spark,
        SECTIONED_DOCUMENTS_SCHEMA,
        [(1, "Hello world", [("a", 0, 7), ("b", 7, 11)])],
    )
    row = attribute_tokens(docs, "parts", tokenizer, rule=rule).first()
    assert [section.n_tokens for section in row.sections] == pytest.approx(shares)
    assert [section.n_crossing for section in row.sections] == [1, 1]


def test_malformed_sections_are_normalized_without_double_counting(spark, tokenizer):
    malformed = [("late", 7, 99), None, ("open", None, 3), ("early", -5, 3)]
    malformed += [("over", 1, 7), ("back", 9, 2)]
    rows = [
        (1, "one two three", malformed),
        (2, None, [("a", 0, 5)]),
        (3, "one two", None),
    ]
    docs = with_colliding_columns(
        make_df(spark, SECTIONED_DOCUMENTS_SCHEMA, [*rows, rows[2], (None, "", [])])
    ).coalesce(1)
    counts_df = attribute_tokens(docs, "parts", tokenizer)
    sections = ("early", 0, 3, 1, 0), ("over", 3, 7, 1, 0), ("late", 7, 13, 1, 0)
    assert collect_sorted(counts_df) == [
        (None, 0, 0, ()),
        (1, 3, 0, (*sections, ("back", 13, 13, 0, 0))),
        (2, 0, 0, (("a", 0, 0, 0, 0),)),
        (3, 2, 2, ()),
        (3, 2, 2, ()),
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
    assert attribute_tokens(docs.limit(0), "parts", tokenizer).isEmpty()


def test_outline_offsets_are_in_code_points(spark):
    docs = make_documents_df(spark, [(1, "😀😀 3.5! Go\nOn"), (2, "No end")])
    assert collect_sorted(docs.select("doc_id", outline_sections("text"))) == [
        (1, (("opening", 0, 8), ("lead", 8, 11), ("body", 11, 13))),
        (2, (("opening", 0, 6), ("lead", 6, 6), ("body", 6, 6))),
    ]


def test_outlines_cover_full_text_and_field_sections_exclude_separators(
    spark, tokenizer
):
    def count_tokens(sections, **options):
        rows = collect_sorted(attribute_tokens(docs, sections, tokenizer, **options))
        return [
            (total, outside, [part[3] for part in parts])
            for _, total, outside, parts in rows
        ]

    long_text = " a" * 1_500_000
    docs = make_documents_df(
        spark, [(1, "Hi there. Good day\nBye", "web"), (2, None), (3, long_text)]
    )
    assert count_tokens(outline_sections("text")) == [
        (8, 0, [3, 3, 2]),
        (0, 0, [0, 0, 0]),
        (1_500_000, 0, [1_500_000, 0, 0]),
    ]
    text, sections = concat_fields_with_sections(
        {"origin": "source", "content": "text"}
    )
    assert count_tokens(sections, text=text)[:2] == [(10, 1, [1, 8]), (1, 1, [0, 0])]

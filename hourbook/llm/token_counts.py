"""Count tokens per section or field by tokenizing the whole document once.

Tokens can cross section boundaries, so tokenizing sections separately gives different tokens than
the model sees. Instead, the character spans of the document's tokens are joined to the section
intervals, and a token that overlaps multiple sections is allocated by one of these rules:

``first`` or ``last``
    Assign it to the first or last section it overlaps.
``largest``
    Assign it to the section with the largest character overlap; ties go to the earlier section.
``proportional``
    Split it in proportion to character overlap, which gives fractional counts.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    least,
    length,
    lit,
    regexp_extract,
    struct,
    substring_index,
    transform,
)

from hourbook.functions.columns import ColumnLike
from hourbook.llm.arrays import (
    split_batches,
    build_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from hourbook.llm.tokenizer_files import TokenizerFile
from hourbook.llm.words import sanitize_text

ATTRIBUTION_RULES = ("first", "last", "largest", "proportional")

_OUTLINE_SECTIONS = ("opening", "lead", "body")
_SPAN_FIELDS = "name string, start int, end int"

Spans = tuple[np.ndarray, np.ndarray]


def attribute_tokens(
    docs: DataFrame,
    sections: ColumnLike,
    tokenizer: TokenizerFile,
    *,
    text: ColumnLike = "text",
    rule: str = "largest",
) -> DataFrame:
    """Count tokens per row and per section without a shuffle.

    ``sections`` is an array of structs with ``name``, ``start`` and ``end``, using 0-based code
    point offsets and an exclusive end. Returns ``doc_id``, ``n_tokens``, ``n_outside`` (tokens in
    no section) and ``sections`` sorted by start, each with its ``n_tokens`` and ``n_crossing``
    (tokens shared with another section). The section counts and ``n_outside`` sum to the total.

    Null text is treated as empty, and long texts are not truncated. A null array means no sections,
    and sections with a null bound are dropped. Bounds are clipped to the text. Where sections
    overlap or repeat, the shared characters belong to the earlier one. Empty or reversed sections
    get no tokens. Duplicate rows and rows with a null id are processed normally.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}.")
    spans = transform(
        sections, lambda span: _span(span["name"], span["start"], span["end"])
    )
    valid_spans = F.filter(
        spans, lambda span: span["start"].isNotNull() & span["end"].isNotNull()
    )
    docs_with_spans = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text(text).alias("text"),
        valid_spans.alias("spans"),
    )
    count_type = "double" if rule == "proportional" else "bigint"
    schema = (
        "doc_id bigint, n_tokens bigint, n_outside bigint,"
        f" sections array<struct<{_SPAN_FIELDS}, n_tokens {count_type}, n_crossing bigint>>"
    )
    return docs_with_spans.mapInArrow(
        partial(_attribute_token_batches, tokenizer=tokenizer, rule=rule), schema
    )


def concat_fields_with_sections(
    fields: Mapping[str, ColumnLike], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate fields and return the combined text with one section span per field.

    Null fields are treated as empty. Spans exclude the separators.
    """
    texts = {name: sanitize_text(value) for name, value in fields.items()}
    spans, start = [], lit(0)
    for name, text in texts.items():
        spans.append(_span(lit(name), start, start + length(text)))
        start = start + length(text) + len(separator)
    return concat_ws(separator, *texts.values()), array(*spans)


def outline_sections(text: ColumnLike) -> Column:
    """Split a text into three spans: first sentence, rest of the first line, and the remainder."""
    sanitized_text = sanitize_text(text)
    first_line = substring_index(sanitized_text, "\n", 1)
    first_sentence = regexp_extract(first_line, r"(?s)\A.*?(?:[.!?](?= )|\z)", 0)
    # Each section includes its trailing space or newline.
    boundaries = array(
        lit(0),
        length(first_sentence) + 1,
        length(first_line) + 1,
        length(sanitized_text),
    )

    def build_spans(boundaries: Column) -> Column:
        intervals = pairwise(least(boundaries[i], boundaries[3]) for i in range(4))
        return array(
            *(
                _span(lit(name), *interval)
                for name, interval in zip(_OUTLINE_SECTIONS, intervals)
            )
        )

    # Wrap the boundaries in a single-element array so they are evaluated once, not per reference.
    return transform(array(boundaries), build_spans)[0]


def allocate_tokens_to_sections(
    tokens: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, ...]:
    """Interval-join token spans to sorted, non-empty, non-overlapping sections.

    Returns per-section token counts, per-section counts of tokens shared with another section, and
    a mask of the tokens outside all sections.
    """
    n_sections = len(sections[0])
    first_sections = np.searchsorted(sections[1], tokens[0], "right")
    sections_per_token = (
        np.searchsorted(sections[0], tokens[1], "left") - first_sections
    )

    crossing_tokens = np.flatnonzero(sections_per_token > 1)
    pair_offsets = lengths_to_offsets(sections_per_token[crossing_tokens])
    crossing_idx = np.repeat(
        np.arange(len(crossing_tokens)), sections_per_token[crossing_tokens]
    )
    token_idx = crossing_tokens[crossing_idx]
    section_idx = (
        first_sections[crossing_tokens][crossing_idx]
        + np.arange(len(crossing_idx))
        - pair_offsets[crossing_idx]
    )
    overlap = np.minimum(tokens[1][token_idx], sections[1][section_idx])
    overlap -= np.maximum(tokens[0][token_idx], sections[0][section_idx])
    if rule == "proportional":
        fractions = overlap / np.bincount(crossing_idx, overlap)[crossing_idx]
        allocated_counts = np.bincount(section_idx, fractions, n_sections).astype(float)
    else:
        order = np.lexsort(
            (
                {"first": section_idx, "last": -section_idx, "largest": -overlap}[rule],
                crossing_idx,
            )
        )
        allocated_counts = np.bincount(
            section_idx[order][run_start_mask(crossing_idx)], minlength=n_sections
        )
    exclusive_counts = np.bincount(
        first_sections[sections_per_token == 1], minlength=n_sections
    )
    return (
        exclusive_counts + allocated_counts,
        np.bincount(section_idx, minlength=n_sections),
        sections_per_token < 1,
    )


def _span(name: Column, start: Column, end: Column) -> Column:
    return struct(name, start, end).cast(f"struct<{_SPAN_FIELDS}>")


def _attribute_token_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: TokenizerFile, rule: str
) -> Iterator[pa.RecordBatch]:
    """Count tokens per section, using batch-wide offsets so each batch needs one interval join."""
    encode = tokenizer.encoder()
    for batch in split_batches(batches):
        text_offsets = lengths_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
        token_starts, token_ends = zip(*map(encode, batch["text"].to_pylist()))
        n_tokens = np.fromiter(map(len, token_starts), np.int64)
        token_rows = np.repeat(np.arange(len(batch)), n_tokens)
        tokens = [
            np.concatenate(bounds) + text_offsets[token_rows]
            for bounds in (token_starts, token_ends)
        ]

        names, section_rows, (section_starts, section_ends) = _disjoint_sections(
            batch["spans"], text_offsets
        )
        is_nonempty = section_starts < section_ends
        *section_counts, is_outside = allocate_tokens_to_sections(
            tokens, (section_starts[is_nonempty], section_ends[is_nonempty]), rule
        )
        fields = [
            names,
            *(
                (bound - text_offsets[section_rows]).astype(np.int32)
                for bound in (section_starts, section_ends)
            ),
        ]
        for counts in section_counts:
            fields.append(np.zeros(len(section_rows), counts.dtype))
            fields[-1][is_nonempty] = counts
        section_structs = pa.StructArray.from_arrays(
            fields, ["name", "start", "end", "n_tokens", "n_crossing"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_outside": np.bincount(token_rows[is_outside], minlength=len(batch)),
                "sections": build_list_array(
                    section_structs, np.bincount(section_rows, minlength=len(batch))
                ),
            }
        )


def _disjoint_sections(
    spans: pa.Array, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, Spans]:
    """Return section names, row indices and batch-wide bounds, sorted, clipped and disjoint."""
    section_rows = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    names, starts, ends = spans.flatten().flatten()
    clipped_starts = np.clip(
        starts.to_numpy() + text_offsets[section_rows],
        text_offsets[section_rows],
        text_offsets[section_rows + 1],
    )
    clipped_ends = np.clip(
        ends.to_numpy() + text_offsets[section_rows],
        clipped_starts,
        text_offsets[section_rows + 1],
    )
    order = np.lexsort((clipped_starts, section_rows))
    clipped_ends = np.maximum.accumulate(clipped_ends[order])
    return (
        names.take(order),
        section_rows,
        (
            np.maximum(clipped_starts[order], np.append(0, clipped_ends)[:-1]),
            clipped_ends,
        ),
    )

"""Word tokenization and shingling. Words are delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    translate,
    when,
    zeroifnull,
)

from hourbook.functions.columns import ColumnLike
from hourbook.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    run_slices,
    run_start_mask,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Polynomial hash base, which makes shingle hashes depend on word order. Any large odd number works.
_HASH_BASE = 0xD1342543DE82EF95


def word_count(text: ColumnLike) -> Column:
    """Count the words in the text, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase only A-Z, using Spark's much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(F.length(text) == octet_length(text), lower(text)).otherwise(translated)


def sanitize_text(text: ColumnLike) -> Column:
    """Make text safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts, returning all words in order and the source row index of each."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    row_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return words.filter(is_word).dictionary_encode(), row_indices


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and source row index of each shingle of ``width`` consecutive words.

    Hashing is ASCII case-insensitive. A text with fewer than ``width`` words yields one shingle
    containing all of them, and a text with no words yields none.
    """
    words, row_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(row_indices, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    positions = np.arange(len(row_indices)) + row_indices * (width - 1)
    length = len(row_indices) + len(texts) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[positions] = hash_strings(words.dictionary)[words.indices.to_numpy()]
    hashes = np.zeros(length, np.uint64)
    for offset in range(width):
        hashes *= _HASH_BASE
        hashes += padded[offset : offset + length]
    last_starts = lengths_to_offsets(word_counts)[:-1] + np.maximum(
        word_counts - width, 0
    )
    is_start = np.arange(len(row_indices)) <= last_starts[row_indices]
    return hashes[positions[is_start]], row_indices[is_start]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``shingle_hashes`` with each text's hashes sorted and deduplicated."""
    hashes, row_indices = shingle_hashes(texts, width)
    for row_slice in run_slices(row_indices):
        hashes[row_slice].sort()
    is_first = run_start_mask(row_indices, hashes)
    return hashes[is_first], row_indices[is_first]

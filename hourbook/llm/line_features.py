"""Compute per-text metrics and per-line features within a task. Lines are split on line feeds."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.arrays import factorize
from hourbook.llm.words import split_words

# Character classes: symbols, punctuation that may surround an ordinary word, and sentence
# terminators.
SYMBOLS = "#*$%&|<>"
PUNCTUATION = "\"'(),.:;!?«»¿¡‘’“”„"
SENTENCE_ENDS = '.!?"»”。！？'

REPEAT_WINDOW = 5

# Per-line features. All but the first three are flags or fractions of the line's words, in [0, 1].
FEATURES = (
    "constant",
    "log_words",
    "log_word_length",
    "is_short",
    "ends_sentence",
    "is_duplicate",
    "with_symbols",
    "in_capitals",
    "capitalized",
    "not_alphabetic",
    "piled_punctuation",
    "in_repeated_window",
    "same_as_previous",
)


class TextMetrics(NamedTuple):
    """Metrics for a batch of texts.

    ``totals`` holds per-text counts. The other fields have one entry per line that contains a word.
    """

    totals: dict[str, np.ndarray]
    rows: np.ndarray
    line_numbers: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def compute_text_metrics(texts: pa.Array) -> TextMetrics:
    """Compute metrics for non-null texts. Word features are computed once per distinct word."""
    lines = pc.split_pattern(texts, "\n")
    words, word_line_indices = split_words(lines.flatten())
    words_per_line = np.bincount(word_line_indices)
    line_indices = np.flatnonzero(words_per_line)
    word_counts = words_per_line[line_indices]
    row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
    line_starts = np.cumsum(word_counts) - word_counts
    word_ids = words.indices.to_numpy()

    def sum_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, line_starts, dtype=np.int64)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)).astype(np.int64)

    word_features = _compute_word_features(words.dictionary)
    char_counts = sum_per_line(word_features.pop("length")[word_ids])
    symbol_counts = word_features.pop("symbols")[word_ids]
    repeated_word_counts = sum_per_line(
        _in_repeated_window(word_ids, np.repeat(row_indices, word_counts))
    )
    is_duplicate = _duplicate_mask(
        row_indices * len(line_indices) + factorize(lines.flatten().take(line_indices))
    )
    same_as_previous = np.diff(word_ids, prepend=-1) == 0
    same_as_previous[line_starts] = False
    columns = {
        "constant": np.ones(len(line_indices)),
        "log_words": np.log(np.minimum(word_counts, 200)),
        "log_word_length": np.log(char_counts / word_counts),
        "is_short": word_counts < 5,
        "ends_sentence": word_features.pop("ends_sentence")[
            word_ids[line_starts + word_counts - 1]
        ],
        "is_duplicate": is_duplicate,
        "with_symbols": sum_per_line(symbol_counts > 0) / word_counts,
        "in_repeated_window": repeated_word_counts / word_counts,
        "same_as_previous": sum_per_line(same_as_previous) / word_counts,
        **{
            name: sum_per_line(flags[word_ids]) / word_counts
            for name, flags in word_features.items()
        },
    }
    totals = {
        "n_words": sum_per_text(word_counts),
        "word_chars": sum_per_text(char_counts),
        "n_symbols": sum_per_text(sum_per_line(symbol_counts)),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": sum_per_text(repeated_word_counts),
    }
    features = np.column_stack([columns[name] for name in FEATURES])
    return TextMetrics(
        totals,
        row_indices,
        line_indices - lines.offsets.to_numpy()[row_indices],
        char_counts,
        features,
    )


def _compute_word_features(words: pa.Array) -> dict[str, np.ndarray]:
    length = pc.utf8_length(words)
    stripped = pc.utf8_trim(words, PUNCTUATION)
    n_trailing_marks = pc.subtract(length, pc.utf8_length(pc.utf8_rtrim(words, "!?")))
    features = {
        "length": length,
        "symbols": pc.count_substring_regex(words, f"[{SYMBOLS}]"),
        "ends_sentence": pc.not_equal(pc.utf8_rtrim(words, SENTENCE_ENDS), words),
        "in_capitals": pc.and_(
            pc.utf8_is_upper(words), pc.greater(pc.utf8_length(stripped), 1)
        ),
        "capitalized": pc.utf8_is_title(words),
        "not_alphabetic": pc.invert(pc.utf8_is_alpha(stripped)),
        "piled_punctuation": pc.greater(n_trailing_marks, 1),
    }
    return {
        name: values.to_numpy(zero_copy_only=False) for name, values in features.items()
    }


def _in_repeated_window(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram of ``REPEAT_WINDOW`` words that repeats within its text.

    N-grams are extended one word at a time and factorized at each step rather than hashed. Unique
    n-grams are pruned, so few candidates remain after two words.
    """
    starts = np.arange(len(word_ids))
    ngram_ids = row_indices
    is_last_word = np.diff(row_indices, append=-1) != 0
    for offset in range(REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])
        is_candidate = np.bincount(ngram_ids)[ngram_ids] > 1
        if offset < REPEAT_WINDOW - 1:
            is_candidate &= ~is_last_word[starts + offset]
        starts = starts[is_candidate]
        ngram_ids = ngram_ids[is_candidate]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(factorize(values)), prepend=-1) == 0

"""A size-bounded Bloom filter built in Spark and queried in NumPy, using one 64-bit word per key."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Offsets of the four 6-bit key fields that select bits in a word. Higher key bits select the word.
_BIT_INDEX_SHIFTS = (0, 6, 12, 18)
_WORD_INDEX_SHIFT = 24
# Precomputed bit masks for every value of two adjacent 6-bit fields.
_BIT_PAIR_MASKS = np.array(
    [1 << (pair & 63) | 1 << (pair >> 6) for pair in range(4096)], np.uint64
)


class HashFilter(NamedTuple):
    """Bloom filter of 64-bit hashes, with a false positive rate of 1 in 4,000 at one word per key."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int) -> "HashFilter":
        """Build a filter from a materialized ``key`` column.

        The false positive rate increases if ``max_bytes`` is too small.
        """
        target_words = max(keys.count(), 1024)
        max_words = max(max_bytes // 8, 1)
        n_words = 1 << min(target_words.bit_length(), max_words.bit_length() - 1)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_INDEX_SHIFTS
        )
        nonzero_words = (
            keys.groupBy(
                expr(
                    f"int(shiftright(key, {_WORD_INDEX_SHIFT}) & {n_words - 1}) as word"
                )
            )
            .agg(expr(f"bit_or({mask_expr}) as bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        signed_keys = keys.view(np.int64)
        masks = (
            _BIT_PAIR_MASKS[signed_keys & 4095]
            | _BIT_PAIR_MASKS[signed_keys >> 12 & 4095]
        )
        return (
            self.words[signed_keys >> _WORD_INDEX_SHIFT & len(self.words) - 1] & masks
            == masks
        )

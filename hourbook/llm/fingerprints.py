"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang,
2012). An empty bin copies the first non-empty bin in its own random probe sequence, which is the
same for every document (optimal densification: Shrivastava, 2017). Only the lowest bits of each bin
are stored, and estimates are corrected for random collisions (b-bit MinHash: Li and Koenig, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from hourbook.functions.columns import ColumnLike
from hourbook.llm.arrays import (
    hash_to_bin,
    build_list_array,
    splitmix64,
    slice_by_text_size,
)
from hourbook.llm.words import shingle_hashes

_EMPTY_BIN = 2**64 - 1
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits, packed into 64-bit integers.

    Fingerprints are only comparable if computed with the same settings. The default uses 128 bytes
    and estimates the similarity of longer texts with a standard error of at most 0.035.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins * bits a multiple of 64."
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word.")

    def fingerprint(self, text: ColumnLike) -> Column:
        """Compute the fingerprint of the full text, without truncation.

        Texts with the same shingle set have the same fingerprint. All texts without words,
        including null, share a fingerprint that is distinct from all others.
        """

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._of(texts[row_slice]) for row_slice in slice_by_text_size(texts)]
            )

        return arrow_udf(fingerprint_batch, "array<bigint>")(text)

    def similarity(self, left: ColumnLike, right: ColumnLike) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""
        lowest_bits = sum(1 << offset for offset in range(0, 64, self.bits))
        mask = lit(int(np.uint64(lowest_bits).view(np.int64)))

        def count_differing_bins(left_word: Column, right_word: Column) -> Column:
            difference = left_word.bitwiseXOR(right_word)
            for step in range(self.bits.bit_length() - 1):
                difference = difference.bitwiseOR(
                    shiftrightunsigned(difference, 1 << step)
                )
            return bit_count(difference.bitwiseAND(mask))

        differing_per_word = zip_with(left, right, count_differing_bins)
        n_differing = aggregate(
            differing_per_word, lit(0), lambda total, count: total + count
        )
        # Unrelated bins still collide with probability 1 / 2^bits.
        estimate = 1 - n_differing / (self.bins * (1 - 0.5**self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _of(self, texts: pa.Array) -> pa.ListArray:
        shingles, row_indices = shingle_hashes(texts, self.shingle_words)
        empty_rows = np.flatnonzero(np.bincount(row_indices, minlength=len(texts)) == 0)
        permuted = splitmix64(
            np.append(shingles, np.zeros(len(empty_rows), np.uint64)), self.seed
        )
        flat_indices = np.append(row_indices, empty_rows) * self.bins + hash_to_bin(
            permuted, self.bins
        )
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(min_hashes.ravel(), flat_indices, permuted >> 1)
        # Salt by bin index so that a copied value collides independently of its source.
        salted = splitmix64(
            self._densified(min_hashes) ^ splitmix64(np.arange(self.bins))
        )
        bit_fields = (salted & (1 << self.bits) - 1).reshape(-1, 64 // self.bits)
        packed = (bit_fields << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=1
        )
        return build_list_array(
            packed.view(np.int64), np.full(len(texts), self.bins * self.bits // 64)
        )

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        is_filled = min_hashes != _EMPTY_BIN
        dense = min_hashes.copy()
        row_indices, empty_bins = np.nonzero(~is_filled)
        n_attempts = 0
        while len(empty_bins):
            attempts = np.arange(
                n_attempts,
                n_attempts
                + np.clip(_PROBE_BATCH_SIZE // len(empty_bins), 1, self.bins),
            )
            probe_hashes = splitmix64(
                attempts * self.bins + np.arange(self.bins)[:, None], self.seed + 1
            )
            probes = hash_to_bin(probe_hashes, self.bins)[empty_bins]
            hits = is_filled[row_indices[:, None], probes]
            found = hits.any(axis=1)
            source_bins = probes[found, hits[found].argmax(axis=1)]
            dense[row_indices[found], empty_bins[found]] = min_hashes[
                row_indices[found], source_bins
            ]
            row_indices = row_indices[~found]
            empty_bins = empty_bins[~found]
            n_attempts = n_attempts + len(attempts)
        return dense


def compute_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids.

    Requires no shuffle. Null text is treated as empty.
    """
    return docs.select("doc_id", fingerprinter.fingerprint("text").alias("fingerprint"))


def fingerprint_to_hex(fingerprint: ColumnLike) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    hex_words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(hex_words, ""))

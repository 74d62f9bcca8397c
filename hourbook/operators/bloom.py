"""A split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a broadcast table.

It is built with one aggregation and probed with one join, and holds about 50 times as many keys as
a broadcast of the raw keys.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructField

from hourbook.functions.columns import all_not_null
from hourbook.sources.storage import materialize

# A block is eight 64-bit words, and a key sets one bit in each. At 40 keys per block, the false
# positive rate is about 1 in 250. Above 200, most rows pass and the filter is not worth using.
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 40
_MAX_KEYS_PER_BLOCK = 200
_BLOCK_BYTES = 96


class BloomFilter(NamedTuple):
    """An approximate set of ``key`` values, with false positives but no false negatives."""

    key: StructField
    n_blocks: int
    blocks: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, max_keys: int, max_bytes: int) -> "BloomFilter | None":
        """Build a filter from a column of at most ``max_keys`` keys.

        Returns None if ``max_keys`` is 0 or ``max_bytes`` is too small for a selective filter.
        """
        key = keys.schema[0]
        max_blocks = max_bytes // _BLOCK_BYTES
        if not 0 < max_keys <= max_blocks * _MAX_KEYS_PER_BLOCK:
            return None
        n_blocks = min(math.ceil(max_keys / _KEYS_PER_BLOCK), max_blocks)
        block, bits = _hash_to_block_and_bits(key, n_blocks)
        words = (bit_or(bit).alias(word) for word, bit in zip(_WORD_COLUMNS, bits))
        return cls(key, n_blocks, keys.groupBy(block.alias("_block")).agg(*words))

    def stored(self) -> "BloomFilter":
        """Return a copy of the filter with its blocks materialized for reuse."""
        return self._replace(blocks=materialize(self.blocks))

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._screened(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or definitely not in the filter."""
        return self._screened(df, "left_anti")

    def _screened(self, df: DataFrame, how: str) -> DataFrame:
        block, bits = _hash_to_block_and_bits(self.key, self.n_blocks)
        is_set = [
            col(word).bitwiseAND(bit) != 0 for word, bit in zip(_WORD_COLUMNS, bits)
        ]
        conditions = [all_not_null(self.key.name), block == col("_block"), *is_set]
        return df.join(broadcast(self.blocks), conditions, how)


def _hash_to_block_and_bits(
    field: StructField, n_blocks: int
) -> tuple[Column, list[Column]]:
    """Cast a key to the filter's key type and hash it to a block index and one bitmask per word."""
    key = col(field.name).try_cast(field.dataType)
    key_hash = xxhash64(key, lit(1))
    one = lit(1).cast("bigint")
    shifts = (shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(8))
    bits = [call_function("shiftleft", one, shift) for shift in shifts]
    return pmod(xxhash64(key), lit(n_blocks)), bits
